"""Validation of price API responses into typed quotes and tagged rejects.

Every stored response becomes rows:

* zero-byte content gives no row;
* content that is not one JSON object gives one row, ``malformed_json``;
* an empty object gives one row, ``empty_payload``;
* otherwise one row per top-level key, with the key lower-cased as ``symbol``.
  The entry's ``usd`` field is the price when it is a JSON number or a numeric
  string. A finite price >= 0 is a quote; NaN, infinite, negative or
  non-numeric prices are ``bad_price``; a null or absent ``usd``, or an entry
  that is not an object, is ``missing_price``.

Keys that coincide after lower-casing give one row: the highest valid price,
else the reject of the byte-wise first key. This is resolved inside each
file's row with array functions, so validation needs no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.functions.prices import as_number, is_valid_price, object_entries, parse_document, parse_object, plain_entries

MALFORMED = "malformed_json"
EMPTY = "empty_payload"
MISSING = "missing_price"
BAD = "bad_price"

_ENTRY_FIELDS = ("symbol", "price_usd", "reason")


def _file_level(reason: str) -> Column:
    return F.array(
        F.struct(
            F.lit(None).cast("string").alias("symbol"),
            F.lit(None).cast("double").alias("price_usd"),
            F.lit(reason).alias("reason"),
        )
    )


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body``.

    Spark inlines column expressions into every place that uses them; binding
    through a one-element array keeps an expensive value (a parsed document,
    a sorted array) from being recomputed per use.
    """
    return F.get(F.transform(F.array(value), body), 0)


def materialize(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add ``value`` as column ``name``, computed exactly once per row.

    The column is produced by a generator, which later projections and
    filters read instead of re-evaluating the expression.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def _parsed(e: Column) -> Column:
    return F.struct(e["key"].alias("key"), parse_object(e["value"]).alias("fields"))


def _priced(x: Column) -> Column:
    usd = F.try_element_at(x["fields"], F.lit("usd"))
    return F.struct(
        F.lower(x["key"]).alias("symbol"),
        x["key"].alias("raw"),
        (x["fields"].isNull() | usd.isNull()).alias("missing"),
        as_number(usd).alias("price"),
    )


def _ranked(x: Column) -> Column:
    """Order entries by symbol, valid first, highest price, then raw key."""
    valid = ~x["missing"] & is_valid_price(x["price"])
    reason = F.when(x["missing"], F.lit(MISSING)).when(~valid, F.lit(BAD))
    return F.struct(
        x["symbol"].alias("symbol"),
        F.when(valid, 0).otherwise(1).alias("rejected"),
        F.when(valid, -x["price"]).alias("neg_price"),
        x["raw"].alias("raw"),
        F.when(valid, x["price"]).alias("price_usd"),
        reason.alias("reason"),
    )


def first_per_symbol(sorted_entries: Column) -> Column:
    """Keep the first element of each run of equal ``symbol`` in a sorted array."""
    return let(
        sorted_entries,
        lambda arr: F.filter(arr, lambda x, i: (i == 0) | (F.get(arr, i - 1)["symbol"] != x["symbol"])),
    )


def entries_expr(content: Column) -> Column:
    """Validated entries of one response as ``array<struct<symbol, price_usd, reason>>``."""

    def from_doc(doc: Column) -> Column:
        ranked = F.array_sort(F.transform(F.transform(F.transform(object_entries(content, doc), _parsed), _priced), _ranked))
        kept = F.transform(first_per_symbol(ranked), lambda x: F.struct(*[x[f].alias(f) for f in _ENTRY_FIELDS]))
        return (
            F.when(doc.isNull(), _file_level(MALFORMED))
            .when(F.size(doc) == 0, _file_level(EMPTY))
            .otherwise(kept)
        )

    return F.when(content == "", F.array().cast(_entries_type())).otherwise(let(parse_document(content), from_doc))


def _named(names: Sequence[str], *values: Column) -> list[Column]:
    return [v.alias(n) for n, v in zip(names, values, strict=True)]


def with_entry_array(files: DataFrame, content: str = "content", name: str = "_entries") -> DataFrame:
    """Add the validated entries of each file as an array column ``name``.

    Elements are ``struct<symbol, price_usd, reason>``; the array is empty
    for zero-byte content and holds one file-level row for malformed or
    empty documents. Each document is parsed once.
    """
    return materialize(files, entries_expr(F.col(content)), name)


def parse_entries(files: DataFrame, content: str = "content") -> DataFrame:
    """Validate stored responses; keeps every input column of the file.

    Adds ``symbol``, ``price_usd`` and ``reason`` (null for quotes). Entries
    of plain responses become rows before their prices are read, which is
    several times faster than reading them inside the array.
    """
    fields = ("symbol", "usd", "price_usd", "reason")
    read_later = "array<struct<symbol:string,usd:string,price_usd:double,reason:string>>"
    null = F.lit(None)

    def unread(e: Column) -> Column:
        return F.struct(*_named(fields, F.lower(e["key"]), F.try_element_at(e["value"], F.lit("usd")), null, null))

    def read(e: Column) -> Column:
        return F.struct(*_named(fields, e["symbol"], null, e["price_usd"], e["reason"]))

    plain = F.transform(plain_entries(F.col(content)), unread).cast(read_later)
    other = F.transform(entries_expr(F.col(content)), read).cast(read_later)
    rows = materialize(files, F.coalesce(plain, other), "_rows").select("*", F.explode("_rows").alias("_row")).drop("_rows")
    rows = materialize(rows, as_number(F.col("_row.usd")), "_number")
    price = F.coalesce("_row.price_usd", F.when(is_valid_price(F.col("_number")), F.col("_number")))
    reject = F.coalesce("_row.reason", F.when(F.col("_row.usd").isNull(), F.lit(MISSING)).otherwise(F.lit(BAD)))
    found = _named(("symbol", "price_usd", "reason"), F.col("_row.symbol"), price, F.when(price.isNull(), reject))
    return rows.select("*", *found).drop("_row", "_number")


def is_readable(content: Column) -> Column:
    """True when non-empty content is one JSON object."""
    return (content != "") & parse_document(content).isNotNull()


def _entries_type() -> str:
    return "array<struct<symbol:string,price_usd:double,reason:string>>"


def validate_snapshots(preferred: DataFrame) -> DataFrame:
    """Typed quotes and rejects of the preferred copy of each snapshot.

    ``preferred`` holds ``file_key``, ``observed_at`` and ``content``.
    Returns ``file_key, observed_at, symbol, price_usd, reason``.
    """
    return parse_entries(preferred).select(
        "file_key", "observed_at", "symbol", "price_usd", "reason"
    )


def split_quotes_rejects(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid quotes (reason null) and rejects (reason set) of validated rows."""
    return entries.where(F.col("reason").isNull()), entries.where(F.col("reason").isNotNull())


def latest_landed_quotes(entries: DataFrame) -> DataFrame:
    """Collapse valid quotes repeated on ``(symbol, observed_at)``; null times are equal.

    The quote from the latest-landed file wins, then the highest price. Needs
    ``landed_at``. One aggregation with map-side partial maxima.
    """
    return (
        entries.where(F.col("reason").isNull())
        .groupBy("symbol", "observed_at")
        .agg(F.max(F.struct("landed_at", "price_usd")).alias("_w"))
        .select("symbol", "observed_at", F.col("_w.price_usd").alias("price_usd"))
    )


def earliest_landed_quotes(entries: DataFrame) -> DataFrame:
    """Like :func:`latest_landed_quotes`, but the earliest-landed file wins."""
    return (
        entries.where(F.col("reason").isNull())
        .groupBy("symbol", "observed_at")
        .agg(F.min(F.struct("landed_at", (-F.col("price_usd")).alias("neg"))).alias("_w"))
        .select("symbol", "observed_at", (-F.col("_w.neg")).alias("price_usd"))
    )
