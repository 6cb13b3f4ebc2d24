"""Data Vault hub and satellite: loads, gold views, audits and repairs.

The hub holds one row per coin business key ``(h_crypto_hash_key, symbol,
record_source)``; the satellite holds observations ``(h_crypto_hash_key,
price_usd, load_date, record_source, observed_at)``, appended by daily loads.
Two clocks matter: ``observed_at`` decides which price is latest, while
``load_date`` decides what the vault knew at a given time.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pricevault.functions.keys import business_key
from pricevault.functions.timeutil import MICROS_PER_DAY, utc_date

KEY = "h_crypto_hash_key"
DEFAULT_SOURCE = "API_COINGECKO"
HUB_COLUMNS = (KEY, "symbol", "record_source")
SAT_COLUMNS = (KEY, "price_usd", "load_date", "record_source", "observed_at")

AUDIT_CHECKS = (
    "duplicate_hub_keys",
    "key_mismatch",
    "orphan_satellite_rows",
    "hub_without_history",
    "repeated_observations",
)


def _best_observation() -> Column:
    """Latest observation (null lowest), then latest load, then highest price."""
    return F.max(F.struct("observed_at", "load_date", "price_usd"))


def hub_symbols(hub: DataFrame) -> DataFrame:
    """Distinct ``(key, symbol)`` with hub symbols lower-cased."""
    return hub.select(KEY, F.lower("symbol").alias("symbol")).distinct()


def gold_latest(hub: DataFrame, sat: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Latest price per lower-cased hub symbol from the stored history.

    Satellite rows with a null price are ignored; with ``as_of`` only rows
    loaded at or before it count. The satellite is reduced to one best row
    per key before the join (partial aggregation on the map side), so the
    join and the final per-symbol maximum see one row per key, and a hot
    coin never lands in one task.
    """
    rows = sat.where(F.col("price_usd").isNotNull())
    if as_of is not None:
        rows = rows.where(F.col("load_date") <= as_of)
    per_key = rows.groupBy(KEY).agg(_best_observation().alias("_b"))
    return (
        per_key.join(hub_symbols(hub), KEY)
        .groupBy("symbol")
        .agg(F.max("_b").alias("_b"))
        .select(
            "symbol",
            F.col("_b.price_usd").alias("price_usd"),
            F.col("_b.observed_at").alias("observed_at"),
            F.col("_b.load_date").alias("load_date"),
        )
    )


def join_hub_satellite(hub: DataFrame, sat: DataFrame) -> DataFrame:
    """Inner equi-join on the business key, keeping both record sources."""
    h = hub.select(KEY, "symbol", F.col("record_source").alias("hub_record_source"))
    s = sat.select(KEY, "price_usd", "load_date", F.col("record_source").alias("sat_record_source"), "observed_at")
    return h.join(s, KEY).select(
        KEY, "symbol", "hub_record_source", "price_usd", "load_date", "sat_record_source", "observed_at"
    )


def integrity_audit(spark, hub: DataFrame, sat: DataFrame) -> DataFrame:
    """Five consistency checks of the stored vault, zero when clean."""
    hub_keys = hub.select(KEY).distinct()
    per_key = sat.groupBy(KEY).agg(F.count(F.lit(1)).alias("_rows"))
    checks = [
        hub.groupBy(KEY).count().where(F.col("count") > 1).select(F.count(F.lit(1)).alias("violations")),
        hub.where(F.col(KEY) != business_key(F.col("symbol"))).select(F.count(F.lit(1)).alias("violations")),
        per_key.join(hub_keys, KEY, "left_anti").select(F.coalesce(F.sum("_rows"), F.lit(0)).alias("violations")),
        hub_keys.join(per_key.select(KEY), KEY, "left_anti").select(F.count(F.lit(1)).alias("violations")),
        sat.where(F.col("observed_at").isNotNull())
        .groupBy(KEY, "observed_at")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select((F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).alias("violations")),
    ]
    out = None
    for name, check in zip(AUDIT_CHECKS, checks):
        row = check.select(F.lit(name).alias("check_name"), F.col("violations").cast("bigint"))
        out = row if out is None else out.unionByName(row)
    return out


def compact_satellite(sat: DataFrame) -> DataFrame:
    """Each observation once, as first loaded.

    Rows with ``observed_at``: one per ``(key, observed_at)`` from the earliest
    load, preferring a non-null price, then the highest price, then the
    byte-wise smallest record source. Rows without ``observed_at``: exact
    copies collapse. Orphan keys are kept.
    """
    timed = sat.where(F.col("observed_at").isNotNull())
    pick = F.min(
        F.struct(
            F.col("load_date"),
            F.col("price_usd").isNull().alias("_no_price"),
            (-F.col("price_usd")).alias("_neg_price"),
            F.col("record_source"),
            F.col("price_usd"),
        )
    ).alias("_w")
    kept = timed.groupBy(KEY, "observed_at").agg(pick).select(
        KEY,
        F.col("_w.price_usd").alias("price_usd"),
        F.col("_w.load_date").alias("load_date"),
        F.col("_w.record_source").alias("record_source"),
        "observed_at",
    )
    untimed = sat.where(F.col("observed_at").isNull()).select(*SAT_COLUMNS).distinct()
    return kept.unionByName(untimed)


def point_in_time_daily(hub: DataFrame, sat: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Observation in effect at each UTC midnight from ``first_day`` to ``last_day``.

    Each satellite row is assigned to the first snapshot time at or after
    its observation and reduced to one best row per key and snapshot; a
    running maximum over each key's short snapshot grid (one row per day)
    carries it forward. Rows whose key is not in the hub are ignored.
    """
    start = datetime.fromisoformat(first_day)
    stop = datetime.fromisoformat(last_day)
    days = (stop - start).days
    first_us = int((start - datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    obs_us = F.unix_micros("observed_at")
    snap_us = F.greatest(
        F.lit(first_us),
        F.ceil(obs_us / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY),
    )
    daily = (
        sat.where(F.col("observed_at").isNotNull() & F.col("price_usd").isNotNull())
        .withColumn("snapshot_at", F.timestamp_micros(snap_us))
        .where(F.col("snapshot_at") <= F.timestamp_micros(F.lit(first_us + days * MICROS_PER_DAY)))
        .groupBy(KEY, "snapshot_at")
        .agg(_best_observation().alias("_b"))
    )
    grid = F.transform(
        F.sequence(F.lit(0), F.lit(days)),
        lambda i: F.timestamp_micros(F.lit(first_us) + i.cast("long") * F.lit(MICROS_PER_DAY)),
    )
    keys = hub.select(KEY).distinct().select(KEY, F.explode(grid).alias("snapshot_at"))
    w = Window.partitionBy(KEY).orderBy("snapshot_at").rowsBetween(Window.unboundedPreceding, 0)
    return (
        keys.join(daily, [KEY, "snapshot_at"], "left")
        .withColumn("_c", F.max("_b").over(w))
        .select(
            KEY,
            "snapshot_at",
            F.col("_c.observed_at").alias("observed_at"),
            F.col("_c.price_usd").alias("price_usd"),
        )
    )


def repair_hub(hub: DataFrame, record_source: str = DEFAULT_SOURCE) -> DataFrame:
    """One row per recomputed key with a lower-case id.

    The byte-wise smallest id wins when several share a key; the record
    source is ``record_source`` when any row has it, else the smallest.
    """
    fixed = hub.select(F.lower("symbol").alias("symbol"), "record_source").withColumn(
        KEY, business_key(F.col("symbol"))
    )
    return fixed.groupBy(KEY).agg(
        F.min("symbol").alias("symbol"),
        F.when(F.max((F.col("record_source") == record_source).cast("int")) == 1, F.lit(record_source))
        .otherwise(F.min("record_source"))
        .alias("record_source"),
    )


def hub_coin_coverage(coins: DataFrame, hub: DataFrame) -> DataFrame:
    """Listed coins missing from the hub, and hub ids matching no listed coin."""
    ids = coins.select("coin_id").distinct()
    hub_ids = hub.select(F.lower("symbol").alias("coin_id")).distinct()
    missing = ids.join(hub_ids, "coin_id", "left_anti").withColumn("status", F.lit("not_in_hub"))
    extra = hub_ids.join(ids, "coin_id", "left_anti").withColumn("status", F.lit("not_in_coins"))
    return missing.unionByName(extra)


def load_growth(sat: DataFrame) -> DataFrame:
    """Per load run: rows, rows without time, new observations and repeats."""
    per_load = sat.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("observed_at").isNull(), 1)).alias("null_observed"),
    )
    first_seen = (
        sat.where(F.col("observed_at").isNotNull())
        .groupBy(KEY, "observed_at")
        .agg(F.min("load_date").alias("load_date"))
        .groupBy("load_date")
        .agg(F.count(F.lit(1)).alias("new_observations"))
    )
    return (
        per_load.join(first_seen, "load_date", "left")
        .withColumn("new_observations", F.coalesce("new_observations", F.lit(0)).cast("bigint"))
        .withColumn("repeated_rows", F.col("rows") - F.col("null_observed") - F.col("new_observations"))
        .select("load_date", "rows", "null_observed", "new_observations", "repeated_rows")
    )


def quote_keys(quotes: DataFrame) -> DataFrame:
    """Distinct business keys of quote symbols (symbols already lower-cased)."""
    return (
        quotes.select("symbol")
        .distinct()
        .withColumn(KEY, business_key(F.col("symbol")))
        .groupBy(KEY)
        .agg(F.min("symbol").alias("symbol"))
    )


def new_hub_rows(quotes: DataFrame, hub: DataFrame, record_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Hub rows for quote keys the hub lacks (stored spelling or key aside)."""
    return (
        quote_keys(quotes)
        .join(hub.select(KEY), KEY, "left_anti")
        .select(KEY, "symbol", F.lit(record_source).alias("record_source"))
    )


def new_satellite_rows(
    quotes: DataFrame, sat: DataFrame, load_ts: Column, record_source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Satellite rows for quotes whose ``(key, observed_at)`` is not stored.

    ``quotes`` has ``symbol, observed_at, price_usd``. Null times are equal to
    each other. An unchanged price at a new time is new.
    """
    keyed = (
        quotes.withColumn(KEY, business_key(F.col("symbol")))
        .groupBy(KEY, "observed_at")
        .agg(F.max("price_usd").alias("price_usd"))
    )
    return without_stored(keyed, sat).select(
        KEY,
        "observed_at",
        "price_usd",
        load_ts.alias("load_date"),
        F.lit(record_source).alias("record_source"),
    )


def without_stored(rows: DataFrame, sat: DataFrame) -> DataFrame:
    """Rows whose ``(key, observed_at)`` no satellite row has; null times are equal to each other."""
    stored = sat.select(F.col(KEY).alias("_key"), F.col("observed_at").alias("_at")).distinct()
    return rows.join(stored, (rows[KEY] == stored["_key"]) & rows["observed_at"].eqNullSafe(stored["_at"]), "left_anti")


def missed_load_days(quotes: DataFrame, sat: DataFrame) -> DataFrame:
    """UTC days whose quotes are not all stored: ``day, quotes, missing``.

    ``quotes`` has ``symbol, observed_at``; quotes without a time belong to no
    day. Both sides are counted in one aggregation, so repeated rows and hot
    coins are combined before the shuffle.
    """
    quoted = quotes.select(business_key(F.col("symbol")).alias(KEY), "observed_at", F.lit(True).alias("_quoted"))
    stored = sat.select(KEY, "observed_at", F.lit(False).alias("_quoted"))
    pairs = quoted.unionByName(stored).where(F.col("observed_at").isNotNull()).groupBy(KEY, "observed_at")
    found = pairs.agg(F.max("_quoted").alias("_quoted"), F.min("_quoted").alias("_missing")).where("_quoted")
    days = found.groupBy(utc_date(F.col("observed_at")).alias("day"))
    return days.agg(F.count(F.lit(1)).alias("quotes"), F.count_if("_missing").alias("missing")).where("missing > 0")


def satellite_change_only(sat: DataFrame) -> DataFrame:
    """Observations where a key's price changed (hash-diff change detection).

    Over compacted rows with time and price, a row is kept when it is the
    key's first or its price differs from the row just before it. The
    comparison with the previous row runs per time bucket with one borrowed
    row, so a busy key is spread over many tasks.
    """
    from pricevault.operators.sequence import bucket_window, own_rows, with_context

    rows = compact_satellite(sat).where(F.col("observed_at").isNotNull() & F.col("price_usd").isNotNull())
    ctx = with_context(rows, [KEY], "observed_at", before=1, cols=("price_usd",))
    prev = F.lag("price_usd").over(bucket_window([KEY], "observed_at"))
    flagged = own_rows(ctx.withColumn("_prev", prev))
    return flagged.where(F.col("_prev").isNull() | (F.col("price_usd") != F.col("_prev"))).select(
        KEY, "observed_at", "price_usd"
    )


def satellite_end_dating(sat: DataFrame) -> DataFrame:
    """Validity interval of each price version: valid until the key's next change."""
    from pricevault.operators.sequence import bucket_window, own_rows, with_context

    versions = satellite_change_only(sat)
    ctx = with_context(versions, [KEY], "observed_at", after=1, cols=("price_usd",))
    nxt = F.lead("observed_at").over(bucket_window([KEY], "observed_at"))
    return own_rows(ctx.withColumn("valid_to", nxt)).select(
        KEY,
        F.col("observed_at").alias("valid_from"),
        "valid_to",
        "price_usd",
        F.col("valid_to").isNull().alias("is_current"),
    )


def hub_from_symbols(symbols: DataFrame, record_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Hub rows for distinct cleaned ids: ``(key, symbol, record_source)``."""
    return (
        symbols.select("symbol")
        .distinct()
        .select(business_key(F.col("symbol")).alias(KEY), "symbol", F.lit(record_source).alias("record_source"))
    )


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` (in order), as a hash aggregation.

    Nulls in ``order_by`` sort lowest. A maximum of a struct keeps the
    choice deterministic (ties fall to the following columns) and lets the
    map side pre-aggregate, which a window over a hot key would not.
    """
    best = F.max(F.struct(*[F.col(c) for c in order_by], *[F.col(v).alias(f"_v_{v}") for v in values])).alias("_b")
    picked = [F.col(f"_b.{c}").alias(c) for c in order_by if c not in keys] + [
        F.col(f"_b._v_{v}").alias(v) for v in values if v not in order_by
    ]
    return df.groupBy(*keys).agg(best).select(*keys, *picked)


def gold_change_log(hub: DataFrame, sat: DataFrame) -> DataFrame:
    """For every load run, the coins whose gold price that run changed.

    Gold as of a load is the best row among rows loaded up to it, so it can
    only change on loads that brought rows for the coin. Rows are reduced to
    the best row per key and load, then per symbol and load, and a running
    maximum over each coin's loads (one row per load run) gives the gold
    price after every load. Output: ``load_date, symbol, previous_price,
    price_usd, observed_at, change`` for loads where the price differs from
    the previous gold (first appearances have a null previous price).
    """
    per_key_load = (
        sat.where(F.col("price_usd").isNotNull())
        .groupBy(KEY, "load_date")
        .agg(_best_observation().alias("_b"))
    )
    per_symbol_load = (
        per_key_load.join(hub_symbols(hub), KEY)
        .groupBy("symbol", "load_date")
        .agg(F.max("_b").alias("_b"))
    )
    w = Window.partitionBy("symbol").orderBy("load_date")
    running = per_symbol_load.withColumn("_g", F.max("_b").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    with_prev = running.withColumn("_p", F.lag("_g").over(w))
    changed = F.col("_p").isNull() | (F.col("_g.price_usd") != F.col("_p.price_usd"))
    return with_prev.where(changed).select(
        "load_date",
        "symbol",
        F.col("_p.price_usd").alias("previous_price"),
        F.col("_g.price_usd").alias("price_usd"),
        F.col("_g.observed_at").alias("observed_at"),
        (F.col("_g.price_usd") - F.col("_p.price_usd")).alias("change"),
    )


def key_freshness(hub: DataFrame, sat: DataFrame, stale_hours: int = 48) -> DataFrame:
    """Per hub key: its latest observation, the load that first stored it, and staleness.

    ``lag_hours`` is the whole hours from the latest observation to the
    vault's latest load run; ``is_stale`` is true when it exceeds
    ``stale_hours`` or the key has no timed observation.
    """
    timed = sat.where(F.col("observed_at").isNotNull())
    per_obs = timed.groupBy(KEY, "observed_at").agg(F.min("load_date").alias("first_loaded"))
    latest = per_obs.groupBy(KEY).agg(F.max(F.struct("observed_at", "first_loaded")).alias("_l"))
    last_load = sat.agg(F.max("load_date")).scalar()
    keys = hub.groupBy(KEY).agg(F.min(F.lower("symbol")).alias("symbol"))
    lag = F.floor((F.unix_micros(last_load) - F.unix_micros(F.col("_l.observed_at"))) / F.lit(3_600_000_000)).cast("bigint")
    return (
        keys.join(latest, KEY, "left")
        .select(
            KEY,
            "symbol",
            F.col("_l.observed_at").alias("last_observed_at"),
            F.col("_l.first_loaded").alias("first_loaded_at"),
            lag.alias("lag_hours"),
        )
        .withColumn("is_stale", F.col("lag_hours").isNull() | (F.col("lag_hours") > stale_hours))
    )
