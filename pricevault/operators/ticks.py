"""Cleaning and profiling of the raw tick feed.

The feed redelivers messages (copies share a ``tick_id`` and every column),
sends corrections (a new ``tick_id`` for the same coin and second), and
spells coin ids with stray case and blanks. Cleaning normalizes the id, drops
unusable rows and keeps one quote per coin and second: the latest delivery,
then the highest price, then the highest ``tick_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.functions.keys import business_key, normalize_symbol
from pricevault.functions.prices import is_valid_price
from pricevault.functions.timeutil import utc_date, whole_seconds

QUOTE_COLUMNS = ("tick_id", "symbol", "observed_at", "price_usd", "volume_usd", "ingested_at")

LATE_BUCKETS = ("lt_1m", "1m_1h", "1h_24h", "ge_24h")


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Normalize ids and drop unusable rows; copies are not yet collapsed.

    Dropped: null or blank id, null ``observed_at``, and null, NaN, infinite
    or negative prices. Zero prices stay.
    """
    return ticks.withColumn("symbol", normalize_symbol(F.col("symbol"))).where(
        F.col("symbol").isNotNull()
        & (F.col("symbol") != "")
        & F.col("observed_at").isNotNull()
        & is_valid_price(F.col("price_usd"))
    )


def dedup_ticks(ticks: DataFrame) -> DataFrame:
    """One quote per ``(symbol, observed_at)`` from the raw feed.

    A single hash aggregation keyed by coin and second picks the row with the
    greatest ``(ingested_at, price_usd, tick_id)``. Redelivered copies are
    equal in every column, so they collapse inside the same maximum, and the
    map-side partial aggregation keeps a hot coin from overloading one task.
    """
    winner = F.max(F.struct("ingested_at", "price_usd", "tick_id", "volume_usd")).alias("_w")
    return (
        clean_ticks(ticks)
        .groupBy("symbol", "observed_at")
        .agg(winner)
        .select(
            F.col("_w.tick_id").alias("tick_id"),
            "symbol",
            "observed_at",
            F.col("_w.price_usd").alias("price_usd"),
            F.col("_w.volume_usd").alias("volume_usd"),
            F.col("_w.ingested_at").alias("ingested_at"),
        )
    )


def latest_price_per_coin(quotes: DataFrame) -> DataFrame:
    """Latest quote of every coin: ``symbol, price_usd, observed_at``."""
    return (
        quotes.groupBy("symbol")
        .agg(F.max(F.struct("observed_at", "price_usd")).alias("_w"))
        .select("symbol", F.col("_w.price_usd").alias("price_usd"), F.col("_w.observed_at").alias("observed_at"))
    )


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """Each ``tick_id`` once (copies are equal in every column)."""
    return ticks.dropDuplicates(["tick_id"])


def conflicting_observations(ticks: DataFrame) -> DataFrame:
    """Coin-seconds delivered with at least two distinct prices.

    Works on cleaned rows before one row per key is chosen; ``tick_id``
    copies count once through the distinct counts.
    """
    return (
        clean_ticks(ticks)
        .groupBy("symbol", "observed_at")
        .agg(
            F.countDistinct("tick_id").alias("n_ticks"),
            F.countDistinct("price_usd").alias("n_prices"),
            F.min("price_usd").alias("min_price"),
            F.max("price_usd").alias("max_price"),
        )
        .where(F.col("n_prices") >= 2)
    )


def symbol_variants(ticks: DataFrame) -> DataFrame:
    """Raw spellings of ids that collapse to the same id after normalizing.

    One row per raw value whose normalized id has at least two distinct raw
    spellings, with the number of distinct ``tick_id`` values it carries.
    """
    per_raw = (
        ticks.where(F.col("symbol").isNotNull())
        .withColumn("norm", normalize_symbol(F.col("symbol")))
        .where(F.col("norm") != "")
        .groupBy("norm", "symbol")
        .agg(F.countDistinct("tick_id").alias("ticks"))
    )
    shared = per_raw.groupBy("norm").agg(F.count(F.lit(1)).alias("_spellings")).where(F.col("_spellings") >= 2)
    return per_raw.join(shared.select("norm"), "norm", "left_semi").select(
        F.col("norm").alias("symbol"), F.col("symbol").alias("raw_symbol"), "ticks"
    )


def unknown_symbols(ticks: DataFrame, coins: DataFrame) -> DataFrame:
    """Normalized feed ids that match no listed ``coin_id`` exactly.

    The feed is reduced to one row per id (map-side partial aggregation)
    before it meets the coin list, so a busy id never lands whole in one
    join task.
    """
    per_id = (
        ticks.where(F.col("symbol").isNotNull())
        .withColumn("symbol", normalize_symbol(F.col("symbol")))
        .where(F.col("symbol") != "")
        .groupBy("symbol")
        .agg(
            F.countDistinct("tick_id").alias("ticks"),
            F.min("observed_at").alias("first_seen"),
            F.max("observed_at").alias("last_seen"),
        )
    )
    return per_id.join(coins.select(F.col("coin_id").alias("symbol")), "symbol", "left_anti")


def hash_coin_keys(ticks: DataFrame) -> DataFrame:
    """Business key of every distinct raw id the feed sends, exactly as stored."""
    return (
        ticks.where(F.col("symbol").isNotNull())
        .select("symbol")
        .distinct()
        .withColumn("h_crypto_hash_key", business_key(F.col("symbol")))
    )


def late_arrival_profile(ticks: DataFrame) -> DataFrame:
    """How late ticks arrive, per UTC observation day and lateness band."""
    lateness_us = F.unix_micros("ingested_at") - F.unix_micros("observed_at")
    bucket = (
        F.when(lateness_us < 60_000_000, "lt_1m")
        .when(lateness_us < 3_600_000_000, "1m_1h")
        .when(lateness_us < 86_400_000_000, "1h_24h")
        .otherwise("ge_24h")
    )
    return (
        distinct_ticks(ticks.where(F.col("observed_at").isNotNull()))
        .select(
            utc_date(F.col("observed_at")).alias("day"),
            bucket.alias("bucket"),
            F.floor(lateness_us / F.lit(1_000_000)).cast("bigint").alias("lateness_s"),
        )
        .groupBy("day", "bucket")
        .agg(F.count(F.lit(1)).alias("ticks"), F.max("lateness_s").alias("max_lateness_s"))
    )


def lateness_seconds(ticks: DataFrame) -> DataFrame:
    """Add ``lateness_s``: arrival minus observation in whole seconds (floor)."""
    return ticks.withColumn("lateness_s", whole_seconds(F.col("ingested_at"), F.col("observed_at")))
