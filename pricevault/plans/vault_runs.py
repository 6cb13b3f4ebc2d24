"""Runnable queries over the stored vault hub and satellite."""

from pyspark.sql import DataFrame, SparkSession

from pricevault.functions.timeutil import utc_timestamp
from pricevault.operators import quality as Q
from pricevault.operators import vault as V
from pricevault.operators.ticks import clean_ticks
from pricevault.plans import inputs as I
from pricevault.sinks.files import VersionedDataset, overwrite_parquet
from pricevault.plans.workspace import new_workspace

# Load time at which the as-of view is taken.
AS_OF = "2024-02-15 13:30:00"
# First and last UTC midnight of the point-in-time table.
PIT_FIRST_DAY = "2024-01-02"
PIT_LAST_DAY = "2024-04-01"


def gold_latest_from_vault(spark: SparkSession, base: str) -> DataFrame:
    """Gold from the whole stored vault, written over the gold table."""
    ws = new_workspace(spark, "gold_latest_from_vault")
    overwrite_parquet(V.gold_latest(I.hub(spark, base), I.satellite(spark, base)), f"{ws}/gold")
    return spark.read.parquet(f"{ws}/gold")


def prices_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Gold latest prices as the vault knew them at a past load time."""
    return V.gold_latest(I.hub(spark, base), I.satellite(spark, base), as_of=utc_timestamp(AS_OF))


def join_hub_satellite(spark: SparkSession, base: str) -> DataFrame:
    """Every satellite row attached to its hub row(s) by business key."""
    return V.join_hub_satellite(I.hub(spark, base), I.satellite(spark, base))


def vault_integrity_audit(spark: SparkSession, base: str) -> DataFrame:
    """Five consistency checks of the stored hub and satellite, zero when clean."""
    return V.integrity_audit(spark, I.hub(spark, base), I.satellite(spark, base))


def satellite_compaction(spark: SparkSession, base: str) -> DataFrame:
    """The compacted satellite, published as a new version of the table."""
    ws = new_workspace(spark, "satellite_compaction")
    table = VersionedDataset(spark, f"{ws}/satellite")
    table.replace(V.compact_satellite(I.satellite(spark, base)))
    return table.read()


def satellite_change_only(spark: SparkSession, base: str) -> DataFrame:
    """Satellite observations where a key's price changed (hash-diff change detection)."""
    return V.satellite_change_only(I.satellite(spark, base))


def satellite_end_dating(spark: SparkSession, base: str) -> DataFrame:
    """Validity interval of each price version, ended by the key's next change."""
    return V.satellite_end_dating(I.satellite(spark, base))


def point_in_time_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per hub key and UTC midnight, the observation in effect then."""
    return V.point_in_time_daily(I.hub(spark, base), I.satellite(spark, base), PIT_FIRST_DAY, PIT_LAST_DAY)


def hub_repair(spark: SparkSession, base: str) -> DataFrame:
    """A clean hub: one row per recomputed key with a lower-case id."""
    return V.repair_hub(I.hub(spark, base))


def hub_coin_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Listed coins missing from the hub and hub ids matching no listed coin."""
    return V.hub_coin_coverage(I.coins(spark, base), I.hub(spark, base))


def satellite_load_growth(spark: SparkSession, base: str) -> DataFrame:
    """Per load run: rows, rows without time, new observations and repeated history."""
    return V.load_growth(I.satellite(spark, base))


def hub_from_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Hub rows for every cleaned id of the tick feed."""
    return V.hub_from_symbols(clean_ticks(I.ticks(spark, base)))


def ticker_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Tickers claimed by two or more listed coins."""
    return Q.ticker_collisions(I.coins(spark, base))


def gold_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Per load run, the coins whose published gold price changed."""
    return V.gold_change_log(I.hub(spark, base), I.satellite(spark, base))


def vault_key_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Per hub key, the latest observation, when it was first loaded, and whether history stopped."""
    return V.key_freshness(I.hub(spark, base), I.satellite(spark, base), stale_hours=48)
