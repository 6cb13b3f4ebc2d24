"""Inputs shared by the runnable queries: stored tables and derived quote sets."""

from pyspark.sql import DataFrame, SparkSession

from pricevault.operators.ticks import dedup_ticks
from pricevault.operators.validate import parse_entries
from pricevault.sources.snapshots import preferred_copies
from pricevault.sources.tables import read_table


def ticks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "price_ticks")


def quotes(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned tick quotes: one per coin and second."""
    return dedup_ticks(ticks(spark, base))


def files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "snapshot_files")


def preferred(spark: SparkSession, base: str) -> DataFrame:
    """One stored copy per snapshot, bronze preferred."""
    return preferred_copies(files(spark, base))


def entries(spark: SparkSession, base: str) -> DataFrame:
    """Validated rows of the preferred copies, with file columns kept."""
    return parse_entries(preferred(spark, base))


def coins(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "coins")


def hub(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "hub_coins")


def satellite(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sat_prices")
