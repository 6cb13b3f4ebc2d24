"""Stored tables of a warehouse folder, one Parquet dataset per table."""

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Location of a stored table inside a warehouse folder."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table; the schema comes from the Parquet footers."""
    return spark.read.parquet(table_path(base, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset (the hub, the satellite, gold or a staging folder)."""
    return spark.read.parquet(path)
