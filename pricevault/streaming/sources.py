"""Streaming readers for stored tables and landing folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    name_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` (matching ``name_glob``), as a stream.

    Files are taken oldest first; each file is processed once across
    restarts, tracked by the query's checkpoint.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_schema(spark: SparkSession, path: str) -> StructType:
    """Schema of a stored Parquet table (streams need it up front)."""
    return spark.read.parquet(path).schema
