"""Writers for Parquet and JSON Lines datasets and catalog tables.

Appends are made repeatable by anti-joining the batch against what a
dataset already holds on its key columns; replacements that must be atomic
write a new version folder and publish it in a version log only after the
data commit succeeded.
"""

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether a dataset folder exists, via the Hadoop file system of the path.

    None when the file system cannot be reached from this client.
    """
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))
    except Exception:
        return None


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    """Read a dataset, or None when nothing has been written there yet."""
    if path_exists(spark, path) is False:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "json":
        reader = reader.option("timeZone", "UTC")
    try:
        df = reader.load(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows dealt by their partition values, so that tasks don't each write a file for every value.

    Spark splits a large value among tasks and joins small ones at run time.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a Parquet dataset (hub rebuilds, gold, staging folders)."""
    writer = _by_partition(df, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add rows to a Parquet dataset, creating it on first use; keeps duplicates."""
    writer = _by_partition(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic overwrite)."""
    (
        _by_partition(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def only_new(batch: DataFrame, stored: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key matches no stored row (null keys never match)."""
    if stored is None:
        return batch
    existing = stored.select(*keys)
    for k in keys:
        existing = existing.where(F.col(k).isNotNull())
    return batch.join(existing, list(keys), "left_anti")


def write_json_lines(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "append") -> None:
    """Write JSON Lines with UTC time stamps to the microsecond, optionally partitioned."""
    writer = _by_partition(df, partition_by).write.mode(mode)
    writer = writer.option("timeZone", "UTC").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def replace_table(spark: SparkSession, df: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Create the namespace if needed, then create or replace a catalog table."""
    parts = table.split(".")
    if len(parts) > 1:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {'.'.join(parts[:-1])}")
    df.write.format(fmt).mode("overwrite").saveAsTable(table)


def append_table(df: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Append to a catalog table, creating it on first use."""
    df.write.format(fmt).mode("append").saveAsTable(table)


class VersionedDataset:
    """A dataset replaced as a whole, atomically for its readers.

    Each replacement writes a new version folder; a one-row entry in the
    version log publishes it only after its data committed. Readers take the
    newest published version, so a failed replacement leaves the previous
    version current.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/versions_log"

    def current_path(self) -> str | None:
        log = read_if_exists(self.spark, self.log, "json", "version long, path string")
        if log is None:
            return None
        row = log.orderBy(F.col("version").desc()).select("path").first()
        return None if row is None else row["path"]

    def read(self) -> DataFrame | None:
        path = self.current_path()
        return None if path is None else self.spark.read.parquet(path)

    def replace(self, df: DataFrame) -> str:
        version = time.time_ns()
        path = f"{self.root}/v{version}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        entry = self.spark.createDataFrame([(version, path)], "version long, path string")
        entry.coalesce(1).write.mode("append").json(self.log)
        return path
