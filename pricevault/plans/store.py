"""Locations of the vault's hub, satellite and gold tables.

A vault is read as the union of stored tables (``seed_*``, never written) and
the folders this deployment appends to. Appended satellite rows are
partitioned by ``capture_date``, the UTC date of ``observed_at``, so loads of a
date range prune the stored side.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.functions.timeutil import utc_date
from pricevault.operators.vault import HUB_COLUMNS, SAT_COLUMNS
from pricevault.sinks.files import append_parquet, read_if_exists

HUB_SCHEMA = "h_crypto_hash_key string, symbol string, record_source string"
SAT_SCHEMA = (
    "h_crypto_hash_key string, price_usd double, load_date timestamp, record_source string, observed_at timestamp"
)


@dataclass
class VaultStore:
    hub: str
    satellite: str
    gold: str
    quarantine: str | None = None
    seed_hub: tuple[str, ...] = field(default_factory=tuple)
    seed_satellite: tuple[str, ...] = field(default_factory=tuple)

    def read_hub(self, spark: SparkSession) -> DataFrame:
        parts = [spark.read.parquet(p).select(*HUB_COLUMNS) for p in self.seed_hub]
        own = read_if_exists(spark, self.hub)
        if own is not None:
            parts.append(own.select(*HUB_COLUMNS))
        return _union(spark, parts, HUB_SCHEMA)

    def read_satellite(self, spark: SparkSession, capture_dates: DataFrame | None = None) -> DataFrame:
        """The stored satellite; with ``capture_dates`` the appended part is read
        only for those dates (a semi join on the partition column, which Spark
        turns into partition pruning) and for rows without a time."""
        parts = [spark.read.parquet(p).select(*SAT_COLUMNS) for p in self.seed_satellite]
        own = read_if_exists(spark, self.satellite, schema=f"{SAT_SCHEMA}, capture_date date")
        if own is not None:
            if capture_dates is not None:
                undated = own.where(F.col("capture_date").isNull())
                own = own.join(F.broadcast(capture_dates), "capture_date", "left_semi").unionByName(undated)
            parts.append(own.select(*SAT_COLUMNS))
        return _union(spark, parts, SAT_SCHEMA)

    def append_hub(self, rows: DataFrame) -> None:
        append_parquet(rows.select(*HUB_COLUMNS), self.hub)

    def append_satellite(self, rows: DataFrame) -> None:
        dated = rows.select(*SAT_COLUMNS).withColumn("capture_date", utc_date(F.col("observed_at")))
        append_parquet(dated, self.satellite, partition_by=("capture_date",))


def _union(spark: SparkSession, parts: list[DataFrame], schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
