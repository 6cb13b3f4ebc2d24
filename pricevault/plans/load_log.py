"""Which daily loads a job has completed, so that its next program run goes on from there."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.functions.timeutil import next_daily_run
from pricevault.sinks.files import append_parquet, read_if_exists


class LoadLog:
    """The load times of completed runs, in a folder that lasts between them.

    A run writes its entry after all its tables. One that broke off left none,
    so the next run covers the same arrivals again; what is stored already is
    skipped then.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def due(self, arrivals: DataFrame, arrived_at: str, until: Column | None = None) -> DataFrame:
        """Arrivals that no completed load has read, with ``load_date``: the first daily load that reads them.

        ``until`` is the time of the last load to run; by default, loads go on until all arrivals are read.
        """
        rows = arrivals.withColumn("load_date", next_daily_run(F.col(arrived_at)))
        if until is not None:
            rows = rows.where(F.col("load_date") <= until).where(F.col(arrived_at) <= until)
        last = self.last()
        if last is not None:
            rows = rows.where(F.col(arrived_at) > F.timestamp_micros(F.lit(last)))
        return rows

    def last(self) -> int | None:
        """Time of the last completed load in microseconds since 1970, or None."""
        entries = read_if_exists(self.spark, self.path, schema="load_us long")
        return None if entries is None else entries.agg(F.max("load_us")).first()[0]

    def complete(self, loads: DataFrame) -> None:
        """Note the latest ``load_date`` of ``loads`` as completed; no loads change nothing."""
        done = loads.agg(F.max(F.unix_micros("load_date")).alias("load_us")).where("load_us IS NOT NULL")
        append_parquet(done, self.path)
