"""Structured Streaming jobs for the tick feed and arriving snapshot files.

Sinks are written from ``foreachBatch`` so each micro-batch can be made
idempotent: appends skip keys already stored, per-batch outputs overwrite
their own folder, and upserts rewrite only the partitions they touch. A
micro-batch replayed after a failure therefore leaves the same tables, and
with the source offsets kept in the checkpoint every file or tick is
processed once across restarts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricevault.functions.timeutil import MICROS_PER_HOUR, bucket_index, utc_date, whole_seconds
from pricevault.operators import reshape, vault
from pricevault.operators.analytics import hourly_ohlc_bars
from pricevault.operators.ticks import clean_ticks
from pricevault.operators.validate import earliest_landed_quotes, parse_entries, with_entry_array
from pricevault.plans.store import VaultStore
from pricevault.sinks.files import (
    VersionedDataset,
    append_parquet,
    only_new,
    overwrite_parquet,
    read_if_exists,
    replace_partitions,
)
from pricevault.sources.snapshots import prefer_local, with_path_parts

def hour_index(ts: Column) -> Column:
    return bucket_index(ts, MICROS_PER_HOUR)


#: Ticks that arrive later than this after their observation are not live.
LATE_S = 3600
TICK_COLUMNS = ("tick_id", "symbol", "observed_at", "price_usd", "volume_usd", "source", "ingested_at")


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _new_ticks(batch: DataFrame, target: str) -> DataFrame:
    """Each ``tick_id`` of the batch once, minus those the target already holds.

    Copies of a tick share ``ingested_at``, so only the target partitions of
    the batch's ingest dates are consulted.
    """
    rows = batch.dropDuplicates(["tick_id"]).withColumn("ingest_date", utc_date(F.col("ingested_at")))
    stored = read_if_exists(batch.sparkSession, target)
    if stored is None:
        return rows
    dates = rows.select("ingest_date").distinct()
    seen = stored.join(F.broadcast(dates), "ingest_date", "left_semi").select("tick_id", "ingest_date")
    return rows.join(seen, ["tick_id", "ingest_date"], "left_anti")


def start_dedup_ticks(ticks: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each delivered tick once to ``target`` (partitioned by ingest date)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_parquet(_new_ticks(batch.select(*TICK_COLUMNS), target), target, partition_by=("ingest_date",))

    return _start(ticks, handle, checkpoint, available_now, "dedup_ticks")


def start_late_tick_quarantine(
    ticks: DataFrame, main: str, quarantine: str, checkpoint: str, max_lateness_s: int = LATE_S, available_now: bool = True
) -> StreamingQuery:
    """Route ticks arriving more than ``max_lateness_s`` late, or without a time, to quarantine.

    The decision depends on the row alone. Each ``tick_id`` is written once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*TICK_COLUMNS).withColumn(
            "lateness_s", whole_seconds(F.col("ingested_at"), F.col("observed_at"))
        )
        late = F.col("lateness_s").isNull() | (F.col("lateness_s") > max_lateness_s)
        rows = rows.persist()
        append_parquet(_new_ticks(rows.where(late), quarantine), quarantine, partition_by=("ingest_date",))
        append_parquet(_new_ticks(rows.where(~late), main), main, partition_by=("ingest_date",))
        rows.unpersist()

    return _start(ticks, handle, checkpoint, available_now, "late_tick_quarantine")


def start_latest_prices(ticks: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running latest price per coin, published as a new table version after every batch.

    State holds one row per coin: the tick with the greatest observed_at,
    then ingested_at, then price, so a late older tick never wins.
    """
    latest = (
        clean_ticks(ticks)
        .groupBy("symbol")
        .agg(F.max(F.struct("observed_at", "ingested_at", "price_usd")).alias("_w"))
        .select("symbol", F.col("_w.price_usd").alias("price_usd"), F.col("_w.observed_at").alias("observed_at"))
    )
    table = VersionedDataset(ticks.sparkSession, target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch)

    writer = (
        latest.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .queryName("latest_prices")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def silences(signs: DataFrame, clock: Column, max_silence_s: int) -> DataFrame:
    """``symbol, silent_since`` of every silence that ``clock`` has seen last longer than ``max_silence_s``.

    ``signs`` has ``symbol, first_at, last_at``: the first and last sign of life of a
    stretch without silences, such as a time bucket of that length.
    """
    limit = F.lit(max_silence_s * 1_000_000)
    following = F.lead("first_at").over(Window.partitionBy("symbol").orderBy("first_at"))
    over = F.unix_micros(F.coalesce("_next", clock)) - F.unix_micros("last_at") > limit
    return signs.withColumn("_next", following).where(over).select("symbol", F.col("last_at").alias("silent_since"))


def start_silence_alerts(
    ticks: DataFrame, alerts: str, state: str, checkpoint: str, max_silence_s: int = 3600, available_now: bool = True
) -> StreamingQuery:
    """Raise one alert for each time that a coin of the live feed stays silent for more than ``max_silence_s``.

    Usable ticks that arrive in time are signs of life. An alert is raised as soon
    as any tick shows that the time is over, while the coin is still silent.
    Micro-batches must come in order of arrival; within one, order does not
    matter. State is each coin's last sign of life and the latest arrival. A
    batch reads the state of the one before, so a replayed batch changes nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        in_time = whole_seconds(F.col("ingested_at"), F.col("observed_at")) <= LATE_S
        bucket = bucket_index(F.col("ingested_at"), max_silence_s * 1_000_000)
        ends = [F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at")]
        signs = clean_ticks(batch).where(in_time).groupBy("symbol", bucket.alias("bucket")).agg(*ends).drop("bucket")
        # The latest arrival of any tick is kept as that of a coin without a name.
        signs = signs.unionByName(batch.agg(*ends).where("last_at IS NOT NULL").withColumn("symbol", F.lit("")))
        before = read_if_exists(spark, f"{state}/{batch_id - 1}")
        if before is not None:
            signs = signs.unionByName(before)
        overwrite_parquet(signs, f"{state}_signs/{batch_id}")
        signs = spark.read.parquet(f"{state}_signs/{batch_id}")
        clock = F.lit(signs.where("symbol = ''").agg(F.max(F.unix_micros("last_at"))).first()[0]).cast("long")
        found = silences(signs.where("symbol <> ''"), F.timestamp_micros(clock), max_silence_s)
        new = only_new(found, read_if_exists(spark, alerts), ["symbol", "silent_since"])
        alert_at = F.timestamp_micros(F.unix_micros("silent_since") + max_silence_s * 1_000_000)
        overwrite_parquet(new.withColumn("alert_at", alert_at), f"{state}_alerts/{batch_id}")
        append_parquet(spark.read.parquet(f"{state}_alerts/{batch_id}"), alerts)
        last = signs.groupBy("symbol").agg(F.max("last_at").alias("first_at"), F.max("last_at").alias("last_at"))
        overwrite_parquet(last, f"{state}/{batch_id}")

    return _start(ticks, handle, checkpoint, available_now, "silence_alerts")


def start_hourly_ohlc(
    ticks: DataFrame, quotes_store: str, bars: str, staging: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Hourly bars kept current from the feed, also for ticks days late.

    Each micro-batch appends its cleaned ticks to its own folder of an
    append-only store (partitioned by observation date, few files per date
    and batch, rewritten as a whole if the batch is replayed; micro-batches
    are bounded by the source's per-trigger limits). Only the coin-hours the batch touched are then
    recomputed: their stored ticks are read back (pruned to the touched
    dates), resolved to one quote per coin and second with the cleaning
    order, and turned into bars that replace the old ones in the bars table,
    whose day partitions hold one small row per coin and hour.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cleaned = (
            clean_ticks(batch)
            .select("tick_id", "symbol", "observed_at", "price_usd", "volume_usd", "ingested_at")
            .withColumn("obs_hour", hour_index(F.col("observed_at")))
            .withColumn("obs_date", utc_date(F.col("observed_at")))
        )
        overwrite_parquet(cleaned, f"{quotes_store}/batch={batch_id}", partition_by=("obs_date",))
        written = spark.read.schema(cleaned.schema).parquet(f"{quotes_store}/batch={batch_id}")
        if written.isEmpty():  # no usable tick, so no bar changes
            return
        overwrite_parquet(written.select("symbol", "obs_hour", "obs_date").distinct(), f"{staging}/{batch_id}/touched")
        touched = spark.read.parquet(f"{staging}/{batch_id}/touched")
        dates = touched.select("obs_date").distinct()
        stored = (
            spark.read.parquet(quotes_store)
            .join(F.broadcast(dates), "obs_date", "left_semi")
            .join(touched.select("symbol", "obs_hour"), ["symbol", "obs_hour"], "left_semi")
        )
        winners = stored.groupBy("symbol", "observed_at").agg(
            F.max(F.struct("ingested_at", "price_usd", "tick_id", "volume_usd")).alias("_w")
        ).select("symbol", "observed_at", F.col("_w.price_usd").alias("price_usd"), F.col("_w.volume_usd").alias("volume_usd"))
        fresh = hourly_ohlc_bars(winners).withColumn("bar_date", utc_date(F.col("hour")))
        old = read_if_exists(spark, bars)
        if old is not None:
            kept = old.join(F.broadcast(dates.select(F.col("obs_date").alias("bar_date"))), "bar_date", "left_semi").join(
                fresh.select("symbol", "hour"), ["symbol", "hour"], "left_anti"
            )
            fresh = kept.unionByName(fresh)
        overwrite_parquet(fresh, f"{staging}/{batch_id}/bars")
        replace_partitions(spark.read.parquet(f"{staging}/{batch_id}/bars"), bars, ("bar_date",))

    return _start(ticks, handle, checkpoint, available_now, "hourly_ohlc")


def start_validate_snapshots(
    files: DataFrame, quotes_sink: str, rejects_sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Validate each arriving file on its own; quotes and rejects go to separate sinks.

    Every batch writes its own folder in each sink, so a replayed batch
    replaces its earlier output instead of adding to it. Each sink parses the
    files anew: kept entries would each hold a copy of their whole file.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = with_entry_array(with_path_parts(batch))
        cols = ["path", "observed_at", "symbol", "price_usd", "reason"]
        quotes = F.filter("_entries", lambda e: e["reason"].isNull())
        overwrite_parquet(files.select("path", "observed_at", F.inline(quotes)).select(*cols), f"{quotes_sink}/batch_id={batch_id}")
        rejected = F.filter("_entries", lambda e: e["reason"].isNotNull())
        rejects = files.select("path", "observed_at", F.col("content").alias("payload"), F.inline(rejected))
        overwrite_parquet(rejects.select(*cols, "payload"), f"{rejects_sink}/batch_id={batch_id}")

    return _start(files, handle, checkpoint, available_now, "validate_snapshots")


def start_ticker_prices(
    files: DataFrame, coins: DataFrame, target: str, checkpoint: str, processed_at: Column | None = None, available_now: bool = True
) -> StreamingQuery:
    """Ticker prices of arriving snapshot files, kept current in the warehouse table.

    The parsed entries of every file are kept in ``<target>_files``, by
    observation date. After each micro-batch the dates that it touched are
    made anew from all their files, so a bronze copy replaces what its mirror
    copy gave, in whatever order they land. Read the table with
    :func:`read_ticker_prices`.
    """
    mapping = coins.where(F.col("ticker_feed") & F.col("ticker").isNotNull()).select("coin_id", "ticker")
    stamp = processed_at if processed_at is not None else F.current_timestamp()

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = with_entry_array(with_path_parts(batch)).select(
            "store", "file_key", "observed_at", "_entries", utc_date(F.col("observed_at")).alias("obs_date")
        )
        own = f"{target}_files/batch={batch_id}"
        overwrite_parquet(parsed, own, partition_by=("obs_date",))
        dates = spark.read.schema(parsed.schema).parquet(own).select("obs_date").distinct()
        stored = spark.read.schema(parsed.schema).parquet(f"{target}_files")
        files = stored.join(F.broadcast(dates), stored["obs_date"].eqNullSafe(dates["obs_date"]), "left_semi")
        rows = reshape.ticker_rows_of_entries(prefer_local(files), mapping).select(
            "symbol", "observed_at", "price", stamp.alias("processed_at"), utc_date(F.col("observed_at")).alias("obs_date")
        )
        # A row without a ticker stands for each date, so that a date whose files all became unreadable is replaced too.
        rows = rows.unionByName(dates, allowMissingColumns=True)
        overwrite_parquet(rows, f"{target}_staging/{batch_id}")
        fresh = spark.read.parquet(f"{target}_staging/{batch_id}")
        replace_partitions(fresh, target, ("obs_date",))

    return _start(files, handle, checkpoint, available_now, "ticker_prices")


def read_ticker_prices(spark: SparkSession, target: str) -> DataFrame:
    """The warehouse table that :func:`start_ticker_prices` keeps."""
    schema = "symbol string, observed_at timestamp, price double, processed_at timestamp, obs_date date"
    return spark.read.schema(schema).parquet(target).where("symbol IS NOT NULL").drop("obs_date")


def start_vault_satellite(
    files: DataFrame, store: VaultStore, staging: str, checkpoint: str,
    record_source: str = vault.DEFAULT_SOURCE, available_now: bool = True,
) -> StreamingQuery:
    """Load arriving snapshot files into the hub and satellite, each observation once.

    Within a batch the earliest-landed file holding a quote wins; rows once
    appended never change. Hub keys are appended before satellite rows, and
    both appends skip what is stored, so a replayed batch adds nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        quotes = earliest_landed_quotes(parse_entries(with_path_parts(batch)))
        overwrite_parquet(quotes, f"{staging}/{batch_id}/quotes")
        quotes = spark.read.parquet(f"{staging}/{batch_id}/quotes")
        new_hub = vault.new_hub_rows(quotes, store.read_hub(spark), record_source)
        overwrite_parquet(new_hub, f"{staging}/{batch_id}/hub")
        store.append_hub(spark.read.parquet(f"{staging}/{batch_id}/hub"))
        new_sat = vault.new_satellite_rows(quotes, store.read_satellite(spark), F.current_timestamp(), record_source)
        overwrite_parquet(new_sat, f"{staging}/{batch_id}/satellite")
        store.append_satellite(spark.read.parquet(f"{staging}/{batch_id}/satellite"))

    return _start(files, handle, checkpoint, available_now, "vault_satellite")


__all__ = [
    "start_dedup_ticks",
    "start_late_tick_quarantine",
    "start_latest_prices",
    "start_silence_alerts",
    "start_hourly_ohlc",
    "start_validate_snapshots",
    "start_ticker_prices",
    "read_ticker_prices",
    "start_vault_satellite",
]
