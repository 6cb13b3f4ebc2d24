"""Runnable streaming jobs: each reads a stored table as a file stream.

A run starts the stream with an ``availableNow`` trigger over the stored
table's files, waits until everything available is processed, and returns
the target table read back. Checkpoints, staging and targets live in a fresh
workspace under the session's checkpoint folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.plans import inputs as I
from pricevault.plans.job_runs import RECORD_SOURCE, vault_store
from pricevault.plans.workspace import new_workspace
from pricevault.sinks.files import VersionedDataset, read_if_exists
from pricevault.sources.tables import table_path
from pricevault.streaming import jobs as SJ
from pricevault.streaming.sources import file_stream, table_schema

#: A micro-batch takes up to this many files.
MAX_FILES = 256


def _stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    path = table_path(base, name)
    # As a pattern the path may be a single file or a folder of part files.
    return file_stream(spark, f"{path}*", table_schema(spark, path), max_files_per_trigger=MAX_FILES)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_dedup_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Each delivered tick once, from the feed read as a stream."""
    ws = new_workspace(spark, "stream_dedup_ticks")
    _finish(SJ.start_dedup_ticks(_stream(spark, base, "price_ticks"), f"{ws}/ticks", f"{ws}/checkpoint"))
    return spark.read.parquet(f"{ws}/ticks").select(*SJ.TICK_COLUMNS)


def stream_late_tick_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Ticks arriving more than an hour late, or without a time, routed to quarantine."""
    ws = new_workspace(spark, "stream_late_tick_quarantine")
    _finish(SJ.start_late_tick_quarantine(_stream(spark, base, "price_ticks"), f"{ws}/ticks", f"{ws}/quarantine", f"{ws}/checkpoint"))
    quarantined = read_if_exists(spark, f"{ws}/quarantine")
    cols = ["tick_id", "symbol", "observed_at", "ingested_at", "lateness_s"]
    if quarantined is None:
        return spark.createDataFrame([], "tick_id bigint, symbol string, observed_at timestamp, ingested_at timestamp, lateness_s bigint")
    return quarantined.select(*cols)


def stream_latest_prices(spark: SparkSession, base: str) -> DataFrame:
    """Running latest price per coin from the feed read as a stream."""
    ws = new_workspace(spark, "stream_latest_prices")
    _finish(SJ.start_latest_prices(_stream(spark, base, "price_ticks"), f"{ws}/latest", f"{ws}/checkpoint"))
    return VersionedDataset(spark, f"{ws}/latest").read().select("symbol", "price_usd", "observed_at")


def stream_silence_alerts(spark: SparkSession, base: str) -> DataFrame:
    """One alert for each time that a coin of the feed was silent for more than an hour."""
    ws = new_workspace(spark, "stream_silence_alerts")
    _finish(SJ.start_silence_alerts(_stream(spark, base, "price_ticks"), f"{ws}/alerts", f"{ws}/state", f"{ws}/checkpoint"))
    return spark.read.parquet(f"{ws}/alerts")


def stream_hourly_ohlc(spark: SparkSession, base: str) -> DataFrame:
    """Hourly bars maintained from the feed read as a stream, including late ticks."""
    ws = new_workspace(spark, "stream_hourly_ohlc")
    _finish(
        SJ.start_hourly_ohlc(
            _stream(spark, base, "price_ticks"), f"{ws}/quotes", f"{ws}/bars", f"{ws}/staging", f"{ws}/checkpoint"
        )
    )
    return spark.read.parquet(f"{ws}/bars").select("symbol", "hour", "open", "high", "low", "close", "n", "volume")


def stream_validate_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Arriving snapshot files validated one by one into quote and reject sinks."""
    ws = new_workspace(spark, "stream_validate_snapshots")
    _finish(
        SJ.start_validate_snapshots(_stream(spark, base, "snapshot_files"), f"{ws}/quotes", f"{ws}/rejects", f"{ws}/checkpoint")
    )
    cols = ["path", "observed_at", "symbol", "price_usd", "reason"]
    parts = [read_if_exists(spark, f"{ws}/{sink}") for sink in ("quotes", "rejects")]
    parts = [p.select(*cols) for p in parts if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_ticker_prices(spark: SparkSession, base: str) -> DataFrame:
    """Ticker export kept current from arriving snapshot files."""
    ws = new_workspace(spark, "stream_ticker_prices")
    _finish(
        SJ.start_ticker_prices(
            _stream(spark, base, "snapshot_files"), I.coins(spark, base), f"{ws}/warehouse/prices", f"{ws}/checkpoint"
        )
    )
    return SJ.read_ticker_prices(spark, f"{ws}/warehouse/prices")


def stream_vault_satellite(spark: SparkSession, base: str) -> DataFrame:
    """Hub and satellite loaded from arriving snapshot files, each observation once."""
    ws = new_workspace(spark, "stream_vault_satellite")
    store = vault_store(base, ws)
    _finish(
        SJ.start_vault_satellite(
            _stream(spark, base, "snapshot_files"), store, f"{ws}/staging", f"{ws}/checkpoint", RECORD_SOURCE
        )
    )
    appended = read_if_exists(spark, store.satellite)
    cols = ["h_crypto_hash_key", "observed_at", "price_usd", "load_date", "record_source"]
    if appended is None:
        return spark.createDataFrame([], "h_crypto_hash_key string, observed_at timestamp, price_usd double, load_date timestamp, record_source string")
    return appended.select(*cols).withColumn("record_source", F.col("record_source"))
