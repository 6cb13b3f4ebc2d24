"""Streams equal their batch counterparts, also when stopped and resumed."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricevault.operators import analytics, ticks as T
from pricevault.operators.ticks import dedup_ticks
from pricevault.plans.workspace import new_workspace
from pricevault.sinks.files import VersionedDataset
from pricevault.streaming import jobs as SJ
from pricevault.streaming.sources import file_stream
from tests import brute_snapshots as B
from tests.compare import assert_same, assert_same_multiset


def _parts(table, order_col, parts):
    """Split ``table`` into ``parts`` frames in arrival order (nulls kept as nulls)."""
    from pyspark.sql import Window

    n = table.count()
    ranked = table.withColumn("_rn", F.row_number().over(Window.orderBy(order_col, *table.columns[:1])))
    tagged = ranked.withColumn("_part", F.floor((F.col("_rn") - 1) * parts / n)).cache()
    return [tagged.where(F.col("_part") == k).drop("_rn", "_part") for k in range(parts)]


def _run_in_two_stops(spark, table, order_col, start, parts=4):
    """Feed the first half of the parts, stop, feed the rest, resume."""
    ws = new_workspace(spark, "test_stream")
    landing = f"{ws}/landing"
    chunks = _parts(table, order_col, parts)
    schema = table.schema
    half = parts // 2
    for k, chunk in enumerate(chunks[:half]):
        chunk.coalesce(1).write.parquet(f"{landing}/part{k:03d}")
    q = start(file_stream(spark, f"{landing}/*", schema, name_glob="*.parquet", max_files_per_trigger=1), ws)
    q.awaitTermination()
    assert q.exception() is None
    for k, chunk in enumerate(chunks[half:], start=half):
        chunk.coalesce(1).write.parquet(f"{landing}/part{k:03d}")
    q = start(file_stream(spark, f"{landing}/*", schema, name_glob="*.parquet", max_files_per_trigger=1), ws)
    q.awaitTermination()
    assert q.exception() is None
    return ws


@pytest.fixture(scope="module")
def ticks(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/price_ticks.parquet")


@pytest.fixture(scope="module")
def files(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/snapshot_files.parquet")


def test_stream_dedup_ticks(spark, ticks):
    ws = _run_in_two_stops(spark, ticks, "ingested_at", lambda s, ws: SJ.start_dedup_ticks(s, f"{ws}/t", f"{ws}/ck"))
    got = spark.read.parquet(f"{ws}/t").select(*SJ.TICK_COLUMNS).toPandas()
    expected = T.distinct_ticks(ticks).toPandas()
    assert_same(got, expected, ["tick_id"])


def test_stream_late_quarantine(spark, ticks):
    ws = _run_in_two_stops(
        spark, ticks, "ingested_at", lambda s, ws: SJ.start_late_tick_quarantine(s, f"{ws}/main", f"{ws}/q", f"{ws}/ck")
    )
    got = spark.read.parquet(f"{ws}/q").select("tick_id", "symbol", "observed_at", "ingested_at", "lateness_s").toPandas()
    e = T.lateness_seconds(T.distinct_ticks(ticks)).where(F.col("lateness_s").isNull() | (F.col("lateness_s") > 3600))
    assert_same(got, e.select("tick_id", "symbol", "observed_at", "ingested_at", "lateness_s").toPandas(), ["tick_id"])
    main = spark.read.parquet(f"{ws}/main").count()
    assert main + len(got) == T.distinct_ticks(ticks).count()


def test_stream_latest_prices(spark, ticks):
    ws = _run_in_two_stops(spark, ticks, "ingested_at", lambda s, ws: SJ.start_latest_prices(s, f"{ws}/latest", f"{ws}/ck"))
    got = VersionedDataset(spark, f"{ws}/latest").read().toPandas()
    expected = T.latest_price_per_coin(dedup_ticks(ticks)).toPandas()
    assert_same(got, expected, ["symbol"])


def test_stream_hourly_ohlc(spark, ticks):
    ws = _run_in_two_stops(
        spark, ticks, "ingested_at",
        lambda s, ws: SJ.start_hourly_ohlc(s, f"{ws}/quotes", f"{ws}/bars", f"{ws}/staging", f"{ws}/ck"),
        parts=5,
    )
    got = spark.read.parquet(f"{ws}/bars").drop("bar_date").toPandas()
    expected = analytics.hourly_ohlc_bars(dedup_ticks(ticks)).toPandas()
    assert_same(got, expected, ["symbol", "hour"])


def test_stream_validate_snapshots(spark, files):
    ws = _run_in_two_stops(
        spark, files, "landed_at", lambda s, ws: SJ.start_validate_snapshots(s, f"{ws}/q", f"{ws}/r", f"{ws}/ck")
    )
    cols = ["path", "observed_at", "symbol", "price_usd", "reason"]
    got = spark.read.parquet(f"{ws}/q").select(*cols).unionByName(spark.read.parquet(f"{ws}/r").select(*cols)).toPandas()
    pdf = files.toPandas()
    rows = []
    for rec in pdf.itertuples():
        for sym, p, r in B.entries(rec.content):
            rows.append((rec.path, B.observed_at(rec.path), sym, p, r))
    expected = pd.DataFrame(rows, columns=cols)
    got["symbol"] = got["symbol"].fillna("\u0000")
    expected["symbol"] = expected["symbol"].fillna("\u0000")
    assert_same(got, expected, ["path", "symbol"])


def test_validation_keeps_no_entries_in_memory(spark, files, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr(type(files), "persist", lambda df, *level: kept.append(df.columns) or df)
    files.limit(20).write.parquet(f"{tmp_path}/files")
    stream = file_stream(spark, f"{tmp_path}/files", files.schema)
    SJ.start_validate_snapshots(stream, f"{tmp_path}/q", f"{tmp_path}/r", f"{tmp_path}/ck").awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/q").count() > 0
    assert kept == []
