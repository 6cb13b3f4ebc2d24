"""Jobs that go on after a failed write or a batch without usable rows."""

from pyspark.sql import functions as F

from pricevault.plans import stream_runs
from pricevault.streaming import jobs as streams
from pricevault.streaming.sources import file_stream


def test_bars_go_on_after_a_batch_without_usable_ticks(spark, data_root, tmp_path):
    ticks = spark.read.parquet(f"{data_root}/sf0.001/price_ticks.parquet")
    landing, out = f"{tmp_path}/in", f"{tmp_path}/out"

    def run():
        source = file_stream(spark, landing, ticks.schema)
        query = streams.start_hourly_ohlc(source, f"{out}/quotes", f"{out}/bars", f"{out}/staging", f"{out}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None

    ticks.limit(5).withColumn("price_usd", F.lit(None).cast("double")).write.parquet(landing)
    run()
    ticks.write.mode("append").parquet(landing)
    run()
    assert spark.read.parquet(f"{out}/bars").count() > 0


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    spark.read.parquet(f"{base}/price_ticks.parquet").repartition(3).write.parquet(f"{tmp_path}/price_ticks.parquet")
    whole, parts = (stream_runs.stream_latest_prices(spark, b) for b in (base, str(tmp_path)))
    assert whole.count() > 0
    assert sorted(map(str, whole.collect())) == sorted(map(str, parts.collect()))
