"""Silence alerts of the live feed against a plain statement, in one run and across restarts."""

import pytest
from pyspark.sql import functions as F

from pricevault.streaming import jobs as streams
from pricevault.streaming.sources import file_stream
from tests.compare import duck

PLAIN = r"""
WITH life AS (
    SELECT DISTINCT lower(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, ingested_at AS a
    FROM price_ticks
    WHERE observed_at IS NOT NULL AND isfinite(price_usd) AND price_usd >= 0
      AND floor((epoch_us(ingested_at) - epoch_us(observed_at)) / 1000000) <= 3600
), gaps AS (SELECT symbol, a, lead(a) OVER (PARTITION BY symbol ORDER BY a) AS b FROM life WHERE symbol <> '')
SELECT symbol, a AS silent_since, a + INTERVAL 1 HOUR AS alert_at FROM gaps
WHERE coalesce(b, (SELECT max(ingested_at) FROM price_ticks)) > a + INTERVAL 1 HOUR
"""


@pytest.mark.parametrize("parts", [1, 3])
def test_one_alert_for_each_silence(spark, data_root, tmp_path, parts):
    base = f"{data_root}/odd"
    expected = {(s, a.timestamp(), b.timestamp()) for s, a, b in duck(base).execute(PLAIN).fetchall()}
    ticks = spark.read.parquet(f"{base}/price_ticks.parquet")
    cuts = ["2024-01-01", "2024-01-31 12:34:56", "2024-03-01", "2030-01-01"] if parts == 3 else ["2024-01-01", "2030-01-01"]
    for start, end in zip(cuts, cuts[1:], strict=False):
        ticks.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < end)).write.mode("append").parquet(f"{tmp_path}/in")
        for _ in range(2):  # the second run finds nothing new
            source = file_stream(spark, f"{tmp_path}/in", ticks.schema)
            query = streams.start_silence_alerts(source, f"{tmp_path}/alerts", f"{tmp_path}/state", f"{tmp_path}/checkpoint")
            query.awaitTermination()
    rows = spark.read.parquet(f"{tmp_path}/alerts").select("symbol", "silent_since", "alert_at")
    got = [(r[0], r[1], r[2]) for r in rows.select("symbol", F.unix_micros("silent_since") / 1e6, F.unix_micros("alert_at") / 1e6).collect()]
    assert len(got) == len(expected) > 0
    assert {(s, round(a, 6), round(b, 6)) for s, a, b in got} == {(s, round(a, 6), round(b, 6)) for s, a, b in expected}
