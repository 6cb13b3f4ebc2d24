"""Bucketed windows equal whole-series windows, however the series is cut."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricevault.operators import analytics
from pricevault.operators.sequence import CONTEXT, bucket_window, own_rows, with_context
from tests.compare import assert_same


@pytest.fixture(scope="module")
def series(spark):
    # Prices made up for the test: one busy coin and two sparse ones with long gaps.
    rng = random.Random(5)
    rows = []
    t0 = dt.datetime(2024, 1, 1)
    for sym, n, spread in (("hot", 3000, 40), ("sparse", 60, 20000), ("single", 1, 1)):
        t = t0
        for _ in range(n):
            t += dt.timedelta(seconds=rng.randint(1, spread))
            rows.append((sym, t, round(rng.uniform(1, 100), 2)))
    return spark.createDataFrame(rows, "symbol string, observed_at timestamp, price_usd double")


@pytest.mark.parametrize("bucket_micros", [1_000_000, 60_000_000, 3_600_000_000])
@pytest.mark.parametrize("before,after", [(1, 0), (23, 0), (0, 1), (5, 3)])
def test_context_windows_are_exact(spark, series, bucket_micros, before, after):
    ctx = with_context(series, ["symbol"], "observed_at", before=before, after=after, cols=("price_usd",), bucket_micros=bucket_micros)
    w = bucket_window(["symbol"], "observed_at")
    got = own_rows(
        ctx.select(
            "symbol", "observed_at", CONTEXT, "_bucket",
            F.sum("price_usd").over(w.rowsBetween(-before, after)).alias("s"),
            F.count(F.lit(1)).over(w.rowsBetween(-before, after)).alias("c"),
        )
    ).toPandas()
    whole = Window.partitionBy("symbol").orderBy("observed_at").rowsBetween(-before, after)
    expected = series.select(
        "symbol", "observed_at", F.sum("price_usd").over(whole).alias("s"), F.count(F.lit(1)).over(whole).alias("c")
    ).toPandas()
    assert_same(got, expected, ["symbol", "observed_at"], rel=1e-12, abs_tol=1e-9)


LAST_24 = "OVER (PARTITION BY symbol ORDER BY observed_at ROWS 23 PRECEDING)"
WHOLE_SERIES = {
    "price_movement": f"SELECT symbol, observed_at, price_usd, change, ret, avg(price_usd) {LAST_24} FROM {{returns}}",
    "price_volatility": f"SELECT symbol, observed_at, stddev_samp(ret) {LAST_24} FROM {{returns}}",
}


@pytest.mark.parametrize("name", WHOLE_SERIES)
def test_trailing_windows_borrow_few_rows_of_quiet_coins(spark, monkeypatch, name):
    """A quote every two hours: the rows to sort stay close to the number of quotes."""
    quotes = spark.range(1000).selectExpr(
        "'quiet' symbol", "timestamp_seconds(1704067200 + id * 7200) observed_at", "double(id % 7) price_usd"
    )
    frames = []
    monkeypatch.setattr(analytics, "own_rows", lambda df: frames.append(df) or own_rows(df))
    assert getattr(analytics, name)(quotes).count() == 1000
    assert frames[0].count() < 1200


@pytest.mark.parametrize("name", WHOLE_SERIES)
def test_trailing_windows_keep_odd_quotes(spark, name):
    """Null ids, null and zero prices, a time before 1970 and gaps of months count as in a window over the whole series."""
    rows = spark.range(600).selectExpr(
        "element_at(array('a', 'b', null), int(id % 3) + 1) symbol",
        "timestamp_seconds(id * id * 400 - 5000000) observed_at",
        "CASE WHEN id % 11 = 0 THEN null WHEN id % 13 = 0 THEN 0D ELSE double(id * 37 % 101) END price_usd",
    )
    for quotes in (rows, rows.limit(0)):
        returns = spark.sql(
            "SELECT *, price_usd - last AS change, try_divide(price_usd - last, last) AS ret FROM "
            "(SELECT *, lag(price_usd) OVER (PARTITION BY symbol ORDER BY observed_at) AS last FROM {quotes})",
            quotes=quotes,
        )
        expected = spark.sql(WHOLE_SERIES[name], returns=returns).collect()
        got = getattr(analytics, name)(quotes).collect()
        assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, expected), key=repr)


@pytest.mark.parametrize("bucket_micros", [60_000_000, 3_600_000_000])
def test_rolling_volume_with_small_buckets(spark, series, bucket_micros):
    from pricevault.operators.analytics import rolling_24h_volume

    quotes = series.withColumn("volume_usd", F.when(F.col("price_usd") > 90, None).otherwise(F.col("price_usd") * 10))
    got = rolling_24h_volume(quotes, hours=1, bucket_micros=bucket_micros).toPandas()
    w = Window.partitionBy("symbol").orderBy(F.unix_micros("observed_at")).rangeBetween(-3_599_999_999, 0)
    expected = quotes.select(
        "symbol", "observed_at", F.count(F.lit(1)).over(w).alias("quotes_24h"), F.sum("volume_usd").over(w).alias("volume_24h")
    ).toPandas()
    assert_same(got, expected, ["symbol", "observed_at"], rel=1e-9, abs_tol=1e-6)


def test_rolling_volume_keeps_tiny_and_huge_volumes(spark):
    """Made-up volumes: a huge one leaves the window before a tiny one enters it."""
    rows = [(0, 1e30), (1, None), (23, 2.0), (24, 1e-12), (47, None), (48, None), (72, None)]
    quotes = spark.createDataFrame(rows, "h int, volume_usd double").selectExpr(
        "'a' symbol", "timestamp_seconds(1704067200 + h * 3600) observed_at", "volume_usd", "h"
    )
    from pricevault.operators.analytics import rolling_24h_volume

    got = [tuple(r)[2:] for r in rolling_24h_volume(quotes).orderBy("observed_at").collect()]
    assert got == [(1, 1e30), (2, 1e30), (3, 1e30), (3, 2.0 + 1e-12), (2, 1e-12), (2, None), (1, None)]
