"""Dashboard tables: loads in parts, ranks without a single sort, and silver columns of odd responses."""

import datetime as dt

from pyspark.sql import functions as F

from pricevault.functions.timeutil import utc_timestamp
from pricevault.plans import dashboard
from pricevault.plans.workspace import new_namespace
from pricevault.sources.snapshots import preferred_copies


def tables(spark, base):
    return [spark.read.parquet(f"{base}/{t}.parquet") for t in ("hub_coins", "sat_prices", "coins")]


def test_loading_by_load_date_equals_loading_at_once(spark, data_root, tmp_path):
    hub, sat, coins = tables(spark, f"{data_root}/odd")
    name = new_namespace(spark, "history_test")
    whole = dashboard.load_price_history(hub, sat, coins, f"{name}.whole", f"{tmp_path}/w").collect()
    cuts = ["2024-01-20", "2024-02-20", "2024-06-01", "2024-06-01"]
    for k, (start, end) in enumerate(zip(["2000-01-01", *cuts], cuts, strict=False)):
        part = sat.where((F.col("load_date") >= start) & (F.col("load_date") < end))
        parts = dashboard.load_price_history(hub, part, coins, f"{name}.parts", f"{tmp_path}/{k}")
    assert len(whole) > 0 and sorted(map(str, parts.collect())) == sorted(map(str, whole))
    dashboard.load_price_history(hub, sat, coins, f"{name}.parts", f"{tmp_path}/again")
    assert spark.read.table(f"{name}.parts").count() == len(whole)


def test_ranks_with_ties_and_missing_volumes(spark, tmp_path):
    # Made-up quotes: equal volumes, none at all, a price of zero an hour ago, and a quote after the time asked for.
    at = dt.datetime(2024, 1, 9)
    hour = dt.timedelta(hours=1)
    rows = [(f"coin{k:03}", at - hour * (k % 30), 2.0, None if k % 5 == 0 else float(k % 7)) for k in range(300)]
    rows += [("zero", at - 2 * hour, 0.0, 99.001), ("zero", at, 5.0, None), ("zero", at + hour, 7.0, 1e9), ("zero", at - 200 * hour, 4.0, 1e9)]
    quotes = spark.createDataFrame(rows, "symbol string, observed_at timestamp, price_usd double, volume_usd double").repartition(6)
    coins = spark.createDataFrame([("zero", "Z", "Zero")], "coin_id string, ticker string, coin_name string")
    table = f"{new_namespace(spark, 'ranks_test')}.overview"
    got = {r["symbol"]: r for r in dashboard.publish_market_overview(quotes, coins, utc_timestamp(str(at)), table, f"{tmp_path}/s").collect()}
    zero = got["zero"]
    assert (zero["ticker"], zero["price_usd"], zero["change_1h"], zero["change_7d"], zero["volume_24h"], zero["volume_rank"]) == ("Z", 5.0, None, 0.25, 99.001, 1)
    order = sorted(got.values(), key=lambda r: (r["volume_24h"] is None, -(r["volume_24h"] or 0), r["symbol"]))
    assert [r["volume_rank"] for r in order] == list(range(1, 302))


# Made-up responses: an array, a string, a text that breaks off, an empty object, ids that
# clash with other columns or need quoting, ids in two cases, and an id without any price.
RESPONSES = ['{"b":{"usd":1},"B":{"usd":9},"file_key":{"usd":3}}', '[{"b":{"usd":2}}]', '"b"', '{"b":', "{}", '{"a.`b`":{"usd":4},"status":{"code":429},"b":"{\\"usd\\":5}"}']


def responses(spark, texts=RESPONSES):
    rows = [(f"bronze/s/crypto_data_2024010{k + 1}_000000.json", text) for k, text in enumerate(texts)]
    return preferred_copies(spark.createDataFrame(rows, "path string, content string").withColumn("landed_at", F.current_timestamp()))
