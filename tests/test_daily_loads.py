"""Daily loads that go on from each other, against a plain replay of every day."""

import datetime as dt
import hashlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricevault.functions.timeutil import utc_timestamp
from pricevault.operators.ticks import dedup_ticks
from pricevault.plans import daily_loads
from tests import brute_snapshots as B

DAY = dt.timedelta(days=1)


def key(symbol):
    return hashlib.sha256(symbol.upper().encode()).hexdigest()


def naive(ts):
    """UTC time without a zone, or None."""
    if pd.isna(ts):
        return None
    ts = pd.Timestamp(ts)
    return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).to_pydatetime()


def load_times(arrivals):
    first = min(arrivals).replace(hour=13, minute=0, second=0, microsecond=0)
    time = first if first >= min(arrivals) else first + DAY
    while True:
        yield time
        if time >= max(arrivals):
            return
        time += DAY


def replayed_vault(files):
    """(key, observed_at) -> (price, load time) by running every load over all files landed by then."""
    files = files.assign(landed_at=files["landed_at"].map(naive))
    stored = {}
    for time in load_times(list(files["landed_at"])):
        found = {}
        for row in B.preferred(files[files["landed_at"] <= time]).itertuples():
            for symbol, price, reason in B.entries(row.content):
                if reason is None:
                    pair = key(symbol), naive(row.observed_at)
                    found[pair] = max(found.get(pair, (row.landed_at, price)), (row.landed_at, price))
        for pair, (_, price) in found.items():
            stored.setdefault(pair, (price, time))
    return stored


def vault_rows(spark, root):
    rows = daily_loads.lasting_vault(root).read_satellite(spark).collect()
    got = {(r["h_crypto_hash_key"], r["observed_at"]): (r["price_usd"], r["load_date"]) for r in rows}
    assert len(got) == len(rows)
    return got


# Made-up responses: an undated file, a coin seen only there, a mirror copy that a later
# bronze copy contradicts, one that comes too late to count, and an unreadable file.
FILES = [
    ("raw_data/s/crypto_data_20240101_100000.json", "2024-01-01 11:00:00", '{"a":{"usd":1},"b":{"usd":2}}'),
    ("bronze/s/crypto_data_20240101_100000.json", "2024-01-02 11:00:00", '{"a":{"usd":5},"c":{"usd":3}}'),
    ("bronze/s/crypto_data_20240102_100000.json", "2024-01-02 13:00:00", '{"a":{"usd":2}'),
    ("raw_data/s/crypto_data_20240102_100000.json", "2024-01-02 13:00:00.000001", '{"a":{"usd":2}}'),
    ("bronze/s/undated.json", "2024-01-03 09:00:00", '{"only":{"usd":7}}'),
    ("bronze/t/undated.json", "2024-01-03 10:00:00", '{"only":{"usd":6},"A":{"usd":4}}'),
    ("bronze/u/undated.json", "2024-01-05 10:00:00", '{"only":{"usd":9}}'),
]


@pytest.mark.parametrize("source", ["made up", "sf0.001", "odd"])
def test_vault_loads_equal_a_replay_of_every_day(spark, data_root, tmp_path, source):
    if source == "made up":
        pdf = pd.DataFrame(FILES, columns=["path", "landed_at", "content"])
        files = spark.createDataFrame(pdf).withColumns({"landed_at": F.col("landed_at").cast("timestamp"), "size_bytes": F.length("content")})
    else:
        files = spark.read.parquet(f"{data_root}/{source}/snapshot_files.parquet")
        pdf = pd.read_parquet(f"{data_root}/{source}/snapshot_files.parquet")
    pdf["landed_at"] = pd.to_datetime(pdf["landed_at"], format="mixed")
    expected = replayed_vault(pdf)

    once, often = f"{tmp_path}/once", f"{tmp_path}/often"
    daily_loads.run_vault_loads(files, once, f"{tmp_path}/s")
    assert vault_rows(spark, once) == expected
    for run, end in enumerate(("2024-01-02 13:00:00", "2024-01-03 13:00:00", "2024-01-03 13:00:00", None, None)):
        until = None if end is None else utc_timestamp(end)
        latest = daily_loads.run_vault_loads(files, often, f"{tmp_path}/{run}", until)
    assert vault_rows(spark, often) == expected
    hub = [r["symbol"] for r in daily_loads.lasting_vault(often).read_hub(spark).collect()]
    assert sorted(map(key, hub)) == sorted({k for k, _ in expected})
    assert {r["symbol"] for r in latest.collect()} == set(hub)


def test_a_run_that_broke_off_is_completed(spark, tmp_path, monkeypatch):
    files = spark.createDataFrame(FILES, "path string, landed_at string, content string").withColumn("landed_at", F.col("landed_at").cast("timestamp"))
    root = f"{tmp_path}/vault"

    def broken(*_):
        raise OSError("made-up failure of the gold table")

    with monkeypatch.context() as m:
        m.setattr(daily_loads, "publish_gold", broken)
        with pytest.raises(OSError):
            daily_loads.run_vault_loads(files, root, f"{tmp_path}/1")
    before = vault_rows(spark, root)
    assert daily_loads.run_vault_loads(files, root, f"{tmp_path}/2").count() == 4
    assert vault_rows(spark, root) == before
    assert spark.read.parquet(f"{root}/quarantine").count() == 1


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_price_versions_equal_a_replay_of_every_day(spark, data_root, tmp_path, source):
    ticks = spark.read.parquet(f"{data_root}/{source}/price_ticks.parquet").where("ingested_at < '2024-01-20'")
    pdf = ticks.selectExpr("trim(BOTH ' \t\n\r' FROM lower(symbol)) symbol", "observed_at", "price_usd", "tick_id", "ingested_at").toPandas()
    arrivals = [t.to_pydatetime() for t in pdf["ingested_at"]]
    pdf = pdf[pdf["symbol"].notna() & (pdf["symbol"] != "") & pdf["observed_at"].notna() & (pdf["price_usd"] >= 0)]
    pdf = pdf.sort_values(["ingested_at", "price_usd", "tick_id"])
    newest, expected = {}, set()
    for time in load_times(arrivals):
        since = pdf[(pdf["ingested_at"] <= time) & (pdf["ingested_at"] > time - DAY)]
        for pair, price in {(r.symbol, r.observed_at.to_pydatetime()): r.price_usd for r in since.itertuples()}.items():
            if newest.get(pair) != price:
                newest[pair] = price
                expected.add((*pair, time, price))
    for root, ends in (("once", [None]), ("often", ["2024-01-05 13:00:00", "2024-01-05 13:00:00", "2024-01-12 20:00:00", None, None])):
        for run, end in enumerate(ends):
            until = None if end is None else utc_timestamp(end)
            versions = daily_loads.run_correction_loads(ticks, f"{tmp_path}/{root}", f"{tmp_path}/{root}{run}", until)
        rows = versions.select("symbol", "observed_at", "load_date", "price_usd").collect()
        assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
    latest = versions.groupBy("symbol", "observed_at").agg(F.max_by("price_usd", "load_date").alias("price_usd"))
    assert latest.exceptAll(dedup_ticks(ticks).select("symbol", "observed_at", "price_usd")).count() == 0


def test_published_history_equals_a_replay_of_every_day(spark, data_root, tmp_path):
    ticks = spark.read.parquet(f"{data_root}/odd/price_ticks.parquet").where("ingested_at < '2024-01-20'")
    pdf = ticks.selectExpr("trim(BOTH ' \t\n\r' FROM lower(symbol)) symbol", "observed_at", "price_usd", "tick_id", "ingested_at").toPandas()
    arrivals = [t.to_pydatetime() for t in pdf["ingested_at"]]
    pdf = pdf[pdf["symbol"].notna() & (pdf["symbol"] != "") & pdf["observed_at"].notna() & (pdf["price_usd"] >= 0)]
    pdf = pdf.sort_values(["ingested_at", "price_usd", "tick_id"])
    newest, expected = {}, set()
    for time in load_times(arrivals):
        known = pdf[(pdf["ingested_at"] <= time) & (pdf["observed_at"] < time.replace(hour=0))]
        quotes = known.drop_duplicates(["symbol", "observed_at"], keep="last").sort_values("observed_at")
        for pair, prices in quotes.groupby(["symbol", quotes["observed_at"].dt.date])["price_usd"]:
            figures = (prices.iloc[0], prices.max(), prices.min(), prices.iloc[-1], len(prices))
            if newest.get(pair) != figures:
                expected.add((*pair, time, *figures, pair in newest))
                newest[pair] = figures
    columns = ["symbol", "day", "load_date", *daily_loads.FIGURES, "restated"]
    for root, ends in (("once", [None]), ("often", ["2024-01-05 13:00:00", "2024-01-05 13:00:00", "2024-01-12 20:00:00", None, None])):
        for run, end in enumerate(ends):
            until = None if end is None else utc_timestamp(end)
            log = daily_loads.run_history_loads(ticks, f"{tmp_path}/{root}", f"{tmp_path}/{root}{run}", until)
        rows = log.select(*columns).collect()
        assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
        history = spark.read.parquet(f"{tmp_path}/{root}/history").select("symbol", "day", *daily_loads.FIGURES).collect()
        assert {tuple(r)[:2]: tuple(r)[2:] for r in history} == newest
