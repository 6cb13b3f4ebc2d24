"""Filling missed polls and repairing the vault, on stored tables and on small made-up ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricevault.functions.keys import business_key
from pricevault.functions.timeutil import utc_timestamp
from pricevault.operators import vault
from pricevault.plans import repairs
from pricevault.plans.store import VaultStore

AT = dt.datetime(2024, 1, 1)
HOUR = dt.timedelta(hours=1)
QUOTES = "symbol string, observed_at timestamp, price_usd double"


def keyed(df):
    return df.withColumn(vault.KEY, business_key(F.col("symbol")))


def test_missed_hours_are_filled_once(spark, tmp_path):
    polled = spark.createDataFrame([("a", AT, 1.0), ("a", AT + 6 * HOUR, 1.0), ("b", AT + HOUR, 1.0), ("c", None, 1.0)], QUOTES)
    minutes = dt.timedelta(minutes=5)
    # Hour 1 has two quotes, hour 2 is stored already, hour 3 has none, hour 7 lies after the last poll.
    feed = [("a", AT + k * HOUR + minutes, float(k)) for k in (0, 1, 2, 4, 6, 7)] + [("a", AT + HOUR, 9.0), ("A", AT + HOUR, 10.0), ("b", AT, 1.0), ("c", AT, 1.0)]
    store = VaultStore(f"{tmp_path}/hub", f"{tmp_path}/satellite", f"{tmp_path}/gold")
    stored = keyed(spark.createDataFrame([("a", AT + 2 * HOUR, None)], QUOTES)).withColumns({"load_date": F.lit(AT), "record_source": F.lit("x")})
    store.append_satellite(stored)
    for run in range(2):
        rows = repairs.backfill_missed_polls(polled, spark.createDataFrame(feed, QUOTES), store, f"{tmp_path}/{run}", utc_timestamp("2024-01-09 13:00:00"))
        got = sorted((r["observed_at"], r["price_usd"], r["record_source"]) for r in rows.collect())
        assert got == ([] if run else [(AT + HOUR, 10.0, "MANUAL_BACKFILL"), (AT + 4 * HOUR + minutes, 4.0, "MANUAL_BACKFILL")])
    assert store.read_satellite(spark).count() == 3 and store.read_hub(spark).count() == 1


def audit(spark, store):
    found = vault.integrity_audit(spark, store.hub.read(), store.satellite.read()).collect()
    return {r["check_name"]: r["violations"] for r in found if r["check_name"] != "hub_without_history"}


@pytest.mark.parametrize("breaks", [None, "satellite", "hub", "gold"])
def test_repair_is_complete_and_repeatable(spark, data_root, tmp_path, monkeypatch, breaks):
    base = f"{data_root}/odd"
    store, coins = repairs.RepairedVault(spark, str(tmp_path)), spark.read.parquet(f"{base}/coins.parquet")
    sat = spark.read.parquet(f"{base}/sat_prices.parquet")
    store.hub.replace(spark.read.parquet(f"{base}/hub_coins.parquet"))
    store.satellite.replace(sat)
    if breaks:  # a made-up failure just before this table is replaced
        def broken(_):
            raise OSError(breaks)

        with monkeypatch.context() as m:
            m.setattr(getattr(store, breaks), "replace", broken)
            with pytest.raises(OSError, match=breaks):
                repairs.repair_vault(store, coins)
    first = sorted(map(str, repairs.repair_vault(store, coins).collect()))
    assert set(audit(spark, store).values()) == {0}
    lost = spark.read.parquet(store.quarantine)
    known = store.satellite.read().select("observed_at", "price_usd", "load_date").unionByName(lost.select("observed_at", "price_usd", "load_date"))
    times = sat.select("observed_at").distinct()
    assert times.join(known, times["observed_at"].eqNullSafe(known["observed_at"]), "left_anti").count() == 0
    clean = repairs.repaired_hub(spark.read.parquet(f"{base}/hub_coins.parquet"), sat, coins).select(vault.KEY)
    olds = spark.read.parquet(f"{base}/hub_coins.parquet").select(vault.KEY).unionByName(clean).distinct()
    assert lost.count() == sat.join(olds, vault.KEY, "left_anti").count() > 0
    if breaks is None:
        assert sorted(map(str, repairs.repair_vault(store, coins).collect())) == first
        assert spark.read.parquet(store.quarantine).count() == lost.count()
