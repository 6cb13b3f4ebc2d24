"""Queries without exact reference SQL: as-of deviation, approximate aggregates, incremental loads."""

import math

import numpy as np
import pandas as pd
import pytest

from pricevault.plans import analytics_runs as AR
from pricevault.plans import job_runs as JR
from pricevault.plans import reference_sql
from tests import brute_snapshots as B
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_satellite_incremental_load_matches_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = JR.satellite_incremental_load(spark, base).toPandas()
    exp = duck(base).execute(reference_sql.statement("satellite_incremental_load")).fetchdf()
    assert_same(got, exp, ["h_crypto_hash_key", "observed_at"])


def _snapshot_quotes(base):
    files = pd.read_parquet(f"{base}/snapshot_files.parquet")
    rows = []
    for rec in B.preferred(files).itertuples():
        for sym, p, r in B.entries(rec.content):
            if r is None and rec.observed_at is not None:
                rows.append((sym, rec.observed_at, p, rec.landed_at))
    q = pd.DataFrame(rows, columns=["symbol", "observed_at", "price_usd", "landed_at"])
    return q.sort_values(["landed_at", "price_usd"]).groupby(["symbol", "observed_at"], as_index=False).last()


@pytest.fixture(scope="module")
def exact_daily(spark, sf01):
    q = AR.dedup_ticks(spark, sf01).toPandas()
    q["day"] = pd.to_datetime(q.observed_at).dt.normalize()
    return q


def test_approx_distinct_symbols_within_tolerance(spark, sf01, exact_daily):
    got = AR.approx_distinct_symbols_daily(spark, sf01).toPandas()
    got["day"] = pd.to_datetime(got.day)
    exact = exact_daily.groupby("day").agg(quotes=("symbol", "size"), n=("symbol", "nunique")).reset_index()
    m = got.merge(exact, on="day")
    assert len(m) == len(exact) == len(got)
    assert (m.quotes_x == m.quotes_y).all()
    assert ((m.distinct_symbols - m.n).abs() <= 0.05 * m.n).all()


def test_approx_quantiles_within_rank_tolerance(spark, sf01, exact_daily):
    got = AR.approx_price_quantiles_daily(spark, sf01).toPandas()
    got["day"] = pd.to_datetime(got.day)
    groups = {k: np.sort(g.price_usd.to_numpy()) for k, g in exact_daily.groupby(["symbol", "day"])}
    assert len(got) == len(groups)
    for rec in got.itertuples():
        prices = groups[(rec.symbol, rec.day)]
        n = len(prices)
        assert rec.n == n
        assert rec.p05 <= rec.p50 <= rec.p95
        for q, v in ((0.05, rec.p05), (0.5, rec.p50), (0.95, rec.p95)):
            target = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            lo = np.searchsorted(prices, v, side="left") + 1
            hi = np.searchsorted(prices, v, side="right")
            assert hi >= lo and lo - tol <= target <= hi + tol


def test_approx_top_volume_coins_thresholds(spark, sf01, exact_daily):
    got = AR.approx_top_volume_coins(spark, sf01).toPandas()
    got["day"] = pd.to_datetime(got.day)
    v = exact_daily[exact_daily.volume_usd.notna()].groupby(["day", "symbol"]).volume_usd.sum().reset_index()
    v["total"] = v.groupby("day").volume_usd.transform("sum")
    v["share"] = v.volume_usd / v.total
    reported = set(zip(got.day, got.symbol))
    must = set(zip(v[v.share >= 0.01].day, v[v.share >= 0.01].symbol))
    never = set(zip(v[v.share < 0.005].day, v[v.share < 0.005].symbol))
    assert must <= reported and not (reported & never)
    m = got.merge(v, on=["day", "symbol"])
    assert ((m.volume_est - m.volume_usd).abs() <= 0.005 * m.total).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hub_incremental_load_matches_rules(spark, data_root, folder):
    import hashlib

    base = f"{data_root}/{folder}"
    got = JR.hub_incremental_load(spark, base).toPandas()
    q = _snapshot_quotes(base)
    keys = {}
    for sym in sorted(set(q.symbol)):
        keys.setdefault(hashlib.sha256(sym.upper().encode()).hexdigest(), sym)
    hub = set(pd.read_parquet(f"{base}/hub_coins.parquet").h_crypto_hash_key)
    exp = pd.DataFrame(
        [(k, s, "API_COINGECKO") for k, s in keys.items() if k not in hub],
        columns=["h_crypto_hash_key", "symbol", "record_source"],
    )
    assert_same(got, exp, ["h_crypto_hash_key"])


def test_gold_change_log_ends_at_current_gold(spark, sf01):
    from pricevault.plans import vault_runs as VR

    log = VR.gold_change_log(spark, sf01).toPandas().sort_values("load_date")
    last = log.groupby("symbol").price_usd.last().to_dict()
    gold = {r.symbol: r.price_usd for r in VR.gold_latest_from_vault(spark, sf01).collect()}
    assert last == gold
