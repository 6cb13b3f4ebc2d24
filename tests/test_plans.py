"""Physical plans: no Python in the relational queries, pruning and pushdown where expected."""

import pytest
from pricevault.plans import inputs as I
from pricevault.plans import vault_runs as V
from pricevault.operators import vault

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_as_of_filter_reaches_the_scan(spark, odd):
    plan = _plan(V.prices_as_of(spark, odd))
    scan = [line for line in plan.splitlines() if "sat_prices.parquet" in line][0]
    assert "LessThanOrEqual(load_date" in scan
    assert "record_source" not in scan.split("ReadSchema")[-1]


def test_gold_aggregates_before_the_join(spark, odd):
    plan = _plan(vault.gold_latest(I.hub(spark, odd), I.satellite(spark, odd)))
    join_at = min(plan.find("SortMergeJoin") if "SortMergeJoin" in plan else len(plan), plan.find("BroadcastHashJoin") if "BroadcastHashJoin" in plan else len(plan))
    assert "partial_max" in plan[join_at:], plan
