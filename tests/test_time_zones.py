"""Results do not depend on the session time zone."""

import pandas as pd
import pytest

from pricevault.plans import analytics_runs as A
from pricevault.plans import vault_runs as V
from pricevault.plans.workspace import new_workspace
from tests.compare import assert_same_multiset

QUERIES = [
    A.hourly_ohlc_bars,
    A.price_history_daily,
    A.hourly_coverage_gaps,
    A.hourly_last_price_filled,
    V.point_in_time_daily,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_instants_in_a_daylight_saving_zone(spark, odd, query):
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "America/New_York")
    ws = new_workspace(spark, "tz")
    query(spark, odd).write.parquet(f"{ws}/utc")
    query(other, odd).write.parquet(f"{ws}/ny")
    a = pd.read_parquet(f"{ws}/utc".replace("file:", ""))
    b = pd.read_parquet(f"{ws}/ny".replace("file:", ""))
    assert_same_multiset(b, a)
