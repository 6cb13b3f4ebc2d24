"""Polls of the price service: errors, lost mirrors, restarts and requests of any size."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pricevault.functions.timeutil import utc_timestamp
from pricevault.plans import polls

TIME = dt.datetime(2024, 1, 5, 12)


def service(requests):
    """Made-up prices: the length of an id plus the hour of the poll; ids with an x are unknown."""

    def answer(frames):
        for frame in frames:
            known = [{i: {"usd": len(i) + t.hour + 1e-9} for i in ids if "x" not in i} for t, ids in zip(frame["polled_at"], frame["ids"], strict=True)]
            frame["payload"] = [json.dumps(k, indent=2) for k in known]
            yield frame[["polled_at", "batch", "payload"]]

    return requests.mapInPandas(answer, "polled_at timestamp, batch int, payload string")


def failing(requests):
    return service(requests).withColumn("payload", F.raise_error(F.lit("429 too many requests")).cast("string"))


@pytest.fixture(scope="module")
def ids(spark):
    return spark.createDataFrame([("c" * (k % 9) + str(k),) for k in range(40)] + [("x1",), (None,), ("0",)], "coin_id string")


def prices(spark, path):
    return sorted(map(tuple, polls.landed_prices(spark, path).collect()))


def expected(ids, times):
    known = {r[0] for r in ids.collect() if r[0] and "x" not in r[0]}
    return sorted((i, t, len(i) + t.hour + 1e-9) for i in known for t in times)


@pytest.mark.parametrize("size", [1, 7, 250])
def test_request_sizes_change_no_row(spark, ids, tmp_path, size):
    places = [f"{tmp_path}/{p}" for p in ("bronze", "mirror", "staging")]
    for _ in range(2):  # the second time nothing is asked
        polls.land_polls(polls.poll_at(spark, utc_timestamp(str(TIME))), ids, service, *places, size)
        assert prices(spark, places[0]) == prices(spark, places[1]) == expected(ids, [TIME])
    polls.land_polls(polls.poll_at(spark, utc_timestamp(str(TIME))), ids, failing, *places, size)


def test_errors_land_nothing_and_a_lost_mirror_is_made_up_for(spark, ids, tmp_path):
    places = [f"{tmp_path}/{p}" for p in ("bronze", "mirror", "staging")]
    poll = polls.poll_at(spark, utc_timestamp(str(TIME)))
    with pytest.raises(Exception, match="429"):
        polls.land_polls(poll, ids, failing, *places)
    assert not (tmp_path / "bronze").exists()
    (tmp_path / "mirror").write_text("no folder can be made here")
    with pytest.raises(Exception, match="mirror"):
        polls.land_polls(poll, ids, service, *places)
    places[1] += "-2"
    polls.land_polls(poll, ids, failing, *places)  # landed already, so only the mirror is written
    assert prices(spark, places[1]) == expected(ids, [TIME])


def test_responses_are_staged_once(spark, ids, tmp_path):
    places = [f"{tmp_path}/{p}" for p in ("bronze", "mirror", "staging")]
    for hour in range(2):
        polls.land_polls(polls.poll_at(spark, utc_timestamp(f"2024-01-05 0{hour}:00:00")), ids, service, *places[:2], f"{places[2]}/{hour}")
        folders = {str(f.parent) for f in (tmp_path / f"staging/{hour}").rglob("*.parquet")}
        assert sum("payload" in c or "content" in c for c in (spark.read.parquet(f).columns for f in folders)) == 1


def test_no_polls_and_polls_without_a_time_ask_for_nothing(spark, ids, tmp_path):
    places = [f"{tmp_path}/{p}" for p in ("bronze", "mirror", "staging")]
    for times in ([TIME, None], [TIME, None], [None], []):
        polls.land_polls(spark.createDataFrame([(t,) for t in times], "polled_at timestamp"), ids, service, *places)
        assert prices(spark, places[0]) == prices(spark, places[1]) == expected(ids, [TIME])


def test_requests_of_many_polls_are_spread_over_tasks(spark, ids, tmp_path):
    shares = []

    def counting(requests):
        tasks = requests.groupBy(F.spark_partition_id()).agg(F.count("*"), F.count_distinct("polled_at", "batch")).collect()
        shares.extend((rows, different) for _, rows, different in tasks)
        return service(requests)

    hours = spark.range(80).select(F.timestamp_seconds(F.lit(1704456000) + F.col("id") * 3600).alias("polled_at"))
    polls.land_polls(hours, ids, counting, *[f"{tmp_path}/{p}" for p in ("bronze", "mirror", "staging")], 1)
    total = sum(rows for rows, _ in shares)
    assert total == sum(different for _, different in shares) == 80 * polls.request_batches(ids, 1).count()
    assert max(rows for rows, _ in shares) < total / 2
    times = [TIME + dt.timedelta(hours=h) for h in range(80)]
    assert prices(spark, f"{tmp_path}/bronze") == expected(ids, times)
