"""The price API source: one request per batch of ids, spread over tasks."""

import json

import pytest

from pricevault.sources import price_api


class CountingTransport:
    """Answers with prices made up for the test: the id's length, in USD."""

    def get(self, ids, currencies):
        return json.dumps({i: {currencies[0]: float(len(i))} for i in ids})


class FailingTransport:
    def get(self, ids, currencies):
        raise OSError("connection refused")


def test_one_request_per_batch(spark):
    ids = spark.createDataFrame([(f"coin-{i:03d}",) for i in range(25)] + [(None,), ("coin-000",)], "coin_id string")
    responses = price_api.fetch_prices(ids, CountingTransport(), batch_size=10, partitions=1).collect()
    assert sorted(len(r.ids) for r in responses) == [5, 10, 10]
    quotes = price_api.response_quotes(spark.createDataFrame(responses)).collect()
    assert len(quotes) == 25 and all(q.reason is None and q.price_usd == 8.0 for q in quotes)


def test_transport_errors_fail_the_read(spark):
    ids = spark.createDataFrame([("bitcoin",)], "coin_id string")
    with pytest.raises(Exception, match="connection refused"):
        price_api.fetch_prices(ids, FailingTransport()).collect()


def test_data_source_plans_one_partition_per_batch():
    reader = price_api._PriceApiReader({"ids": "a,b,c,d,e", "batch_size": "2", "url": "http://localhost/none"})
    assert [p.ids for p in reader.partitions()] == [["a", "b"], ["c", "d"], ["e"]]
    with pytest.raises(ValueError):
        price_api._PriceApiReader({"ids": "a"})
