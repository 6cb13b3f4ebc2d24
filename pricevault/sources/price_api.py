"""Current prices from the external price API, one request per batch of coin ids.

Two ways in:

* :func:`fetch_prices` takes a DataFrame of coin ids (for example the coin
  reference list) and lets Spark partition the requests: every task groups
  its ids into batches and issues one request per batch through a
  transport. Nothing passes through the driver.
* :class:`PriceApiDataSource`, registered as format ``price_api``, reads a
  short explicit list of ids given as an option, one input partition per
  batch.

A response is the API's JSON object ``{"<id>": {"usd": <price>}, ...}``;
:func:`response_quotes` validates responses with the snapshot rules.
"""

import datetime as dt
import json
import urllib.parse
import urllib.request
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from pricevault.operators.validate import parse_entries
from pricevault.workers import ship_package

RESPONSE_SCHEMA = "requested_at timestamp, ids array<string>, payload string"


class HttpTransport:
    """GET ``<url>?ids=a,b&vs_currencies=usd``; raises on an HTTP or network error.

    ``url`` is the simple-price endpoint of the price API.
    """

    def __init__(self, url: str, timeout_s: float = 30.0):
        self.url = url
        self.timeout_s = timeout_s

    def get(self, ids: Sequence[str], currencies: Sequence[str]) -> str:
        query = urllib.parse.urlencode({"ids": ",".join(ids), "vs_currencies": ",".join(currencies)})
        with urllib.request.urlopen(f"{self.url}?{query}", timeout=self.timeout_s) as resp:
            return resp.read().decode("utf-8")


def _batches(ids: Sequence[str], size: int) -> Iterator[list[str]]:
    for i in range(0, len(ids), size):
        yield list(ids[i : i + size])


def _requester(transport, batch_size: int, currencies: Sequence[str]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids: list[str] = []
        for frame in frames:
            ids.extend(frame["id"].dropna().astype(str).tolist())
        rows = []
        for batch in _batches(sorted(set(ids)), batch_size):
            payload = transport.get(batch, currencies)
            rows.append((dt.datetime.now(dt.timezone.utc), batch, payload))
        yield pd.DataFrame(rows, columns=["requested_at", "ids", "payload"])

    return run


def fetch_prices(
    ids: DataFrame,
    transport,
    batch_size: int = 250,
    currencies: Sequence[str] = ("usd",),
    id_col: str = "coin_id",
    partitions: int | None = None,
) -> DataFrame:
    """One API request per batch of ids, spread over Spark tasks.

    Returns ``requested_at, ids, payload``: one row per request. A failed
    request fails its task (and, after Spark's retries, the job).
    """
    ship_package(ids.sparkSession)
    distinct = ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    if partitions:
        distinct = distinct.repartition(partitions, "id")
    return distinct.mapInPandas(_requester(transport, batch_size, list(currencies)), RESPONSE_SCHEMA)


def response_quotes(responses: DataFrame) -> DataFrame:
    """Validated rows of API responses: ``observed_at, symbol, price_usd, reason``."""
    files = responses.select(
        F.col("requested_at").alias("observed_at"),
        F.col("payload").alias("content"),
    )
    return parse_entries(files).select("observed_at", "symbol", "price_usd", "reason")


class _IdBatch(InputPartition):
    def __init__(self, ids: list[str]):
        self.ids = ids


class _PriceApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.ids = [i.strip() for i in options.get("ids", "").split(",") if i.strip()]
        self.batch_size = int(options.get("batch_size", "250"))
        self.currencies = [c.strip() for c in options.get("currencies", "usd").split(",") if c.strip()]
        if "url" not in options:
            raise ValueError("option 'url' (the price API's simple-price endpoint) is required")
        self.url = options["url"]
        self.timeout_s = float(options.get("timeout_s", "30"))

    def partitions(self):
        return [_IdBatch(b) for b in _batches(sorted(set(self.ids)), self.batch_size)]

    def read(self, partition: _IdBatch):
        payload = HttpTransport(self.url, self.timeout_s).get(partition.ids, self.currencies)
        yield (dt.datetime.now(dt.timezone.utc), partition.ids, payload)


class PriceApiDataSource(DataSource):
    """``spark.read.format("price_api").option("url", endpoint).option("ids", "bitcoin,ethereum").load()``."""

    @classmethod
    def name(cls) -> str:
        return "price_api"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _PriceApiReader(self.options)


def register(spark) -> None:
    """Make format ``price_api`` available to ``spark.read``."""
    spark.dataSource.register(PriceApiDataSource)


def encode_response(prices: dict[str, float], currency: str = "usd") -> str:
    """A response body in the API's format, e.g. for recorded responses."""
    return json.dumps({k: {currency: v} for k, v in prices.items()}, indent=4)
