"""Poll the price service and land its answers, once for each poll time."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricevault.functions.timeutil import utc_date
from pricevault.operators.validate import parse_entries
from pricevault.plans.jobs import bronze_as_snapshots, land_bronze, read_bronze
from pricevault.sinks.files import only_new, overwrite_parquet, read_if_exists
from pricevault.sources.poll_times import PollTimes
from pricevault.sources.price_api import HttpTransport
from pricevault.workers import ship_package

#: Answers requests: takes polled_at, batch and ids, and returns polled_at, batch and payload.
PriceService = Callable[[DataFrame], DataFrame]

#: Each task asks about this many requests, however many polls are due at once.
REQUESTS_PER_TASK = 500


def http_service(url: str, currencies: Sequence[str] = ("usd",), timeout_s: float = 30.0) -> PriceService:
    """The price service behind ``url``. An error response fails the task, and so the poll."""

    def answer(requests: DataFrame) -> DataFrame:
        ship_package(requests.sparkSession)
        transport = HttpTransport(url, timeout_s)

        def ask(frames):
            for frame in frames:
                frame["payload"] = [transport.get(list(ids), currencies) for ids in frame["ids"]]
                yield frame[["polled_at", "batch", "payload"]]

        return requests.mapInPandas(ask, "polled_at timestamp, batch int, payload string")

    return answer


def request_batches(ids: DataFrame, size: int = 250) -> DataFrame:
    """Coin ids dealt to requests of about ``size`` ids each: ``batch, ids``. Null and repeated ids count once or not at all."""
    known = ids.select(F.col("coin_id").alias("id")).where("id IS NOT NULL").distinct()
    batches = max(1, -(-known.count() // size))
    batch = F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int")
    return known.groupBy(batch.alias("batch")).agg(F.sort_array(F.collect_list("id")).alias("ids"))


def due_requests(ids: DataFrame, polls: DataFrame, size: int = 250) -> DataFrame:
    """Every batch of ids at every time in ``polls``: ``polled_at, batch, ids``, dealt evenly to tasks.

    A batch is sent to other tasks once for each day of polls, not for each
    poll. Spark would leave these few small rows, and so all requests, to one task.
    """
    batches = request_batches(ids, size)
    tasks = max(1, -(-batches.count() * polls.count() // REQUESTS_PER_TASK))
    days = polls.groupBy(F.date_trunc("day", "polled_at")).agg(F.collect_set("polled_at").alias("times"))
    dealt = batches.join(F.broadcast(days.select("times")), F.lit(True)).repartition(tasks)
    return dealt.select(F.explode("times").alias("polled_at"), "batch", "ids")


def land_polls(polls: DataFrame, ids: DataFrame, service: PriceService, bronze: str, mirror: str, staging: str, batch_size: int = 250) -> None:
    """Ask for the prices of all ``ids`` at each time in ``polls`` (column ``polled_at``) and land the answers unchanged.

    A poll that bronze storage holds already is not asked again. All answers
    land together, so an error response lands nothing of these polls. The
    mirror is written from what landed; if that fails, the job fails and the
    next run makes up for it.
    """
    spark = polls.sparkSession
    landed = read_if_exists(spark, bronze, "json", "observed_at timestamp, capture_date date")
    days = None
    if landed is not None:
        day = utc_date(F.col("polled_at"))
        days = tuple(polls.agg(F.min(day), F.max(day)).first())
        same_days = landed.where(F.col("capture_date").between(*days))
        polls = only_new(polls, same_days.select(F.col("observed_at").alias("polled_at")), ["polled_at"])
    overwrite_parquet(polls, f"{staging}/due")
    requests = due_requests(ids, spark.read.parquet(f"{staging}/due"), batch_size)
    name = F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col("polled_at").cast("timestamp_ntz")), "yyyyMMdd_HHmmss")
    answers = service(requests).select(
        F.format_string("shard=%05d/crypto_data_%s.json", "batch", name).alias("file_key"),
        F.col("polled_at").alias("observed_at"),
        F.col("payload").alias("content"),
        F.current_timestamp().alias("landed_at"),
    )
    land_bronze(answers, bronze, mirror, f"{staging}/landing", days)


def landed_prices(spark: SparkSession, bronze: str) -> DataFrame:
    """``coin_id, observed_at, price_usd`` of all valid prices in the landed answers."""
    quotes = parse_entries(bronze_as_snapshots(read_bronze(spark, bronze))).where("reason IS NULL")
    return quotes.select(F.col("symbol").alias("coin_id"), "observed_at", "price_usd")


def start_price_polls(
    ids: DataFrame, service: PriceService, bronze: str, mirror: str, staging: str, checkpoint: str,
    start: str, end: str | None = None, every_s: int = 3600, available_now: bool = True,
) -> StreamingQuery:
    """Poll the service at every full interval from ``start`` (UTC) on, as a stream, and land each answer once.

    The checkpoint keeps which poll times were taken. A poll that failed is
    taken again after a restart; one that had landed is not asked again.
    """
    spark = ids.sparkSession
    ship_package(spark)
    spark.dataSource.register(PollTimes)
    times = spark.readStream.format("poll_times").option("start", start).option("every_s", every_s)
    if end is not None:
        times = times.option("end", end)

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_polls(batch, ids, service, bronze, mirror, f"{staging}/{batch_id}")

    writer = times.load().writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).queryName("price_polls")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def poll_at(spark: SparkSession, time: Column) -> DataFrame:
    """A single poll time as a table."""
    return spark.range(1).select(time.alias("polled_at"))
