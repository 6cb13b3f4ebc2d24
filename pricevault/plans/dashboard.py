"""Catalog tables that the dashboard reads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricevault.operators.vault import KEY, hub_symbols
from pricevault.sinks.files import append_table, overwrite_parquet, replace_table


def with_names(rows: DataFrame, coins: DataFrame) -> DataFrame:
    """Add ``ticker`` and ``coin_name`` of the listed coin whose id is the row's symbol; null when there is none."""
    names = coins.select(F.col("coin_id").alias("symbol"), "ticker", "coin_name")
    return rows.join(names, "symbol", "left")


def load_price_history(hub: DataFrame, sat: DataFrame, coins: DataFrame, table: str, staging: str) -> DataFrame:
    """Append the vault's price history to the warehouse table, as far as the table lacks it; returns the table.

    One row per coin and time, as first loaded; of prices loaded together the
    highest. Rows without time or price, or whose key the hub lacks, are left
    out. Stored rows never change. The table is created if it is missing.
    """
    spark = sat.sparkSession
    usable = sat.where("observed_at IS NOT NULL AND price_usd IS NOT NULL AND NOT isnan(price_usd)")
    first = F.min(F.struct("load_date", (-F.col("price_usd")).alias("price"))).alias("first")
    # Names are looked up for each coin, not for each price.
    coin = ["symbol", "ticker", "coin_name"]
    per_key = usable.groupBy(KEY, "observed_at").agg(first).join(with_names(hub_symbols(hub), coins), KEY)
    history = per_key.groupBy(*coin, "observed_at").agg(F.min("first").alias("first"))
    rows = history.select("symbol", "observed_at", "ticker", "coin_name", (-F.col("first.price")).alias("price_usd"), F.col("first.load_date").alias("load_date"))
    if spark.catalog.tableExists(table):
        rows = rows.join(spark.read.table(table).select("symbol", "observed_at"), ["symbol", "observed_at"], "left_anti")
    else:
        replace_table(spark, rows.limit(0), table)
    overwrite_parquet(rows, staging)
    append_table(spark.read.schema(rows.schema).parquet(staging), table)
    return spark.read.table(table)


def numbered(rows: DataFrame, order: list[Column], name: str, staging: str) -> DataFrame:
    """Add the place of each row (1, 2, 3 ...) in ``order``, without sorting all rows in one task.

    Tasks sort ranges of rows and number them; only the sizes of the ranges are summed up in one place.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    overwrite_parquet(placed, staging)
    placed = rows.sparkSession.read.schema(placed.schema).parquet(staging).withColumn("_part", F.shiftright("_id", 33))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(F.broadcast(starts), "_part").withColumn(name, place).drop("_id", "_part", "_before")


def publish_market_overview(quotes: DataFrame, coins: DataFrame, ref: Column, table: str, staging: str) -> DataFrame:
    """Replace the dashboard's market table with each coin's state at time ``ref``; returns the table.

    Latest price, its change over an hour, a day and a week (null without an
    earlier quote or after a price of 0), the volume of the last day and the
    coin's rank by it. All look-backs are aggregated in one pass over the
    cleaned quotes.
    """
    at, quote = F.col("observed_at"), F.struct("observed_at", "price_usd")
    looks = {"change_1h": "INTERVAL 1 HOUR", "change_24h": "INTERVAL 24 HOURS", "change_7d": "INTERVAL 7 DAYS"}
    state = quotes.where(at <= ref).groupBy("symbol").agg(
        F.max(quote).alias("last"),
        *[F.max(F.when(at <= ref - F.expr(span), quote)).alias(name) for name, span in looks.items()],
        F.sum(F.when(at > ref - F.expr("INTERVAL 24 HOURS"), F.col("volume_usd"))).alias("volume_24h"),
    )
    price = F.col("last.price_usd")

    def change(name: str) -> Column:
        then = F.col(f"{name}.price_usd")
        return F.when(then != 0, price / then - 1).alias(name)

    rows = with_names(state, coins).select(
        "symbol", "ticker", "coin_name", F.col("last.observed_at").alias("observed_at"), price.alias("price_usd"), *map(change, looks), "volume_24h"
    )
    by_volume = [F.round("volume_24h", 2).desc_nulls_last(), F.col("symbol").asc()]
    replace_table(quotes.sparkSession, numbered(rows, by_volume, "volume_rank", staging), table)
    return quotes.sparkSession.read.table(table)
