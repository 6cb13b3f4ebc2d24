"""Runnable analytics queries over a folder of stored tables.

Each function takes ``(spark, base)``, where ``base`` holds the stored
tables, and returns the query's DataFrame with the period parameters used by
the dashboards.
"""

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from pricevault.functions.timeutil import utc_date, utc_timestamp
from pricevault.operators import analytics as A
from pricevault.operators import ticks as TK
from pricevault.plans import inputs as I
from pricevault.plans.workspace import new_workspace
from pricevault.sinks.files import overwrite_parquet, replace_partitions

# Last hour of the regular hourly price grid.
GRID_END_HOUR = "2024-03-31 23:00:00"
# Reference time of the freshness report.
FRESHNESS_REF = "2024-04-01 00:00:00"


def dedup_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned quotes, written as a table partitioned by UTC observation date."""
    ws = new_workspace(spark, "dedup_ticks")
    quotes = I.quotes(spark, base).withColumn("obs_date", utc_date(F.col("observed_at")))
    overwrite_parquet(quotes, f"{ws}/quotes", partition_by=("obs_date",))
    return spark.read.parquet(f"{ws}/quotes").drop("obs_date")


def latest_price_per_coin(spark: SparkSession, base: str) -> DataFrame:
    """Latest cleaned quote of every coin: symbol, price_usd, observed_at."""
    return TK.latest_price_per_coin(I.quotes(spark, base))


def price_movement(spark: SparkSession, base: str) -> DataFrame:
    """Per quote: change and return against the coin's previous quote, and the mean of the last 24 prices."""
    return A.price_movement(I.quotes(spark, base), n=24)


def price_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Per quote: sample standard deviation of the coin's last 24 quote-to-quote returns."""
    return A.price_volatility(I.quotes(spark, base), n=24)


def price_history_daily(spark: SparkSession, base: str) -> DataFrame:
    """Open, high, low, close and quote count per coin and UTC day."""
    return A.price_history_daily(I.quotes(spark, base))


def volume_change(spark: SparkSession, base: str) -> DataFrame:
    """Daily traded volume per coin and its change from the coin's previous day with quotes."""
    return A.volume_change(I.quotes(spark, base))


def hourly_ohlc_bars(spark: SparkSession, base: str) -> DataFrame:
    """Hourly candlesticks per coin: open, high, low, close, quotes and volume."""
    return A.hourly_ohlc_bars(I.quotes(spark, base))


def vwap_daily(spark: SparkSession, base: str) -> DataFrame:
    """Volume-weighted average price, volume and quote count per coin and UTC day."""
    return A.vwap_daily(I.quotes(spark, base))


def hourly_last_price_filled(spark: SparkSession, base: str) -> DataFrame:
    """Hourly price grid per coin up to the last hour of the period, last price carried forward."""
    return A.hourly_last_price_filled(I.quotes(spark, base), utc_timestamp(GRID_END_HOUR))


def daily_market_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily dashboard rows; each computed day replaces its partition of the summary table."""
    ws = new_workspace(spark, "daily_market_summary")
    summary = A.daily_market_summary(I.quotes(spark, base)).withColumn("summary_day", F.col("day"))
    replace_partitions(summary, f"{ws}/summary", ("summary_day",))
    return spark.read.parquet(f"{ws}/summary").drop("summary_day")


def top_movers_daily(spark: SparkSession, base: str) -> DataFrame:
    """The five biggest daily gainers and losers, ties to the byte-wise smaller id."""
    return A.top_movers_daily(I.quotes(spark, base), k=5)


def rolling_24h_volume(spark: SparkSession, base: str) -> DataFrame:
    """Per quote: the coin's quotes and volume over the trailing 24 hours."""
    return A.rolling_24h_volume(I.quotes(spark, base), hours=24)


def max_drawdown(spark: SparkSession, base: str) -> DataFrame:
    """Largest peak-to-trough fall of each coin's price, with the peak and trough times."""
    return A.max_drawdown(I.quotes(spark, base))


def volume_share_daily(spark: SparkSession, base: str) -> DataFrame:
    """Each coin's share of the day's total traded volume."""
    return A.volume_share_daily(I.quotes(spark, base))


def approx_distinct_symbols_daily(spark: SparkSession, base: str) -> DataFrame:
    """Exact quotes and approximate distinct coins per day (HyperLogLog++)."""
    return A.approx_distinct_symbols_daily(I.quotes(spark, base))


def approx_price_quantiles_daily(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per coin and day."""
    return A.approx_price_quantiles_daily(I.quotes(spark, base))


def approx_top_volume_coins(spark: SparkSession, base: str) -> DataFrame:
    """Coins carrying a large share (about 1% or more) of a day's traded volume."""
    return A.approx_top_volume_coins(I.quotes(spark, base))


def equal_weight_index_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Equal-weighted index of hour-over-hour close returns across coins."""
    return A.equal_weight_index_hourly(I.quotes(spark, base))


def hourly_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of hours without quotes between a coin's first and last quoted hour."""
    return A.hourly_coverage_gaps(I.quotes(spark, base))


def stale_price_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs of three or more consecutive quotes of a coin at exactly the same price."""
    return A.stale_price_runs(I.quotes(spark, base), min_quotes=3)


def price_jump_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Quotes whose price moved by more than half against the coin's previous quote."""
    return A.price_jump_outliers(I.quotes(spark, base), threshold=0.5)


def feed_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Minutes since each listed coin's latest quote at the reference time, flagging stale coins."""
    return A.feed_freshness(I.coins(spark, base), I.quotes(spark, base), utc_timestamp(FRESHNESS_REF))


def conflicting_observations(spark: SparkSession, base: str) -> DataFrame:
    """Coin-seconds delivered with different prices before corrections are resolved."""
    return TK.conflicting_observations(I.ticks(spark, base))


def symbol_variants(spark: SparkSession, base: str) -> DataFrame:
    """Raw spellings of ids that collapse to one id after trimming and lower-casing."""
    return TK.symbol_variants(I.ticks(spark, base))


def unknown_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Feed ids missing from the coin reference list, with tick counts and first and last sighting."""
    return TK.unknown_symbols(I.ticks(spark, base), I.coins(spark, base))


def hash_coin_keys(spark: SparkSession, base: str) -> DataFrame:
    """Vault business key of every raw id the feed sends."""
    return TK.hash_coin_keys(I.ticks(spark, base))


def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    """Ticks per observation day and lateness band, with the largest lateness."""
    return TK.late_arrival_profile(I.ticks(spark, base))


def coin_listing_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per listed coin: listing date, first feed quote, days between, and quotes before listing."""
    return A.coin_listing_lag(I.coins(spark, base), I.quotes(spark, base))
