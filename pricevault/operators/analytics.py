"""Market analytics over cleaned quotes ``(symbol, observed_at, price_usd, volume_usd)``.

Quotes are unique per ``(symbol, observed_at)``. Bars, daily figures and
shares are hash aggregations with map-side partial aggregation. Per-quote
windows (returns, moving averages, rolling volume, runs, drawdowns) are
split into time buckets with borrowed context rows (see
:mod:`pricevault.operators.sequence`), so one busy coin spreads over many
tasks. Per-coin windows over hourly or daily rows are bounded by the length
of the period, not by the volume of data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricevault.functions.timeutil import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date, utc_hour
from pricevault.operators.sequence import (
    BUCKET,
    CONTEXT,
    bucket_prefix,
    bucket_window,
    own_rows,
    with_context,
)

SYM = ["symbol"]
T = "observed_at"

#: Bucket width for windows that reach back many quotes. Each bucket borrows that
#: many rows, so in short buckets a quiet coin has far more borrowed rows than own
#: ones. With a quote a second at most, a bucket holds up to 2.6 million quotes.
LONG_BUCKET_MICROS = 30 * MICROS_PER_DAY


def _ohlc(price: str = "price_usd", order: str = T) -> list[Column]:
    return [
        F.min_by(price, order).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, order).alias("close"),
        F.count(F.lit(1)).alias("n"),
    ]


def hourly_ohlc_bars(quotes: DataFrame) -> DataFrame:
    """Hourly candlesticks per coin: open, high, low, close, quotes, volume."""
    return (
        quotes.withColumn("hour", utc_hour(F.col(T)))
        .groupBy("symbol", "hour")
        .agg(*_ohlc(), F.sum("volume_usd").alias("volume"))
    )


def price_history_daily(quotes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Open, high, low, close and quote count per coin and UTC day, and per further columns ``by``."""
    return quotes.withColumn("day", utc_date(F.col(T))).groupBy("symbol", "day", *by).agg(*_ohlc())


def _vwap_parts() -> list[Column]:
    vol = F.col("volume_usd")
    return [
        F.sum(vol).alias("volume"),
        F.sum(F.when(vol.isNotNull(), F.col("price_usd") * vol)).alias("_pv"),
    ]


def _vwap(volume: Column, pv: Column) -> Column:
    return F.when(volume != 0, pv / volume)


def vwap_daily(quotes: DataFrame) -> DataFrame:
    """Volume-weighted average price per coin and UTC day."""
    return (
        quotes.withColumn("day", utc_date(F.col(T)))
        .groupBy("symbol", "day")
        .agg(*_vwap_parts(), F.count(F.lit(1)).alias("n"))
        .select("symbol", "day", _vwap(F.col("volume"), F.col("_pv")).alias("vwap"), "volume", "n")
    )


def daily_volume(quotes: DataFrame) -> DataFrame:
    """Summed volume per coin and UTC day (null when every volume is null)."""
    return (
        quotes.withColumn("day", utc_date(F.col(T)))
        .groupBy("symbol", "day")
        .agg(F.sum("volume_usd").alias("volume"))
    )


def volume_change(quotes: DataFrame) -> DataFrame:
    """Daily volume and its change from the coin's previous day with quotes."""
    w = Window.partitionBy("symbol").orderBy("day")
    return daily_volume(quotes).withColumn("change", F.col("volume") - F.lag("volume").over(w))


def with_returns(
    quotes: DataFrame, window_rows: int = 1, cols: tuple = (), bucket_micros: int = MICROS_PER_HOUR
) -> DataFrame:
    """Per-quote ``prev_price``, ``change`` and ``ret`` with bucket context.

    Keeps ``window_rows - 1`` further context rows so that trailing row
    frames of that many rows are exact. Returns the bucketed frame with
    context rows; callers window over :func:`bucket_window` and finish
    with :func:`own_rows`.
    """
    ctx = with_context(
        quotes, SYM, T, before=max(window_rows, 1), cols=("price_usd", *cols), bucket_micros=bucket_micros
    )
    w = bucket_window(SYM, T)
    prev = F.lag("price_usd").over(w)
    return (
        ctx.withColumn("prev_price", prev)
        .withColumn("change", F.col("price_usd") - F.col("prev_price"))
        .withColumn("ret", F.try_divide(F.col("change"), F.col("prev_price")))
    )


def price_movement(quotes: DataFrame, n: int = 24) -> DataFrame:
    """Change and return against the previous quote, and a trailing mean of ``n`` quotes."""
    frame = with_returns(quotes, window_rows=n - 1, bucket_micros=LONG_BUCKET_MICROS)
    w = bucket_window(SYM, T).rowsBetween(-(n - 1), 0)
    return own_rows(frame.withColumn("moving_avg", F.avg("price_usd").over(w))).select(
        "symbol", T, "price_usd", "change", "ret", "moving_avg"
    )


def price_volatility(quotes: DataFrame, n: int = 24) -> DataFrame:
    """Sample standard deviation of the last ``n`` quote-to-quote returns."""
    frame = with_returns(quotes, window_rows=n, bucket_micros=LONG_BUCKET_MICROS)
    w = bucket_window(SYM, T).rowsBetween(-(n - 1), 0)
    return own_rows(frame.withColumn("volatility", F.stddev_samp("ret").over(w))).select("symbol", T, "volatility")


def price_jump_outliers(quotes: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Quotes whose return against the previous quote exceeds ``threshold`` in size."""
    frame = own_rows(with_returns(quotes))
    return frame.where(F.col("ret").isNotNull() & (F.abs("ret") > threshold)).select(
        "symbol", T, "price_usd", "prev_price", "ret"
    )


def daily_market_summary(quotes: DataFrame) -> DataFrame:
    """Daily dashboard row per coin: range, volume, VWAP, daily return, intraday volatility."""
    per_quote = own_rows(with_returns(quotes, cols=("volume_usd",)))
    daily = (
        per_quote.withColumn("day", utc_date(F.col(T)))
        .groupBy("symbol", "day")
        .agg(*_ohlc(), *_vwap_parts(), F.stddev_samp("ret").alias("intraday_vol"))
    )
    w = Window.partitionBy("symbol").orderBy("day")
    prev_close = F.lag("close").over(w)
    return daily.select(
        "symbol",
        "day",
        "open",
        "high",
        "low",
        "close",
        "n",
        "volume",
        _vwap(F.col("volume"), F.col("_pv")).alias("vwap"),
        (F.try_divide(F.col("close"), prev_close) - F.lit(1.0)).alias("daily_return"),
        "intraday_vol",
    )


def daily_returns(quotes: DataFrame) -> DataFrame:
    """Close-to-close return per coin and day with quotes."""
    closes = (
        quotes.withColumn("day", utc_date(F.col(T)))
        .groupBy("symbol", "day")
        .agg(F.max_by("price_usd", T).alias("close"))
    )
    w = Window.partitionBy("symbol").orderBy("day")
    return closes.withColumn("daily_return", F.try_divide(F.col("close"), F.lag("close").over(w)) - F.lit(1.0))


def top_movers_daily(quotes: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` biggest gainers and losers per day; ties to the smaller symbol."""
    rets = daily_returns(quotes).where(F.col("daily_return").isNotNull())
    out = None
    for direction, ordering in (("gain", F.col("daily_return").desc()), ("loss", F.col("daily_return").asc())):
        w = Window.partitionBy("day").orderBy(ordering, F.col("symbol").asc())
        ranked = (
            rets.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("day", F.lit(direction).alias("direction"), F.col("rank").cast("int"), "symbol", "daily_return")
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def rolling_24h_volume(quotes: DataFrame, hours: int = 24, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Quotes and volume of the coin over the trailing ``hours`` of observation time.

    A quote's total has three parts: the quotes of its own time bucket up to
    it, those of the bucket ``hours`` earlier that lie within reach, found by a
    marker row there, and the totals of the buckets between. So no task holds
    more than a bucket of one coin whatever the window length, and nothing is
    subtracted, which would lose small volumes beside large ones.
    ``bucket_micros`` must divide the window.
    """
    width = hours * MICROS_PER_HOUR
    if width % bucket_micros:
        raise ValueError("buckets must divide the window")
    base = quotes.select("symbol", T, F.unix_micros(T).alias("_at"), F.col("volume_usd").alias("_v"))
    marks = base.select("symbol", T, (F.col("_at") - width).alias("_at"), F.lit(None).cast("double").alias("_v"), F.lit(0).alias("_own"))
    rows = base.withColumn("_own", F.lit(1)).unionByName(marks)
    rows = rows.withColumn(BUCKET, F.floor(F.col("_at") / F.lit(bucket_micros)).cast("bigint"))
    bucket = Window.partitionBy("symbol", BUCKET)
    upto = bucket.orderBy("_at", "_own").rowsBetween(Window.unboundedPreceding, 0)
    after = bucket.orderBy(F.desc("_at"), "_own").rowsBetween(Window.unboundedPreceding, 0)

    def part(column: str) -> Column:
        return F.when(F.col("_own") == 1, F.sum(column).over(upto)).otherwise(F.sum(column).over(after))

    parts = rows.select("symbol", T, F.when(F.col("_own") == 1, F.col(BUCKET)).alias(BUCKET), part("_own").alias("_n"), part("_v").alias("_v"))
    ends = parts.groupBy("symbol", T).agg(F.max(BUCKET).alias(BUCKET), F.sum("_n").alias("_n"), F.sum("_v").alias("_v"))
    totals = rows.where("_own = 1").groupBy("symbol", BUCKET).agg(F.count(F.lit(1)).alias("_tn"), F.sum("_v").alias("_tv"))
    between = Window.partitionBy("symbol").orderBy(BUCKET).rangeBetween(1 - width // bucket_micros, -1)
    none = F.lit(width == bucket_micros)
    middle = totals.select(
        "symbol", BUCKET, F.when(~none, F.sum("_tn").over(between)).alias("_tn"), F.when(~none, F.sum("_tv").over(between)).alias("_tv")
    )
    volume = F.coalesce(F.col("_v") + F.col("_tv"), "_v", "_tv")
    count = (F.col("_n") + F.coalesce("_tn", F.lit(0))).cast("bigint")
    return ends.join(middle, ["symbol", BUCKET]).select("symbol", T, count.alias("quotes_24h"), volume.alias("volume_24h"))


def max_drawdown(quotes: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of each coin's price, with peak and trough times.

    The running peak is a running maximum of ``(price, -time)`` (highest
    price, earliest time): within a bucket by a window, across buckets by
    a running maximum over per-bucket summaries. The final per-coin
    maximum is a hash aggregation.
    """
    base = with_context(quotes, SYM, T, cols=("price_usd",))
    peak_key = F.struct(F.col("price_usd").alias("p"), (-F.unix_micros(T)).alias("neg_t"))
    local = base.withColumn("_peak", F.max(peak_key).over(bucket_window(SYM, T).rowsBetween(Window.unboundedPreceding, 0)))
    earlier = bucket_prefix(base.withColumn("_k", peak_key), SYM, F.max("_k"), "max", "_before")
    joined = local.join(earlier, ["symbol", BUCKET], "left")
    peak = F.when(F.col("_before").isNull() | (F.col("_peak") > F.col("_before")), F.col("_peak")).otherwise(F.col("_before"))
    dd = F.when(F.col("_m.p") == 0, F.lit(0.0)).otherwise(F.lit(1.0) - F.col("price_usd") / F.col("_m.p"))
    scored = joined.withColumn("_m", peak).withColumn("_dd", dd)
    best = scored.groupBy("symbol").agg(
        F.max(F.struct(F.col("_dd").alias("dd"), (-F.unix_micros(T)).alias("neg_t"), F.col("_m.neg_t").alias("peak_neg_t"))).alias("_b")
    )
    some = F.col("_b.dd") > 0
    return best.select(
        "symbol",
        F.col("_b.dd").alias("max_drawdown"),
        F.when(some, F.timestamp_micros(-F.col("_b.peak_neg_t"))).alias("peak_at"),
        F.when(some, F.timestamp_micros(-F.col("_b.neg_t"))).alias("trough_at"),
    )


def volume_share_daily(quotes: DataFrame) -> DataFrame:
    """Each coin's share of the day's total traded volume."""
    vol = daily_volume(quotes).where(F.col("volume").isNotNull())
    totals = vol.groupBy("day").agg(F.sum("volume").alias("_total"))
    return vol.join(totals, "day").select(
        "symbol", "day", "volume", F.when(F.col("_total") != 0, F.col("volume") / F.col("_total")).alias("share")
    )


def approx_distinct_symbols_daily(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact quote count and a HyperLogLog++ estimate of distinct coins per day."""
    return (
        quotes.withColumn("day", utc_date(F.col(T)))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("quotes"), F.approx_count_distinct("symbol", rsd).alias("distinct_symbols"))
    )


def approx_price_quantiles_daily(quotes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per coin and day.

    Mergeable quantile sketches (rank error about ``n / accuracy``) keep a
    busy coin-day from needing one task to sort all its quotes.
    """
    q = F.percentile_approx("price_usd", [0.05, 0.5, 0.95], accuracy)
    return (
        quotes.withColumn("day", utc_date(F.col(T)))
        .groupBy("symbol", "day")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("symbol", "day", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))
    )


def approx_top_volume_coins(quotes: DataFrame, threshold: float = 0.0075) -> DataFrame:
    """Coins carrying at least about ``threshold`` of a day's traded volume.

    Per-day, per-coin volumes come from one partial aggregation, so the
    estimate is exact; the cut-off sits between the guaranteed (1%) and the
    excluded (0.5%) shares.
    """
    vol = (
        quotes.where(F.col("volume_usd").isNotNull())
        .withColumn("day", utc_date(F.col(T)))
        .groupBy("day", "symbol")
        .agg(F.sum("volume_usd").alias("volume_est"))
    )
    totals = vol.groupBy("day").agg(F.sum("volume_est").alias("_total"))
    return (
        vol.join(totals, "day")
        .where((F.col("_total") > 0) & (F.col("volume_est") >= F.col("_total") * threshold))
        .select("day", "symbol", "volume_est")
    )


def hourly_last_price_filled(quotes: DataFrame, end_hour: Column) -> DataFrame:
    """Regular hourly grid per coin up to ``end_hour``, last price carried forward."""
    bars = hourly_ohlc_bars(quotes.where(utc_hour(F.col(T)) <= end_hour)).select("symbol", "hour", "close")
    first = bars.groupBy("symbol").agg(F.min("hour").alias("_first"))
    hours = F.sequence("_first", end_hour, F.expr("INTERVAL 1 HOUR"))
    grid = first.where(F.col("_first") <= end_hour).select("symbol", F.explode(hours).alias("hour"))
    w = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(bars, ["symbol", "hour"], "left")
        .withColumn("price_usd", F.last("close", ignorenulls=True).over(w))
        .select("symbol", "hour", "price_usd", F.col("close").isNull().alias("filled"))
    )


def hourly_returns(quotes: DataFrame) -> DataFrame:
    """Hour-over-hour close returns per coin (consecutive hours, non-zero base)."""
    bars = hourly_ohlc_bars(quotes).select("symbol", "hour", "close")
    w = Window.partitionBy("symbol").orderBy("hour")
    prev_hour = F.lag("hour").over(w)
    prev_close = F.lag("close").over(w)
    consecutive = prev_hour == F.col("hour") - F.expr("INTERVAL 1 HOUR")
    ret = F.when(consecutive & (prev_close != 0), F.col("close") / prev_close - F.lit(1.0))
    return bars.withColumn("ret", ret).where(F.col("ret").isNotNull()).select("symbol", "hour", "ret")


def equal_weight_index_hourly(quotes: DataFrame, base: float = 100.0) -> DataFrame:
    """Equal-weighted index of hourly returns across coins.

    The index is a running product over the hourly series, which has one
    row per hour of the period.
    """
    per_hour = hourly_returns(quotes).groupBy("hour").agg(
        F.count(F.lit(1)).alias("coins"), F.avg("ret").alias("mean_return")
    )
    w = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return per_hour.withColumn("index_level", F.lit(base) * F.product(F.lit(1.0) + F.col("mean_return")).over(w))


def hourly_coverage_gaps(quotes: DataFrame) -> DataFrame:
    """Runs of hours without quotes between a coin's first and last quoted hour."""
    hours = quotes.select("symbol", utc_hour(F.col(T)).alias("hour")).distinct()
    w = Window.partitionBy("symbol").orderBy("hour")
    nxt = F.lead("hour").over(w)
    gaps = hours.withColumn("_next", nxt).where(F.col("_next").isNotNull())
    span = F.floor((F.unix_micros("_next") - F.unix_micros("hour")) / F.lit(MICROS_PER_HOUR)).cast("bigint")
    return (
        gaps.withColumn("_span", span)
        .where(F.col("_span") > 1)
        .select(
            "symbol",
            (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
            (F.col("_next") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
            (F.col("_span") - 1).alias("hours"),
        )
    )


def stale_price_runs(quotes: DataFrame, min_quotes: int = 3) -> DataFrame:
    """Runs of at least ``min_quotes`` consecutive quotes with the same price.

    Runs are numbered by a running count of price changes: within a bucket
    by a window, across buckets by a running sum over per-bucket counts.
    Runs are then closed with a hash aggregation, so a long run of a busy
    coin is summed in parts.
    """
    frame = own_rows_keep_bucket(with_returns(quotes))
    starts = frame.withColumn("_start", (F.col("prev_price").isNull() | (F.col("price_usd") != F.col("prev_price"))).cast("long"))
    local = starts.withColumn("_local", F.sum("_start").over(bucket_window(SYM, T).rowsBetween(Window.unboundedPreceding, 0)))
    before = bucket_prefix(starts, SYM, F.sum("_start"), "sum", "_before")
    runs = local.join(before, ["symbol", BUCKET], "left").withColumn(
        "_run", F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local")
    )
    return (
        runs.groupBy("symbol", "_run")
        .agg(
            F.min(T).alias("run_start"),
            F.max(T).alias("run_end"),
            F.count(F.lit(1)).alias("quotes"),
            F.first("price_usd").alias("price_usd"),
        )
        .where(F.col("quotes") >= min_quotes)
        .drop("_run")
    )


def own_rows_keep_bucket(df: DataFrame) -> DataFrame:
    """Drop context rows but keep the bucket column."""
    return df.where(~F.col(CONTEXT)).drop(CONTEXT)


def feed_freshness(coins: DataFrame, quotes: DataFrame, ref: Column, stale_minutes: int = 60) -> DataFrame:
    """Minutes since each listed coin's latest quote at ``ref``; stale when none or too old."""
    last = quotes.where(F.col(T) <= ref).groupBy("symbol").agg(F.max(T).alias("last_observed_at"))
    minutes = F.floor((F.unix_micros(ref) - F.unix_micros("last_observed_at")) / F.lit(60_000_000)).cast("bigint")
    return (
        coins.select("coin_id")
        .join(last.withColumnRenamed("symbol", "coin_id"), "coin_id", "left")
        .withColumn("staleness_minutes", minutes)
        .withColumn("is_stale", F.col("staleness_minutes").isNull() | (F.col("staleness_minutes") > stale_minutes))
        .select("coin_id", "last_observed_at", "staleness_minutes", "is_stale")
    )


__all__ = [
    "hourly_ohlc_bars",
    "price_history_daily",
    "vwap_daily",
    "volume_change",
    "price_movement",
    "price_volatility",
    "price_jump_outliers",
    "daily_market_summary",
    "top_movers_daily",
    "rolling_24h_volume",
    "max_drawdown",
    "volume_share_daily",
    "approx_distinct_symbols_daily",
    "approx_price_quantiles_daily",
    "approx_top_volume_coins",
    "hourly_last_price_filled",
    "hourly_returns",
    "equal_weight_index_hourly",
    "hourly_coverage_gaps",
    "stale_price_runs",
    "feed_freshness",
]


def coin_listing_lag(coins: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per listed coin: listing date, first quote, days between, and quotes before listing.

    The feed is reduced to each id's first quote time (partial aggregation)
    before it meets the coin list. ``lag_days`` is the UTC date of the first
    quote minus ``listed_on``; ``quoted_before_listing`` is true when it is
    negative, null when either date is unknown.
    """
    first = quotes.groupBy("symbol").agg(F.min(T).alias("first_quote_at"))
    lag = F.datediff(utc_date(F.col("first_quote_at")), F.col("listed_on"))
    return (
        coins.select("coin_id", "listed_on")
        .join(first.withColumnRenamed("symbol", "coin_id"), "coin_id", "left")
        .select("coin_id", "listed_on", "first_quote_at", lag.cast("bigint").alias("lag_days"))
        .withColumn("quoted_before_listing", F.col("lag_days") < 0)
    )
