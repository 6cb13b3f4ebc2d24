"""Reconciliation of snapshot quotes with the tick feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricevault.functions.timeutil import MICROS_PER_HOUR, bucket_index


def snapshot_tick_deviation(snapshots: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each snapshot quote against the latest tick of its coin in the hour before it.

    ``snapshots`` and ``ticks`` are ``(symbol, observed_at, price_usd)``. Both
    are cut into hour buckets; each bucket's last tick is also handed to the
    next bucket, which is all a one-hour look-back can reach. A window per
    ``(symbol, hour)`` then carries the latest tick forward to each snapshot,
    an as-of join without pairing every snapshot with every tick.
    """
    bucket = bucket_index(F.col("observed_at"), MICROS_PER_HOUR)
    snap = snapshots.select(
        "symbol", "observed_at", bucket.alias("_b"), F.lit(1).alias("_kind"),
        F.col("price_usd").alias("snapshot_price"), F.lit(None).cast("struct<t:timestamp,p:double>").alias("_tick"),
    )
    wanted = snap.select("symbol").distinct()
    own = ticks.join(wanted, "symbol", "left_semi").select(
        "symbol", "observed_at", bucket.alias("_b"), F.lit(0).alias("_kind"), F.lit(None).cast("double").alias("snapshot_price"),
        F.struct(F.col("observed_at").alias("t"), F.col("price_usd").alias("p")).alias("_tick"),
    )
    carried = (
        own.groupBy("symbol", "_b")
        .agg(F.max("_tick").alias("_tick"))
        .select(
            "symbol", F.col("_tick.t").alias("observed_at"), (F.col("_b") + 1).alias("_b"), F.lit(0).alias("_kind"),
            F.lit(None).cast("double").alias("snapshot_price"), "_tick",
        )
    )
    rows = snap.unionByName(own).unionByName(carried)
    w = Window.partitionBy("symbol", "_b").orderBy("observed_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last("_tick", ignorenulls=True).over(w)
    found = rows.withColumn("_last", latest).where(F.col("_kind") == 1)
    in_reach = F.col("_last.t") >= F.col("observed_at") - F.expr("INTERVAL 1 HOUR")
    tick_t = F.when(in_reach, F.col("_last.t"))
    tick_p = F.when(in_reach, F.col("_last.p"))
    return found.select(
        "symbol",
        "observed_at",
        "snapshot_price",
        tick_t.alias("tick_observed_at"),
        tick_p.alias("tick_price"),
        F.when(tick_p != 0, F.col("snapshot_price") / tick_p - F.lit(1.0)).alias("deviation"),
    )
