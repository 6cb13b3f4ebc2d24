"""Order-dependent windows over long per-coin series, split into time buckets.

A window partitioned by coin alone sends a hot coin's whole history to one
task. Instead each series is cut into fixed time buckets and every bucket is
given the few rows it needs from its neighbours (its *context*): the last
``before`` rows preceding the bucket and the first ``after`` rows following
it. Windows then partition by ``(coin, bucket)``, so the work spreads over
many tasks while lag/lead and row frames of bounded size stay exact.

Context rows are found without scanning whole series: the ``before`` last
(``after`` first) rows of each bucket are kept with a per-bucket row limit,
which Spark applies before the shuffle, and a window over the tiny
per-bucket summaries gathers the nearest ones across empty stretches.

Prefix quantities over a whole series (running maxima, run counters) use
:func:`bucket_prefix`: an aggregate per bucket, then a running aggregate
over the per-bucket summaries, which hold one row per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricevault.functions.timeutil import MICROS_PER_HOUR, bucket_index

BUCKET = "_bucket"
CONTEXT = "_context"


def _edge_rows(df: DataFrame, keys: Sequence[str], order: str, n: int, last: bool, cols: Sequence[str]) -> DataFrame:
    """Per ``(keys, bucket)``: array of its ``n`` last (or first) rows, sorted by ``order``."""
    ordering = F.col(order).desc() if last else F.col(order).asc()
    w = Window.partitionBy(*keys, BUCKET).orderBy(ordering)
    return (
        df.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= n)
        .groupBy(*keys, BUCKET)
        .agg(F.array_sort(F.collect_list(F.struct(order, *cols))).alias("_edge"))
    )


def with_context(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    before: int = 0,
    after: int = 0,
    cols: Sequence[str] = (),
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Rows of ``df`` tagged with a bucket, plus context rows of neighbours.

    Output columns: ``keys``, ``order``, ``cols``, ``_bucket`` and
    ``_context`` (true for borrowed rows). ``order`` must be unique within
    ``keys``. Partition windows by ``keys + [_bucket]`` and keep rows with
    ``_context`` false.
    """
    base = df.select(*keys, order, *cols).withColumn(BUCKET, bucket_index(F.col(order), bucket_micros))
    parts = [base.withColumn(CONTEXT, F.lit(False))]
    for n, last in ((before, True), (after, False)):
        if n <= 0:
            continue
        edges = _edge_rows(base, keys, order, n, last, cols)
        frame = (-n, -1) if last else (1, n)
        w = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(*frame)
        near = F.array_sort(F.flatten(F.collect_list("_edge").over(w)))
        if last:
            picked = F.slice(near, F.greatest(F.size(near) - F.lit(n - 1), F.lit(1)), n)
        else:
            picked = F.slice(near, 1, n)
        ctx = (
            edges.select(*keys, BUCKET, picked.alias("_near"))
            .select(*keys, BUCKET, F.inline("_near"))
            .withColumn(CONTEXT, F.lit(True))
        )
        parts.append(ctx.select(*keys, order, *cols, BUCKET, CONTEXT))
    out = parts[0].select(*keys, order, *cols, BUCKET, CONTEXT)
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bucket_window(keys: Sequence[str], order: str) -> Window:
    """Window over one bucket of one series, in series order."""
    return Window.partitionBy(*keys, BUCKET).orderBy(order)


def own_rows(df: DataFrame) -> DataFrame:
    """Drop context rows and the helper columns."""
    return df.where(~F.col(CONTEXT)).drop(CONTEXT, BUCKET)


def bucket_prefix(
    df: DataFrame,
    keys: Sequence[str],
    per_bucket: Column,
    combine: str,
    name: str,
) -> DataFrame:
    """Running aggregate of earlier buckets, one row per ``(keys, bucket)``.

    ``per_bucket`` is an aggregate over one bucket's rows; ``combine`` names
    the window aggregate (``sum`` or ``max``) that folds the summaries of all
    earlier buckets into column ``name`` (null for the first bucket).
    """
    summary = df.groupBy(*keys, BUCKET).agg(per_bucket.alias("_s"))
    w = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    folded = getattr(F, combine)("_s").over(w)
    return summary.select(*keys, BUCKET, folded.alias(name))
