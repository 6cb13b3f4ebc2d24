"""Connected components of a graph that is far too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.llm.stored import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to its smallest one."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = both.join(least, "a")
    if larger:  # no more rows than before; the next step removes repeated ones
        return tied.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
    tied = tied.select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("e")).select(
        F.col("e.b").alias("a"), F.col("e.m").alias("b")
    )
    return tied.filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, label) of every node of the edges (a, b); the label is the component's smallest node.

    Large-star and small-star steps alternate until every node is tied to its
    label. No node's neighbours are gathered in one place: a step only takes
    their minimum, which is combined before the shuffle.
    """
    now = stored(edges.filter("a <> b").select("a", "b").distinct(), "edges")
    mark = None
    while True:
        now = stored(_star(stored(_star(now, True), "edges"), False), "edges")
        row = now.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if mark == tuple(row):
            break
        mark = tuple(row)
    labels = now.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return labels.unionByName(labels.select(F.col("label").alias("node"), "label").distinct())
