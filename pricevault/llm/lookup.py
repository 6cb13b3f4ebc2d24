"""Joins with a table of one row per key, where a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it has over one in this many rows, so there are fewer frequent keys than this.
FREQUENT = 1000


def with_values(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the other columns of ``table``, null where it lacks the key; null keys are equal.

    ``table`` has one row per key, with the key's number of rows in
    ``n_rows``. Values of frequent keys are sent to all tasks. Only the other
    rows are shuffled by key, so no key can fill a task. Both tables are read
    twice and should be stored.
    """
    total = table.agg(F.sum("n_rows")).first()[0] or 0
    often = F.col("n_rows") * FREQUENT > total
    values = [c for c in table.columns if c not in (key, "n_rows")]

    def joined(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.select(F.col(key).alias("_key"), F.lit(True).alias("_found"), *values)
        return left.join(right, left[key].eqNullSafe(right["_key"]), "left").drop("_key")

    first = joined(rows, F.broadcast(table.filter(often)))
    others = joined(first.filter("_found IS NULL").select(*rows.columns), table.filter(~often))
    return first.filter("_found").unionByName(others).drop("_found")
