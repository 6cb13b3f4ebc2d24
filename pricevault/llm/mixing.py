"""Mix sources to target weights.

A budget of tokens flows down a tree, such as domain, language, source. Each
node shares its budget among its children by weight. A child that can't use
its share, even when repeated for the allowed number of epochs, takes what it
has, and its brothers share the rest by weight; only what a whole subtree
can't use goes back to the level above. Where each document has to occur at
least so many times, a child with too small a share gets more, at its
brothers' cost. A leaf then gives whole epochs and, of
one more epoch in a seeded order, the prefix that fills its budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricevault.llm.stored import stored

#: An epoch's order is cut into this many buckets, so that no task sorts a whole leaf.
BUCKET_BITS = 12
#: Leaves (some 100 bytes each) are broadcast up to this many; beyond it the join shuffles.
MAX_BROADCAST_LEAVES = 500_000


def word_count(text: str = "text") -> Column:
    """Blank-separated words, as a measure of tokens that needs no tokenizer; null has none."""
    body = F.trim(F.coalesce(text, F.lit("")))
    return F.when(body == "", 0).otherwise(F.char_length(body) - F.char_length(F.replace(body, F.lit(" "), F.lit(""))) + 1).cast("long")


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    chosen = F.lit(1.0)
    for value, weight in weights.get(level, {}).items():
        chosen = F.when(F.col(level) == value, float(weight)).otherwise(chosen)
    return chosen


def _fill(nodes: DataFrame, above: list[str]) -> DataFrame:
    """``given`` tokens of each family, shared among brothers by weight ``w`` within their bounds ``least`` and ``most``.

    All brothers get the same number of tokens for their weight, but for those
    at a bound. That rate is found from the rates at which brothers leave
    their lower bound or reach their upper one, between which the family's sum
    grows evenly.
    """
    family = Window.partitionBy(*above)
    steps = "inline(array(named_struct('rate', least / w, 'fixed', -least, 'slope', w, 'once', true), named_struct('rate', most / w, 'fixed', most, 'slope', -w, 'once', false)))"
    sums = nodes.withColumns({"floor": F.sum("least").over(family), "all_w": F.sum("w").over(family)})
    so_far = family.orderBy("rate")
    steps = sums.select("*", F.expr(steps)).withColumns(
        {"fixed": F.col("floor") + F.sum("fixed").over(so_far), "slope": F.sum("slope").over(so_far)}
    )
    reached = F.when(F.col("fixed") + F.col("slope") * F.col("rate") <= F.col("given"), F.col("rate"))
    growing = F.col("slope") > 1e-9 * F.col("all_w")
    exact = F.when(growing, (F.col("given") - F.col("fixed")) / F.col("slope")).otherwise(F.col("rate"))
    rate = F.coalesce(F.max_by(exact, reached).over(family), F.lit(0.0))
    filled = steps.withColumn("given", F.greatest("least", F.least("most", rate * F.col("w"))))
    return filled.filter("once").withColumn("wanted", F.col("wanted") * F.col("w") / F.col("all_w"))


def leaf_budgets(supply: DataFrame, levels: list[str], weights: dict, sizes: list[float], max_epochs: float, min_epochs: float = 0.0) -> DataFrame:
    """The ``budget`` of each leaf, and ``wanted``, its part of the mix by weights alone.

    ``supply`` has the levels and ``tokens`` of each leaf. ``sizes`` are sizes
    of the mix as parts of all tokens; the one whose mix comes closest to the
    weights is taken, of equal ones the first.
    """
    tried = supply.withColumn("_size", F.explode(F.array(*[F.lit(float(s)) for s in sizes])))
    total = F.sum("tokens").over(Window.partitionBy("_size")) * F.col("_size")
    budgets = tried.select("_size", total.alias("given"), F.lit(1.0).alias("wanted")).distinct()
    for depth, level in enumerate(levels, 1):
        path, above = ["_size", *levels[:depth]], ["_size", *levels[: depth - 1]]
        tokens = F.sum("tokens")
        nodes = tried.groupBy(*path).agg((tokens * float(min_epochs)).alias("least"), (tokens * float(max_epochs)).alias("most"))
        budgets = _fill(nodes.withColumn("w", _weight(level, weights)).join(budgets, above), above).select(*path, "given", "wanted")
    budgets = stored(budgets.withColumnRenamed("given", "budget"), "leaf-shares")
    if len(sizes) > 1:
        part = F.col("budget") / F.sum("budget").over(Window.partitionBy("_size"))
        missed = budgets.withColumn("missed", F.abs(part - F.col("wanted"))).groupBy("_size").agg(F.round(F.sum("missed"), 9).alias("missed"))
        best = missed.orderBy("missed", "_size").select("_size").first()
        budgets = budgets.filter(F.col("_size") == (best["_size"] if best else 0.0))
    return budgets.drop("_size")


def choose_documents(
    docs: DataFrame,
    levels: list[str],
    weights: dict[str, dict[str, float]],
    share: float | list[float],
    max_epochs: float = 1.0,
    tokens: str = "n_tokens",
    seed: int = 0,
    min_epochs: float = 0.0,
) -> DataFrame:
    """The chosen documents with ``copies``, how many epochs each takes part in.

    ``share`` is the budget as a part of all tokens; of several, the one whose
    mix comes closest to the weights is taken. With ``min_epochs`` of 1, no
    document is left out. ``weights`` maps a level to the weights (above 0) of
    its values; others weigh 1. Null in a level is a value of its own.
    Documents without tokens are in every whole epoch and in a prefix that
    reaches them. Rows alike in doc_id are chosen together.
    All columns are kept; a column named ``copies`` is replaced.
    """
    names = [n for n in docs.columns if n != "copies"]
    keys = [F.coalesce(F.col(f"`{v}`").cast("string"), F.lit("(none)")).alias(f"_{v}") for v in levels]
    own = [f"_{v}" for v in levels]
    order = F.xxhash64(F.lit(seed), "doc_id")
    rows = docs.select(F.struct(*[F.col(f"`{n}`") for n in names]).alias("_doc"), *keys, F.col(tokens).alias("_n"), order.alias("_order"))
    bucket = F.shiftright("_order", 64 - BUCKET_BITS).alias("_bucket")
    sums = stored(rows.groupBy(*own, bucket).agg(F.sum("_n").alias("tokens")), "bucket-tokens")
    supply = sums.groupBy(*own).agg(F.sum("tokens").alias("tokens"))
    named = {f"_{k}": v for k, v in weights.items()}
    sizes = share if isinstance(share, list) else [share]
    budgets = leaf_budgets(supply, own, named, sizes, max_epochs, min_epochs).drop("wanted")
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1).alias("_whole")
    leaves = stored(supply.join(budgets, own).select(*own, whole, (F.col("budget") - F.col("tokens") * F.col("_whole")).alias("_rest")), "leaf-budgets")
    few = leaves.count() <= MAX_BROADCAST_LEAVES
    sent = F.broadcast if few else (lambda df: df)
    # The bucket in which a leaf's prefix ends, and what is left for it there.
    before = F.coalesce(F.sum("tokens").over(Window.partitionBy(*own).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = sums.withColumn("_before", before).join(sent(leaves), own)
    last = reached.filter("_before <= _rest AND _before + tokens > _rest").groupBy(*own).agg(
        F.min_by(F.struct("_bucket", (F.col("_rest") - F.col("_before")).alias("left")), "_bucket").alias("_last")
    )
    ends = last.select(*own, F.col("_last._bucket").alias("_bucket"), F.col("_last.left").alias("_left"))
    edge = rows.select(*own, "_n", "_order", bucket).join(sent(ends), [*own, "_bucket"])
    run = F.sum("_n").over(Window.partitionBy(*own, "_bucket").orderBy("_order").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    cut = edge.withColumn("_run", run).filter("_run <= _left").groupBy(*own).agg(F.max("_order").alias("_cut"))
    # Without a document that fits, the prefix ends with the bucket before.
    first = F.shiftleft(F.col("_bucket").cast("long"), 64 - BUCKET_BITS)
    limits = stored(leaves.join(ends, own, "left").join(cut, own, "left").select(*own, "_whole", F.col("_bucket").isNotNull().alias("_partly"), F.coalesce("_cut", first).alias("_cut"), F.col("_cut").isNotNull().alias("_some")), "leaf-limits")
    taken = F.col("_partly") & F.when(F.col("_some"), F.col("_order") <= F.col("_limit")).otherwise(F.col("_order") < F.col("_limit"))
    copies = F.col("_whole") + F.when(taken, 1).otherwise(0)
    chosen = rows.join(sent(limits.withColumnRenamed("_cut", "_limit")), own).withColumn("copies", copies.cast("long"))
    return chosen.filter("copies > 0").select("_doc.*", "copies")
