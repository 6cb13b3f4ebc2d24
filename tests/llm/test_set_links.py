"""Links between sets against a comparison of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from pricevault.llm import ngram_join
from pricevault.llm.ngram_join import links_in_cluster


def joined(n: int, links) -> list[int]:
    """The smallest member of each set's group."""
    group = list(range(n))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def test_links_tie_together_all_similar_sets():
    random = np.random.default_rng(1)
    for _ in range(150):
        bases = [random.integers(0, 60, random.integers(1, 40)).astype(np.uint64) for _ in range(3)]
        sets = {}
        for _ in range(random.integers(2, 40)):
            own = bases[random.integers(3)].copy()
            changed = random.integers(0, len(own), random.integers(0, 5))
            own[changed] = random.integers(0, 1000, len(changed))
            own = np.unique(own[: random.integers(max(1, len(own) - 6), len(own) + 1)])
            sets[own.tobytes()] = own
        sets = list(sets.values())
        similar = set()
        for i, left in enumerate(sets):
            for j, right in enumerate(sets[:i]):
                both = len(np.intersect1d(left, right))
                if 100 * both >= 80 * (len(left) + len(right) - both):
                    similar.add((i, j))
        links = {(max(pair), min(pair)) for pair in links_in_cluster(sets)}
        assert links <= similar
        assert joined(len(sets), links) == joined(len(sets), similar)


def test_tasks_stay_small_in_a_cluster_of_half_boilerplate(spark, monkeypatch):
    """The texts are made up: all share their first half, and in some families each copy is only like the last and next."""
    most, join = [], ngram_join._join_clusters

    def watched(rows):
        sizes = rows.groupBy("cluster", "part").agg(F.sum(F.octet_length("grams") / 8).alias("n"))
        most.append(sizes.agg(F.max("n")).first()[0] or 0)
        return join(rows)

    monkeypatch.setattr(ngram_join, "TASK_GRAMS", 2000)
    monkeypatch.setattr(ngram_join, "_join_clusters", watched)
    shared, texts, expected = [f"same{k}" for k in range(70)], [], []
    for i in range(60):
        own = [f"own{i}x{k}" for k in range(40)]
        for copy in range(1 + 5 * (i % 3 == 0)):
            expected.append(len(texts) - copy)
            texts.append(" ".join([*shared, *own[: 40 - 5 * copy], *[f"new{i}x{k}" for k in range(40 - 5 * copy, 40)]]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in ngram_join.near_duplicate_groups(docs).collect()}
    assert [got[i] for i in range(len(texts))] == expected
    assert len(most) == 2 and max(most) <= 2 * 2000
