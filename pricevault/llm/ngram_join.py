"""Near duplicates by an exact Jaccard join of word n-gram sets.

Sketches of the sets put those that can be similar enough into clusters, with
a stated and negligible chance to part two that are linked. In a cluster the
sets are ordered alike, with the most shared n-grams first, and stored in a
prefix tree. All sets run through it together: those with a common beginning
are compared once for that part, and a set leaves a branch as soon as the
n-grams that remain can't reach the similarity, or when it is linked already.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricevault.llm.components import components
from pricevault.llm.packed import LOWER, scrambled, small_batches, span_hashes, spread, text_bytes, words
from pricevault.llm.stored import stored
from pricevault.workers import ship_package

WORDS = 5
#: Similarity in percent of the union.
PERCENT = 80
#: Sets are paired when all hashes of a band agree. With 80 bands of 6, two sets
#: at the least similarity share no band with a chance of 3 in 100 billion.
BANDS, ROWS = 80, 6
#: Pairs go on when at least this part of this many hashes agrees; linked sets agree in some 80 %.
TIED, ESTIMATES = 0.4, 128
_FACTORS = np.random.default_rng(11).integers(0, 2**31, BANDS * ROWS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = np.random.default_rng(12).integers(0, 2**32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32)
#: A task joins sets of this many n-grams in all (8 bytes each).
TASK_GRAMS = 2_000_000
#: Up to this many document ids (8 bytes each) are broadcast; beyond it the join shuffles.
MAX_BROADCAST_IDS = 4_000_000


def gram_sets(column: pa.Array) -> list[np.ndarray]:
    """The hashed n-grams of each text, sorted and without repeats.

    Words are runs without ASCII white space, A-Z in lower case. A text of
    fewer words than an n-gram has its whole sequence as one; without words
    the set is empty.
    """
    data, bounds = text_bytes(column)
    data = LOWER[data]
    begins, ends, texts = words(data, bounds)
    hashes = span_hashes(data, begins, ends)
    first = np.searchsorted(texts, np.arange(len(column) + 1))
    mixed = np.zeros(max(0, len(hashes) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(mixed)]
    mixed = scrambled(mixed)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= WORDS:
            sets.append(np.unique(mixed[a : b - WORDS + 1]))
        elif b > a:
            short = np.uint64(b - a)
            for h in hashes[a:b]:
                short = scrambled(np.array([short]) + h)[0]
            sets.append(np.array([short]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def least_hashes(grams: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set; sets agree in it as often as they are similar."""
    low = (grams >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 1024):
        mixed = (low[None, at : at + 1024] ^ _SHIFTS[:, None]) * _FACTORS[:, None]
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        np.minimum(out, mixed.min(1), out=out)
    return out


def set_sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_grams, set_id (equal for equal sets), bands (for pairing) and sketch (for estimates)."""

    def sketch(batches):
        steps = np.uint64(0x9E3779B97F4A7C15) * np.arange(1, BANDS + 1, dtype=np.uint64)
        for batch in small_batches(batches, 1, 2 << 20):
            sets = gram_sets(batch.column(1))
            ids, bands, sketches = np.zeros(len(sets), np.uint64), [], []
            for k, grams in enumerate(sets):
                if not len(grams):
                    sketches.append(b"")
                    continue
                both = np.array([grams.sum(), np.bitwise_xor.reduce(scrambled(grams))])
                ids[k] = scrambled(both[:1] + both[1:] * np.uint64(3))[0]
                least = least_hashes(grams)
                band = steps.copy()
                for row in least.reshape(ROWS, BANDS).astype(np.uint64):
                    band = scrambled(band + row)
                bands.append(band)
                sketches.append(least[:ESTIMATES].astype(np.uint16).tobytes())
            ends = np.concatenate([[0], np.cumsum([BANDS * bool(s) for s in sketches])]).astype(np.int32)
            flat = _signed(np.concatenate([*bands, np.zeros(0, np.uint64)]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(_signed(ids)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                    pa.array(sketches, pa.binary()),
                ],
                names=["doc_id", "n_grams", "set_id", "bands", "sketch"],
            )

    schema = "doc_id long, n_grams long, set_id long, bands array<long>, sketch binary"
    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def _alike(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets whose sketches agree in at least ``TIED`` of their hashes."""
    rows = pairs.join(sketches.select(F.col("set_id").alias("a"), F.col("sketch").alias("_a")), "a").join(
        sketches.select(F.col("set_id").alias("b"), F.col("sketch").alias("_b")), "b"
    )

    def compare(batches):
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, ESTIMATES) for k in (2, 3)
            )
            yield batch.select(["a", "b"]).filter(pa.array((left == right).mean(1) >= TIED))

    return rows.select("a", "b", "_a", "_b").mapInArrow(compare, "a long, b long")


class PrefixTree:
    """Sets as paths of a compressed prefix tree; the leaves under a node are neighbours."""

    def __init__(self, sets: list[np.ndarray]):
        grams, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(grams), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(grams))  # shared n-grams first: long common paths
        paths = [np.sort(p) for p in np.split(rank[places], np.cumsum([len(s) for s in sets])[:-1])]
        keys = [p.astype(">u4").tobytes() for p in paths]
        #: The set of each leaf.
        self.order = sorted(range(len(sets)), key=keys.__getitem__)
        self.paths = [paths[i] for i in self.order]
        self.sizes = np.array([len(p) for p in self.paths])
        #: How much of its path each leaf shares with the leaf before.
        self.shared = np.zeros(len(sets), np.int64)
        for k in range(1, len(sets)):
            size = min(self.sizes[k - 1], self.sizes[k])
            differ = self.paths[k - 1][:size] != self.paths[k][:size]
            self.shared[k] = differ.argmax() if differ.any() else size
        self.n_grams = len(grams)
        flat, leaves = np.concatenate(self.paths), np.repeat(np.arange(len(sets)), self.sizes)
        self._entries = leaves * self.n_grams + flat  # ascends
        self._first_entry = np.cumsum(self.sizes) - self.sizes
        self._holders = leaves[np.argsort(flat, kind="stable")]
        self._n_holders = np.bincount(flat, minlength=self.n_grams)
        self._first_holder = np.cumsum(self._n_holders) - self._n_holders

    def depth(self, first: int, last: int) -> int:
        """How many n-grams the leaves from ``first`` to before ``last`` begin with in common."""
        return int(self.shared[first + 1 : last].min()) if last - first > 1 else int(self.sizes[first])

    def children(self, first: int, last: int, depth: int) -> list[tuple[int, int]]:
        cuts = first + 1 + np.flatnonzero(self.shared[first + 1 : last] == depth)
        return list(zip([first, *cuts.tolist()], [*cuts.tolist(), last], strict=True))

    def overlaps(self, part: np.ndarray) -> np.ndarray:
        """How many n-grams of ``part`` each leaf has."""
        holders = self._holders[spread(self._first_holder[part], self._n_holders[part])]
        return np.bincount(holders, minlength=len(self.order))

    def left_after(self, leaves: np.ndarray, gram: int) -> np.ndarray:
        """How many n-grams of each leaf come after ``gram``."""
        passed = np.searchsorted(self._entries, leaves * self.n_grams + gram, side="right")
        return self._first_entry[leaves] + self.sizes[leaves] - passed


def links_in_cluster(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of similar sets, just enough of them to tie together all that are linked.

    The tree is walked once. Each node takes along the sets that can still be
    similar to one below it, with the n-grams they have in common so far.
    """
    tree = PrefixTree(sets)
    group = np.arange(len(sets))  # by leaf
    links = []
    stack = [(0, len(sets), 0, np.arange(len(sets)), np.zeros(len(sets), np.int64))]
    while stack:
        first, last, above, others, common = stack.pop()
        below = group[first:last]
        on = others > first  # each pair is met at its earlier leaf
        if (below == below[0]).all():
            on &= group[others] != below[0]
        others, common = others[on], common[on]
        if not len(others):
            continue
        depth = tree.depth(first, last)
        part = tree.paths[first][above:depth]
        if len(part):
            common = common + tree.overlaps(part)[others]
        own = tree.sizes[others]
        if last - first == 1:
            found = others[100 * common >= PERCENT * (depth + own - common)]
            groups, one_each = np.unique(group[found], return_index=True)
            links += [(tree.order[k], tree.order[first]) for k in found[one_each].tolist()]
            group[np.isin(group, groups)] = group[first]
            continue
        # The best case is a set below whose remaining n-grams are just those that remain here.
        rest = tree.left_after(others, int(tree.paths[first][depth - 1])) if depth else own
        sizes = tree.sizes[first:last]
        best = np.clip(depth + rest, sizes.min(), sizes.max())
        most = common + np.minimum(best - depth, rest)
        on = 100 * most >= PERCENT * (best + own - most)
        stack += [(a, b, depth, others[on], common[on]) for a, b in tree.children(first, last, depth)] if on.any() else []
    return links


def _join_clusters(rows: DataFrame) -> DataFrame:
    """Links (a, b) between the sets of each (cluster, part)."""

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_id")
        ids = group["set_id"].to_numpy()
        links = links_in_cluster([np.frombuffer(g, np.uint64) for g in group["grams"]]) if len(ids) > 1 else []
        return pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]}, dtype="int64")

    return rows.select("cluster", "part", "set_id", "grams").groupBy("cluster", "part").applyInPandas(join, "a long, b long")


def _full_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The members (doc_id, set_id, cluster, parts) with all n-grams of their sets, read from one document each."""
    if members.count() <= MAX_BROADCAST_IDS:
        members = F.broadcast(members)
    names = ["set_id", "cluster", "parts"]
    rows = docs.select("doc_id", "text").join(members, "doc_id").select("text", *names)

    def fill(batches):
        for batch in small_batches(batches, 0, 2 << 20):
            grams = pa.array([s.tobytes() for s in gram_sets(batch.column(0))], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], grams], names=[*names, "grams"])

    return rows.mapInArrow(fill, "set_id long, cluster long, parts long, grams binary")


def _rare_grams(large: DataFrame) -> DataFrame:
    """(cluster, gram, set_id, n) for the rarest n-grams of each set that other sets of its cluster have too.

    All sets of a cluster order their n-grams alike, the rarest first. Two
    similar sets then share one among the first of both, as more than the
    rest of either must be common.
    """

    def each(batches):
        for batch in small_batches(batches, 2, 2 << 20):
            sets = [np.frombuffer(g, np.int64) for g in batch.column(2).to_pylist()]
            sizes = np.array([len(s) for s in sets], np.int64)
            owners = [np.repeat(batch.column(k).to_numpy(), sizes) for k in (0, 1)]
            columns = [*owners, np.repeat(sizes, sizes), np.concatenate([*sets, np.zeros(0, np.int64)])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["set_id", "cluster", "n", "gram"])

    rows = large.select("set_id", "cluster", "grams").mapInArrow(each, "set_id long, cluster long, n long, gram long")
    held = rows.groupBy("cluster", "gram").agg(F.count("*").alias("held")).filter("held > 1")
    own = Window.partitionBy("set_id")
    alone = F.col("n") - F.count("*").over(own)  # n-grams of no other set come before all these
    ranked = rows.join(held, ["cluster", "gram"]).withColumn("rank", alone + F.row_number().over(own.orderBy("held", "gram")))
    return ranked.filter(F.col("rank") <= F.floor(F.col("n") * (100 - PERCENT) / 100) + 1).select("cluster", "gram", "set_id", "n")


def _similar_pairs(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar."""
    rows = pairs.join(full.select(F.col("set_id").alias("a"), F.col("grams").alias("_a")), "a").join(
        full.select(F.col("set_id").alias("b"), F.col("grams").alias("_b")), "b"
    )

    def compare(batches):
        for batch in small_batches(batches, 2, 8 << 20):
            found = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                left, right = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                both = len(np.intersect1d(left, right, assume_unique=True))
                found.append(100 * both >= PERCENT * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    return rows.select("a", "b", "_a", "_b").mapInArrow(compare, "a long, b long")


def _links_across_parts(full: DataFrame, links: DataFrame) -> DataFrame:
    """Links (a, b) that ``links`` inside the parts of large clusters lack.

    Only sets that share a rare n-gram meet. Each is first compared with the
    smallest set that has the n-gram, which ties most groups together. Where
    others are still apart they are joined, a large group in pairs of blocks,
    so that each task holds about ``TASK_GRAMS`` at most.
    """
    large = stored(full.dropDuplicates(["set_id"]), "large-clusters")
    rare = stored(_rare_grams(large), "rare-grams")
    key = ["cluster", "gram"]

    def labelled(known: DataFrame) -> DataFrame:
        found = components(known).withColumnRenamed("node", "set_id")
        return rare.join(found, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))

    rows = labelled(links)
    apart = F.min("label") != F.max("label")
    hubs = stored(rows.groupBy(*key).agg(F.min(F.struct("set_id", "label")).alias("hub"), apart.alias("apart")).filter("apart").drop("apart"), "gram-hubs")
    pairs = rows.join(hubs, key).filter("label <> hub.label").select(F.col("set_id").alias("a"), F.col("hub.set_id").alias("b")).distinct()
    to_hubs = stored(_similar_pairs(pairs, large), "set-links")

    rest = stored(labelled(links.unionByName(to_hubs)).join(hubs, key).filter("set_id <> hub.set_id").drop("hub"), "gram-groups")
    members = [F.count("*").alias("members"), F.bit_xor(F.xxhash64("set_id")).alias("same")]
    groups = rest.groupBy(*key).agg(*members, F.sum("n").alias("size"), apart.alias("apart")).filter("apart")
    # N-grams of one passage have the same sets; one of them is enough.
    groups = groups.groupBy("cluster", "members", "same").agg(F.min("gram").alias("gram"), F.min("size").alias("size"))
    blocks = F.ceil(3 * F.col("size") / TASK_GRAMS)
    placed = rest.join(groups.select(*key, blocks.alias("blocks")), key).withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: (k != F.col("block")) | (F.col("blocks") == 1))
    placed = placed.select("cluster", "gram", "set_id", "block", F.explode(others).alias("other"))
    part = F.xxhash64("gram", F.least("block", "other"), F.greatest("block", "other"))
    met = placed.select("set_id", part.alias("part")).join(large, "set_id")
    return to_hubs.unionByName(stored(_join_clusters(met), "set-links"))


def similar_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between set ids that tie together all sets linked by similarity."""
    bands = sets.filter("n_grams > 0").select("set_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("set_id").alias("b"), F.max("set_id").alias("_last")).filter("b <> _last")
    pairs = bands.join(shared.select("band", "b"), "band").select(F.col("set_id").alias("a"), "b").filter("a <> b").distinct()
    one = sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min("n_grams").alias("n_grams"), F.min("sketch").alias("sketch"))
    one = stored(one, "different-sets")
    tied = components(_alike(pairs, one))
    clusters = stored(tied.withColumnRenamed("node", "set_id").withColumnRenamed("label", "cluster"), "set-clusters")
    members = clusters.join(one, "set_id")
    parts = members.groupBy("cluster").agg(F.ceil(F.sum("n_grams") / TASK_GRAMS).alias("parts"))
    full = stored(_full_sets(docs, stored(members.join(parts, "cluster").select("doc_id", "set_id", "cluster", "parts"), "set-members")), "full-sets")
    part = F.pmod(F.xxhash64("set_id"), "parts")
    hub = F.col("set_id") == F.col("cluster")  # a cluster's smallest set takes part everywhere
    placed = full.withColumn("part", F.explode(F.when(hub, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(part))))
    links = stored(_join_clusters(placed), "set-links")
    if full.filter("parts > 1").isEmpty():
        return links
    return links.unionByName(_links_across_parts(full.filter("parts > 1"), links))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles (its number of n-grams) and component_id.

    Documents are linked when their sets have at least 80 % of their union in
    common; component_id is the smallest doc_id that links lead to. Texts
    without words, and null, are linked with nothing. Equal sets are joined
    as one, so copies cost no comparisons.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    sets = stored(set_sketches(rows), "gram-sets")
    labels = components(similar_sets(rows, sets)).withColumnRenamed("node", "set_id")
    grouped = stored(
        sets.join(labels, "set_id", "left").select("doc_id", "n_grams", F.when(F.col("n_grams") > 0, F.coalesce("label", "set_id")).alias("label")),
        "set-labels",
    )
    least = grouped.filter("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).filter("n > 1")
    return grouped.withColumn("_spread", F.coalesce("label", F.xxhash64("doc_id"))).join(
        least.select(F.col("label").alias("_spread"), "least"), "_spread", "left"
    ).select("doc_id", F.col("n_grams").alias("n_shingles"), F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.coalesce("least", "doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id stays."""
    gone = near_duplicate_groups(docs).filter("component_id <> doc_id").select("doc_id")
    gone = stored(gone, "near-duplicates")
    return docs.join(F.broadcast(gone) if gone.count() <= MAX_BROADCAST_IDS else gone, "doc_id", "left_anti").select(docs.columns)
