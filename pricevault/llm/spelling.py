"""Tie rare spellings to the frequent word that they are one edit away from.

Words are near if one inserted, deleted or replaced letter makes them equal.
They are found by dynamic programming over sorted lists: a word's edit matrix
against its successor keeps the rows of the letters that the successor shares
with the entry before it, and an entry whose beginning is beyond one edit
takes all entries with that beginning out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.llm.packed import small_batches
from pricevault.llm.stored import stored
from pricevault.workers import ship_package

#: Letters between A and Z, and those of Latin-1.
LETTERS = "a-zÀ-ÿ"
#: A word's form occurs at least this many times as often.
RATIO = 5
#: Near words are compared where they are equal but for so many neighbouring letters.
FREE = 2

_SLICE = 1 << 20


def _count(text: str) -> Counter:
    """The words of a text; a long one is read in slices that end between words."""
    run, gap, counts, at = re.compile(f"[{LETTERS}]+"), re.compile(f"[^{LETTERS}]"), Counter(), 0
    while at < len(text):
        end = gap.search(text, at + _SLICE)
        end = end.start() if end else len(text)
        counts.update(run.findall(text, at, end))
        at = end
    return counts


def document_words(docs: DataFrame) -> DataFrame:
    """doc_id, word and n: how often each run of letters occurs in a document.

    Only A-Z are lower-cased. A null text has no words. Other columns than
    doc_id and text are ignored; repeated documents are each counted.
    """
    ship_package(docs.sparkSession)

    def count(batches):
        for batch in small_batches(batches, 1):
            words, n, sizes = [], [], []
            for text in batch.column(1).to_pylist():
                found = _count((text or "").encode().lower().decode())
                words += found.keys()
                n += found.values()
                sizes.append(len(found))
            of = pa.array([i for i, size in enumerate(sizes) for _ in range(size)], pa.int64())
            made = [batch.column(0).take(of), pa.array(words, pa.string()), pa.array(n, pa.int64())]
            yield pa.RecordBatch.from_arrays(made, names=["doc_id", "word", "n"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, word string, n long")


def _shared(a: str, b: str) -> int:
    """How many letters two words have in common at their beginning."""
    for k, (x, y) in enumerate(zip(a, b, strict=False)):
        if x != y:
            return k
    return min(len(a), len(b))


def near_pairs(words: list[str]) -> list[tuple[int, int, int]]:
    """(i, j, letters shared at the beginning) of all pairs of a sorted list that are one edit apart.

    Row d of a word's matrix holds the edits from the d first letters of the
    other word to its own first d-1, d and d+1; other cells are beyond one.
    """
    shared = [0, *map(_shared, words, words[1:]), -1]
    found = []
    for i, word in enumerate(words):
        size, j = len(word), i + 1
        same = kept = shared[j]
        rows = [(1, 0, 1)] * (kept + 1)
        while j < len(words):
            left, here, right = rows[kept]
            other, d, near = words[j], kept, True
            for letter in other[kept:]:
                d += 1
                a = min(here + 1, left + (letter != word[d - 2])) if 2 <= d <= size + 1 else here + 1
                b = min(here + (letter != word[d - 1]), right + 1, a + 1) if d <= size else 2
                c = min(right + (letter != word[d]), b + 1) if d < size else 2
                left, here, right = a, b, c
                if a > 1 and b > 1 and c > 1:
                    near = False
                    break
                rows.append((a, b, c))
            if near and abs(size - len(other)) <= 1 and (left, here, right)[size - len(other) + 1] == 1:
                found.append((i, j, same))
            j += 1
            while not near and shared[j] >= d:
                j += 1
            kept = shared[j]
            same = min(same, kept)
            del rows[kept + 1 :]
    return found


def _dealt(words: DataFrame) -> DataFrame:
    """Each word in the groups where it can meet its near words.

    The words of a group have ``shorter`` letters or one more, and are equal
    before and after ``FREE`` letters from ``start`` on (one more in longer
    words). So the alphabet bounds a group, whatever the vocabulary.
    """
    size = F.length("word")
    rows = words.withColumn("shorter", F.explode(F.array(size, size - 1))).filter("shorter > 0")
    rows = rows.withColumn("start", F.explode(F.sequence(F.lit(0), F.col("shorter") - 1, F.lit(FREE))))
    tail = F.greatest(F.col("shorter") - F.col("start") - FREE, F.lit(0))
    return rows.select(
        "shorter",
        "start",
        F.expr("substr(word, 1, start)").alias("head"),
        F.substr("word", size - tail + 1, tail).alias("tail"),
        F.substr("word", F.col("start") + 1, size - F.col("start") - tail).alias("middle"),
        "n",
    )


def _compare(batches):
    """Per word of each group: word, near words found there, and the most frequent one of them."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    out = []
    for (shorter, start, head, tail), group in groupby(rows, itemgetter(0, 1, 2, 3)):
        group = list(group)
        if len(group) == 1:
            continue
        middles, counts = [r[4] for r in group], [r[5] for r in group]
        free = min(FREE, shorter - start)
        best = {}
        for i, j, same in near_pairs(middles):
            # Two longer words meet where they are the shorter ones, and each pair counts where it first differs.
            if len(middles[i]) > free < len(middles[j]) or (same >= free and tail):
                continue
            for one, other in ((i, j), (j, i)):
                n, top = best.get(one, (0, (0, "")))
                best[one] = n + 1, min(top, (-counts[other], middles[other]))
        out += [(head + middles[i] + tail, n, -top[0], head + top[1] + tail) for i, (n, top) in best.items()]
        if len(out) > 50_000:
            yield _near_rows(out)
            out = []
    yield _near_rows(out)


def _near_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"word": pa.string(), "n_near": pa.int64(), "near_n": pa.int64(), "near": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds.values())], names=[*kinds])


def _roots(forms: DataFrame) -> DataFrame:
    """word and the last of its forms, from word and ``root``, its form. Each step doubles how far the forms are followed."""
    most = forms.agg(F.max("form_n")).first()[0]
    longest = math.log(most, RATIO) + 1 if most else 0
    now = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    for _ in range(math.ceil(math.log2(longest)) if longest > 1 else 0):
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        now = stored(now.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "word-roots")
    return now


def group_spellings(words: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n of each word with enough letters that occurs often enough.

    ``words`` has word and n; the counts of repeated words are added up, and
    null and empty words are left out. A word's form is its most frequent near
    word (of equally frequent ones the first in code-point order), if it
    occurs ``RATIO`` times as often; its root is found by following the forms.
    """
    ship_package(words.sparkSession)
    counted = words.groupBy("word").agg(F.sum("n").alias("n"))
    counted = stored(counted.filter((F.length("word") >= max(min_letters, 1)) & (F.col("n") >= min_count)), "vocabulary")
    group = ["shorter", "start", "head", "tail"]
    dealt = _dealt(counted).repartition(*group).sortWithinPartitions(*group, "middle")
    near = dealt.mapInArrow(_compare, "word string, n_near long, near_n long, near string")
    both = counted.unionByName(near, allowMissingColumns=True).groupBy("word")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("order"), "near"))).alias("best")
    found = both.agg(F.max("n").alias("n"), F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"), best)
    often = -F.col("best.order") >= RATIO * F.col("n")
    found = found.select("word", "n", "n_near", F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.order")).alias("form_n"))
    found = stored(found, "word-forms")
    whole = found.join(_roots(found.filter("form IS NOT NULL")), "word", "left")
    return whole.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
