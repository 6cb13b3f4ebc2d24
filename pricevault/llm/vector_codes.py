"""Compress vectors to one small code per part (product quantisation).

Each part of the vectors has a codebook of typical parts, fitted by k-means.
The nearest entry is found by Orchard's search: every entry keeps a list of
the others by distance, the search walks the list of the nearest entry so
far, jumps to the list of each better one, and stops where the list is beyond
twice the distance already reached.

All sums are of integers, so that the codes don't depend on how Spark deals
the rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.llm.lookup import with_values
from pricevault.llm.stored import stored
from pricevault.workers import ship_package

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Larger components count as this, so that squared distances fit 64 bits.
MOST = 1 << 27
#: So many searches run side by side.
WALKS = 8192


class NeighbourLists:
    """Orchard's search in one codebook of at most 64 entries."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, None] - entries[None]) ** 2).sum(-1)
        order = np.argsort(apart, axis=1, kind="stable")
        # All lists one after another; each begins with its own entry and ends with a distance that stops every walk.
        self.order = np.pad(order, ((0, 0), (0, 1))).ravel()
        self.apart = np.pad(np.take_along_axis(apart, order, 1), ((0, 0), (0, 1)), constant_values=np.iinfo(np.int64).max).ravel()

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point and its squared distance; the lower index wins ties."""
        found = [self._walk(points[at : at + WALKS]) for at in range(0, len(points), WALKS)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2

    def _walk(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All points walk their lists side by side, one entry a step."""
        rows, stride = np.arange(len(points)), len(self.entries) + 1
        best, reached = np.zeros((2, len(points)), np.int64)
        now = best.copy()
        far = ((points - self.entries[0]) ** 2).sum(1)
        seen, place = np.ones(len(points), np.uint64), np.ones(len(points), np.int64)
        columns, entries = list(points.T.copy()), list(self.entries.T.copy())
        while True:
            # An entry beyond twice the distance reached can't be as near as the one at hand.
            going = self.apart[place] <= 4 * far
            if 8 * np.count_nonzero(going) <= 7 * len(rows) or len(rows) < 512:
                best[rows[~going]], reached[rows[~going]] = now[~going], far[~going]
                rows, now, far, seen, place, *columns = (x[going] for x in (rows, now, far, seen, place, *columns))
                going = going[going]
            if not len(rows):
                return best, reached
            entry = self.order[place]
            mark = np.uint64(1) << entry.astype(np.uint64)
            new = np.flatnonzero(going & ((seen & mark) == 0))
            seen |= mark
            place += going
            tried = entry[new]
            apart = sum((c[new] - e[tried]) ** 2 for c, e in zip(columns, entries, strict=True))
            better = (apart < far[new]) | ((apart == far[new]) & (tried < now[new]))
            jump, to = new[better], tried[better]
            now[jump], far[jump], place[jump] = to, apart[better], to * stride + 1


def _points(column: pa.Array, parts: int) -> np.ndarray:
    """The vectors of a batch as (part, row, component)."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), parts, -1).transpose(1, 0, 2)


def whole_vectors(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """vec_id, label and the scaled integer components of each usable vector.

    Left out are vectors that are null, hold null or non-finite components,
    or can't be cut into equal parts.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    even = (F.size("embedding") > 0) & (F.size("embedding") % parts == 0)
    scaled = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(MOST)), F.lit(-MOST)).cast("long"))
    return vectors.filter(F.col("embedding").isNotNull() & usable & even).select("vec_id", "label", scaled.alias("vector"))


def first_codebooks(vectors: DataFrame, entries: int = ENTRIES, parts: int = PARTS) -> np.ndarray:
    """The parts of the vectors with the smallest vec_ids, as (part, entry, component)."""
    ids = vectors.select("vec_id").distinct().orderBy("vec_id").limit(entries)
    rows = vectors.join(F.broadcast(ids), "vec_id", "left_semi").groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").collect()
    return np.array([r["vector"] for r in rows], np.int64).reshape(len(rows), parts, -1).transpose(1, 0, 2)


def improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means of their nearest parts, rounded down; unused entries stay."""
    parts, width = len(books), books.shape[2]
    sums = [f"s{k}" for k in range(width)]

    def add_up(batches):
        lists = [NeighbourLists(b) for b in books]
        total = np.zeros((parts, books.shape[1], width + 1), np.int64)
        for batch in batches:
            for part, points in enumerate(_points(batch.column(0), parts)):
                codes, _ = lists[part].nearest(points)
                np.add.at(total[part], codes, np.column_stack([points, np.ones(len(points), np.int64)]))
        used = np.argwhere(total[:, :, -1] > 0)
        columns = [*used.T, *total[used[:, 0], used[:, 1]].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["part", "entry", *sums, "n"])

    schema = ", ".join(f"{c} long" for c in ["part", "entry", *sums, "n"])
    made = vectors.select("vector").mapInArrow(add_up, schema).groupBy("part", "entry")
    means = made.agg(*[F.expr(f"floor(sum(cast({c} as decimal(38,0))) / sum(n))").cast("long").alias(c) for c in sums])
    out = books.copy()
    for row in means.collect():  # one row per entry
        out[row["part"], row["entry"]] = row[2:]
    return out


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def encoded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, code (two hexadecimal digits per part) and error (squared distance to the coded vector)."""
    parts = len(books)

    def encode(batches):
        lists = [NeighbourLists(b) for b in books]
        for batch in batches:
            found = [lists[part].nearest(points) for part, points in enumerate(_points(batch.column("vector"), parts))]
            digits = np.column_stack([codes for codes, _ in found]).astype(np.uint8).tobytes().hex()
            codes = [digits[at : at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
            error = np.sum([far for _, far in found], axis=0)
            made = [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(error, pa.int64())]
            yield pa.RecordBatch.from_arrays(made, names=["vec_id", "label", "code", "error"])

    kinds = dict(vectors.dtypes)
    return vectors.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """vec_id, label, code, error, label_error and codebooks_sha256 of each usable vector.

    ``vectors`` has vec_id, label and embedding; other columns are ignored.
    See :func:`whole_vectors` for those left out; so are vectors of another
    length than the one with the smallest vec_id. ``label_error`` is the error of all vectors with the same
    label, where null is a label too. Repeated rows are each coded, and count
    once in the first codebooks. No usable vector gives no rows.
    """
    ship_package(vectors.sparkSession)
    whole = stored(whole_vectors(vectors, parts), "whole-vectors")
    first = whole.orderBy("vec_id", "vector").select(F.size("vector")).first()
    if first is None:
        return whole.selectExpr("vec_id", "label", "'' code", "0L error", "0L label_error", "'' codebooks_sha256")
    whole = whole.filter(F.size("vector") == first[0])
    books = first_codebooks(whole, entries, parts)
    for _ in range(rounds):
        books = improved(whole, books)
    coded = stored(encoded(whole, books), "vector-codes")
    per_label = stored(coded.groupBy("label").agg(F.count("*").alias("n_rows"), F.sum("error").alias("label_error")), "label-errors")
    return with_values(coded, per_label, "label").withColumn("codebooks_sha256", F.lit(codebooks_digest(books)))
