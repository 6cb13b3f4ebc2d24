"""Remove passages that also occur elsewhere, to the byte.

A string of 400 bytes is repeated when it starts at two places of the corpus.
Sorting the suffixes of a whole corpus in one place is out of the question, so
they are first dealt into groups in which alone equal strings can meet: each
start belongs to the least-hashed short string inside its 400 bytes, and
neighbouring starts with the same owner form a stretch. Equal stretches are
found by their hashes. Stretches that share an owner but differ go, once each,
through a suffix array: suffixes smaller than their successors are sorted
directly, the others are induced by a scan over the buckets, and the common
prefixes of neighbours show which strings are repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.llm.packed import _BYTE_WEIGHTS, binary_array, scrambled, small_batches, spread, text_bytes
from pricevault.llm.stored import stored
from pricevault.workers import ship_package

LENGTH = 400
OWNER = 32
#: Owners shared by more different stretches than this are resolved by counting hashes, which no task gathers.
MAX_GROUP = 10_000
_BLOCK = 1 << 20
_SORTED = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def _blocks(bounds: np.ndarray):
    """Ranges of texts of about ``_BLOCK`` bytes in all."""
    at = 0
    while at < len(bounds) - 1:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _BLOCK, side="right")) - 1)
        yield at, to
        at = to


def _running(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any span follows, and the factors that make it independent of its place."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_WEIGHTS[data] * np.cumprod(np.full(len(data), _STEP)), out=sums[1:])
    return sums, np.cumprod(np.full(len(data) + 1, _BACK))


def _span(running, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums, back = running
    return scrambled((sums[ends] - sums[begins]) * back[begins])


def stretches(data: np.ndarray, bounds: np.ndarray):
    """Text number, first start, number of starts, owner and hash of every stretch of a block of texts."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
    running = _running(data)
    places = np.arange(len(data) - OWNER + 1)
    owner = _span(running, places, places + OWNER)
    least = (owner & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    window, size = LENGTH - OWNER + 1, 1
    while size * 2 <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:n], least[window - size : window - size + n])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(bounds, np.arange(n), side="right") - 1
    inside = np.arange(n) + LENGTH <= bounds[text + 1]
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    stop = np.append(first[1:], n)
    size = np.add.reduceat(inside, first).astype(np.int64) if len(first) else stop
    own = owner[place[first]]
    whole = scrambled(_span(running, first, first + size + LENGTH - 1) + (place[first] - first).astype(np.uint64) * _STEP + size.astype(np.uint64))
    return text[first], first - bounds[text[first]], size, own, whole


def repeated_starts(data: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Of the ``own`` starts, those whose 400 bytes also begin at another own start; by a two-stage suffix array."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(LENGTH, np.uint8)])
    suffixes = np.ndarray((n,), f"S{LENGTH}", padded, strides=(1,))
    # A suffix is smaller than its successor when the next different byte is larger.
    follow = np.append(data[1:], np.uint8(0)).astype(np.int16)
    sign = np.sign(follow - data)
    sign[-1] = -1
    differs = np.flatnonzero(sign)
    smaller = sign[differs[np.searchsorted(differs, np.arange(n))]] > 0
    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(suffixes[direct], kind="stable")]
    counts = np.bincount(data, minlength=256)
    heads = np.cumsum(counts) - counts
    small = np.bincount(data[direct], minlength=256)
    order = np.full(n, -1, np.int64)
    order[spread(heads + counts - small, small)] = direct
    # Scanning the buckets, each suffix puts its larger predecessor next in that one's bucket.
    order, letters, larger, heads = order.tolist(), data.tolist(), (~smaller).tolist(), heads.tolist()
    order[heads[letters[n - 1]]] = n - 1
    heads[letters[n - 1]] += 1
    for place in range(n):
        before = order[place] - 1
        if before >= 0 and larger[before]:
            letter = letters[before]
            order[heads[letter]] = before
            heads[letter] += 1
    wanted = np.zeros(n, bool)
    wanted[own] = True
    order = np.array(order)
    order = order[wanted[order]]
    rows = np.ndarray((n, LENGTH), np.uint8, padded, strides=(1, 1))
    again = np.zeros(len(order), bool)
    for at in range(0, len(order) - 1, 20_000):
        to = min(at + 20_000, len(order) - 1)
        same = (rows[order[at:to]] == rows[order[at + 1 : to + 1]]).all(1)
        again[at:to] |= same
        again[at + 1 : to + 1] |= same
    return np.sort(order[again])


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First value and length of each run of consecutive numbers."""
    first = np.flatnonzero(np.append(True, np.diff(starts) != 1)) if len(starts) else np.zeros(0, np.int64)
    return starts[first], np.diff(np.append(first, len(starts)))


def _find_stretches(docs: DataFrame) -> DataFrame:
    def find(batches):
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            for a, b in _blocks(bounds):
                text, start, size, own, whole = stretches(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
                key = batch.column(0).take(pa.array(text + a))
                made = [pa.array(start), pa.array(size), pa.array(own.view(np.int64)), pa.array(whole.view(np.int64))]
                yield pa.RecordBatch.from_arrays([key, *made], names=["key", "start", "size", "owner", "stretch"])

    return docs.mapInArrow(find, "key long, start long, size long, owner long, stretch long")


def _cut_out(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the wanted stretches (key, start, size, owner, stretch, hot)."""
    lists = wanted.groupBy("key").agg(F.collect_list(F.struct("start", "size", "owner", "stretch", "hot")).alias("parts"))

    def cut(batches):
        for batch in batches:
            data, bounds = text_bytes(batch.column(0))
            for k, parts in enumerate(batch.column(1).to_pylist()):
                text = data[bounds[k] : bounds[k + 1]].tobytes()
                for at in range(0, len(parts), 5000):
                    some = parts[at : at + 5000]
                    body = [text[p["start"] : p["start"] + p["size"] + LENGTH - 1] for p in some]
                    kinds = [("owner", pa.int64()), ("stretch", pa.int64()), ("size", pa.int64()), ("hot", pa.bool_())]
                    columns = [pa.array([p[n] for p in some], t) for n, t in kinds]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(body, pa.binary())], names=[*(n for n, _ in kinds), "body"])

    rows = docs.join(lists, "key").select("text", "parts")
    return rows.mapInArrow(cut, "owner long, stretch long, size long, hot boolean, body binary")


_FOUND = "stretch long, first long, n long"


def _sort_groups(cut: DataFrame) -> DataFrame:
    """(stretch, first, n): runs of repeated starts in stretches that share an owner with others."""

    def resolve(names, bodies, sizes):
        data = np.frombuffer(b"\0".join(bodies), np.uint8)
        heads = np.cumsum([0, *(len(b) + 1 for b in bodies[:-1])])
        starts, n = _runs(repeated_starts(data, spread(heads, np.array(sizes))))
        which = np.searchsorted(heads, starts, side="right") - 1
        columns = [pa.array(np.array(names, np.int64)[which]), pa.array(starts - heads[which]), pa.array(n)]
        return pa.RecordBatch.from_arrays(columns, names=["stretch", "first", "n"])

    def sort(batches):
        names, bodies, sizes, held, last = [], [], [], 0, None
        for batch in batches:
            for owner, name, size, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held >= _SORTED and owner != last:
                    yield resolve(names, bodies, sizes)
                    names, bodies, sizes, held = [], [], [], 0
                last = owner
                names.append(name)
                bodies.append(body)
                sizes.append(size)
                held += len(body)
        if names:
            yield resolve(names, bodies, sizes)

    rows = cut.filter("NOT hot").select("owner", "stretch", "size", "body")
    return rows.repartition("owner").sortWithinPartitions("owner").mapInArrow(sort, _FOUND)


def _count_strings(cut: DataFrame) -> DataFrame:
    """The same for hot owners, by counting the hash of every string; sums are combined before the shuffle."""

    def hashes(batches):
        for batch in batches:
            for name, size, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                starts = np.arange(size)
                own = _span(_running(np.frombuffer(body, np.uint8)), starts, starts + LENGTH)
                columns = [pa.array(np.full(size, name)), pa.array(starts), pa.array(own.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["stretch", "first", "string"])

    each = stored(cut.filter("hot").select("stretch", "size", "body").mapInArrow(hashes, "stretch long, first long, string long"), "string-hashes")
    again = each.groupBy("string").agg(F.count("*").alias("c")).filter("c > 1").select("string")
    return each.join(again, "string").select("stretch", "first", F.lit(1).cast("long").alias("n"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes that are left.

    Every byte in a 400-byte string that starts at two or more places of the
    corpus is removed; places in one document count, strings never run from
    one document to the next, and the input decides, not what is left. Null
    counts as empty. Rows with the same doc_id and text are one document each.
    """
    ship_package(docs.sparkSession)
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("key"))
    found = stored(_find_stretches(keyed.select("key", "text")), "stretches")
    kinds = found.groupBy("owner", "stretch").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "size")).alias("one")
    )
    kinds = stored(kinds, "stretch-kinds")
    shared = kinds.groupBy("owner").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    wanted = kinds.join(shared, "owner").select("one.*", "owner", "stretch", (F.col("kinds") > MAX_GROUP).alias("hot"))
    cut = stored(_cut_out(keyed.select("key", "text"), wanted), "stretch-bytes")
    partly = stored(_sort_groups(cut).unionByName(_count_strings(cut)), "repeated-strings")
    copied = kinds.filter("copies > 1").select("stretch")
    whole = found.join(copied, "stretch", "left_semi").select("key", "start", F.col("size").alias("n"))
    parts = found.join(partly, "stretch").select("key", (F.col("start") + F.col("first")).alias("start"), "n")
    lists = whole.unionByName(parts).distinct().groupBy("key").agg(F.collect_list(F.struct("start", "n")).alias("repeats"))

    def remove(batches):
        for batch in small_batches(batches, 1):
            data, bounds = text_bytes(batch.column(1))
            change = np.zeros(len(data) + 1, np.int32)
            repeats = batch.column(2)
            texts = np.repeat(np.arange(len(repeats)), repeats.value_lengths().fill_null(0).to_numpy())
            flat = repeats.flatten()
            begin = bounds[texts] + flat.field("start").to_numpy()
            np.add.at(change, begin, 1)
            np.add.at(change, begin + flat.field("n").to_numpy() + LENGTH - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            first = gone.copy()
            first[1:] &= ~gone[:-1]
            heads = bounds[:-1][bounds[:-1] < bounds[1:]]
            first[heads] = gone[heads]
            total, spans = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, first))
            left = bounds - total[bounds]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.diff(bounds)),
                    pa.array(np.diff(total[bounds])),
                    pa.array(np.diff(spans[bounds])),
                    binary_array(data[~gone], left),
                ],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    joined = keyed.join(lists, "key", "left").select("doc_id", "text", "repeats")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
