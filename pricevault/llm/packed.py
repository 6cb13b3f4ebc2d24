"""Texts of an Arrow batch as one byte array, with vectorised spans and hashes.

The operators that need Python work on whole batches: the UTF-8 bytes of all
texts lie in one array, so splitting, hashing and counting are numpy calls
instead of a Python loop per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_WEIGHTS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BLOCK_BYTES = 1 << 16


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets of each (one more than texts); null counts as empty."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(filled, pa.ChunkedArray):
        filled = filled.combine_chunks()
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    if data is None or not len(filled):
        return np.zeros(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Texts from their joined UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))
    ).cast(pa.string())


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary values from their joined bytes and offsets."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))],
    ).cast(pa.binary())


def scrambled(values: np.ndarray) -> np.ndarray:
    """64-bit values with every input bit spread over the result."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and text number of every run of non-blank bytes; runs end with their text."""
    solid = ~SPACES[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[edges] = solid[edges]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    tails = edges[1:] - 1 if len(edges) else edges
    last[tails] = solid[tails]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return begins, ends, np.searchsorted(bounds, begins, side="right") - 1


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans ascend and don't overlap."""
    sizes = ends - begins
    out = np.zeros(len(begins), np.uint64)
    if not len(begins):
        return out
    most = min(int(ends[-1] - begins[0]), max(_BLOCK_BYTES, int(sizes.max())))
    powers, back = np.cumprod(np.full(most, _STEP)), np.cumprod(np.full(most + 1, _BACK)) * _STEP
    at = 0
    while at < len(begins):
        # Running sums over a block; those of a span follow from its two ends.
        to = max(at + 1, int(np.searchsorted(ends, begins[at] + _BLOCK_BYTES, side="right")))
        block = data[begins[at] : ends[to - 1]]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_WEIGHTS[block] * powers[: len(block)], out=sums[1:])
        heads = begins[at:to] - begins[at]
        out[at:to] = (sums[heads + sizes[at:to]] - sums[heads]) * back[heads]
        at = to
    return scrambled(out + sizes.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices start .. start+size-1 of every span, one after another."""
    total = int(sizes.sum())
    heads = np.cumsum(sizes) - sizes
    return np.arange(total) + np.repeat(starts - heads, sizes)


def small_batches(batches, column: int, most: int = 4 << 20):
    """The same rows in batches of about ``most`` bytes of text, so that a task's memory doesn't follow text lengths."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < batch.num_rows:
            done = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(at, to - at)
            at = to


def passed_on(batch: pa.RecordBatch, names: list[str], **made: pa.Array) -> pa.RecordBatch:
    """The named input columns followed by the made ones."""
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *made.values()], names=[*names, *made])
