"""Token ids of a corpus in compressed files, in ascending doc_id order.

A file is one Parquet file of shards. A shard holds the ids of some hundred
to thousand documents as a wavelet matrix, with each document's id and number
of tokens, so that a reader can fetch a document's tokens, count an id or
find its occurrences without reading the other shards.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricevault.llm.packed import LOWER, SPACES, small_batches, span_hashes, spread, text_bytes
from pricevault.llm.wavelet import WaveletMatrix
from pricevault.workers import ship_package

SHARD_TOKENS = 4_000_000
#: With more words than these (some 40 bytes each), a process forgets those that it has encoded.
KEPT_WORDS = 1_000_000
SHARDS = "part int, shard int, part_start long, doc_ids array<long>, sizes array<long>, planes binary"
#: Letters of Latin-1, which the tokenizer never splits or joins with others.
_LETTERS = re.compile("[a-zA-ZÀ-ÖØ-öø-ÿ]+")
_LOWER = LOWER.tobytes()
_BLANK, _LETTER, _STOP, _OTHER = range(4)
_KINDS = bytes(_BLANK if SPACES[b] else _LETTER if 0x61 <= b <= 0x7A else _STOP if b in b".,;:!?" else _OTHER for b in range(256))


@lru_cache(2)
def tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(definition)
    made.no_truncation()
    made.no_padding()
    return made


@lru_cache(2)
def _word_ends(definition: str) -> np.ndarray:
    """Which ids end a word."""
    vocabulary = tokenizer(definition).get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
    return ends


def _single_words(definition: str, words: list[str]) -> tuple[np.ndarray, list[int]]:
    """The ids of all words one after another, and how many each word has."""
    ids = [e.ids for e in tokenizer(definition).encode_batch_fast(words, add_special_tokens=False)]
    return np.array([i for x in ids for i in x], np.uint32), [len(x) for x in ids]


def _joined_words(definition: str, words: list[str]) -> tuple[np.ndarray, list[int] | np.ndarray]:
    """Like :func:`_single_words` for words of letters only, which the library encodes faster in long texts.

    Each of them has one id that ends a word, by which the ids are dealt to the words.
    """
    texts = [" ".join(words[at : at + 60]) for at in range(0, len(words), 60)]
    ids = np.concatenate([np.array(e.ids, np.uint32) for e in tokenizer(definition).encode_batch_fast(texts, add_special_tokens=False)])
    ends = np.flatnonzero(_word_ends(definition)[ids]) + 1
    if len(ends) != len(words) or ends[-1] != len(ids):  # the tokenizer marks words in another way
        return _single_words(definition, words)
    return ids, np.diff(ends, prepend=0)


class _Words:
    """Words that this process has encoded, by hash: most words of a batch were in earlier ones."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.heads = self.sizes = np.zeros(0, np.int64)

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the hashes, by index, belong to no known word."""
        if not len(self.hashes):
            return np.arange(len(hashes))
        return np.flatnonzero(self.hashes[self._places(hashes)] != hashes)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        order, at = np.argsort(hashes), np.empty(len(hashes), np.int64)
        at[order] = np.searchsorted(self.hashes, hashes[order])  # in ascending order they are found faster
        return np.minimum(at, len(self.hashes) - 1)

    def add(self, hashes: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Add new words, whose ids stand one after another."""
        heads = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, ids])
        both = np.concatenate([self.hashes, hashes])
        order = np.argsort(both, kind="stable")
        self.hashes = both[order]
        self.heads, self.sizes = np.concatenate([self.heads, heads])[order], np.concatenate([self.sizes, sizes])[order]

    def spans(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each word, all known, begin in ``ids``, and how many they are."""
        at = self._places(hashes)
        return self.heads[at], self.sizes[at]


@lru_cache(2)
def _known_words(definition: str) -> _Words:
    return _Words()


def encode_words(definition: str, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts one after another, and how many each text has.

    For tokenizers that drop white space and lower-case their input: every
    different word is encoded by the tokenizers library once, and then known to
    the batches that the process encodes later.
    """
    data, bounds = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(len(column), np.int64)
    raw = data.tobytes()
    if b"<|" not in raw:  # else special tokens need their exact case
        raw = raw.translate(_LOWER)
    data, kinds = np.frombuffer(raw, np.uint8), np.frombuffer(raw.translate(_KINDS), np.uint8)
    solid = kinds != _BLANK
    first = solid.copy()
    first[1:] &= ~solid[:-1] | ((kinds[1:] == _STOP) & (kinds[:-1] == _LETTER))
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[heads] = solid[heads]
    # A word ends where the next one or a blank begins, and with its text.
    last = solid.copy()
    last[:-1] &= ~solid[1:] | first[1:]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    groups = pa.array(span_hashes(data, begins, ends)).dictionary_encode()
    hashes, which = groups.dictionary.to_numpy(), groups.indices.to_numpy()
    firsts = np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1))  # groups are numbered as they appear
    known = _known_words(definition)
    if len(known.hashes) > KEPT_WORDS:
        known.forget()
    new = known.missing(hashes)
    spelled = [raw[b:e].decode("utf-8", "replace") for b, e in zip(begins[firsts[new]].tolist(), ends[firsts[new]].tolist(), strict=True)]
    plain = np.array([_LETTERS.fullmatch(w) is not None for w in spelled], bool)
    for chosen, encode in ((np.flatnonzero(plain), _joined_words), (np.flatnonzero(~plain), _single_words)):
        for at in range(0, len(chosen), 50_000):
            part = chosen[at : at + 50_000]
            ids, sizes = encode(definition, [spelled[i] for i in part.tolist()])
            known.add(hashes[new[part]], np.asarray(sizes, np.int64), ids)
    heads, sizes = (x[which] for x in known.spans(hashes)) if len(hashes) else (np.zeros(0, np.int64),) * 2
    before = np.concatenate([[0], np.cumsum(sizes)])
    return known.ids[spread(heads, sizes)], np.diff(before[np.searchsorted(begins, bounds)])


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = 1, shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the ids of all documents, each followed by ``end_id``, to a new folder of token files.

    Documents are ordered by doc_id, null first; a null or empty text is just
    the end id. Ranges of doc_id are encoded side by side, and a shard is
    closed at ``shard_tokens``, so a task holds one shard and one batch.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches):
        part, shard, done = TaskContext.get().partitionId(), 0, 0
        ids, doc_ids, sizes, held = [], [], [], 0

        def close():
            matrix = WaveletMatrix.of(np.concatenate(ids)).to_bytes()
            row = [[part], [shard], [done], [np.concatenate(doc_ids).tolist()], [np.concatenate(sizes).tolist()], [matrix]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, kinds, strict=True)], names=SHARDS.replace(",", "").split()[::2])

        for batch in small_batches(batches, 1, 8 << 20):
            keys = np.array(batch.column(0).to_pylist(), object)
            made, counts = encode_words(sent.value, batch.column(1))
            made = np.insert(made, np.cumsum(counts), end_id)
            counts = counts + 1
            ends = np.concatenate([[0], np.cumsum(counts)])
            at = 0
            while at < len(counts):
                to = max(at + 1, int(np.searchsorted(ends, ends[at] + shard_tokens - held, side="right")) - 1)
                ids.append(made[ends[at] : ends[to]])
                doc_ids.append(keys[at:to])
                sizes.append(counts[at:to])
                held += int(ends[to] - ends[at])
                at = to
                if held >= shard_tokens or at < len(counts):
                    yield close()
                    shard, done, held = shard + 1, done + held, 0
                    ids, doc_ids, sizes = [], [], []
        if ids:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(write, SHARDS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and token_ids (little-endian, 32 bits) of each document."""
    shards = spark.read.parquet(path)
    parts = shards.select("part", F.expr("aggregate(sizes, 0L, (a, b) -> a + b)").alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each task that wrote, so small enough to broadcast.
    starts = F.broadcast(parts.select("part", F.coalesce(before, F.lit(0)).alias("before")))

    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                raw = WaveletMatrix.from_bytes(row["planes"]).to_ids().astype("<u4").tobytes()
                sizes = np.array(row["sizes"], np.int64)
                ends = np.cumsum(sizes)
                cuts = np.concatenate([[0], ends * 4]).tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(ends - sizes + row["part_start"] + row["before"]),
                        pa.array(sizes),
                        pa.array([raw[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "token_ids"],
                )

    ship_package(spark)
    return shards.join(starts, "part").mapInArrow(unpack, "doc_id long, start long, n_tokens long, token_ids binary")
