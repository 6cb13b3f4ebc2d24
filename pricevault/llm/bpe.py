"""Byte-pair encoding and decoding by a token automaton.

The merges compile into an automaton whose states are tokens: being in state
``a`` means that ``a`` was the last arc taken. Merges are added in rank order,
and each one is a gadget that removes the arcs it makes impossible: merge
(u, v) forbids taking an arc that begins with piece v right after one that
ends with piece u, while both pieces still exist. What is left is one path
for each word, which is its encoding.

An explicit table would have the square of the vocabulary as its size, so
arcs are kept as what the gadgets left of each token: its last merge, and
through it the pieces on its left and right edge with the ranks at which they
appear and vanish. Encoding runs all different words of a batch through these
tables at once. Decoding emits the label of each arc.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricevault.llm.packed import binary_array, passed_on, small_batches, span_hashes, spread, string_array, text_bytes
from pricevault.workers import ship_package

BLANK = r"\t-\r \x85\xa0  -     　"
#: How byte-level vocabularies split text into words before merging.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{BLANK}\p{{L}}\p{{N}}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+"
)
NEVER = np.int64(1) << 40


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenAutomaton:
    """The automaton of one vocabulary; see the module's description."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, letters = spec["model"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        vocab = {w: i for w, i in model["vocab"].items() if w not in self.special}
        size = 1 + max([*vocab.values(), *self.special.values()])
        labels = [b""] * size
        for word, token in vocab.items():
            labels[token] = bytes(letters[c] for c in word)
        for word, token in self.special.items():
            labels[token] = word.encode()
        self.sizes = np.array([len(x) for x in labels], np.int64)
        self.label_bytes = np.frombuffer(b"".join(labels), np.uint8)
        self.label_starts = np.cumsum(self.sizes) - self.sizes
        self._add_merges(model["merges"], vocab, size)
        self._add_spellings({labels[t]: t for t in vocab.values()}, size)
        self.split_special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None

    def _add_merges(self, merges: list, vocab: dict[str, int], size: int) -> None:
        self.size = size
        self.born = np.full(size, -1, np.int64)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        pairs = np.zeros(len(merges), np.int64)
        for rank, merge in enumerate(merges):
            u, v = merge.split(" ") if isinstance(merge, str) else merge
            u, v, made = vocab[u], vocab[v], vocab[u + v]
            if self.born[made] >= 0:
                raise ValueError("two merges make the same token")
            self.born[made], self.left[made], self.right[made] = rank, u, v
            pairs[rank] = u * size + v
        self.pair_ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.pair_ranks]

    def _add_spellings(self, tokens: dict[bytes, int], size: int) -> None:
        """A transition table over bytes that finds the longest token at a place, and each token's next shorter one."""
        nodes: dict[int, int] = {}
        accepts = [-1]
        self.shorter = np.full(size, -1, np.int64)
        for spelling, token in sorted(tokens.items()):
            node, last = 0, -1
            for letter in spelling:
                if accepts[node] >= 0:
                    last = accepts[node]
                key = node * 256 + letter
                if key not in nodes:
                    nodes[key] = len(accepts)
                    accepts.append(-1)
                node = nodes[key]
            accepts[node] = token
            self.shorter[token] = last
        # Nearly all nodes have one move or none, so the moves are a sorted list; a full table takes over 100 MB.
        moves, to = np.fromiter(nodes, np.int64, len(nodes)), np.fromiter(nodes.values(), np.int64, len(nodes))
        order = np.argsort(moves)
        self.moves, self.moves_to = moves[order], to[order]
        self.accepts = np.array(accepts, np.int64)

    def _moved(self, node: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """The node that each letter leads to, or -1."""
        move = node * 256 + letter
        place = np.minimum(np.searchsorted(self.moves, move), len(self.moves) - 1)
        return np.where(self.moves[place] == move, self.moves_to[place], -1)

    def _longest(self, data: np.ndarray, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The longest token at each place that ends by ``ends``."""
        found, node = np.full(len(at), -1, np.int64), np.zeros(len(at), np.int64)
        live, step = np.arange(len(at)), 0
        while len(live):
            live = live[at[live] + step < ends[live]]
            to = self._moved(node[live], data[at[live] + step])
            live = live[to >= 0]
            node[live] = to[to >= 0]
            token = self.accepts[node[live]]
            hit = token >= 0
            found[live[hit]] = token[hit]
            step += 1
        return found

    def may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether no merge gadget removed the arc from state ``first`` along ``second``."""
        allowed = np.ones(len(first), bool)
        live = np.arange(len(first))
        u, v = first.astype(np.int64), second.astype(np.int64)
        gone_u, gone_v = np.full(len(u), NEVER), np.full(len(v), NEVER)
        while len(live):
            key = u * self.size + v
            place = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            rank = np.where(self.pairs[place] == key, self.pair_ranks[place], NEVER) if len(self.pairs) else gone_u
            # Of equal merges the leftmost comes first, hence < on one side and <= on the other.
            blocked = (rank < gone_u) & (rank <= gone_v) & (rank < NEVER)
            allowed[live[blocked]] = False
            on = ~blocked & ((self.born[u] >= 0) | (self.born[v] >= 0))
            live, u, v, gone_u, gone_v = live[on], u[on], v[on], gone_u[on], gone_v[on]
            undo_u = self.born[u] > self.born[v]
            gone_u, gone_v = np.where(undo_u, self.born[u], gone_u), np.where(undo_u, gone_v, self.born[v])
            u, v = np.where(undo_u, self.right[u], u), np.where(undo_u, v, self.left[v])
        return allowed

    def encode_words(self, spellings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words one after another, and how many each word has."""
        sizes = np.array([len(w) for w in spellings], np.int64)
        data = np.frombuffer(b"".join(spellings), np.uint8)
        starts = np.cumsum(sizes) - sizes
        taken = np.zeros(len(data) + 1, np.int64)
        open_ends = np.ones(len(data) + len(sizes) + 1, bool)
        flags = starts + np.arange(len(sizes))
        place, depth = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        offer = self._longest(data, starts, starts + sizes)
        if (offer[sizes > 0] < 0).any():
            raise ValueError("the vocabulary lacks a single byte")
        live = np.flatnonzero(sizes > 0)
        while len(live):
            token, begin = offer[live], place[live]
            end = begin + self.sizes[token]
            good = open_ends[flags[live] + end]
            after = np.flatnonzero(good & (depth[live] > 0))
            good[after] = self.may_follow(taken[starts[live[after]] + depth[live[after]] - 1], token[after])
            ahead = live[good]
            taken[starts[ahead] + depth[ahead]] = token[good]
            depth[ahead] += 1
            place[ahead] = end[good]
            unfinished = ahead[place[ahead] < sizes[ahead]]
            offer[unfinished] = self._longest(data, starts[unfinished] + place[unfinished], (starts + sizes)[unfinished])
            back = live[~good]
            less = self.shorter[token[~good]]
            offer[back] = less
            stuck = back[less < 0]
            open_ends[flags[stuck] + place[stuck]] = False
            depth[stuck] -= 1
            offer[stuck] = taken[starts[stuck] + depth[stuck]]
            place[stuck] -= self.sizes[offer[stuck]]
            live = np.concatenate([unfinished, back])
        return taken[spread(starts, depth)], depth

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after another, and how many each text has."""
        data, bounds = text_bytes(column)
        texts = np.arange(len(bounds) - 1)
        fixed = np.full(len(texts), -1, np.int64)
        if self.special:
            data, bounds, texts, fixed = self._special_apart(data, bounds)
        begins, ends = safe_pieces(data, bounds)
        _, firsts, which = np.unique(span_hashes(data, begins, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        known: dict[str, int] = {}
        flat, n_words = array("q"), np.zeros(len(firsts), np.int64)
        for k, (b, e) in enumerate(zip(begins[firsts].tolist(), ends[firsts].tolist(), strict=True)):
            found = WORDS.findall(raw[b:e].decode("utf-8", "replace"))
            n_words[k] = len(found)
            for word in found:
                flat.append(known.setdefault(word, len(known)))
        flat = np.frombuffer(flat, np.int64) if flat else np.zeros(0, np.int64)
        ids, n_ids = self.encode_words([w.encode() for w in known])
        first_id = np.cumsum(n_ids) - n_ids
        # From pieces to words to ids.
        flat = flat[spread((np.cumsum(n_words) - n_words)[which], n_words[which])]
        per_word = n_ids[flat]
        out = ids[spread(first_id[flat], per_word)]
        word_section = np.repeat(np.searchsorted(bounds, begins, side="right") - 1, n_words[which])
        per_section = np.bincount(word_section, per_word, len(bounds) - 1).astype(np.int64)
        if (fixed >= 0).any():
            keep = np.repeat(fixed < 0, per_section)
            at = (np.cumsum(np.where(fixed < 0, per_section, 0)))[fixed >= 0]
            out = np.insert(out[keep], at, fixed[fixed >= 0])
            per_section = np.where(fixed < 0, per_section, 1)
        return out, np.bincount(texts, per_section, len(column)).astype(np.int64)

    def _special_apart(self, data: np.ndarray, bounds: np.ndarray):
        """Sections of the texts, so that each special token's string is one of its own."""
        raw = data.tobytes()
        cuts, tokens = [], {}
        for word, token in self.special.items():
            mark, at = word.encode(), raw.find(word.encode())
            while at >= 0:
                text = int(np.searchsorted(bounds, at, side="right")) - 1
                if at + len(mark) <= bounds[text + 1]:
                    cuts += [at, at + len(mark)]
                    tokens[at] = token
                at = raw.find(mark, at + len(mark))
        full = bounds[:-1] < bounds[1:]
        edges = np.unique(np.concatenate([bounds[:-1][full], np.array(cuts, np.int64), bounds[-1:]]))
        fixed = np.full(len(edges) - 1, -1, np.int64)
        for at, token in tokens.items():
            fixed[np.searchsorted(edges, at)] = token
        return data, edges, np.searchsorted(bounds, edges[:-1], side="right") - 1, fixed

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts and their offsets."""
        sizes = self.sizes[ids]
        data = self.label_bytes[spread(self.label_starts[ids], sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return data, ends[np.concatenate([[0], np.cumsum(counts)])]


_LETTER, _MARK, _LINE = np.uint8(1), np.uint8(2), np.uint8(3)
_KINDS = np.zeros(256, np.uint8)
_KINDS[0x21:0x7F] = _MARK
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KINDS[0x30:0x3A] = 4
_KINDS[0x0A] = _LINE


def safe_pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of the texts that split into words alike wherever they stand.

    A piece begins with its text; at a single blank between two characters
    that can't be white space (ASCII, or a two-byte letter of Latin-1); at a
    punctuation mark after a letter; and on both sides of a single line feed.
    """
    kind = _KINDS[data]
    ink = (kind > 0) & (kind != _LINE)
    latin = data == 0xC3
    before = ink.copy()
    before[1:] |= latin[:-1] & (data[1:] >= 0x80)
    after = ink | latin
    starts = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        starts[1:-2] = (data[1:-1] == 0x20) & before[:-2] & after[2:]
        starts[1:-1] |= (kind[:-1] == _LETTER) & (kind[1:] == _MARK)
        line = (kind[1:-1] == _LINE) & before[:-2] & after[2:]
        starts[1:-2] |= line
        starts[2:-1] |= line
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    # Next to a text's edge the neighbour belongs to another text.
    starts[heads] = False
    starts[np.maximum(heads - 1, 0)] = False
    tail = heads[heads > 1] - 1
    starts[tail[kind[tail] == _MARK]] = kind[tail[kind[tail] == _MARK] - 1] == _LETTER
    starts[heads] = True
    starts[-1] = False
    begins = np.flatnonzero(starts)
    return begins, np.append(begins[1:], len(data))[: len(begins)]


@lru_cache(2)
def compiled(definition: str) -> TokenAutomaton:
    return TokenAutomaton(definition)


def encode_and_decode(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Each row with ``token_ids`` (little-endian unsigned 32-bit integers) and ``decoded`` (text made from them).

    ``definition`` is the content of a tokenizer.json file with a byte-level
    BPE model; it is sent to the tasks as it is. Rows keep all other columns;
    columns named like the new ones are replaced. A null or empty text has no
    ids and decodes to an empty text. No shuffle takes place.
    """
    ship_package(docs.sparkSession)
    rows = docs.drop("token_ids", "decoded")
    fields = [f for f in rows.schema.fields]
    names = [f.name for f in fields]
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches):
        automaton = compiled(sent.value)
        for batch in small_batches(batches, names.index(text), 2 << 20):
            ids, counts = automaton.encode(batch.column(names.index(text)))
            data, bounds = automaton.decode(ids, counts)
            ends = np.concatenate([[0], np.cumsum(counts)])
            yield passed_on(
                batch,
                names,
                token_ids=binary_array(ids.astype("<u4").view(np.uint8), ends * 4),
                decoded=string_array(data, bounds),
            )

    schema = T.StructType([*fields, T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(encode, schema)


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Per document its number of ids, and SHA-256 digests of the ids and of the decoded text."""
    return encoded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
