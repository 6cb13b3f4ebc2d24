"""Personal data: exact patterns, and a conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and
international phone numbers of a strict form. A linear-chain conditional
random field over the shapes of words, and of the numbers that they stand in,
adds looser forms, such as phone numbers without a country code. It is trained on a small labelled table and
decoded by Viterbi over all candidate words of a batch at once. Words without
a digit or an ``@`` are never personal data here, so the chain falls apart
into short runs of the others, which is exact and keeps the work small.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricevault.llm.packed import passed_on, small_batches, text_bytes, words
from pricevault.workers import ship_package

KINDS = ("email", "ip", "card", "phone")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"[+(]?[0-9][0-9()./-]*[,;:!?.]?")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: The labelled table: personal data stands in braces after its kind. All of it is made up.
LABELLED = """
write to {email ann.lee@example.org} or call {phone (212) 555-0187} before noon
my number is {phone 212-555-0143} and the code is 4417
ring {phone 555-010-2299} for details
phone {phone (646) 555-0110} or mail {email info@example.com} now
call {phone (303) 555-0175} today
fax {phone 415-555-0199} or {phone 415-555-0134} please
contact {email j_doe99@mail.example.net} about order 20391
she paid with {card 4111 1111 1111 1111} on 2021-03-04
card {card 5500005555555559} expires 04/27
the host {ip 192.0.2.17} answered in 35 ms
from {ip 198.51.100.4} to {ip 203.0.113.9} at 12:30
hosts {ip 203.0.113.188} and {ip 198.51.100.214} or {ip 192.0.2.99} are down
der Server {ip 198.51.100.23} und {ip 203.0.113.7} sind aus
call {phone +44 20 7946 0018} from abroad
reach us at {phone +1 (555) 010-7788} daily
{email sales@example.com}
{phone (718) 555-0162}
appelez le {phone 01 99 00 12 34} avant midi
mon portable est le {phone 06 39 98 45 67} ou {phone 07 39 98 10 22} le soir
tél {phone 02.61.91.33.08} ou fax {phone 0353015577}
rufen Sie {phone 030 23125 014} an oder {phone 0171 3920012} am Abend
Telefon {phone 089/99998123} und Fax {phone 040-66969 144}
meine Nummer ist {phone (0221) 4710 623} im Büro
mobil {phone 0152 28817386} oder {phone 069 90009 33}
llame al {phone 612 004 518} o al {phone 91 004 27 63} hoy
mi número es {phone 955 01 42 80} en Sevilla y {phone 722004519} en casa
de 12 34 56 à 78 90 points en 2019
les numéros 05 12 23 31 44 ont gagné 1 250 000 euros
im Jahr 1998 waren es 12 500 oder 13 750 Stück
am 03.04.2015 um 08:15 Uhr kamen 120 Leute
el 14/07/2016 vendieron 25 300 libros por 18,50 euros
población 3 223 334 en 2018 y 47 en 1900
version 1.2.3 came out in 2019 with 14 fixes
the price rose from 1,299.00 to 1,450.50 within 30 days
order 4785380592391139 was sent on 12-05-2020
pages 10-20 and 35-40 of volume 7
id 2390409500648960 and id 0810992847249404 are not cards
between 1999-2004 about 3.5 million people
see section 4.2.1.7 or 2.1
meet at 10:45 in room 204 on 24 May 2022
isbn 978-3-16-148410-0 in print
token 24be64439e3e49cf46b2d7c90f3602a3d0b907ff was revoked
numbers 1 2 3 4 5 6 7 8 9 10
ratio 16:9 at 1920x1080 and 60 fps
@someone wrote this at 9 and @other did not
latitude 52.5200 longitude 13.4050
sku 12-3456-789 costs 19.99
0 1 1 2 3 5 8 13 21 34 55 89 144
100 200 300-400 500 1000-2000
""".strip()


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every match of the strict patterns, by kind and start."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        begin = at
        while begin > free and text[begin - 1] in LOCAL:
            begin -= 1
        match = DOMAIN.match(text, at) if begin < at else None
        if match:
            free = match.end()
            found.append((0, begin, free))
        at = text.find("@", max(at + 1, free))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            found.append((3, *m.span()))
    return found


@lru_cache(100_000)
def shape_features(word: str) -> tuple[str, ...]:
    """What the model sees of a word alone: its shape, exact and coarse, its number of digits and the card check digit."""
    core = word.strip(".,;:!?\"'")[:64]
    digits = "".join(c for c in core if "0" <= c <= "9")
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", core))
    checked = "checked" if 13 <= len(digits) <= 19 and luhn(digits) else "unchecked"
    return shape, "like " + re.sub("9+", "9", shape), f"{len(digits)} digits", f"{'@' in core}", checked


def run_features(run: list[str]) -> list[tuple[str, ...]]:
    """The features of each word of a run, with those of the number that it is part of.

    Words of digits and their separators form one number up to a punctuation mark.
    """
    out, at = [], 0
    while at < len(run):
        to = at
        while to < len(run) and NUMBER.fullmatch(run[to]):
            to += 1
            if run[to - 1][-1] in ",;:!?.":
                break
        to = max(to, at + 1)
        digits = [c for word in run[at:to] for c in word if "0" <= c <= "9"]
        first = "+" if run[at][0] == "+" else "".join(digits[:1])
        first = {"+": "+", "0": "0"}.get(first, "6-9" if first > "5" else "1-5")
        size, parts = min(len(digits), 20), min(to - at, 6)
        number = f"{size} together", f"{size} together from {first}", f"{size} in {parts} parts"
        out += [(*shape_features(word), *number) for word in run[at:to]]
        at = to
    return out


class WordTagger:
    """A linear-chain conditional random field; tag 0 is "no personal data"."""

    def __init__(self, features: dict[str, int], weights: np.ndarray, moves: np.ndarray):
        self.features, self.weights, self.moves = features, weights, moves
        self.known: dict[tuple[str, ...], np.ndarray] = {}

    def scores(self, features: tuple[str, ...]) -> np.ndarray:
        found = self.known.get(features)
        if found is None:
            rows = [self.features[f] for f in features if f in self.features]
            found = self.weights[rows].sum(0)
            if len(self.known) < 100_000:
                self.known[features] = found
        return found

    def tags(self, scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The best tags of all runs of words (Viterbi); the runs follow one another in ``scores``."""
        out = np.zeros(len(scores), np.int64)
        starts = np.cumsum(sizes) - sizes
        order = np.argsort(-sizes, kind="stable")
        at = 0
        while at < len(order):
            longest = int(sizes[order[at]])
            group = order[at : at + max(1, 200_000 // longest)]
            at += len(group)
            n, first = sizes[group], starts[group]
            best, back = scores[first], []
            for step in range(1, longest):
                live = int((n > step).sum())
                ways = best[:live, :, None] + self.moves
                back.append(ways.argmax(1))
                best[:live] = ways.max(1) + scores[first[:live] + step]
            tag = best.argmax(1)
            for step in range(longest - 1, -1, -1):
                live = int((n > step).sum())
                out[first[:live] + step] = tag[:live]
                if step:
                    tag[:live] = back[step - 1][np.arange(live), tag[:live]]
        return out


def _examples(table: str) -> list[tuple[list[tuple[str, ...]], list[int]]]:
    """Runs of candidate words of the labelled table with their tags.

    Each is there twice, once without exact shapes, so that the other features
    are learned for words whose shape is new.
    """
    runs: list[tuple[list[str], list[int]]] = []
    for line in table.splitlines():
        runs.append(([], []))
        for mark, inside, plain in re.findall(r"\{(\w+) ([^}]*)\}|(\S+)", line):
            for word in (inside or plain).split():
                if re.search("[0-9@]", word):
                    runs[-1][0].append(word)
                    runs[-1][1].append(KINDS.index(mark) + 1 if mark else 0)
                else:
                    runs.append(([], []))
    known = [(run_features(run), tags) for run, tags in runs if run]
    return known + [([f[1:] for f in features], tags) for features, tags in known]


def trained_tagger(table: str = LABELLED, rounds: int = 300, rate: float = 0.2, decay: float = 0.002) -> WordTagger:
    """Fit the model to a labelled table by gradient ascent on the likelihood of its tags."""
    runs = _examples(table)
    features = {f: i for i, f in enumerate(sorted({f for words_, _ in runs for w in words_ for f in w}))}
    n = len(KINDS) + 1
    weights, moves = np.zeros((len(features), n)), np.zeros((n, n))
    rows = [[np.array([features[f] for f in w]) for w in words_] for words_, _ in runs]
    for _ in range(rounds):
        up_w, up_m = -decay * weights, -decay * moves
        for words_, (_, tags) in zip(rows, runs, strict=True):
            local = np.array([weights[w].sum(0) for w in words_])
            ahead, behind = np.zeros_like(local), np.zeros_like(local)
            ahead[0] = local[0]
            for i in range(1, len(local)):
                ahead[i] = local[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + moves, axis=0)
                behind[-1 - i] = np.logaddexp.reduce(moves + local[-i] + behind[-i], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            for i, w in enumerate(words_):
                step = -np.exp(ahead[i] + behind[i] - total)
                step[tags[i]] += 1
                np.add.at(up_w, w, step / len(runs) * 4)
                if i:
                    joint = ahead[i - 1][:, None] + moves + local[i] + behind[i]
                    up_m -= np.exp(joint - total) / len(runs) * 4
                    up_m[tags[i - 1], tags[i]] += 4 / len(runs)
        weights += rate * up_w
        moves += rate * up_m
    return WordTagger(features, weights, moves)


def _candidates(data: np.ndarray, bounds: np.ndarray):
    """Words with a digit or an ``@``: their ends in bytes, their text, and whether each follows on the last."""
    begins, ends, texts = words(data, bounds)
    sign = ((data >= 0x30) & (data <= 0x39)) | (data == 0x40)
    signs = np.concatenate([[0], np.cumsum(sign)])
    picked = np.flatnonzero(signs[ends] > signs[begins])
    joined = np.zeros(len(picked), bool)
    joined[1:] = (np.diff(picked) == 1) & (np.diff(texts[picked]) == 0)
    return begins[picked], ends[picked], texts[picked], joined


def _model_spans(tagger: WordTagger, data: np.ndarray, bounds: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """Spans that the model finds, by text, in characters."""
    begins, ends, texts, joined = _candidates(data, bounds)
    if not len(begins):
        return {}
    raw = data.tobytes()
    spelled = [raw[b:e].decode("utf-8", "replace") for b, e in zip(begins.tolist(), ends.tolist(), strict=True)]
    firsts = np.flatnonzero(~joined)
    cuts = [*firsts.tolist(), len(spelled)]
    scores = np.array([tagger.scores(f) for a, b in zip(cuts[:-1], cuts[1:], strict=True) for f in run_features(spelled[a:b])])
    tags = tagger.tags(scores, np.diff(np.append(firsts, len(joined))))
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    found: dict[int, list[tuple[int, int, int]]] = {}
    last = None
    for k in np.flatnonzero(tags).tolist():
        text, tag, word = int(texts[k]), int(tags[k]) - 1, spelled[k]
        start = int(letters[begins[k]] - letters[bounds[text]])
        core = word.rstrip(".,;:!?\"'")
        end = start + len(core)
        start += len(core) - len(core.lstrip(".,;:!?\"'"))
        spans = found.setdefault(text, [])
        if last == (k - 1, tag) and joined[k] and tag in (2, 3):
            spans[-1] = (tag, spans[-1][1], end)
        else:
            spans.append((tag, start, end))
        last = (k, tag)
    return found


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{b}:{e}" for k, b, e in spans)


def find_personal_data(docs: DataFrame, labelled: str = LABELLED) -> DataFrame:
    """Each row with ``base_spans`` and ``spans``, both as kind:start:end joined by commas.

    Positions are characters, the end exclusive; spans are ordered by kind
    (email, ip, card, phone), then start. ``base_spans`` has the matches of
    the patterns, ``spans`` also those of the model that overlap none of
    them. Rows keep all other columns; a null or empty text has no spans.
    """
    ship_package(docs.sparkSession)
    rows = docs.drop("base_spans", "spans")
    names = rows.columns
    tagger = docs.sparkSession.sparkContext.broadcast(trained_tagger(labelled))

    def find(batches):
        for batch in small_batches(batches, names.index("text")):
            column = batch.column(names.index("text"))
            data, bounds = text_bytes(column)
            signs = np.concatenate([[0], np.cumsum(((data >= 0x30) & (data <= 0x39)) | (data == 0x40))])
            base, both = [""] * len(column), [""] * len(column)
            added = _model_spans(tagger.value, data, bounds)
            for i in np.flatnonzero(np.diff(signs[bounds])).tolist():
                strict = pattern_spans(data[bounds[i] : bounds[i + 1]].tobytes().decode("utf-8", "replace"))
                taken = sorted((b, e) for _, b, e in strict)
                starts = np.array([b for b, _ in taken])
                reach = np.maximum.accumulate([e for _, e in taken]) if taken else starts
                more = []
                for kind, b, e in added.get(i, ()):
                    before = int(np.searchsorted(starts, e))
                    if before == 0 or reach[before - 1] <= b:
                        more.append((kind, b, e))
                base[i], both[i] = _joined(strict), _joined(sorted(strict + more))
            yield passed_on(batch, names, base_spans=pa.array(base, pa.string()), spans=pa.array(both, pa.string()))

    schema = T.StructType([*rows.schema.fields, T.StructField("base_spans", T.StringType()), T.StructField("spans", T.StringType())])
    return rows.mapInArrow(find, schema)


def span_digests(found: DataFrame) -> DataFrame:
    """Per document the number of pattern matches by kind, a digest of them, and all spans."""
    counts = [F.regexp_count("base_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")
