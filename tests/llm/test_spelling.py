"""Spelling variants against a comparison of all pairs."""

import random
import re
from collections import Counter

from pricevault.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain(counts, min_letters, min_count):
    words = {w: n for w, n in counts.items() if w and len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 5 * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_near_words_forms_and_roots(spark):
    rng = random.Random(5)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 9))): 4 ** rng.randint(0, 9) for _ in range(900)}
    counts |= {"a" * k: 6 ** min(k, 20) for k in range(1, 25)} | {"𝒳yz": 9, "yz": 50, "": 7, None: 7}
    rows = [(w, n, "x") for w, n in counts.items()]
    rows += [(w, 5, "x") for w in list(counts)[:50]]
    whole = Counter()
    for w, n, _ in rows:
        whole[w] += n
    words = spark.createDataFrame(rows, "word string, n long, form string").repartition(4)
    for letters, least in ((1, 1), (4, 5)):
        got = {r["word"]: tuple(r)[1:] for r in spelling.group_spellings(words, letters, least).collect()}
        assert got == plain(whole, letters, least)


def test_sorted_list_scan_finds_all_near_pairs():
    rng = random.Random(2)
    for letters in ("ab", "abcdefgh"):
        words = sorted({"".join(rng.choice(letters) for _ in range(rng.randint(0, 6))) for _ in range(300)})
        expected = {(i, j) for j in range(len(words)) for i in range(j) if one_edit(words[i], words[j])}
        assert {(i, j) for i, j, _ in spelling.near_pairs(words)} == expected


def test_words_of_documents(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_SLICE", 7)
    texts = ["Ünder the THE ×÷ don't", None, "", "1 2", "word " * 400 + "É", "x" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'w' word", "1 n")
    got = {(r[0], r[1]): r[2] for r in spelling.document_words(docs).collect()}
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    expected = {(i, w.translate(lower)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")}
    assert set(got) == expected
    assert (got[0, "the"], got[4, "word"]) == (2, 400)


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "word string, n long")).collect() == []
