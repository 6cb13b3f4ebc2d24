"""Each operator against a plain version of itself, on small rows that include odd ones."""

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pricevault.llm import bpe, exact_dedup, mixing, ngram_join, personal_data, quality_rules, quoted_replies
from pricevault.llm import substring_dedup, token_files
from pricevault.llm.packed import span_hashes, text_bytes
from pricevault.llm.wavelet import WaveletMatrix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, n):
    return " ".join(rng.choice("the of red house runs when seven tall birds sing here again once more".split()) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blanks, one word, copies, near copies, shared passages and a very long one."""
    rng = random.Random(4)
    out = [None, "", " \n\t", "one", "One", "a b c", "日本語 テキスト é", "a <|endoftext|> b", "x" * 3000]
    shared = sentence(rng, 90)
    for _ in range(12):
        body = sentence(rng, rng.randint(5, 120))
        words = body.split()
        words[rng.randrange(len(words))] = "changed"
        out += [body, body + " ", " ".join(words), f"{sentence(rng, 9)}\n{shared}\n{sentence(rng, 7)}"]
    return [*out, sentence(rng, 20_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept long")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(f"{folder}/{name}", encoding="utf-8") as file:
        return file.read()


def test_encoding_equals_the_tokenizers_library(docs, texts):
    from tokenizers import Tokenizer

    definition = tokenizer("byte_bpe_50k.json")
    expected = Tokenizer.from_str(definition).encode_batch([t or "" for t in texts], add_special_tokens=False)
    got = by_id(bpe.encode_and_decode(docs, definition))
    for i, (text, ids) in enumerate(zip(texts, expected, strict=True)):
        assert np.frombuffer(got[i]["token_ids"], "<u4").tolist() == ids.ids
        assert got[i]["decoded"] == (text or "")


def test_token_files_give_back_all_ids_in_order(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    definition, path = tokenizer("word_bpe_49k.json"), str(tmp_path / "tokens")
    token_files.write_token_files(docs, definition, path, shard_tokens=500)
    got, start = by_id(token_files.read_token_files(spark, path)), 0
    for i, ids in enumerate(Tokenizer.from_str(definition).encode_batch([t or "" for t in texts], add_special_tokens=False)):
        assert (got[i]["start"], got[i]["n_tokens"]) == (start, len(ids.ids) + 1)
        assert np.frombuffer(got[i]["token_ids"], "<u4").tolist() == [*ids.ids, 1]
        start += len(ids.ids) + 1


def test_wavelet_matrix_counts_and_finds():
    ids = np.random.default_rng(1).integers(0, 50, 3000)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(ids).to_bytes())
    assert (matrix.to_ids() == ids).all()
    places = np.flatnonzero(ids == 7)
    assert matrix.rank(7) == len(places) and matrix.rank(7, 999) == (places < 999).sum()
    assert [matrix.select(7, k) for k in range(len(places))] == places.tolist()
    assert matrix.access(123) == ids[123] and matrix.rank(99) == 0


@pytest.mark.parametrize("most", [0, 1, 255, 256, 65_535, 65_536, 2**32 - 1])
def test_wavelet_matrix_keeps_ids_of_any_width(most):
    ids = np.append(np.random.default_rng(2).integers(0, most, 1000, endpoint=True), most).astype(np.uint32)
    read = WaveletMatrix.from_bytes(WaveletMatrix.of(ids).to_bytes()).to_ids()
    assert read.dtype == np.uint32 and (read == ids).all()


def test_wavelet_matrix_is_built_faster_than_by_indexing_with_bits():
    ids = np.random.default_rng(3).integers(0, 1 << 16, 1_000_000).astype(np.uint32)
    planes = [ids >> np.uint32(k) & np.uint32(1) != 0 for k in range(16)]

    def seconds(work):
        begin = time.process_time()
        work()
        return time.process_time() - begin

    indexed = min(seconds(lambda: [(ids[~one], ids[one]) for one in planes]) for _ in range(4))
    assert min(seconds(lambda: WaveletMatrix.of(ids)) for _ in range(4)) < 0.8 * indexed


def test_equal_spans_have_equal_hashes_anywhere():
    words = [f"word{i % 1000}".encode() for i in range(40_000)] + [b"x" * 200_000, b"", b"x" * 200_000, b"x" * 199_999]
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    hashes = span_hashes(np.frombuffer(b" ".join(words) + b" ", np.uint8), ends - [len(w) for w in words], ends).tolist()
    assert len(set(hashes)) == len(set(zip(words, hashes, strict=True))) == len(set(words))


def test_exact_groups(docs, texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    got = by_id(exact_dedup.exact_groups(docs))
    for body, rows in groups.items():
        for _, i in rows:
            assert (got[i]["keep_id"], got[i]["group_size"]) == (min(rows)[1], len(rows))
            assert got[i]["text_sha256"] == hashlib.sha256(body.encode()).hexdigest()
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(min(rows)[1] for rows in groups.values())


def test_rows_delivered_twice_are_dropped(docs):
    left = exact_dedup.drop_exact_duplicates(docs.unionByName(docs).unionByName(docs.limit(5)))
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(r["doc_id"] for r in exact_dedup.drop_exact_duplicates(docs).collect())


def test_near_duplicates(docs, texts):
    words = [[w.lower() for w in WORD.findall(t or "")] for t in texts]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()} for w in words]
    label = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    got = by_id(ngram_join.near_duplicate_groups(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_repeated_words_of_a_very_long_text(spark):
    """1.3 million words, of which the last half million repeat earlier ones."""
    text = F.expr("array_join(concat(sequence(1, 800000), sequence(200001, 700000)), ' ')")
    row = quality_rules.text_figures(spark.range(1).select(F.col("id").alias("doc_id"), text.alias("text"))).first()
    assert (row["n_words"], row["n_repeat_words"]) == (1_300_000, 1_000_000)


@pytest.mark.parametrize("most", [substring_dedup.MAX_GROUP, 0])  # with 0, all groups are resolved by counting hashes
def test_repeated_passages(docs, texts, monkeypatch, most):
    monkeypatch.setattr(substring_dedup, "MAX_GROUP", most)
    raw = [(t or "").encode() for t in texts]
    counts = Counter(t[k : k + 400] for t in raw for k in range(len(t) - 399))
    got = by_id(substring_dedup.remove_repeated_passages(docs))
    for i, t in enumerate(raw):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 399):
            if counts[t[k : k + 400]] > 1:
                gone[k : k + 400] = True
        assert bytes(got[i]["kept"]) == np.frombuffer(t, np.uint8)[~gone].tobytes()
        assert got[i]["n_removed"] == gone.sum()
        assert got[i]["n_spans"] == (gone & ~np.roll(np.append(gone, False), 1)[:-1]).sum()


def test_rule_figures(docs, texts):
    got = by_id(quality_rules.judge_quality(docs))
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        windows = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if windows[tuple(w[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        expected = (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_dup_lines"], got[i]["n_repeat_words"]) == expected


def test_personal_data(spark):
    """All addresses and numbers are made up."""
    rows = ["mail ann@example.org, host 192.0.2.7 or 300.1.1.1", "é 4111 1111 1111 1111 and +1 (555) 010-7788", "call (212) 555-0187 now", None, "plain"]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = by_id(personal_data.find_personal_data(table))
    assert got[0]["base_spans"] == "email:5:20,ip:27:36"
    assert got[1]["base_spans"] == "card:2:21,phone:26:43"
    assert got[2]["base_spans"] == "" and got[2]["spans"].startswith("phone:")
    assert got[3]["spans"] == got[4]["spans"] == ""


def test_personal_data_model_on_held_out_lines():
    """All numbers are made up, and none stands in the labelled table."""
    numbers = """06 12 34 56 78|01 40 20 50 13|04.91.12.33.47|0612345678|05 56 00 11 29|030 1234567|0176 12345678|(089) 123456
        0711/2345678|0341-998877|0621 43 21 98|612 345 678|93 412 55 10|954 22 31 08|687123456|(617) 555-0123|312-555-0178"""
    numbers = [n.strip() for n in re.split(r"[|\n]", numbers)]
    plain = """in 1914 and 1918 there were 65 million|pages 112-118 of volume 31|on 21.06.2011 at 17:45 we had 31 degrees|18 27 36 45 are multiples
        from 1 500 to 2 750 people|born 1879-03-14 in Ulm|id 5190837261540982 failed|about 67 500 000 in 2020|7 8 9 10 11 12 13|10.5 or 12.75 percent"""
    plain = [n.strip() for n in re.split(r"[|\n]", plain)]
    column = pa.array([f"number {n} please" for n in numbers] + plain)
    found = personal_data._model_spans(personal_data.trained_tagger(), *text_bytes(column))
    whole = [n for i, n in enumerate(numbers) if found.get(i) == [(3, 7, 7 + len(n))]]
    assert len(whole) >= 0.9 * len(numbers), set(numbers) - set(whole)
    assert not [t for i, t in enumerate(plain, len(numbers)) if i in found]


def test_mix_respects_budgets(docs):
    rows = docs.withColumn("n_tokens", mixing.word_count())
    total = rows.agg(F.sum("n_tokens")).first()[0]
    got = mixing.choose_documents(rows, ["lang", "source"], {"lang": {"en": 3}}, 0.5)
    assert got.agg(F.sum("n_tokens")).first()[0] <= total / 2 + 1
    everything = mixing.choose_documents(rows, ["lang", "source"], {}, 1.0)
    assert everything.agg(F.sum("n_tokens")).first()[0] == total


def test_a_quote_belongs_to_the_latest_turn_that_said_all_of_it(spark):
    """The messages are made up."""
    said = ["ok", "Shall we?\nok", "ok", "> ok\nGood.", "> Shall we?\n> ok\nYes.", "> Shall we?\n> [...]\nNo."]
    rows = [(1, i, t) for i, t in enumerate(said)] + [(1, 700, "> ok\nLate."), (1, 701, "> Late.\nVery.")]
    got = quoted_replies.link_replies(spark.createDataFrame(rows, "conv_id long, turn long, text string"))
    assert {r["turn"]: r["reply_to"] for r in got.collect()} == {3: 2, 4: 1, 5: 1, 700: 2, 701: 700}


def test_replies_are_linked_by_their_quotes(spark):
    """The messages are made up."""
    rows = [(1, 0, "Shall we meet?"), (1, 1, "> Shall we  meet?\nYes, at noon."), (1, 2, ">> Shall we meet?\n> Yes, at noon.\nFine."), (1, 3, None), (2, 0, "> unknown\nHello")]
    got = quoted_replies.build_conversations(spark.createDataFrame(rows, "conv_id long, turn long, text string"))
    found = {(r["conv_id"], r["turn"]): (r["text"], r["reply_to"], r["thread"], r["depth"]) for r in got.collect()}
    assert found == {
        (1, 0): ("Shall we meet?", None, 0, 0),
        (1, 1): ("Yes, at noon.", 0, 0, 1),
        (1, 2): ("Fine.", 1, 0, 2),
        (1, 3): ("", None, 3, 0),
        (2, 0): ("Hello", None, 0, 0),
    }


def test_words_are_encoded_once_for_all_batches(monkeypatch):
    definition, asked = tokenizer("word_bpe_49k.json"), []
    for name in ("_single_words", "_joined_words"):
        encode = getattr(token_files, name)
        monkeypatch.setattr(token_files, name, lambda d, words, encode=encode: asked.extend(words) or encode(d, words))
    token_files._known_words.cache_clear()
    batches = [pa.array(["One two, two x-ray", None, "three"]), pa.array(["two THREE four", "x-ray"]), pa.array(["four one"])]
    alone = [[token_files.tokenizer(definition).encode(t or "", add_special_tokens=False).ids for t in b.to_pylist()] for b in batches]
    for most, repeated in ((1_000_000, False), (2, True)):  # the second time all words are forgotten before each batch
        monkeypatch.setattr(token_files, "KEPT_WORDS", most)
        for batch, expected in zip(batches, alone, strict=True):
            ids, sizes = token_files.encode_words(definition, batch)
            assert ids.tolist() == sum(expected, []) and sizes.tolist() == [len(x) for x in expected]
        assert (len(asked) > len(set(asked))) == repeated


def test_words_end_at_blanks_stops_and_texts():
    definition = tokenizer("word_bpe_49k.json")
    odd = ["", " \t\n", "end", ".start", "One, two;three... it's U.S.A. 3.14", "É.é Ünï,x", "a", ",", "b ", None, "x\u00a0y\u0301. \u4e16\u754c!", "!?"]
    for texts in (odd, [*odd, "Kept <|endoftext|> Case."], [" ", None]):
        ids, sizes = token_files.encode_words(definition, pa.array(texts, pa.string()))
        alone = [token_files.tokenizer(definition).encode(t or "", add_special_tokens=False).ids for t in texts]
        assert ids.tolist() == sum(alone, []) and sizes.tolist() == [len(x) for x in alone]
