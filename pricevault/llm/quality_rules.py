"""Quality rules combined by weak supervision.

Each rule looks at one figure of a text and votes good, votes bad or abstains.
Expectation-maximisation over the counts of all vote patterns estimates how
often each rule is right, without labels; the posterior probability of good
quality then decides, so that one wrong rule doesn't reject a text. All steps
are DataFrame expressions. Only the counts of vote patterns, at most 3 to the
power of the number of rules, are gone over again and again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.llm.exact_dedup import BLANKS, replaced, without_blanks
from pricevault.llm.stored import stored
from pricevault.operators.validate import let, materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Probability of good quality that a text without bad votes starts with.
START = 0.95
#: Texts of fewer words are searched for repeated windows in a faster way.
SHORT = 2**16
#: Bounds of the estimated share of good texts.
LEAST, MOST = 0.5, 0.99


def _count(text: Column, letters: str) -> Column:
    return (F.char_length(text) - F.char_length(replaced(text, letters))).cast("long")


def _repeated(words: Column) -> Column:
    """How many words lie in windows of five words that occur twice or more."""

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda p, i: F.least(F.lit(WINDOW).cast("long"), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def places(ordered: Column, window, place) -> Column:
        """Places of the windows that equal a neighbour in the sorted array."""

        def again(value: Column, i: Column) -> Column:
            same = [F.coalesce(window(F.get(ordered, i + k)) == window(value), F.lit(False)) for k in (-1, 1)]
            return same[0] | same[1]

        return F.array_sort(F.transform(F.filter(ordered, again), place))

    def in_short(windows: Column) -> Column:
        # High bits of the hash and the place in one number: a plain sort brings equal windows together.
        packed = F.transform(windows, lambda h, i: h.bitwiseAND(F.lit(-SHORT)).bitwiseOR(i.cast("long")))

        def place(value: Column) -> Column:
            return value.bitwiseAND(F.lit(SHORT - 1))

        return let(F.sort_array(packed), lambda o: places(o, lambda v: F.get(windows, place(v).cast("int")), place))

    def in_long(windows: Column) -> Column:
        # The high bits alone would often agree by chance.
        pairs = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("place")))
        return let(F.sort_array(pairs), lambda o: places(o, lambda v: v["hash"], lambda v: v["place"]))

    def windows(hashes: Column) -> Column:
        each = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))
        return F.slice(each, 1, F.size(hashes) - (WINDOW - 1))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    found = let(let(hashed, windows), lambda w: F.when(F.size(w) < SHORT, in_short(w)).otherwise(in_long(w)))
    return F.when(F.size(words) < WINDOW, F.lit(0).cast("long")).otherwise(let(found, covered))


def text_figures(docs: DataFrame) -> DataFrame:
    """doc_id and the figures of each whole text that the rules look at; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    pieces = F.array_remove(F.split(replaced(text, BLANKS[1:], " "), " "), "")
    rows = materialize(docs.select("doc_id", text.alias("text")), pieces, "words")
    lines = F.filter(F.split("text", "\n"), lambda line: without_blanks(line) != "")
    return rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(without_blanks("text")).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated(F.col("words")).alias("n_repeat_words"),
        F.char_length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        _count(F.col("text"), "!").alias("n_shouts"),
        _count(F.col("text"), ".").alias("n_stops"),
    )


def rule_votes() -> dict[str, Column]:
    """Each rule's vote: -1 for bad, 1 for good, 0 to abstain.

    A rule that finds no defect abstains: being free of one defect says
    little about the others.
    """
    n, chars = F.col("n_words"), F.col("word_chars")

    def bad(defect: Column) -> Column:
        return F.when(defect, -1).otherwise(0)

    return {
        "symbols": bad(F.col("n_symbols") > 0.2 * n),
        "repetition": bad(F.col("n_repeat_words") > 0.2 * n),
        "lines": bad(F.col("n_dup_lines") > 0.1 * n),
        "word_length": bad((chars > 12 * n) | (chars < 2 * n)),
        "capitals": bad(F.col("n_capitals") > 0.4 * chars),
        "shouting": bad(F.col("n_shouts") > 0.2 * n),
        "sentences": F.when(F.col("n_stops").between(0.03 * n, 0.4 * n), 1).otherwise(0),
    }


def _posterior(share: float, odds: dict[str, dict[int, float]]) -> Column:
    """Probability of good quality, given what each vote says for it (as the logarithm of odds)."""
    total = F.lit(math.log(share / (1 - share)))
    for rule, by_vote in odds.items():
        vote = F.col(f"vote_{rule}")
        total = total + F.when(vote > 0, by_vote[1]).when(vote < 0, by_vote[-1]).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def vote_weights(votes: DataFrame, rules: list[str], rounds: int = 10) -> tuple[float, dict[str, dict[int, float]]]:
    """The share of good texts and the weight of each rule's votes, by expectation-maximisation.

    It starts from texts being good unless some rule votes bad. A vote's
    weight compares how often the rule casts it on good and on bad texts.
    """
    names = [f"vote_{r}" for r in rules]
    patterns = stored(votes.groupBy(*names).agg(F.count("*").alias("n")), "vote-patterns")
    good = F.when(F.least(*names) < 0, 1 - START).otherwise(START)
    for _ in range(rounds):
        n_good, n_bad = F.col("n") * F.col("good"), F.col("n") * (1 - F.col("good"))
        sums = [F.sum(n_good).alias("good"), F.sum(n_bad).alias("bad")]
        for r in rules:
            for v in (-1, 1):
                cast = F.col(f"vote_{r}") == v
                sums += [F.sum(F.when(cast, n_good)).alias(f"{r}{v}good"), F.sum(F.when(cast, n_bad)).alias(f"{r}{v}bad")]
        row = patterns.withColumn("good", good).agg(*sums).first()
        share = min(MOST, max(LEAST, ((row["good"] or 0) + 1) / ((row["good"] or 0) + (row["bad"] or 0) + 2)))
        odds = {}
        for r in rules:
            rate = {
                side: {v: ((row[f"{r}{v}{side}"] or 0) + 1) / ((row[side] or 0) + 3) for v in (-1, 1)}
                for side in ("good", "bad")
            }
            weight = {v: math.log(rate["good"][v] / rate["bad"][v]) for v in (-1, 1)}
            # A bad vote never speaks for a text, nor a good one against it.
            odds[r] = {-1: min(0.0, weight[-1]), 1: max(0.0, weight[1])}
        good = _posterior(share, odds)
    return share, odds


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document: its figures, the votes, the posterior of good quality and whether it is kept.

    Texts of under ten words, and those with over a fifth of their words in
    repeated passages, fail outright (``base_failed``). A null or empty text
    has no words and so fails; repeated rows are judged alike.
    """
    votes = rule_votes()
    cast = {f"vote_{r}": vote for r, vote in votes.items()}
    judged = stored(text_figures(docs).withColumns(cast), "quality-votes")
    share, odds = vote_weights(judged, list(votes))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.withColumns({"base_failed": failed, "p_good": _posterior(share, odds)}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)
    )
