"""Exact duplicates by progressive refinement.

Texts that differ in length can't be equal, and among those of one length few
share the hash of their first characters. So the first pass only groups small
keys of length and prefix hash; a full hash is taken of the texts in groups of
two or more, and nothing but hashes is shuffled to group those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.llm.stored import stored

BLANKS = " \t\n\x0b\f\r"
PREFIX_CHARS = 256
#: Groups of at most this many rows (some 30 bytes each) are broadcast; beyond it the join shuffles.
MAX_BROADCAST_GROUPS = 2_000_000


def replaced(text: Column, letters: str, by: str = "") -> Column:
    """The text with each of the letters replaced; far faster than ``translate`` for a few letters."""
    for letter in letters:
        text = F.replace(text, F.lit(letter), F.lit(by))
    return text


def without_blanks(text: str | Column) -> Column:
    """The text without ASCII white space; null becomes empty."""
    return replaced(F.coalesce(text, F.lit("")), BLANKS)


def with_group_key(docs: DataFrame, text: str = "text", digests_of_all: bool = False) -> DataFrame:
    """Add ``dup_key``: equal for equal texts and different for others.

    It is the SHA-256 digest of the text without white space where another
    text has the same length and prefix hash, else that length and hash.
    With ``digests_of_all`` the column ``text_digest`` holds every digest.
    """
    body = without_blanks(text)
    size, head = F.octet_length(body), F.xxhash64(F.substring(body, 1, PREFIX_CHARS))
    groups = docs.groupBy(size.alias("_size"), head.alias("_head")).agg(F.count("*").alias("_n"))
    shared = stored(groups.filter("_n > 1").select("_size", "_head", F.lit(True).alias("_shared")), "text-groups")
    if shared.count() <= MAX_BROADCAST_GROUPS:
        shared = F.broadcast(shared)
    keyed = docs.withColumns({"_size": size, "_head": head}).join(shared, ["_size", "_head"], "left")
    digest = F.sha2(body.cast("binary"), 256)
    if digests_of_all:
        keyed = keyed.withColumn("text_digest", digest)
        digest = F.col("text_digest")
    alone = F.concat_ws("-", F.lit("alone"), "_size", "_head")
    return keyed.withColumn("dup_key", F.when(F.col("_shared"), digest).otherwise(alone)).drop("_size", "_head", "_shared")


def resolve_groups(keyed: DataFrame, length: str) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to rows that carry ``dup_key``.

    The row with the highest ``length`` stays, then the one with the smallest
    ``doc_id`` (null is the smallest). Rows of a group that agree in both stay
    or go together. Hot groups are summed before the shuffle, and their rows
    are left where the join can split them.
    """
    shared = keyed.filter(~F.col("dup_key").startswith("alone"))
    groups = shared.groupBy("dup_key").agg(
        F.count("*").alias("_rows"), F.min(F.struct((-F.col(length)).alias("l"), F.col("doc_id").alias("i"))).alias("_best")
    )
    joined = keyed.join(groups, "dup_key", "left")
    alone = F.col("_rows").isNull()
    best = (F.col("_best.l") == -F.col(length)) & F.col("_best.i").eqNullSafe(F.col("doc_id"))
    return joined.withColumns(
        {
            "keep_id": F.when(alone, F.col("doc_id")).otherwise(F.col("_best.i")),
            "group_size": F.coalesce("_rows", F.lit(1)).cast("long"),
            "kept": F.when(alone, True).otherwise(best),
        }
    ).drop("_rows", "_best")


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per document: its group of equal texts and which row stays.

    Texts are equal when they match without ASCII white space. Null counts as
    empty, and empty texts form one group. Returns doc_id, keep_id,
    group_size, kept and text_sha256; an empty table gives an empty result.
    """
    keyed = with_group_key(docs.select("doc_id", "text"), digests_of_all=True)
    points = F.char_length(F.coalesce("text", F.lit("")))
    rows = stored(keyed.select("doc_id", points.alias("n_points"), "text_digest", "dup_key"), "text-digests")
    return resolve_groups(rows, "n_points").select(
        "doc_id", "keep_id", "group_size", "kept", F.col("text_digest").alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without exact duplicates, with all their columns.

    Which row of a group stays is as in :func:`exact_groups`; of rows that
    agree in doc_id too, such as those delivered twice, one stays.
    """
    whole = docs.select(F.struct("*").alias("doc"), "doc_id", "text")
    keyed = with_group_key(whole).withColumn("n_points", F.char_length(F.coalesce("text", F.lit(""))))
    best = resolve_groups(keyed, "n_points").filter("kept").select("doc", "dup_key")
    alone = F.col("dup_key").startswith("alone")  # most documents; these need no shuffle
    return best.filter(alone).unionByName(best.filter(~alone).dropDuplicates(["dup_key"])).select("doc.*")
