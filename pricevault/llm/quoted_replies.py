"""Conversations from messages that quote each other.

Mail-like messages repeat what they answer in lines marked with ``>``, one
mark for each level. Quoted passages are normalised and hashed, and each is
traced to the latest message before that said it. That tells which message
each one answers; the quotes themselves are then left out.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricevault.llm.packed import scrambled, spread
from pricevault.llm.stored import stored
from pricevault.workers import ship_package

MARKS = r"^(?:[ \t]*>)+"
#: Turns are searched in buckets of this many.
BUCKET_TURNS = 256
_STEP = np.uint64(0x9E3779B97F4A7C15)


def quote_level(line: Column) -> Column:
    """The number of quotation marks that a line begins with."""
    marks = F.regexp_substr(line, F.lit(MARKS))
    return F.coalesce(F.char_length(F.regexp_replace(marks, "[^>]", "")), F.lit(0))


def normalised(line: Column) -> Column:
    """A line without its quotation marks, in lower case, with single blanks."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, MARKS, ""), r"\s+", " ")))


def without_quotes(text: Column) -> Column:
    """The lines that a message says itself."""
    own = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: ~line.rlike(MARKS))
    return F.trim(F.array_join(own, "\n"))


def _rows(batch: pa.RecordBatch, found: list[tuple[int, np.ndarray]], names: list[str]) -> pa.RecordBatch:
    """The conv_id and turn of each found message's row, followed by the columns found for it."""
    owners = pa.array(np.repeat([i for i, _ in found], [len(v) for _, v in found]).astype(np.int64))
    values = np.concatenate([v for _, v in found])
    made = [pa.array(np.ascontiguousarray(values[:, k])) for k in range(len(names))]
    return pa.RecordBatch.from_arrays([batch.column(0).take(owners), batch.column(1).take(owners), *made], names=["conv_id", "turn", *names])


def _in_parts(batches, find, names: list[str]):
    """Rows of what ``find`` yields for each message, some 100,000 at a time."""
    for batch in batches:
        found, n = [], 0
        for i, (levels, lines, *more) in enumerate(zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True)):
            for values in find(np.array(levels, np.int64), np.array(lines, np.int64).view(np.uint64), *more):
                found.append((i, values))
                n += len(values)
                if n > 100_000:
                    yield _rows(batch, found, names)
                    found, n = [], 0
        if found:
            yield _rows(batch, found, names)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** bits`` powers of the step and of its inverse."""
    steps = np.full((2, 2**bits), [[_STEP], [np.uint64(pow(int(_STEP), -1, 2**64))]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.cumprod(steps, axis=1))


def passage_hashes(lines: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the lines from each begin to before its end, from the hashes of the lines."""
    powers, back = _powers(len(lines).bit_length())
    sums = np.zeros(len(lines) + 1, np.uint64)
    np.cumsum(lines * powers[: len(lines)], out=sums[1:])
    return scrambled((sums[ends] - sums[begins]) * back[begins] + (ends - begins).astype(np.uint64)).view(np.int64)


def _quotes(levels: np.ndarray, lines: np.ndarray):
    """(passage, level, size, whole) of each run of lines with as many marks, and of each line in a longer one."""
    edges = np.flatnonzero(np.diff(levels, prepend=-1, append=-1))
    begins, ends = edges[:-1], edges[1:]
    quoted = levels[begins] > 0
    begins, ends = begins[quoted], ends[quoted]
    sizes = ends - begins
    single = spread(begins[sizes > 1], sizes[sizes > 1])
    whole = np.concatenate([sizes, np.zeros(len(single), np.int64)])
    begins, ends = np.concatenate([begins, single]), np.concatenate([ends, single + 1])
    if len(begins):
        yield np.stack([passage_hashes(lines, begins, ends), levels[begins], ends - begins, whole], axis=1)


def _said(levels: np.ndarray, lines: np.ndarray, sizes: list[int]):
    """Every passage of the message's own lines that is as long as a quote of the conversation."""
    own = lines[levels == 0]
    for size in sizes:
        if size <= len(own):
            begins = np.arange(len(own) + 1 - size)
            yield np.unique(passage_hashes(own, begins, begins + size))[:, None]


def _latest_before(quotes: DataFrame, said: DataFrame) -> DataFrame:
    """The quotes with ``source``, the latest earlier turn that said the passage, if there is one.

    Turns are dealt into buckets, each of which begins with the last turn of
    those before, so that no task sorts all turns that said a common passage.
    """
    key, bucket = ["conv_id", "passage"], F.floor(F.col("turn") / BUCKET_TURNS).cast("long").alias("bucket")
    rows = quotes.select("*", bucket, F.lit(None).cast("long").alias("spoken")).unionByName(
        said.select("*", bucket, F.col("turn").alias("spoken")), allowMissingColumns=True
    )
    last = rows.groupBy(*key, "bucket").agg(F.max("spoken").alias("spoken"))
    before = Window.partitionBy(*key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.withColumn("spoken", F.max("spoken").over(before)).filter("spoken IS NOT NULL")
    carried = carried.withColumn("turn", F.col("bucket") * BUCKET_TURNS - 1)
    earlier = Window.partitionBy(*key, "bucket").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.unionByName(carried, allowMissingColumns=True).withColumn("source", F.max("spoken").over(earlier))
    return found.filter("level IS NOT NULL AND source IS NOT NULL").select("conv_id", "turn", "level", "size", "whole", "source")


def link_replies(messages: DataFrame) -> DataFrame:
    """Which message each one answers: conv_id, turn, reply_to.

    A quoted passage is a run of lines with as many marks, blank ones aside.
    It belongs to the latest earlier turn of the conversation that said all of
    it in a row. A message answers the one that it quotes with the fewest
    marks; of those, the one with the most lines in whole passages, then in
    single lines (which count where a quote was changed), then the latest.
    Messages without a known quote have no row. Rows alike in conv_id and
    turn are one message.
    """
    ship_package(messages.sparkSession)
    each = F.transform(F.split("text", "\n"), lambda line: F.struct(quote_level(line).alias("level"), normalised(line).alias("said")))
    lines = messages.select("conv_id", F.col("turn").cast("long"), F.filter(each, lambda line: line["said"] != "").alias("lines"))
    hashes = F.transform("lines", lambda line: F.xxhash64(line["said"]))
    hashed = stored(lines.filter("size(lines) > 0 AND turn IS NOT NULL").select("conv_id", "turn", F.col("lines.level").alias("levels"), hashes.alias("hashes")), "message-lines")
    kind = hashed.schema["conv_id"].dataType.simpleString()

    names = ["passage", "level", "size", "whole"]
    schema = f"conv_id {kind}, turn long, " + ", ".join(f"{n} long" for n in names)
    quotes = stored(hashed.mapInArrow(lambda batches: _in_parts(batches, _quotes, names), schema), "quoted-passages")
    sizes = quotes.groupBy("conv_id").agg(F.collect_set("size").alias("sizes"))
    said = hashed.join(sizes, "conv_id").select("conv_id", "turn", "levels", "hashes", "sizes")
    said = stored(said.mapInArrow(lambda batches: _in_parts(batches, _said, ["passage"]), f"conv_id {kind}, turn long, passage long"), "said-passages")

    found = _latest_before(quotes, said)
    counted = found.groupBy("conv_id", "turn", "source").agg(F.min("level").alias("level"), F.sum("whole").alias("whole"), F.sum("size").alias("n"))
    best = F.max_by("source", F.struct(-F.col("level"), "whole", "n", "source"))
    return counted.groupBy("conv_id", "turn").agg(best.alias("reply_to"))


def threads(links: DataFrame) -> DataFrame:
    """For each message that answers another: the first message of its thread and how many replies led to it.

    Each round doubles how far every message looks back, so the number of
    rounds is the logarithm of the longest thread.
    """
    reach = stored(links.select("conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(1).cast("long").alias("depth")), "threads")
    while True:
        back = reach.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("_thread"), F.col("depth").alias("_depth"))
        joined = reach.join(back, ["conv_id", "thread"], "left")
        further = joined.select(
            "conv_id",
            "turn",
            F.coalesce("_thread", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            F.col("_thread").isNotNull().alias("moved"),
        )
        step = stored(further, "threads")
        reach = step.drop("moved")
        if step.filter("moved").isEmpty():
            return reach


def build_conversations(messages: DataFrame) -> DataFrame:
    """Each message without quotes, with the one it answers, its thread and its depth in it.

    Sorting by conv_id, thread, turn gives the conversations in reply order.
    ``thread`` is the turn that began it, ``depth`` the number of replies from
    there. Other columns are kept, those named like new ones replaced. A null
    text becomes empty; rows with a null key stand alone.
    """
    links = stored(link_replies(messages), "reply-links")
    found = links.join(threads(links), ["conv_id", "turn"])
    rows = messages.drop("reply_to", "thread", "depth").join(found, ["conv_id", "turn"], "left")
    return rows.withColumns(
        {"text": without_quotes(F.col("text")), "thread": F.coalesce("thread", "turn"), "depth": F.coalesce("depth", F.lit(0).cast("long"))}
    )
