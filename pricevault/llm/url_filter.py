"""Judge URLs by rules for hosts and paths, and by a list of blocked pages.

The list may be as long as the crawl itself. A blocked Bloom filter of its
canonical URLs, small enough for every task, lets most pages pass without a
shuffle; the few possible hits meet the list in an exact join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.llm.lookup import with_values
from pricevault.llm.stored import stored

#: A block has four words of 64 bits, of which each URL sets two.
WORDS = 4
URLS_PER_BLOCK = 20
#: The filter takes 8 MB of bits at most. Longer lists fill it up, so that more pages go to the exact join.
MAX_BLOCKS = 1 << 18

_TRACKING = r"^(utm_[^=]*|ref|fbclid|gclid)(=|$)"


class Rule(NamedTuple):
    """``verdict`` for the pages of a host and its subdomains whose path begins with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of a page; null without a host.

    Leaves out the scheme, ``www.``, default ports, closing slashes, tracking
    parameters and the fragment, and sorts the other parameters.
    """
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)?$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING)))
    path = F.regexp_replace(url_path(url), r"/+$", "")
    return F.when(host != "", F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); of equally long ones that with the longer host. Else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host), r.host)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _places(url: str, blocks: int) -> tuple[Column, list[Column]]:
    """The block of a canonical URL, and the bits that it sets in each word of the block."""
    bits = F.xxhash64(url, F.lit("bits"))

    def bit(k: int) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(bits, 6 * k).bitwiseAND(F.lit(63)).cast("int"))

    return F.pmod(F.xxhash64(url), F.lit(blocks)), [bit(2 * k).bitwiseOR(bit(2 * k + 1)) for k in range(WORDS)]


def bloom_blocks(urls: DataFrame, blocks: int) -> DataFrame:
    """The non-empty blocks of a Bloom filter of the column ``canonical``: block, w0 .. w3."""
    block, bits = _places("canonical", blocks)
    return urls.groupBy(block.alias("block")).agg(*[F.bit_or(b).alias(f"w{k}") for k, b in enumerate(bits)])


def possible_hits(pages: DataFrame, filter_blocks: DataFrame, blocks: int) -> DataFrame:
    """``pages`` whose ``canonical`` is null wherever the filter rules it out."""
    block, bits = _places("canonical", blocks)
    hit = F.lit(True)
    for k, b in enumerate(bits):
        hit &= F.col(f"w{k}").bitwiseAND(b) == b
    # At most MAX_BLOCKS rows of five numbers.
    tested = pages.withColumn("block", block).join(F.broadcast(filter_blocks), "block", "left")
    return tested.withColumn("canonical", F.when(hit, F.col("canonical"))).select(*pages.columns)


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of each page.

    The longest fitting rule decides. Pages that no rule fits are blocked if
    ``listed`` (a table with a column ``url``) has a URL with the same
    canonical form, and allowed otherwise.

    Of ``pages`` only page_id and url are read. A null url, or one without
    ``://``, has an empty host and path and is allowed. Repeated pages are
    each judged. An empty list blocks nothing.
    """
    keys = stored(listed.select(canonical_url(F.col("url")).alias("canonical")).filter("canonical IS NOT NULL").distinct(), "listed-urls")
    blocks = min(MAX_BLOCKS, 1 << math.ceil(math.log2(keys.count() / URLS_PER_BLOCK + 1)))
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), canonical_url(F.col("url")).alias("canonical"))
    ruled = parts.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumn("canonical", F.when(F.col("_rule").isNull(), F.col("canonical")))
    tested = stored(possible_hits(ruled, bloom_blocks(keys, blocks), blocks), "tested-urls")
    sought = tested.filter("canonical IS NOT NULL")
    hits = sought.groupBy("canonical").agg(F.count("*").alias("n_rows")).join(keys, "canonical", "left_semi")
    hits = stored(hits.withColumn("listed", F.lit(True)), "listed-hits")
    judged = with_values(sought, hits, "canonical").unionByName(tested.filter("canonical IS NULL"), allowMissingColumns=True)
    other = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", other).alias("verdict"))
