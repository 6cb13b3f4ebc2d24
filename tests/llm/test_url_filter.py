"""URL rules, canonical forms and the list of blocked pages."""

from pyspark.sql import functions as F

from pricevault.llm import url_filter
from pricevault.llm.url_filter import Rule, judge_urls

RULES = [Rule("allow", "com", "/"), Rule("block", "shop.com", "/en/"), Rule("allow", "www.shop.com", "/en/"), Rule("block", "net", "/es/")]

#: URL, then host, path, rule and verdict.
CASES = [
    ("http://shop.com/en/1", "shop.com", "/en/1", "shop.com/en/", "block"),
    ("https://m.SHOP.com/en/?a=1", "m.shop.com", "/en/", "shop.com/en/", "block"),
    ("https://www.shop.com/en/2#top", "www.shop.com", "/en/2", "www.shop.com/en/", "allow"),
    ("https://www.shop.com/EN/2", "www.shop.com", "/EN/2", "com/", "allow"),
    ("http://bigshop.com/en/", "bigshop.com", "/en/", "com/", "allow"),
    ("http://shop.com", "shop.com", "", None, "allow"),
    ("http://a.net/es/", "a.net", "/es/", "net/es/", "block"),
    ("ftp://É.net?x=http://b/c", "É.net", "", None, "allow"),
    ("http://www.a.net/fr/5/?utm_source=x&b=2&a=1", "www.a.net", "/fr/5/", None, "block"),
    ("https://a.net:443/fr/5?a=1&b=2#here", "a.net:443", "/fr/5", None, "block"),
    ("https://a.net/fr/5?a=1", "a.net", "/fr/5", None, "allow"),
    ("no url", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("http://a.org/" + "x" * 50_000, "a.org", "/" + "x" * 50_000, None, "allow"),
]
LISTED = ["http://a.net/fr/5?a=1&b=2", "http://shop.com/other", None, "nothing", "http://a.net/fr/5?b=2&a=1"]


def judged(spark, rows, listed=LISTED):
    pages = spark.createDataFrame([(i, r[0], "x", "y") for i, r in enumerate(rows)], "page_id long, url string, canonical string, host string")
    return judge_urls(pages, spark.createDataFrame([(u,) for u in listed], "url string"), RULES)


def test_every_kind_of_url(spark):
    got = {r[0]: tuple(r[1:]) for r in judged(spark, CASES).collect()}
    assert got == {i: r[1:] for i, r in enumerate(CASES)}


def test_repeated_pages_and_an_empty_list(spark):
    assert judged(spark, CASES * 2).count() == 2 * len(CASES)
    assert {r["verdict"] for r in judged(spark, CASES[8:], []).collect()} == {"allow"}
    assert judged(spark, [])
    assert judged(spark, []).count() == 0


def test_a_crowded_filter_changes_no_verdict(spark, monkeypatch):
    urls = spark.range(4000).select("id", F.concat(F.lit("http://a.org/"), F.col("id") % 1500).alias("url"))
    pages, listed = urls.withColumnRenamed("id", "page_id"), urls.filter("id % 1500 < 700")
    for most in (url_filter.MAX_BLOCKS, 1):
        monkeypatch.setattr(url_filter, "MAX_BLOCKS", most)
        blocked = judge_urls(pages, listed, []).filter("verdict = 'block'")
        assert sorted(r[0] for r in blocked.select("page_id").collect()) == [i for i in range(4000) if i % 1500 < 700]


def test_the_filter_rules_out_most_unlisted_urls(spark):
    keys = spark.range(2000).select(F.col("id").cast("string").alias("canonical"))
    blocks = url_filter.bloom_blocks(keys, 128)
    others = spark.range(2000, 12000).select(F.col("id").cast("string").alias("canonical"))
    assert url_filter.possible_hits(keys, blocks, 128).filter("canonical IS NULL").count() == 0
    assert url_filter.possible_hits(others, blocks, 128).filter("canonical IS NOT NULL").count() < 500
