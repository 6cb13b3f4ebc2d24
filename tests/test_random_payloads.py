"""Validation agrees with the plain-Python rules on randomly generated responses."""

import json
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricevault.functions.prices import plain_entries
from pricevault.operators.validate import parse_entries, validate_snapshots, with_entry_array
from pricevault.sources.snapshots import preferred_copies
from tests import brute_snapshots as B
from tests.compare import assert_same

IDS = ["aurion", "Aurion", "AURION", "velarium", "dexoria", "usd-kelpax", "7x-dorvex", "grüße-token", "Grüße-Token", "status"]
PRICES = [
    0, 1, 42000, 2200.5, 1.2e-05, -3, -0.5, 1e308, 10**22, "2251.5", "n/a", "NaN", "Infinity", "-1", " 12 ", "",
    None, True, False, [1], {"v": 1},
]


def _entry(rng):
    kind = rng.random()
    if kind < 0.1:
        return rng.choice([5, "x", None, [1, 2]])
    value = {}
    if kind > 0.2:
        value["usd"] = rng.choice(PRICES)
    for extra in ("eur", "gbp", "usd_24h_vol", "last_updated_at", "EUR"):
        if rng.random() < 0.2:
            value[extra] = rng.choice(PRICES)
    return value


def _document(rng):
    # Responses made up for the test, including deliberately broken ones.
    doc = {k: _entry(rng) for k in rng.sample(IDS, rng.randint(0, 6))}
    text = json.dumps(doc, indent=rng.choice([None, 4]))
    roll = rng.random()
    if roll < 0.08:
        return text[: rng.randint(1, max(1, len(text) - 1))]
    if roll < 0.1:
        return json.dumps([doc])
    if roll < 0.12:
        return ""
    return text


@pytest.fixture(scope="module")
def random_files(spark):
    rng = random.Random(20240101)
    rows = []
    for i in range(400):
        store = "raw_data" if rng.random() < 0.2 else "bronze"
        hh = rng.randint(0, 23)
        rows.append((f"{store}/shard=0000{i % 3}/crypto_data_202401{1 + i % 28:02d}_{hh:02d}0000.json", _document(rng)))
    pdf = pd.DataFrame(rows, columns=["path", "content"]).drop_duplicates("path")
    df = spark.createDataFrame(pdf).withColumn("landed_at", F.current_timestamp())
    return df, pdf


def test_validation_matches_rules(random_files):
    df, pdf = random_files
    got = validate_snapshots(preferred_copies(df)).toPandas()
    expected = B.validate(pdf)
    got["symbol"] = got["symbol"].fillna("\u0000")
    expected["symbol"] = expected["symbol"].fillna("\u0000")
    assert_same(got, expected, ["file_key", "symbol"])


# Made-up responses: objects only, keys that coincide in lower case or in full, other values, text after the object.
PLAIN = ['{"a": {"usd": 1.5}, "B": {"usd": "2"}, "c": {"eur": 1}, "d": {"usd": -1}, "e": null}', ' {"a":{"usd":1e-9,"usd":2}}\n']
OTHER = [
    '{"a": {"usd": 1}, "A": {"usd": 2}}', '{"a": {"usd": 1}, "a": {"usd": null}}', '{"a": {"usd": 1}, "b": 5}', '{"a": "{\\"usd\\": 1}"}',
    '{"a": {"usd": 1}}, {"b": {"usd": 2}}', '{"a": {"usd": 1}} {}', '{"a": {"usd": 1}}] [{}', '{"a": {"usd": [1]}}', '{"a": {"usd": tru}}', "{}", "", None,
]


def test_plain_responses_give_the_rows_of_the_general_way(spark):
    files = spark.createDataFrame(list(enumerate(PLAIN + OTHER)), "file int, content string")
    plain = files.where(plain_entries(F.col("content")).isNotNull()).select("file").collect()
    assert sorted(r["file"] for r in plain) == list(range(len(PLAIN)))
    general = with_entry_array(files).select("file", F.inline("_entries"))
    rows = parse_entries(files).select(general.columns)
    assert rows.count() == general.count() and rows.exceptAll(general).isEmpty()
