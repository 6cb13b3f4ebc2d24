"""Snapshot validation and projections checked against a plain-Python statement of the rules."""

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pricevault.operators.validate import validate_snapshots
from pricevault.sources.snapshots import preferred_copies
from tests import brute_snapshots as B
from tests.compare import assert_same

# Hand-written responses covering the edge cases of real API payloads
# (made up for the test): whole and fractional prices, a missing coin,
# awkward ids, null and string prices, truncated JSON, an empty object,
# a rate-limit body, a case variant of an id and a zero-byte file.
HAND_WRITTEN = [
    ("00", '{"bitcoin":{"usd":42000},"ethereum":{"usd":2200.5},"solana":{"usd":100.25}}'),
    ("01", '{"bitcoin":{"usd":42420},"ethereum":{"usd":2200.5},"solana":{"usd":99.75}}'),
    ("02", '{"bitcoin":{"usd":41580},"ethereum":{"usd":2250.0}}'),
    ("03", '{"usd-coin":{"usd":1.0,"eur":0.9},"0x":{"usd":1.2e-05}}'),
    ("04", '{"bitcoin":{"usd":null},"ethereum":{}}'),
    ("05", '{"bitcoin":{"usd":"n/a"},"ethereum":{"usd":"2251.5"}}'),
    ("06", '{"bitcoin":{"usd":41'),
    ("07", "{}"),
    ("08", '{"status":{"error_code":429}}'),
    ("09", '{"Bitcoin":{"usd":41600}}'),
    ("10", ""),
    ("11", '{"aurion":{"usd":5},"Aurion":{"usd":"NaN"},"AURION":{"usd":-3},"x":7,"y":[1],"z":{"usd":true}}'),
    ("12", '[{"bitcoin":{"usd":1}}]'),
    ("13", "{'bitcoin': {'usd': 1}}"),
    ("14", '{"bitcoin":{"usd":NaN}}'),
    ("15", '{"bitcoin":{"usd":1}} trailing text'),
    ("16", '  \n{"bitcoin":{"usd":2}}\n  '),
    ("17", '{"a":"{\\"usd\\":5}","b":{"usd":6},"c":"\\n{\\"usd\\":7}","d":{"usd":"\\u0038"}}'),
    ("18", '{"a":{"usd":1}}][{"a":{"usd":2}}'),
    ("19", '{"a":{"usd":1}},{"b":{"usd":2}}'),
    ("20", '{"a":{"usd":1,"sizes":[{"b":1} ]}}'),
]


@pytest.fixture(scope="module")
def hand_files(spark):
    rows = [
        (f"bronze/shard=00000/crypto_data_20240101_{hh}0000.json", "2024-01-01 00:00:00", len(c.encode()), c)
        for hh, c in HAND_WRITTEN
    ]
    pdf = pd.DataFrame(rows, columns=["path", "landed_at", "size_bytes", "content"])
    df = spark.createDataFrame(pdf).withColumn("landed_at", F.to_timestamp("landed_at"))
    return df, pdf


def _files(spark, base):
    df = spark.read.parquet(f"{base}/snapshot_files.parquet")
    return df, pd.read_parquet(f"{base}/snapshot_files.parquet")


@pytest.fixture(params=["hand", "sf0.01", "odd"])
def files(request, spark, data_root, hand_files):
    if request.param == "hand":
        return hand_files
    return _files(spark, f"{data_root}/{request.param}")


def test_validate_matches_rules(files):
    df, pdf = files
    actual = validate_snapshots(preferred_copies(df)).toPandas()
    expected = B.validate(pdf)
    actual["symbol"] = actual["symbol"].fillna("\u0000")
    expected["symbol"] = expected["symbol"].fillna("\u0000")
    assert_same(actual, expected, ["file_key", "symbol"])


def test_hand_written_reasons(hand_files):
    df, _ = hand_files
    got = validate_snapshots(preferred_copies(df)).toPandas()
    by_file = {hh: got[got.file_key.str.endswith(f"_{hh}0000.json")] for hh, _ in HAND_WRITTEN}
    assert len(by_file["00"]) == 3 and by_file["00"].reason.isna().all()
    assert sorted(by_file["02"].symbol) == ["bitcoin", "ethereum"]
    assert sorted(by_file["03"].symbol) == ["0x", "usd-coin"]
    assert list(by_file["04"].reason) == ["missing_price", "missing_price"]
    assert sorted(by_file["05"].reason.fillna("quote")) == ["bad_price", "quote"]
    assert list(by_file["06"].reason) == ["malformed_json"]
    assert list(by_file["07"].reason) == ["empty_payload"]
    assert list(by_file["08"].reason) == ["missing_price"]
    assert list(by_file["09"].symbol) == ["bitcoin"]
    assert by_file["10"].empty
    eleven = by_file["11"].set_index("symbol")
    assert eleven.loc["aurion", "price_usd"] == 5.0
    assert eleven.loc["x", "reason"] == "missing_price"
    assert eleven.loc["z", "reason"] == "bad_price"
    assert list(by_file["16"].price_usd) == [2.0]
    for hh in ("12", "13", "14", "15"):
        assert list(by_file[hh].reason) == ["malformed_json"]


def test_only_one_object_of_plain_numbers_is_a_response(spark):
    """Responses made up for the test: two objects in one file, and prices that only look like numbers."""
    from pyspark.sql import functions as F

    from pricevault.functions.capture import capture_time
    from pricevault.functions.prices import as_number, parse_document

    texts = ['{"a":{"usd":1}}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1} x', "[1]", "", " {} \n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_document(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in rows] == [True, False, False, False, False, False, True]
    numbers = {"12.5": 12.5, "1.2e-05": 1.2e-05, "12.5f": None, "7d": None, "0x1p3": None, "n/a": None, "NaN": None}
    rows = spark.createDataFrame([(t,) for t in numbers], "t string").select(as_number(F.col("t"))).collect()
    assert [r[0] for r in rows] == list(numbers.values())
    names = [("b/s/crypto_data_20240101_000060.json",), ("b/s/crypto_data_20240101_000059.json",)]
    rows = spark.createDataFrame(names, "p string").select(capture_time(F.col("p")).isNull()).collect()
    assert [r[0] for r in rows] == [True, False]
