"""Small hand-built scenarios: base snapshot set, broken vault, hash keys."""

import datetime as dt

from pyspark.sql import functions as F

from pricevault.functions.keys import business_key
from pricevault.operators import vault
from pricevault.sources.snapshots import preferred_copies

# Three hourly responses made up for the test: whole and fractional prices,
# an unchanged price, and a coin missing from the last response.
BASE_SET = [
    ("bronze/shard=00000/crypto_data_20240101_000000.json", '{"bitcoin":{"usd":42000},"ethereum":{"usd":2200.5},"solana":{"usd":100.25}}'),
    ("bronze/shard=00000/crypto_data_20240101_010000.json", '{"bitcoin":{"usd":42420},"ethereum":{"usd":2200.5},"solana":{"usd":99.75}}'),
    ("bronze/shard=00000/crypto_data_20240101_020000.json", '{"bitcoin":{"usd":41580},"ethereum":{"usd":2250.0}}'),
]


def _files(spark):
    df = spark.createDataFrame([(p, c, len(c)) for p, c in BASE_SET], "path string, content string, size_bytes long")
    return preferred_copies(df.withColumn("landed_at", F.lit(dt.datetime(2024, 1, 1, 3))))


def test_hash_keys(spark):
    got = {
        r.s: r.k
        for r in spark.createDataFrame([("bitcoin",), ("ethereum",), ("solana",), ("BitCoin",)], "s string")
        .select("s", business_key(F.col("s")).alias("k"))
        .collect()
    }
    assert got["bitcoin"] == "885a386bc23f3974c5336e4194d23b5b3317c63c642fdafaeb82ecb7286edab6"
    assert got["ethereum"] == "2c292ef45e3430fe69eda33de169911ab4e4651ccc11651f0a4cc78adaa66889"
    assert got["solana"] == "4c314c6a042e74c217edfe717891bc2033ddfbf11e00be7340bdabe9e6b7e887"
    assert got["BitCoin"] == got["bitcoin"]
