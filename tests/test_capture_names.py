"""Capture times from random file names agree with the plain-Python rule."""

import random

import pandas as pd
from pyspark.sql import functions as F

from pricevault.functions.capture import capture_time, file_key, shard_of, store_of
from tests import brute_snapshots as B
from tests.compare import assert_same


def _name(rng):
    def stamp():
        y = rng.choice([2024, 2023, 1999])
        mo = rng.choice([1, 2, 12, 13, 0])
        d = rng.choice([1, 28, 29, 30, 31, 0])
        h = rng.choice([0, 9, 23, 24, 25])
        mi = rng.choice([0, 59, 60])
        s = rng.choice([0, 59, 61])
        return f"{y:04d}{mo:02d}{d:02d}_{h:02d}{mi:02d}{s:02d}"

    parts = [rng.choice(["crypto_data_", "x", "", "snap-"])]
    for _ in range(rng.randint(0, 2)):
        parts.append(stamp())
        parts.append(rng.choice(["", "_", "7", "_v2_"]))
    return "".join(parts) + rng.choice([".json", ""])


def test_random_names(spark):
    rng = random.Random(42)
    paths = sorted({f"{rng.choice(['bronze', 'raw_data', 'other'])}/shard={rng.randint(0, 99):05d}/{_name(rng)}" for _ in range(600)})
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = df.select(
        "path",
        store_of(F.col("path")).alias("store"),
        file_key(F.col("path")).alias("file_key"),
        shard_of(file_key(F.col("path"))).alias("shard"),
        capture_time(F.col("path")).alias("observed_at"),
    ).toPandas()
    expected = pd.DataFrame(
        [
            (p, p.split("/", 1)[0], p.split("/", 1)[1], p.split("/")[1].replace("shard=", ""), B.observed_at(p))
            for p in paths
        ],
        columns=["path", "store", "file_key", "shard", "observed_at"],
    )
    assert_same(got, expected, ["path"])
