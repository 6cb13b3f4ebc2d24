"""Smaller library pieces: folder source, wide unpivot, audit stamps, latest row, table sinks."""

import datetime as dt

from pyspark.sql import functions as F
from pricevault.plans.workspace import new_workspace
from pricevault.sinks.files import VersionedDataset, append_table, replace_table
from pricevault.sources.snapshots import preferred_copies, read_snapshot_folder
from pricevault.operators.validate import validate_snapshots


def test_snapshot_folder_reads_whole_documents(spark, tmp_path):
    # Responses made up for the test, one indented document per file.
    store = tmp_path / "bronze" / "shard=00000"
    store.mkdir(parents=True)
    (store / "crypto_data_20240101_000000.json").write_text('{\n    "bitcoin": {\n        "usd": 42000\n    }\n}')
    (store / "crypto_data_20240101_010000.json").write_text('{"bitcoin": {"usd": 41')
    files = read_snapshot_folder(spark, str(tmp_path / "bronze" / "*" / "*.json"), store_root=str(tmp_path))
    got = {r.path: r.content for r in files.collect()}
    assert set(got) == {"bronze/shard=00000/crypto_data_20240101_000000.json", "bronze/shard=00000/crypto_data_20240101_010000.json"}
    rows = validate_snapshots(preferred_copies(files)).orderBy("file_key").collect()
    assert [(r.symbol, r.price_usd, r.reason) for r in rows] == [("bitcoin", 42000.0, None), (None, None, "malformed_json")]


def test_table_sinks_and_versioned_replace(spark):
    df = spark.createDataFrame([("BTC", 1.0)], "symbol string, price double")
    replace_table(spark, df, "pricevault_test_db.prices")
    append_table(df, "pricevault_test_db.prices")
    assert spark.table("pricevault_test_db.prices").count() == 2
    replace_table(spark, df, "pricevault_test_db.prices")
    assert spark.table("pricevault_test_db.prices").count() == 1
    ws = new_workspace(spark, "test_versions")
    table = VersionedDataset(spark, f"{ws}/t")
    assert table.read() is None
    table.replace(df)
    table.replace(df.union(df))
    assert table.read().count() == 2


def test_failed_replace_keeps_the_current_version(spark):
    ws = new_workspace(spark, "test_versions_fail")
    table = VersionedDataset(spark, f"{ws}/t")
    good = spark.createDataFrame([("BTC", 1.0)], "symbol string, price double")
    table.replace(good)
    broken = good.withColumn("price", F.raise_error(F.lit("write failed on purpose")).cast("double"))
    try:
        table.replace(broken)
    except Exception:
        pass
    else:
        raise AssertionError("the broken replacement should have failed")
    assert [tuple(r) for r in table.read().collect()] == [("BTC", 1.0)]
