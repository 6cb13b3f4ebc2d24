"""Repairs of a stored vault: hours without a poll, wrong keys and orphaned history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.functions.keys import business_key
from pricevault.functions.timeutil import utc_hour
from pricevault.operators import vault
from pricevault.operators.vault import KEY, SAT_COLUMNS
from pricevault.plans.store import VaultStore
from pricevault.sinks.files import VersionedDataset, append_parquet, overwrite_parquet, read_if_exists

BACKFILL_SOURCE = "MANUAL_BACKFILL"


def missed_polls(polled: DataFrame, feed: DataFrame, sat: DataFrame) -> DataFrame:
    """The feed's first quote of each hour that the poller missed: ``key, symbol, observed_at, price_usd``.

    A coin is due from the hour of its first to that of its last polled quote.
    An hour is missed if neither a polled quote nor a satellite row is from it.
    Everything is reduced to one row per coin and hour before it is compared.
    """
    key, hour = business_key(F.col("symbol")).alias(KEY), utc_hour(F.col("observed_at")).alias("hour")
    seen = polled.where("observed_at IS NOT NULL").groupBy(key, hour).agg(F.lit(True).alias("polled"))
    spans = seen.groupBy(KEY).agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    stored = sat.where("observed_at IS NOT NULL").select(KEY, hour).distinct()
    first = F.min(F.struct("observed_at", (-F.col("price_usd")).alias("price"), "symbol")).alias("quote")
    offered = feed.groupBy(key, hour).agg(first).join(spans, KEY).where("hour BETWEEN first AND last")
    missed = offered.join(seen.select(KEY, "hour").unionByName(stored), [KEY, "hour"], "left_anti")
    return missed.select(KEY, "quote.symbol", "quote.observed_at", (-F.col("quote.price")).alias("price_usd"))


def backfill_missed_polls(polled: DataFrame, feed: DataFrame, store: VaultStore, staging: str, load_ts: Column) -> DataFrame:
    """Load the feed's prices for missed hours into the vault; returns the rows appended. A rerun appends nothing."""
    spark = polled.sparkSession
    overwrite_parquet(missed_polls(polled, feed, store.read_satellite(spark)), f"{staging}/missed")
    missed = spark.read.parquet(f"{staging}/missed")
    overwrite_parquet(vault.new_hub_rows(missed, store.read_hub(spark), BACKFILL_SOURCE), f"{staging}/hub")
    store.append_hub(spark.read.parquet(f"{staging}/hub"))
    rows = missed.drop("symbol").withColumns({"load_date": load_ts, "record_source": F.lit(BACKFILL_SOURCE)})
    store.append_satellite(rows)
    return rows


class RepairedVault:
    """A vault whose hub and satellite can be replaced as a whole, each atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.hub = VersionedDataset(spark, f"{root}/hub")
        self.satellite = VersionedDataset(spark, f"{root}/satellite")
        self.gold = VersionedDataset(spark, f"{root}/latest_prices")
        self.quarantine = f"{root}/quarantine"
        self.staging = f"{root}/staging"


def repaired_hub(hub: DataFrame, sat: DataFrame, coins: DataFrame) -> DataFrame:
    """A clean hub, with the listed coins whose history the satellite holds but which the hub lacks."""
    clean = vault.repair_hub(hub)
    ids = coins.select(F.lower("coin_id").alias("symbol"))
    listed = ids.groupBy(business_key(F.col("symbol")).alias(KEY)).agg(F.min("symbol").alias("symbol"))
    found = listed.join(clean.select(KEY), KEY, "left_anti").join(sat.select(KEY).distinct(), KEY, "left_semi")
    return clean.unionByName(found.withColumn("record_source", F.lit(vault.DEFAULT_SOURCE)))


def repair_vault(store: RepairedVault, coins: DataFrame) -> DataFrame:
    """Correct keys, give orphaned history back to its coin and drop repeated observations; returns the satellite.

    A row keeps a key that the repaired hub has. Otherwise it gets the right
    key of the coin that the hub had under its key; of several keys the
    smallest. Rows without a coin are added to the quarantine table.

    The old hub tells where history belongs, so it is replaced after the
    satellite: a rerun completes a repair that broke off, and loses no row.
    Repairing again changes nothing.
    """
    spark = store.spark
    hub, sat = store.hub.read(), store.satellite.read()
    overwrite_parquet(repaired_hub(hub, sat, coins), f"{store.staging}/hub")
    clean = spark.read.parquet(f"{store.staging}/hub")
    moved = hub.groupBy(KEY).agg(F.min(business_key(F.col("symbol"))).alias("_right"))
    places = sat.select(KEY).distinct().join(clean.select(KEY, F.col(KEY).alias("_own")), KEY, "left").join(moved, KEY, "left")
    overwrite_parquet(places.select(F.col(KEY).alias("_old"), F.coalesce("_own", "_right").alias("_new")), f"{store.staging}/places")
    places = spark.read.parquet(f"{store.staging}/places")
    rows = sat.join(places, sat[KEY] == places["_old"])

    lost = rows.where("_new IS NULL").select(*SAT_COLUMNS)
    held = read_if_exists(spark, store.quarantine)
    if held is not None:
        held = held.distinct()
        same = [lost[c].eqNullSafe(held[c]) for c in SAT_COLUMNS]
        lost = lost.join(held, same, "left_anti")
    overwrite_parquet(lost, f"{store.staging}/lost")
    append_parquet(spark.read.parquet(f"{store.staging}/lost"), store.quarantine)

    placed = rows.where("_new IS NOT NULL").withColumn(KEY, F.col("_new")).select(*SAT_COLUMNS)
    store.satellite.replace(vault.compact_satellite(placed))
    store.hub.replace(clean)
    store.gold.replace(vault.gold_latest(store.hub.read(), store.satellite.read()))
    return store.satellite.read().join(store.hub.read().select(KEY, "symbol"), KEY).select(
        KEY, "symbol", "price_usd", "load_date", "record_source", "observed_at"
    )
