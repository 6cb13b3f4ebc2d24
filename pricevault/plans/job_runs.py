"""Runnable end-to-end jobs over a folder of stored tables.

The stored hub and satellite are read as the vault's starting state and are
never written; each run appends to and publishes from a fresh workspace under
the session's checkpoint folder, and returns its output read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.functions.timeutil import utc_timestamp
from pricevault.operators.validate import latest_landed_quotes
from pricevault.plans import inputs as I
from pricevault.plans import daily_loads, dashboard, jobs, repairs
from pricevault.plans.store import VaultStore
from pricevault.plans.workspace import new_namespace, new_workspace
from pricevault.sources.tables import table_path

# Fixed load time of the vault runs, so reruns are comparable.
LOAD_TS = "2024-04-05 13:00:00"
# Processing time stamped by the ticker export.
TICKER_PROCESSED_AT = "2024-04-05 13:30:00"
# Capture-date range of the catch-up run (end exclusive).
BACKFILL_START = "2024-02-01"
BACKFILL_END = "2024-02-08"
RECORD_SOURCE = "API_COINGECKO"
# The feed is merged in batches of whole UTC days that arrive between these times.
MERGE_DATES = ("0001-01-01 00:00:00", "2024-02-15 00:00:00", "2024-04-01 00:00:00", "9999-01-01 00:00:00")


def vault_store(base: str, ws: str) -> VaultStore:
    """A vault whose starting state is the stored hub and satellite of ``base``."""
    return VaultStore(
        hub=f"{ws}/vault/hub",
        satellite=f"{ws}/vault/satellite",
        gold=f"{ws}/gold/latest_prices",
        quarantine=f"{ws}/quarantine",
        seed_hub=(table_path(base, "hub_coins"),),
        seed_satellite=(table_path(base, "sat_prices"),),
    )


def vault_latest_prices_job(spark: SparkSession, base: str) -> DataFrame:
    """Flagship daily load: snapshots into hub and satellite, then gold."""
    ws = new_workspace(spark, "vault_latest_prices_job")
    store = vault_store(base, ws)
    gold = jobs.vault_latest_prices(I.preferred(spark, base), store, f"{ws}/staging", utc_timestamp(LOAD_TS), RECORD_SOURCE)
    return gold.select("symbol", "price_usd", "observed_at", "load_date")


def land_bronze_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Land every snapshot as JSON Lines by capture date, with a mirror copy."""
    ws = new_workspace(spark, "land_bronze_snapshots")
    landed = jobs.land_bronze(I.preferred(spark, base), f"{ws}/bronze", f"{ws}/mirror", f"{ws}/staging")
    return landed.select("file_key", "observed_at", "capture_date", "payload")


def backfill_vault_range(spark: SparkSession, base: str) -> DataFrame:
    """Catch-up vault load of one week of capture dates from landed bronze."""
    ws = new_workspace(spark, "backfill_vault_range")
    jobs.land_bronze(I.preferred(spark, base), f"{ws}/bronze", f"{ws}/mirror", f"{ws}/land_staging")
    appended = jobs.backfill_vault(
        spark, f"{ws}/bronze", vault_store(base, ws), f"{ws}/staging",
        BACKFILL_START, BACKFILL_END, utc_timestamp(LOAD_TS), RECORD_SOURCE,
    )
    return appended.select("h_crypto_hash_key", "observed_at", "price_usd", "load_date", "record_source")


def ticker_prices_job(spark: SparkSession, base: str) -> DataFrame:
    """Ticker export of the ticker-feed coins, appended once to the warehouse."""
    ws = new_workspace(spark, "ticker_prices_job")
    rows = jobs.ticker_prices(
        I.preferred(spark, base), I.coins(spark, base), f"{ws}/staging", f"{ws}/warehouse/prices",
        utc_timestamp(TICKER_PROCESSED_AT),
    )
    return rows.select("symbol", "observed_at", "price", "processed_at")


def bronze_to_silver_job(spark: SparkSession, base: str) -> DataFrame:
    """Wide silver table of readable snapshots, replaced on each run."""
    ws, tables = new_workspace(spark, "bronze_to_silver_job"), new_namespace(spark, "silver")
    return jobs.bronze_to_silver(I.preferred(spark, base), f"{tables}.crypto_prices", f"{ws}/entries", F.current_timestamp())


def hub_incremental_load(spark: SparkSession, base: str) -> DataFrame:
    """Hub keys of snapshot quotes that the stored hub lacks, appended."""
    ws = new_workspace(spark, "hub_incremental_load")
    quotes = latest_landed_quotes(I.entries(spark, base))
    rows = jobs.hub_incremental(quotes, vault_store(base, ws), f"{ws}/staging", RECORD_SOURCE)
    return rows.select("h_crypto_hash_key", "symbol", "record_source")


def satellite_incremental_load(spark: SparkSession, base: str) -> DataFrame:
    """Tick-feed quotes appended to the satellite, skipping stored observations."""
    ws = new_workspace(spark, "satellite_incremental_load")
    rows = jobs.satellite_incremental(
        I.quotes(spark, base), vault_store(base, ws), f"{ws}/staging", utc_timestamp(LOAD_TS), RECORD_SOURCE
    )
    return rows.select("h_crypto_hash_key", "observed_at", "price_usd", "load_date", "record_source")


def upsert_ticks_merge(spark: SparkSession, base: str) -> DataFrame:
    """Ingest batches of whole days of the feed merged into a quotes table keyed by coin and second."""
    ws = new_workspace(spark, "upsert_ticks_merge")
    ticks = I.ticks(spark, base)
    for batch, (start, end) in enumerate(zip(MERGE_DATES, MERGE_DATES[1:], strict=False)):
        arrived = ticks.where((F.col("ingested_at") >= utc_timestamp(start)) & (F.col("ingested_at") < utc_timestamp(end)))
        merged = jobs.merge_quotes(arrived, f"{ws}/quotes", f"{ws}/staging/{batch}")
    return merged.select("tick_id", "symbol", "observed_at", "price_usd", "volume_usd", "ingested_at")


# The daily loads are made up for in a run that ends at this time, and one for the rest.
RUN_ENDS = ("2024-02-15 13:00:00",)


def vault_daily_loads_job(spark: SparkSession, base: str) -> DataFrame:
    """The satellite after daily vault loads from an empty vault, in several runs that go on from each other."""
    ws = new_workspace(spark, "vault_daily_loads_job")
    for run, end in enumerate((*RUN_ENDS, None)):
        until = None if end is None else utc_timestamp(end)
        daily_loads.run_vault_loads(I.files(spark, base), f"{ws}/vault", f"{ws}/staging/{run}", until, RECORD_SOURCE)
    satellite = daily_loads.lasting_vault(f"{ws}/vault").read_satellite(spark)
    return satellite.select("h_crypto_hash_key", "observed_at", "price_usd", "load_date", "record_source")


def satellite_corrections_job(spark: SparkSession, base: str) -> DataFrame:
    """Every price version that daily loads of the tick feed store, in several runs that go on from each other."""
    ws = new_workspace(spark, "satellite_corrections_job")
    for run, end in enumerate((*RUN_ENDS, None)):
        until = None if end is None else utc_timestamp(end)
        versions = daily_loads.run_correction_loads(I.ticks(spark, base), f"{ws}/satellite", f"{ws}/staging/{run}", until)
    return versions.select("h_crypto_hash_key", "symbol", "observed_at", "load_date", "price_usd")


def warehouse_history_job(spark: SparkSession, base: str) -> DataFrame:
    """The vault's price history with tickers and names, in the warehouse table of the dashboard."""
    ws, tables = new_workspace(spark, "warehouse_history_job"), new_namespace(spark, "warehouse")
    return dashboard.load_price_history(
        I.hub(spark, base), I.satellite(spark, base), I.coins(spark, base), f"{tables}.price_history", f"{ws}/staging"
    )


# Time that the market overview describes.
OVERVIEW_TIME = "2024-04-01 00:00:00"


def market_overview_job(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard's market table: latest prices, their changes, and coins ranked by volume."""
    ws, tables = new_workspace(spark, "market_overview_job"), new_namespace(spark, "dashboard")
    return dashboard.publish_market_overview(
        I.quotes(spark, base), I.coins(spark, base), utc_timestamp(OVERVIEW_TIME), f"{tables}.market_overview", f"{ws}/staging"
    )


def history_restatement_job(spark: SparkSession, base: str) -> DataFrame:
    """Every publication of the daily price history by daily loads, in several runs that go on from each other."""
    ws = new_workspace(spark, "history_restatement_job")
    for run, end in enumerate((*RUN_ENDS, None)):
        until = None if end is None else utc_timestamp(end)
        published = daily_loads.run_history_loads(I.ticks(spark, base), f"{ws}/history", f"{ws}/staging/{run}", until)
    return published.select("symbol", "day", "load_date", "open", "high", "low", "close", "n", "restated")


def missed_polls_backfill_job(spark: SparkSession, base: str) -> DataFrame:
    """Satellite rows that fill the hours without a poll from the tick feed."""
    ws = new_workspace(spark, "missed_polls_backfill_job")
    polled = latest_landed_quotes(I.entries(spark, base))
    rows = repairs.backfill_missed_polls(polled, I.quotes(spark, base), vault_store(base, ws), f"{ws}/staging", utc_timestamp(LOAD_TS))
    return rows.select("h_crypto_hash_key", "observed_at", "price_usd", "load_date", "record_source")


def vault_repair_job(spark: SparkSession, base: str) -> DataFrame:
    """The repaired satellite, with the coin of each row."""
    ws = new_workspace(spark, "vault_repair_job")
    vault = repairs.RepairedVault(spark, f"{ws}/vault")
    vault.hub.replace(I.hub(spark, base))
    vault.satellite.replace(I.satellite(spark, base))
    return repairs.repair_vault(vault, I.coins(spark, base))
