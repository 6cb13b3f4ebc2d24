"""Daily loads whose tables last, each going on from what the load before left.

A run makes up for all daily loads that are due since the last completed one,
in one pass: every arrival belongs to the first load at or after it. The
tables are the same as after one run a day, whatever runs took place.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricevault.functions.keys import business_key
from pricevault.functions.timeutil import MICROS_PER_DAY, next_daily_run, utc_date
from pricevault.operators import vault
from pricevault.operators.analytics import price_history_daily
from pricevault.operators.quality import require_readable
from pricevault.operators.ticks import clean_ticks
from pricevault.operators.validate import parse_entries
from pricevault.plans.jobs import publish_gold
from pricevault.plans.load_log import LoadLog
from pricevault.plans.store import VaultStore
from pricevault.sinks.files import append_parquet, overwrite_parquet, read_if_exists, replace_partitions
from pricevault.sources.snapshots import LOCAL_STORE, MIRROR_STORE, with_path_parts


def lasting_vault(root: str) -> VaultStore:
    """The vault in a folder that lasts between program runs."""
    return VaultStore(hub=f"{root}/hub", satellite=f"{root}/satellite", gold=f"{root}/latest_prices", quarantine=f"{root}/quarantine")


def copies_in_use(due: DataFrame, files: DataFrame) -> DataFrame:
    """The due files that their load reads: a mirror copy only if no local copy has landed by then.

    Only keys and times of the local copies are compared, not whole files.
    """
    mirror = due.where(F.col("store") == MIRROR_STORE)
    local = files.where(F.col("store") == LOCAL_STORE).select(F.col("file_key").alias("_key"), F.col("landed_at").alias("_landed"))
    replaced = mirror.select("file_key", "load_date").join(
        local, (F.col("file_key") == F.col("_key")) & (F.col("_landed") <= F.col("load_date")), "left_semi"
    )
    return due.where(F.col("store") == LOCAL_STORE).unionByName(mirror.join(replaced.select("file_key"), "file_key", "left_anti").select(*due.columns))


def run_vault_loads(files: DataFrame, root: str, staging: str, until: Column | None = None, record_source: str = vault.DEFAULT_SOURCE) -> DataFrame:
    """Run the daily vault loads that are due up to ``until``; returns the gold table.

    ``root`` is the vault's folder; an absent one starts empty. A coin's price
    at a time is stored once, by the first load that reads a file with it: from
    the latest-landed of its files, then the highest. Stored rows never change.
    Rejected entries are added to the quarantine table with their raw text.

    Raises before any write if the vault is empty and no due file is readable.
    Repeating a run changes nothing.
    """
    spark = files.sparkSession
    store, log = lasting_vault(root), LoadLog(spark, f"{root}/loads")
    parts = with_path_parts(files)
    due = log.due(parts, "landed_at", until)
    if due.isEmpty():
        return gold(spark, store)
    read = copies_in_use(due, parts)
    if log.last() is None:
        require_readable(read)
    payload = F.when(F.col("reason").isNotNull(), F.col("content")).alias("payload")
    entries = parse_entries(read).select("path", "observed_at", "symbol", "price_usd", "reason", "landed_at", "load_date", payload)
    overwrite_parquet(entries, f"{staging}/entries")
    staged = spark.read.schema(entries.schema).parquet(f"{staging}/entries")

    quotes = staged.where("reason IS NULL").withColumn(vault.KEY, business_key(F.col("symbol")))
    first = F.min(F.struct("load_date", (-F.unix_micros("landed_at")).alias("landed"), (-F.col("price_usd")).alias("price"))).alias("first")
    observed = quotes.groupBy(vault.KEY, "observed_at").agg(first)
    dates = staged.select(utc_date(F.col("observed_at")).alias("capture_date")).distinct()
    new = vault.without_stored(observed, store.read_satellite(spark, dates)).select(
        vault.KEY, "observed_at", (-F.col("first.price")).alias("price_usd"), F.col("first.load_date").alias("load_date"),
        F.lit(record_source).alias("record_source"),
    )
    overwrite_parquet(new, f"{staging}/satellite")
    overwrite_parquet(vault.new_hub_rows(quotes, store.read_hub(spark), record_source), f"{staging}/hub")

    store.append_hub(spark.read.parquet(f"{staging}/hub"))
    store.append_satellite(spark.read.parquet(f"{staging}/satellite"))
    rejects = staged.where("reason IS NOT NULL").drop("price_usd").withColumn("load_day", utc_date(F.col("load_date")))
    replace_partitions(rejects, store.quarantine, ("load_day",))
    latest = publish_gold(spark, store)
    log.complete(due.select("load_date"))
    return latest


def gold(spark: SparkSession, store: VaultStore) -> DataFrame:
    """The gold table as the last load left it; empty before the first one."""
    schema = "symbol string, price_usd double, observed_at timestamp, load_date timestamp"
    found = read_if_exists(spark, store.gold, schema=schema)
    return found if found is not None else spark.createDataFrame([], schema)


VERSION_SCHEMA = "h_crypto_hash_key string, symbol string, observed_at timestamp, load_date timestamp, price_usd double"


def run_correction_loads(ticks: DataFrame, root: str, staging: str, until: Column | None = None) -> DataFrame:
    """Run the due daily loads of the tick feed into a satellite of price versions; returns the satellite.

    A load adds a version for each coin and second whose price is new or
    differs from its newest version, so that what was known at any load can
    still be told. Versions are never changed. Several corrections between two
    loads give one version at most. Repeating a run adds nothing.
    """
    spark = ticks.sparkSession
    satellite, log = f"{root}/versions", LoadLog(spark, f"{root}/loads")
    due = log.due(ticks, "ingested_at", until)
    pair = ["symbol", "observed_at"]
    # Of all ticks that a load knows the latest delivery wins, so older ones need not be read again.
    winner = F.max(F.struct("ingested_at", "price_usd", "tick_id")).alias("winner")
    prices = clean_ticks(due).groupBy(*pair, "load_date").agg(winner).select(*pair, "load_date", F.col("winner.price_usd").alias("price_usd"))
    overwrite_parquet(prices.withColumn("obs_date", utc_date(F.col("observed_at"))), f"{staging}/prices")
    prices = spark.read.parquet(f"{staging}/prices")
    stored = read_if_exists(spark, satellite, schema=f"{VERSION_SCHEMA}, obs_date date")
    known = prices.withColumn("known", F.lit(False))
    if stored is not None:
        dates = F.broadcast(prices.select("obs_date").distinct())  # as many as the days that ticks of the due loads tell of
        held = stored.join(dates, "obs_date", "left_semi").select(*prices.columns, F.lit(True).alias("known"))
        known = known.unionByName(held)
    before = Window.partitionBy(*pair).orderBy("load_date", F.desc("known"))
    versions = known.withColumn("_before", F.lag("price_usd").over(before)).where("NOT known AND NOT price_usd <=> _before")
    new = versions.select(business_key(F.col("symbol")).alias(vault.KEY), *pair, "load_date", "price_usd", "obs_date")
    overwrite_parquet(new, f"{staging}/versions")
    fresh = spark.read.schema(new.schema).parquet(f"{staging}/versions")
    append_parquet(fresh, satellite, partition_by=("obs_date",))
    log.complete(due.select("load_date"))
    return spark.read.schema(f"{VERSION_SCHEMA}, obs_date date").parquet(satellite).drop("obs_date")


FIGURES = ("open", "high", "low", "close", "n")
PUBLICATION_SCHEMA = "symbol string, load_date timestamp, open double, high double, low double, close double, n bigint, restated boolean, day date"


def run_history_loads(ticks: DataFrame, root: str, staging: str, until: Column | None = None) -> DataFrame:
    """Run the due daily loads of the dashboard's daily price history; returns the log of all publications.

    A load publishes each coin's figures of a past day when it has none yet,
    or when late ticks or corrections changed them. The history table holds
    the newest figures; days without new ticks stay untouched. The log keeps
    every publication, and whether it restated an earlier one. Repeating a run
    adds nothing.
    """
    spark = ticks.sparkSession
    log, loads = f"{root}/publications", LoadLog(spark, f"{root}/loads")
    last, run = loads.last(), next_daily_run(F.col("ingested_at"))
    arrived = ticks if until is None else ticks.where(F.col("ingested_at") <= until).where(run <= until)
    end = arrived.agg(F.max(F.unix_micros(run))).first()[0]
    if end is not None and end != last:
        _publish_history(arrived, root, staging, last, end)
        loads.complete(spark.range(1).select(F.timestamp_micros(F.lit(end)).alias("load_date")))
    return spark.read.schema(PUBLICATION_SCHEMA).parquet(log)


def _publish_history(arrived: DataFrame, root: str, staging: str, last: int | None, end: int) -> None:
    spark = arrived.sparkSession
    known_ticks = clean_ticks(arrived).withColumn("day", utc_date(F.col("observed_at")))
    # A day's figures are published once it is over.
    day_end = next_daily_run(F.timestamp_micros((F.unix_date("day").cast("long") + 1) * MICROS_PER_DAY))
    known_ticks = known_ticks.withColumn("load_date", F.greatest(next_daily_run(F.col("ingested_at")), day_end))
    due = known_ticks.where(F.col("load_date") <= F.timestamp_micros(F.lit(end)))
    if last is not None:
        since = F.timestamp_micros(F.lit(last))
        recent = (F.col("ingested_at") > since) | (F.col("observed_at") > since - F.expr("INTERVAL 2 DAYS"))
        due = due.where(recent & (F.col("load_date") > since))
    touched = due.groupBy("symbol", "day").agg(F.collect_set("load_date").alias("loads"))
    overwrite_parquet(touched, f"{staging}/touched")
    touched = spark.read.parquet(f"{staging}/touched")

    # Each price counts from the load that learns of it until the one that learns of its correction.
    winner = F.max(F.struct("ingested_at", "price_usd", "tick_id")).alias("winner")
    prices = known_ticks.groupBy("symbol", "day", "observed_at", "load_date").agg(winner).join(touched, ["symbol", "day"])
    corrected = F.lead("load_date").over(Window.partitionBy("symbol", "observed_at").orderBy("load_date"))
    prices = prices.withColumn("_next", corrected)
    counted = F.filter("loads", lambda load: (load >= F.col("load_date")) & (F.col("_next").isNull() | (load < F.col("_next"))))
    as_of = prices.select("symbol", "observed_at", F.col("winner.price_usd").alias("price_usd"), F.explode(counted).alias("load_date"))
    figures = price_history_daily(as_of, ("load_date",)).withColumn("known", F.lit(False))

    log = f"{root}/publications"
    published = read_if_exists(spark, log, schema=PUBLICATION_SCHEMA)
    if published is not None:
        days = F.broadcast(touched.select("day").distinct())  # as many as the days that the due ticks tell of
        figures = figures.unionByName(published.join(days, "day", "left_semi").drop("restated").withColumn("known", F.lit(True)))
    before = F.lag(F.struct(*FIGURES)).over(Window.partitionBy("symbol", "day").orderBy("load_date", F.desc("known")))
    changed = figures.withColumn("_before", before).where(~F.col("known") & ~F.struct(*FIGURES).eqNullSafe(F.col("_before")))
    rows = changed.select("symbol", "load_date", *FIGURES, F.col("_before").isNotNull().alias("restated"), "day")
    overwrite_parquet(rows, f"{staging}/publications")
    append_parquet(spark.read.schema(rows.schema).parquet(f"{staging}/publications"), log, partition_by=("day",))

    newest = F.max(F.struct("load_date", *FIGURES)).alias("newest")
    current = spark.read.schema(PUBLICATION_SCHEMA).parquet(log).join(F.broadcast(touched.select("day").distinct()), "day", "left_semi")
    history = current.groupBy("symbol", "day").agg(newest).select("symbol", "newest.*", "day")
    replace_partitions(history, f"{root}/history", ("day",))
