"""pricevault: coin price snapshots, tick feeds and a Data Vault, processed with Spark.

The package lands raw price API responses, validates and reshapes them into
typed quotes, keeps their history in a Data Vault hub and satellite that are
safe to reload, and publishes latest prices, as-of views and market analytics,
in batch or with Structured Streaming.

Modules:
    functions   column expressions (business keys, capture times, price parsing)
    sources     readers for stored tables, snapshot files, bronze and the price API
    sinks       writers (overwrite, append-new-only, partition replace, versioned replace)
    operators   DataFrame -> DataFrame transformations
    plans       end-to-end jobs and runnable queries over a folder of tables
    streaming   Structured Streaming forms of the jobs
    session     recommended session settings
    workers     shipping the package to Python workers
    run         command-line runner for one query
"""

__version__ = "0.1.0"
