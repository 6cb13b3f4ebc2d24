"""Session settings the jobs are designed for.

The jobs rely on adaptive query execution to size shuffles at run time
(coalescing small partitions and splitting skewed join partitions), on UTC
as the session time zone for display and literals, and on a shared
checkpoint folder for staging tables and stream checkpoints.
"""

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "20000",
}


def builder(app_name: str = "pricevault", shuffle_partitions: int | None = None, **overrides: str) -> SparkSession.Builder:
    """A session builder with the recommended settings.

    ``shuffle_partitions`` is the starting number of shuffle partitions
    (adaptive execution coalesces them); size it so that the largest
    shuffle has partitions of a few hundred megabytes, e.g. total shuffle
    bytes / 256 MB on a large cluster.
    """
    b = SparkSession.builder.appName(app_name)
    settings = dict(RECOMMENDED)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(overrides)
    for k, v in settings.items():
        b = b.config(k, v)
    return b
