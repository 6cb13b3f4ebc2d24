"""Where jobs write their tables when the caller names no location.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor and a restarted driver see the same files. A fresh,
uniquely named folder is taken per run.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for the session, if any."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; sets a local one only when none is set.

    A cluster names its shared folder in ``spark.checkpoint.dir``; the local
    fallback is for single-machine sessions such as tests, others raise an error.
    """
    root = checkpoint_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="pricevault-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir().rstrip("/")
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint folder."""
    return f"{ensure_checkpoint_root(spark)}/pricevault-work/{name}-{uuid.uuid4().hex[:12]}"


def new_namespace(spark: SparkSession, name: str) -> str:
    """A fresh catalog namespace for one run of a job; its tables lie under the checkpoint folder."""
    folder = new_workspace(spark, name)
    namespace = folder.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE NAMESPACE {namespace} LOCATION '{folder}'")
    return namespace
