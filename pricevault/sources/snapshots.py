"""Stored price API responses (snapshot files).

A stored file has a ``path`` of the form ``<store>/<file key>``, where store
``bronze`` is the local landing area and ``raw_data`` its object-store mirror.
One snapshot is identified by its file key; the bronze copy is preferred.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.functions.capture import capture_time, file_key, store_of

LOCAL_STORE = "bronze"
MIRROR_STORE = "raw_data"
#: Up to this many file keys (some 60 bytes each) are broadcast; beyond it the join shuffles.
MAX_BROADCAST_KEYS = 500_000


def with_path_parts(files: DataFrame) -> DataFrame:
    """Add ``store``, ``file_key`` and ``observed_at`` derived from ``path``."""
    return files.withColumns(
        {
            "store": store_of(F.col("path")),
            "file_key": file_key(F.col("path")),
            "observed_at": capture_time(F.col("path")),
        }
    )


def preferred_copies(files: DataFrame) -> DataFrame:
    """One stored copy per file key: the bronze copy, else the mirror copy.

    The few file keys that only the mirror has are found from paths alone;
    then their documents are fetched, so no other document is shuffled. Paths
    under other stores are ignored.
    """
    return prefer_local(with_path_parts(files))


def prefer_local(parts: DataFrame) -> DataFrame:
    """Like :func:`preferred_copies`, for rows that have ``store`` and ``file_key`` already."""
    local = parts.where(F.col("store") == LOCAL_STORE)
    mirror = parts.where(F.col("store") == MIRROR_STORE)
    missing = mirror.select("file_key").join(local.select("file_key"), "file_key", "left_anti").distinct()
    if missing.count() <= MAX_BROADCAST_KEYS:
        missing = F.broadcast(missing)
    return local.unionByName(mirror.join(missing, "file_key", "left_semi").select(parts.columns))


def read_snapshot_folder(spark, glob: str, store_root: str | None = None) -> DataFrame:
    """Stored responses written one JSON document per file, as snapshot rows.

    Returns ``path, landed_at, size_bytes, content``: ``path`` is relative to
    ``store_root`` when given (so it starts with the store name), ``landed_at``
    is the file's modification time and ``content`` its whole text. Zero-byte
    files yield no row from Spark's file sources, so they are absent here.
    """
    raw = spark.read.text(glob, wholetext=True).select(
        F.col("_metadata.file_path").alias("_full"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("value").alias("content"),
    )
    path = F.col("_full")
    if store_root is not None:
        root = store_root.rstrip("/") + "/"
        path = F.regexp_replace(path, "^(file:)?" + _regex_escape(root.replace("file:", "")), "")
    return raw.select(path.alias("path"), "landed_at", F.col("size_bytes").cast("bigint"), "content")


def _regex_escape(text: str) -> str:
    import re

    return re.escape(text)
