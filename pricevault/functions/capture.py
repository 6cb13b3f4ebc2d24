"""Parts of a stored snapshot path: store, file key, shard and capture time.

Stored paths look like ``<store>/shard=<NNNNN>/crypto_data_<yyyyMMdd_HHmmss>.json``.
The store is the first segment, the file key is everything after it, and the
capture time is the last ``yyyyMMdd_HHmmss`` group of the file name, in UTC.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last stand-alone yyyyMMdd_HHmmss group of a file name.
_STAMP = r"^.*(?<![0-9])([0-9]{8}_[0-9]{6})(?![0-9])"


def store_of(path: Column) -> Column:
    """First path segment, e.g. ``bronze`` or ``raw_data``."""
    return F.substring_index(path, "/", 1)


def file_key(path: Column) -> Column:
    """The path without its first segment: shard and file name."""
    return F.regexp_replace(path, r"^[^/]*/", "")


def shard_of(key: Column) -> Column:
    """Value after ``shard=`` in the first segment of a file key."""
    first = F.substring_index(key, "/", 1)
    return F.regexp_extract(first, r"^shard=(.*)$", 1)


def capture_time(path: Column) -> Column:
    """Capture time encoded in the file name, read as UTC.

    Null when the name holds no ``yyyyMMdd_HHmmss`` group or the group is not
    a real date and time. The result does not depend on the session time zone.
    """
    name = F.regexp_extract(path, r"[^/]*$", 0)
    stamp = F.regexp_extract(name, _STAMP, 1)

    def part(start: int, length: int) -> Column:
        return F.substring(stamp, start, length).cast("int")

    ts = F.call_function(
        "try_make_timestamp",
        part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 2).cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    # Second 60 would roll over to the next minute.
    return F.when((stamp != "") & (part(14, 2) < 60), ts)

