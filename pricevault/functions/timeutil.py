"""UTC calendar helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def bucket_index(ts: Column, micros: int) -> Column:
    """Index of the fixed-width time bucket (``micros`` wide) holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(micros)).cast("bigint")


def whole_seconds(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def utc_timestamp(text: str) -> Column:
    """A literal UTC timestamp from ``'YYYY-MM-DD HH:MM:SS'``."""
    return F.lit(f"{text}Z").cast("timestamp")


def next_daily_run(ts: Column, hour: int = 13) -> Column:
    """The first time at or after ``ts`` at which a job that runs daily at ``hour`` (UTC) starts."""
    start = F.lit(hour * MICROS_PER_HOUR)
    days = F.ceil((F.unix_micros(ts) - start) / F.lit(MICROS_PER_DAY)).cast("bigint")
    return F.timestamp_micros(days * F.lit(MICROS_PER_DAY) + start)
