"""UTC dates and intervals, computed from epoch time to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

# Longer numbers are milliseconds or invalid values rather than epoch seconds.
MAX_EPOCH_DIGITS = 10


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _epoch_to_date(F.unix_seconds(moment))


def publication_day(time: Column) -> Column:
    """Convert a digit-only string of epoch seconds to a UTC date. Other strings return null."""
    is_epoch = time.rlike(rf"\A[0-9]{{1,{MAX_EPOCH_DIGITS}}}\z")
    return _epoch_to_date(F.when(is_epoch, time.try_cast("bigint")))


def valid_epoch_or_null(seconds: Column) -> Column:
    """Return the value if it is in the valid range for epoch seconds, otherwise null."""
    return F.when(seconds.between(0, 10**MAX_EPOCH_DIGITS - 1), seconds)


def interval_start(moment: Column, seconds: int) -> Column:
    """Floor ``moment`` to the start of its epoch-aligned interval of length ``seconds``."""
    epoch = F.unix_seconds(moment)
    return F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(seconds)))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def _epoch_to_date(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))
