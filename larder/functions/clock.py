"""Arithmetic on timestamps without a time zone.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert through the session time zone, which shifts
timestamps in a daylight saving gap. These helpers use intervals instead, so results are the same in every zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

from larder.functions.numbers import as_column, integer_divide

MINUTE = 60
HOUR = 60 * MINUTE
MICROS_PER_SECOND = 1_000_000

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def seconds(count: Column | int) -> Column:
    """Return an interval of ``count`` seconds."""
    return expr("INTERVAL 1 SECOND") * count


def to_calendar_date(timestamp: Column | str) -> Column:
    """Return the calendar date of the timestamp as stored."""
    return as_column(timestamp).cast("date")


def truncate_to_week(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return trunc(to_calendar_date(timestamp), "week")


def time_bucket_index(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from a midnight origin."""
    return integer_divide(
        (as_column(timestamp) - expr(_ORIGIN)).cast("long"), bucket_seconds
    )


def time_bucket_start(bucket_index: Column, bucket_seconds: int) -> Column:
    """Return the bucket's start timestamp for an index from ``time_bucket_index``."""
    return expr(_ORIGIN) + seconds(bucket_index * bucket_seconds)


def floor_time(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Round the timestamp down to the start of its time bucket, such as the hour."""
    return time_bucket_start(
        time_bucket_index(timestamp, bucket_seconds), bucket_seconds
    )


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference after truncating both timestamps to whole seconds: 0.9 s to 1.1 s gives 1."""
    return time_bucket_index(end, 1) - time_bucket_index(start, 1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact difference in microseconds."""
    return (
        (as_column(end) - as_column(start)).cast("decimal(18,6)") * MICROS_PER_SECOND
    ).cast("long")


def to_micros(timestamp: Column | str) -> Column:
    """Convert the timestamp to microseconds since 0001-01-01, for integer arithmetic."""
    return micros_between(expr(_ORIGIN), timestamp)


def from_micros(micros: Column | str) -> Column:
    """Convert the output of ``to_micros`` back to a timestamp."""
    return expr(_ORIGIN) + expr("INTERVAL 1 MICROSECOND") * as_column(micros)
