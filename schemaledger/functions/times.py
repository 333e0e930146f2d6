"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

Spark's `date_format`, `date_trunc` and `unix_timestamp` first convert such a timestamp to the
session time zone, which shifts times that fall in a daylight saving gap. These functions avoid that
conversion, so their results do not depend on the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, date_add, lit, substring_index

from schemaledger.functions import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_literal(value: datetime | None) -> Column:
    """Return a `timestamp_ntz` literal."""
    return lit(value and value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the number of whole units from `start` to `end`."""
    return call_function("div", as_column(end) - as_column(start), lit(unit))


def time_bucket(timestamp: ColumnOrName, unit: timedelta) -> Column:
    """Return the index of the `unit`-sized bucket containing a timestamp, counted from `datetime.min`."""
    return elapsed(timestamp_literal(datetime.min), timestamp, unit)


def diff_truncated_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end` after truncating both to whole seconds."""
    return time_bucket(end, SECOND) - time_bucket(start, SECOND)


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def ceil_to_midnight(timestamp: ColumnOrName) -> Column:
    """Return the first midnight at or after a timestamp."""
    return date_add(date_of(as_column(timestamp) - MICROSECOND), 1).cast(
        "timestamp_ntz"
    )


def floor_timestamp(timestamp: ColumnOrName, unit: timedelta) -> Column:
    """Round a timestamp down to a multiple of `unit`, such as 15 minutes."""
    return timestamp_literal(datetime.min) + time_bucket(timestamp, unit) * lit(unit)
