"""Date arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column


def truncate_to_date(timestamp: ColumnOrName) -> Column:
    """Return the date of a timestamp."""
    return as_column(timestamp).cast("date")


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the week."""
    return F.trunc(truncate_to_date(timestamp), "week")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(truncate_to_date(timestamp), "month")


def month_index(timestamp: ColumnOrName) -> Column:
    """Return a sequential index for the calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def time_bucket(timestamp: ColumnOrName, minutes: int) -> Column:
    """Return the index of the ``minutes``-minute bucket that contains the timestamp."""
    epoch_minutes = (
        F.unix_date(truncate_to_date(timestamp)).cast("long") * 1440
        + F.hour(timestamp) * 60
        + F.minute(timestamp)
    )
    return F.floor(epoch_minutes / minutes)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock time from ``start`` to ``end`` in whole seconds."""
    return (as_column(end) - as_column(start)).cast("long")
