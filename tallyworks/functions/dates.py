"""Date and time arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import make_dt_interval, month, trunc, year

from tallyworks.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_month(date: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(date, "month")


def truncate_to_week(date: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date, "week")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count month boundaries from ``start`` to ``end``, e.g. 31 January to 1 February is 1."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed wall-clock seconds at microsecond precision. Dates count as start of day."""
    return (_to_timestamp_ntz(end) - _to_timestamp_ntz(start)).cast("decimal(20,6)")


def add_days(start: ColumnOrName, days: ColumnOrName) -> Column:
    """Add a fractional number of 86,400-second days to ``start``, in wall-clock time."""
    return _to_timestamp_ntz(start) + make_dt_interval(
        secs=as_column(days) * SECONDS_PER_DAY
    )


def _to_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("timestamp_ntz")
