"""Calendar month and elapsed time helpers for ``timestamp_ntz`` columns.

Spark's formatting and difference functions depend on the session time zone. These helpers do
not, so results are the same in every time zone and across daylight-saving transitions.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import ColumnOrName, to_column, integer_divide

DAY = timedelta(days=1)
UNDATED = "undated"


def moment(value: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def day_number(timestamp: ColumnOrName) -> Column:
    """Return calendar days since 1970-01-01, so date differences and windows can use integer arithmetic."""
    return F.unix_date(to_column(timestamp).cast("date"))


def month_number(timestamp: ColumnOrName) -> Column:
    """Return calendar months since year 0, a cheap grouping key where consecutive months differ by one."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def format_month(month: ColumnOrName, default: str | None = None) -> Column:
    """Format a ``month_number`` column as ``yyyy-MM``, using ``default`` for nulls."""
    year = F.lpad(integer_divide(month, 12).cast("string"), 4, "0")
    month_of_year = F.lpad((to_column(month) % 12 + 1).cast("string"), 2, "0")
    return F.coalesce(F.concat(year, F.lit("-"), month_of_year), F.lit(default))


def month_start(month: int) -> datetime:
    """Return the start datetime of a ``month_number``."""
    return datetime(month // 12, month % 12 + 1, 1)


def month_text(month: int) -> str:
    """Format a scalar ``month_number`` as ``yyyy-MM``."""
    return f"{month // 12:04d}-{month % 12 + 1:02d}"


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed seconds with microsecond precision, negative if ``end`` precedes ``start``."""
    return (to_column(end) - to_column(start)).cast("decimal(20,6)")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return seconds since 1970-01-01 00:00."""
    return seconds_between(moment(datetime(1970, 1, 1)), timestamp)


def full_periods_between(
    start: ColumnOrName, end: ColumnOrName, period: timedelta = DAY
) -> Column:
    """Count complete periods from ``start`` to a later ``end``, ignoring calendar boundaries (47 hours is one day)."""
    return integer_divide(
        (to_column(end) - to_column(start)).cast("bigint"), int(period.total_seconds())
    )


def time_bucket(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Return the fixed-width bucket index of ``timestamp``. Values in one bucket are less than ``period`` apart."""
    return full_periods_between(moment(datetime.min), timestamp, period)
