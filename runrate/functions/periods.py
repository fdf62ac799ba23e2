"""Epoch months and epoch days: integer offsets from January 1, 1970.

Integer periods reduce spans, ages and offsets to integer arithmetic, which is cheaper than
date arithmetic and independent of the session time zone.
"""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    add_months,
    explode,
    lag,
    lit,
    month,
    sequence,
    when,
    year,
)

from runrate.functions.columns import ColumnOrName, to_column

EPOCH = date(1970, 1, 1)
MONTHS_PER_YEAR = 12


def month_of(day: date) -> int:
    """Return the epoch month containing ``day``."""
    return (day.year - EPOCH.year) * MONTHS_PER_YEAR + day.month - 1


def to_epoch_day(day: date) -> int:
    """Return the number of days from the epoch to ``day``."""
    return (day - EPOCH).days


def first_day_of(epoch_month: int) -> date:
    """Return the first day of an epoch month."""
    years, months = divmod(epoch_month, MONTHS_PER_YEAR)
    return date(EPOCH.year + years, months + 1, 1)


def last_day_of(epoch_month: int) -> date:
    """Return the last day of an epoch month."""
    first_day = first_day_of(epoch_month)
    return first_day.replace(
        day=calendar.monthrange(first_day.year, first_day.month)[1]
    )


def latest_month_end(day: date) -> date:
    """Return the latest month end on or before ``day``."""
    return last_day_of(month_of(day + timedelta(days=1)) - 1)


def month_number(day: ColumnOrName) -> Column:
    """Convert a date or timestamp column to its epoch month."""
    return (year(day) - EPOCH.year) * MONTHS_PER_YEAR + month(day) - 1


def month_start(epoch_month: ColumnOrName) -> Column:
    """Convert an epoch month column to the first day of that month."""
    return add_months(lit(EPOCH), to_column(epoch_month))


def explode_range(start: Column, end: Column) -> Column:
    """Explode ``start`` to ``end`` inclusive; emit no rows if the bounds are reversed or null."""
    return explode(when(start <= end, sequence(start, end)))


def month_window(*partition_cols: str) -> WindowSpec:
    """Return a window over a monthly series, ordered by ``month_start``.

    Each partition holds one row per month, regardless of the source data volume.
    """
    return Window.partitionBy(*partition_cols).orderBy("month_start")


def lag_one_month(value: ColumnOrName, *partition_cols: str) -> Column:
    """Return ``value`` for the previous calendar month, or null if that month has no row."""
    window = month_window(*partition_cols)
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    return when(is_consecutive, lag(value).over(window))
