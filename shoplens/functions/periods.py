"""Calendar labels for reporting periods.

All labels are computed with integer calendar arithmetic on a DATE column, so
they never depend on the Spark session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pad(c: Column, width: int) -> Column:
    return F.lpad(c.cast("string"), width, "0")


def day_label(day) -> Column:
    """``yyyyMMdd`` text of a DATE."""
    d = _col(day)
    return F.concat(_pad(F.year(d), 4), _pad(F.month(d), 2), _pad(F.dayofmonth(d), 2))


def month_label(day) -> Column:
    """``yyyyMM`` text of a DATE."""
    d = _col(day)
    return F.concat(_pad(F.year(d), 4), _pad(F.month(d), 2))


def monday_week_number(day) -> Column:
    """Week of the year with weeks starting on Monday; days before the year's first Monday are week 0.

    This is the ``%W`` convention of ``strftime``. It is not the ISO week that
    Spark's ``weekofyear`` returns: ISO weeks can belong to the neighbouring year
    and start counting at 1.
    """
    d = _col(day)
    # dayofyear is 1-based and weekday() counts Monday as 0.
    return F.floor((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7)).cast("int")


def week_label(day) -> Column:
    """``yyyy`` followed by the two-digit Monday-based week number of a DATE."""
    d = _col(day)
    return F.concat(_pad(F.year(d), 4), _pad(monday_week_number(d), 2))


def iso_weekday(day) -> Column:
    """1 for Monday up to 7 for Sunday."""
    return (F.weekday(_col(day)) + F.lit(1)).cast("int")
