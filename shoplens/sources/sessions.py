"""Reading the session export.

The export is one logical table of sessions stored as Parquet, either as files
or as a folder partitioned by ``session_date``. Jobs select a day range through
``session_date`` so that Spark prunes partitions (or row groups, when the table
is a plain file) before any row is decoded.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources import schemas


def read_sessions(spark: SparkSession, path: str, fields: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read the session export at ``path`` with the declared schema.

    ``fields`` lists dotted paths (``totals.visits``, ``hits.product.productRevenue``)
    to read; the identity and version columns are always included. ``None`` reads
    the full declared schema.
    """
    schema = schemas.SESSIONS
    if fields is not None:
        schema = schemas.prune(schemas.SESSIONS, list(schemas.SESSION_KEY_FIELDS) + list(fields))
    return spark.read.schema(schema).parquet(path)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def in_range(sessions: DataFrame, start, end) -> DataFrame:
    """Sessions with ``start <= session_date <= end`` (inclusive, either may be None)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("session_date") >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (F.col("session_date") <= F.lit(as_date(end)))
    return sessions.where(cond)


_PREFIX = re.compile(r"^(|\d{4,8})$")


def prefix_bounds(prefix: str) -> tuple[dt.date, dt.date] | None:
    """Inclusive first and last calendar day whose ``yyyyMMdd`` text starts with ``prefix``.

    Returns ``None`` when no valid day has that prefix (``'201713'``, ``'20170230'``).
    Because ``yyyyMMdd`` sorts like the dates it names, the matching days always
    form one contiguous range, which is what lets a text prefix prune partitions.
    """
    if not _PREFIX.match(prefix):
        raise ValueError(f"prefix must be empty or 4 to 8 digits of yyyyMMdd, got {prefix!r}")
    if not prefix:
        raise ValueError("an empty prefix has no bounds")
    low = _first_day_at_or_after(prefix.ljust(8, "0"))
    high = _last_day_at_or_before(prefix.ljust(8, "9"))
    if low is None or high is None or low > high:
        return None
    return low, high


def _first_day_at_or_after(text: str) -> dt.date | None:
    year, month, day = int(text[:4]), int(text[4:6]), int(text[6:])
    month, day = max(month, 1), max(day, 1)
    if month > 12:
        return None
    if day > calendar.monthrange(year, month)[1]:
        return dt.date(year + 1, 1, 1) if month == 12 else dt.date(year, month + 1, 1)
    return dt.date(year, month, day)


def _last_day_at_or_before(text: str) -> dt.date | None:
    year, month, day = int(text[:4]), int(text[4:6]), int(text[6:])
    if month < 1:
        return None
    month = min(month, 12)
    if day < 1:
        return None
    return dt.date(year, month, min(day, calendar.monthrange(year, month)[1]))


def with_prefix(sessions: DataFrame, prefix: str) -> DataFrame:
    """Rows whose reporting day ``date`` starts with ``prefix``, like a wildcard over daily shards.

    The prefix becomes a ``session_date`` range first, so only the matching days
    are read; the text test then keeps exactly the rows whose ``date`` matches.
    """
    if not _PREFIX.match(prefix):
        raise ValueError(f"prefix must be empty or 4 to 8 digits of yyyyMMdd, got {prefix!r}")
    if not prefix:
        return sessions
    bounds = prefix_bounds(prefix)
    if bounds is None:
        return sessions.where(F.lit(False))
    return in_range(sessions, *bounds).where(F.col("date").startswith(prefix))


def scan_columns() -> list[Column]:
    """Flat session-level view used by the scan jobs: one column per reported field."""
    return [
        F.col("fullVisitorId").alias("visitor_id"),
        F.col("date"),
        F.col("trafficSource.source").alias("source"),
        F.col("totals.visits").alias("visits"),
        F.col("totals.pageviews").alias("pageviews"),
        F.col("totals.bounces").alias("bounces"),
        F.col("totals.transactions").alias("transactions"),
    ]


SCAN_FIELDS = (
    "date",
    "trafficSource.source",
    "totals.visits",
    "totals.pageviews",
    "totals.bounces",
    "totals.transactions",
)


def prefix_scan(sessions: DataFrame, prefix: str) -> DataFrame:
    """Every stored row (repeats kept) whose ``date`` starts with ``prefix``, as flat columns."""
    return with_prefix(sessions, prefix).select(*scan_columns())


def range_scan(sessions: DataFrame, start, end) -> DataFrame:
    """Every stored row (repeats kept) with ``session_date`` in ``[start, end]``, as flat columns."""
    return in_range(sessions, start, end).select(*scan_columns())
