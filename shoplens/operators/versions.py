"""Choosing the final version of each exported session.

The export may hold several versions of one session (same ``fullVisitorId`` and
``visitId``): identical copies, and earlier partial versions with an earlier
``exported_at``. Reports count each session once, in its latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_KEY = ("fullVisitorId", "visitId")


def final_sessions(sessions: DataFrame) -> DataFrame:
    """One row per ``(fullVisitorId, visitId)``: the version with the latest ``exported_at``.

    Rows equal in key and ``exported_at`` are identical copies, so the choice
    among them does not matter. The plan is a per-key top-1: Spark inserts a
    partial group limit on the map side (``WindowGroupLimit``), so a session with
    thousands of copies leaves each map task as a single row before the shuffle.
    The keep-first filter also prunes: only the columns the caller selected
    afterwards travel through the shuffle.
    """
    latest_first = Window.partitionBy(*SESSION_KEY).orderBy(F.col("exported_at").desc())
    return (
        sessions.withColumn("_version_rank", F.row_number().over(latest_first))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )
