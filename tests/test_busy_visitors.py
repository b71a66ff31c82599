"""Reports on visitors and sessions with very many rows: right on ties, and without quadratic work."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from shoplens.plans import funnels, visitors
from shoplens.sources import schemas


def _sessions(spark, rows):
    """Made-up sessions of one visitor: (visitId, start, source, revenue)."""
    table = spark.createDataFrame(rows, "visitId long, visitStartTime long, source string, revenue long").select(
        F.lit("v").alias("fullVisitorId"),
        "visitId",
        "visitStartTime",
        F.struct("source").alias("trafficSource"),
        F.struct(F.col("revenue").alias("transactionRevenue")).alias("totals"),
        F.lit("2017-01-01").cast("date").alias("session_date"),
        F.lit("2017-01-02").cast("timestamp").alias("exported_at"),
    )
    return table


def _credit(spark, rows):
    return {(r.model, r.source): r.purchases for r in visitors.first_last_touch_attribution(_sessions(spark, rows)).collect()}


def test_sessions_that_start_together_are_ordered_by_id(spark):
    start = 40 * 86400
    rows = [(1, start, "a", None), (2, start, "b", None), (3, start + 10, "(direct)", 5)]
    assert _credit(spark, rows) == {("first", "a"): 1, ("last", "a"): 1}
    edge = [(1, start - 30 * 86400 - 1, "old", None), (2, start - 30 * 86400, "edge", None), (3, start, "(direct)", 5)]
    assert _credit(spark, edge) == {("first", "edge"): 1, ("last", "edge"): 1}
    assert _credit(spark, [(9, start, None, 5)]) == {("first", None): 1, ("last", None): 1}


def test_attribution_grows_with_the_sessions_of_a_visitor(spark):
    rows = lambda n: [(k, 86400 * 60 + k * 100, f"s{k % 7}", 1 if k % 10 == 0 else None) for k in range(n)]
    _credit(spark, rows(10))
    began = time.monotonic()
    assert sum(_credit(spark, rows(16_000)).values()) == 3200
    assert time.monotonic() - began < 40  # comparing all pairs of sessions takes minutes


def test_funnel_reads_the_hits_of_a_long_session_once(spark):
    """Steps count only in order and at later hit numbers."""
    hit_type = schemas.SESSIONS["hits"].dataType.elementType
    hit = lambda number, action: tuple(
        {"hitNumber": number, "eCommerceAction": (action, None)}.get(f.name) for f in hit_type.fields
    )
    hits = [[hit(n, "3") for n in range(1, 3000)] + [hit(3000, "2"), hit(3001, "5"), hit(3001, "3"), hit(3002, "5")], [hit(1, "2"), hit(1, "3")], None]
    table = spark.createDataFrame([("v", k, h) for k, h in enumerate(hits)], "fullVisitorId string, visitId long, hits " + schemas.SESSIONS["hits"].dataType.simpleString())
    table = table.select("*", F.lit("2017-01-01").cast("date").alias("session_date"), F.lit("2017-01-02").cast("timestamp").alias("exported_at"))
    assert [tuple(r) for r in funnels.ordered_session_funnel(table).collect()] == [("201701", 3, 2, 1, 1, 0)]
