"""Period labels and exact rounding against Python's own calendar and rational arithmetic."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions import day_label, month_label, rounded_percent, rounded_ratio, rounded_units_per, week_label


def test_labels_match_strftime_for_every_day(spark):
    start, days = dt.date(1990, 1, 1), (dt.date(2030, 12, 31) - dt.date(1990, 1, 1)).days + 1
    df = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    got = df.select("d", day_label("d").alias("a"), month_label("d").alias("m"), week_label("d").alias("w")).collect()
    assert len(got) == days
    for r in got:
        assert (r.a, r.m, r.w) == (r.d.strftime("%Y%m%d"), r.d.strftime("%Y%m"), r.d.strftime("%Y%W"))


def _half_away(q: Fraction, places: int) -> float:
    scaled = abs(q) * 10**places
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return float((whole if q >= 0 else -whole)) / 10**places


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)), min_size=1, max_size=30))
def test_rounded_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", rounded_percent("n", "d").alias("p"), rounded_ratio("n", "d", 3).alias("r")).collect()
    for r in got:
        if r.d == 0:
            assert r.p is None and r.r is None
        else:
            assert r.p == _half_away(Fraction(100 * r.n, r.d), 2)
            assert r.r == _half_away(Fraction(r.n, r.d), 3)


def test_known_ties(spark):
    df = spark.createDataFrame([(23, 160), (201, 200), (1, 3), (2, 3), (0, 5), (5, 0), (None, 4)], "n long, d long")
    got = [r.p for r in df.select(rounded_percent("n", "d").alias("p")).collect()]
    assert got == [14.38, 100.5, 33.33, 66.67, 0.0, None, None]
    money = spark.createDataFrame([(45_000_000, 4), (10_005_000, 1), (1, 0)], "m long, n long")
    assert [r.v for r in money.select(rounded_units_per("m", "n").alias("v")).collect()] == [11.25, 10.01, None]
