"""The session store ends up the same however the export is delivered."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows
from conftest import tables
from pyspark.sql import functions as F

from shoplens.operators import session_store
from shoplens.operators.session_store import merge_delivery, read_store
from shoplens.operators.versions import final_sessions
from shoplens.sources import read_sessions, schemas

DAY = dt.date(2017, 3, 1)


def session(visitor, visit, exported, day=0, pageviews=1):
    """A made-up session version, exported on a numbered day."""
    date = DAY + dt.timedelta(day)
    totals = (1, 1, pageviews, None, None, None, None, None)
    return (visitor, visit, 1, 0, date.strftime("%Y%m%d"), None, totals, None, None, None, None, dt.datetime(2017, 4, exported), date)


def contents(spark, store):
    return sorted((r.fullVisitorId, r.visitId, r.session_date.day, r.totals.pageviews) for r in read_store(spark, store).collect())


def test_versions_move_and_old_ones_change_nothing(spark, scratch_dir):
    deliver = lambda *rows: merge_delivery(spark, spark.createDataFrame(rows, schemas.SESSIONS), f"{scratch_dir}/store")
    days = lambda *numbers: [DAY + dt.timedelta(n) for n in numbers]
    assert deliver(session("a", 1, 2), session("a", 1, 2), session("b", 1, 2, day=3), session("c", 1, 2, day=5)) == days(0, 3, 5)
    assert deliver(session("a", 1, 2), session("b", 1, 1, day=4, pageviews=9)) == []
    assert deliver(session("a", 1, 5, day=1, pageviews=7), session("a", 1, 4, day=2)) == days(0, 1)
    assert contents(spark, f"{scratch_dir}/store") == [("a", 1, 2, 7), ("b", 1, 4, 1), ("c", 1, 6, 1)]
    assert deliver() == []


def test_any_split_and_order_gives_the_final_sessions(spark, scratch_dir):
    rows = read_sessions(spark, f"{tables('sf0.001')}/ga_sessions.parquet").withColumn("part", F.pmod(F.xxhash64("fullVisitorId", "exported_at"), F.lit(3)))
    for part in (2, 0):
        rows.where(F.col("part") == part).drop("part").write.partitionBy("session_date").parquet(f"{scratch_dir}/{part}")
        merge_delivery(spark, read_sessions(spark, f"{scratch_dir}/{part}"), f"{scratch_dir}/store")
    merge_delivery(spark, rows.where("part = 1").drop("part"), f"{scratch_dir}/store")
    stored = read_store(spark, f"{scratch_dir}/store")
    assert stored.schema.names == schemas.SESSIONS.names
    assert_same_rows([(str(r),) for r in stored.collect()], [(str(r),) for r in final_sessions(rows).select(stored.columns).collect()])


def test_whole_sessions_are_shuffled_once(spark):
    stored = spark.createDataFrame([session("a", 1, 2), session("b", 1, 2), session("c", 1, 2)], schemas.SESSIONS)
    delivery = spark.createDataFrame([session("a", 1, 3, day=1), session("b", 1, 3, pageviews=5), session("b", 1, 3, pageviews=5), session("c", 1, 1)], schemas.SESSIONS)
    moves = [(DAY, "a", 1, False), (DAY + dt.timedelta(1), "a", 1, True), (DAY, "b", 1, True)]
    moves = spark.createDataFrame(moves, "session_date date, fullVisitorId string, visitId long, comes boolean")
    merged = session_store.changed_days(stored, delivery, moves, {DAY: 3, DAY + dt.timedelta(1): 10**6})
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r.fullVisitorId, r.session_date.day, r.totals.pageviews) for r in merged.collect()) == [("a", 2, 1), ("b", 1, 5), ("c", 1, 1)]


def test_a_stopped_merge_leaves_the_store_as_it_was(spark, scratch_dir, monkeypatch):
    store = f"{scratch_dir}/store"
    rows = lambda *found: spark.createDataFrame(found, schemas.SESSIONS)
    merge_delivery(spark, rows(session("a", 1, 2)), store)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:  # the new days are written, but not committed
        patch.setattr(session_store, "_commit", stop)
        with pytest.raises(RuntimeError):
            merge_delivery(spark, rows(session("a", 1, 3, day=1), session("b", 1, 3, day=8)), store)
    assert contents(spark, store) == [("a", 1, 1, 1)]
    merge_delivery(spark, rows(session("a", 1, 3, day=1)), store)
    assert contents(spark, store) == [("a", 1, 2, 1)]
