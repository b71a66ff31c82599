"""Partition pruning of the scans, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import inspect
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import tables
from shoplens import jobs
from shoplens.sources import prefix_bounds, read_sessions, sessions


@pytest.mark.parametrize(
    "prefix, bounds",
    [
        ("2017", (dt.date(2017, 1, 1), dt.date(2017, 12, 31))),
        ("20170", (dt.date(2017, 1, 1), dt.date(2017, 9, 30))),
        ("20171", (dt.date(2017, 10, 1), dt.date(2017, 12, 31))),
        ("201702", (dt.date(2017, 2, 1), dt.date(2017, 2, 28))),
        ("2017023", None),
        ("2017073", (dt.date(2017, 7, 30), dt.date(2017, 7, 31))),
        ("20170701", (dt.date(2017, 7, 1), dt.date(2017, 7, 1))),
        ("201713", None),
        ("20170230", None),
        ("201700", None),
    ],
)
def test_prefix_bounds(prefix, bounds):
    assert prefix_bounds(prefix) == bounds


def test_prefix_bounds_match_every_day():
    day = dt.date(2016, 1, 1)
    texts = []
    while day <= dt.date(2017, 12, 31):
        texts.append(day.strftime("%Y%m%d"))
        day += dt.timedelta(days=1)
    for prefix in ["2016", "20160", "201602", "2016022", "2016029", "2017022", "20171", "2017123", "2017013"]:
        match = [t for t in texts if t.startswith(prefix)]
        if not match:
            assert prefix_bounds(prefix) is None
            continue
        lo, hi = prefix_bounds(prefix)
        assert (lo.strftime("%Y%m%d"), hi.strftime("%Y%m%d")) == (match[0], match[-1])


@pytest.mark.parametrize("bad", ["201", "2017-07", "201707011", "x2017"])
def test_bad_prefix_is_refused(bad):
    with pytest.raises(ValueError):
        prefix_bounds(bad)


@pytest.fixture(scope="module")
def partitioned(spark):
    out = tempfile.mkdtemp(prefix="shoplens-partitioned-") + "/ga_sessions"
    src = read_sessions(spark, f"{tables('sf0.01')}/ga_sessions.parquet")
    src.where(F.col("session_date") < "2017-04-01").write.partitionBy("session_date").parquet(out)
    return out


def test_scans_prune_partitions(spark, partitioned):
    s = read_sessions(spark, partitioned, sessions.SCAN_FIELDS)
    for df in (sessions.prefix_scan(s, "201702"), sessions.range_scan(s, "2017-01-15", "2017-03-15")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(session_date" in plan
    full = read_sessions(spark, f"{tables('sf0.01')}/ga_sessions.parquet", sessions.SCAN_FIELDS)
    assert sessions.prefix_scan(s, "201702").count() == full.where(F.col("date").startswith("201702")).count()
    assert (
        sessions.range_scan(s, "2017-01-15", "2017-03-15").count()
        == full.where(F.col("session_date").between("2017-01-15", "2017-03-15")).count()
    )


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_session_level_reports_do_not_read_hits(spark):
    d = tables("sf0.001")
    for job in (jobs.monthly_traffic, jobs.bounce_rate_by_source, jobs.daily_traffic_by_channel):
        plan = _plan(job(spark, d))
        assert "hits" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_nested_reads_are_pruned(spark):
    plan = _plan(jobs.revenue_by_source(spark, tables("sf0.001")))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "productRevenue" in schema and "v2ProductName" not in schema and "pagePath" not in schema


def test_no_python_udf_or_cartesian_product(spark):
    d = tables("sf0.001")
    skip = {"page_rank_of_pages", "validate_sessions", "ingest_session_exports", "refresh_reports",
            "association_rules", "frequent_itemsets", "visitor_rfm_scores"}
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))]
    checked = 0
    for name in names:
        fn = getattr(jobs, name)
        if name in skip or name.startswith(("streaming_", "ingest_hit")) or getattr(fn, "__module__", "") != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] != ["spark", "tables_dir"]:
            continue
        df = fn(spark, d)
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        checked += 1
    assert checked > 40
