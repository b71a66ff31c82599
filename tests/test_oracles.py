"""Every report with stored SQL gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import tempfile

import duckdb
import pytest

from compare import assert_same_rows, duckdb_rows
from conftest import data_dir, tables
from shoplens import jobs
from shoplens.plans import sql

ORDERED = {"monthly_traffic", "weekly_traffic", "bounce_rate_by_source", "conversion_funnel", "streaming_monthly_traffic"}


@pytest.mark.parametrize("sf", ["sf0.01"])
@pytest.mark.parametrize("name", sql.names())
def test_matches_sql(spark, name, sf):
    tables_dir = tables(sf)
    result = getattr(jobs, name)(spark, tables_dir)
    expected = duckdb_rows(tables_dir, sql.statement(name))
    assert_same_rows(result.collect(), expected, ordered=name in ORDERED)


STREAMS = {"ingest_hit_log_stream", "streaming_hourly_hits", "streaming_conversion_funnel", "streaming_hit_sessions",
           "streaming_monthly_traffic", "abandoned_cart_reminders"}


def arrival_ordered_copy(tables_dir: str) -> str:
    """A copy of the tables with each log in arrival order, as a stream receives it."""
    out = tempfile.mkdtemp(prefix="shoplens-arrival-")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, order in (("hit_log", "received_at"), ("ga_sessions", "exported_at"), ("product_catalog", "productSKU")):
        con.execute(
            f"COPY (SELECT * FROM read_parquet('{tables_dir}/{name}.parquet') ORDER BY {order}) "
            f"TO '{out}/{name}.parquet' (FORMAT parquet)"
        )
    return out


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_odd_rows(spark, name):
    tables_dir = str(data_dir() / "odd")
    if name in STREAMS:
        tables_dir = arrival_ordered_copy(tables_dir)
    result = getattr(jobs, name)(spark, tables_dir)
    expected = duckdb_rows(tables_dir, sql.statement(name))
    assert_same_rows(result.collect(), expected, ordered=name in ORDERED)
