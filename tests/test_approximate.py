"""Approximate reports against exact counts computed by brute force in DuckDB."""

from __future__ import annotations

import math

import duckdb

from conftest import tables
from shoplens import jobs

FINAL = """
    SELECT * FROM read_parquet('{p}/ga_sessions.parquet')
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
"""


def test_approx_distinct_visitors_within_five_percent(spark):
    d = tables("sf0.1")
    got = {(r.month, r.source): (r.sessions_rows, r.visitors) for r in jobs.approx_distinct_visitors(spark, d).collect()}
    exact = duckdb.connect().execute(
        f"""SELECT strftime(session_date, '%Y%m'), trafficSource.source, count(*), count(DISTINCT fullVisitorId)
            FROM read_parquet('{d}/ga_sessions.parquet') GROUP BY 1, 2"""
    ).fetchall()
    assert len(got) == len(exact)
    close = 0
    for month, source, rows, visitors in exact:
        g_rows, g_visitors = got[(month, source)]
        assert g_rows == rows
        close += abs(g_visitors - visitors) <= 0.05 * visitors
    assert close >= 0.95 * len(exact)


def test_approx_time_on_site_quantiles_rank_error(spark):
    d = tables("sf0.1")
    got = jobs.approx_time_on_site_quantiles(spark, d).collect()
    con = duckdb.connect()
    values = {}
    for month, t in con.execute(
        f"SELECT strftime(session_date, '%Y%m'), totals.timeOnSite FROM ({FINAL.format(p=d)}) WHERE totals.timeOnSite IS NOT NULL"
    ).fetchall():
        values.setdefault(month, []).append(t)
    assert {r.month for r in got} == set(values)
    for r in got:
        v = sorted(values[r.month])
        n = len(v)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks, f"{est} is not a value of month {r.month}"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_approx_top_products_meets_bounds(spark):
    d = tables("sf0.1")
    got = {r.product_sku: r.est_views for r in jobs.approx_top_products(spark, d).collect()}
    counts = dict(
        duckdb.connect().execute(
            f"""SELECT p.productSKU, count(*) FROM ({FINAL.format(p=d)}) f, unnest(f.hits) AS u(h), unnest(h.product) AS v(p)
                WHERE h.eCommerceAction.action_type = '2' AND p.productSKU IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    total = sum(counts.values())
    assert len(got) <= 50
    for sku, c in counts.items():
        if c > total / 50:
            assert sku in got
    for sku, est in got.items():
        assert abs(est - counts[sku]) <= total / 1000
