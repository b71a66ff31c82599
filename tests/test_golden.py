"""Hand-derived results of the core reports on the golden sessions (anchor product "A")."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from golden import golden_sessions
from shoplens.operators import flatten
from shoplens.plans import reports


@pytest.fixture(scope="module")
def s(spark):
    return golden_sessions(spark)


def test_monthly_traffic(s):
    got = reports.monthly_traffic(s, "2017-01-01", "2017-03-31").collect()
    assert_same_rows(got, [("201701", 1, 3, 1), ("201702", 1, 1, None), ("201703", 1, 2, None)], ordered=True)


def test_bounce_rate_by_source(s):
    got = reports.bounce_rate_by_source(s, "2017-07-01", "2017-07-31").collect()
    assert_same_rows(
        got, [("search", 3, 1, 33.33), ("direct", 1, 0, 0.0), ("mail", None, 0, None)], ordered=True
    )


def test_revenue_by_source_june(s):
    got = reports.revenue_by_source(s, "2017-06-01", "2017-06-30").collect()
    assert_same_rows(
        got,
        [
            ("month", "201706", "search", 17.75),
            ("month", "201706", None, 0.0),
            ("week", "201722", "search", 15.5),
            ("week", "201723", "search", 2.25),
            ("week", "201726", None, 0.0),
        ],
    )


def test_revenue_by_source_week_zero(s):
    got = reports.revenue_by_source(s, "2017-01-01", "2017-01-31").collect()
    assert_same_rows(got, [("month", "201701", "search", 10.0), ("week", "201700", "search", 10.0)])


def test_pageviews_by_purchaser_type(s):
    got = reports.pageviews_by_purchaser_type(s, "2017-06-01", "2017-07-31").collect()
    assert_same_rows(got, [("201706", 8.0, None), ("201707", 18.5, 6.0)])
    assert reports.pageviews_by_purchaser_type(s, "2017-08-01", "2017-08-31").collect() == []


def test_pageviews_by_purchaser_type_sessions(s):
    got = reports.pageviews_by_purchaser_type(s, "2017-06-01", "2017-07-31", grain="session").collect()
    assert_same_rows(got, [("201706", 6.0, None), ("201707", 8.5, 3.0)])


def test_transactions_per_purchaser(s):
    assert_same_rows(reports.transactions_per_purchaser(s).collect(), [("201707", 4.0)])
    assert_same_rows(reports.transactions_per_purchaser(s, grain="session").collect(), [("201707", 2.0)])


def test_average_purchase_revenue(s):
    assert_same_rows(reports.average_purchase_revenue(s).collect(), [("201707", 11.25)])
    assert_same_rows(reports.average_purchase_revenue(s, grain="session").collect(), [("201707", 22.5)])


def test_co_purchased_products(s):
    assert_same_rows(reports.co_purchased_products(s, "A").collect(), [("A", 3), ("B", 3), ("C", 4)])
    assert_same_rows(reports.co_purchased_products(s, "A", include_anchor=False).collect(), [("B", 3), ("C", 4)])
    assert reports.co_purchased_products(s, "a").collect() == []


def test_all_anchors_agree_with_single_anchor(s):
    every = reports.co_purchased_products_all_anchors(s).collect()
    for anchor in ("A", "B", "C"):
        single = reports.co_purchased_products(s, anchor).collect()
        assert_same_rows([(r.product, r.quantity) for r in every if r.anchor == anchor], single)


def test_product_buyers(s):
    assert_same_rows(reports.product_buyers(s, "B").collect(), [("001",), ("1",)])


def test_conversion_funnel(s):
    got = reports.conversion_funnel(s, "2017-01-01", "2017-03-31").collect()
    assert_same_rows(got, [("201701", 3, 1, 1, 33.33, 33.33), ("201702", 1, 0, 0, 0.0, 0.0)], ordered=True)
    got = reports.conversion_funnel(s, "2017-04-01", "2017-04-30").collect()
    assert_same_rows(got, [("201704", 0, 1, 0, None, None)])


def test_flatten_counts(s):
    final = reports.final_in_range(s, None, None)
    assert final.count() == 14
    hits = sum(len(r.hits) for r in final.collect() if r.hits)
    products = sum(len(h.product) for r in final.collect() if r.hits for h in r.hits if h.product)
    assert flatten.hit_rows(final).count() == hits
    assert flatten.product_rows(final).count() == products


def test_period_keys(s):
    keys = {r.date: (r.month, r.week) for r in reports.period_keys(s).collect()}
    assert keys["20170101"] == ("201701", "201700")
    assert keys["20170604"] == ("201706", "201722")
    assert keys["20170605"] == ("201706", "201723")
