"""PageRank and frequent itemsets against brute-force computations on small inputs."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from compare import duckdb_rows
from conftest import tables
from shoplens import jobs
from shoplens.plans import baskets, pages
from shoplens.plans.sql import statement


def _power_iteration(nodes, edges, d=0.85):
    index = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for a, b, w in edges:
        m[index[b], index[a]] += w
        out[index[a]] += w
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = (1 - d) / n + d * (m @ r + r[dangling].sum() / n)
        if np.abs(new - r).sum() < 1e-15:
            break
        r = new
    return dict(zip(nodes, r))


def test_page_rank_small_graph(spark):
    # Made-up graph with a self-loop, a dangling page and an isolated page.
    edges = [("a", "b", 2), ("b", "a", 1), ("b", "c", 1), ("a", "a", 1), ("c", "d", 3)]
    nodes = ["a", "b", "c", "d", "e"]
    e = spark.createDataFrame(edges, "src string, dst string, weight long")
    n = spark.createDataFrame([(p,) for p in nodes], "page string")
    got = {r.page_path: r.rank for r in pages.page_rank(n, e).collect()}
    want = _power_iteration(nodes, edges)
    assert got.keys() == want.keys()
    for p in nodes:
        assert got[p] == pytest.approx(want[p], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)


def test_page_rank_of_pages_matches_power_iteration(spark):
    d = tables("sf0.01")
    got = {r.page_path: r.rank for r in jobs.page_rank_of_pages(spark, d).collect()}
    transitions = [
        (a, b, w) for a, b, w, _ in duckdb_rows(d, statement("page_transitions")) if a is not None and b is not None
    ]
    paths = duckdb_rows(
        d,
        """SELECT DISTINCT h.page.pagePath FROM (
               SELECT * FROM ga_sessions
               QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
           ) f, unnest(f.hits) AS u(h) WHERE h.type = 'PAGE' AND h.page.pagePath IS NOT NULL""",
    )
    want = _power_iteration(sorted(p for (p,) in paths), transitions)
    assert got.keys() == want.keys()
    for p, r in want.items():
        assert got[p] == pytest.approx(r, rel=1e-6, abs=1e-12)


def _orders_sessions(spark, orders):
    """Made-up sessions, one purchase hit per order, each product paid."""
    from golden import _row
    import datetime as dt

    rows = []
    for i, items in enumerate(orders, start=1):
        products = [(f"name-{sku}", 1, 1000) for sku in items]
        row = list(_row(i, f"v{i % 3}", "20170701", "s", 1, 1, None, 1, [("6", products)], dt.datetime(2018, 1, 1)))
        hits = row[10]
        number, time, hour, minute, typ, inter, page, action, _, prods = hits[0]
        prods = [(sku, name, cat, price, q, rev, imp) for (_, name, cat, price, q, rev, imp), sku in zip(prods, items)]
        row[10] = [(number, time, hour, minute, typ, inter, page, action, (f"T{i}", 1000, "USD"), prods)]
        rows.append(tuple(row))
    from shoplens.sources import schemas

    return spark.createDataFrame(rows, schemas.SESSIONS)


def _brute_force_itemsets(orders, min_orders):
    counts = {}
    for items in orders:
        items = sorted(set(items))
        for k in range(1, len(items) + 1):
            for subset in itertools.combinations(items, k):
                counts[subset] = counts.get(subset, 0) + 1
    return {s: c for s, c in counts.items() if c >= min_orders}


def test_frequent_itemsets_match_enumeration(spark):
    rng = np.random.default_rng(7)
    skus = [f"S{i}" for i in range(8)]
    orders = [list(rng.choice(skus, size=rng.integers(1, 6), replace=False)) for _ in range(60)]
    orders.append(["S1", "S1", "S2"])  # a repeated item counts once
    s = _orders_sessions(spark, orders)
    got = {tuple(r.items): (r.size, r.orders) for r in baskets.frequent_itemsets(s, min_orders=4).collect()}
    want = _brute_force_itemsets(orders, 4)
    assert set(got) == set(want)
    for items, (size, n) in got.items():
        assert size == len(items) and n == want[items]


def test_basket_pairs_and_rules_match_enumeration(spark):
    orders = [["A", "B", "C"], ["A", "B"], ["B", "C"], ["A", "B", "D"], ["A", "B"], ["A", "B"], ["C"]]
    s = _orders_sessions(spark, orders)
    pairs = {(r.sku_a, r.sku_b): r.orders for r in baskets.basket_pairs(s).collect()}
    assert pairs == {("A", "B"): 5, ("A", "C"): 1, ("B", "C"): 2, ("A", "D"): 1, ("B", "D"): 1}
    rules = {(r.antecedent, r.consequent): r for r in baskets.association_rules(s, min_orders=5).collect()}
    assert set(rules) == {("A", "B"), ("B", "A")}
    ab = rules[("A", "B")]
    assert ab.support == pytest.approx(5 / 7)
    assert ab.confidence == pytest.approx(5 / 5)
    assert ab.lift == pytest.approx(1.0 / (6 / 7))
