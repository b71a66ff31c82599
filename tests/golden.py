"""Fourteen hand-made sessions covering the reports' edge cases.

The visitors, products and amounts are made up for the tests. A hit is
``(action_type, products)`` and a product ``(name, quantity, revenue_micros)``.
Session 8 also has an earlier, partial version that the reports must ignore,
and session 12 an identical copy that must count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources import schemas

EXPORTED = dt.datetime(2018, 1, 1, 0, 0, 0)

# (visitor, date, source, visits, pageviews, bounces, transactions, hits)
SESSIONS = [
    ("001", "20170101", "search", 1, 3, None, 1,
     [("2", [("A", None, None), ("B", None, None)]), ("2", [("A", None, None)]), ("3", [("A", 1, None)]),
      ("6", [("A", 1, 10000000)]), ("6", [("A", 1, None)])]),
    ("002", "20170215", "direct", 1, 1, 1, None, [("2", [("B", None, None), (None, None, None)])]),
    ("003", "20170331", "search", 1, 2, None, None, [("0", [("A", None, None)])]),
    ("003", "20170401", "search", 1, 1, 1, None, [("3", [("A", 1, None)])]),
    ("001", "20170604", "search", 1, 4, None, 1, [("6", [("A", 1, 10000000), ("B", 2, 5500000)])]),
    ("001", "20170605", "search", 1, 6, None, 1, [("6", [("C", 1, 2250000)])]),
    ("004", "20170630", None, 1, 2, None, 1, [("6", [("B", 1, 0)])]),
    ("001", "20170701", "search", 1, 10, None, 2,
     [("6", [("A", 1, 10000000), ("B", 3, 6000000)]), ("6", [("A", 2, 20000000)])]),
    ("001", "20170715", "direct", 1, 5, None, 1, [("6", [("C", 4, 8000000)])]),
    ("1", "20170720", "direct", None, 2, None, 1, [("6", [("B", 5, 1000000)])]),
    ("001", "20170725", "search", 1, 3, None, None, [("2", [("A", None, None), ("B", None, None)]), ("0", None)]),
    ("005", "20170731", "search", 1, 1, 1, None, [("0", [])]),
    ("006", "20170731", "mail", None, None, None, None, None),
    ("007", "20170801", "direct", 1, 1, 1, None, [("2", [("A", None, None)])]),
]


def _row(visit_id, visitor, date, source, visits, pageviews, bounces, transactions, hits, exported_at):
    day = dt.datetime.strptime(date, "%Y%m%d").date()
    hit_structs = None
    if hits is not None:
        hit_structs = []
        for number, (action, products) in enumerate(hits, start=1):
            product_structs = None
            if products is not None:
                product_structs = [(f"SKU-{name}", name, None, None, qty, rev, False) for name, qty, rev in products]
            hit_structs.append(
                (number, number * 1000, 10, 0, "PAGE", True, ("shop", f"/p{number}", None), (action, None),
                 None, product_structs)
            )
    totals = (visits, None if hits is None else len(hits), pageviews, None, bounces, transactions, None, None)
    return (
        visitor, visit_id, 1, 1_500_000_000 + visit_id, date, "Organic", totals,
        (source, None, None, None, None), None, None, hit_structs, exported_at, day,
    )


def golden_sessions(spark: SparkSession) -> DataFrame:
    rows = [_row(i, *s, EXPORTED) for i, s in enumerate(SESSIONS, start=1)]
    # An earlier partial version of session 8 with no transactions and fewer page views.
    rows.append(_row(8, "001", "20170701", "search", 1, 2, None, None, [("2", [("A", None, None)])],
                     EXPORTED - dt.timedelta(days=1)))
    # An identical copy of session 12.
    rows.append(rows[11])
    return spark.createDataFrame(rows, schemas.SESSIONS)
