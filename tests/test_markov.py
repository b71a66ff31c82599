"""Markov attribution against a dense brute-force solve of the same chain."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from conftest import tables
from shoplens.operators.versions import final_sessions
from shoplens.plans import markov
from shoplens.sources import read_sessions, schemas

EXPORTED = dt.datetime(2018, 1, 1)
HOUR = 3600
BASE = 1_499_990_400  # 2017-07-14 00:00 UTC

# Made-up sessions: (visitor, visitId, hours after BASE, source, transactions, revenue micros).
SESSIONS = [
    ("v1", 1, 1, "a", None, None),
    ("v1", 2, 5, "b", None, None),
    ("v1", 3, 30, "a", 1, 5_000_000),
    ("v1", 4, 80, "c", None, None),
    ("v1", 5, 81, "c", None, None),
    ("v2", 6, 2, None, None, None),
    ("v2", 7, 3, "b", 1, 2_000_000),
    ("v3", 8, 4, "b", None, None),
    ("v4", 9, 10, "c", 2, 7_000_000),
    ("v5", 10, 1, "a", None, None),
    ("v5", 11, 50, "a", 1, 1_000_000),
    ("v5", 12, 51, "b", 1, 3_000_000),
    ("v6", 14, 7, "c", None, None),
    ("v6", 13, 7, "a", None, None),
    ("v7", 15, 1, "c", None, None),
    ("v7", 16, 26, "a", None, None),
    ("v7", 17, 27, "c", None, None),
    ("v7", 18, 100, "b", 1, 4_000_000),
    ("v8", 19, 3, "a", None, None),
]


def _row(visitor, visit_id, hours, source, transactions, revenue, exported_at=EXPORTED):
    start = BASE + hours * HOUR
    day = dt.datetime.fromtimestamp(start, dt.timezone.utc).date()
    return (visitor, visit_id, start, "Organic", (transactions, revenue), (source,), exported_at, day)


def _sessions(spark):
    schema = schemas.prune(schemas.SESSIONS, list(schemas.SESSION_KEY_FIELDS) + list(markov.MARKOV_FIELDS))
    rows = [_row(*s) for s in SESSIONS]
    # An earlier version of v4's purchase session without the purchase, and a copy of v3's session.
    rows.append(_row("v4", 9, 10, "c", None, None, EXPORTED - dt.timedelta(days=2)))
    rows.append(rows[7])
    return spark.createDataFrame(rows, schema)


def _journeys():
    by_visitor = {}
    for visitor, visit_id, hours, source, transactions, revenue in SESSIONS:
        by_visitor.setdefault(visitor, []).append((hours, visit_id, source or markov.NOT_SET, bool(transactions), revenue))
    journeys = []
    for visits in by_visitor.values():
        path = []
        for _, _, state, converted, revenue in sorted(visits):
            path.append(state)
            if converted:
                journeys.append((path, True, revenue))
                path = []
        if path:
            journeys.append((path, False, 0))
    return journeys


def _brute_force(journeys):
    names = sorted({s for path, _, _ in journeys for s in path})
    idx = {s: i for i, s in enumerate(names)}
    n = len(names)
    start = n
    counts = np.zeros((n + 1, n + 1))
    conv = np.zeros(n + 1)
    out = np.zeros(n + 1)
    for path, converted, _ in journeys:
        prev = start
        for s in path:
            counts[prev, idx[s]] += 1
            out[prev] += 1
            prev = idx[s]
        out[prev] += 1
        conv[prev] += converted
    q = counts / out[:, None]
    r = conv / out

    def p_conv(removed=None):
        qq, rr = q.copy(), r.copy()
        if removed is not None:
            qq[removed, :] = 0.0
            rr[removed] = 0.0
        return np.linalg.solve(np.eye(n + 1) - qq, rr)[start]

    base = p_conv()
    return {s: 1.0 - p_conv(idx[s]) / base for s in names}


@pytest.mark.parametrize("block_size", [1, 2, 256])
def test_removal_effects_match_a_dense_solve(spark, block_size):
    got = {r.source: r for r in markov.markov_channel_attribution(_sessions(spark), block_size=block_size).collect()}
    journeys = _journeys()
    want = _brute_force(journeys)
    assert got.keys() == want.keys()
    for s, effect in want.items():
        assert got[s].removal_effect == pytest.approx(effect, abs=1e-9)
    total = sum(want.values())
    conversions = sum(1 for _, c, _ in journeys if c)
    revenue = sum(v for _, c, v in journeys if c) / 1e6
    for s, effect in want.items():
        assert got[s].attributed_conversions == pytest.approx(conversions * effect / total, abs=1e-9)
        assert got[s].attributed_revenue == pytest.approx(round(revenue * effect / total, 2), abs=0.006)
    last = Counter(path[-1] for path, c, _ in journeys if c)
    touches = Counter(s for path, _, _ in journeys for s in path)
    assert {s: r.last_touch_conversions for s, r in got.items()} == {s: last.get(s, 0) for s in want}
    assert {s: r.sessions for s, r in got.items()} == dict(touches)


def test_journey_steps_count_each_final_session_once(spark):
    steps = markov.journey_steps(_sessions(spark)).collect()
    journeys = _journeys()
    assert sum(r.steps for r in steps if r.dst is not None) == sum(len(p) for p, _, _ in journeys)
    assert sum(r.steps for r in steps if r.dst is None) == len(journeys)
    assert sum(r.steps for r in steps if r.src is None) == len(journeys)
    assert sum(r.revenue or 0 for r in steps if r.dst is None and r.converted) == sum(v for _, c, v in journeys if c)


def test_attribution_over_the_tables_credits_every_conversion(spark):
    sessions = read_sessions(spark, tables("sf0.01") + "/ga_sessions.parquet", markov.MARKOV_FIELDS)
    rows = markov.markov_channel_attribution(sessions, state="channelGrouping").collect()
    buyers = (
        final_sessions(sessions).where("totals.transactions >= 1").count()
    )
    assert sum(r.attributed_conversions for r in rows) == pytest.approx(buyers)
    assert all(0.0 <= r.removal_effect <= 1.0 for r in rows)
