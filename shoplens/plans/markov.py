"""Markov-chain attribution of conversions to traffic sources.

Each visitor's final sessions, in start order, form journeys: a journey runs
from the visitor's first session, or the session after a purchase, up to and
including the next purchase session (it then ends in *conversion*), or up to the
visitor's last session (it then ends in *null*). Counting the steps of all
journeys gives a first-order Markov chain over the sources, with a start state
and the two absorbing states.

The removal effect of a source ``s`` is the share of the chain's conversion
probability lost when ``s`` is removed, i.e. every step into ``s`` ends the
journey unconverted. By the strong Markov property at the first visit of ``s``::

    P(conversion without s) = P(conversion) - P(reach s from start) * P(conversion from s)

so each source needs one hitting-probability column of the chain, and the
conversion probabilities from every state are shared. Conversions (and their
revenue) are then credited to sources in proportion to their removal effects.

Work split:

* Spark builds the journeys and counts the steps. Sessions are ordered within
  (visitor, UTC day) only, and only the first and last session of each
  (visitor, day) are then ordered by visitor to link the days, so a visitor
  with a very large share of all sessions is spread over many tasks. The step counts are a map-side combined
  aggregate with at most (sources + 1)^2 rows.
* The sources are cut into blocks; each block's group receives the step table and
  solves its hitting probabilities with numpy (sparse products over the step
  list, so memory is linear in the number of distinct steps). The driver reads
  four numbers: the state count, the converted journeys and their revenue, and
  the sum of the removal effects.

Repeated consecutive touches of the same source (self-loops) are dropped before
the transition probabilities are formed: renormalising a state's other steps is
exactly equivalent for hitting and conversion probabilities, and it removes
the slowest-converging part of the iteration.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import micros_to_units, ratio
from shoplens.operators.storage import shared_dir
from shoplens.operators.versions import final_sessions

MARKOV_FIELDS = ("visitStartTime", "trafficSource.source", "channelGrouping", "totals.transactions",
                 "totals.transactionRevenue")

# Label of sessions whose source field is NULL.
NOT_SET = "(not set)"

EFFECT_SCHEMA = "source string, sessions long, last_touch_conversions long, removal_effect double"

# The block solver runs in Python workers; shipping this module's functions by
# value means executors need numpy and pandas only, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def journey_steps(sessions: DataFrame, state: str = "trafficSource.source") -> DataFrame:
    """Counted steps of all visitor journeys over the sources named by column ``state``.

    One row per distinct step: ``src`` (NULL for the journey start), ``dst``
    (NULL for an absorbing end), ``converted`` (for absorbing ends: whether the
    journey ended in a purchase), ``steps`` and ``revenue`` (micros of the
    purchase sessions ending converted journeys).
    """
    s = final_sessions(sessions).select(
        F.col("fullVisitorId").alias("visitor"),
        "visitId",
        F.col("visitStartTime").alias("start"),
        F.coalesce(F.col(state), F.lit(NOT_SET)).alias("state"),
        F.coalesce(F.col("totals.transactions") >= 1, F.lit(False)).alias("converted"),
        F.col("totals.transactionRevenue").alias("revenue"),
        F.floor(F.col("start") / F.lit(86400)).alias("day"),
    )
    in_day = Window.partitionBy("visitor", "day").orderBy("start", "visitId")
    within = s.select(
        "*",
        F.lag(F.struct("state", "converted")).over(in_day).alias("prev"),
        F.lead(F.lit(True)).over(in_day).isNotNull().alias("next_same_day"),
    )
    # Only the first and the last session of a (visitor, day) have a neighbour on
    # another day. Ordered by the visitor alone, these at most two rows per day
    # are next to their neighbours across days, so a window over them finds both.
    boundary = F.col("prev").isNull() | ~F.col("next_same_day")
    across = Window.partitionBy("visitor").orderBy("start", "visitId")
    inner = within.where(~boundary).select(
        "state", "converted", "revenue", "prev", F.lit(False).alias("last")
    )
    edges = within.where(boundary).select(
        "state",
        "converted",
        "revenue",
        F.coalesce(F.col("prev"), F.lag(F.struct("state", "converted")).over(across)).alias("prev"),
        (~F.col("next_same_day") & F.lead(F.lit(True)).over(across).isNull()).alias("last"),
    )
    t = inner.unionByName(edges)
    prev = F.col("prev")
    journey_start = prev.isNull() | prev["converted"]
    src = F.when(~journey_start, prev["state"])
    last = F.col("last")
    no_revenue = F.lit(None).cast("long")
    step = F.struct(src.alias("src"), F.col("state").alias("dst"), F.lit(None).cast("boolean").alias("converted"),
                    no_revenue.alias("revenue"))
    end = F.when(
        F.col("converted") | last,
        F.struct(F.col("state").alias("src"), F.lit(None).cast("string").alias("dst"), F.col("converted"),
                 F.when(F.col("converted"), F.col("revenue")).alias("revenue")),
    )
    rows = t.select(F.inline(F.filter(F.array(step, end), lambda x: x.isNotNull())))
    return rows.groupBy("src", "dst", "converted").agg(
        F.count(F.lit(1)).alias("steps"), F.sum("revenue").alias("revenue")
    )


def _chain(steps: pd.DataFrame):
    """Index the states and split the step table into transient steps and conversion rates."""
    names = pd.unique(pd.concat([steps["src"].dropna(), steps["dst"].dropna()]))
    names = np.sort(names.astype(object))
    n = len(names)
    start = n
    index = {name: i for i, name in enumerate(names)}
    src = np.array([start if v is None or v != v else index[v] for v in steps["src"]], dtype=np.int64)
    absorbed = steps["dst"].isna().to_numpy()
    dst = np.array([-1 if a else index[v] for v, a in zip(steps["dst"], absorbed)], dtype=np.int64)
    count = steps["steps"].to_numpy(dtype=np.float64)
    keep = absorbed | (src != dst)
    out = np.bincount(src[keep], weights=count[keep], minlength=n + 1)
    converted = absorbed & steps["converted"].eq(True).to_numpy()
    conv = np.bincount(src[converted], weights=count[converted], minlength=n + 1)
    r = np.divide(conv, out, out=np.zeros_like(conv), where=out > 0)
    moves = keep & ~absorbed
    rows, cols = src[moves], dst[moves]
    w = count[moves] / out[rows]
    by_row = np.argsort(rows, kind="stable")
    return names, rows[by_row], cols[by_row], w[by_row], r


def _times(rows, cols, w, x, chunk_cells: int = 1 << 22) -> np.ndarray:
    """``Q @ x`` for the sparse matrix given by row-sorted entries, in chunks bounding memory."""
    out = np.zeros_like(x)
    step = max(1, chunk_cells // max(1, x.shape[1]))
    for a in range(0, len(rows), step):
        r = rows[a:a + step]
        first = np.flatnonzero(np.r_[True, r[1:] != r[:-1]])
        out[r[first]] += np.add.reduceat(w[a:a + step, None] * x[cols[a:a + step]], first, axis=0)
    return out


def solve_block(steps: pd.DataFrame, block: int, blocks: int, tolerance: float = 1e-13,
                max_iterations: int = 1_000_000) -> pd.DataFrame:
    """Removal effects of the sources at sorted positions ``block, block + blocks, ...``.

    Iterates ``X <- Q X + [r | 0]`` with the block's target rows pinned to 1:
    column 0 converges to the conversion probability from each state, column
    ``1 + j`` to the probability of ever reaching target ``j``. Both grow
    monotonically from 0, so the iteration stops once no entry moves by more
    than ``tolerance``.
    """
    names, rows, cols, w, r = _chain(steps)
    n = len(names)
    targets = np.arange(block, n, blocks)
    x = np.zeros((n + 1, 1 + len(targets)))
    x[targets, 1 + np.arange(len(targets))] = 1.0
    rhs = np.zeros_like(x)
    rhs[:, 0] = r
    for _ in range(max_iterations):
        new = _times(rows, cols, w, x) + rhs
        new[targets, 1 + np.arange(len(targets))] = 1.0
        moved = np.max(np.abs(new - x)) if x.size else 0.0
        x = new
        if moved < tolerance:
            break
    else:
        raise RuntimeError(f"the removal effects still move by {moved} after {max_iterations} steps")
    p = x[n, 0]
    reach = x[n, 1:]
    effect = reach * x[targets, 0] / p if p > 0 else np.zeros(len(targets))
    touch = steps[steps["src"].notna()].groupby("src")["steps"].sum()
    conv = steps[steps["dst"].isna() & steps["converted"].eq(True)].groupby("src")["steps"].sum()
    chosen = names[targets]
    return pd.DataFrame({
        "source": chosen,
        "sessions": touch.reindex(chosen).fillna(0).astype("int64").to_numpy(),
        "last_touch_conversions": conv.reindex(chosen).fillna(0).astype("int64").to_numpy(),
        "removal_effect": effect.astype("float64"),
    })


def removal_effects(steps: DataFrame, block_size: int = 256, states: int | None = None) -> DataFrame:
    """Removal effect of every source of a (materialised) step table, solved in blocks of ``block_size`` sources.

    Every block's group receives the whole step table, whose size is bounded by
    the square of the number of sources, not by the number of sessions.
    ``states`` is the number of distinct sources, counted here when not given.
    """
    if states is None:
        states = steps.agg(F.count_distinct("dst")).first()[0]
    states = states or 0
    blocks = max(1, math.ceil(states / block_size))

    def solve(key, pdf):
        return solve_block(pdf.drop(columns="block"), int(key[0]), blocks)

    copies = steps.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return copies.groupBy("block").applyInPandas(solve, EFFECT_SCHEMA)


def markov_channel_attribution(sessions: DataFrame, state: str = "trafficSource.source",
                               block_size: int = 256) -> DataFrame:
    """Conversions and revenue credited to each source by its normalised Markov removal effect.

    Columns: ``source``, ``sessions`` (journey sessions from the source),
    ``last_touch_conversions`` (journeys converting in a session from it),
    ``removal_effect`` (share of the conversion probability lost without it),
    ``attributed_conversions`` and ``attributed_revenue`` (all conversions and
    their revenue, split in proportion to the removal effects).
    """
    shared_dir(sessions.sparkSession)
    steps = journey_steps(sessions, state).checkpoint()
    converted = F.col("dst").isNull() & F.col("converted")
    totals = steps.agg(
        F.sum(F.when(converted, F.col("steps"))).alias("conversions"),
        F.sum(F.when(converted, F.col("revenue"))).alias("revenue"),
        F.count_distinct("dst").alias("states"),
    ).first()
    effects = removal_effects(steps, block_size, totals["states"]).checkpoint()
    effect_sum = effects.agg(F.sum("removal_effect")).first()[0] or 0.0
    share = ratio(F.col("removal_effect"), F.lit(effect_sum))
    conversions = F.lit(float(totals["conversions"] or 0))
    revenue: Column = micros_to_units(F.lit(totals["revenue"] or 0))
    return effects.select(
        "source",
        "sessions",
        "last_touch_conversions",
        "removal_effect",
        F.coalesce(share * conversions, F.lit(0.0)).alias("attributed_conversions"),
        F.round(F.coalesce(share * revenue, F.lit(0.0)), 2).alias("attributed_revenue"),
    )
