"""The best items of each visitor by summed similarity, without a row for every visitor and item.

An item's score for a visitor is the sum of weight x similarity over the items that the visitor
touched. Almost every visitor scores almost every item, so rows for all of them would be many times larger than the
input. Here blocks of visitors meet blocks of items. Each task computes the scores of its block some visitors at a
time and returns only the best. Signals are copied once for every block of items and similarities once
for every block of visitors. Blocks are so large that there are few copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SIGNALS = 1 << 18
BLOCK_PAIRS = 1 << 22
#: So many products and scores are in memory at once, and those of one visitor.
STEP = 1 << 19


def _positions(values: pa.ChunkedArray, known: pa.Array) -> np.ndarray:
    """Where each value stands in ``known``; -1 for others."""
    return pc.fill_null(pc.index_in(values, value_set=known), -1).to_numpy()


def _best_unseen(top: int):
    def run(signals: pa.Table, similar: pa.Table) -> pa.Table:
        lists = [pa.concat_arrays(similar[c].chunks or [pa.array([], similar[c].type)]) for c in ("targets", "similarities")]
        names, similarity = lists[0].flatten(), lists[1].flatten().to_numpy(zero_copy_only=False)
        items = names.unique()
        items = items.take(pc.sort_indices(items))
        target = _positions(names, items)
        length = np.r_[pc.list_value_length(lists[0]).to_numpy(zero_copy_only=False), 0].astype(np.int64)  # -1 finds the 0
        begin = np.cumsum(length) - length

        visitors = signals["fullVisitorId"].unique()
        visitor = _positions(signals["fullVisitorId"], visitors)
        order = np.argsort(visitor, kind="stable")
        visitor, weight = visitor[order], signals["weight"].to_numpy()[order]
        source = _positions(signals["sku"], pa.concat_arrays(similar["sku"].chunks or [pa.array([], pa.string())]))[order]
        seen = _positions(signals["sku"], items)[order]
        first = np.searchsorted(visitor, np.arange(len(visitors) + 1))
        effort = np.r_[0, np.cumsum(length[source])][first] + np.arange(len(visitors) + 1) * len(items)
        steps = np.unique(np.r_[np.searchsorted(effort, np.arange(0, effort[-1], STEP)), len(visitors)])

        found = []
        for v, w in zip(steps[:-1], steps[1:]):
            rows = slice(first[v], first[w])
            n = length[source[rows]]
            at = np.arange(n.sum()) + np.repeat(begin[source[rows]] - np.cumsum(n) + n, n)
            cell = np.repeat((visitor[rows] - v) * len(items), n) + target[at]
            scores = np.bincount(cell, np.repeat(weight[rows], n) * similarity[at], (w - v) * len(items)).reshape(w - v, -1)
            known = seen[rows] >= 0
            scores[visitor[rows][known] - v, seen[rows][known]] = 0
            least = np.partition(scores, -top, axis=1)[:, -top, None] if len(items) > top else 0
            who, what = np.nonzero((scores >= least) & (scores > 0))
            score = scores[who, what]
            best = np.lexsort((what, -score, who))
            best = best[np.arange(len(best)) - np.searchsorted(who, who) < top]  # ``who`` ascends, before and after
            found.append((who[best] + v, what[best], score[best]))
        who, what, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"fullVisitorId": visitors.take(pa.array(who)), "product_sku": items.take(pa.array(what)), "score": score})

    return run


def best_unseen(signals: DataFrame, similarities: DataFrame, top: int) -> DataFrame:
    """``(fullVisitorId, product_sku, score)``: per visitor and block of items the ``top`` best that the visitor has not touched.

    ``signals`` holds ``fullVisitorId, sku, weight``, one row for each visitor and SKU, and
    ``similarities`` ``i, j, similarity``; weights and similarities are positive. Both are read twice. Of equal
    scores the lower SKU is better.
    """
    visitor_blocks = -(-signals.count() // BLOCK_SIGNALS) or 1
    item_blocks = -(-similarities.count() // BLOCK_PAIRS) or 1

    def block(column: str, blocks: int):
        return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    lists = similarities.groupBy(F.col("i").alias("sku"), block("j", item_blocks).alias("item_block")).agg(F.collect_list(F.struct("j", "similarity")).alias("s"))
    lists = lists.select("sku", "item_block", F.col("s.j").alias("targets"), F.col("s.similarity").alias("similarities"))
    left = signals.select("fullVisitorId", "sku", "weight", block("fullVisitorId", visitor_blocks).alias("visitor_block"), every(item_blocks).alias("item_block"))
    right = lists.withColumn("visitor_block", every(visitor_blocks))
    blocks = ["visitor_block", "item_block"]
    return left.groupBy(blocks).cogroup(right.groupBy(blocks)).applyInArrow(_best_unseen(top), "fullVisitorId string, product_sku string, score double")
