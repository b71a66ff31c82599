"""Per-session summaries computed inside the scan, before any shuffle.

The bulk of a session export is its nested ``hits[].product[]`` arrays, and
picking final session versions needs a shuffle by session key. Summarizing a
row is a per-row projection, so it gives the same result before or after the
versions are chosen; doing it before means the shuffle carries a few numbers
or a small filtered array per session instead of the arrays themselves. The
helpers below build such summaries with higher-order functions over the
session's own arrays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.versions import final_sessions
from shoplens.sources.sessions import in_range

# A predicate or value over (hit, product) elements of a session's arrays.
ProductFn = Callable[[Column, Column], Column]

def _zero() -> Column:
    return F.lit(0).cast("long")


def _size(arr: Column) -> Column:
    return F.when(arr.isNull(), _zero()).otherwise(F.size(arr).cast("long"))


def count_products(keep: ProductFn) -> Column:
    """Number of product elements, over all hits, for which ``keep(hit, product)`` is true."""
    return F.coalesce(
        F.aggregate("hits", _zero(), lambda acc, h: acc + _size(F.filter(h["product"], lambda p: keep(h, p)))), _zero()
    )


def count_hits(keep: Callable[[Column], Column]) -> Column:
    """Number of hits for which ``keep(hit)`` is true."""
    return _size(F.filter("hits", keep))


def any_product(keep: ProductFn) -> Column:
    """Whether some product element satisfies ``keep(hit, product)`` (false when there are none)."""
    return count_products(keep) > 0


def sum_products(value: ProductFn, keep: ProductFn) -> Column:
    """Sum of ``value`` over kept product elements with a non-NULL value; NULL when there is none, like SQL ``sum``."""
    empty = F.lit(None).cast("long")

    def add(acc, v):
        return F.when(v.isNull(), acc).otherwise(F.coalesce(acc, _zero()) + v)

    def per_hit(acc, h):
        inner = F.aggregate(h["product"], empty, lambda a, p: F.when(keep(h, p), add(a, value(h, p))).otherwise(a))
        return add(acc, inner)

    return F.aggregate("hits", empty, per_hit)


def collect_products(keep: ProductFn, fields: dict[str, ProductFn]) -> Column:
    """The kept product elements as an array of structs with the given ``fields`` (hit fields allowed).

    Hits whose product array is NULL contribute nothing; the result is NULL
    when the session's hits are NULL, which ``explode`` treats as empty.
    """
    per_hit = F.transform(
        "hits",
        lambda h: F.transform(
            F.filter(h["product"], lambda p: keep(h, p)),
            lambda p: F.struct(*[fn(h, p).alias(name) for name, fn in fields.items()]),
        ),
    )
    return F.flatten(F.filter(per_hit, lambda a: a.isNotNull()))


def final_summaries(sessions: DataFrame, start, end, *columns: Column) -> DataFrame:
    """Final session versions in ``[start, end]``, carrying only the keys, ``session_date`` and ``columns``."""
    summarized = in_range(sessions, start, end).select(
        "fullVisitorId", "visitId", "exported_at", "session_date", *columns
    )
    return final_sessions(summarized)


def paid(_h: Column, p: Column) -> Column:
    return p["productRevenue"].isNotNull()


def unpaid(_h: Column, p: Column) -> Column:
    return p["productRevenue"].isNull()
