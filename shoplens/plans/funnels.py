"""Session-level funnels: ordered steps, cart abandonment and checkout steps.

Each session's flags are computed from its own hits array with higher-order
functions (``filter``, ``exists``, ``aggregate``) inside the scan's tasks,
before final versions are chosen, so that shuffle carries a few flags per
session; the monthly aggregation then combines partial counts map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import micros_to_units, month_label, rounded_percent
from shoplens.operators.summaries import final_summaries
from shoplens.plans.reports import ADD_TO_CART, CHECKOUT, PRODUCT_VIEW, PURCHASE

ORDERED_FUNNEL_FIELDS = ("hits.hitNumber", "hits.eCommerceAction.action_type", "hits.product.productRevenue")


def _action(hit) -> Column:
    return hit["eCommerceAction"]["action_type"]


def _has_paid_product(hit) -> Column:
    return F.coalesce(F.exists(hit["product"], lambda p: p["productRevenue"].isNotNull()), F.lit(False))


def _steps_reached() -> Column:
    """How many of the steps view, cart, checkout and paid purchase a session reaches in this order.

    Its hits are sorted once and read once, carrying the steps reached and the hit that
    reached the last one; the next step needs a later hit number.
    """
    def code(hit):
        action = _action(hit)
        bought = (action == PURCHASE) & _has_paid_product(hit)
        return F.when(action == PRODUCT_VIEW, 1).when(action == ADD_TO_CART, 2).when(action == CHECKOUT, 3).when(bought, 4)

    def advance(reached, hit):
        next_step = (hit["step"] == reached["steps"] + 1) & (hit["at"] > reached["at"])
        return F.when(next_step, F.struct(hit["step"].alias("steps"), hit["at"].alias("at"))).otherwise(reached)

    hits = F.transform("hits", lambda hit: F.struct(hit["hitNumber"].alias("at"), code(hit).alias("step")))
    relevant = F.array_sort(F.filter(hits, lambda hit: hit["at"].isNotNull() & hit["step"].isNotNull()))
    start = F.struct(F.lit(0).alias("steps"), F.lit(-(1 << 63)).cast("long").alias("at"))
    return F.coalesce(F.aggregate(relevant, start, advance, lambda reached: reached["steps"]), F.lit(0))


def ordered_session_funnel(sessions: DataFrame) -> DataFrame:
    """Per month: sessions, and sessions reaching view, then cart, then checkout, then paid purchase.

    A session reaches step k when it has hits for steps 1..k at strictly
    increasing hit numbers. Taking, for each step, the earliest qualifying hit
    after the previous step's hit decides this exactly.
    """
    s = final_summaries(sessions, None, None, _steps_reached().alias("steps"))
    reached = lambda k: F.count(F.when(F.col("steps") >= k, F.lit(1)))
    return s.groupBy(month_label("session_date").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"),
        reached(1).alias("viewed"),
        reached(2).alias("carted"),
        reached(3).alias("checked_out"),
        reached(4).alias("purchased"),
    )


CART_FIELDS = (
    "hits.eCommerceAction.action_type",
    "hits.product.productPrice",
    "hits.product.productQuantity",
    "hits.product.productRevenue",
)


def _cart_value() -> Column:
    """Sum of price x quantity over the session's add-to-cart product rows; NULL when no row has both."""
    empty = F.lit(None).cast("long")

    def add(acc, value):
        return F.when(value.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast("long")) + value)

    def hit_value(acc, hit):
        inner = F.aggregate(hit["product"], empty, lambda a, p: add(a, p["productPrice"] * p["productQuantity"]))
        return F.when(_action(hit) == ADD_TO_CART, add(acc, inner)).otherwise(acc)

    return F.aggregate("hits", empty, hit_value)


def cart_abandonment(sessions: DataFrame) -> DataFrame:
    """Per month: sessions with an add-to-cart hit, those without any paid product row, and their cart value."""
    is_cart = F.coalesce(F.exists("hits", lambda h: _action(h) == ADD_TO_CART), F.lit(False))
    is_buying = F.coalesce(F.exists("hits", _has_paid_product), F.lit(False))
    s = final_summaries(
        sessions, None, None, is_cart.alias("cart"), is_buying.alias("buying"), _cart_value().alias("value")
    ).select(month_label("session_date").alias("month"), "cart", "buying", "value").where(F.col("cart"))
    abandoned = ~F.col("buying")
    return (
        s.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("cart_sessions"),
            F.count(F.when(abandoned, F.lit(1))).alias("abandoned"),
            F.sum(F.when(abandoned, F.col("value"))).alias("value_micros"),
        )
        .select(
            "month",
            "cart_sessions",
            "abandoned",
            rounded_percent("abandoned", "cart_sessions").alias("abandonment_rate"),
            micros_to_units("value_micros").alias("abandoned_value"),
        )
    )


CHECKOUT_FIELDS = ("hits.eCommerceAction.action_type", "hits.eCommerceAction.step")
CHECKOUT_STEPS = (1, 2, 3)


def checkout_step_dropoff(sessions: DataFrame) -> DataFrame:
    """Sessions reaching each checkout step (1-3) per month and the share lost from the previous step."""
    def at_step(step):
        return F.coalesce(
            F.exists("hits", lambda h: (_action(h) == CHECKOUT) & (h["eCommerceAction"]["step"] == step)),
            F.lit(False),
        )

    s = final_summaries(sessions, None, None, *[at_step(k).alias(f"s{k}") for k in CHECKOUT_STEPS]).select(
        month_label("session_date").alias("month"), *[f"s{k}" for k in CHECKOUT_STEPS]
    )
    months = s.groupBy("month").agg(
        *[F.count(F.when(F.col(f"s{k}"), F.lit(1))).alias(f"s{k}") for k in CHECKOUT_STEPS]
    ).where(F.greatest(*[F.col(f"s{k}") for k in CHECKOUT_STEPS]) > 0)
    rows = []
    for k in CHECKOUT_STEPS:
        prev = None if k == CHECKOUT_STEPS[0] else F.col(f"s{k - 1}")
        dropoff = F.lit(None).cast("double") if prev is None else F.when(prev != 0, 1 - F.col(f"s{k}") / prev)
        rows.append(F.struct(F.lit(k).cast("long").alias("step"), F.col(f"s{k}").alias("sessions"), dropoff.alias("dropoff")))
    return months.select("month", F.inline(F.array(*rows)))
