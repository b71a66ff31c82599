"""The eight core reports on traffic, sales and conversion, and their session-grain variants.

Every report takes the raw session export (as read by
``shoplens.sources.read_sessions``), keeps the days in ``[start, end]`` by
``session_date`` so that only those partitions are read, picks the final version
of each session, and aggregates. Nothing is collected or cached; the caller
decides when to run the plan.

Reports R4 to R6 are defined over *product rows*: a session's totals are added
once per product row it has, exactly as the original ad-hoc SQL did. The
``*_sessions`` variants answer the question as phrased in the report titles,
adding each qualifying session once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import day_label, micros_to_units, month_label, ratio, rounded_percent, rounded_units_per, week_label
from shoplens.operators.pairs import pairs_within
from shoplens.operators.summaries import (
    any_product,
    collect_products,
    count_products,
    final_summaries,
    paid,
    sum_products,
    unpaid,
)
from shoplens.operators.versions import final_sessions
from shoplens.sources.sessions import in_range

# Action codes of hits[].eCommerceAction.action_type used by the funnel reports.
PRODUCT_VIEW = "2"
ADD_TO_CART = "3"
CHECKOUT = "5"
PURCHASE = "6"


def final_in_range(sessions: DataFrame, start, end) -> DataFrame:
    """Final session versions with ``session_date`` in ``[start, end]``.

    The day filter comes first so that it prunes partitions; all versions of a
    session carry the same ``session_date`` (it is the session's own day), so
    filtering before choosing versions gives the same rows as after.
    """
    return final_sessions(in_range(sessions, start, end))


def _month() -> Column:
    return month_label("session_date").alias("month")


# R1 ----------------------------------------------------------------------------

MONTHLY_TRAFFIC_FIELDS = ("totals.visits", "totals.pageviews", "totals.transactions")


def monthly_traffic(sessions: DataFrame, start="2017-01-01", end="2017-03-31") -> DataFrame:
    """Visits, page views and transactions per month, ascending by month.

    Sums skip NULLs; a month whose values are all NULL reports NULL, not 0.
    """
    return (
        final_in_range(sessions, start, end)
        .groupBy(_month())
        .agg(
            F.sum("totals.visits").alias("visits"),
            F.sum("totals.pageviews").alias("pageviews"),
            F.sum("totals.transactions").alias("transactions"),
        )
        .orderBy("month")
    )


def weekly_traffic(sessions: DataFrame, start="2017-01-01", end="2017-03-31") -> DataFrame:
    """Visits, page views and transactions per Monday-based week (``yyyyWW``), ascending by week.

    The same totals as ``monthly_traffic``, labelled with the week convention
    of the weekly revenue report, so weekly reviews line up with it. A week
    that spans the start or end of the range counts only its days inside it.
    """
    return (
        final_in_range(sessions, start, end)
        .groupBy(week_label("session_date").alias("week"))
        .agg(
            F.sum("totals.visits").alias("visits"),
            F.sum("totals.pageviews").alias("pageviews"),
            F.sum("totals.transactions").alias("transactions"),
        )
        .orderBy("week")
    )


# R2 ----------------------------------------------------------------------------

BOUNCE_RATE_FIELDS = ("trafficSource.source", "totals.visits", "totals.bounces")


def bounce_rate_by_source(sessions: DataFrame, start="2017-07-01", end="2017-07-31") -> DataFrame:
    """Visits, bounces and bounce rate per traffic source (as stored; NULL is a source).

    A bounce is a session whose ``totals.bounces`` is not NULL (a stored 0 counts).
    The rate divides by summed visits, not sessions.
    """
    return (
        final_in_range(sessions, start, end)
        .groupBy(F.col("trafficSource.source").alias("source"))
        .agg(
            F.sum("totals.visits").alias("total_visit"),
            F.count("totals.bounces").alias("total_num_of_bounce"),
        )
        .withColumn("bounce_rate", rounded_percent("total_num_of_bounce", "total_visit"))
        .orderBy(F.col("total_visit").desc_nulls_last(), F.col("source").asc())
    )


# R3 ----------------------------------------------------------------------------

REVENUE_BY_SOURCE_FIELDS = ("trafficSource.source", "hits.product.productRevenue")


def revenue_by_source(sessions: DataFrame, start="2017-06-01", end="2017-06-30") -> DataFrame:
    """Paid product revenue per source, per month and per Monday-based week, in currency units.

    Each session is reduced to its source and paid revenue before versions are
    chosen. Both period families come from one pass: each paying session is
    tagged with its month and its week label, and one aggregation keyed on
    ``(time_type, time, source)`` sums them, with map-side partial sums.
    """
    s = final_summaries(
        sessions,
        start,
        end,
        F.col("trafficSource.source").alias("source"),
        sum_products(lambda h, p: p["productRevenue"], paid).alias("revenue_micros"),
    ).where(F.col("revenue_micros").isNotNull())
    periods = F.array(
        F.struct(F.lit("month").alias("time_type"), month_label("session_date").alias("time")),
        F.struct(F.lit("week").alias("time_type"), week_label("session_date").alias("time")),
    )
    return (
        s.select(F.inline(periods), "source", "revenue_micros")
        .groupBy("time_type", "time", "source")
        .agg(micros_to_units(F.sum("revenue_micros")).alias("revenue"))
    )


# R4 to R6 ---------------------------------------------------------------------

PURCHASER_FIELDS = (
    "totals.visits",
    "totals.pageviews",
    "totals.transactions",
    "hits.product.productRevenue",
)
GRAINS = ("product", "session")


def _side_averages(tagged: DataFrame, value: str, sides: tuple[str, ...]) -> DataFrame:
    """Per month and side: sum of ``value`` / distinct visitors among the side's sessions.

    Values are first summed per (month, side, visitor), a map-side combinable
    aggregation, so a visitor holding a large share of all sessions arrives at
    the shuffle as one row per map task. The second aggregation counts those
    visitor rows per month, which is the exact distinct count.
    """
    per_visitor = tagged.groupBy("month", "side", "fullVisitorId").agg(F.sum(value).alias("v"))
    aggs = []
    for side in sides:
        on_side = F.col("side") == F.lit(side)
        aggs.append(F.sum(F.when(on_side, F.col("v"))).alias(f"{side}_sum"))
        aggs.append(F.count(F.when(on_side, F.lit(1))).alias(f"{side}_visitors"))
    return per_visitor.groupBy("month").agg(*aggs)


def purchaser_sessions(sessions: DataFrame, start, end, grain: str) -> DataFrame:
    """Final sessions tagged ``side`` = ``buyer`` / ``other`` with their ``weight``.

    A buyer session has ``transactions >= 1`` and paid product rows; an other
    session has NULL transactions and unpaid product rows. With
    ``grain="product"`` a session weighs as many as its qualifying product rows
    (it counts once per row, like the unnested original); with
    ``grain="session"`` it weighs 1. Sessions on neither side are dropped.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    s = final_summaries(
        sessions,
        start,
        end,
        "fullVisitorId",
        F.col("totals.visits").alias("visits"),
        F.col("totals.pageviews").alias("pageviews"),
        F.col("totals.transactions").alias("transactions"),
        count_products(paid).alias("paid_rows"),
        count_products(unpaid).alias("unpaid_rows"),
        sum_products(lambda h, p: p["productRevenue"], paid).alias("revenue_micros"),
    )
    buyer = (F.col("transactions") >= 1) & (F.col("paid_rows") > 0)
    other = F.col("transactions").isNull() & (F.col("unpaid_rows") > 0)
    rows = F.when(buyer, F.col("paid_rows")).otherwise(F.col("unpaid_rows"))
    return s.select(
        _month(),
        "fullVisitorId",
        "visits",
        "pageviews",
        "transactions",
        "revenue_micros",
        F.when(buyer, F.lit("buyer")).when(other, F.lit("other")).alias("side"),
        (rows if grain == "product" else F.lit(1).cast("long")).alias("weight"),
    ).where(F.col("side").isNotNull())


def pageviews_by_purchaser_type(
    sessions: DataFrame, start="2017-06-01", end="2017-07-31", grain: str = "product"
) -> DataFrame:
    """Average page views per visitor, purchasers against non-purchasers, per month.

    Each side is the sum of the sessions' page views (times their weight, see
    ``purchaser_sessions``) over the distinct visitors on that side. Months
    without purchasers are absent; the non-purchaser column is NULL when a
    month has none. NULL page views are skipped.
    """
    tagged = purchaser_sessions(sessions, start, end, grain).withColumn(
        "value", F.col("pageviews") * F.col("weight")
    )
    return (
        _side_averages(tagged, "value", ("buyer", "other"))
        .where(F.col("buyer_visitors") > 0)
        .select(
            "month",
            ratio("buyer_sum", "buyer_visitors").alias("avg_pageviews_purchase"),
            ratio("other_sum", "other_visitors").alias("avg_pageviews_non_purchase"),
        )
    )


def transactions_per_purchaser(
    sessions: DataFrame, start="2017-07-01", end="2017-07-31", grain: str = "product"
) -> DataFrame:
    """Average transactions per purchasing visitor, per month.

    ``grain="product"`` adds a session's transactions once per paid product row;
    ``grain="session"`` once per purchasing session.
    """
    tagged = (
        purchaser_sessions(sessions, start, end, grain)
        .where(F.col("side") == "buyer")
        .withColumn("value", F.col("transactions") * F.col("weight"))
    )
    return (
        _side_averages(tagged, "value", ("buyer",))
        .where(F.col("buyer_visitors") > 0)
        .select("month", ratio("buyer_sum", "buyer_visitors").alias("avg_total_transactions_per_user"))
    )


def average_purchase_revenue(
    sessions: DataFrame, start="2017-07-01", end="2017-07-31", grain: str = "product"
) -> DataFrame:
    """Mean paid revenue in currency units, rounded to cents, per month.

    ``grain="product"`` divides summed paid revenue by the number of paid product
    rows whose session has non-NULL visits (per row, whatever the column name
    says); ``grain="session"`` divides the purchasing sessions' paid revenue by
    the number of those sessions with non-NULL visits. NULL when that count is 0.
    """
    buyers = purchaser_sessions(sessions, start, end, grain).where(F.col("side") == "buyer")
    return (
        buyers.groupBy("month")
        .agg(
            F.sum("revenue_micros").alias("revenue_micros"),
            F.coalesce(F.sum(F.when(F.col("visits").isNotNull(), F.col("weight"))), F.lit(0)).alias("n"),
        )
        .select("month", rounded_units_per("revenue_micros", "n").alias("avg_revenue_per_user"))
    )


# R7 ----------------------------------------------------------------------------

CO_PURCHASE_FIELDS = (
    "hits.product.v2ProductName",
    "hits.product.productQuantity",
    "hits.product.productRevenue",
)


def paid_items(sessions: DataFrame, start, end) -> DataFrame:
    """``(fullVisitorId, name, quantity)`` rows, one per paid product row of the final sessions.

    Each session carries only its paid products (name and quantity) through
    the shuffle that picks final versions.
    """
    s = final_summaries(
        sessions,
        start,
        end,
        collect_products(
            paid, {"name": lambda h, p: p["v2ProductName"], "quantity": lambda h, p: p["productQuantity"]}
        ).alias("items"),
    )
    return s.select("fullVisitorId", F.inline("items"))


def _paid_quantities_per_visitor(sessions: DataFrame, start, end) -> DataFrame:
    """``(fullVisitorId, name, quantity)`` summed over each visitor's paid rows.

    Summing before any join bounds what a single heavy visitor contributes to
    the number of distinct product names it bought.
    """
    return paid_items(sessions, start, end).groupBy("fullVisitorId", "name").agg(F.sum("quantity").alias("quantity"))


def product_buyers(sessions: DataFrame, anchor: str, start="2017-07-01", end="2017-07-31") -> DataFrame:
    """Distinct visitors with a paid product row named exactly ``anchor`` (revenue 0 counts)."""
    bought = F.lit(anchor)
    s = final_summaries(
        sessions, start, end, any_product(lambda h, p: paid(h, p) & (p["v2ProductName"] == bought)).alias("bought")
    )
    return s.where(F.col("bought")).select(F.col("fullVisitorId").alias("visitor_id")).distinct()


def co_purchased_products(
    sessions: DataFrame, anchor: str, start="2017-07-01", end="2017-07-31", include_anchor: bool = True
) -> DataFrame:
    """Quantities of every product bought (paid rows, any session in range) by the anchor's buyers.

    The anchor itself is included by default, as in the original report;
    ``include_anchor=False`` drops its row but keeps the NULL-name row. The
    buyers set is joined back with a semi join and no broadcast hint: its size
    is not bounded, so adaptive execution picks broadcast only when the measured
    side is small.
    """
    per_visitor = _paid_quantities_per_visitor(sessions, start, end)
    buyers = per_visitor.where(F.col("name") == F.lit(anchor)).select("fullVisitorId")
    result = (
        per_visitor.join(buyers, "fullVisitorId", "left_semi")
        .groupBy(F.col("name").alias("other_purchased_products"))
        .agg(F.sum("quantity").alias("quantity"))
    )
    if not include_anchor:
        result = result.where(~F.col("other_purchased_products").eqNullSafe(F.lit(anchor)))
    return result


def co_purchased_products_all_anchors(sessions: DataFrame, start="2017-07-01", end="2017-07-31") -> DataFrame:
    """``co_purchased_products`` for every non-NULL product name at once.

    Each visitor's paid quantities are first summed per name. The pairs of a
    visitor's names are then built in cells (``shoplens.operators.pairs``), so
    one who bought very many products is spread over many tasks.
    """
    # A struct holds the name, so that products without one take part in pairs too.
    bought = _paid_quantities_per_visitor(sessions, start, end).select("fullVisitorId", F.struct("name").alias("item"), "quantity")
    others = pairs_within(bought, "fullVisitorId", "item", "quantity").select(
        F.col("left.name").alias("anchor"), F.col("right.name").alias("product"), F.col("right_value").alias("quantity")
    )
    itself = bought.select(F.col("item.name").alias("anchor"), F.col("item.name").alias("product"), "quantity")
    return (
        others.unionByName(itself)
        .where(F.col("anchor").isNotNull())
        .groupBy("anchor", "product")
        .agg(F.sum("quantity").alias("quantity"))
    )


# R8 ----------------------------------------------------------------------------

FUNNEL_FIELDS = (
    "hits.eCommerceAction.action_type",
    "hits.product.v2ProductName",
    "hits.product.productRevenue",
)


def _action_of(h: Column) -> Column:
    return h["eCommerceAction"]["action_type"]


def _named(p: Column) -> Column:
    return p["v2ProductName"].isNotNull()


def funnel_summary() -> list[Column]:
    """Per-session counts of named view, cart and paid purchase product rows, and of all funnel rows."""
    named = _named
    return [
        count_products(lambda h, p: (_action_of(h) == PRODUCT_VIEW) & named(p)).alias("views"),
        count_products(lambda h, p: (_action_of(h) == ADD_TO_CART) & named(p)).alias("carts"),
        count_products(lambda h, p: (_action_of(h) == PURCHASE) & paid(h, p) & named(p)).alias("purchases"),
        count_products(lambda h, p: _action_of(h).isin(PRODUCT_VIEW, ADD_TO_CART, PURCHASE)).alias("funnel_rows"),
    ]


def funnel_counts() -> list[Column]:
    """Aggregates over session funnel summaries: views, carts, purchases and all funnel rows."""
    return [
        F.sum("views").alias("num_product_view"),
        F.sum("carts").alias("num_add_to_cart"),
        F.sum("purchases").alias("num_purchase"),
        F.sum("funnel_rows").alias("funnel_rows"),
    ]


def with_funnel_rates(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.where(F.col("funnel_rows") > 0).select(
        *keys,
        "num_product_view",
        "num_add_to_cart",
        "num_purchase",
        rounded_percent("num_add_to_cart", "num_product_view").alias("add_to_cart_rate"),
        rounded_percent("num_purchase", "num_product_view").alias("purchase_rate"),
    )


def conversion_funnel(sessions: DataFrame, start="2017-01-01", end="2017-03-31") -> DataFrame:
    """Monthly product views, add-to-carts and purchases, with rates as percentages of views.

    Counts are product rows: a view of a hit with two named products counts
    twice. No visitor is followed and no order of steps is enforced, so a rate
    can exceed 100. Months without any product row of the three actions are
    absent.
    """
    s = final_summaries(sessions, start, end, *funnel_summary())
    counts = s.groupBy(_month()).agg(*funnel_counts())
    return with_funnel_rates(counts, ["month"]).orderBy("month")


# Period labels -----------------------------------------------------------------


def period_keys(sessions: DataFrame) -> DataFrame:
    """One row per reporting day present: ``date`` (yyyyMMdd), ``month`` and Monday-based ``week``."""
    days = sessions.select("session_date").distinct()
    return days.select(
        day_label("session_date").alias("date"),
        month_label("session_date").alias("month"),
        week_label("session_date").alias("week"),
    )
