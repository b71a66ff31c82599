"""Market-basket reports: product pairs, association rules and frequent itemsets over orders.

An order is a purchase hit (action '6') with a transaction id; its items are the
distinct SKUs of its paid product rows. Orders are reduced to distinct
(order, SKU) rows before anything else, so an order contributes at most
(items choose 2) pairs however many times its rows were repeated.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.pairs import pairs_within
from shoplens.operators.storage import shared_dir
from shoplens.operators.summaries import collect_products, final_summaries
from shoplens.plans.reports import PURCHASE

ORDER_FIELDS = (
    "hits.eCommerceAction.action_type",
    "hits.transaction.transactionId",
    "hits.product.productSKU",
    "hits.product.productRevenue",
)


def order_items(sessions: DataFrame) -> DataFrame:
    """Distinct ``(order, sku)`` rows of paid product rows on purchase hits with a transaction id."""
    def keep(h, p):
        return (
            (h["eCommerceAction"]["action_type"] == PURCHASE)
            & h["transaction"]["transactionId"].isNotNull()
            & p["productSKU"].isNotNull()
            & p["productRevenue"].isNotNull()
        )

    items = collect_products(
        keep, {"order": lambda h, p: h["transaction"]["transactionId"], "sku": lambda h, p: p["productSKU"]}
    )
    return final_summaries(sessions, None, None, items.alias("items")).select(F.inline("items")).distinct()


def _pairs(items: DataFrame) -> DataFrame:
    return (
        pairs_within(items, "order", "sku")
        .where(F.col("left") < F.col("right"))
        .groupBy(F.col("left").alias("sku_a"), F.col("right").alias("sku_b"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def basket_pairs(sessions: DataFrame) -> DataFrame:
    """Unordered SKU pairs (``sku_a < sku_b``) bought together, with the number of orders holding both."""
    return _pairs(order_items(sessions))


def association_rules(sessions: DataFrame, min_orders: int = 5) -> DataFrame:
    """Single-item rules A -> B, both directions, for pairs in at least ``min_orders`` orders.

    support = together / orders, confidence = together / orders with A,
    lift = confidence / (orders with B / orders).
    """
    # The compact (order, SKU) table feeds the order count, the item counts and
    # both sides of the pairs; it is written once instead of rescanning sessions.
    shared_dir(sessions.sparkSession)
    items = order_items(sessions).checkpoint()
    total = items.select("order").distinct().count()  # one number: the orders with an item
    per_item = items.groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    pairs = _pairs(items).where(F.col("orders") >= min_orders)
    both = pairs.select(F.col("sku_a").alias("antecedent"), F.col("sku_b").alias("consequent"), "orders").unionByName(
        pairs.select(F.col("sku_b").alias("antecedent"), F.col("sku_a").alias("consequent"), "orders")
    )
    ante = per_item.select(F.col("sku").alias("antecedent"), F.col("n").alias("n_ante"))
    cons = per_item.select(F.col("sku").alias("consequent"), F.col("n").alias("n_cons"))
    n = F.lit(float(total))
    return (
        both.join(ante, "antecedent")
        .join(cons, "consequent")
        .select(
            "antecedent",
            "consequent",
            "orders",
            (F.col("orders") / n).alias("support"),
            (F.col("orders") / F.col("n_ante")).alias("confidence"),
            ((F.col("orders") / F.col("n_ante")) / (F.col("n_cons") / n)).alias("lift"),
        )
    )


def frequent_itemsets(sessions: DataFrame, min_orders: int = 10) -> DataFrame:
    """Every set of SKUs contained in at least ``min_orders`` orders, found with Spark's parallel FP-growth.

    FP-growth grows itemsets from conditional trees partitioned by item, so it
    never lists all subsets of an order.
    """
    shared_dir(sessions.sparkSession)
    baskets = order_items(sessions).groupBy("order").agg(F.collect_list("sku").alias("items")).checkpoint()
    orders = baskets.count()  # one number: how many orders the support is relative to
    if orders == 0:
        return baskets.select(
            F.col("items").cast("array<string>").alias("items"), F.lit(0).alias("size"), F.lit(0).cast("long").alias("orders")
        ).limit(0)
    # Half an order below the threshold, so that rounding the support back to a count cannot lose the boundary.
    support = (min_orders - 0.5) / orders
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.size("items").alias("size"), F.col("freq").cast("long").alias("orders")
    )
