"""Unnesting sessions into hit rows and product rows.

A session holds an array of hits and each hit an array of products. Reports
work on three grains: session, hit (session x hit) and product row (session x
hit x product). ``explode`` drops a row whose array is NULL or empty, which is
the lateral-unnest meaning the reports rely on: a session without hits has no
hit rows, and a hit without products has no product rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_hits(sessions: DataFrame) -> DataFrame:
    """Session columns plus one ``hit`` struct per element of ``hits``."""
    cols = [c for c in sessions.columns if c != "hits"]
    return sessions.select(*cols, F.explode("hits").alias("hit"))


def explode_products(hits: DataFrame) -> DataFrame:
    """Hit-grain rows plus one ``product`` struct per element of ``hit.product``."""
    return hits.select("*", F.explode("hit.product").alias("product"))


def hit_rows(sessions: DataFrame) -> DataFrame:
    """Flat hit rows: ``visitor_id, visit_id, date, hit_number, action_type, hit_type``."""
    return explode_hits(sessions).select(
        F.col("fullVisitorId").alias("visitor_id"),
        F.col("visitId").alias("visit_id"),
        F.col("date"),
        F.col("hit.hitNumber").alias("hit_number"),
        F.col("hit.eCommerceAction.action_type").alias("action_type"),
        F.col("hit.type").alias("hit_type"),
    )


HIT_ROW_FIELDS = ("date", "hits.hitNumber", "hits.eCommerceAction.action_type", "hits.type")


def product_rows(sessions: DataFrame) -> DataFrame:
    """Flat product rows with product fields unchanged (no trimming or case change)."""
    return explode_products(explode_hits(sessions)).select(
        F.col("fullVisitorId").alias("visitor_id"),
        F.col("visitId").alias("visit_id"),
        F.col("date"),
        F.col("hit.hitNumber").alias("hit_number"),
        F.col("hit.eCommerceAction.action_type").alias("action_type"),
        F.col("product.productSKU").alias("product_sku"),
        F.col("product.v2ProductName").alias("product_name"),
        F.col("product.productQuantity").alias("quantity"),
        F.col("product.productRevenue").alias("revenue_micros"),
    )


PRODUCT_ROW_FIELDS = (
    "date",
    "hits.hitNumber",
    "hits.eCommerceAction.action_type",
    "hits.product.productSKU",
    "hits.product.v2ProductName",
    "hits.product.productQuantity",
    "hits.product.productRevenue",
)
