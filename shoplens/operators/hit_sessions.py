"""Building nested sessions from the flat hit log: the reverse of unnesting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import day_label
from shoplens.operators.hit_log import first_received, utc_day, visit_starts

#: The reporting time zone is this many hours behind UTC.
REPORTING_HOURS = 8


def nested_sessions(hits: DataFrame) -> DataFrame:
    """One row per visit of the raw hit log, nested as in the session export.

    A client's session starts at its first hit and after a gap of more than 30 minutes. Its id is its start in
    seconds, which is unique for a client because of that gap. Each hit holds one product if a SKU or a name is set on it, else none.
    Fields of the export that the log cannot tell are left out; readers get them as NULL.
    """
    hits = visit_starts(first_received(hits))
    start = F.unix_micros("visit_start")
    product = F.struct(
        F.col("product_sku").alias("productSKU"),
        F.col("product_name").alias("v2ProductName"),
        F.col("price_micros").alias("productPrice"),
        F.col("quantity").alias("productQuantity"),
        F.col("revenue_micros").alias("productRevenue"),
    )
    hit = F.struct(
        "hit_ts",  # orders the hits, with the id for those of the same time
        "hit_uuid",
        F.floor((F.unix_micros("hit_ts") - start) / 1000).alias("time"),
        F.col("hit_type").alias("type"),
        F.struct(F.col("page_path").alias("pagePath")).alias("page"),
        F.struct("action_type").alias("eCommerceAction"),
        F.struct(F.col("transaction_id").alias("transactionId"), F.col("revenue_micros").alias("transactionRevenue")).alias("transaction"),
        F.when(F.col("product_sku").isNotNull() | F.col("product_name").isNotNull(), F.array(product)).alias("product"),
        F.struct("source", "medium").alias("campaign"),
    )
    visits = hits.groupBy("client_id", "visit_start").agg(F.sort_array(F.collect_list(hit)).alias("hits"), F.max("received_at").alias("exported_at"))
    orders = F.size(F.array_distinct(F.array_compact("hits.transaction.transactionId")))
    revenue = F.filter("hits.transaction.transactionRevenue", lambda r: r.isNotNull())
    sourced = F.get(F.filter("hits.campaign", lambda c: c["source"].isNotNull()), F.lit(0))
    day = utc_day(F.col("visit_start") - F.expr(f"interval {REPORTING_HOURS} hours"))
    return visits.withColumn("session_date", day).select(
        F.col("client_id").alias("fullVisitorId"),
        F.floor(start / 1_000_000).alias("visitId"),
        F.floor(start / 1_000_000).alias("visitStartTime"),
        day_label("session_date").alias("date"),
        F.struct(
            F.lit(1).cast("long").alias("visits"),
            F.size("hits").cast("long").alias("hits"),
            F.size(F.filter("hits.type", lambda t: t == "PAGE")).cast("long").alias("pageviews"),
            F.when(orders > 0, orders.cast("long")).alias("transactions"),
            F.when(F.size(revenue) > 0, F.aggregate(revenue, F.lit(0).cast("long"), lambda a, b: a + b)).alias("transactionRevenue"),
        ).alias("totals"),
        sourced.alias("trafficSource"),
        F.transform("hits", lambda h, k: h.withField("hitNumber", (k + 1).cast("long")).dropFields("hit_ts", "hit_uuid", "campaign")).alias("hits"),
        "exported_at",
        "session_date",
    )
