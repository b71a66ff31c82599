"""Why rates change, what buyers saw before they paid, and how long they take to come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import month_label, rounded_percent
from shoplens.operators.flatten import explode_hits, explode_products
from shoplens.operators.versions import final_sessions

CONVERSION_FIELDS = ("channelGrouping", "totals.transactions")


def conversion_change_drivers(sessions: DataFrame) -> DataFrame:
    """Each month's change in conversion rate, split by channel into an effect of the mix and one of the rates.

    ``mix_effect`` is the change of a channel's share of sessions times the mean of its two rates, ``rate_effect`` the change of
    its rate times the mean of its two shares. Over all channels they add up to the change of the overall rate. A channel
    missing in one of the months has share 0 there and the other month's rate. Only months whose predecessor has sessions appear.
    """
    converts = F.coalesce(F.col("totals.transactions") >= 1, F.lit(False)).cast("long")
    first = F.trunc("session_date", "month")
    counts = (
        final_sessions(sessions)
        .select(first.alias("month"), F.col("channelGrouping").alias("channel"), converts.alias("converts"))
        .groupBy("month", "channel")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("converts").alias("conversions"))
        .withColumn("share", F.col("sessions") / F.sum("sessions").over(Window.partitionBy("month")))
        .withColumn("rate", 100 * F.col("conversions") / F.col("sessions"))
    )
    # one row for each month and channel from here on
    now = counts.select("month", "channel", "sessions", "conversions", "share", "rate")
    before = counts.select(F.add_months("month", 1).alias("next"), F.col("channel").alias("old_channel"), F.col("share").alias("old_share"), F.col("rate").alias("old_rate"))
    both = now.join(before, (F.col("month") == F.col("next")) & F.col("channel").eqNullSafe(F.col("old_channel")), "full")
    both = both.withColumn("channel", F.when(F.col("month").isNull(), F.col("old_channel")).otherwise(F.col("channel"))).withColumn("month", F.coalesce("month", "next"))
    month = Window.partitionBy("month")
    both = both.withColumn("months", F.least(F.count("share").over(month), F.count("old_share").over(month))).where("months > 0")
    share, old_share = F.coalesce("share", F.lit(0.0)), F.coalesce("old_share", F.lit(0.0))
    rate, old_rate = F.coalesce("rate", "old_rate"), F.coalesce("old_rate", "rate")
    return both.select(
        month_label("month").alias("month"),
        "channel",
        F.coalesce("sessions", F.lit(0)).alias("sessions"),
        rounded_percent("conversions", "sessions", scale=4).alias("conversion_rate"),
        F.round((share - old_share) * (rate + old_rate) / 2, 4).alias("mix_effect"),
        F.round((rate - old_rate) * (share + old_share) / 2, 4).alias("rate_effect"),
    )


PRICE_FIELDS = ("visitStartTime", "hits.time", "hits.eCommerceAction.action_type", "hits.product.productSKU", "hits.product.productPrice", "hits.product.productRevenue")

#: The SKU that the shop reports for unknown products.
UNKNOWN_SKU = "(not set)"


def price_seen_before_purchase(sessions: DataFrame) -> DataFrame:
    """Each paid product row beside the visitor's latest earlier view of the same SKU.

    Returns ``visitor_id, purchased_at, product_sku, paid_price, viewed_at, seen_price, price_change``. Of several views at
    the same moment the lowest known price counts. Rows without an earlier view, and of unknown products, have no seen price.

    Views and purchases are combined to one row for each moment before they are put in order, and the order runs within a visitor
    and SKU, so a very busy visitor is spread over as many groups as products.
    """
    rows = explode_products(explode_hits(final_sessions(sessions)))
    moment = F.timestamp_millis(F.col("visitStartTime") * 1000 + F.coalesce("hit.time", F.lit(0)))
    sku = F.col("product.productSKU")
    rows = rows.select(
        F.col("fullVisitorId").alias("visitor_id"),
        moment.alias("at"),
        sku.alias("product_sku"),
        F.col("product.productPrice").alias("price"),
        (F.coalesce(F.col("hit.eCommerceAction.action_type") == "2", F.lit(False))).alias("viewed"),
        F.col("product.productRevenue").isNotNull().alias("paid"),
    ).where("viewed or paid")
    known = F.coalesce(F.col("product_sku") != UNKNOWN_SKU, F.lit(False))
    moments = rows.where(known).groupBy("visitor_id", "product_sku", "at").agg(
        F.max("viewed").alias("viewed"), F.min(F.when(F.col("viewed"), F.col("price"))).alias("seen"), F.collect_list(F.when(F.col("paid"), F.struct("price"))).alias("paid")
    )
    earlier = Window.partitionBy("visitor_id", "product_sku").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    view = F.last(F.when(F.col("viewed"), F.struct("at", "seen")), ignorenulls=True).over(earlier)
    matched = moments.withColumn("view", view).where(F.size("paid") > 0)
    columns = ["visitor_id", F.col("at").alias("purchased_at"), "product_sku"]
    matched = matched.select(*columns, F.explode("paid.price").alias("paid_price"), F.col("view.at").alias("viewed_at"), F.col("view.seen").alias("seen_price"))
    unknown = rows.where(~known & F.col("paid")).select(
        *columns, F.col("price").alias("paid_price"), F.lit(None).cast("timestamp").alias("viewed_at"), F.lit(None).cast("long").alias("seen_price")
    )
    return matched.union(unknown).withColumn("price_change", F.col("paid_price") - F.col("seen_price"))


def repurchase_survival_curve(sessions: DataFrame) -> DataFrame:
    """Share of buyers who have not bought again after so many days, by the Kaplan-Meier estimate.

    A buyer with one purchase session waits until the last day of all sessions and then leaves the count unfinished, instead of
    being taken for one who never returns. One row per number of ``days`` after which someone bought again.
    """
    buys = F.coalesce(F.col("totals.transactions") >= 1, F.lit(False)).cast("long")
    days = final_sessions(sessions).groupBy("fullVisitorId", "session_date").agg(F.sum(buys).alias("purchases"))
    bought = F.sort_array(F.collect_list(F.when(F.col("purchases") > 0, F.struct("session_date", "purchases"))))
    visitors = days.groupBy("fullVisitorId").agg(bought.alias("bought"), F.max("session_date").alias("last"))
    first, second = F.get("bought", F.lit(0)), F.get("bought", F.lit(1))
    again = F.when(first["purchases"] > 1, first["session_date"]).otherwise(second["session_date"])
    pairs = visitors.groupBy(first["session_date"].alias("first"), again.alias("again")).agg(F.count(F.lit(1)).alias("visitors"), F.max("last").alias("last"))
    # one row for each pair of days from here on
    everything = Window.partitionBy(F.lit(1))
    waits = pairs.withColumn("last", F.max("last").over(everything)).where("first is not null")
    waits = waits.groupBy(F.datediff(F.coalesce("again", "last"), "first").cast("long").alias("days")).agg(
        F.sum("visitors").alias("visitors"), F.sum(F.when(F.col("again").isNotNull(), F.col("visitors")).otherwise(0)).alias("repurchased")
    )
    curve = waits.withColumn("at_risk", F.sum("visitors").over(everything.orderBy(F.desc("days")))).where("repurchased > 0")
    left = F.collect_list(1 - F.col("repurchased") / F.col("at_risk")).over(everything.orderBy("days"))
    return curve.select("days", "at_risk", "repurchased", F.aggregate(left, F.lit(1.0), lambda a, b: a * b).alias("still_waiting"))
