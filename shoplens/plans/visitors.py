"""Visitor-level reports: lifetime value, cohorts, repeat purchases, attribution and RFM scores.

Work per visitor is kept bounded: visitor-level windows run over one row per
(visitor, day) or (visitor, month), never over raw sessions, and the
attribution windows are cut by 30-day periods so that a visitor with a very
large number of sessions is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import micros_to_units, month_label, ratio
from shoplens.operators.ranks import rows_below
from shoplens.operators.storage import shared_dir
from shoplens.operators.versions import final_sessions

LIFETIME_FIELDS = ("totals.transactions", "totals.transactionRevenue", "totals.pageviews")


def _purchase() -> F.Column:
    return F.col("totals.transactions") >= 1


def visitor_lifetime_value(sessions: DataFrame) -> DataFrame:
    """Per visitor over the whole table: sessions, purchase sessions, transactions, revenue, first and last day, page views."""
    return (
        final_sessions(sessions)
        .groupBy(F.col("fullVisitorId").alias("visitor_id"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count(F.when(_purchase(), F.lit(1))).alias("purchase_sessions"),
            F.sum("totals.transactions").alias("transactions"),
            micros_to_units(F.sum("totals.transactionRevenue")).alias("revenue"),
            F.min("session_date").alias("first_date"),
            F.max("session_date").alias("last_date"),
            F.sum("totals.pageviews").alias("pageviews"),
        )
    )


def first_visit_cohort_retention(sessions: DataFrame) -> DataFrame:
    """Visitors grouped by month of first visit, and how many are active in each later calendar month."""
    months = final_sessions(sessions).select(
        "fullVisitorId", F.trunc("session_date", "month").alias("m")
    ).distinct()
    first = F.min("m").over(Window.partitionBy("fullVisitorId"))
    since = (
        months.withColumn("c", first)
        .select(
            month_label("c").alias("cohort"),
            F.months_between("m", "c").cast("int").alias("months_since"),
        )
        .groupBy("cohort", "months_since")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return since.select(
        "cohort",
        "months_since",
        size.alias("cohort_size"),
        "active",
        ratio(F.col("active"), size).alias("retention"),
    )


def repeat_purchase_rate(sessions: DataFrame, within_days: int = 90) -> DataFrame:
    """Per month of first purchase: buyers, and those buying again 1 to ``within_days`` days later."""
    days = final_sessions(sessions).where(_purchase()).select("fullVisitorId", "session_date").distinct()
    order = Window.partitionBy("fullVisitorId").orderBy("session_date")
    firsts = days.select(
        "fullVisitorId",
        "session_date",
        F.row_number().over(order).alias("k"),
        F.lead("session_date").over(order).alias("next_day"),
    ).where(F.col("k") == 1)
    repeat = F.col("next_day").isNotNull() & (F.datediff("next_day", "session_date") <= within_days)
    return (
        firsts.groupBy(month_label("session_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("buyers"), F.count(F.when(repeat, F.lit(1))).alias("repeat_buyers"))
        .withColumn("repeat_rate", ratio("repeat_buyers", "buyers"))
    )


TIME_TO_PURCHASE_FIELDS = ("visitStartTime", "totals.transactions")


def time_to_first_purchase(sessions: DataFrame) -> DataFrame:
    """Per buyer: first visit and first purchase start times, sessions before the purchase, and whole days between.

    Sessions are ordered within (visitor, day); one row per day then carries
    the number of earlier sessions across days.
    """
    day = F.floor(F.col("visitStartTime") / F.lit(86400))
    s = final_sessions(sessions).select(
        "fullVisitorId", F.col("visitStartTime").alias("start"), _purchase().alias("buy"), day.alias("day")
    )
    same_day = Window.partitionBy("fullVisitorId", "day").orderBy("start").rangeBetween(Window.unboundedPreceding, -1)
    days = (
        s.withColumn("earlier", F.count(F.lit(1)).over(same_day))
        .groupBy("fullVisitorId", "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("start").alias("first_visit"),
            F.min(F.when(F.col("buy"), F.struct("start", "earlier"))).alias("purchase"),
        )
    )
    previous_days = Window.partitionBy("fullVisitorId").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(previous_days), F.lit(0)) + F.col("purchase.earlier")
    return (
        days.withColumn("before", before)
        .groupBy(F.col("fullVisitorId").alias("visitor_id"))
        .agg(
            F.min("first_visit").alias("first_visit"),
            F.min("purchase.start").alias("first_purchase"),
            F.min("before").alias("sessions_before"),
        )
        .where(F.col("first_purchase").isNotNull())
        .withColumn("days", F.floor((F.col("first_purchase") - F.col("first_visit")) / F.lit(86400)).cast("long"))
    )


ATTRIBUTION_FIELDS = ("visitStartTime", "trafficSource.source", "totals.transactionRevenue")
DIRECT = "(direct)"


def first_last_touch_attribution(sessions: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Credit each purchase session's revenue to a first-touch and a last-touch traffic source.

    The touch window of a purchase is the visitor's sessions starting in
    ``[purchase start - lookback, purchase start]``. First touch: the window's
    earliest session. Last touch: the latest session before the purchase
    whose source is not ``(direct)``, else the purchase itself.
    Of sessions that start together, the one with the smaller visitId counts.

    Sessions are partitioned by (visitor, lookback period) and copied into the
    neighbouring periods, so every purchase finds its whole window in one
    partition while a heavy visitor's history is split across many. Both
    touches are running values over sorted sessions, so the work grows with
    their number: each purchase puts a mark at the start of its window, and
    read backwards, the session last seen at the mark is the first touch.
    """
    span = lookback_days * 86400
    s = final_sessions(sessions).select(
        "fullVisitorId",
        "visitId",
        F.col("visitStartTime").alias("start"),
        F.col("trafficSource.source").alias("source"),
        F.col("totals.transactionRevenue").alias("revenue"),
    )
    period = F.floor(F.col("start") / F.lit(span))
    copied = s.select("*", F.explode(F.array(period - 1, period, period + 1)).alias("period"))
    own = F.col("period") == period
    purchase = own & F.col("revenue").isNotNull()

    marks = copied.where(purchase).select(
        "fullVisitorId", "visitId", (F.col("start") - span).alias("start"), F.lit(None).cast("string").alias("source"), "revenue",
        (F.col("period") - 1).alias("period"), F.lit(True).alias("mark"),
    )
    backwards = Window.partitionBy("fullVisitorId", "period").orderBy(F.desc("start"), "mark", F.desc("visitId"))
    touch = F.last(F.when(~F.col("mark"), F.struct("source")), ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    first = (
        copied.withColumn("mark", F.lit(False))
        .unionByName(marks)
        .select("mark", touch.alias("touch"), "revenue")
        .where("mark")
        .select(F.lit("first").alias("model"), F.col("touch.source").alias("source"), "revenue")
    )

    eligible = F.col("source").isNull() | (F.col("source") != F.lit(DIRECT))
    by_start = Window.partitionBy("fullVisitorId", "period").orderBy("start")
    earlier = F.max(F.when(eligible, F.struct("start", -F.col("visitId"), "source"))).over(by_start.rangeBetween(Window.unboundedPreceding, -1))
    together = F.min(F.when(eligible, F.struct("visitId", "start", "source"))).over(by_start.rangeBetween(0, 0))
    touched = lambda session: F.struct(session["start"].alias("start"), session["source"].alias("source"))
    latest = F.when(together["visitId"] < F.col("visitId"), touched(together)).when(earlier.isNotNull(), touched(earlier))
    in_window = F.col("prior.start") >= F.col("start") - span
    last = (
        copied.select("*", latest.alias("prior"))
        .where(purchase)
        .select(F.lit("last").alias("model"), F.when(in_window, F.col("prior.source")).otherwise(F.col("source")).alias("source"), "revenue")
    )
    credited = first.unionByName(last)
    return credited.groupBy("model", "source").agg(
        F.count(F.lit(1)).alias("purchases"), micros_to_units(F.sum("revenue")).alias("revenue")
    )


RFM_FIELDS = ("totals.transactions", "totals.transactionRevenue")


def _score_steps(buyers: DataFrame, metric: str) -> list:
    """The smallest values of ``metric`` that score 2, 3, 4 and 5; None where no buyer scores as much."""
    ranked = rows_below(buyers.select(metric), metric)
    reached = [F.min(F.when(5 * F.col("below") >= k * F.col("total"), F.col(metric))) for k in range(1, 5)]
    return list(ranked.agg(*reached).first())


def _score(metric: str, steps: list) -> Column:
    return sum((F.when(F.col(metric) >= F.lit(v), 1).otherwise(0) for v in steps if v is not None), F.lit(1)).cast("int")


def visitor_rfm_scores(sessions: DataFrame) -> DataFrame:
    """Score each buyer 1-5 on recency, frequency and monetary value of purchase sessions.

    A score is ``1 + floor(5 r)`` capped at 5, where ``r`` is the fraction of
    buyers with a strictly worse value (longer since the last purchase, fewer
    purchase sessions, less revenue). Ranks are exact and computed without a
    single-task global sort (see ``shoplens.operators.ranks``). Only the four
    values at which each score rises are read back, so buyers are scored row by
    row, however many share a value.
    """
    shared_dir(sessions.sparkSession)
    # One scalar: the last reporting day of the table (every version of a session has its day).
    last_day = sessions.agg(F.max("session_date")).first()[0]
    buyers = (
        final_sessions(sessions)
        .where(_purchase())
        .groupBy("fullVisitorId")
        .agg(
            F.max("session_date").alias("last_purchase"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("totals.transactionRevenue"), F.lit(0)).alias("micros"),
        )
        .withColumn("recency_days", F.datediff(F.lit(last_day), "last_purchase"))
        .withColumn("neg_recency", -F.col("recency_days"))
        .checkpoint()  # one row per buyer, ranked three times and then scored
    )
    score = {metric: _score(metric, _score_steps(buyers, metric)) for metric in ("neg_recency", "frequency", "micros")}
    return buyers.select(
        F.col("fullVisitorId").alias("visitor_id"),
        "recency_days",
        "frequency",
        micros_to_units("micros").alias("monetary"),
        score["neg_recency"].alias("r_score"),
        score["frequency"].alias("f_score"),
        score["micros"].alias("m_score"),
    )
