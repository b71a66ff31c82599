"""Data-quality reports over the session export: rule checks, revenue reconciliation, late exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import day_label
from shoplens.operators.summaries import final_summaries

# Consistency rules checked on every stored row, in report order.
RULES = ("date_mismatch", "hits_missing", "hit_count", "ghost_transaction", "bounce_multi_hit")


def _has_paid_row() -> Column:
    return F.coalesce(
        F.exists("hits", lambda h: F.exists(h["product"], lambda p: p["productRevenue"].isNotNull())), F.lit(False)
    )


def rule_checks() -> dict[str, Column]:
    """For each rule, a predicate that is true on rows breaking it (NULL comparisons do not break a rule)."""
    no_hits = F.col("hits").isNull() | (F.size("hits") == 0)
    return {
        "date_mismatch": F.col("date") != day_label("session_date"),
        "hits_missing": no_hits & (F.col("totals.hits") > 0),
        "hit_count": F.col("hits").isNotNull() & (F.size("hits") != F.col("totals.hits")),
        "ghost_transaction": (F.col("totals.transactions") >= 1) & ~_has_paid_row(),
        "bounce_multi_hit": F.col("totals.bounces").isNotNull() & (F.col("totals.hits") > 1),
    }


def violations(sessions: DataFrame) -> DataFrame:
    """Every stored row breaking a rule, once per broken rule, with a ``rule`` column first."""
    checks = rule_checks()
    broken = F.filter(
        F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in RULES]), lambda r: r.isNotNull()
    )
    return sessions.select(F.explode(broken).alias("rule"), "*")


def validate_sessions(spark: SparkSession, sessions: DataFrame, quarantine_path: str) -> DataFrame:
    """Write rule-breaking rows with their rule to ``quarantine_path`` and count violations per rule.

    The quarantine table is written once (overwriting that folder) and the
    counts are read back from it, so they always describe what was written.
    All five rules are reported, with 0 where nothing broke them.
    """
    violations(sessions).hint("rebalance", "rule").write.mode("overwrite").partitionBy("rule").parquet(quarantine_path)
    written = spark.read.schema("rule string").parquet(quarantine_path).groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
    rules = spark.createDataFrame([(r,) for r in RULES], "rule string")
    return rules.join(written, "rule", "left").select("rule", F.coalesce("violations", F.lit(0)).alias("violations"))


RECONCILE_FIELDS = ("totals.transactionRevenue", "hits.product.productRevenue")


def _paid_revenue() -> Column:
    """Sum of non-NULL ``productRevenue`` over the session's product rows; NULL when it has none."""
    empty = F.lit(None).cast("long")

    def add(acc, value):
        return F.when(value.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast("long")) + value)

    return F.aggregate(
        "hits", empty, lambda acc, h: add(acc, F.aggregate(h["product"], empty, lambda a, p: add(a, p["productRevenue"])))
    )


def reconcile_session_revenue(sessions: DataFrame) -> DataFrame:
    """Final sessions whose stated transaction revenue differs from the sum of their paid product rows."""
    s = final_summaries(
        sessions, None, None, F.col("totals.transactionRevenue").alias("stated_revenue"), _paid_revenue().alias("paid_revenue")
    ).select("fullVisitorId", "visitId", "session_date", "stated_revenue", "paid_revenue")
    return s.where(~F.col("stated_revenue").eqNullSafe(F.col("paid_revenue"))).withColumn(
        "difference", F.col("stated_revenue") - F.col("paid_revenue")
    )


def late_export_report(sessions: DataFrame, allowed_hours: int = 48, day_end_utc_hour: int = 8) -> DataFrame:
    """Per reporting day: stored rows, rows exported more than ``allowed_hours`` after the day ended, and the largest delay.

    A reporting day ends at ``day_end_utc_hour`` UTC on the next calendar day
    (the shop reports in UTC-8). Delays are computed from epoch values, so the
    session time zone plays no part.
    """
    day_end_seconds = (F.unix_date("session_date").cast("long") + 1) * F.lit(86400) + F.lit(day_end_utc_hour * 3600)
    delay_hours = (F.unix_micros("exported_at") - day_end_seconds * F.lit(1_000_000)) / F.lit(3_600_000_000.0)
    return sessions.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay_hours > allowed_hours, F.lit(1))).alias("late_rows"),
        F.max(delay_hours).alias("max_delay_hours"),
    )
