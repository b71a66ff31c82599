"""Monthly traffic as it was known at each later month end.

A session's export is valid from the first month end after it until the next version's. Instead of
recomputing all figures for every month end, each version adds its totals at the month end at which it became known, and
takes its predecessor's away; running sums over these changes give the figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import month_label
from shoplens.operators.hit_log import utc_day

FIELDS = ("totals.visits", "totals.pageviews", "totals.transactions")
TOTALS = ("visits", "pageviews", "transactions")


def _next_month(ts: str) -> Column:
    """The first day of the month after a time, in UTC."""
    return F.add_months(F.trunc(utc_day(ts), "month"), 1)


def restated_monthly_figures(sessions: DataFrame) -> DataFrame:
    """Per month and ``as_of``, the first day of a later month: sessions, visits, page views and transactions known then.

    Known are the latest versions exported before that day, 00:00 UTC. The last ``as_of`` is the first one
    after the latest export. A month appears at every ``as_of`` from the first at which a session of it was known.
    """
    totals = [F.col(f"totals.{c}").alias(c) for c in TOTALS]
    version = F.struct(month_label("session_date").alias("month"), *totals)
    known = sessions.groupBy("fullVisitorId", "visitId", _next_month("exported_at").alias("as_of")).agg(F.max_by(version, "exported_at").alias("new"))
    before = Window.partitionBy("fullVisitorId", "visitId").orderBy("as_of")
    changes = known.withColumn("old", F.lag("new").over(before))
    signed = lambda name, sign: F.struct(F.lit(sign).cast("long").alias("sign"), F.col(name).alias("v"))
    changes = changes.select("as_of", F.explode(F.array(signed("new", 1), signed("old", -1))).alias("c")).where("c.v is not null")
    sums = [F.sum("c.sign").alias("sessions")]
    for c in TOTALS:
        sums += [F.sum(F.col("c.sign") * F.col(f"c.v.{c}")).alias(c), F.sum(F.when(F.col(f"c.v.{c}").isNotNull(), F.col("c.sign"))).alias(f"{c}_known")]
    changes = changes.groupBy(F.col("c.v.month").alias("month"), "as_of").agg(*sums)

    # from here on there is one row for each pair of months
    end = Window.partitionBy(F.lit(1))
    changes = changes.withColumn("last", F.max("as_of").over(end))
    grid = changes.groupBy("month").agg(F.explode(F.sequence(F.min("as_of"), F.max("last"), F.expr("interval 1 month"))).alias("as_of"))
    running = Window.partitionBy("month").orderBy("as_of")
    total = lambda c: F.coalesce(F.sum(c).over(running), F.lit(0))
    figures = grid.join(changes, ["month", "as_of"], "left").select(
        "month", "as_of", total("sessions").alias("sessions"), *[F.when(total(f"{c}_known") > 0, total(c)).alias(c) for c in TOTALS]
    )
    return figures.where("sessions > 0")
