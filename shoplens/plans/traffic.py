"""Traffic reports over final sessions: channels, devices, geography, visitor types and time.

All reports here work at the session grain and read no hit arrays unless they
need hit fields. Distinct visitor or session counts are computed in two steps,
first grouping by the entity and then counting those rows, so that a single
visitor or session with a very large share of the rows is combined on the map
side before it reaches a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import iso_weekday, micros_to_units, month_label, ratio, rounded_percent
from shoplens.operators.summaries import final_summaries
from shoplens.operators.versions import final_sessions

DAILY_CHANNEL_FIELDS = (
    "channelGrouping",
    "totals.visits",
    "totals.pageviews",
    "totals.bounces",
    "totals.transactions",
    "totals.transactionRevenue",
)


def daily_traffic_by_channel(sessions: DataFrame) -> DataFrame:
    """Daily sessions, visits, page views, bounces, transactions and revenue per marketing channel."""
    return (
        final_sessions(sessions)
        .groupBy("session_date", F.col("channelGrouping").alias("channel"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("totals.visits").alias("visits"),
            F.sum("totals.pageviews").alias("pageviews"),
            F.count("totals.bounces").alias("bounces"),
            F.sum("totals.transactions").alias("transactions"),
            micros_to_units(F.sum("totals.transactionRevenue")).alias("revenue"),
        )
    )


DEVICE_FIELDS = ("device.deviceCategory", "totals.transactions", "totals.transactionRevenue")


def traffic_by_device(sessions: DataFrame) -> DataFrame:
    """Monthly sessions, converting sessions, conversion rate and revenue per device category."""
    return (
        final_sessions(sessions)
        .groupBy(month_label("session_date").alias("month"), F.col("device.deviceCategory").alias("device_category"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count(F.when(F.col("totals.transactions") >= 1, F.lit(1))).alias("converting"),
            micros_to_units(F.sum("totals.transactionRevenue")).alias("revenue"),
        )
        .select(
            "month",
            "device_category",
            "sessions",
            "converting",
            rounded_percent("converting", "sessions").alias("conversion_rate"),
            "revenue",
        )
    )


COUNTRY_FIELDS = ("geoNetwork.continent", "geoNetwork.country", "totals.transactionRevenue")


def traffic_by_country(sessions: DataFrame) -> DataFrame:
    """Sessions, distinct visitors and revenue per (continent, country), per continent and overall.

    A rollup produces the three levels in one aggregation; ``level`` tells a
    subtotal row from a row whose continent or country is itself NULL.
    """
    s = final_sessions(sessions).select(
        F.col("geoNetwork.continent").alias("continent"),
        F.col("geoNetwork.country").alias("country"),
        "fullVisitorId",
        F.col("totals.transactionRevenue").alias("revenue_micros"),
    )
    level = (
        F.when(F.grouping("country") == 0, F.lit("country"))
        .when(F.grouping("continent") == 0, F.lit("continent"))
        .otherwise(F.lit("all"))
    )
    return s.rollup("continent", "country").agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("fullVisitorId").alias("visitors"),
        micros_to_units(F.sum("revenue_micros")).alias("revenue"),
    ).select("level", "continent", "country", "sessions", "visitors", "revenue")


VISITOR_TYPE_FIELDS = ("totals.newVisits", "totals.bounces", "totals.transactions")


def new_vs_returning_visitors(sessions: DataFrame) -> DataFrame:
    """Monthly sessions, bounce rate and conversion rate for first visits against returning visits.

    A session is ``new`` when ``totals.newVisits`` is 1 and ``returning`` otherwise,
    including when it is NULL.
    """
    visitor_type = F.when(F.col("totals.newVisits") == 1, F.lit("new")).otherwise(F.lit("returning"))
    return (
        final_sessions(sessions)
        .groupBy(month_label("session_date").alias("month"), visitor_type.alias("visitor_type"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count("totals.bounces").alias("bounced"),
            F.count(F.when(F.col("totals.transactions") >= 1, F.lit(1))).alias("converted"),
        )
        .select(
            "month",
            "visitor_type",
            "sessions",
            rounded_percent("bounced", "sessions").alias("bounce_rate"),
            rounded_percent("converted", "sessions").alias("conversion_rate"),
        )
    )


SESSION_LENGTH_FIELDS = ("totals.pageviews",)

# Page-view buckets of the session length histogram, as (label, lowest, highest) with None for open.
PAGEVIEW_BUCKETS = (("1", 1, 1), ("2", 2, 2), ("3-5", 3, 5), ("6-10", 6, 10), ("11-20", 11, 20), ("21+", 21, None))


def pageview_bucket(pageviews) -> F.Column:
    """Histogram bucket label of a page-view count; NULL or no page views is ``'0'``."""
    pv = F.col(pageviews) if isinstance(pageviews, str) else pageviews
    expr = F.when(pv.isNull() | (pv < 1), F.lit("0"))
    for label, low, high in PAGEVIEW_BUCKETS:
        cond = pv >= low if high is None else pv.between(low, high)
        expr = expr.when(cond, F.lit(label))
    return expr


def session_length_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions per month and page-view bucket, with each bucket's share of the month."""
    counts = (
        final_sessions(sessions)
        .groupBy(month_label("session_date").alias("month"), pageview_bucket("totals.pageviews").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    month_total = F.sum("sessions").over(Window.partitionBy("month"))
    return counts.select("month", "bucket", "sessions", ratio(F.col("sessions"), month_total).alias("share"))


TIME_ON_SITE_FIELDS = ("trafficSource.source", "totals.timeOnSite")


def time_on_site_percentiles(sessions: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile, and mean, of time on site per month and source.

    ``percentile_disc`` keeps one count per distinct value in its buffer, so its
    memory is bounded by the number of distinct durations, not by sessions.
    """
    t = F.col("totals.timeOnSite")
    return (
        final_sessions(sessions)
        .where(t.isNotNull())
        .groupBy(month_label("session_date").alias("month"), F.col("trafficSource.source").alias("source"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY totals.timeOnSite)").cast("long").alias("p50"),
            F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY totals.timeOnSite)").cast("long").alias("p90"),
            F.avg(t).alias("mean"),
        )
    )


def approx_time_on_site_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of time on site per month.

    ``percentile_approx`` keeps a fixed-size sketch per group; with the default
    accuracy its rank error is at most ``n / accuracy``.
    """
    t = F.col("totals.timeOnSite")
    q = F.percentile_approx(t, [0.5, 0.9, 0.99], accuracy)
    return (
        final_sessions(sessions)
        .where(t.isNotNull())
        .groupBy(month_label("session_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


APPROX_VISITOR_FIELDS = ("trafficSource.source",)


def approx_distinct_visitors(sessions: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Stored rows and approximately distinct visitors per month and source, over every stored row.

    Repeated rows do not change a distinct count, so no version selection is
    needed; the HyperLogLog++ sketch keeps memory per group fixed.
    """
    return sessions.groupBy(
        month_label("session_date").alias("month"), F.col("trafficSource.source").alias("source")
    ).agg(
        F.count(F.lit(1)).alias("sessions_rows"),
        F.approx_count_distinct("fullVisitorId", relative_sd).alias("visitors"),
    )


HOURLY_FIELDS = ("hits.hour",)


def hourly_traffic_profile(sessions: DataFrame) -> DataFrame:
    """Hits and distinct sessions per weekday of ``session_date`` (1 = Monday) and local hit hour."""
    hours = F.filter(F.transform("hits", lambda h: h["hour"]), lambda hour: hour.isNotNull())
    final = final_summaries(sessions, None, None, hours.alias("hours"))
    per_session = final.select(
        iso_weekday("session_date").alias("weekday"), F.explode("hours").alias("hour"), "fullVisitorId", "visitId"
    ).groupBy("weekday", "hour", "fullVisitorId", "visitId").agg(F.count(F.lit(1)).alias("hits"))
    return per_session.groupBy("weekday", "hour").agg(
        F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("sessions")
    )


def rolling_active_visitors(sessions: DataFrame) -> DataFrame:
    """Daily, 7-day and 28-day distinct active visitors for each reporting day present.

    Instead of re-counting visitors for every window, each active (visitor, day)
    adds +1 to the windows it newly covers and -1 where that cover ends: a visit
    on day d, with the visitor's previous active day p, covers the windows
    ending on days ``max(d, p + w) .. d + w - 1``. A running sum of these
    events over the (few) calendar days gives exact distinct counts. The only
    shuffle of visitor-level data is the one that orders each visitor's days.
    """
    active = final_sessions(sessions).select("fullVisitorId", "session_date").distinct()
    days = active.select(F.col("session_date").alias("day")).distinct()
    previous = F.lag("session_date").over(Window.partitionBy("fullVisitorId").orderBy("session_date"))
    active = active.select("fullVisitorId", "session_date", previous.alias("prev"))
    events = []
    for name, width in (("dau", 1), ("wau", 7), ("mau", 28)):
        start = F.when(
            F.col("prev").isNull() | (F.date_add("prev", width) <= F.col("session_date")), F.col("session_date")
        ).otherwise(F.date_add("prev", width))
        events.append(F.struct(F.lit(name).alias("w"), start.alias("day"), F.lit(1).alias("d")))
        events.append(
            F.struct(F.lit(name).alias("w"), F.date_add("session_date", width).alias("day"), F.lit(-1).alias("d"))
        )
    deltas = (
        active.select(F.inline(F.array(*events)))
        .groupBy("day")
        .pivot("w", ["dau", "wau", "mau"])
        .agg(F.sum("d"))
        .na.fill(0, ["dau", "wau", "mau"])
    )
    timeline = deltas.join(days.withColumn("present", F.lit(True)), "day", "full")
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = timeline.select(
        "day",
        "present",
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(running).cast("long").alias(c) for c in ("dau", "wau", "mau")],
    )
    return out.where(F.col("present")).select(F.col("day").alias("session_date"), "dau", "wau", "mau")


REVENUE_FIELDS = ("totals.transactionRevenue",)


def _calendar(days: DataFrame) -> DataFrame:
    """Every calendar day from the smallest to the largest ``day`` of ``days``."""
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    return span.select(F.explode(F.sequence("lo", "hi")).alias("day"))


def cumulative_daily_revenue(sessions: DataFrame) -> DataFrame:
    """Daily revenue (0 on days without sessions), year-to-date total and trailing 7-day mean.

    The calendar between the first and last session day is generated, so gaps
    show as 0 revenue. Sums run on integer micros and are converted at the end.
    """
    daily = (
        final_sessions(sessions)
        .groupBy(F.col("session_date").alias("day"))
        .agg(F.coalesce(F.sum("totals.transactionRevenue"), F.lit(0)).alias("micros"))
    )
    filled = _calendar(daily).join(daily, "day", "left").select("day", F.coalesce("micros", F.lit(0)).alias("micros"))
    ytd = Window.partitionBy(F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week = Window.orderBy("day").rowsBetween(-6, Window.currentRow)
    return filled.select(
        "day",
        micros_to_units("micros").alias("revenue"),
        micros_to_units(F.sum("micros").over(ytd)).alias("ytd"),
        (micros_to_units(F.sum("micros").over(week)) / F.count(F.lit(1)).over(week)).alias("avg_7d"),
    )


def daily_traffic_anomalies(sessions: DataFrame, history: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose session count is more than ``threshold`` standard deviations from the previous ``history`` days.

    Days without sessions count as 0. Mean and population standard deviation are
    taken over exactly the ``history`` calendar days before each day; days with
    fewer earlier days in the span are not scored.
    """
    daily = final_sessions(sessions).groupBy(F.col("session_date").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    filled = _calendar(daily).join(daily, "day", "left").select(
        "day", F.coalesce("sessions", F.lit(0)).alias("sessions")
    )
    before = Window.orderBy("day").rowsBetween(-history, -1)
    scored = filled.select(
        "day",
        "sessions",
        F.count(F.lit(1)).over(before).alias("n"),
        F.avg("sessions").over(before).alias("mean"),
        F.stddev_pop("sessions").over(before).alias("sd"),
    ).where(F.col("n") == history)
    z = F.when(F.col("sd") != 0, (F.col("sessions") - F.col("mean")) / F.col("sd"))
    return scored.select("day", "sessions", "mean", "sd", z.alias("z")).where(F.abs(F.col("z")) > threshold)


BOT_FIELDS = ("totals.bounces",)


def bot_visitor_detection(sessions: DataFrame, max_daily: int = 20, max_sessions: int = 1000) -> DataFrame:
    """Visitor ids with at least ``max_daily`` sessions on one day or ``max_sessions`` sessions overall."""
    per_day = final_sessions(sessions).groupBy("fullVisitorId", "session_date").agg(
        F.count(F.lit(1)).alias("n"), F.count("totals.bounces").alias("bounced")
    )
    per_visitor = per_day.groupBy("fullVisitorId").agg(
        F.sum("n").alias("sessions"),
        F.max("n").alias("max_daily"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("bounced").alias("bounced"),
    )
    return per_visitor.where((F.col("max_daily") >= max_daily) | (F.col("sessions") >= max_sessions)).select(
        F.col("fullVisitorId").alias("visitor_id"),
        "sessions",
        "max_daily",
        "active_days",
        ratio("bounced", "sessions").alias("bounce_share"),
    )
