"""Runnable jobs: each reads the tables under one folder and returns a report DataFrame.

A job takes a ``SparkSession`` and the folder that holds the shop's tables
(``ga_sessions.parquet``, ``hit_log.parquet``, ``product_catalog.parquet``; each a
file or a partitioned folder), reads only the fields its report needs with the
declared schemas, and returns the lazy result. Report parameters default to the
periods the reports were first written for and can be overridden by keyword.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import flatten, hit_log, hit_sessions, session_store
from shoplens.operators.storage import new_output_dir
from shoplens.plans import baskets, drivers, funnels, markov, models, pages, products, publish, quality, refresh, reports, restatements, traffic, visitors
from shoplens.streaming import carts as cart_streams
from shoplens.streaming import hits as hit_streams
from shoplens.streaming import sessions as session_streams
from shoplens.sources import read_catalog, read_hit_log, read_sessions, schemas, sessions

# The anchor product used when a co-purchase job is run without one.
DEFAULT_ANCHOR = "Falcon Ceramic Beanie"

# A stream reads at most this many files at once, so that a backlog does not become one huge micro-batch.
FILES_PER_BATCH = 200


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _sessions(spark: SparkSession, tables_dir: str, fields) -> DataFrame:
    return read_sessions(spark, table_path(tables_dir, "ga_sessions"), fields)


# Scans and building blocks -------------------------------------------------------


def session_prefix_scan(spark: SparkSession, tables_dir: str, prefix: str = "201707") -> DataFrame:
    """Stored session rows whose reporting day starts with ``prefix`` (a daily-shard wildcard)."""
    s = _sessions(spark, tables_dir, sessions.SCAN_FIELDS)
    return sessions.prefix_scan(s, prefix)


def session_range_scan(spark: SparkSession, tables_dir: str, start="2017-07-01", end="2017-07-31") -> DataFrame:
    """Stored session rows with ``session_date`` in ``[start, end]``."""
    s = _sessions(spark, tables_dir, sessions.SCAN_FIELDS)
    return sessions.range_scan(s, start, end)


def hit_rows(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """One row per hit of the final sessions (whole table by default)."""
    s = _sessions(spark, tables_dir, flatten.HIT_ROW_FIELDS)
    return flatten.hit_rows(reports.final_in_range(s, start, end))


def product_rows(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """One row per product element of each hit of the final sessions (whole table by default)."""
    s = _sessions(spark, tables_dir, flatten.PRODUCT_ROW_FIELDS)
    return flatten.product_rows(reports.final_in_range(s, start, end))


def product_buyers(
    spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR, start="2017-07-01", end="2017-07-31"
) -> DataFrame:
    """Distinct visitors who paid for ``anchor`` in the range."""
    s = _sessions(spark, tables_dir, ("hits.product.v2ProductName", "hits.product.productRevenue"))
    return reports.product_buyers(s, anchor, start, end)


def period_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month and Monday-based week labels of every reporting day present."""
    return reports.period_keys(_sessions(spark, tables_dir, ()))


# The eight reports --------------------------------------------------------------


def monthly_traffic(spark: SparkSession, tables_dir: str, start="2017-01-01", end="2017-03-31") -> DataFrame:
    s = _sessions(spark, tables_dir, reports.MONTHLY_TRAFFIC_FIELDS)
    return reports.monthly_traffic(s, start, end)


def weekly_traffic(spark: SparkSession, tables_dir: str, start="2017-01-01", end="2017-03-31") -> DataFrame:
    s = _sessions(spark, tables_dir, reports.MONTHLY_TRAFFIC_FIELDS)
    return reports.weekly_traffic(s, start, end)


def bounce_rate_by_source(spark: SparkSession, tables_dir: str, start="2017-07-01", end="2017-07-31") -> DataFrame:
    s = _sessions(spark, tables_dir, reports.BOUNCE_RATE_FIELDS)
    return reports.bounce_rate_by_source(s, start, end)


def revenue_by_source(spark: SparkSession, tables_dir: str, start="2017-06-01", end="2017-06-30") -> DataFrame:
    s = _sessions(spark, tables_dir, reports.REVENUE_BY_SOURCE_FIELDS)
    return reports.revenue_by_source(s, start, end)


def pageviews_by_purchaser_type(
    spark: SparkSession, tables_dir: str, start="2017-06-01", end="2017-07-31", grain: str = "product"
) -> DataFrame:
    s = _sessions(spark, tables_dir, reports.PURCHASER_FIELDS)
    return reports.pageviews_by_purchaser_type(s, start, end, grain)


def pageviews_by_purchaser_type_sessions(
    spark: SparkSession, tables_dir: str, start="2017-06-01", end="2017-07-31"
) -> DataFrame:
    return pageviews_by_purchaser_type(spark, tables_dir, start, end, grain="session")


def transactions_per_purchaser(
    spark: SparkSession, tables_dir: str, start="2017-07-01", end="2017-07-31", grain: str = "product"
) -> DataFrame:
    s = _sessions(spark, tables_dir, reports.PURCHASER_FIELDS)
    return reports.transactions_per_purchaser(s, start, end, grain)


def transactions_per_purchaser_sessions(
    spark: SparkSession, tables_dir: str, start="2017-07-01", end="2017-07-31"
) -> DataFrame:
    return transactions_per_purchaser(spark, tables_dir, start, end, grain="session")


def average_purchase_revenue(
    spark: SparkSession, tables_dir: str, start="2017-07-01", end="2017-07-31", grain: str = "product"
) -> DataFrame:
    s = _sessions(spark, tables_dir, reports.PURCHASER_FIELDS)
    return reports.average_purchase_revenue(s, start, end, grain)


def average_purchase_revenue_sessions(
    spark: SparkSession, tables_dir: str, start="2017-07-01", end="2017-07-31"
) -> DataFrame:
    return average_purchase_revenue(spark, tables_dir, start, end, grain="session")


def co_purchased_products(
    spark: SparkSession,
    tables_dir: str,
    anchor: str = DEFAULT_ANCHOR,
    start="2017-07-01",
    end="2017-07-31",
    include_anchor: bool = True,
) -> DataFrame:
    s = _sessions(spark, tables_dir, reports.CO_PURCHASE_FIELDS)
    return reports.co_purchased_products(s, anchor, start, end, include_anchor)


def co_purchased_products_others(
    spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR, start="2017-07-01", end="2017-07-31"
) -> DataFrame:
    return co_purchased_products(spark, tables_dir, anchor, start, end, include_anchor=False)


def co_purchased_products_all_anchors(
    spark: SparkSession, tables_dir: str, start="2017-07-01", end="2017-07-31"
) -> DataFrame:
    s = _sessions(spark, tables_dir, reports.CO_PURCHASE_FIELDS)
    return reports.co_purchased_products_all_anchors(s, start, end)


def conversion_funnel(spark: SparkSession, tables_dir: str, start="2017-01-01", end="2017-03-31") -> DataFrame:
    s = _sessions(spark, tables_dir, reports.FUNNEL_FIELDS)
    return reports.conversion_funnel(s, start, end)


# Traffic ---------------------------------------------------------------------------


def daily_traffic_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.daily_traffic_by_channel(_sessions(spark, tables_dir, traffic.DAILY_CHANNEL_FIELDS))


def traffic_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.traffic_by_device(_sessions(spark, tables_dir, traffic.DEVICE_FIELDS))


def traffic_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.traffic_by_country(_sessions(spark, tables_dir, traffic.COUNTRY_FIELDS))


def new_vs_returning_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.new_vs_returning_visitors(_sessions(spark, tables_dir, traffic.VISITOR_TYPE_FIELDS))


def session_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.session_length_histogram(_sessions(spark, tables_dir, traffic.SESSION_LENGTH_FIELDS))


def time_on_site_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.time_on_site_percentiles(_sessions(spark, tables_dir, traffic.TIME_ON_SITE_FIELDS))


def approx_time_on_site_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_time_on_site_quantiles(_sessions(spark, tables_dir, ("totals.timeOnSite",)))


def approx_distinct_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_distinct_visitors(_sessions(spark, tables_dir, traffic.APPROX_VISITOR_FIELDS))


def hourly_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_traffic_profile(_sessions(spark, tables_dir, traffic.HOURLY_FIELDS))


def rolling_active_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.rolling_active_visitors(_sessions(spark, tables_dir, ()))


def cumulative_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.cumulative_daily_revenue(_sessions(spark, tables_dir, traffic.REVENUE_FIELDS))


def daily_traffic_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.daily_traffic_anomalies(_sessions(spark, tables_dir, ()))


def bot_visitor_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.bot_visitor_detection(_sessions(spark, tables_dir, traffic.BOT_FIELDS))


# Products and catalog ---------------------------------------------------------------


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_catalog(spark, table_path(tables_dir, "product_catalog"))


def revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _sessions(spark, tables_dir, products.REVENUE_BY_PRODUCT_FIELDS)
    return products.revenue_by_product(s, _catalog(spark, tables_dir))


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _sessions(spark, tables_dir, products.REVENUE_BY_CATEGORY_FIELDS)
    return products.revenue_by_category(s, _catalog(spark, tables_dir))


def product_funnel_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _sessions(spark, tables_dir, products.CATEGORY_FUNNEL_FIELDS)
    return products.product_funnel_by_category(s, _catalog(spark, tables_dir))


def top_products_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.top_products_per_month(_sessions(spark, tables_dir, products.TOP_PRODUCT_FIELDS))


def top_sources_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.top_sources_per_month(_sessions(spark, tables_dir, products.TOP_SOURCE_FIELDS))


def funnel_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.funnel_by_source(_sessions(spark, tables_dir, products.FUNNEL_BY_SOURCE_FIELDS))


def unknown_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _sessions(spark, tables_dir, products.UNKNOWN_PRODUCT_FIELDS)
    return products.unknown_products(s, _catalog(spark, tables_dir))


def catalog_price_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _sessions(spark, tables_dir, products.PRICE_FIELDS)
    return products.catalog_price_deviation(s, _catalog(spark, tables_dir))


def catalog_name_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _sessions(spark, tables_dir, products.NAME_FIELDS)
    return products.catalog_name_mismatches(s, _catalog(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.approx_top_products(_sessions(spark, tables_dir, products.VIEW_FIELDS))


def product_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_similarity(_sessions(spark, tables_dir, products.VIEW_FIELDS))


# Funnels ---------------------------------------------------------------------------------


def ordered_session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnels.ordered_session_funnel(_sessions(spark, tables_dir, funnels.ORDERED_FUNNEL_FIELDS))


def cart_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnels.cart_abandonment(_sessions(spark, tables_dir, funnels.CART_FIELDS))


def checkout_step_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnels.checkout_step_dropoff(_sessions(spark, tables_dir, funnels.CHECKOUT_FIELDS))


# Visitors --------------------------------------------------------------------------------


def visitor_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.visitor_lifetime_value(_sessions(spark, tables_dir, visitors.LIFETIME_FIELDS))


def first_visit_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.first_visit_cohort_retention(_sessions(spark, tables_dir, ()))


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.repeat_purchase_rate(_sessions(spark, tables_dir, ("totals.transactions",)))


def time_to_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.time_to_first_purchase(_sessions(spark, tables_dir, visitors.TIME_TO_PURCHASE_FIELDS))


def first_last_touch_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.first_last_touch_attribution(_sessions(spark, tables_dir, visitors.ATTRIBUTION_FIELDS))


def visitor_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.visitor_rfm_scores(_sessions(spark, tables_dir, visitors.RFM_FIELDS))


def markov_channel_attribution(
    spark: SparkSession, tables_dir: str, state: str = "trafficSource.source"
) -> DataFrame:
    """Conversions credited by Markov removal effect; ``state`` may also be ``channelGrouping``."""
    return markov.markov_channel_attribution(_sessions(spark, tables_dir, markov.MARKOV_FIELDS), state)


# Pages -------------------------------------------------------------------------------------


def landing_page_bounce_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.landing_page_bounce_rate(_sessions(spark, tables_dir, pages.PAGE_FIELDS + ("totals.bounces",)))


def exit_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.exit_pages(_sessions(spark, tables_dir, pages.PAGE_FIELDS))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_transitions(_sessions(spark, tables_dir, pages.PAGE_FIELDS))


def page_rank_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_rank_of_pages(_sessions(spark, tables_dir, pages.PAGE_FIELDS))


# Data quality ----------------------------------------------------------------------------------


def validate_sessions(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Rule violations per rule; offending rows go, complete, to ``quarantine_path`` (a new shared folder by default)."""
    quarantine_path = quarantine_path or new_output_dir(spark, "session-quarantine")
    sessions = spark.read.schema(schemas.SESSIONS).parquet(table_path(tables_dir, "ga_sessions"))
    return quality.validate_sessions(spark, sessions, quarantine_path)


def reconcile_session_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reconcile_session_revenue(_sessions(spark, tables_dir, quality.RECONCILE_FIELDS))


def late_export_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_export_report(_sessions(spark, tables_dir, ()))


# Hit log -------------------------------------------------------------------------------------------


def _hit_log(spark: SparkSession, tables_dir: str, fields=None) -> DataFrame:
    return read_hit_log(spark, table_path(tables_dir, "hit_log"), fields)


def dedupe_hit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hit log with resent and doubled copies removed (first received copy kept)."""
    return hit_log.first_received(_hit_log(spark, tables_dir))


def late_hit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hit_log.late_hit_report(_hit_log(spark, tables_dir, ["hit_uuid", "hit_ts", "received_at"]))


def sessionize_hit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of the deduplicated hit log, cut at 30 minutes of inactivity per client."""
    return hit_log.sessionize(hit_log.first_received(_hit_log(spark, tables_dir, SESSIONIZE_FIELDS)))


SESSIONIZE_FIELDS = [
    "client_id",
    "hit_uuid",
    "hit_ts",
    "received_at",
    "hit_type",
    "revenue_micros",
    "transaction_id",
    "source",
    "medium",
]


# Baskets ---------------------------------------------------------------------------------------------


def basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.basket_pairs(_sessions(spark, tables_dir, baskets.ORDER_FIELDS))


def association_rules(spark: SparkSession, tables_dir: str, min_orders: int = 5) -> DataFrame:
    return baskets.association_rules(_sessions(spark, tables_dir, baskets.ORDER_FIELDS), min_orders)


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_orders: int = 10) -> DataFrame:
    return baskets.frequent_itemsets(_sessions(spark, tables_dir, baskets.ORDER_FIELDS), min_orders)


# Loads, refreshes and streams --------------------------------------------------------------------------


def ingest_session_exports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate the session export and write curated and quarantine tables (under a new shared folder by default)."""
    root = output_dir or new_output_dir(spark, "session-ingest")
    return session_streams.ingest_session_exports(
        spark, table_path(tables_dir, "ga_sessions"), f"{root}/curated", f"{root}/quarantine"
    )


def refresh_reports(
    spark: SparkSession, tables_dir: str, output_root: str | None = None, anchor: str = DEFAULT_ANCHOR
) -> DataFrame:
    """Recompute the eight core reports into ``output_root`` (a new shared folder by default)."""
    root = output_root or new_output_dir(spark, "reports")
    return refresh.refresh_reports(spark, table_path(tables_dir, "ga_sessions"), root, anchor)


def merge_session_exports(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge the session export into a lasting ``store`` of final sessions (a new one by default) and list its days."""
    store = store or new_output_dir(spark, "session-store")
    session_store.merge_delivery(spark, _sessions(spark, tables_dir, None), store)
    return session_store.daily_contents(session_store.read_store(spark, store))


def restated_monthly_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's traffic as it was known at every later month end."""
    return restatements.restated_monthly_figures(_sessions(spark, tables_dir, restatements.FIELDS))


def build_sessions_from_hits(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Build the nested session table from the hit log, write it by day, and report monthly traffic and funnel from it."""
    output = output or new_output_dir(spark, "sessions-from-hits")
    sessions = hit_sessions.nested_sessions(read_hit_log(spark, table_path(tables_dir, "hit_log")))
    sessions.hint("rebalance", "session_date").write.mode("overwrite").partitionBy("session_date").parquet(output)
    traffic = reports.monthly_traffic(read_sessions(spark, output, reports.MONTHLY_TRAFFIC_FIELDS), None, None)
    funnel = reports.conversion_funnel(read_sessions(spark, output, reports.FUNNEL_FIELDS), None, None)
    counts = ["num_product_view", "num_add_to_cart", "num_purchase"]
    return traffic.join(funnel.select("month", *counts), "month", "left").fillna(0, counts)


def publish_anonymous_sessions(spark: SparkSession, tables_dir: str, secret: str | None = None, min_visitors: int = 20, output: str | None = None) -> DataFrame:
    """Publish sessions under pseudonyms with rare values masked; without a ``secret``, a random one that nobody keeps."""
    output = output or new_output_dir(spark, "anonymous-sessions")
    sessions = _sessions(spark, tables_dir, publish.ANONYMOUS_FIELDS)
    return publish.publish_anonymous_sessions(sessions, secret or secrets.token_hex(32), output, min_visitors)


def publish_reporting_mart(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Publish sessions and order items as a star schema and list its tables."""
    catalog = read_catalog(spark, table_path(tables_dir, "product_catalog"))
    return publish.publish_reporting_mart(_sessions(spark, tables_dir, publish.MART_FIELDS), catalog, output or new_output_dir(spark, "reporting-mart"))


def conversion_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's change in conversion rate, split into effects of the channel mix and of the channels' rates."""
    return drivers.conversion_change_drivers(_sessions(spark, tables_dir, drivers.CONVERSION_FIELDS))


def price_seen_before_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices paid beside the prices that the buyers saw when they last viewed the product."""
    return drivers.price_seen_before_purchase(_sessions(spark, tables_dir, drivers.PRICE_FIELDS))


def repurchase_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of buyers who have not bought again, by days since their first purchase."""
    return drivers.repurchase_survival_curve(_sessions(spark, tables_dir, ("totals.transactions",)))


def _hit_stream_paths(spark: SparkSession, tables_dir: str, name: str) -> hit_streams.StreamPaths:
    root = new_output_dir(spark, name)
    return hit_streams.StreamPaths(
        source=tables_dir, output=f"{root}/output", checkpoint=f"{root}/checkpoint", file_glob="hit_log*.parquet", max_files_per_trigger=FILES_PER_BATCH
    )


def ingest_hit_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the hit log into a deduplicated table partitioned by UTC hit day, and read it back."""
    paths = _hit_stream_paths(spark, tables_dir, "hit-log-ingest")
    hit_streams.ingest_hit_log(spark, paths)
    return hit_streams.read_ingested_hits(spark, paths.output)


def streaming_hourly_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the hit log into hourly counts and read the current result."""
    paths = _hit_stream_paths(spark, tables_dir, "hourly-hits")
    hit_streams.hourly_hits(spark, paths)
    return hit_streams.read_hourly_hits(spark, paths.output)


def streaming_conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the hit log into daily view, cart and purchase counts and read the current result."""
    paths = _hit_stream_paths(spark, tables_dir, "daily-funnel")
    hit_streams.daily_funnel(spark, paths)
    return hit_streams.read_daily_funnel(spark, paths.output)


def streaming_hit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the hit log into closed visits, then close the visits still open at the end of the input."""
    paths = _hit_stream_paths(spark, tables_dir, "hit-visits")
    hit_streams.visits(spark, paths)
    return hit_streams.read_visits(spark, paths.output, finished=True)


def abandoned_cart_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the hit log into the products that clients left in their cart for 24 hours, the end of the log counting as quiet."""
    paths = _hit_stream_paths(spark, tables_dir, "cart-reminders")
    cart_streams.cart_reminders(spark, paths)
    return cart_streams.read_cart_reminders(spark, paths.output, read_catalog(spark, table_path(tables_dir, "product_catalog")), finished=True)


def streaming_monthly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the session exports into current per-session totals and read the monthly result."""
    root = new_output_dir(spark, "monthly-traffic-stream")
    session_streams.monthly_traffic_stream(
        spark, tables_dir, f"{root}/output", f"{root}/checkpoint", file_glob="ga_sessions*.parquet", max_files_per_trigger=FILES_PER_BATCH
    )
    return session_streams.read_monthly_traffic(spark, f"{root}/output")


# Models ----------------------------------------------------------------------------------------------------


def next_action_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.next_action_prediction(_sessions(spark, tables_dir, models.ACTION_FIELDS))


def purchase_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.purchase_propensity_model(_sessions(spark, tables_dir, models.PROPENSITY_FIELDS))


def visitor_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.visitor_segments(_sessions(spark, tables_dir, models.SEGMENT_FIELDS))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.product_recommendations(_sessions(spark, tables_dir, models.INTERACTION_FIELDS))


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.revenue_forecast(_sessions(spark, tables_dir, models.FORECAST_FIELDS))


def customer_lifetime_value_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.customer_lifetime_value_prediction(_sessions(spark, tables_dir, models.VALUE_FIELDS))


def prediction_backtests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the value, propensity and next-action models on days they have not seen, beside simple guesses."""
    fields = dict.fromkeys(models.VALUE_FIELDS + models.PROPENSITY_FIELDS + models.ACTION_FIELDS)
    return models.prediction_backtests(_sessions(spark, tables_dir, tuple(fields)))
