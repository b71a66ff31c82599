"""Tables for readers outside the reporting jobs: anonymous sessions, and a star schema for ad-hoc questions."""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.flatten import explode_hits, explode_products
from shoplens.operators.storage import new_output_dir
from shoplens.operators.versions import final_sessions

# Anonymous sessions ---------------------------------------------------------------------

ANONYMOUS_FIELDS = ("trafficSource.source", "trafficSource.keyword", "geoNetwork.country", "totals.pageviews", "totals.transactions", "totals.transactionRevenue")
MASKED = ("source", "keyword", "country")
OTHER = "(other)"


def pseudonym(secret: str, name: str) -> Column:
    """HMAC-SHA256 of a text column, in hex: the same for the same secret, and not to be computed without it.

    The plan holds keys derived from the secret, so plans and event logs of the job must stay as private as the secret.
    """
    key = secret.encode()
    key = (key if len(key) <= 64 else _sha256(key)).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(name, "UTF-8")), 256))), 256)


def _sha256(data: bytes) -> bytes:
    return hashlib.sha256(data).digest()


def publish_anonymous_sessions(sessions: DataFrame, secret: str, output: str, min_visitors: int = 20) -> DataFrame:
    """Writes one row per session to ``output``, partitioned by ``session_date``, and reads it back.

    Visitors have pseudonyms. A source, keyword or country that fewer than ``min_visitors`` visitors have
    becomes ``(other)``, since it could give them away; NULL stays. An existing table at ``output`` is replaced.
    """
    spark = sessions.sparkSession
    rows = final_sessions(sessions).select(
        pseudonym(secret, "fullVisitorId").alias("visitor_key"),
        "session_date",
        F.col("trafficSource.source").alias("source"),
        F.col("trafficSource.keyword").alias("keyword"),
        F.col("geoNetwork.country").alias("country"),
        F.col("totals.pageviews").alias("pageviews"),
        F.col("totals.transactions").alias("transactions"),
        F.col("totals.transactionRevenue").alias("revenue_micros"),
    )
    folder = new_output_dir(spark, "sessions-without-ids")
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    values = rows.select("visitor_key", F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in MASKED])).alias("v"))
    visitors = values.where("v.value is not null").select("visitor_key", "v.*").distinct()  # first within each task, so a common value is no hot key
    common = visitors.groupBy("column", "value").agg(F.count(F.lit(1)).alias("visitors")).where(F.col("visitors") >= min_visitors)
    for c in MASKED:
        allowed = common.where(F.col("column") == c).select(F.col("value").alias(c), F.lit(True).alias(f"{c}_common"))
        rows = rows.join(allowed, c, "left")
    masked = {c: F.when(F.col(c).isNull() | F.col(f"{c}_common"), F.col(c)).otherwise(OTHER).alias(c) for c in MASKED}
    published = rows.select("visitor_key", "session_date", *masked.values(), "pageviews", "transactions", "revenue_micros")
    published.hint("rebalance", "session_date").write.mode("overwrite").partitionBy("session_date").parquet(output)
    return spark.read.schema(published.schema).parquet(output).select(published.columns)


# Reporting mart ---------------------------------------------------------------------------

MART_FIELDS = (
    "trafficSource.source", "trafficSource.medium", "trafficSource.campaign", "totals.pageviews", "totals.transactions", "totals.transactionRevenue",
    "hits.transaction.transactionId", "hits.product.productSKU", "hits.product.productQuantity", "hits.product.productRevenue",
)
SOURCE = ("source", "medium", "campaign")
#: Each fact table with the dimensions that its rows point to.
FACTS = {"fact_session": ("visitor", "source"), "fact_order_item": ("visitor", "source", "product")}


def _key(*names: str) -> Column:
    """A key for the values of some columns, NULL included: equal for equal values only."""
    return F.md5(F.to_json(F.struct(*names), {"ignoreNullFields": "false"}))


def _mart(sessions: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    fields = [f"trafficSource.{c}" for c in SOURCE] + ["totals.pageviews", "totals.transactions", "totals.transactionRevenue"]
    rows = final_sessions(sessions).select(F.col("fullVisitorId").alias("visitor_id"), "visitId", "session_date", *fields, "hits")
    rows = rows.withColumn("visitor_key", _key("visitor_id")).withColumn("source_key", _key(*SOURCE))
    items = explode_products(explode_hits(rows)).withColumn("product_sku", F.col("product.productSKU")).withColumn("product_key", _key("product_sku"))
    products = catalog.select(F.col("productSKU").alias("product_sku"), F.col("v2ProductName").alias("product_name"), F.col("v2ProductCategory").alias("category"))
    skus = items.select("product_sku").union(products.select("product_sku")).distinct()
    session = ["visitor_key", "source_key", F.col("visitId").alias("visit_id"), "session_date"]
    return {
        "dim_visitor": rows.select("visitor_key", "visitor_id").distinct(),
        "dim_source": rows.select("source_key", *SOURCE).distinct(),
        "dim_product": skus.join(products, "product_sku", "left").select(_key("product_sku").alias("product_key"), "product_sku", "product_name", "category"),
        "fact_session": rows.select(*session, "pageviews", "transactions", F.col("transactionRevenue").alias("revenue_micros")),
        "fact_order_item": items.where("product.productRevenue is not null").select(
            *session,
            "product_key",
            F.col("hit.transaction.transactionId").alias("order_id"),
            F.col("product.productQuantity").alias("quantity"),
            F.col("product.productRevenue").alias("revenue_micros"),
        ),
    }


def check_references(tables: dict[str, DataFrame]) -> None:
    """Raises ``ValueError`` unless each dimension key names one row and every fact row finds its dimension rows."""
    for name in ("visitor", "source", "product"):
        if not tables[f"dim_{name}"].groupBy(f"{name}_key").count().where("count > 1").isEmpty():
            raise ValueError(f"dim_{name} has a key with several rows")
    for fact, dimensions in FACTS.items():
        for name in dimensions:
            used = tables[fact].select(f"{name}_key").distinct()
            if not used.join(tables[f"dim_{name}"], f"{name}_key", "left_anti").isEmpty():
                raise ValueError(f"{fact} has rows without their row in dim_{name}")


def publish_reporting_mart(sessions: DataFrame, catalog: DataFrame, output: str) -> DataFrame:
    """Writes sessions and paid order items as fact tables with visitor, source and product dimensions.

    All five tables are written and checked in a new folder under ``output`` before one small file makes them the current
    ones, so readers (``read_mart``) never see a mixture. Returns ``table_name, rows, revenue_micros`` for each table.
    """
    spark = sessions.sparkSession
    version = uuid.uuid4().hex
    written = {}
    for name, table in _mart(sessions, catalog).items():
        table.write.parquet(f"{output}/versions/{version}/{name}")
        written[name] = spark.read.schema(table.schema).parquet(f"{output}/versions/{version}/{name}")
    check_references(written)
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("overwrite").parquet(f"{output}/current")
    return _contents(written)


def read_mart(spark: SparkSession, output: str, name: str) -> DataFrame:
    """A table of the current mart."""
    version = spark.read.schema("version string").parquet(f"{output}/current").first().version
    return spark.read.parquet(f"{output}/versions/{version}/{name}")


def _contents(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        table.agg(F.count(F.lit(1)).alias("rows"), (F.sum("revenue_micros") if name in FACTS else F.lit(None).cast("long")).alias("revenue_micros"))
        .select(F.lit(name).alias("table_name"), "rows", "revenue_micros")
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, parts)
