"""Published tables: pseudonyms, masked values and the reporting mart."""

from __future__ import annotations

import hashlib
import hmac
from collections import defaultdict

import pytest
from conftest import tables
from golden import golden_sessions
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.operators.versions import final_sessions
from shoplens.plans import publish
from shoplens.sources import read_sessions


@pytest.mark.parametrize("secret", ["made up", "x" * 100])
def test_pseudonyms_are_keyed_hashes(spark, secret):
    rows = spark.createDataFrame([("001",), ("é",), ("",)], "id string")
    for row in rows.withColumn("key", publish.pseudonym(secret, "id")).collect():
        assert row.key == hmac.new(secret.encode(), row.id.encode(), hashlib.sha256).hexdigest()


def test_anonymous_sessions_mask_rare_values(spark, scratch_dir):
    rows = read_sessions(spark, f"{tables('sf0.01')}/ga_sessions.parquet")
    final = final_sessions(rows).select("fullVisitorId", "session_date", "trafficSource.source", "trafficSource.keyword", "geoNetwork.country", "totals.pageviews").collect()
    visitors = defaultdict(set)
    for r in final:
        for c in publish.MASKED:
            visitors[c, r[c]].add(r.fullVisitorId)
    mask = lambda c, v: v if v is None or len(visitors[c, v]) >= 20 else "(other)"
    name = lambda visitor: hmac.new(b"made up", visitor.encode(), hashlib.sha256).hexdigest()
    expected = sorted(repr((name(r.fullVisitorId), r.session_date, *[mask(c, r[c]) for c in publish.MASKED], r.pageviews)) for r in final)
    for _ in range(2):  # a second run replaces the first
        got = jobs.publish_anonymous_sessions(spark, tables("sf0.01"), secret="made up", output=f"{scratch_dir}/out")
        assert sorted(repr(tuple(r)[:6]) for r in got.collect()) == expected
    assert not got.where(F.lower(F.concat_ws(" ", *got.columns)).contains("made up")).count()


def test_mart_joins_back_to_the_sessions(spark, scratch_dir):
    sessions = golden_sessions(spark)
    catalog = spark.createDataFrame([("SKU-A", "A", "Caps"), ("SKU-Z", "Z", None)], "productSKU string, v2ProductName string, v2ProductCategory string")
    for _ in range(2):
        publish.publish_reporting_mart(sessions, catalog, scratch_dir)
    table = lambda name: publish.read_mart(spark, scratch_dir, name)
    items = table("fact_order_item").join(table("dim_visitor"), "visitor_key").join(table("dim_source"), "source_key").join(table("dim_product"), "product_key")
    paid = [(r.visitor_id, r.source, r.product_sku, r.category, r.revenue_micros) for r in items.collect()]
    assert len(paid) == 10 and sum(r[-1] for r in paid) == 72_750_000
    assert ("004", None, "SKU-B", None, 0) in paid and ("001", "search", "SKU-A", "Caps", 10_000_000) in paid
    assert table("fact_session").count() == 14 and table("dim_visitor").count() == 8


def test_broken_references_are_found(spark):
    keys = lambda name, *values: spark.createDataFrame([(v,) for v in values], f"{name}_key string")
    good = {"dim_visitor": keys("visitor", "a"), "dim_source": keys("source", "s"), "dim_product": keys("product", "p")}
    facts = spark.createDataFrame([("a", "s", "p")], "visitor_key string, source_key string, product_key string")
    good |= {"fact_session": facts, "fact_order_item": facts}
    publish.check_references(good)
    for broken in ({"dim_source": keys("source", "s", "s")}, {"dim_product": keys("product", "q")}):
        with pytest.raises(ValueError):
            publish.check_references(good | broken)
