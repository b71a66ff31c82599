"""Declared schemas of the shop's analytics exports.

Every reader in this package passes one of these schemas to Spark, so no job
ever infers a schema from the data. ``prune`` cuts a schema down to the fields a
job needs; handing the pruned schema to the Parquet reader keeps nested columns
that the job never touches (page titles, user agents, catalog fields) off the
disk read, including fields inside arrays of structs, where Spark's own nested
pruning stops at the first ``explode``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRODUCT = _struct(
    ("productSKU", _S),
    ("v2ProductName", _S),
    ("v2ProductCategory", _S),
    ("productPrice", _L),
    ("productQuantity", _L),
    ("productRevenue", _L),
    ("isImpression", _B),
)

HIT = _struct(
    ("hitNumber", _L),
    ("time", _L),
    ("hour", _L),
    ("minute", _L),
    ("type", _S),
    ("isInteraction", _B),
    ("page", _struct(("hostname", _S), ("pagePath", _S), ("pageTitle", _S))),
    ("eCommerceAction", _struct(("action_type", _S), ("step", _L))),
    ("transaction", _struct(("transactionId", _S), ("transactionRevenue", _L), ("currencyCode", _S))),
    ("product", T.ArrayType(PRODUCT, True)),
)

SESSIONS = _struct(
    ("fullVisitorId", _S),
    ("visitId", _L),
    ("visitNumber", _L),
    ("visitStartTime", _L),
    ("date", _S),
    ("channelGrouping", _S),
    (
        "totals",
        _struct(
            ("visits", _L),
            ("hits", _L),
            ("pageviews", _L),
            ("timeOnSite", _L),
            ("bounces", _L),
            ("transactions", _L),
            ("transactionRevenue", _L),
            ("newVisits", _L),
        ),
    ),
    (
        "trafficSource",
        _struct(("source", _S), ("medium", _S), ("campaign", _S), ("keyword", _S), ("isTrueDirect", _B)),
    ),
    (
        "device",
        _struct(("browser", _S), ("operatingSystem", _S), ("isMobile", _B), ("deviceCategory", _S)),
    ),
    ("geoNetwork", _struct(("continent", _S), ("country", _S))),
    ("hits", T.ArrayType(HIT, True)),
    ("exported_at", T.TimestampType()),
    ("session_date", T.DateType()),
)

HIT_LOG = _struct(
    ("client_id", _S),
    ("hit_uuid", _S),
    ("hit_ts", T.TimestampType()),
    ("received_at", T.TimestampType()),
    ("hit_type", _S),
    ("page_path", _S),
    ("action_type", _S),
    ("product_sku", _S),
    ("product_name", _S),
    ("quantity", _L),
    ("price_micros", _L),
    ("revenue_micros", _L),
    ("transaction_id", _S),
    ("source", _S),
    ("medium", _S),
    ("user_agent", _S),
)

CATALOG = _struct(
    ("productSKU", _S),
    ("v2ProductName", _S),
    ("v2ProductCategory", _S),
    ("productBrand", _S),
    ("list_price_micros", _L),
    ("active", _B),
    ("updated_at", T.TimestampType()),
)

# Identity and version columns every session job needs to pick final versions.
SESSION_KEY_FIELDS = ("fullVisitorId", "visitId", "exported_at", "session_date")


def prune(schema: T.StructType, paths: list[str] | tuple[str, ...]) -> T.StructType:
    """Keep only the dotted field paths in ``paths`` (and their parents).

    A path walks through arrays transparently: ``hits.product.productRevenue``
    keeps ``hits`` as an array of structs holding only ``product``, itself an
    array of structs holding only ``productRevenue``. Field order follows the
    declared schema, so the result is a valid read schema for Parquet.
    """
    tree: dict = {}
    for path in paths:
        node = tree
        for part in path.split("."):
            node = node.setdefault(part, {})
    return _prune_struct(schema, tree)


def _prune_struct(schema: T.StructType, tree: dict) -> T.StructType:
    unknown = set(tree) - set(schema.fieldNames())
    if unknown:
        raise ValueError(f"unknown fields {sorted(unknown)} in schema {schema.simpleString()}")
    kept = []
    for field in schema.fields:
        if field.name in tree:
            kept.append(T.StructField(field.name, _prune_type(field.dataType, tree[field.name]), field.nullable))
    return T.StructType(kept)


def _prune_type(dtype: T.DataType, tree: dict) -> T.DataType:
    if not tree:
        return dtype
    if isinstance(dtype, T.StructType):
        return _prune_struct(dtype, tree)
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_prune_type(dtype.elementType, tree), dtype.containsNull)
    raise ValueError(f"cannot select sub-fields {sorted(tree)} of {dtype.simpleString()}")
