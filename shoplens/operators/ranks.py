"""Exact ranks over a whole column without sorting it in one task.

A global ``rank()`` window has no partition key, so Spark runs it in a single
task. Here the distinct values are cut into ordered buckets at approximate
quantiles, each value's position is found inside its bucket with a window
partitioned by bucket, and bucket offsets come from the (small, bounded) table
of bucket totals. The result is exact; only the bucket boundaries are
approximate, which affects load balance, not correctness.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_below(values: DataFrame, column: str, buckets: int = 512) -> DataFrame:
    """For each distinct ``column`` value: ``below`` = rows with a strictly smaller value, and ``total`` rows.

    ``values`` holds one row per counted item; NULL values are not counted.
    Returns ``column, n, below, total`` with one row per distinct value.
    """
    counts = (
        values.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_v", F.col(column).cast("double"))
    )
    probabilities = [i / buckets for i in range(1, buckets)]
    cuts = sorted({c for c in counts.approxQuantile("_v", probabilities, 1.0 / (4 * buckets))})
    splits = [float("-inf"), *cuts, float("inf")] if cuts else [float("-inf"), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_b").transform(counts)
    totals = bucketed.groupBy("_b").agg(F.sum("n").alias("_bn"))
    # At most `buckets` rows: a single-partition window is bounded here.
    ordered = Window.orderBy("_b")
    offsets = totals.select(
        "_b",
        F.coalesce(F.sum("_bn").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_bn").over(Window.partitionBy()).alias("total"),
    )
    within = Window.partitionBy("_b").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    return (
        bucketed.join(F.broadcast(offsets), "_b")
        .select(
            column,
            "n",
            (F.col("_off") + F.coalesce(F.sum("n").over(within), F.lit(0))).cast("long").alias("below"),
            F.col("total").cast("long").alias("total"),
        )
    )
