"""Whitens embeddings: projects them on their principal components, each scaled to variance 1.

Vectors are rounded to a grid of whole numbers, so their counts, sums and products add up without error in any
order. From them come the exact covariance, its characteristic polynomial and its components. The work on
all vectors is two passes, one that sums and one that projects; between them only tables bounded by the
square of the dimension are gathered. The polynomial's primes and the components are shared out over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.exact_eigen import coefficient_bound, components, joined, polynomial_modulo, primes_beyond

#: Entries whose whole number is larger than this make a vector invalid; products then fit a 38-digit decimal.
LARGEST = 1 << 40
#: Products of two halves of this many bits add up without rounding in a double over ``ROWS`` rows.
HALF, ROWS = 20, 4096

Batches = Iterator[pa.RecordBatch]


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a column, one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _product_sums(batches: Batches) -> Batches:
    """``i, j, total``: sums of ``x_i * x_j`` over a partition, where x_0 is 1."""
    total = 0
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            x = _matrix(batch.column("x").slice(at, ROWS))
            x = np.c_[np.ones(len(x), np.int64), x]
            low, high = (x & ((1 << HALF) - 1)).astype(float), (x >> HALF).astype(float)
            mixed = (low.T @ high).astype(np.int64).astype(object)
            total = total + (low.T @ low).astype(np.int64).astype(object)
            total = total + (mixed + mixed.T << HALF) + ((high.T @ high).astype(np.int64).astype(object) << 2 * HALF)
    if isinstance(total, np.ndarray):
        i, j = np.triu_indices(len(total))
        values = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), values], names=["i", "j", "total"])


class Covariance(NamedTuple):
    n: int  #: distinct vectors
    sums: list[int]  #: of each dimension
    matrix: list[list[int]]  #: the covariance times n^2


def exact_covariance(vectors: DataFrame) -> Covariance:
    """Of the distinct values of the column ``x``, which are arrays of longs with one common length."""
    parts = vectors.select("x").distinct().mapInArrow(_product_sums, "i long, j long, total decimal(38,0)")
    totals = {(row.i, row.j): int(row.total) for row in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    if not totals:
        return Covariance(0, [], [])
    size, n = max(j for _, j in totals), totals[0, 0]
    sums = [totals[0, k + 1] for k in range(size)]
    return Covariance(n, sums, [[n * totals[min(i, j) + 1, max(i, j) + 1] - sums[i] * sums[j] for j in range(size)] for i in range(size)])


class Component(NamedTuple):
    number: int
    variance: float
    explained: float  #: its share of the whole variance
    vector: list[float]


def principal_components(spark: SparkSession, covariance: Covariance, most: int) -> list[Component]:
    """The first ``most`` components, fewer if the others have no variance."""
    n, _, matrix = covariance
    trace = sum(row[k] for k, row in enumerate(matrix))
    if not trace:
        return []

    def reduce(batches: Batches) -> Batches:
        for batch in batches:
            found = polynomial_modulo(matrix, batch.column("prime").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("prime"), pa.array(found.tolist(), pa.list_(pa.int64()))], names=["prime", "residues"])

    primes = spark.createDataFrame([(p,) for p in primes_beyond(2 * coefficient_bound(trace, len(matrix)))], "prime long")
    residues = primes.mapInArrow(reduce, "prime long, residues array<long>").collect()
    coefficients = joined([row.prime for row in residues], [row.residues for row in residues])

    def solve(batches: Batches) -> Batches:
        for batch in batches:
            rows = [
                (number, float(value / n**2), float(value / trace), vector.tolist())
                for number, value, vector in components(matrix, coefficients, batch.column("id").to_pylist())
            ]
            types = pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.float64())
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=list(Component._fields))

    numbers = spark.range(1, min(most, len(matrix)) + 1, 1, min(most, len(matrix)))
    rows = numbers.mapInArrow(solve, "number long, variance double, explained double, vector array<double>").collect()
    return sorted(Component(*row) for row in rows)


def _project(covariance: Covariance, found: list[Component]) -> Callable[[Batches], Batches]:
    n, sums, matrix = covariance
    whole = np.array([(2 * s + n) // (2 * n) for s in sums])  # the mean is this plus a part below 1
    rest = np.array([s - n * int(w) for s, w in zip(sums, whole)])
    scaled = np.array([c.vector for c in found]).T / np.sqrt([c.variance for c in found])
    exact = np.array([[value / n**2 for value in row] for row in matrix])
    error = float(np.abs(scaled.T @ exact @ scaled - np.eye(len(found))).max())

    def run(batches: Batches) -> Batches:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column("x")) - whole
            centred = x - rest / n
            # sums of longs are right modulo 2^64, hence right where the result fits
            deviation = ((n * x - rest) ** 2).sum(axis=1)
            too_large = (centred**2).sum(axis=1) * float(n) ** 2 > (1 - 1e-9) * 2**63
            rows = np.repeat(np.arange(len(batch)), len(found))
            repeat = lambda values: np.tile(values, len(batch))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(rows)),
                    pa.array(repeat(np.array([c.number for c in found], np.int32))),
                    pa.array(np.full(len(rows), n)),
                    pa.array(deviation, mask=too_large).take(pa.array(rows)),
                    pa.array((centred @ scaled).reshape(-1)),
                    pa.array(repeat([c.explained for c in found])),
                    pa.array(np.full(len(rows), error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return run


def whiten(embeddings: DataFrame, scale: int = 64, most: int = 16, vector: str = "embedding") -> DataFrame:
    """Per row and component up to ``most``: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    Entries c become the whole numbers floor(``scale`` * c). Components are fitted to the ``n`` distinct vectors, so
    copies add no weight, and numbered from 1 by falling variance, of which ``explained`` is the share. Over these
    vectors ``whitened`` has covariance 1, up to ``identity_error``. ``deviation`` is the squared distance from the mean times
    n^2, exactly; it is null where it exceeds a long.

    Left out are vectors that are null or empty, hold null, non-finite or huge entries (2^40 and more after scaling), or
    have another length than most. Components without variance are left out too, so there are no
    rows where all vectors are equal. Repeated rows and ids each get their own rows.
    """
    scaled = lambda c: c.cast("double") * scale
    rows = embeddings.select("vec_id", F.col(vector).alias("v")).where(F.forall("v", lambda c: F.coalesce(F.abs(scaled(c)) < LARGEST, F.lit(False))) & (F.size("v") > 0))
    length = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("v") == (length.length if length else 0)).select("vec_id", F.transform("v", lambda c: F.floor(scaled(c))).alias("x"))
    covariance = exact_covariance(rows)
    found = principal_components(embeddings.sparkSession, covariance, most)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not found:
        return embeddings.sparkSession.createDataFrame([], schema)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(_project(covariance, found), schema)
