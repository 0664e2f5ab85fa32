"""Whitening of embeddings with exactly aggregated covariances.

Vectors are put on an integer grid.  Tasks add up, over all distinct vectors,
the squares of every centred dimension and of every sum of two centred
dimensions.  Since ``(a + b)^2 = a^2 + b^2 + 2ab``, the variances of the sums less
those of the dimensions give all covariances (polarisation).  All sums are
integers, so the result does not depend on how the rows are dealt to tasks.

The driver holds one number for each pair of dimensions, whatever the number of
vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from ledgerloom.operators.common import materialize

STEPS = 256
COMPONENTS = 4
# Rows whose pairs of dimensions are added up at once.
BLOCK_ROWS = 4096
# A direction that holds less of the whole variance is constant but for rounding.
LEAST_SHARE = 1e-13


def grid_vector(vector: Column, steps: int = STEPS) -> Column:
    """The entries as whole numbers of ``1 / steps``, rounded down; null if the vector or an entry is null or not finite."""
    entry = vector.cast("array<double>")
    # The difference of an entry and itself is 0, but for NaN and infinity.
    sound = F.forall(entry, lambda c: F.coalesce(c - c == 0, F.lit(False)))
    return F.when(sound & (F.size(entry) > 0), F.transform(entry, lambda c: F.floor(c * steps)))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), size)


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` distinct vectors with sums ``total``; ``axes`` has one unit vector for each component."""

    n: int
    total: np.ndarray
    axes: np.ndarray
    variance: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.total / self.n) @ self.axes.T / np.sqrt(self.variance)

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Squared distance from the mean in units of ``1 / n``, exact below 2^63."""
        return ((self.n * x - self.total) ** 2).sum(axis=1)


def entry_sums(distinct: DataFrame, size: int) -> DataFrame:
    """Number of vectors and sum of each dimension ``i``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0), size)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(np.full(size, len(x))), pa.array(x.sum(axis=0))], ["i", "n", "total"])

    return distinct.select("x").mapInArrow(add, "i long, n long, total long").groupBy("i").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))


def pair_squares(distinct: DataFrame, centre: np.ndarray) -> DataFrame:
    """Sums over all vectors ``x`` of ``y_i`` (``j`` = -1), ``y_i^2`` (``j = i``) and ``(y_i + y_j)^2``, with ``y = x - centre``."""
    size = len(centre)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, squares = np.zeros(size, np.int64), np.zeros((size, size), np.int64)
        for batch in batches:
            whole = _matrix(batch.column(0), size) - centre
            for y in (whole[k : k + BLOCK_ROWS] for k in range(0, len(whole), BLOCK_ROWS)):
                plain += y.sum(axis=0)
                for i in range(size):
                    squares[i, i] += (y[:, i] ** 2).sum()
                    squares[i, i + 1 :] += ((y[:, i : i + 1] + y[:, i + 1 :]) ** 2).sum(axis=0)
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(np.arange(size), i)), pa.array(np.append(np.full(size, -1), j)), pa.array(np.append(plain, squares[i, j]))],
            ["i", "j", "total"])

    parts = distinct.select("x").mapInArrow(add, "i long, j long, total long")
    return parts.groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))


def covariance(sums: dict[tuple[int, int], int], n: int, size: int) -> np.ndarray:
    """Covariances (divisor ``n``) by polarisation; rounded once, when the exact fraction becomes a double."""
    # n^2 times the variance of a dimension, or of the sum of two.
    spread = {(i, j): n * total - (sums[i, -1] + (sums[j, -1] if i != j else 0)) ** 2 for (i, j), total in sums.items() if j >= 0}
    out = np.zeros((size, size))
    for (i, j), both in spread.items():
        out[i, j] = out[j, i] = both / n**2 if i == j else (both - spread[i, i] - spread[j, j]) / (2 * n**2)
    return out


def fit_whitening(distinct: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """Fit on a table of distinct integer vectors ``x`` of one size."""
    sums = sorted(map(tuple, entry_sums(distinct, size).collect()))  # one row for each dimension
    if not sums:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    n, total = sums[0][1], [int(t) for _, _, t in sums]
    squares = pair_squares(distinct, np.array([round(t / n) for t in total])).collect()  # one row for each pair of dimensions
    found = covariance({(i, j): int(t) for i, j, t in squares}, n, size)
    values, vectors = np.linalg.eigh(found)
    whole = np.trace(found)
    keep = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > LEAST_SHARE * whole]
    return Whitening(n, np.array(total), vectors.T[keep], values[keep], values[keep] / (whole or 1.0))


def whiten(vectors: DataFrame, column: str, steps: int = STEPS, components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the directions of greatest variance, each scaled to variance 1.

    All columns stay, as fields of ``row``.  Every vector gets a row for each
    component: ``component`` (from 1 by falling variance), ``whitened``,
    ``explained`` (its share of the whole variance), ``n`` (distinct vectors in the
    fit), ``deviation`` (sum over dimensions of ``(n * x - S)^2``, where ``S`` is the sum
    over the fit) and ``identity_error`` (largest difference of the whitened fit's
    covariance from the identity matrix).

    Equal vectors count once in the fit, however often they occur.  Vectors that
    are null or empty, or hold a null, NaN or infinite entry, are left out, and so
    are those of another length than the longest one.  Directions without variance
    give no component: an empty table, or one with a single distinct vector, has an
    empty result.
    """
    rows = vectors.select(F.struct(*[vectors[c] for c in vectors.columns if c != column]).alias("row"),
                          grid_vector(vectors[column], steps).alias("x")).filter("x is not null")
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.filter(F.size("x") == size)
    distinct = materialize(rows.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(distinct, size, components)
    kept = len(model.axes)

    @F.arrow_udf(StructType([StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))]))
    def place(x: pa.Array) -> pa.Array:
        m = _matrix(x, size)
        offsets = pa.array(np.arange(len(m) + 1, dtype=np.int32) * kept)
        return pa.StructArray.from_arrays([pa.array(model.deviation(m)), pa.ListArray.from_arrays(
            offsets, pa.array(model.project(m).reshape(-1)))], ["deviation", "whitened"])

    error = _identity_error(distinct.select(place("x")["whitened"].alias("w")), kept) if kept else 0.0
    shares = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    placed = rows.select("row", place("x").alias("placed"))
    return placed.select("row", "placed.deviation", F.posexplode("placed.whitened").alias("at", "whitened")).select(
        "row", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def _identity_error(whitened: DataFrame, size: int) -> float:
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    found = whitened.agg(*[F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs]).first()
    return max(abs(v - (i == j)) for (i, j), v in zip(pairs, found))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every vector in ``<root>/embeddings.parquet``."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return whiten(vectors, "embedding").select(
        "row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
