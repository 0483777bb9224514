"""Whitened embeddings: principal components with unit variance, fitted on different vectors.

Entries are rounded down to a grid, so that equal vectors are exactly equal and
sums are exact. Copies would pull the components towards whatever was crawled
most often, so equal vectors form one group, and each group has a weight in the
fit: one, or its number of rows.

1. Equal vectors are grouped, and the groups are written as a table.
2. Every task sums its groups, and then multiplies its centred, weighted matrix
   with itself. Only sums of one row and one matrix per task are added up; the
   result, as large as the number of dimensions squared, goes to the driver.
3. The eigenvectors of the covariance give the components. Each different vector
   is projected once, and the rows get the result of their group by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import Run, read

COMPONENTS = 4
#: Steps of the grid between 0 and 1.
LEVELS = 256
#: A component whose share of the variance is below this is rounding error.
_NOISE = 1e-13


def grid_vectors(vectors: DataFrame, levels: int) -> tuple[DataFrame, int]:
    """``vec_id`` and ``x``, the entries as whole steps of the grid, of rows with a usable vector; and the length of all."""
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    rows = vectors.where(usable)
    dims = max(1, rows.agg(F.max(F.size("embedding"))).first()[0] or 0)
    whole = F.transform("embedding", lambda c: F.floor(F.lit(float(levels)) * c.cast("double")))
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("embedding"))
    return rows.select("vec_id", F.concat(whole, missing).alias("x")), dims


def _matrices(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors as rows of a matrix, and their weights."""
    for batch in batches:
        yield (batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims),
               batch.column(1).to_numpy(zero_copy_only=False))


def weighted_sums(groups: DataFrame, dims: int) -> np.ndarray:
    """Exact sum of every entry over all groups."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dims, np.int64)
        for matrix, weights in _matrices(batches, dims):
            total += weights @ matrix
        yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), pa.array(total)], ["i", "value"])

    sums = np.zeros(dims, object)
    for row in groups.select("x", "weight").mapInArrow(add, "i int, value long") \
            .groupBy("i").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect():
        sums[row["i"]] = int(row["value"])
    return sums


def covariance(groups: DataFrame, mean: np.ndarray, total: int) -> np.ndarray:
    """Weighted covariance with divisor ``total``, from products of centred matrices."""
    dims = len(mean)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((dims, dims))
        for matrix, weights in _matrices(batches, dims):
            centred = matrix - mean
            product += (centred * weights[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(dims, dtype=np.int32), dims)),
             pa.array(np.tile(np.arange(dims, dtype=np.int32), dims)), pa.array(product.ravel())], ["i", "j", "value"])

    result = np.zeros((dims, dims))
    for row in groups.select("x", "weight").mapInArrow(multiply, "i int, j int, value double") \
            .groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        result[row["i"], row["j"]] = row["value"] / total
    return (result + result.T) / 2


def principal_axes(matrix: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues and their unit eigenvectors as columns, each with its largest entry positive."""
    values, axes = np.linalg.eigh(matrix)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    largest = axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])]
    return np.maximum(values, 0), axes * np.where(largest < 0, -1, 1)


def whiten(vectors: DataFrame, components: int = COMPONENTS, levels: int = LEVELS,
           copies_count: bool = False) -> DataFrame:
    """Whitened coordinates of every vector on the main components.

    ``vectors`` needs ``vec_id`` and ``embedding``, an array of numbers. Rows whose
    array is NULL or holds a NULL or an entry that is not finite are left out; a
    shorter array counts as if it ended in zeros. With ``copies_count`` a vector
    weighs as much as its number of rows, else equal ones weigh as one.

    Returns one row per vector and component: ``vec_id``, ``component`` (from 1, by
    falling variance), ``n`` (the weight of the fit), ``deviation`` (squared
    distance from the mean, times n squared, exact), ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error`` (largest
    difference between the covariance of the whitened vectors and the identity).
    A component without variance has 0 for every vector and no part in that
    error. An empty table stays empty.
    """
    spark = vectors.sparkSession
    run = Run(spark, "whiten")
    rows, dims = grid_vectors(vectors, levels)
    weight = F.count("*") if copies_count else F.max(F.lit(1).cast("long"))
    groups = run.saved(rows.groupBy("x").agg(weight.alias("weight")), "groups")
    total = max(1, groups.agg(F.sum("weight")).first()[0] or 0)
    sums = weighted_sums(groups, dims)
    mean = np.array([float(s) / total for s in sums])
    matrix = covariance(groups, mean, total)
    values, axes = principal_axes(matrix, components)
    trace = float(np.trace(matrix))
    real = values > trace * _NOISE
    scaled = np.where(real, axes / np.sqrt(np.where(real, values, 1)), 0)
    exact = sums.astype(np.int64) if max(map(abs, sums)) < 2 ** 52 else sums

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, _ = next(_matrices([batch], dims))
            whitened = (matrix - mean) @ scaled
            # n * x - S, squared and summed, from sums that each are exact.
            squares = (matrix * matrix).sum(axis=1).astype(object)
            products = (matrix.astype(exact.dtype) @ exact).astype(object)
            deviation = total * total * squares - 2 * total * products + sum(int(s) ** 2 for s in sums)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(list(whitened), pa.list_(pa.float64())),
                 pa.array([str(int(d)) for d in deviation])], ["x", "weight", "whitened", "deviation"])

    done = run.saved(groups.mapInArrow(project, "x array<long>, weight long, whitened array<double>, deviation string"),
                     "whitened")
    kept = [i for i in range(len(values)) if real[i]]
    pairs = [(i, j) for i in kept for j in kept if i <= j]
    value, weights = (lambda i: F.col("whitened")[i]), F.col("weight")
    moments = done.agg(*[F.sum(weights * value(i)) / total for i in kept],
                       *[F.sum(weights * value(i) * value(j)) / total for i, j in pairs], F.lit(0)).first()
    means = dict(zip(kept, moments))
    error = max((abs(moments[len(kept) + at] - means[i] * means[j] - (i == j)) for at, (i, j) in enumerate(pairs)),
                default=0.0)
    shares = F.array(*[F.lit(float(v / trace) if trace else 0.0) for v in values])
    return rows.join(done.drop("weight"), "x").select(
        "vec_id", F.posexplode("whitened").alias("at", "whitened"), "deviation") \
        .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(total).cast("long").alias("n"),
                F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
                shares[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"))


def whiten_job(spark: SparkSession, root: str) -> DataFrame:
    """Whitened coordinates of all embeddings. A deviation beyond 64 bits, as very large tables have, is NULL."""
    return whiten(read(spark, root, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS LONG)"))
