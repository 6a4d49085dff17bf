"""Whitening of embeddings: uncorrelated coordinates of variance 1 along the leading components.

Spark sums the vectors and the products of their centred entries; the
resulting covariance, which has a row and a column for each dimension and does not
grow with the table, is decomposed on the driver.  The components then go to all
tasks, which project their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.common import saved
from contrail.llm.eigen import EPS, leading_eigenvectors
from contrail.sources.tables import read_table

COMPONENTS = 32


@dataclass
class Whitening:
    """What whitening learned: vectors fitted, their sums by dimension, components (as columns), eigenvalues and total variance."""

    count: int
    sums: list
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Whether all entries are finite numbers; false for null and empty vectors."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def of_one_length(vectors: DataFrame, column: str) -> DataFrame:
    """The rows with usable vectors of the most frequent length (of equally frequent ones, the longest)."""
    found = vectors.where(usable(F.col(column)))
    length = found.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.where(F.size(column) == (length.length if length else 0))


def sums_of(vectors: DataFrame, column: str) -> tuple[int, list]:
    """Number of vectors and their sum by dimension, exact for integers."""
    entries = vectors.select(F.posexplode(column).alias("at", "entry")).groupBy("at").agg(
        F.count("*").alias("n"), F.sum("entry").alias("total")).orderBy("at").collect()
    return (entries[0].n if entries else 0), [e.total for e in entries]


def covariance(vectors: DataFrame, column: str, mean: np.ndarray, count: int) -> np.ndarray:
    """Mean product of every two dimensions' centred entries."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch.column(0)) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(len(mean)), pa.int32()), pa.array(list(total))], ["at", "products"])

    parts = vectors.select(column).mapInArrow(products, "at int, products array<double>")
    sums = parts.select("at", F.posexplode("products").alias("other", "product")).groupBy("at", "other").agg(
        F.sum("product").alias("total")).collect()
    found = np.zeros((len(mean), len(mean)))
    for entry in sums:
        found[entry.at, entry.other] = entry.total / count
    return found


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening:
    """Learn the leading components of all vectors, which have one length and only finite entries.

    Components along which the vectors do not vary are left out, so that
    equal vectors, a single one or none give no component.
    """
    count, sums = sums_of(vectors, column)
    fitted = Whitening(count, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    if count > 1:
        matrix = covariance(vectors, column, fitted.mean, count)
        fitted.variance = float(np.trace(matrix))
        values, found = leading_eigenvectors(matrix, min(components, len(sums)))
        varied = values > 8 * len(sums) * EPS * fitted.variance
        fitted.eigenvalues, fitted.components = values[varied], found[:, varied]
    return fitted


def whiten(vectors: DataFrame, column: str, fitted: Whitening, out: str = "whitened") -> DataFrame:
    """``vectors`` with ``out``: their centred entries projected on the components, each with variance 1."""
    mean, scaled = fitted.mean, fitted.components / np.sqrt(fitted.eigenvalues)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (_matrix(batch.column(column)) - mean) @ scaled
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.float64()))],
                                             [*batch.schema.names, out])

    return vectors.mapInArrow(project, vectors.withColumn(out, F.array().cast("array<double>")).schema)


def run_embedding_whitening(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinates of every embedding along the 32 leading components, of entries rounded down to 64ths.

    ``deviation`` is the exact squared distance from the mean, times the squared number of vectors.
    """
    table = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = saved(of_one_length(table, "embedding").select("vec_id", steps.alias("steps")))
    fitted = fit_whitening(vectors, "steps")
    if not len(fitted.eigenvalues):
        return vectors.limit(0).selectExpr("vec_id", "0 AS component", "0L AS n", "0L AS deviation", "0D AS whitened",
                                           "0D AS explained", "0D AS identity_error")
    count = fitted.count
    distance = F.aggregate(F.zip_with("steps", F.lit(fitted.sums), lambda x, s: (x * count - s) * (x * count - s)),
                           F.lit(0).cast("long"), lambda total, x: total + x)
    whitened = saved(whiten(vectors.withColumn("deviation", distance), "steps", fitted).drop("steps"))
    _, sums = sums_of(whitened, "whitened")
    error = covariance(whitened, "whitened", np.array(sums) / count, count) - np.eye(len(sums))
    shares = F.lit((fitted.eigenvalues / fitted.variance).tolist())
    return (whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(float(np.abs(error).max())).alias("identity_error")))
