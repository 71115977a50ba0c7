"""Whiten vectors: centre them and scale their principal axes to unit variance.

The covariance comes from two passes over the table, one for the mean and one
for centred products. Every task sends one small matrix, so the driver holds
only what the number of columns allows. The axes (``spectral.principal_axes``)
go to the tasks, which project their own vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblytics.llm.spectral import principal_axes
from weblytics.llm.vectors import matrix


@dataclass(frozen=True)
class Moments:
    """Number of vectors, their sums by column and their covariance (divisor ``count``)."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)


@dataclass(frozen=True)
class Whitening:
    """The first principal axes of a table: variances in falling order and unit vectors as columns."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each axis's share of the total variance; 0 where nothing varies."""
        total = np.trace(self.moments.covariance)
        return self.variances / total if total > 0 else np.zeros_like(self.variances)

    def apply(self, vector: Column) -> Column:
        """The whitened coordinates of ``vector``; 0 on axes along which the fitted vectors do not vary."""
        mean = self.moments.mean
        varies = self.variances > len(mean) * np.finfo(float).eps * np.trace(self.moments.covariance)
        scale = np.where(varies, 1 / np.sqrt(np.where(varies, self.variances, 1)), 0.0)
        axes = self.axes

        @F.pandas_udf("array<double>")
        def whitened(vectors: pd.Series) -> pd.Series:
            if vectors.empty:
                return pd.Series([], dtype=object)
            return pd.Series(list((matrix(vectors) - mean) @ axes * scale))

        return whitened(vector)


def finite(vector: Column) -> Column:
    """True for vectors that are not null and hold only finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))),
                      F.lit(False))


def common_length(vectors: DataFrame, vector_col: str) -> int:
    """The number of components that most vectors have (ties: more components); 0 for an empty table."""
    lengths = vectors.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    most = lengths.first()
    return most["length"] if most else 0


def _column_sums(vectors: DataFrame, summed, width: int) -> tuple[int, np.ndarray]:
    """Number of rows and sums over all rows of what ``summed`` adds up for a block of them, ``width`` numbers."""
    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, total = 0, np.zeros(width)
        for batch in batches:
            if len(batch):
                count += len(batch)
                total += summed(matrix(batch.iloc[:, 0]))
        if count:
            yield pd.DataFrame({"place": np.arange(-1, width), "value": np.concatenate([[count], total])})

    partial = vectors.mapInPandas(per_task, "place int, value double")
    rows = partial.groupBy("place").agg(F.sum("value").alias("value")).collect()  # width + 1 numbers
    sums = np.zeros(width + 1)
    for row in rows:
        sums[row["place"] + 1] = row["value"]
    return int(sums[0]), sums[1:]


def moments(vectors: DataFrame, vector_col: str, length: int) -> Moments:
    """Mean and covariance of all vectors, which must hold ``length`` finite components.

    Sums of whole numbers are exact up to 2**53.
    """
    vectors = vectors.select(vector_col)
    count, sums = _column_sums(vectors, lambda block: block.sum(axis=0), length)
    mean = sums / max(count, 1)

    def products(block: np.ndarray) -> np.ndarray:
        centred = block - mean
        return (centred.T @ centred).ravel()

    _, squares = _column_sums(vectors, products, length * length)
    covariance = squares.reshape(length, length) / max(count, 1)
    return Moments(count, sums, (covariance + covariance.T) / 2)


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int | None = None) -> Whitening:
    """The first ``components`` principal axes (default: all) of a table of vectors.

    Every vector must have the same number of finite components (see ``finite``
    and ``common_length``). An empty table gives no axes.
    """
    fitted = moments(vectors, vector_col, common_length(vectors, vector_col))
    if not fitted.count or not len(fitted.sums):
        return Whitening(fitted, np.zeros(0), np.zeros((len(fitted.sums), 0)))
    variances, axes = principal_axes(fitted.covariance)
    return Whitening(fitted, variances[:components], axes[:, :components])
