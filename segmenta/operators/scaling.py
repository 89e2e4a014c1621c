"""Feature scaling and principal components on DataFrames.

Means and population deviations come from one aggregation pass; the covariance of the
standardised features from one more (per-task cross-product matrices, summed). Only these d and d x d
numbers reach the driver, where the d x d eigenproblem is solved with NumPy; the
projections are native column expressions again.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from typing import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The partition task runs in Python workers; ship this module by value so that executors
# without the package installed can run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Scaling:
    """Per-feature mean and population standard deviation."""

    features: list[str]
    means: list[float | None]
    deviations: list[float | None]

    def z(self, name: str) -> Column:
        """z-score of one feature: null where the value is null, 0 for a constant feature."""
        i = self.features.index(name)
        mean, sd = self.means[i], self.deviations[i]
        x = F.col(name).cast("double")
        if mean is None:
            return F.lit(None).cast("double")
        if not sd:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(float(mean))) / F.lit(float(sd))

    def z_columns(self) -> list[Column]:
        return [self.z(c).alias(c) for c in self.features]


def fit_scaling(df: DataFrame, features: Sequence[str]) -> Scaling:
    """Mean and population deviation of each feature over its non-null values (one pass)."""
    features = list(features)
    aggs = []
    for c in features:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = df.agg(*aggs).collect()[0]
    return Scaling(features, [row[f"m_{c}"] for c in features], [row[f"s_{c}"] for c in features])


@dataclass
class Components:
    """Top principal directions: unit loadings (components x features) and their variances."""

    features: list[str]
    loadings: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float

    def scores(self) -> list[Column]:
        """pc1.. as native dot products of the feature columns with the loadings."""
        out = []
        for i, w in enumerate(self.loadings):
            terms = [F.col(c).cast("double") * F.lit(float(v)) for c, v in zip(self.features, w)]
            expr = terms[0]
            for t in terms[1:]:
                expr = expr + t
            out.append(expr.alias(f"pc{i + 1}"))
        return out


def _gram_task(d: int):
    """Partition task: row count, feature sums and the d x d cross-product sums, as (index, value) rows."""

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = 0
        sums = np.zeros(d)
        gram = np.zeros((d, d))
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf.to_numpy(dtype=np.float64)
            n += x.shape[0]
            sums += x.sum(axis=0)
            gram += x.T @ x
        values = np.concatenate([[float(n)], sums, gram.ravel()])
        yield pd.DataFrame({"idx": np.arange(values.size, dtype=np.int32), "value": values})

    return task


def covariance(df: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Population covariance matrix of the feature columns (rows with nulls must be removed first).

    Each task adds up its rows' cross products with one matrix product; Spark sums the
    per-task d x d partials, and only the d x d result reaches the driver.
    """
    d = len(list(features))
    count, sums, gram = gram_statistics(df, features)
    if count == 0:
        return np.zeros((d, d))
    means = sums / count
    cov = gram / count - np.outer(means, means)
    return (cov + cov.T) / 2.0


def gram_statistics(df: DataFrame, features: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """(rows, feature sums, cross-product sums) of the feature columns, from one pass.

    With integer-valued features every sum is an exact integer, whatever the order.
    """
    features = list(features)
    d = len(features)
    data = df.select(*[F.col(c).cast("double").alias(c) for c in features])
    rows = data.mapInPandas(_gram_task(d), "idx int, value double").groupBy("idx") \
        .agg(F.sum("value").alias("value")).collect()
    values = np.zeros(1 + d + d * d)
    for r in rows:
        values[r["idx"]] = r["value"]
    return int(values[0]), values[1 : 1 + d], values[1 + d :].reshape(d, d)


def standardized_components(df: DataFrame, features: Sequence[str], n: int = 3) -> tuple[Scaling, Components]:
    """Scaling (population deviation) and the top principal directions of the standardised
    features, both from a single pass over ``df``.

    The covariance of the z-scores is the correlation matrix of the raw features, so one
    cross-product pass over the raw values gives the means, the deviations and the matrix
    to decompose; a constant feature gets an all-zero row and column.
    """
    features = list(features)
    count, sums, gram = gram_statistics(df, features)
    if count == 0:
        d = len(features)
        return Scaling(features, [None] * d, [None] * d), principal_components(np.zeros((d, d)), features, n)
    means = sums / count
    cov = gram / count - np.outer(means, means)
    cov = (cov + cov.T) / 2.0
    sd = np.sqrt(np.maximum(np.diag(cov), 0.0))
    safe = np.where(sd > 0, sd, 1.0)
    corr = cov / np.outer(safe, safe)
    corr[sd == 0, :] = 0.0
    corr[:, sd == 0] = 0.0
    scaling = Scaling(features, [float(m) for m in means], [float(v) for v in sd])
    return scaling, principal_components(corr, features, n)


def principal_components(cov: np.ndarray, features: Sequence[str], n: int = 3) -> Components:
    """Top-n unit eigenvectors of a covariance matrix, each signed so its largest-magnitude entry is positive."""
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:n]
    loadings = []
    for idx in order:
        w = vectors[:, idx]
        if w[np.argmax(np.abs(w))] < 0:
            w = -w
        loadings.append(w)
    return Components(list(features), np.array(loadings), values[order], float(np.sum(values)))
