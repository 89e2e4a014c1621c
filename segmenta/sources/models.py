"""Saved segment models: the centres of a fit as a table, so that later runs score cards without fitting again."""

from __future__ import annotations

from typing import Sequence

import numpy as np
from pyspark.sql import SparkSession

from segmenta.sources.tables import read_if_present

_SCHEMA = "cluster int, features array<string>, centre array<double>"


def save_centres(spark: SparkSession, path: str, features: Sequence[str], centres: np.ndarray) -> None:
    """Write one row per cluster to the new folder ``path``. Fails if something is stored there already."""
    rows = [(i, list(features), [float(v) for v in centre]) for i, centre in enumerate(centres)]
    spark.createDataFrame(rows, _SCHEMA).coalesce(1).write.parquet(path)


def load_centres(spark: SparkSession, path: str, features: Sequence[str]) -> np.ndarray | None:
    """Centres saved under ``path``, in cluster order; None if no model was saved there.

    Raises if the model was fitted on other features, or on the same ones in another order.
    """
    saved = read_if_present(spark, path)
    if saved is None:
        return None
    rows = saved.orderBy("cluster").collect()
    if any(list(r["features"]) != list(features) for r in rows):
        raise ValueError(f"the model under {path} was fitted on other features")
    return np.array([r["centre"] for r in rows], dtype=np.float64).reshape(len(rows), len(features))
