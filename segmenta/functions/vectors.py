"""Feature packing and distance expressions, all as native Spark columns.

Distances are written out as plain arithmetic over the feature columns with the
centres as double literals, summed in feature order. Catalyst compiles them into
whole-stage generated code, and because the order of operations is fixed the
values are bit-for-bit those of the vectorised NumPy path in ``operators.kmeans``.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def _missing(df: DataFrame, name: str) -> Column:
    """True when a feature value is unusable: null, or NaN for floating columns."""
    col = F.col(name)
    if _floating(df, name):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _present(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    if _floating(df, name):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def complete_features(df: DataFrame, features: Sequence[str]) -> Column:
    """Predicate: every feature present (non-null and not NaN).

    Written as a conjunction so that Catalyst splits it into one constraint per column
    (and pushes the not-null checks into the scan) instead of reasoning about one wide OR.
    """
    return reduce(lambda a, b: a & b, [_present(df, c) for c in features])


def missing_feature_names(df: DataFrame, features: Sequence[str]) -> Column:
    """Array of the names of missing features, in feature order (empty when none)."""
    return F.array_compact(F.array(*[F.when(_missing(df, c), F.lit(c)) for c in features]))


def feature_array(features: Sequence[str]) -> Column:
    """Pack feature columns, in order and unscaled, into one array<double>."""
    return F.array(*[F.col(c).cast("double") for c in features])


def squared_distance(features: Sequence[str], centre: Sequence[float]) -> Column:
    """Squared Euclidean distance from the feature columns to one fixed centre."""
    terms = []
    for name, value in zip(features, centre):
        diff = F.col(name).cast("double") - F.lit(float(value))
        terms.append(diff * diff)
    return reduce(add, terms)


def nearest_centre(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Struct (distance, prediction) of the nearest centre; ties go to the lowest id."""
    candidates = [
        F.struct(squared_distance(features, c).alias("distance"), F.lit(i).alias("prediction"))
        for i, c in enumerate(centres)
    ]
    if len(candidates) == 1:
        return candidates[0]
    return F.least(*candidates)


def with_assignment(df: DataFrame, features: Sequence[str], centres: Sequence[Sequence[float]],
                    prediction: str = "prediction", distance: str | None = "distance_from_center") -> DataFrame:
    """Add the nearest-centre id (and optionally its squared distance) as columns."""
    # The JVM never compiles methods above 8,000 bytes of code; Spark then does better without generating one.
    df.sparkSession.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    best = nearest_centre(features, centres)
    out = df.withColumn("_nearest", best).withColumn(prediction, F.col("_nearest.prediction"))
    if distance:
        out = out.withColumn(distance, F.col("_nearest.distance"))
    return out.drop("_nearest")
