"""As-of join: for each row, the latest fact of its key that was known at its time."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_known(rows: DataFrame, facts: DataFrame, key: str, time: str, fact_key: str, fact_time: str, tie: str,
                 values: Sequence[str], slice_by: str = "day") -> DataFrame:
    """``rows`` with ``values`` of the latest fact not after ``time``; of facts at one time the larger ``tie`` counts.

    Values are null where the key or time is null, or no fact is old enough. Rows and facts are sorted
    together within slices of time (a day by default), and the last fact of earlier slices is carried into
    each slice. So a key with very many rows or facts is worked on by as many tasks as it has slices.
    """
    fact = F.struct(F.col(fact_time).alias("at"), F.col(tie).alias("tie"), *values)
    known = facts.where(F.col(fact_key).isNotNull() & F.col(fact_time).isNotNull()) \
        .select(F.col(fact_key).alias("_key"), F.col(fact_time).alias("_time"), fact.alias("_fact"))
    asking = rows.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.struct("*").alias("_row"))
    both = known.unionByName(asking, allowMissingColumns=True).withColumn("_slice", F.date_trunc(slice_by, "_time"))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("_key", "_slice").agg(F.max("_fact").alias("_last")) \
        .select("_key", "_slice", F.max("_last").over(earlier).alias("_fact")).where(F.col("_fact").isNotNull())
    until = Window.partitionBy("_key", "_slice") \
        .orderBy(F.col("_time").asc_nulls_first(), F.col("_row").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dated = both.unionByName(carried, allowMissingColumns=True).withColumn("_fact", F.max("_fact").over(until))
    return dated.where(F.col("_row").isNotNull()).select("_row.*", *[F.col(f"_fact.{v}").alias(v) for v in values])
