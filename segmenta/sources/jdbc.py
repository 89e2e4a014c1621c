"""JDBC sources and sink: relational tables read in parallel ranges, queries run inside the database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_ranges(spark: SparkSession, url: str, table: str, id_column: str, partitions: int,
                      properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table in ``partitions`` parallel ranges of a numeric id column.

    The id bounds come from one ``min``/``max`` query in the database; every row is read
    exactly once whatever the number of ranges (rows outside the bounds fall in the end ranges).
    """
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").options(url=url, **props)
              .option("query", f"SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}")
              .load().collect()[0])
    lo, hi = bounds[0], bounds[1]
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **props)
    if lo is None or hi is None or partitions <= 1 or lo == hi:
        return reader.load()
    return (reader.option("partitionColumn", id_column).option("lowerBound", str(lo))
            .option("upperBound", str(hi)).option("numPartitions", str(partitions)).load())


def run_query(spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Rows of a SELECT evaluated by the database (its filters and projections run there)."""
    return spark.read.format("jdbc").options(url=url, **dict(properties or {})).option("query", sql).load()


def write_table(df: DataFrame, url: str, table: str, mode: str = "overwrite",
                properties: dict[str, str] | None = None) -> None:
    """Write a DataFrame into a database table, one connection per partition."""
    df.write.format("jdbc").options(url=url, dbtable=table, **dict(properties or {})).mode(mode).save()
