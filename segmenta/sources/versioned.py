"""A keyed table kept in buckets, for idempotent upserts from batch or streaming jobs.

Keys are hashed into a fixed number of buckets. Each commit writes the buckets that its batch
touches, and only those, to ``<root>/buckets/v=<n>``. It then appends ``n`` and the names of these
buckets to ``<root>/log``. Readers take each bucket from the newest logged commit that wrote it. So
what was being written when a job stopped is never read, and writing version ``n`` again after a
restart replaces it. Merges keep, per key, the row with the largest ordering tuple; that rule is
idempotent and order-free, so re-applying a batch changes nothing.

A small batch costs as much as the buckets of its keys, however large the table is. Files that newer
commits have replaced stay in place, for readers that still use them.
"""

from __future__ import annotations

import json
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmenta.operators.latest import latest_per_key
from segmenta.sources.tables import read_if_present

#: Buckets of a new table. One task merges one bucket, so tables that will hold billions of keys want more.
BUCKETS = 64

_LOG = "version long, batches array<string>, buckets array<int>, n_buckets int, schema string"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    log = read_if_present(spark, f"{root}/log")
    return sorted(r[0] for r in log.select("version").distinct().collect()) if log is not None else []


def applied_batches(spark: SparkSession, root: str) -> set[str]:
    """Names of all batches that committed versions have applied."""
    log = read_if_present(spark, f"{root}/log")
    return {r[0] for r in log.select(F.explode("batches")).distinct().collect()} if log is not None else set()


def current_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, root: str, buckets: Sequence[int] | None = None) -> DataFrame | None:
    """The table as of its latest commit, or None before the first one; with ``buckets``, only the rows of these."""
    log = read_if_present(spark, f"{root}/log")
    if log is None:
        return None
    schema = StructType.fromJson(json.loads(log.orderBy(F.desc("version")).select("schema").first()[0]))
    places = log.select(F.explode("buckets").alias("bucket"), "version").groupBy("bucket").agg(F.max("version").alias("version"))
    if buckets is not None:
        places = places.where(F.col("bucket").isin(list(buckets)))
    paths = [f"{root}/buckets/v={r['version']}/_bucket={r['bucket']}" for r in places.collect()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _log_commit(df: DataFrame, root: str, version: int, batches: Sequence[str], buckets: Sequence[int], n_buckets: int) -> None:
    row = (version, list(batches), list(buckets), n_buckets, df.schema.json())
    df.sparkSession.createDataFrame([row], _LOG).coalesce(1).write.mode("append").parquet(f"{root}/log")


def _bucket(keys: Sequence[str], n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def upsert(batch: DataFrame, root: str, version: int, key: str | Sequence[str], order: Sequence[str],
           batches: Sequence[str] = (), n_buckets: int = BUCKETS) -> None:
    """Merge ``batch`` into the table: per key, the row with the largest ``order`` tuple wins.

    Does nothing if ``version`` is committed already. Rows with a null key are left out. The first commit
    fixes the columns, their types and the number of buckets; later batches are cast to these types.
    """
    spark, keys = batch.sparkSession, [key] if isinstance(key, str) else list(key)
    log = read_if_present(spark, f"{root}/log")
    if log is not None:
        if not log.where(F.col("version") == version).isEmpty():
            return
        n_buckets, schema = log.select("n_buckets", "schema").first()
        batch = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in StructType.fromJson(json.loads(schema))])
    rows = latest_per_key(batch, keys, order).persist()
    try:
        touched = sorted(r[0] for r in rows.select(_bucket(keys, n_buckets)).distinct().collect())
        if touched:
            current = read_current(spark, root, touched)
            merged = rows if current is None else current.unionByName(rows)
            # Both sides hold a key once at most, so they are shuffled by bucket and merged where they are written.
            together = merged.withColumn("_bucket", _bucket(keys, n_buckets)).repartition("_bucket")
            latest_per_key(together, ["_bucket", *keys], order) \
                .write.mode("overwrite").partitionBy("_bucket").parquet(f"{root}/buckets/v={version}")
        _log_commit(batch, root, version, batches, touched, n_buckets)
    finally:
        rows.unpersist()


def replace(df: DataFrame, root: str, version: int) -> None:
    """Replace the whole table with ``df`` as version ``version`` (skipped if already committed).

    Meant for small tables that are always replaced, never upserted: they are a single bucket.
    """
    if version not in committed_versions(df.sparkSession, root):
        df.write.mode("overwrite").parquet(f"{root}/buckets/v={version}/_bucket=0")
        _log_commit(df, root, version, [], [0], 1)


def read_table_or_empty(spark: SparkSession, root: str, schema: str) -> DataFrame:
    current = read_current(spark, root)
    return current if current is not None else spark.createDataFrame([], schema)
