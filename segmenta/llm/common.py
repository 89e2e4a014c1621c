"""Helpers shared by the text modules: tokens, hold-out splits, id digests and tables that cut lineage."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmenta.sources.tables import work_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows of text handed to numpy at a time; keeps a task's memory flat however long the texts are.
ROWS_PER_STEP = 256


def lower_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text with A-Z in lower case (bytes methods touch ASCII only)."""
    return text.lower().split() if text else []


def text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Short slices of each batch with their ``text`` column as bytes; null texts are empty."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_STEP):
            part = batch.slice(start, ROWS_PER_STEP)
            yield part, [t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()]


def id_remainder(id_col: str, modulus: int) -> Column:
    """crc32 of the id as text, modulo ``modulus``: a split that never changes. A null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % modulus


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written to the cluster's shared folder and read back.

    Later steps read the files again instead of recomputing, and survive lost executors.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -60.0, 60.0)))


def labelled_sample(labels: DataFrame, documents: DataFrame, label: str, keep: Column, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled texts as (doc_id, text, label), chosen by a hash of the id.

    Only the ids are ordered; texts join afterwards. Null labels are left out.
    """
    chosen = (
        labels.where(keep & F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def schema_with(df: DataFrame, extra: str) -> T.StructType:
    """The schema of ``df`` followed by the columns that ``extra`` declares."""
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(extra).fields])


def sent(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcasts ``value`` and returns a function that fetches it in a task.

    Each Python worker unpacks it once and keeps it, with what it may have remembered, for later tasks.
    """
    box = spark.sparkContext.broadcast([cloudpickle.dumps(value)])

    def fetch() -> Any:
        held = box.value
        if isinstance(held[0], bytes):
            held[0] = pickle.loads(held[0])
        return held[0]

    return fetch
