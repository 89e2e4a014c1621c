"""Streaming jobs over rating cards arriving as Parquet files, in file (arrival) order.

Every job keeps its progress and state in a checkpoint folder, so a stopped job resumes
where it stopped. Re-sent cards (same card_id) are dropped with streaming
de-duplication, whose state lives in the checkpointed state store. Results reach their
tables through ``foreachBatch`` with the micro-batch id as version, so a batch replayed
after a restart rewrites the same version instead of adding rows twice.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.labels import recode_label
from segmenta.functions.vectors import complete_features, missing_feature_names, with_assignment
from segmenta.operators.reports import percent_of_total
from segmenta.schema import CARD_ID, CARD_SCHEMA, OUTFIELD_SKILLS
from segmenta.sources import versioned
from segmenta.sources.tables import read_if_present


#: Size of the files that one micro-batch reads. Every batch has a fixed cost and rewrites the part of the table that it
#: touches, so batches follow the amount of data and not the number of files.
BYTES_PER_BATCH = 1 << 30


def card_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream of cards from Parquet files under ``path`` (a folder or a glob), oldest files first."""
    return (spark.readStream.schema(CARD_SCHEMA).option("maxBytesPerTrigger", BYTES_PER_BATCH)
            .option("latestFirst", "false").parquet(path))


def _run(stream: DataFrame, checkpoint: str, handler, until_done: bool = True, mode: str = "append",
         name: str | None = None):
    """Start a foreachBatch query; with ``until_done`` process everything available and stop.

    Stateful operators get the session's ``spark.sql.shuffle.partitions`` on their first start;
    the checkpoint keeps that number for every restart.
    """
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


def position_distribution(spark: SparkSession, source: str, root: str, until_done: bool = True):
    """Running count of distinct cards per position label, kept in ``root/table``.

    Returns the streaming query (finished when ``until_done``).
    """
    cards = card_stream(spark, source).dropDuplicates([CARD_ID])
    counts = cards.groupBy(recode_label(F.col("position")).alias("position")).agg(F.count(F.lit(1)).alias("count"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table = percent_of_total(batch, "count").select("position", "count", "percentage")
        versioned.replace(table, f"{root}/table", batch_id)

    return _run(counts, f"{root}/checkpoint", handle, until_done, mode="complete")


def fixed_centres(spark: SparkSession, root: str, compute) -> np.ndarray:
    """Centres stored with a job's state: computed by ``compute()`` on the first start, read back afterwards."""
    path = f"{root}/centres"
    stored = read_if_present(spark, path)
    if stored is not None:
        return np.array([r["center"] for r in stored.orderBy("prediction").collect()], dtype=np.float64)
    centres = np.asarray(compute(), dtype=np.float64)
    rows = [(i, [float(v) for v in c]) for i, c in enumerate(centres)]
    spark.createDataFrame(rows, "prediction int, center array<double>").coalesce(1).write.parquet(path)
    return centres


def assign_cards(spark: SparkSession, source: str, root: str, centres: np.ndarray, until_done: bool = True):
    """Assign each new card to the nearest fixed centre; append to ``root/assigned``.

    Cards with a missing skill go to ``root/quarantine`` with the missing skill names.
    Both tables hold one folder per micro-batch (``batch=<id>``), rewritten on replay.
    """
    cards = card_stream(spark, source).select(CARD_ID, "updated_at", *OUTFIELD_SKILLS).dropDuplicates([CARD_ID])
    centre_list = [[float(v) for v in c] for c in centres]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ok = complete_features(batch, OUTFIELD_SKILLS)
            good = with_assignment(batch.where(ok), OUTFIELD_SKILLS, centre_list)
            good.select(CARD_ID, "prediction", "distance_from_center", "updated_at") \
                .write.mode("overwrite").parquet(f"{root}/assigned/batch={batch_id}")
            batch.where(~ok).select(CARD_ID, missing_feature_names(batch, OUTFIELD_SKILLS).alias("null_features")) \
                .write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    return _run(cards, f"{root}/checkpoint", handle, until_done)


CURRENT_COLUMNS = ["player_id", CARD_ID, "updated_at", "overall", "position", "club_id"]


def current_cards(spark: SparkSession, source: str, root: str, until_done: bool = True):
    """Keep the current card of every player (latest update, ties to the larger card id) in ``root/table``.

    The newest card per player is kept in the state store; each micro-batch upserts the
    players it changed. A late card never replaces a newer one, whatever its arrival time.
    """
    cards = card_stream(spark, source).where(F.col("player_id").isNotNull())
    newest = F.max_by(F.struct(*[F.col(c) for c in CURRENT_COLUMNS]), F.struct("updated_at", CARD_ID))
    per_player = cards.groupBy("player_id").agg(newest.alias("card")).select("card.*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        versioned.upsert(batch.select(*CURRENT_COLUMNS), f"{root}/table", batch_id, "player_id",
                         ["updated_at", CARD_ID])

    return _run(per_player, f"{root}/checkpoint", handle, until_done, mode="update")


def daily_cluster_counts(spark: SparkSession, source: str, root: str, centres: np.ndarray,
                         until_done: bool = True):
    """Distinct cards per UTC day of their rating update and nearest fixed centre, in ``root/table``.

    The day is the calendar day of ``updated_at`` (stored as UTC wall-clock time). Cards count
    however late they arrive and in whatever order the files come, so the de-duplication state
    keeps one entry per distinct card; use the RocksDB state store for very large streams.
    """
    centre_list = [[float(v) for v in c] for c in centres]
    cards = card_stream(spark, source).dropDuplicates([CARD_ID])
    cards = cards.where(complete_features(cards, OUTFIELD_SKILLS))
    assigned = with_assignment(cards, OUTFIELD_SKILLS, centre_list, distance=None)
    counts = assigned.groupBy(F.to_date("updated_at").alias("day"), "prediction") \
        .agg(F.count(F.lit(1)).alias("cards"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("day", "prediction", "cards",
                            F.lit(batch_id).cast("long").alias("batch"))
        versioned.upsert(rows, f"{root}/table", batch_id, ["day", "prediction"], ["batch"])

    return _run(counts, f"{root}/checkpoint", handle, until_done, mode="update")
