"""Batch upsert of arriving cards into a current-card table (one row per player)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.plans.segmentation import content_key
from segmenta.schema import CARD_COLUMNS, CARD_ID
from segmenta.sources import versioned
from segmenta.sources.tables import read_table, work_dir


def monthly_batches(ingested: Column) -> Column:
    """Batch id of a card: the year and month of its arrival as yyyymm (ordered like arrival)."""
    return (F.year(ingested) * 100 + F.month(ingested)).cast("long")


def upsert_current_cards(spark: SparkSession, cards: DataFrame, root: str, delivery: str, batch_of=monthly_batches,
                         batches_per_commit: int | None = 12, stop_after: int | None = None) -> list[int]:
    """Apply one delivery of cards to the current-card table under ``root``; return the batches applied now.

    ``delivery`` names the delivery. Its arrival batches are logged under that name, so a rerun
    or a restart after a stop applies only what is missing, while another delivery is applied in
    full even when its cards are of the same months. Per player the card with the latest
    ``updated_at`` (ties to the larger card id) wins, so late cards never replace newer ones and
    the final table does not depend on the order of deliveries or batches.
    ``batches_per_commit`` groups batches into one commit (a year of monthly batches by default;
    None commits all at once); ``stop_after`` stops after that many commits. Cards without an
    arrival time form a batch of their own, number 0.
    """
    tagged = cards.withColumn("_batch", F.coalesce(batch_of(F.col("ingested_at")), F.lit(0)))
    batches = sorted(r[0] for r in tagged.select("_batch").distinct().collect())
    done = versioned.applied_batches(spark, root)
    pending = [b for b in batches if f"{delivery}/{b}" not in done]
    group = batches_per_commit or max(len(pending), 1)
    version = versioned.current_version(spark, root)
    version = 0 if version is None else version + 1
    applied: list[int] = []
    for n, i in enumerate(range(0, len(pending), group)):
        if stop_after is not None and n >= stop_after:
            break
        chunk = pending[i:i + group]
        rows = tagged.where(F.col("_batch").isin(chunk)).select(*CARD_COLUMNS)
        versioned.upsert(rows, root, version + n, "player_id", ["updated_at", CARD_ID], [f"{delivery}/{b}" for b in chunk])
        applied += chunk
    return applied


def current_cards_upsert_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Merge all cards, batch by batch in arrival order, into a current-card table; return the table.

    The delivery is named by its content, so a rerun applies nothing twice, and a table that has grown is applied anew.
    """
    root = root or work_dir(spark, "current_cards")
    cards = read_table(spark, base_dir, "player_cards")
    upsert_current_cards(spark, cards, root, content_key(cards))
    return versioned.read_current(spark, root).select(*CARD_COLUMNS)


# Cross-check SQL (DuckDB): the final table of the job above, run by the tests.

CURRENT_CARDS_UPSERT_JOB_SQL = (
    "SELECT " + ", ".join(CARD_COLUMNS) + " FROM (SELECT *, row_number() OVER (PARTITION BY player_id "
    "ORDER BY updated_at DESC, card_id DESC) AS rn FROM player_cards WHERE player_id IS NOT NULL) WHERE rn = 1")
