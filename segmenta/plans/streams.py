"""Streaming jobs over the card table, each run to the end of its input and read back from its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.plans import duckdb_text as _sql
from segmenta.plans.segmentation import load_segments
from segmenta.schema import CARD_ID, OUTFIELD_SKILLS
from segmenta.sources import versioned
from segmenta.sources.tables import read_if_present, work_dir
from segmenta.streaming import cards as streams


def card_files(base_dir: str) -> str:
    """Glob of the card table's Parquet file(s) in a table folder."""
    return f"{base_dir.rstrip('/')}/player_cards*.parquet"


def stream_position_distribution(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Distinct arriving cards per position label with their share, after the whole stream has arrived."""
    root = root or work_dir(spark, "stream_position_distribution")
    streams.position_distribution(spark, card_files(base_dir), root)
    return versioned.read_table_or_empty(spark, f"{root}/table", "position string, count bigint, percentage double")


def _centres(spark: SparkSession, base_dir: str, root: str):
    return streams.fixed_centres(spark, root, lambda: load_segments(spark, base_dir).centres)


def stream_assign_cards(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Every distinct arriving card with complete skills, assigned to the fixed k = 4 centres."""
    root = root or work_dir(spark, "stream_assign_cards")
    streams.assign_cards(spark, card_files(base_dir), root, _centres(spark, base_dir, root))
    out = read_if_present(spark, f"{root}/assigned")
    if out is None:
        return spark.createDataFrame([], "card_id bigint, prediction int, distance_from_center double")
    return out.select("card_id", "prediction", "distance_from_center")


def stream_current_cards(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The current card of every player, maintained from the card stream."""
    root = root or work_dir(spark, "stream_current_cards")
    streams.current_cards(spark, card_files(base_dir), root)
    return versioned.read_table_or_empty(
        spark, f"{root}/table",
        "player_id bigint, card_id bigint, updated_at timestamp_ntz, overall int, position string, club_id bigint")


def stream_daily_cluster_counts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Distinct arriving cards per day of rating update and k = 4 segment, late cards included."""
    root = root or work_dir(spark, "stream_daily_cluster_counts")
    streams.daily_cluster_counts(spark, card_files(base_dir), root, _centres(spark, base_dir, root))
    table = versioned.read_table_or_empty(spark, f"{root}/table",
                                          "day date, prediction int, cards bigint, batch bigint")
    return table.select("day", F.col("prediction").cast("int"), "cards")


# Cross-check SQL (DuckDB): the final results of the streams above, run by the tests.

STREAM_POSITION_DISTRIBUTION_SQL = (
    "WITH c AS (SELECT label AS position, count(DISTINCT card_id) AS count FROM (SELECT card_id, "
    + _sql.recode_sql("position") + " AS label FROM player_cards) GROUP BY label) "
    "SELECT position, count, count * 100 / sum(count) OVER () AS percentage FROM c")

STREAM_ASSIGN_CARDS_SQL = _sql.with_fit(
    "SELECT DISTINCT f.card_id, a.prediction, a.distance AS distance_from_center FROM fit f "
    "JOIN assign a ON a.rid = f.rid", "player_cards", CARD_ID, OUTFIELD_SKILLS, [4])

STREAM_CURRENT_CARDS_SQL = (
    "SELECT player_id, card_id, updated_at, overall, position, club_id FROM (SELECT *, row_number() OVER "
    "(PARTITION BY player_id ORDER BY updated_at DESC, card_id DESC) AS rn FROM player_cards "
    "WHERE player_id IS NOT NULL) WHERE rn = 1")

STREAM_DAILY_CLUSTER_COUNTS_SQL = _sql.with_fit(
    "SELECT CAST(f.updated_at AS DATE) AS day, a.prediction, count(DISTINCT f.card_id) AS cards FROM fit f "
    "JOIN assign a ON a.rid = f.rid GROUP BY ALL", "player_cards", CARD_ID, OUTFIELD_SKILLS, [4])
