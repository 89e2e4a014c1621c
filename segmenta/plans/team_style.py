"""Player segments of slow, balanced and fast teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmenta.operators import reports as rep
from segmenta.operators.asof import latest_known
from segmenta.plans import duckdb_text as _sql
from segmenta.plans.segmentation import load_segments
from segmenta.sources.tables import read_table, stored


def segment_mix_by_team_style(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report rows per team style and segment, with each segment's share of the style.

    A card's style is the build-up speed class of its club when the card was issued. Cards without a club, or older than
    their club's first snapshot, have a null style of their own.
    """
    rows = load_segments(spark, base_dir).report_rows(columns=["club_id", "updated_at"])
    cards = stored(rows.select("club_id", "updated_at", "prediction"), "team-style-cards")
    styles = latest_known(cards, read_table(spark, base_dir, "team_attributes"), "club_id", "updated_at",
                          "team_id", "recorded_at", "team_attr_id", ["build_up_play_speed_class"])
    named = styles.withColumnRenamed("build_up_play_speed_class", "style")
    return rep.frequency(named, ["style", "prediction"], ["style"]).select("style", "prediction", "count", "percentage")


# Cross-check SQL (DuckDB): what the job above returns, run by the tests.

SEGMENT_MIX_BY_TEAM_STYLE_SQL = _sql.with_segments(
    ", styled AS (SELECT r.prediction, (SELECT t.build_up_play_speed_class FROM team_attributes t WHERE t.team_id = r.club_id "
    "AND t.recorded_at <= r.updated_at ORDER BY t.recorded_at DESC, t.team_attr_id DESC LIMIT 1) AS style FROM report r) "
    "SELECT style, prediction, count(*) AS count, count(*) * 100 / sum(count(*)) OVER (PARTITION BY style) AS percentage "
    "FROM styled GROUP BY style, prediction")
