"""Scoring a new edition of cards with segments that were fitted, once, on the earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.operators import reports as rep
from segmenta.operators.kmeans import fit_reproducible, fit_rows
from segmenta.plans import duckdb_text as _sql
from segmenta.plans.audits import write_quarantine
from segmenta.plans.reports import export_rows, top_n_rows
from segmenta.plans.segmentation import DEFAULT_K, CardSegments
from segmenta.schema import CARD_ID, OUTFIELD_SKILLS
from segmenta.sources.csv import write_csv
from segmenta.sources.models import load_centres, save_centres
from segmenta.sources.tables import read_table, work_dir


def segment_drift(seg: CardSegments, is_new) -> DataFrame:
    """Per cluster: earlier and new cards, and their mean squared distance to the saved centre. Each card counts once."""
    rows = seg.assigned().select(CARD_ID, is_new.alias("new"), "prediction", "distance_from_center").distinct()
    figures = []
    for name, chosen in (("earlier", ~F.col("new")), ("new", F.col("new"))):
        figures += [F.count(F.when(chosen, 1)).alias(f"{name}_cards"), F.avg(F.when(chosen, F.col("distance_from_center"))).alias(f"{name}_distance")]
    clusters = rows.sparkSession.range(seg.k).select(F.col("id").cast("int").alias("prediction"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("earlier_cards", "new_cards")]
    return clusters.join(rows.groupBy("prediction").agg(*figures), "prediction", "left") \
        .select("prediction", *counts, "earlier_distance", "new_distance")


def saved_model_scoring_job(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """How well segments fitted on earlier editions still fit the newest one.

    The centres are saved under ``model_dir``; if a model is there already, it is used and nothing is fitted.
    Writes, for the newest edition, the cards without all skills (``quarantine``), the contingency of clusters and
    positions, the ten farthest cards of each cluster and the labelled export under ``out_dir``. Returns the
    comparison per cluster; it has no rows if no earlier card can be fitted.
    """
    out_dir = out_dir or work_dir(spark, "saved_model_reports")
    model_dir = model_dir or work_dir(spark, "segment_model")
    cards = read_table(spark, base_dir, "player_cards")
    newest = cards.agg(F.max("edition")).first()[0]
    is_new = F.col("edition") == F.lit(newest)
    if load_centres(spark, model_dir, OUTFIELD_SKILLS) is None:
        earlier = fit_rows(cards.where(~is_new), CARD_ID, OUTFIELD_SKILLS)
        fit = fit_reproducible(earlier, CARD_ID, OUTFIELD_SKILLS, [DEFAULT_K], evaluate=False)[DEFAULT_K]
        save_centres(spark, model_dir, OUTFIELD_SKILLS, fit.centres)
    centres = load_centres(spark, model_dir, OUTFIELD_SKILLS)
    new_cards = cards.where(is_new)
    write_quarantine(new_cards, f"{out_dir}/quarantine")
    if not len(centres):
        return spark.createDataFrame([], "prediction int, earlier_cards long, new_cards long, earlier_distance double, new_distance double")
    latest = CardSegments(new_cards, centres=centres)
    write_csv(rep.cluster_contingency(latest.report_rows(columns=["position"])), f"{out_dir}/contingency")
    write_csv(top_n_rows(latest), f"{out_dir}/farthest")
    write_csv(export_rows(latest), f"{out_dir}/labelled_export")
    return segment_drift(CardSegments(cards, centres=centres), is_new)


# Cross-check SQL (DuckDB): what the job above returns, run by the tests.

_EARLIER = "(SELECT * FROM player_cards WHERE edition < (SELECT max(edition) FROM player_cards))"

SAVED_MODEL_SCORING_JOB_SQL = _sql.with_fit(
    ", scored AS (SELECT p.card_id, p.edition = (SELECT max(edition) FROM player_cards) AS new, min(struct_pack(d := "
    + _sql.distance_sql("p", "c", OUTFIELD_SKILLS) + ", c := c.c)) AS best FROM (SELECT DISTINCT * FROM player_cards WHERE "
    + _sql.complete_sql(OUTFIELD_SKILLS) + ") p, centres c GROUP BY ALL) "
    "SELECT c.c AS prediction, count(*) FILTER (NOT s.new) AS earlier_cards, count(*) FILTER (s.new) AS new_cards, "
    "avg(s.best.d) FILTER (NOT s.new) AS earlier_distance, avg(s.best.d) FILTER (s.new) AS new_distance "
    "FROM centres c LEFT JOIN scored s ON s.best.c = c.c GROUP BY c.c", _EARLIER, CARD_ID, OUTFIELD_SKILLS, [DEFAULT_K])
