"""Clustering jobs: fits, assignments, centres, scores and sweeps over rating cards and clubs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmenta.functions.vectors import complete_features, with_assignment
from segmenta.operators import kmeans as km
from segmenta.operators.latest import latest_per_key
from segmenta.plans import duckdb_text as _sql
from segmenta.plans.segmentation import CardSegments, load_segments, reproducible_fits
from segmenta.schema import CARD_ID, OUTFIELD_SKILLS, TEAM_STYLE_FEATURES
from segmenta.sources.tables import read_table

SWEEP_KS = list(range(2, 18))


def centres_frame(spark: SparkSession, fit: km.ClusterFit) -> DataFrame:
    """(prediction, center array<double>, size) of a fit; k x d values, built on the driver."""
    rows = [(i, [float(v) for v in c], int(fit.sizes[i])) for i, c in enumerate(fit.centres)]
    schema = "prediction int, center array<double>, size bigint"
    return spark.createDataFrame(rows, schema)


def kmeans_fit_reproducible(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible k-means (k = 4) of the cards: one row per cluster with centre and final size."""
    return centres_frame(spark, load_segments(spark, base_dir).fit)


def kmeans_fit(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 1) -> DataFrame:
    """MLlib k-means (k-means|| start, 2 steps, seed 1, 20 rounds, tolerance 1e-4) of the cards.

    Sizes are those of the nearest-centre assignment (ties to the lower id).
    """
    cards = read_table(spark, base_dir, "player_cards")
    fit_input = km.fit_rows(cards, CARD_ID, OUTFIELD_SKILLS)
    vectors = km.as_vectors(fit_input, OUTFIELD_SKILLS).persist()
    try:
        centres = km.fit_mllib(vectors, k, seed=seed)
    finally:
        vectors.unpersist()
    fit = km.evaluate_centres(fit_input, OUTFIELD_SKILLS, {k: centres}, evaluate=False)[k]
    return centres_frame(spark, fit)


def kmeans_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fit row (repeats kept) with the id of its nearest k = 4 centre."""
    seg = load_segments(spark, base_dir)
    return seg.assigned().select(CARD_ID, "prediction")


def distance_to_center(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fit row with its cluster and squared distance to its own centre."""
    seg = load_segments(spark, base_dir)
    return seg.assigned().select(CARD_ID, "prediction", "distance_from_center")


def cluster_members(spark: SparkSession, base_dir: str, cluster: int = 1) -> DataFrame:
    """The fit rows of one cluster (repeats kept)."""
    seg = load_segments(spark, base_dir)
    return seg.assigned().where(F.col("prediction") == cluster).select(CARD_ID, "prediction")


def cluster_centers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The k = 4 centres unpivoted: one row per cluster and skill."""
    fit = load_segments(spark, base_dir).fit
    rows = [(i, name, float(v)) for i, c in enumerate(fit.centres) for name, v in zip(OUTFIELD_SKILLS, c)]
    return spark.createDataFrame(rows, "prediction int, feature string, value double")


def wss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-cluster sum of squared distances of the k = 4 fit to its final centres."""
    fit = load_segments(spark, base_dir).fit
    return spark.createDataFrame([(fit.k, float(fit.wss))], "k int, wss double")


def silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean squared-Euclidean silhouette of the k = 4 fit (null with one non-empty cluster)."""
    fit = load_segments(spark, base_dir, evaluate=True).fit
    return spark.createDataFrame([(fit.k, fit.silhouette)], "k int, silhouette double")


def silhouette_per_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean silhouette within each non-empty k = 4 cluster."""
    fit = load_segments(spark, base_dir, evaluate=True).fit
    per = fit.cluster_silhouette if fit.cluster_silhouette is not None else np.full(fit.n_clusters, np.nan)
    rows = [(i, int(fit.sizes[i]), None if np.isnan(per[i]) else float(per[i]))
            for i in range(fit.n_clusters) if fit.sizes[i] > 0]
    return spark.createDataFrame(rows, "prediction int, size bigint, silhouette double")


def _sweep(spark: SparkSession, base_dir: str) -> dict[int, km.ClusterFit]:
    cards = read_table(spark, base_dir, "player_cards")
    return reproducible_fits(km.fit_rows(cards, CARD_ID, OUTFIELD_SKILLS), CARD_ID, OUTFIELD_SKILLS, SWEEP_KS)


def kmeans_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible fits for k = 2..17 over one shared input: the size of every cluster."""
    fits = _sweep(spark, base_dir)
    rows = [(k, i, int(n)) for k, fit in sorted(fits.items()) for i, n in enumerate(fit.sizes)]
    return spark.createDataFrame(rows, "k int, prediction int, size bigint")


def metrics_frame(spark: SparkSession, fits: dict[int, km.ClusterFit], with_time: bool = True) -> DataFrame:
    """Model-selection table: one row per k with silhouette, WSS and (optionally) fit time."""
    if with_time:
        rows = [(k, f.silhouette, float(f.wss), int(f.fit_ms)) for k, f in sorted(fits.items())]
        return spark.createDataFrame(rows, "k int, silhouette double, wss double, fit_ms bigint")
    rows = [(k, f.silhouette, float(f.wss)) for k, f in sorted(fits.items())]
    return spark.createDataFrame(rows, "k int, silhouette double, wss double")


def sweep_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouette, WSS and fit time for k = 2..17.

    The sixteen fits share every pass over the data. ``fit_ms`` is the wall time of a k's passes, each
    divided among the k that took part by the time that the tasks spent on them.
    """
    return metrics_frame(spark, _sweep(spark, base_dir))


def best_k_by_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """The k of the sweep with the largest silhouette (ties to the smaller k)."""
    metrics = sweep_report(spark, base_dir)
    best = metrics.where(F.col("silhouette").isNotNull()) \
        .orderBy(F.col("silhouette").desc(), F.col("k").asc()).limit(1)
    return best.select("k", "silhouette", "wss")


def subcluster(spark: SparkSession, base_dir: str, parent: int = 1, k: int = 7) -> DataFrame:
    """Cluster the members of one k = 4 cluster again with k = 7, keeping the parent id."""
    seg = load_segments(spark, base_dir)
    members = seg.assigned().where(F.col("prediction") == parent)
    member_fit = km.fit_rows(members, CARD_ID, OUTFIELD_SKILLS)
    fit = reproducible_fits(member_fit, CARD_ID, OUTFIELD_SKILLS, [k])[k]
    out = with_assignment(members.withColumnRenamed("prediction", "old_prediction"), OUTFIELD_SKILLS,
                          fit.centre_list(), distance=None)
    return out.select(CARD_ID, F.col("old_prediction").cast("int"), "prediction")


def subcluster_profile(spark: SparkSession, base_dir: str, parent: int = 1, k: int = 7) -> DataFrame:
    """Position-label make-up of each k = 7 sub-cluster of one k = 4 cluster.

    Report rows of the parent cluster (recoded, one per card) are assigned to the sub-cluster
    centres; counts per (sub-cluster, label) carry their share of the parent cluster.
    """
    seg = load_segments(spark, base_dir)
    members = seg.assigned().where(F.col("prediction") == parent)
    fit = reproducible_fits(km.fit_rows(members, CARD_ID, OUTFIELD_SKILLS), CARD_ID, OUTFIELD_SKILLS, [k])[k]
    rows = seg.report_rows(columns=["position"] + OUTFIELD_SKILLS).where(F.col("prediction") == parent)
    rows = with_assignment(rows.withColumnRenamed("prediction", "old_prediction"), OUTFIELD_SKILLS,
                           fit.centre_list(), distance=None)
    counts = rows.groupBy("old_prediction", "prediction", "position").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(F.col("old_prediction").cast("int"), "prediction", "position", "count",
                         (F.col("count") * F.lit(100) / total).alias("percentage"))


def edition_segment_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each k = 4 segment among the report rows of each edition."""
    rows = load_segments(spark, base_dir).report_rows(columns=["edition"])
    counts = rows.groupBy("edition", "prediction").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("edition"))
    return counts.select("edition", "prediction", "count", (F.col("count") * F.lit(100) / total).alias("percentage"))


def cluster_size_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cluster: fit rows (repeats included), de-duplicated report rows and their share."""
    seg = load_segments(spark, base_dir)
    sizes = spark.createDataFrame([(i, int(n)) for i, n in enumerate(seg.fit.sizes)], "prediction int, fit_rows bigint")
    report = seg.report_rows(columns=[]).groupBy("prediction").agg(F.count(F.lit(1)).alias("report_rows"))
    out = sizes.join(report, "prediction", "left").fillna(0, ["report_rows"])
    total = F.sum("report_rows").over(Window.partitionBy())
    return out.select("prediction", "fit_rows", "report_rows",
                      F.try_divide(F.col("report_rows") * F.lit(100), total).cast("double").alias("percentage"))


def approx_skill_medians_by_cluster(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median of each outfield skill per cluster, from mergeable quantile sketches."""
    seg = load_segments(spark, base_dir)
    wide = seg.report_rows(columns=OUTFIELD_SKILLS).groupBy("prediction").agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in OUTFIELD_SKILLS]
    )
    return wide.unpivot(["prediction"], OUTFIELD_SKILLS, "feature", "median_value")


def approx_distinct_players_per_cluster(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players per cluster (HyperLogLog++, relative error ``rsd``)."""
    seg = load_segments(spark, base_dir)
    return seg.assigned().groupBy("prediction").agg(
        F.approx_count_distinct("player_id", rsd).alias("players"))


def segment_migration_between_editions(spark: SparkSession, base_dir: str, from_edition: int = 2024,
                                       to_edition: int = 2025) -> DataFrame:
    """How players moved between clusters from one edition to the next.

    Each player's newest fit row per edition (ties to the larger card id) is assigned to the
    fixed k = 4 centres; one aggregation by player picks both editions at once.
    """
    seg = load_segments(spark, base_dir)
    rows = seg.fit_rows().where(F.col("edition").isin(from_edition, to_edition))
    rows = seg.assign(rows)
    order = F.struct("updated_at", CARD_ID)
    per_player = rows.groupBy("player_id").agg(
        F.max_by("prediction", F.when(F.col("edition") == from_edition, order)).alias("from_cluster"),
        F.max_by("prediction", F.when(F.col("edition") == to_edition, order)).alias("to_cluster"),
    )
    moved = per_player.where(F.col("from_cluster").isNotNull() & F.col("to_cluster").isNotNull())
    return moved.groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("players"))


def current_card_segments(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Segment players by their current card only (newest update, ties to the larger card id)."""
    cards = read_table(spark, base_dir, "player_cards")
    current = latest_per_key(cards, "player_id", ["updated_at", CARD_ID])
    current = current.where(complete_features(current, OUTFIELD_SKILLS))
    seg = CardSegments(current, k)
    return seg.assign(current).select("player_id", CARD_ID, "prediction")


def team_style_segments(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Segment clubs by their latest style snapshot on eight tactical ratings."""
    attrs = read_table(spark, base_dir, "team_attributes")
    latest = latest_per_key(attrs, "team_id", ["recorded_at", "team_attr_id"])
    rows = latest.where(complete_features(latest, TEAM_STYLE_FEATURES))
    fit = reproducible_fits(km.fit_rows(rows, "team_id", TEAM_STYLE_FEATURES), "team_id", TEAM_STYLE_FEATURES, [k])[k]
    return with_assignment(rows, TEAM_STYLE_FEATURES, fit.centre_list(), distance=None).select("team_id", "prediction")


def single_column_mllib(spark: SparkSession, table: DataFrame, column: str = "build_up_play_speed",
                        k: int = 5, seed: int = 1) -> DataFrame:
    """MLlib k-means (k-means|| start, seed 1) of one numeric column: centre, size and the fit's silhouette.

    Rows with a null value are left out; sizes count rows nearest each centre (ties to the
    lower id) and the silhouette is that of the same assignment.
    """
    rows = table.where(F.col(column).isNotNull()).select(column)
    vectors = km.as_vectors(rows, [column])
    centres = km.fit_mllib(vectors, k, seed=seed)
    fit = km.evaluate_centres(rows, [column], {k: centres})[k]
    out = [(i, float(c[0]), int(fit.sizes[i]), fit.silhouette) for i, c in enumerate(fit.centres)]
    return spark.createDataFrame(out, "prediction int, center double, size bigint, silhouette double")


def team_speed_segmentation_job(spark: SparkSession, url: str, table: str = "team_attributes",
                                properties: dict[str, str] | None = None, partitions: int = 4) -> DataFrame:
    """The database example job: read the style table over JDBC in parallel id ranges, cluster build-up speed."""
    from segmenta.sources.jdbc import read_table_ranges

    attrs = read_table_ranges(spark, url, table, "team_attr_id", partitions, properties)
    return single_column_mllib(spark, attrs)


def cluster_single_column(spark: SparkSession, base_dir: str, column: str = "build_up_play_speed",
                          k: int = 5) -> DataFrame:
    """Segment style snapshots on one column into k clusters: centres, sizes and the silhouette."""
    attrs = read_table(spark, base_dir, "team_attributes")
    fit = reproducible_fits(km.fit_rows(attrs, "team_attr_id", [column]), "team_attr_id", [column], [k])[k]
    rows = [(i, float(c[0]), int(fit.sizes[i]), fit.silhouette) for i, c in enumerate(fit.centres)]
    return spark.createDataFrame(rows, "prediction int, center double, size bigint, silhouette double")


# Cross-check SQL (DuckDB): what the jobs above return, run by the tests.

_CENTRE_LIST = "[" + ", ".join(f"c.{f}" for f in OUTFIELD_SKILLS) + "]"

KMEANS_FIT_REPRODUCIBLE_SQL = _sql.with_fit(
    f"SELECT c.c AS prediction, any_value({_CENTRE_LIST}) AS center, count(a.rid) AS size FROM centres c "
    "LEFT JOIN assign a ON a.k = c.k AND a.prediction = c.c GROUP BY c.c",
    "player_cards", CARD_ID, OUTFIELD_SKILLS, [4])

KMEANS_ASSIGN_SQL = _sql.with_fit(
    "SELECT f.card_id, a.prediction FROM fit f JOIN assign a ON a.rid = f.rid",
    "player_cards", CARD_ID, OUTFIELD_SKILLS, [4])

DISTANCE_TO_CENTER_SQL = _sql.with_fit(
    "SELECT f.card_id, a.prediction, a.distance AS distance_from_center FROM fit f JOIN assign a ON a.rid = f.rid",
    "player_cards", CARD_ID, OUTFIELD_SKILLS, [4])

CLUSTER_MEMBERS_SQL = _sql.with_fit(
    "SELECT f.card_id, a.prediction FROM fit f JOIN assign a ON a.rid = f.rid WHERE a.prediction = 1",
    "player_cards", CARD_ID, OUTFIELD_SKILLS, [4])

CLUSTER_CENTERS_SQL = _sql.with_fit(
    "SELECT c AS prediction, feature, value FROM (UNPIVOT (SELECT * EXCLUDE (k) FROM centres) ON "
    + ", ".join(OUTFIELD_SKILLS) + " INTO NAME feature VALUE value)",
    "player_cards", CARD_ID, OUTFIELD_SKILLS, [4])

WSS_SQL = _sql.with_fit(
    "SELECT 4 AS k, sum(distance) AS wss FROM assign",
    "player_cards", CARD_ID, OUTFIELD_SKILLS, [4])

SILHOUETTE_SQL = _sql.with_fit(
    "SELECT k, silhouette FROM sil",
    "player_cards", CARD_ID, OUTFIELD_SKILLS, [4], silhouette=True)

SILHOUETTE_PER_CLUSTER_SQL = _sql.with_fit(
    "SELECT own AS prediction, count(*) AS size, avg(s) AS silhouette FROM srow GROUP BY own",
    "player_cards", CARD_ID, OUTFIELD_SKILLS, [4], silhouette=True)

KMEANS_SWEEP_SQL = _sql.with_fit(
    "SELECT c.k, c.c AS prediction, count(a.rid) AS size FROM centres c "
    "LEFT JOIN assign a ON a.k = c.k AND a.prediction = c.c GROUP BY c.k, c.c",
    "player_cards", CARD_ID, OUTFIELD_SKILLS, SWEEP_KS)

BEST_K_BY_SILHOUETTE_SQL = _sql.with_fit(
    "SELECT s.k, s.silhouette, w.wss FROM sil s JOIN (SELECT k, sum(distance) AS wss FROM assign GROUP BY k) w "
    "ON w.k = s.k WHERE s.silhouette IS NOT NULL ORDER BY s.silhouette DESC, s.k LIMIT 1",
    "player_cards", CARD_ID, OUTFIELD_SKILLS, SWEEP_KS, silhouette=True)

SUBCLUSTER_SQL = (
    "WITH " + _sql.lloyd_ctes("player_cards", CARD_ID, OUTFIELD_SKILLS, [4]) + ",\n"
    + _sql.lloyd_ctes("(SELECT f.* EXCLUDE (rid) FROM fit f JOIN assign a ON a.rid = f.rid WHERE a.prediction = 1)",
                      CARD_ID, OUTFIELD_SKILLS, [7], prefix="sub_")
    + "\nSELECT f.card_id, 1 AS old_prediction, a.prediction FROM sub_fit f JOIN sub_assign a ON a.rid = f.rid"
)

CLUSTER_SINGLE_COLUMN_SQL = _sql.with_fit(
    "SELECT c.c AS prediction, c.build_up_play_speed AS center, count(a.rid) AS size, "
    "any_value((SELECT silhouette FROM sil)) AS silhouette FROM centres c "
    "LEFT JOIN assign a ON a.k = c.k AND a.prediction = c.c GROUP BY c.c, c.build_up_play_speed",
    "team_attributes", "team_attr_id", ["build_up_play_speed"], [5], silhouette=True)

_LATEST_TEAM_ATTRIBUTES = (
    "(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY team_id "
    "ORDER BY recorded_at DESC, team_attr_id DESC) AS rn FROM team_attributes) WHERE rn = 1)"
)

TEAM_STYLE_SEGMENTS_SQL = _sql.with_fit(
    "SELECT f.team_id, a.prediction FROM fit f JOIN assign a ON a.rid = f.rid",
    _LATEST_TEAM_ATTRIBUTES, "team_id", TEAM_STYLE_FEATURES, [4])

_CURRENT_CARDS = (
    "(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY player_id "
    "ORDER BY updated_at DESC, card_id DESC) AS rn FROM player_cards WHERE player_id IS NOT NULL) WHERE rn = 1)"
)

CURRENT_CARD_SEGMENTS_SQL = _sql.with_fit(
    "SELECT f.player_id, f.card_id, a.prediction FROM fit f JOIN assign a ON a.rid = f.rid",
    _CURRENT_CARDS, CARD_ID, OUTFIELD_SKILLS, [4])

CLUSTER_SIZE_SUMMARY_SQL = _sql.with_segments(
    "SELECT c.c AS prediction, (SELECT count(*) FROM assign a WHERE a.prediction = c.c) AS fit_rows, "
    "(SELECT count(*) FROM report r WHERE r.prediction = c.c) AS report_rows, "
    "(SELECT count(*) FROM report r WHERE r.prediction = c.c) * 100 / (SELECT count(*) FROM report) AS percentage "
    "FROM centres c")

SEGMENT_MIGRATION_BETWEEN_EDITIONS_SQL = _sql.with_segments(
    "SELECT a.prediction AS from_cluster, b.prediction AS to_cluster, count(*) AS players FROM "
    "(SELECT * FROM (SELECT player_id, prediction, row_number() OVER (PARTITION BY player_id "
    " ORDER BY updated_at DESC, card_id DESC) AS rn FROM assigned WHERE edition = 2024) WHERE rn = 1) a JOIN "
    "(SELECT * FROM (SELECT player_id, prediction, row_number() OVER (PARTITION BY player_id "
    " ORDER BY updated_at DESC, card_id DESC) AS rn FROM assigned WHERE edition = 2025) WHERE rn = 1) b "
    "ON a.player_id = b.player_id GROUP BY ALL")

SUBCLUSTER_PROFILE_SQL = (
    "WITH " + _sql.card_segments_ctes(4) + ",\n"
    + _sql.lloyd_ctes("(SELECT f.* EXCLUDE (rid) FROM fit f JOIN assign a ON a.rid = f.rid WHERE a.prediction = 1)",
                      CARD_ID, OUTFIELD_SKILLS, [7], prefix="sub_")
    + ",\nsub_report AS (SELECT r.card_id, r.position, struct_extract(min(struct_pack(d := "
    + _sql.distance_sql("r", "c", OUTFIELD_SKILLS) + ", c := c.c)), 'c') AS prediction "
    "FROM report r, sub_centres c WHERE r.prediction = 1 GROUP BY r.card_id, r.position, r.distance_from_center)"
    "\nSELECT 1 AS old_prediction, prediction, position, count(*) AS count, "
    "count(*) * 100 / sum(count(*)) OVER () AS percentage FROM sub_report GROUP BY prediction, position")

EDITION_SEGMENT_SHARES_SQL = _sql.with_segments(
    ", c AS (SELECT edition, prediction, count(*) AS count FROM (SELECT DISTINCT card_id, edition, prediction "
    "FROM report) GROUP BY ALL) SELECT edition, prediction, count, count * 100 / sum(count) OVER "
    "(PARTITION BY edition) AS percentage FROM c")
