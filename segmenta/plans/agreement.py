"""Jobs that measure how well the k = 4 clusters match the players' real roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.labels import COARSE_ROLE_NAMES, COARSE_ROLES, FINE_ROLES, FIXED_ROLE_PAIRING, label_role, recode_label, role_group
from segmenta.functions.vectors import complete_features
from segmenta.operators import agreement as agr
from segmenta.operators import reports as rep
from segmenta.plans import duckdb_text as _sql
from segmenta.plans.reports import RECODED_SELECT_SQL
from segmenta.plans.segmentation import CardSegments, load_segments
from segmenta.schema import CARD_ID
from segmenta.sources.csv import read_csv, write_csv
from segmenta.sources.tables import stored, work_dir


def role_cells(seg: CardSegments, taxonomy: dict = COARSE_ROLES) -> DataFrame:
    """(role_group, position, prediction, n): distinct cards per role, label and cluster, from one pass over the cards.

    Cards that lack an outfield skill have a null ``prediction``. The table is written, as all reports on
    agreement are sums over it; its size depends on the roles and clusters alone.
    """
    cluster = F.when(complete_features(seg.cards, seg.features), F.col("prediction"))
    cards = seg.assign(seg.cards).select(
        CARD_ID, role_group(F.col("position"), taxonomy).alias("role_group"), recode_label(F.col("position")).alias("position"), cluster.alias("prediction"))
    return stored(cards.distinct().groupBy("role_group", "position", "prediction").agg(F.count(F.lit(1)).alias("n")), "role-cells")


def _summed(cells: DataFrame, *keys: str) -> DataFrame:
    """Cards per combination of ``keys``, those without one left out."""
    return cells.dropna(subset=list(keys)).groupBy(*keys).agg(F.sum("n").alias("n"))


def _coarse_matches(cells: DataFrame) -> DataFrame:
    counted = lambda *keys: _summed(cells, *keys).withColumnRenamed("n", "count")
    pairing = agr.majority_pairing(_summed(cells, "role_group", "prediction"))
    return agr.match_cluster_counts(counted("role_group", "position"), counted("prediction", "position"), pairing)


def match_cluster_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each label of each coarse role: its distinct rows and how many sit in the role's cluster."""
    return _coarse_matches(role_cells(load_segments(spark, base_dir)))


def cluster_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recall and precision of each coarse role against the cluster holding most of its rows."""
    cells = role_cells(load_segments(spark, base_dir))
    return agr.agreement(_coarse_matches(cells), _summed(cells, "prediction"))


def cluster_agreement_fine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recall of each of the twelve fine roles against the cluster holding most of its rows."""
    counts = _summed(role_cells(load_segments(spark, base_dir), FINE_ROLES), "role_group", "prediction")
    paired = agr.majority_pairing(counts).join(counts, "role_group").groupBy("role_group", "cluster").agg(
        F.sum(F.when(F.col("prediction") == F.col("cluster"), F.col("n"))).alias("matched"), F.sum("n").alias("role_size"))
    return paired.select(
        F.col("role_group").cast("int"), F.col("cluster").cast("int"), "matched", "role_size",
        F.try_divide("matched", "role_size").cast("double").alias("recall"),
    )


def role_recall(contingency: DataFrame, distribution: DataFrame, pairing: dict[str, int] | None = None) -> DataFrame:
    """Recall of each coarse role in its hand-paired cluster, from written report tables.

    ``contingency`` is (prediction, position label, count); ``distribution`` is the per-role
    (role_group, position label, count) table of distinct cards.
    """
    pairing = pairing or FIXED_ROLE_PAIRING
    spark = contingency.sparkSession
    names = {name: group for group, name in COARSE_ROLE_NAMES.items()}
    roles = spark.createDataFrame([(name, names[name], cluster) for name, cluster in pairing.items()],
                                  "role string, role_group int, cluster int")
    label_groups = spark.createDataFrame(list(label_role(COARSE_ROLES).items()), "position string, role_group int")
    cells = contingency.join(label_groups, "position").select(
        F.col("prediction").cast("int").alias("cluster"), "role_group", F.col("count").cast("long").alias("n"))
    matched = roles.join(cells, ["role_group", "cluster"], "left").groupBy("role", "role_group", "cluster") \
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("matched"))
    sizes = distribution.groupBy(F.col("role_group").cast("int").alias("role_group")) \
        .agg(F.sum(F.col("count").cast("long")).alias("role_size"))
    out = matched.join(sizes, "role_group", "left").fillna(0, ["role_size"])
    return out.select("role", F.col("cluster").cast("int"), F.col("matched").cast("long"),
                      F.col("role_size").cast("long"),
                      F.try_divide(F.col("matched"), F.col("role_size")).cast("double").alias("recall"))


def role_recall_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the contingency and role-group reports as CSV, read them back and report each role's recall."""
    out_dir = out_dir or work_dir(spark, "role_recall")
    cells = role_cells(load_segments(spark, base_dir))
    counted = lambda *keys: _summed(cells, *keys).withColumnRenamed("n", "count")
    contingency = rep.percent_of_total(counted("prediction", "position"))
    distribution = rep.percent_of_total(counted("role_group", "position"), by=["role_group"])
    write_csv(contingency, f"{out_dir}/cluster_count")
    write_csv(distribution, f"{out_dir}/correct_position")
    contingency_back = read_csv(spark, f"{out_dir}/cluster_count",
                                "prediction int, position string, count bigint, percentage double")
    distribution_back = read_csv(spark, f"{out_dir}/correct_position",
                                 "role_group int, position string, count bigint, percentage double")
    return role_recall(contingency_back, distribution_back)


# Cross-check SQL (DuckDB): what the jobs above return, run by the tests.

_GROUP_ROWS = (
    f", g AS (SELECT DISTINCT {RECODED_SELECT_SQL}, {_sql.role_sql('position')} AS role_group FROM player_cards "
    f"WHERE {_sql.role_sql('position')} IS NOT NULL), "
    "dist AS (SELECT role_group, position, count(*) AS total FROM g GROUP BY ALL), "
    "rc AS (SELECT role_group, prediction, count(*) AS n FROM report WHERE role_group IS NOT NULL GROUP BY ALL), "
    "pair AS (SELECT role_group, arg_max(prediction, (n, -prediction)) AS cluster FROM rc GROUP BY role_group), "
    "cells AS (SELECT prediction, position, count(*) AS matched FROM report GROUP BY ALL), "
    "mcc AS (SELECT d.role_group, d.position, d.total, p.cluster, coalesce(c.matched, 0) AS matched FROM dist d "
    "LEFT JOIN pair p ON p.role_group = d.role_group LEFT JOIN cells c ON c.prediction = p.cluster "
    "AND c.position = d.position) ")

MATCH_CLUSTER_COUNTS_SQL = _sql.with_segments(_GROUP_ROWS + "SELECT * FROM mcc")

CLUSTER_AGREEMENT_SQL = _sql.with_segments(
    _GROUP_ROWS + ", per AS (SELECT role_group, any_value(cluster) AS cluster, sum(matched) AS matched, "
    "sum(total) AS role_size FROM mcc GROUP BY role_group), "
    "sz AS (SELECT prediction, count(*) AS n FROM report GROUP BY prediction) "
    "SELECT per.role_group, per.cluster, CAST(per.matched AS BIGINT) AS matched, CAST(per.role_size AS BIGINT) AS role_size, coalesce(sz.n, 0) AS cluster_size, "
    "CASE WHEN per.role_size = 0 THEN NULL ELSE per.matched / per.role_size END AS recall, "
    "CASE WHEN coalesce(sz.n, 0) = 0 THEN NULL ELSE per.matched / sz.n END AS precision "
    "FROM per LEFT JOIN sz ON sz.prediction = per.cluster")

CLUSTER_AGREEMENT_FINE_SQL = _sql.with_segments(
    ", rc AS (SELECT fine_group AS role_group, prediction, count(*) AS n FROM report WHERE fine_group IS NOT NULL "
    "GROUP BY ALL), pair AS (SELECT role_group, arg_max(prediction, (n, -prediction)) AS cluster, sum(n) AS role_size "
    "FROM rc GROUP BY role_group) SELECT p.role_group, p.cluster, coalesce(r.n, 0) AS matched, CAST(p.role_size AS BIGINT) AS role_size, "
    "coalesce(r.n, 0) / p.role_size AS recall FROM pair p LEFT JOIN rc r ON r.role_group = p.role_group "
    "AND r.prediction = p.cluster")

ROLE_RECALL_JOB_SQL = _sql.with_segments(
    _GROUP_ROWS + ", roles AS (SELECT * FROM (VALUES ('goalkeepers', 0, 1), ('defenders', 1, 3), "
    "('midfielders', 2, 2), ('attackers', 3, 0)) v(role, role_group, cluster)), "
    "m AS (SELECT role_group, prediction, count(*) AS n FROM report WHERE role_group IS NOT NULL GROUP BY ALL), "
    "sz AS (SELECT role_group, sum(total) AS role_size FROM dist GROUP BY role_group) "
    "SELECT r.role, CAST(r.cluster AS INTEGER) AS cluster, coalesce(m.n, 0) AS matched, CAST(coalesce(sz.role_size, 0) AS BIGINT) AS role_size, "
    "CASE WHEN coalesce(sz.role_size, 0) = 0 THEN NULL ELSE coalesce(m.n, 0) / sz.role_size END AS recall "
    "FROM roles r LEFT JOIN m ON m.role_group = r.role_group AND m.prediction = r.cluster "
    "LEFT JOIN sz ON sz.role_group = r.role_group")
