"""Standardised and PCA-projected views of the labelled export and the wine samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.vectors import complete_features
from segmenta.operators.scaling import Components, fit_scaling, standardized_components
from segmenta.plans import duckdb_text as _sql
from segmenta.plans.reports import export_rows
from segmenta.plans.segmentation import load_segments
from segmenta.schema import ALL_SKILLS, WINE_VIEW_FEATURES
from segmenta.sources.tables import read_table, stored


def _complete_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled-export rows with all 40 skills present, written once: their statistics and scores both read them."""
    rows = export_rows(load_segments(spark, base_dir))
    return stored(rows.where(complete_features(rows, ALL_SKILLS)), "export-rows")


def standardized_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled-export rows with all 40 skills present, each skill as a z-score (population deviation)."""
    rows = _complete_export(spark, base_dir)
    scaling = fit_scaling(rows, ALL_SKILLS)
    return rows.select("player_name", "prediction", *scaling.z_columns())


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 40 skills of the labelled export as z-scores in one array, with name and cluster id."""
    z = standardized_export(spark, base_dir)
    return z.select("player_name", "prediction", F.array(*[F.col(c) for c in ALL_SKILLS]).alias("z"))


def _projected(spark: SparkSession, base_dir: str, n: int = 3) -> tuple[DataFrame, Components]:
    """Complete export rows with their z-scores, and the components, from one statistics pass."""
    rows = _complete_export(spark, base_dir)
    scaling, comps = standardized_components(rows, ALL_SKILLS, n)
    return rows.select("player_name", "prediction", *scaling.z_columns()), comps


def pca_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised skills projected on the top three principal components, with the cluster id."""
    z, comps = _projected(spark, base_dir)
    return z.select(*comps.scores(), "prediction")


def pca_scatter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data for a 3-D scatter: each export row's three component scores, name and cluster id."""
    z, comps = _projected(spark, base_dir)
    return z.select("player_name", *comps.scores(), "prediction")


def pca_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loadings of the three principal directions per skill, with variance and explained share."""
    _, comps = _projected(spark, base_dir)
    rows = [
        (i + 1, name, float(w), float(comps.eigenvalues[i]), float(comps.eigenvalues[i] / comps.total_variance))
        for i in range(len(comps.loadings)) for name, w in zip(ALL_SKILLS, comps.loadings[i])
    ]
    return spark.createDataFrame(
        rows, "component int, feature string, loading double, eigenvalue double, explained_ratio double")


def wine_parallel_coordinates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four wine measurements as z-scores beside each sample's type (wide form)."""
    wines = read_table(spark, base_dir, "wine_samples")
    scaling = fit_scaling(wines, WINE_VIEW_FEATURES)
    return wines.select("wine_id", "wine_type", *scaling.z_columns())


def class_feature_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised wine measurements in long form: one line per sample and feature, with its type."""
    wide = wine_parallel_coordinates_job(spark, base_dir)
    return wide.unpivot(["wine_id", "wine_type"], WINE_VIEW_FEATURES, "feature", "z")


# Cross-check SQL (DuckDB): what the jobs above return, run by the tests.

def _z_sql(col: str, stats: str = "st") -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN {stats}.s_{col} = 0 THEN 0.0 "
            f"ELSE (CAST({col} AS DOUBLE) - {stats}.m_{col}) / {stats}.s_{col} END")


_EXPORT = (
    ", x AS (SELECT player_name, prediction, " + ", ".join(ALL_SKILLS) + " FROM report WHERE "
    + _sql.complete_sql(ALL_SKILLS) + "), st AS (SELECT "
    + ", ".join(f"avg(CAST({c} AS DOUBLE)) AS m_{c}, stddev_pop(CAST({c} AS DOUBLE)) AS s_{c}" for c in ALL_SKILLS)
    + " FROM x) ")

STANDARDIZE_SQL = _sql.with_segments(
    _EXPORT + "SELECT player_name, prediction, [" + ", ".join(_z_sql(c) for c in ALL_SKILLS) + "] AS z FROM x, st")

_WINE_STATS = (
    "WITH st AS (SELECT " + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in WINE_VIEW_FEATURES)
    + " FROM wine_samples) ")

WINE_PARALLEL_COORDINATES_JOB_SQL = (
    _WINE_STATS + "SELECT wine_id, wine_type, " + ", ".join(f"{_z_sql(c)} AS {c}" for c in WINE_VIEW_FEATURES)
    + " FROM wine_samples, st")

CLASS_FEATURE_LINES_SQL = (
    _WINE_STATS + "SELECT wine_id, wine_type, unnest([" + ", ".join(_sql.quote(c) for c in WINE_VIEW_FEATURES)
    + "]) AS feature, unnest([" + ", ".join(_z_sql(c) for c in WINE_VIEW_FEATURES) + "]) AS z FROM wine_samples, st")
