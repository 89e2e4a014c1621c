"""File jobs: CSV round trips, single-file and per-group sinks, and validated ingest of card exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.labels import COARSE_ROLES, recode_label, role_group
from segmenta.plans import duckdb_text as _sql
from segmenta.plans.reports import RECODED_SELECT_SQL
from segmenta.schema import CARD_COLUMNS, CARD_ID, CARD_SCHEMA
from segmenta.sources.csv import data_files, ingest, read_csv, spread, write_csv
from segmenta.sources.tables import read_table, work_dir


def scan_cards_csv(spark: SparkSession, path: str, escape: str = '"') -> DataFrame:
    """Read a header CSV export of rating cards with the card schema, spread over the cluster."""
    return spread(read_csv(spark, path, CARD_SCHEMA, escape=escape))


def csv_sink(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all cards as a header CSV folder (replacing it) and return the folder read back."""
    out_dir = out_dir or work_dir(spark, "csv_sink")
    write_csv(read_table(spark, base_dir, "player_cards"), out_dir)
    return read_csv(spark, out_dir, CARD_SCHEMA, multi_line=True)


def csv_single_file_sink(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all cards as exactly one header CSV file; return (files, rows) of the folder."""
    out_dir = out_dir or work_dir(spark, "csv_single_file_sink")
    write_csv(read_table(spark, base_dir, "player_cards"), out_dir, single_file=True)
    files = len(data_files(spark, out_dir))
    rows = read_csv(spark, out_dir, CARD_SCHEMA, multi_line=True).count()
    return spark.createDataFrame([(files, rows)], "files int, rows bigint")


def csv_per_group_sink(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write recoded, de-duplicated cards into one CSV subfolder per coarse role group (role_group=<g>).

    Returns (role_group, rows) per subfolder, read back from what was written.
    """
    out_dir = out_dir or work_dir(spark, "csv_per_group_sink")
    cards = read_table(spark, base_dir, "player_cards")
    tagged = cards.withColumn("role_group", role_group(F.col("position"), COARSE_ROLES))
    rows = tagged.where(F.col("role_group").isNotNull()) \
        .withColumn("position", recode_label(F.col("position"))).distinct()
    write_csv(rows, out_dir, partition_by=["role_group"])
    back = spark.read.option("header", "true").option("multiLine", "true").csv(out_dir)
    return back.groupBy(F.col("role_group").cast("int").alias("role_group")).agg(F.count(F.lit(1)).alias("rows"))


def ingest_card_csv(spark: SparkSession, path: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate a card CSV export: good rows to ``out_dir/cards`` (Parquet), bad lines to ``out_dir/quarantine``.

    Returns (good rows, counts of good and bad rows).
    """
    good, counts = ingest(spark, path, CARD_SCHEMA, CARD_ID, f"{out_dir}/cards", f"{out_dir}/quarantine")
    return good.select(*CARD_COLUMNS), counts


# Cross-check SQL (DuckDB): what the jobs above return, run by the tests.

CSV_SINK_SQL = "SELECT * FROM player_cards"

CSV_SINGLE_FILE_SINK_SQL = "SELECT 1 AS files, count(*) AS rows FROM player_cards"

CSV_PER_GROUP_SINK_SQL = (
    "SELECT role_group, count(*) AS rows FROM (SELECT DISTINCT " + RECODED_SELECT_SQL + ", "
    + _sql.role_sql("position") + " AS role_group FROM player_cards WHERE " + _sql.role_sql("position")
    + " IS NOT NULL) GROUP BY role_group")
