"""Report jobs over rating cards: labels, roles, distributions, contingency, top-n and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.labels import COARSE_ROLES, FINE_ROLES, recode_label, role_group
from segmenta.operators import reports as rep
from segmenta.plans import duckdb_text as _sql
from segmenta.plans.segmentation import CardSegments, load_segments
from segmenta.schema import ALL_SKILLS, CARD_COLUMNS, CARD_ID
from segmenta.sources.csv import read_csv, write_csv
from segmenta.sources.tables import read_table, work_dir

REPORT_TOP_N = 10
PROFILE_CLUSTER = 3


def recode_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every card with its raw position code and display label (unknown codes: NotDefined)."""
    cards = read_table(spark, base_dir, "player_cards")
    return cards.select(CARD_ID, "position", recode_label(F.col("position")).alias("label"))


def _role_groups(spark: SparkSession, base_dir: str, taxonomy: dict) -> DataFrame:
    cards = read_table(spark, base_dir, "player_cards")
    tagged = cards.select(CARD_ID, "position", role_group(F.col("position"), taxonomy).alias("role_group"))
    return tagged.where(F.col("role_group").isNotNull())


def role_groups_coarse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards tagged with their coarse role group (0 goalkeepers .. 3 attackers) by exact code."""
    return _role_groups(spark, base_dir, COARSE_ROLES)


def role_groups_fine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards tagged with one of twelve fine role groups (left and right variants merged)."""
    return _role_groups(spark, base_dir, FINE_ROLES)


def recoded_distinct(cards: DataFrame) -> DataFrame:
    """All card columns with position replaced by its label, each distinct row once."""
    return cards.withColumn("position", recode_label(F.col("position"))).distinct()


def distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards with recoded position, rows equal in every column kept once."""
    return recoded_distinct(read_table(spark, base_dir, "player_cards")).select(*CARD_COLUMNS)


def role_group_rows(cards: DataFrame) -> DataFrame:
    """Card id, label and coarse role group of all cards in one (null skills included), exact repeats once.

    Rows that share a card id are copies, so a few columns are enough to find the repeats.
    """
    tagged = cards.select(CARD_ID, recode_label(F.col("position")).alias("position"), role_group(F.col("position"), COARSE_ROLES).alias("role_group"))
    return tagged.where(F.col("role_group").isNotNull()).distinct()


def group_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within each coarse role group, distinct rows per label and the label's share of the group."""
    cards = read_table(spark, base_dir, "player_cards")
    return rep.group_distribution(role_group_rows(cards))


def percent_of_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each nationality among the cards of each edition (repeats included)."""
    cards = read_table(spark, base_dir, "player_cards")
    return rep.frequency(cards, ["edition", "nationality"], ["edition"]) \
        .select("edition", "nationality", "count", "percentage")


def category_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report rows per position label with the label's share of all report rows."""
    return rep.category_distribution(load_segments(spark, base_dir).report_rows(columns=["position"]))


def cluster_contingency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report rows per (cluster, label), each cell's share taken of the whole table."""
    return rep.cluster_contingency(load_segments(spark, base_dir).report_rows(columns=["position"]))


def cluster_profile(spark: SparkSession, base_dir: str, cluster: int = PROFILE_CLUSTER) -> DataFrame:
    """One cluster's labels, largest share first; shares stay those of the whole table."""
    contingency = rep.cluster_contingency(load_segments(spark, base_dir).report_rows(columns=["position"]))
    return rep.cluster_profile(contingency, cluster).select("prediction", "position", "count", "percentage", "rank")


def contingency_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """The contingency report numbered by cluster id descending, then label."""
    contingency = rep.cluster_contingency(load_segments(spark, base_dir).report_rows(columns=["position"]))
    return rep.contingency_sorted(contingency).select("prediction", "position", "count", "percentage", "rank")


TOP_N_COLUMNS = ["player_name", "overall", "position", "prediction", "distance_from_center", "rank"]


def top_n_rows(seg: CardSegments, n: int = REPORT_TOP_N, farthest: bool = True) -> DataFrame:
    rows = seg.report_rows(columns=["player_name", "overall", "position"])
    return rep.cluster_top_n(rows, n, farthest).select(*TOP_N_COLUMNS)


def cluster_top_n(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten report rows farthest from their centre in each cluster: its most atypical members."""
    return top_n_rows(load_segments(spark, base_dir), farthest=True)


def cluster_top_n_nearest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten report rows nearest their centre in each cluster: its most typical members."""
    return top_n_rows(load_segments(spark, base_dir), farthest=False)


EXPORT_COLUMNS = ["player_name"] + ALL_SKILLS + ["prediction"]


def export_rows(seg: CardSegments) -> DataFrame:
    """Name, the 40 skills as stored and the cluster id of each report row."""
    return seg.report_rows(columns=EXPORT_COLUMNS[:-1]).select(*EXPORT_COLUMNS)


EXPORT_SCHEMA = "player_name string, " + ", ".join(f"{c} int" for c in ALL_SKILLS) + ", prediction int"


def labelled_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each report row's name, 40 skills and cluster id as one header CSV file; return it read back."""
    out_dir = out_dir or work_dir(spark, "labelled_export")
    write_csv(export_rows(load_segments(spark, base_dir)), out_dir, single_file=True)
    return read_csv(spark, out_dir, EXPORT_SCHEMA)


def cluster_skill_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of every skill per cluster over report rows, with the number of values averaged."""
    rows = load_segments(spark, base_dir).report_rows(columns=ALL_SKILLS)
    aggs = []
    for c in ALL_SKILLS:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.count(c).alias(f"n_{c}")]
    wide = rows.groupBy("prediction").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean_value"), F.col(f"n_{c}").alias("rows"))
        for c in ALL_SKILLS
    ])).alias("cell")
    return wide.select("prediction", stacked).select("prediction", "cell.feature", "cell.mean_value", "cell.rows")


def cluster_club_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each club's report rows spread over the clusters, with the club's name.

    Counts are aggregated per (club, cluster) before the join, so the join sees one row
    per cell; its strategy (broadcast or shuffle) is chosen at run time from real sizes.
    """
    rows = load_segments(spark, base_dir).report_rows(columns=["club_id"]).where(F.col("club_id").isNotNull())
    counts = rep.frequency(rows, ["club_id", "prediction"], ["club_id"])
    teams = read_table(spark, base_dir, "teams").select(F.col("team_id").alias("club_id"), "team_name")
    return counts.join(teams, "club_id", "left").select("club_id", "team_name", "prediction", "count", "percentage")


def cluster_physique_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean height and weight of each cluster's report rows matched in the player registry.

    Report rows are first counted per (player, cluster), so the registry join sees one row
    per player and cluster instead of one per card.
    """
    rows = load_segments(spark, base_dir).report_rows(columns=["player_id"])
    per_player = rows.groupBy("player_id", "prediction").agg(F.count(F.lit(1)).alias("n"))
    bio = read_table(spark, base_dir, "player_bio").select("player_id", "height_cm", "weight_kg")
    joined = per_player.join(bio, "player_id")
    n = F.col("n")
    h = F.col("height_cm").cast("double")
    w = F.col("weight_kg").cast("double")
    agg = joined.groupBy("prediction").agg(
        F.sum(n).alias("rows"),
        F.sum(h * n).alias("h_sum"), F.sum(F.when(h.isNotNull(), n)).alias("h_n"),
        F.sum(w * n).alias("w_sum"), F.sum(F.when(w.isNotNull(), n)).alias("w_n"),
    )
    return agg.select("prediction", "rows",
                      F.try_divide("h_sum", "h_n").alias("mean_height_cm"),
                      F.try_divide("w_sum", "w_n").alias("mean_weight_kg"))


# Cross-check SQL (DuckDB): what the jobs above return, run by the tests.

_RECODE = _sql.recode_sql("position")
RECODED_SELECT_SQL = ", ".join(_RECODE + " AS position" if c == "position" else c for c in CARD_COLUMNS)

RECODE_LABELS_SQL = f"SELECT card_id, position, {_RECODE} AS label FROM player_cards"

ROLE_GROUPS_COARSE_SQL = (
    f"SELECT card_id, position, role_group FROM (SELECT card_id, position, {_sql.role_sql('position')} AS role_group "
    "FROM player_cards) WHERE role_group IS NOT NULL")

ROLE_GROUPS_FINE_SQL = (
    f"SELECT card_id, position, role_group FROM (SELECT card_id, position, {_sql.fine_role_sql('position')} "
    "AS role_group FROM player_cards) WHERE role_group IS NOT NULL")

DISTINCT_ROWS_SQL = f"SELECT DISTINCT {RECODED_SELECT_SQL} FROM player_cards"

GROUP_DISTRIBUTION_SQL = (
    f"WITH g AS (SELECT DISTINCT {RECODED_SELECT_SQL}, {_sql.role_sql('position')} AS role_group FROM player_cards "
    f"WHERE {_sql.role_sql('position')} IS NOT NULL), c AS (SELECT role_group, position, count(*) AS count FROM g "
    "GROUP BY ALL) SELECT role_group, position, count, count * 100 / sum(count) OVER (PARTITION BY role_group) "
    "AS percentage FROM c")

PERCENT_OF_TOTAL_SQL = (
    "WITH c AS (SELECT edition, nationality, count(*) AS count FROM player_cards GROUP BY ALL) "
    "SELECT edition, nationality, count, count * 100 / sum(count) OVER (PARTITION BY edition) AS percentage FROM c")

CATEGORY_DISTRIBUTION_SQL = _sql.with_segments(
    ", c AS (SELECT position, count(*) AS count FROM report GROUP BY position) "
    "SELECT position, count, count * 100 / sum(count) OVER () AS percentage FROM c")

_CONTINGENCY = (
    ", c AS (SELECT prediction, position, count(*) AS count FROM report GROUP BY ALL), "
    "t AS (SELECT prediction, position, count, count * 100 / sum(count) OVER () AS percentage FROM c) ")

CLUSTER_CONTINGENCY_SQL = _sql.with_segments(_CONTINGENCY + "SELECT * FROM t")

CLUSTER_PROFILE_SQL = _sql.with_segments(
    _CONTINGENCY + "SELECT *, CAST(row_number() OVER (ORDER BY percentage DESC, position) AS INTEGER) AS rank "
    f"FROM t WHERE prediction = {PROFILE_CLUSTER}")

CONTINGENCY_SORTED_SQL = _sql.with_segments(
    _CONTINGENCY + "SELECT *, CAST(row_number() OVER (ORDER BY prediction DESC, position) AS INTEGER) AS rank FROM t")

_TOP_N = (
    "SELECT player_name, overall, position, prediction, distance_from_center, rank FROM (SELECT *, "
    "CAST(row_number() OVER (PARTITION BY prediction ORDER BY distance_from_center {order}, card_id) AS INTEGER) AS rank "
    "FROM report) WHERE rank <= " + str(REPORT_TOP_N))

CLUSTER_TOP_N_SQL = _sql.with_segments(_TOP_N.format(order="DESC"))

CLUSTER_TOP_N_NEAREST_SQL = _sql.with_segments(_TOP_N.format(order="ASC"))

CLUSTER_SKILL_MEANS_SQL = _sql.with_segments(
    "SELECT prediction, feature, avg(CAST(value AS DOUBLE)) AS mean_value, count(value) AS rows FROM "
    "(SELECT prediction, unnest([" + ", ".join(_sql.quote(c) for c in ALL_SKILLS) + "]) AS feature, "
    "unnest([" + ", ".join(ALL_SKILLS) + "]) AS value FROM report) GROUP BY prediction, feature")

CLUSTER_CLUB_MIX_SQL = _sql.with_segments(
    ", c AS (SELECT club_id, prediction, count(*) AS count FROM report WHERE club_id IS NOT NULL GROUP BY ALL) "
    "SELECT c.club_id, t.team_name, c.prediction, c.count, "
    "c.count * 100 / sum(c.count) OVER (PARTITION BY c.club_id) AS percentage "
    "FROM c LEFT JOIN teams t ON t.team_id = c.club_id")

CLUSTER_PHYSIQUE_PROFILE_SQL = _sql.with_segments(
    "SELECT r.prediction, count(*) AS rows, avg(b.height_cm) AS mean_height_cm, "
    "avg(CAST(b.weight_kg AS DOUBLE)) AS mean_weight_kg FROM report r JOIN player_bio b ON b.player_id = r.player_id "
    "GROUP BY r.prediction")

LABELLED_EXPORT_SQL = _sql.with_segments("SELECT player_name, " + ", ".join(ALL_SKILLS) + ", prediction FROM report")
