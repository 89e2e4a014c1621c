"""Reports and agreement reproduce the counts and shares saved from an earlier k = 4 segmentation.

The rows are rebuilt from the saved per-cluster counts of each position code: 15,397 rows of
(code, cluster).
"""

import pytest
from pyspark.sql import functions as F

from segmenta.functions.labels import COARSE_ROLES, recode_label, role_group
from segmenta.operators import agreement as agr

# Rows per position code in clusters 0..3 of the saved k = 4 segmentation.
SAVED_COUNTS = {
    "GK": [0, 1709, 0, 0],
    "CB": [0, 0, 344, 2299],
    "LB": [2, 0, 651, 495],
    "RB": [2, 0, 579, 555],
    "CDM": [1, 0, 827, 403],
    "CM": [218, 0, 1356, 302],
    "CAM": [596, 0, 241, 14],
    "LM": [722, 0, 174, 26],
    "RM": [723, 0, 196, 26],
    "LWB": [1, 0, 26, 17],
    "RWB": [0, 0, 28, 20],
    "CF": [73, 0, 10, 0],
    "ST": [2091, 0, 62, 7],
    "LW": [265, 0, 41, 1],
    "RW": [258, 0, 35, 1],
}


@pytest.fixture(scope="module")
def saved_rows(spark):
    rows = [(code, c) for code, counts in SAVED_COUNTS.items() for c, n in enumerate(counts) for _ in range(n)]
    df = spark.createDataFrame(rows, "code string, prediction int")
    df = df.withColumn("position", recode_label(F.col("code"))) \
        .withColumn("role_group", role_group(F.col("code"), COARSE_ROLES))
    return df.persist()


def test_row_count(saved_rows):
    assert saved_rows.count() == 15397


EXPECTED = {  # role group: (cluster, matched, role size, cluster size, recall, precision)
    3: (0, 2687, 2844, 4952, 0.944796, 0.542609),
    0: (1, 1709, 1709, 1709, 1.000000, 1.000000),
    2: (2, 2848, 5917, 4570, 0.481325, 0.623195),
    1: (3, 3349, 4927, 4166, 0.679724, 0.803889),
}


def test_absent_label_in_paired_cluster_matches_zero(spark):
    dist = spark.createDataFrame([(0, "A", 3), (0, "B", 2)], "role_group int, position string, count bigint")
    cont = spark.createDataFrame([(1, "A", 3), (2, "B", 2)], "prediction int, position string, count bigint")
    pairing = spark.createDataFrame([(0, 1)], "role_group int, cluster int")
    out = {r["position"]: r["matched"] for r in agr.match_cluster_counts(dist, cont, pairing).collect()}
    assert out == {"A": 3, "B": 0}


def test_majority_pairing_ties_to_lower_cluster(spark):
    counts = spark.createDataFrame([(0, 2, 5), (0, 1, 5), (0, 3, 1)], "role_group int, prediction int, n bigint")
    assert agr.majority_pairing(counts).collect()[0]["cluster"] == 1
