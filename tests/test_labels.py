from pyspark.sql import functions as F

from segmenta.functions.labels import COARSE_ROLES, FINE_ROLES, NOT_DEFINED, POSITION_LABELS, recode_label, role_group


def test_recode_is_exact_and_defaults(spark):
    # Made-up position values: known codes, lower case, padded, unknown and null.
    codes = ["GK", "RF", "gk", " CB ", "SW", None, "LWB"]
    df = spark.createDataFrame([(c,) for c in codes], "position string")
    out = [r[0] for r in df.select(recode_label(F.col("position"))).collect()]
    assert out == ["Portiere", "Attaczante destro", NOT_DEFINED, NOT_DEFINED, NOT_DEFINED, NOT_DEFINED,
                   "Mediano sinistro"]


def test_every_known_code_has_its_label(spark):
    df = spark.createDataFrame([(c,) for c in POSITION_LABELS], "position string")
    got = dict(df.select("position", recode_label(F.col("position")).alias("l")).collect())
    assert got == POSITION_LABELS


def test_role_groups(spark):
    codes = ["GK", "CB", "LB", "RWB", "CAM", "ST", "RF", "cb", None, "SW"]
    df = spark.createDataFrame([(c,) for c in codes], "position string")
    coarse = [r[0] for r in df.select(role_group(F.col("position"), COARSE_ROLES)).collect()]
    fine = [r[0] for r in df.select(role_group(F.col("position"), FINE_ROLES)).collect()]
    assert coarse == [0, 1, 1, 2, 2, 3, 3, None, None, None]
    assert fine == [0, 1, 2, 7, 5, 9, 11, None, None, None]


def test_taxonomies_cover_each_known_code_once():
    for taxonomy in (COARSE_ROLES, FINE_ROLES):
        codes = [c for cs in taxonomy.values() for c in cs]
        assert sorted(codes) == sorted(POSITION_LABELS)
