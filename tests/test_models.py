"""Saved segments, learned roles, and the stability of fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmenta.functions.labels import role_group
from segmenta.plans import roles, saved_model
from segmenta.schema import OUTFIELD_SKILLS
from segmenta.sources.models import load_centres, save_centres
from table_folders import data_dir


def test_second_run_scores_from_the_saved_model_without_a_fit(spark, scratch, monkeypatch):
    first = saved_model.saved_model_scoring_job(spark, data_dir("sf0.001"), f"{scratch}/model", f"{scratch}/one").collect()
    monkeypatch.setattr(saved_model, "fit_reproducible", lambda *a, **k: pytest.fail("fitted again"))
    again = saved_model.saved_model_scoring_job(spark, data_dir("sf0.001"), f"{scratch}/model", f"{scratch}/two").collect()
    assert sorted(first) == sorted(again) and len(first) == 4
    farthest = spark.read.option("header", True).csv(f"{scratch}/two/farthest")
    assert {r["count"] for r in farthest.groupBy("prediction").count().collect()} == {10}
    exported = spark.read.option("header", True).option("multiLine", True).csv(f"{scratch}/two/labelled_export").count()
    contingency = spark.read.option("header", True).csv(f"{scratch}/two/contingency")
    assert exported == contingency.agg(F.sum(F.col("count").cast("long"))).first()[0] == sum(r["new_cards"] for r in again)


def test_models_of_other_features_are_refused(spark, scratch):
    assert load_centres(spark, f"{scratch}/none", ["a"]) is None
    centres = np.array([[1.5, 2.0], [0.1, -3.0]])
    save_centres(spark, f"{scratch}/centres", ["a", "b"], centres)
    assert np.array_equal(load_centres(spark, f"{scratch}/centres", ["a", "b"]), centres)
    with pytest.raises(ValueError):
        load_centres(spark, f"{scratch}/centres", ["b", "a"])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_roles_are_learned_as_well_as_by_nearest_means(spark, scratch, folder):
    found = roles.role_inference_job(spark, data_dir(folder), f"{scratch}/roles").cache()
    cards = spark.read.parquet(f"{data_dir(folder)}/player_cards.parquet").dropna(subset=OUTFIELD_SKILLS).dropDuplicates(["card_id"])
    known = cards.withColumn("role", role_group(F.col("position"))).where("role is not null")
    assert found.count() == found.select("card_id").distinct().count() == cards.count() - known.count()
    means = known.groupBy("role").agg(*[F.avg(c) for c in OUTFIELD_SKILLS]).orderBy("role").toPandas()
    truth = found.withColumn("truth", role_group(F.upper(F.trim("position")))).where("truth is not null")
    checked = truth.join(cards.select("card_id", *OUTFIELD_SKILLS), "card_id").toPandas()
    distance = ((checked[OUTFIELD_SKILLS].to_numpy()[:, None] - means.iloc[:, 1:].to_numpy()[None]) ** 2).sum(2)
    by_means = (means["role"].to_numpy()[distance.argmin(1)] == checked["truth"]).sum()
    right = (checked["predicted_role"] == checked["truth"]).sum()
    assert right >= by_means - max(1, 0.02 * len(checked))
    held_out = spark.read.parquet(f"{scratch}/roles/held_out").agg(F.sum("right") / F.sum("cards")).first()[0]
    assert held_out > 0.7
