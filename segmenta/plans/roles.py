"""Learning the players' roles from their skills."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.labels import role_group
from segmenta.functions.vectors import complete_features
from segmenta.schema import CARD_ID, OUTFIELD_SKILLS
from segmenta.sources.tables import read_table, stored, work_dir

#: One card in so many is kept out of training, to score the model.
HELD_OUT = 5


def train_roles(known: DataFrame, max_iter: int = 60) -> PipelineModel:
    """A multinomial logistic regression from the outfield skills to ``role``."""
    return Pipeline(stages=[
        StringIndexer(inputCol="role", outputCol="label", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=OUTFIELD_SKILLS, outputCol="skills"),
        LogisticRegression(featuresCol="skills", labelCol="label", maxIter=max_iter, regParam=1e-4),
    ]).fit(known)


def predict_roles(cards: DataFrame, model: PipelineModel) -> DataFrame:
    """``cards`` with ``predicted_role``, from their skills alone."""
    indexer, *steps = model.stages
    named = IndexToString(inputCol="prediction", outputCol="predicted_role", labels=indexer.labels)
    scored = named.transform(PipelineModel(steps).transform(cards))
    return scored.select(*cards.columns, F.col("predicted_role").cast("int").alias("predicted_role"))


def role_inference_job(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """A role for every card whose position is missing or not a known code, learned from the skills of the others.

    The model is saved as ``model`` under the new folder ``model_dir``, with its accuracy on cards kept out of training as
    ``held_out`` (role, cards, right). Without known cards nothing is learned and no card gets a role.
    """
    model_dir = model_dir or work_dir(spark, "role_model")
    cards = read_table(spark, base_dir, "player_cards")
    complete = cards.where(complete_features(cards, OUTFIELD_SKILLS)).select(CARD_ID, "position", *OUTFIELD_SKILLS)
    once = stored(complete.dropDuplicates([CARD_ID]).withColumn("role", role_group(F.col("position"))), "role-cards")
    known, other = once.where("role is not null"), once.where("role is null")
    apart = F.pmod(F.xxhash64(CARD_ID), F.lit(HELD_OUT)) == 0
    training = known.where(~apart)
    if not training.count():
        training = known  # too few cards to keep any apart
    if not training.count():
        return spark.createDataFrame([], f"{CARD_ID} long, position string, predicted_role int")
    train_roles(training).save(f"{model_dir}/model")
    model = PipelineModel.load(f"{model_dir}/model")
    learned = known.where(apart).join(F.broadcast(training.select("role").distinct()), "role")
    predict_roles(learned, model).groupBy("role").agg(F.count("*").alias("cards"), F.count_if(F.col("role") == F.col("predicted_role")).alias("right")) \
        .write.parquet(f"{model_dir}/held_out")
    return predict_roles(other, model).select(CARD_ID, "position", "predicted_role")
