"""From raw documents to training tokens: the stages of the corpus pipeline, and a runner.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is written as Parquet and read
back as the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm import mixing, personal, pieces, quality, similarity
from segmenta.llm.common import written
from segmenta.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out texts that the quality ranking, learnt from ``labels``, rejects."""
    ranking = quality.train_ranking(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return quality.score_quality(docs, ranking, "_text_quality").where(F.col("_text_quality") >= quality.ACCEPT).drop("_text_quality")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    return similarity.one_of_each_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind, and counts their characters anew."""
    return personal.masked(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents until every source has its weight."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the texts as ids of vocabulary pieces, with fewer words in memory: workers still hold that of earlier stages."""
    return pieces.encode_texts(docs, remembered=50_000)


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result but the last is written to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
