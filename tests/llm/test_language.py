import numpy as np
import pytest
from pyspark.sql import functions as F

from segmenta.llm.language import WordFirst, document_languages, learn_languages, n_grams, predict_languages

ENGLISH = ["the house stands on the hill", "the children walk to the river", "where is the other house"]
GERMAN = ["das haus steht auf dem hügel", "die kinder gehen zum fluss", "wo ist das andere haus"]
ODD = [None, "", "12 34 !?", "²½ ²", "漢字", "THE HOUSE", "haus " * 5_000, "thehouses", "q"]


@pytest.fixture
def documents(spark):
    rows = [(i, t, "en", "clash") for i, t in enumerate(ENGLISH * 4)] + [(50 + i, t, "de", "clash") for i, t in enumerate(GERMAN * 3)]
    rows += [(100 + i, t, None, None) for i, t in enumerate(ODD)] + [(None, "the hill", "en", None)] * 2 + [(200, None, "fr", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_known_words_then_characters_decide(spark, documents):
    model = learn_languages(documents, F.lit(True))
    found = {r["doc_id"]: r for r in predict_languages(documents, model).collect()}
    assert all(r["lang_pred"] == r["lang"] for r in found.values() if r["lang"] in ("en", "de"))
    odd = [found[100 + i] for i in range(len(ODD))]
    assert [r["lang_pred"] for r in odd] == ["und"] * 4 + ["en", "en", "de", "en", "en"]
    assert [r["score"] for r in odd[:4]] == [0.0] * 4 and odd[4]["score"] == 0.5
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_unseen_word_takes_its_longest_known_n_grams():
    counts = np.array([[8.0, 0.0], [1.0, 5.0]])
    model = WordFirst(["x", "y"], ["abcd", "efgh"], counts)
    assert n_grams("ab", 3) == [" ab", "ab "]
    known = model.n_grams[4]["abcd"]
    assert np.allclose(model.unseen("zabcdz"), known)
    assert np.allclose(model.unseen("zzgz"), model.n_grams[1]["g"])


def test_held_out_documents_teach_nothing(spark, tmp_path):
    """Held-out rows all claim another language, which must then be unknown."""
    ids = spark.range(400).withColumn("held", F.crc32(F.col("id").cast("string").cast("binary")) % 4 == 2)
    english, german = F.element_at(F.array(*map(F.lit, ENGLISH)), 1 + (F.col("id") % 3).cast("int")), F.element_at(F.array(*map(F.lit, GERMAN)), 1 + (F.col("id") % 3).cast("int"))
    language = F.when(F.col("id") % 2 == 0, "en").otherwise("de")
    rows = ids.select(F.col("id").alias("doc_id"), F.when(language == "en", english).otherwise(german).alias("text"), F.when(F.col("held"), "xx").otherwise(language).alias("lang"))
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    found = document_languages(spark, str(tmp_path)).collect()
    assert len(found) == 400 and any(r["held_out"] for r in found)
    assert all(r["lang_pred"] == ("en" if r["doc_id"] % 2 == 0 else "de") for r in found)


def test_empty_table_and_no_languages(spark, documents):
    empty = documents.limit(0)
    assert predict_languages(empty, learn_languages(empty, F.lit(True))).count() == 0
    assert {r["lang_pred"] for r in predict_languages(documents, learn_languages(documents, F.lit(False))).collect()} == {"und"}
