import hashlib
import os

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from segmenta.llm.fingerprints import edit_sensitivity

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_all_stages_run_on_nulls_repeats_and_a_column_named_like_a_score(spark, tmp_path):
    documents = spark.read.parquet(f"{FOLDER}/documents.parquet").selectExpr("*", "doc_id as quality")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{FOLDER}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(found) > documents.count() / 2
    assert all(r["quality"] == r["doc_id"] for r in found)
    assert all(r["ids"] for r in found if r["n_chars"])


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_edited_texts_equal_a_walk_over_the_documents(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    texts = {r["doc_id"]: r["text"] or "" for r in pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist()}
    order = sorted(texts, reverse=True)
    expected = {}
    for doc_id, following in zip(order, order[1:] + order[:1]):
        text, half = texts[doc_id], len(texts[doc_id]) // 2
        edited = text[: len(text) - half] + texts[following][:half]
        expected[doc_id] = (len(text), hashlib.sha256(edited.encode()).hexdigest())
    found = edit_sensitivity(spark, folder).collect()
    assert {r["doc_id"]: (r["n_chars"], r["edited_sha256"]) for r in found} == expected
    prints = {r["doc_id"]: r["fingerprint"] for r in found}
    slots = lambda f: [f[i : i + 8] for i in range(0, len(f), 8)]
    same = lambda a, b: sum(x == y for x, y in zip(slots(a), slots(b))) / len(slots(a))
    assert all(r["near_edited"] == same(r["fingerprint"], r["edited_fingerprint"]) for r in found)
    assert all(r["near_next"] == same(prints[r["doc_id"]], prints[n]) for r in found for n in [order[(order.index(r["doc_id"]) + 1) % len(order)]])
