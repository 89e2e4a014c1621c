import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from segmenta.llm.alignment import BYTE_FILE, PIECE_FILE, align_documents, alignment_support, byte_alphabet

FOLDER = os.environ["TOKENIZER_DIR"]

TEXTS = [
    "The quick brown fox", "The quick brown fox", "", None, "  two  spaces and\ttabs \r\n", "日本語 🙂🙂 naïve ﬁ", "a" * 3_000, " ",
    "<|endoftext|> and <s> are plain text", "\x00\x01", "=" * 50 + "\n" * 40, "don't I'LL 1234567 x_y", "Ünïcödé " * 400,
]


@pytest.fixture(scope="module")
def encoders():
    """Both tokenizers by their own libraries, and the bytes of their ids."""
    first = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, BYTE_FILE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, PIECE_FILE))
    letters = byte_alphabet()
    a_bytes = lambda i: bytes(letters[c] for c in first.id_to_token(i))
    b_bytes = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    return (lambda t: first.encode(" " + t, add_special_tokens=False).ids, a_bytes), (second.encode, b_bytes)


def groups_of(text, encoders):
    """Groups of a text, found by walking over both token lists."""
    sides = []
    for encode, to_bytes in encoders:
        ids = encode(text or "")
        if not text or b"".join(map(to_bytes, ids)) != (" " + text).encode():
            return []
        end, ends = 0, []
        for i in ids:
            end += len(to_bytes(i))
            ends.append((end, i))
        sides.append(ends)
    cuts = sorted({e for e, _ in sides[0]} & {e for e, _ in sides[1]})
    return [tuple([i for e, i in side if start < e <= end] for side in sides) for start, end in zip([0, *cuts], cuts)]


def written_out(groups):
    return ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)


def test_groups_and_links_equal_a_walk_over_both_token_lists(spark, encoders):
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in align_documents(documents, *(os.path.join(FOLDER, f) for f in (BYTE_FILE, PIECE_FILE))).collect()}
    for i, text in enumerate(TEXTS):
        groups = groups_of(text, encoders)
        links = Counter((a, b) for first, second in groups for a in first for b in second)
        assert found[i]["groups"] == written_out(groups)
        assert found[i]["n_groups"] == len(groups)
        assert {(x["a"], x["b"]): x["times"] for x in found[i]["links"]} == links


def test_support_counts_documents_that_hold_a_link(spark, encoders, tmp_path):
    rows = [(i % 11 if i else None, t, "clash") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, links string").write.parquet(str(tmp_path / "documents.parquet"))
    links = [Counter((a, b) for first, second in groups_of(t, encoders) for a in first for b in second) for t in TEXTS]
    held = Counter(pair for one in links for pair in one)
    highest = {}
    for (a, _), n in held.items():
        highest[a] = max(n, highest.get(a, 0))
    expected = []
    for (doc_id, text, _), one in zip(rows, links):
        groups = groups_of(text, encoders)
        sha = hashlib.sha256(written_out(groups).encode()).hexdigest() if groups else ""
        best = sum(n for pair, n in one.items() if held[pair] == highest[pair[0]])
        sizes = [sum(len(g[side]) for g in groups) for side in (0, 1)]
        expected.append((doc_id, *sizes, len(groups), sum(one.values()), best, sum(n * held[pair] for pair, n in one.items()), sha))
    found = alignment_support(spark, str(tmp_path), FOLDER)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert alignment_support(spark, str(tmp_path)).where(F.col("n_a") >= 0).count() == 0
