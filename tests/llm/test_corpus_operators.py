"""Near copies, fingerprints, mixing, URLs, personal data, pieces and neighbours, against brute force on small made-up rows."""

from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from segmenta.llm import fingerprints, mixing, neighbours, personal, pieces, similarity, urls


def test_groups_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(1)
    words = np.array([f"w{i}" for i in range(400)])
    texts = {}
    for g in range(8):
        base = rng.choice(words, 60 + 10 * g)
        for k in range(6):
            copy = base.copy()
            copy[rng.integers(0, len(copy), k)] = "edit"
            texts[10 * g + k] = " ".join(copy)
    texts |= {90: None, 91: "", 92: "one two", 93: "One two", 94: " \n"}
    sets = {i: set(similarity.ngrams((t or "").encode(), 3).tolist()) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {i: new if g == old else g for i, g in group.items()}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = similarity.similar_groups(documents, 3, 80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in texts}
    assert similarity.similar_groups(documents.limit(0), 3, 80).count() == 0


def test_fingerprints_estimate_weighted_similarity():
    known = fingerprints.Draws()
    a, b = ("x y z " * 3 + " ".join(f"a{i}" for i in range(30))), ("x y " * 5 + " ".join(f"a{i}" for i in range(10, 45)))
    ca, cb = Counter(a.split()), Counter(b.split())
    true = sum((ca & cb).values()) / sum((ca | cb).values())
    near = fingerprints.likeness(*(fingerprints.fingerprint(t.encode(), known) for t in (a, b)))
    assert abs(near - true) < 0.2
    assert fingerprints.splice("abcde", "XYZ") == "abcXY" and fingerprints.splice("abcd", "X") == "abX"


def test_long_texts_without_a_common_word_are_not_alike():
    known = fingerprints.Draws()
    a, b = (fingerprints.fingerprint(" ".join(f"{x}{i}" for i in range(50_000)).encode(), known) for x in "ab")
    assert fingerprints.likeness(a, b) == 0
    half = fingerprints.fingerprint(" ".join(f"a{i}" for i in range(25_000, 75_000)).encode(), fingerprints.Draws())
    assert abs(fingerprints.likeness(a, half) - 1 / 3) < 0.2


def test_successors_go_down_and_around(spark):
    documents = spark.createDataFrame([(i, f"t{i}") for i in range(50)], "doc_id long, text string")
    rows = fingerprints.with_successors(documents, rows_per_range=7).collect()
    follows = {a["doc_id"]: b["doc_id"] for a, b in zip(rows, rows[1:]) if not a["borrowed"]}
    assert follows == {i: (i - 1) % 50 for i in range(50)}


def test_ids_that_no_double_can_hold_have_successors(spark):
    ids = [2**62 + 1_001 * i + 1 for i in range(50)]
    rows = fingerprints.with_successors(spark.createDataFrame([(i, "t") for i in ids], "doc_id long, text string"), rows_per_range=7).collect()
    follows = {a["doc_id"]: b["doc_id"] for a, b in zip(rows, rows[1:]) if not a["borrowed"]}
    assert follows == {i: ids[n - 1] for n, i in enumerate(ids)}


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "ab c"[i % 4].strip() or None, "w " * (1 + i % 37)) for i in range(2_000)]
    sized = mixing.word_counts(spark.createDataFrame([*rows, (9_999, "a", None)], "doc_id long, source string, text string"))
    targets = mixing.source_targets(sized)
    total = sized.agg(F.sum("size")).first()[0]
    assert abs(targets.agg(F.sum("target")).first()[0] - 1.5 * total) < 1e-6 * total
    taken = mixing.choose_copies(sized, targets).groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most"))
    assert all(abs(r["taken"] - r["target"]) <= 0.01 * r["target"] and r["most"] <= 2 for r in taken.collect())


def test_few_texts_of_mixed_lengths_still_fill_their_source(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "abcdef"[i % 6], None if i % 50 == 7 else "w " * int(np.exp(rng.uniform(0, 7)))) for i in range(600)]
    sized = mixing.word_counts(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    found = mixing.choose_copies(sized, mixing.source_targets(sized))
    assert {r["copies"] for r in found.where("size = 0").collect()} == {1}
    taken = found.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most"))
    assert all(0 <= r["target"] - r["taken"] <= 0.01 * r["target"] and r["most"] <= 2 for r in taken.collect())


def test_urls_follow_the_longest_rule_then_the_list(spark):
    links = ["https://a.example.org/es/x", "http://EXAMPLE.org/en/12?q", "http://x.com/en/spam.html#a", "http://www.x.com/en/spam?utm_source=b", "http://x.com/en/ham", "notorg/", None]
    pages = spark.createDataFrame(list(enumerate(links)), "page_id long, url string")
    listed = spark.createDataFrame([("https://m.x.com/en/spam/",), (None,)], "url string")
    found = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in urls.filter_urls(pages, listed).collect()}
    assert found == {
        0: ("a.example.org", "example.org/es/", "block"), 1: ("example.org", "example.org/en/1", "block"), 2: ("x.com", None, "block"),
        3: ("www.x.com", None, "block"), 4: ("x.com", None, "allow"), 5: ("", None, "allow"), 6: ("", None, "allow"),
    }


def test_cues_lead_to_identifiers_without_a_plain_form(spark):
    rows = [(i, f"mine. Phone: +1 (555) 123-{1000 + i} ok") for i in range(8)]
    odd = [(100, "my Phone: 555-0199 or so"), (101, "é\x01b x@y.com._q@z.org 1.2.3.400 1.2.3.4"), (102, None), (103, "5" * 20_000 + " a")]
    documents = spark.createDataFrame([*rows, *odd], "doc_id long, text string")
    found = {r["doc_id"]: r["s"] for r in personal.find_personal(documents).select("doc_id", personal.spans_text("spans").alias("s")).collect()}
    assert found[100] == "phone:10:18" and found[102] == found[103] == ""
    assert found[101] == "email:4:11,email:11:20,ip:31:38"
    hidden = {r["doc_id"]: r["text"] for r in personal.masked(documents).collect()}
    assert hidden[0] == "mine. Phone: <phone> ok" and hidden[102] is None


def test_accepted_values_teach_new_cues(spark):
    # Numbers are made up for the test.
    texts = [f"phone: +1 (555) 123-{1000 + i}" for i in range(40)]
    texts += [f"{cue} 555-010{i}" for i in range(4) for cue in ("phone:", "extension", "extension")] + ["extension 555-0199", "room 555-0200"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["s"] for r in personal.find_personal(documents).select("doc_id", personal.spans_text("spans").alias("s")).collect()}
    assert found[len(texts) - 2] == "phone:10:18" and found[len(texts) - 1] == ""


def test_repeated_and_missing_ids_do_not_multiply_rows(spark):
    # Addresses are made up for the test.
    rows = [*[(1, "a", "write to a@b.org")] * 3, *[(None, "a", f"{'x ' * i}c{i}@d.org") for i in range(10)], (None, "a", "no address in this text"), (2, "a", None)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    hidden = Counter((r["doc_id"], r["text"]) for r in personal.masked(documents).collect())
    assert hidden == Counter([*[(1, "write to <email>")] * 3, *[(None, "x " * i + "<email>") for i in range(10)], (None, "no address in this text"), (2, None)])
    taken = Counter((r["doc_id"], r["text"]) for r in mixing.mixed(documents).collect())
    assert taken and all(taken[r[0], r[2]] in (n, 2 * n) for r, n in Counter(rows).items())
    single = Counter(r["doc_id"] for r in similarity.one_of_each_group(documents).collect())
    assert single == {1: 1, 2: 1, None: 11}


def test_segmentations_are_the_best_and_decode_exactly(spark):
    lattice = pieces.PieceLattice.load(pieces.default_model(), 4)

    def every(word):
        if not word:
            yield 0.0
        for n in range(1, len(word) + 1):
            if word[:n] in lattice.pieces:
                yield from (lattice.pieces[word[:n]][1] + rest for rest in every(word[n:]))

    for word in (" then", "thing", " a,b"):
        assert np.allclose([s for s, _ in lattice.segmentations(word)], sorted(every(word), reverse=True)[:4])
    texts = ["", None, "a", "  two  spaces ", "▁ 😀 é\n\tx, (y)...", "x" * 3_000]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    back = pieces.decode_texts(pieces.encode_texts(documents)).collect()
    assert {r["doc_id"]: r["text"] for r in back} == {i: t or "" for i, t in enumerate(texts)}
    assert all(r["exact"] for r in back)


def test_words_are_cut_only_where_no_piece_spans():
    cut = pieces.word_pattern(["ab", " a", "m²", "²)", "--", "('", " ("])
    assert cut.findall(" ab--ab  (x)\n 12_c") == [" ab", "--", "ab", "  (", "x", ")", "\n", " 12_", "c"]
    # A piece joins m to ², and ² to a bracket, so neither may be cut from the signs around it.
    assert cut.findall(" a m²)b") == [" a", " m²)", "b"]
    lattice = pieces.PieceLattice.load(pieces.default_model())
    for piece in lattice.pieces:
        if "\n" not in piece:
            assert len(lattice.words.findall(piece)) == 1, piece


def test_neighbours_reach_the_wanted_recall_and_skip_odd_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    x = centres[rng.integers(0, 30, 3_000)] + 0.5 * rng.normal(size=(3_000, 16))
    odd = [(5_000, None), (5_001, [0.0] * 16), (5_002, [float("nan")] * 16), (5_003, [None] * 16)]
    vectors = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, vector array<double>")
    router, index = neighbours.build_index(vectors, part_rows=400)
    found = neighbours.search(router, index, vectors.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id"), 5).collect()
    unit = neighbours.unit(x)
    true = {q: set(np.argsort(-(unit @ unit[q]) + 9.0 * (np.arange(3_000) == q))[:5]) for q in range(0, 3_000, 100)}
    assert router.parts > 1 and len(found) == 150
    assert sum(r["vec_id"] in true[r["query_id"]] for r in found) >= 0.9 * 150
