import numpy as np
import pytest
from pyspark.sql import functions as F

from segmenta.functions.vectors import with_assignment
from segmenta.operators import kmeans as km

FEATURES = ["a", "b", "c"]


def brute_lloyd(x, ids, k, rounds=20):
    """Plain NumPy Lloyd's algorithm with the library's start and tie rules (independent check)."""
    order = sorted(set(ids))[:k]
    first = {i: x[list(ids).index(i)] for i in order}
    centres = np.array([first[i] for i in order], dtype=float)
    for _ in range(rounds):
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        new = centres.copy()
        for c in range(len(centres)):
            if (a == c).any():
                new[c] = x[a == c].mean(axis=0)
        centres = new
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    a = d.argmin(axis=1)
    return centres, a, d[np.arange(len(x)), a]


def brute_silhouette(x, a):
    """Mean silhouette with squared Euclidean distance, from all pairs."""
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    labels = sorted(set(a))
    if len(labels) < 2:
        return None
    s = []
    for i in range(len(x)):
        own = a == a[i]
        n = own.sum()
        if n == 1:
            s.append(0.0)
            continue
        ai = d[i, own].sum() / (n - 1)
        bi = min(d[i, a == c].mean() for c in labels if c != a[i])
        s.append(0.0 if ai == bi else (bi - ai) / max(ai, bi))
    return float(np.mean(s))


def make_rows(seed=7, n=120):
    rng = np.random.default_rng(seed)
    centres = np.array([[10, 10, 10], [40, 20, 5], [20, 50, 30], [60, 60, 60]])
    x = np.vstack([c + rng.integers(-6, 7, size=(n // 4, 3)) for c in centres]).astype(float)
    ids = rng.permutation(np.arange(1000, 1000 + len(x)))
    return x, ids


def frame(spark, x, ids, partitions=3):
    rows = [(int(i), *map(float, r)) for i, r in zip(ids, x)]
    return spark.createDataFrame(rows, "id long, a double, b double, c double").repartition(partitions)


def test_matches_brute_force_lloyd(spark):
    x, ids = make_rows()
    fit = km.fit_reproducible(frame(spark, x, ids), "id", FEATURES, [4])[4]
    centres, a, dist = brute_lloyd(x, ids, 4)
    assert np.allclose(fit.centres, centres, rtol=0, atol=1e-9)
    assert fit.sizes.tolist() == np.bincount(a, minlength=4).tolist()
    assert fit.wss == pytest.approx(dist.sum(), rel=1e-12)
    assert fit.silhouette == pytest.approx(brute_silhouette(x, a), rel=1e-9, abs=1e-12)


def test_sweep_shares_passes_and_matches_single_fits(spark):
    x, ids = make_rows(seed=3)
    df = frame(spark, x, ids)
    sweep = km.fit_reproducible(df, "id", FEATURES, [2, 3, 5])
    for k in (2, 3, 5):
        centres, a, _ = brute_lloyd(x, ids, k)
        assert np.allclose(sweep[k].centres, centres, atol=1e-9)
        assert sweep[k].sizes.tolist() == np.bincount(a, minlength=k).tolist()


def test_result_does_not_depend_on_partitioning(spark):
    x, ids = make_rows(seed=11)
    one = km.fit_reproducible(frame(spark, x, ids, 1), "id", FEATURES, [4])[4]
    many = km.fit_reproducible(frame(spark, x, ids, 7), "id", FEATURES, [4])[4]
    assert np.array_equal(one.centres, many.centres)
    assert one.sizes.tolist() == many.sizes.tolist()


def test_repeats_count_and_start_uses_distinct_ids(spark):
    # Row 1 repeated three times: it weighs three times in the means, once in the start.
    rows = [(1, 0.0, 0.0, 0.0)] * 3 + [(2, 10.0, 0.0, 0.0), (3, 1.0, 0.0, 0.0), (4, 11.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    fit = km.fit_reproducible(df, "id", FEATURES, [2])[2]
    assert fit.centres[0].tolist() == [0.25, 0.0, 0.0]
    assert fit.centres[1].tolist() == [10.5, 0.0, 0.0]
    assert fit.sizes.tolist() == [4, 2]


def test_ties_go_to_lower_id_and_empty_cluster_keeps_centre(spark):
    # Ids 1 and 2 share one vector: two equal start centres; every row goes to id 0.
    rows = [(1, 5.0, 5.0, 5.0), (2, 5.0, 5.0, 5.0), (3, 6.0, 5.0, 5.0), (4, 4.0, 5.0, 5.0)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    fit = km.fit_reproducible(df, "id", FEATURES, [2])[2]
    assert fit.sizes.tolist() == [4, 0]
    assert fit.centres[1].tolist() == [5.0, 5.0, 5.0]
    assert fit.silhouette is None


def test_singleton_cluster_scores_zero(spark):
    rows = [(1, 0.0, 0.0, 0.0), (2, 100.0, 0.0, 0.0), (3, 1.0, 0.0, 0.0), (4, 2.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    fit = km.fit_reproducible(df, "id", FEATURES, [2])[2]
    x = np.array([[r[1], r[2], r[3]] for r in rows])
    a = np.array([0, 1, 0, 0])
    assert fit.sizes.tolist() == [3, 1]
    assert fit.silhouette == pytest.approx(brute_silhouette(x, a), rel=1e-12)
    assert fit.cluster_silhouette[1] == 0.0


def test_more_clusters_than_points(spark):
    rows = [(1, 0.0, 0.0, 0.0), (2, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    fit = km.fit_reproducible(df, "id", FEATURES, [5])[5]
    assert fit.n_clusters == 2
    assert fit.sizes.tolist() == [1, 1]


def test_native_assignment_matches_the_fit_bit_for_bit(spark):
    x, ids = make_rows(seed=5)
    df = frame(spark, x, ids)
    fit = km.fit_reproducible(df, "id", FEATURES, [4])[4]
    out = with_assignment(df, FEATURES, fit.centre_list()).groupBy("prediction") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("distance_from_center").alias("d")).collect()
    sizes = {r["prediction"]: r["n"] for r in out}
    assert [sizes.get(i, 0) for i in range(4)] == fit.sizes.tolist()
    assert sum(r["d"] for r in out) == pytest.approx(fit.wss, rel=1e-12)


def test_fit_rows_skip_missing_features(spark):
    rows = [(1, 1.0, None, 2.0), (2, 1.0, 2.0, float("nan")), (3, 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    assert [r["id"] for r in km.fit_rows(df, "id", FEATURES).collect()] == [3]


def test_mllib_mode_laws(spark):
    x, ids = make_rows(seed=9)
    df = frame(spark, x, ids)
    centres = km.fit_mllib(km.as_vectors(df, FEATURES), 4, seed=1)
    assert 1 <= len(centres) <= 4
    assert len({tuple(c) for c in centres}) == len(centres)
    assert (centres >= x.min(axis=0) - 1e-9).all() and (centres <= x.max(axis=0) + 1e-9).all()
    scored = km.evaluate_centres(df, FEATURES, {4: centres})[4]
    assert scored.sizes.sum() == len(x)
    assert -1 <= scored.silhouette <= 1


def test_single_column_mllib_laws(spark):
    from segmenta.plans.clustering import single_column_mllib

    # Made-up style snapshots: build-up speeds with repeats and a null.
    speeds = [20, 22, 25, 40, 41, 45, 60, 61, 62, 80, 79, 78, 50, None, 50]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(speeds)], "team_attr_id long, build_up_play_speed int")
    out = single_column_mllib(spark, df).collect()
    assert 1 <= len(out) <= 5
    assert sum(r["size"] for r in out) == len([s for s in speeds if s is not None])
    assert all(20 <= r["center"] <= 80 for r in out)
    assert len({r["silhouette"] for r in out}) == 1


def test_start_ids_are_distinct_however_often_one_repeats(spark):
    ids = spark.createDataFrame([(1,)] * 500 + [(None,), (7,), (3,), (9,)], "id long")
    assert km.smallest_distinct_ids(ids, "id", 3) == [1, 3, 7]
    assert km.smallest_distinct_ids(ids, "id", 9) == [1, 3, 7, 9]


def test_sums_from_many_partitions_are_added_in_a_tree(spark, monkeypatch):
    rng = np.random.default_rng(9)
    rows = spark.createDataFrame([(i, *map(int, v)) for i, v in enumerate(rng.integers(0, 99, (300, 2)))], "id long, a int, b int")
    whole = km.fit_reproducible(rows.coalesce(1), "id", ["a", "b"], [3, 5])
    monkeypatch.setattr(km, "_FAN_IN", 3)
    spread = km.fit_reproducible(rows.repartition(40), "id", ["a", "b"], [3, 5])
    for k in (3, 5):
        assert np.array_equal(whole[k].centres, spread[k].centres) and np.array_equal(whole[k].sizes, spread[k].sizes)
        assert np.isclose(whole[k].wss, spread[k].wss)


def test_passes_read_packed_blocks_that_keep_every_value(spark):
    values = {"small": [0.0, 99.0, 7.0], "signed": [-5.0, 300.0, 7.0], "large": [1e6, 5.0, -3.0], "real": [0.1, 1e12, -2.5]}
    for numbers in values.values():
        df = spark.createDataFrame([(v, v + 1) for v in numbers * 1_000], "a double, b double").coalesce(1)
        blocks = km.prepare(df, ["a", "b"])
        batches = blocks.coalesce(1).toArrow().to_batches()
        assert blocks.count() < 10
        x = np.vstack(list(km._blocks(batches, 2)))
        assert np.array_equal(np.sort(x[:, 0]), np.sort(numbers * 1_000)) and np.array_equal(x[:, 1], x[:, 0] + 1)
        blocks.unpersist()
