"""Jobs without an exact answer satisfy their stated laws, checked against brute-force values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_folders import data_dir
from segmenta.plans import clustering, projection
from segmenta.plans.segmentation import load_segments
from segmenta.schema import ALL_SKILLS, OUTFIELD_SKILLS


def test_approx_distinct_players_within_five_percent(spark):
    base = data_dir("sf0.001")
    approx = {r["prediction"]: r["players"] for r in clustering.approx_distinct_players_per_cluster(spark, base).collect()}
    exact = {r["prediction"]: r["n"] for r in load_segments(spark, base).assigned().groupBy("prediction")
             .agg(F.countDistinct("player_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n


def test_approx_medians_are_values_near_the_middle(spark):
    base = data_dir("sf0.001")
    medians = {(r["prediction"], r["feature"]): r["median_value"]
               for r in clustering.approx_skill_medians_by_cluster(spark, base).collect()}
    rows = load_segments(spark, base).report_rows(columns=OUTFIELD_SKILLS).toPandas()
    for (c, feature), m in medians.items():
        values = rows.loc[rows["prediction"] == c, feature].to_numpy(dtype=float)
        n = len(values)
        assert m in values
        assert (values <= m).sum() >= 0.49 * n and (values >= m).sum() >= 0.49 * n


def test_pca_projection_laws_and_components_match_numpy(spark):
    base = data_dir("sf0.001")
    z = np.array([r["z"] for r in projection.standardize(spark, base).collect()])
    assert np.allclose(z.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(z.std(axis=0)[z.std(axis=0) > 0], 1, atol=1e-9)
    values, vectors = np.linalg.eigh(np.cov(z.T, bias=True))
    order = np.argsort(values)[::-1][:3]
    comps = projection.pca_components(spark, base).collect()
    for i, idx in enumerate(order):
        w = vectors[:, idx]
        w = w if w[np.argmax(np.abs(w))] > 0 else -w
        got = {r["feature"]: r for r in comps if r["component"] == i + 1}
        assert np.allclose([got[f]["loading"] for f in ALL_SKILLS], w, atol=1e-8)
        assert got["pace"]["eigenvalue"] == pytest.approx(values[idx], rel=1e-9)
        assert got["pace"]["explained_ratio"] == pytest.approx(values[idx] / values.sum(), rel=1e-9)
    pcs = np.array([(r["pc1"], r["pc2"], r["pc3"]) for r in projection.pca_project(spark, base).collect()])
    assert np.allclose(pcs.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(pcs.var(axis=0), values[order], rtol=1e-8)


def test_sweep_metrics_laws(spark):
    rows = clustering.sweep_report(spark, data_dir("sf0.001")).collect()
    assert [r["k"] for r in sorted(rows)] == list(range(2, 18))
    assert all(r["wss"] >= 0 and r["fit_ms"] >= 0 for r in rows)
    assert all(r["silhouette"] is None or -1 <= r["silhouette"] <= 1 for r in rows)
    sizes = clustering.kmeans_sweep(spark, data_dir("sf0.001")).groupBy("k").agg(F.sum("size").alias("n")).collect()
    assert len({r["n"] for r in sizes}) == 1


def test_mllib_fit_laws(spark):
    base = data_dir("sf0.001")
    rows = clustering.kmeans_fit(spark, base).collect()
    fit_rows = load_segments(spark, base).fit_rows()
    n = fit_rows.count()
    lo = fit_rows.agg(*[F.min(c) for c in OUTFIELD_SKILLS]).collect()[0]
    hi = fit_rows.agg(*[F.max(c) for c in OUTFIELD_SKILLS]).collect()[0]
    assert 1 <= len(rows) <= 4
    assert sum(r["size"] for r in rows) == n
    assert len({tuple(r["center"]) for r in rows}) == len(rows)
    for r in rows:
        assert all(lo[j] - 1e-9 <= v <= hi[j] + 1e-9 for j, v in enumerate(r["center"]))
