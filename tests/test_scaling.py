import numpy as np
import pytest

from segmenta.operators.scaling import covariance, fit_scaling, principal_components


def test_population_z_scores(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, None), (3.0, 5.0, 3.0)], "x double, c double, n double")
    scaling = fit_scaling(df, ["x", "c", "n"])
    rows = df.select(*scaling.z_columns()).collect()
    assert [r["x"] for r in rows] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert [r["c"] for r in rows] == [0.0, 0.0, 0.0]
    assert rows[1]["n"] is None
    assert [rows[0]["n"], rows[2]["n"]] == pytest.approx([-1.0, 1.0])


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 2))
    x = np.column_stack([base[:, 0], base[:, 0] * 2 + base[:, 1] * 0.1, base[:, 1], rng.normal(size=300) * 0.3])
    names = ["a", "b", "c", "d"]
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], ", ".join(f"{n} double" for n in names))
    cov = covariance(df, names)
    assert np.allclose(cov, np.cov(x.T, bias=True), atol=1e-10)
    comps = principal_components(cov, names, 3)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(values)[::-1][:3]
    assert np.allclose(comps.eigenvalues, values[order])
    for i, idx in enumerate(order):
        v = vectors[:, idx]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(comps.loadings[i], v, atol=1e-8)
    scores = np.array(df.select(*comps.scores()).collect())
    assert np.allclose(scores.var(axis=0), values[order], rtol=1e-6)
