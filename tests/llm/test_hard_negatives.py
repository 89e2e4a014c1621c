import numpy as np
import pytest
from pyspark.sql import functions as F

from segmenta.llm.hard_negatives import mine

SCHEMA = "vec_id long, label long, vector array<double>, angles string"


def brute_force(rows, every, positives=5, negatives=10):
    """Every pair scored in whole numbers."""
    first = {}
    for vec_id, label, vector, _ in sorted((r for r in rows if r[1] is not None), key=lambda r: r[:2]):
        if vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            first.setdefault(vec_id, (label, [int(np.floor(256 * x)) for x in vector]))
    score = lambda a, b: sum(x * y for x, y in zip(first[a][1], first[b][1]))
    out = []
    for a in (i for i in first if i % every == 0):
        ordered = sorted((i for i in first if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in ordered if first[i][0] == first[a][0]][:positives]:
            hard = [i for i in ordered if first[i][0] != first[a][0] and 30 * score(a, p) <= 100 * score(a, i) <= 90 * score(a, p)]
            out += [(a, p, rank, n, score(a, p), score(a, n)) for rank, n in enumerate(hard[:negatives], 1)]
    return sorted(out)


def clustered_rows():
    """Near vectors under different labels, with repeats, ties, zeros and unusable rows."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(400):
        vector = centres[i % 6] * rng.choice([0.2, 1, 3]) + rng.normal(size=8) * 0.3
        rows.append((i, int(rng.integers(3)), vector.tolist(), "own column"))
    rows += [(1000 + i, i % 2, centres[0].tolist(), None) for i in range(60)]
    rows += [(2000, 1, [0.0] * 8, None), (2001, 1, None, None), (2002, None, [1.0] * 8, None)]
    rows += [(2003, 1, [1.0] * 7 + [None], None), (2004, 1, [float("nan")] * 8, None), (2005, 2, [1.0] * 3, None)]
    return rows + rows[:5]


@pytest.mark.parametrize("every", [10, 7])
def test_equals_every_pair_scored(spark, every):
    rows = clustered_rows()
    found = mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0)
    expected = brute_force(rows, every)
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == expected


def test_blocks_of_anchors_change_nothing(spark, monkeypatch):
    rows = clustered_rows()
    monkeypatch.setattr("segmenta.llm.hard_negatives.BLOCK_BYTES", 8 * 8 * 20)
    found = mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 10)


def test_empty_table_and_single_row(spark):
    assert mine(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert mine(spark.createDataFrame([(0, 1, [1.0, 2.0], None)], SCHEMA), F.lit(True)).count() == 0
