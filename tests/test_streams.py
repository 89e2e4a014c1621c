"""Card streams take many small files together, and give the same table when every file comes alone."""

import datetime
import os

import numpy as np
import pytest

from segmenta.schema import CARD_SCHEMA
from segmenta.sources import versioned
from segmenta.streaming import cards as streams

FILES = 6
CENTRES = np.array([[30.0] * 34, [70.0] * 34])


def write_cards(spark, folder):
    """Made-up cards in one file each, the newest first; the last file sends the first card again."""
    for i in range(FILES):
        n = i % (FILES - 1)
        day = datetime.datetime(2025, 6, 1) - datetime.timedelta(days=30 * n)
        row = (n, n % 2, "P. Q", 70, "ST", 1, "ITA", 2025, day, day, *[20 + 60 * (n % 2)] * 40)
        spark.createDataFrame([row], CARD_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")
    return f"{folder}/*/*.parquet"


def current(spark, source, root):
    streams.current_cards(spark, source, root)
    return sorted(tuple(r) for r in versioned.read_current(spark, f"{root}/table").select("player_id", "card_id").collect())


def positions(spark, source, root):
    streams.position_distribution(spark, source, root)
    return [tuple(r) for r in versioned.read_current(spark, f"{root}/table").collect()]


def assigned(spark, source, root):
    streams.assign_cards(spark, source, root, CENTRES)
    return sorted(tuple(r) for r in spark.read.parquet(f"{root}/assigned").select("card_id", "prediction", "distance_from_center").collect())


def daily(spark, source, root):
    streams.daily_cluster_counts(spark, source, root, CENTRES)
    return sorted((str(r["day"]), r["prediction"], r["cards"]) for r in versioned.read_current(spark, f"{root}/table").collect())


@pytest.mark.parametrize("job, expected", [
    (current, [(0, 0), (1, 1)]),
    (positions, [("Attaccante", FILES - 1, 100.0)]),
    (assigned, [(n, n % 2, 3400.0) for n in range(FILES - 1)]),
    (daily, [("2025-02-01", 0, 1), ("2025-03-03", 1, 1), ("2025-04-02", 0, 1), ("2025-05-02", 1, 1), ("2025-06-01", 0, 1)]),
])
def test_small_files_share_a_batch(spark, scratch, monkeypatch, job, expected):
    source = write_cards(spark, f"{scratch}/cards")
    batches = lambda root: len([f for f in os.listdir(f"{root}/checkpoint/commits") if not f.startswith(".")])
    assert job(spark, source, f"{scratch}/together") == expected
    assert batches(f"{scratch}/together") == 1
    monkeypatch.setattr(streams, "BYTES_PER_BATCH", 1)
    assert job(spark, source, f"{scratch}/alone") == expected
    assert batches(f"{scratch}/alone") == FILES
