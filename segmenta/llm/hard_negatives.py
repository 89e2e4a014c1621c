"""Hard negatives by angular triangle filtering: near rows of other labels, but clearly less near than a positive.

Every row stores its angles to a few reference directions. For an anchor and a run of rows with similar
angles, the triangle inequality on the sphere bounds the angles between them, hence the cosines, and with
the norms the scores. Only runs whose bounds overlap the scores an anchor still looks for are scored, in
exact integers. The references affect speed alone, never the result.

Anchors meet the rows in blocks: each block is small enough to be sent to every task, and each task keeps
the best of its own rows. So no pair is shuffled, and equal rows or a frequent label are spread like others.

Odd input: rows take no part if their id, label or vector is null, or a component is null or not finite. Of
several rows with one id, the one with the smallest label and vector counts. Missing components of shorter
vectors count as 0. Scores beyond 2^53 are rounded to double precision and kept in the range of a long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.common import sent, written
from segmenta.sources.tables import read_table, work_dir

#: Reference directions, and the sample of rows they are chosen from.
REFERENCES, MAX_SAMPLE = 16, 2_048

#: Bytes of anchor vectors in a block, and rows in a run.
BLOCK_BYTES, RUN_ROWS = 1 << 22, 256

#: Rounding of stored angles, in radians, and the factor from a component to its integer.
ANGLE_ERROR, SCALE = 1e-6, 256

#: Scores of any size.
LEAST, MOST = -(2.0**63), 2.0**63 - 1024

FOUND = "ask int, vec_id long, score long"


def integer_matrix(vectors: list) -> np.ndarray:
    """floor(256 x) of every component, as whole doubles; shorter vectors are filled up with zeros."""
    width = max(map(len, vectors), default=0)
    if any(len(v) != width for v in vectors):
        vectors = [np.pad(np.asarray(v, np.float64), (0, width - len(v))) for v in vectors]
    return np.floor(SCALE * np.array(vectors, np.float64).reshape(len(vectors), width))


def norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(1))


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of each vector to each reference direction; a right angle for zero vectors, which score 0 anyway."""
    width = min(vectors.shape[1], references.shape[1])
    cosines = vectors[:, :width] @ references[:, :width].T / np.maximum(norms(vectors), 1e-300)[:, None]
    return np.arccos(np.clip(cosines, -1, 1))


def spread_directions(vectors: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Directions far from each other: each next one is the vector farthest from those before."""
    vectors = vectors[norms(vectors) > 0]
    vectors = vectors / norms(vectors)[:, None]
    chosen = vectors[:1]
    while 0 < len(chosen) < min(count, len(vectors)):
        nearest = (vectors @ chosen.T).max(1)
        chosen = np.vstack([chosen, vectors[nearest.argmin()]])
    return chosen


@dataclass
class Asks:
    """Scores looked for: each ask is an anchor (a place in ``vectors``) with the least and the highest score it takes."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


def score_bounds(asked: np.ndarray, asked_norms: np.ndarray, rows: np.ndarray, row_norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and highest possible score of each anchor with any row of a run, from angles to the references."""
    least, most = rows.min(0) - ANGLE_ERROR, rows.max(0) + ANGLE_ERROR
    nearest = np.maximum(np.maximum(asked - most, least - asked).max(1, initial=0) - ANGLE_ERROR, 0)
    farthest = np.minimum(asked + most, 2 * np.pi - asked - least).min(1, initial=np.pi) + ANGLE_ERROR
    short, long = row_norms.min(), row_norms.max()
    high, low = np.cos(nearest), np.cos(np.minimum(farthest, np.pi))
    slack = 1 + 1e-9 * asked_norms * long  # whole scores: one more costs nothing
    return (
        asked_norms * low * np.where(low < 0, long, short) - slack,
        asked_norms * high * np.where(high > 0, long, short) + slack,
    )


class Best:
    """The first ``k`` rows found for each ask: higher scores first, then smaller ids."""

    def __init__(self, asks: int, k: int):
        self.k, self.least = k, np.full(asks, LEAST)
        self.ask, self.vec_id, self.score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def add(self, ask: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        ask, vec_id, score = (np.concatenate(p) for p in ((self.ask, ask), (self.vec_id, vec_id), (self.score, score)))
        order = np.lexsort((vec_id, -score, ask))
        ask = ask[order]
        place = np.arange(len(ask)) - np.searchsorted(ask, ask)
        kept = order[place < self.k]
        self.ask, self.vec_id, self.score = ask[place < self.k], vec_id[kept], score[kept]
        last = place[place < self.k] == self.k - 1
        self.least[self.ask[last]] = self.score[last]


def search_runs(asks: Asks, best: Best, same_label: bool, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, near: np.ndarray) -> None:
    """Scores the runs of these rows whose bounds overlap what an ask still looks for."""
    asked_norms, row_norms = norms(asks.vectors), norms(x)
    starts = range(0, len(x), RUN_ROWS)
    bounds = [score_bounds(asks.angles, asked_norms, near[s : s + RUN_ROWS], row_norms[s : s + RUN_ROWS]) for s in starts]
    promise = np.array([high.max(initial=LEAST) for _, high in bounds])
    for i in np.argsort(-promise, kind="stable"):  # good runs first: what they hold rules out others
        run = slice(starts[i], starts[i] + RUN_ROWS)
        low, high = (b[asks.anchor] for b in bounds[i])
        open_asks = np.flatnonzero((high >= np.maximum(asks.low, best.least)) & (low <= asks.high))
        if same_label:
            open_asks = open_asks[np.isin(asks.labels[asks.anchor[open_asks]], labels[run])]
        if not len(open_asks):
            continue
        anchors, of_ask = np.unique(asks.anchor[open_asks], return_inverse=True)
        width = min(x.shape[1], asks.vectors.shape[1])
        score = np.clip(asks.vectors[anchors, :width] @ x[run, :width].T, LEAST, MOST)
        fits = (asks.labels[anchors][:, None] == labels[run]) == same_label
        fits &= asks.ids[anchors][:, None] != ids[run]
        score = np.where(fits, score, -np.inf)[of_ask]
        floor = np.maximum(asks.low, best.least)[open_asks]
        ask, row = np.nonzero((score >= floor[:, None]) & (score <= asks.high[open_asks][:, None]))
        if len(ask):
            best.add(open_asks[ask], ids[run][row], score[ask, row])


def first_rows(rows: DataFrame, asks: Asks, k: int, same_label: bool) -> DataFrame:
    """(ask, vec_id, score): the first ``k`` rows of each task for each ask, of the same or of another label."""
    fetch = sent(rows.sparkSession, asks)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asks = fetch()
        best = Best(len(asks.anchor), k)
        for batch in batches:
            if batch.num_rows:
                ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
                near = np.array(batch.column("angles").to_pylist(), np.float64).reshape(batch.num_rows, -1)
                search_runs(asks, best, same_label, ids, labels, integer_matrix(batch.column("vector").to_pylist()), near)
        yield pa.RecordBatch.from_pydict(
            {"ask": best.ask.astype(np.int32), "vec_id": best.vec_id.astype(np.int64), "score": best.score.astype(np.int64)}
        )

    return rows.mapInArrow(task, FOUND)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows of each ask over all tasks, with their rank."""
    return found.selectExpr("*", "row_number() over (partition by ask order by score desc, vec_id) as rank").where(F.col("rank") <= k)


def index_rows(rows: DataFrame) -> DataFrame:
    """The rows that take part, as (vec_id, label, vector, angles), with near directions stored side by side."""
    finite = ~F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    one_each = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    sample = one_each.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MAX_SAMPLE).select("vector").toPandas()
    references = spread_directions(integer_matrix(sample["vector"].tolist()))

    @F.pandas_udf("array<float>")
    def to_references(vector: pd.Series) -> pd.Series:
        return pd.Series(list(angles(integer_matrix(vector.tolist()), references).astype(np.float32)))

    nearest = F.array_min("angles")
    return written(
        one_each.withColumn("angles", to_references("vector"))
        .repartitionByRange("label", F.array_position("angles", nearest), nearest, "vec_id")
        .sortWithinPartitions("label", F.array_position("angles", nearest), nearest, "vec_id"),
        "hard-negatives-rows",
    )


def _percent(scores: np.ndarray, percent: int, round_up: bool) -> np.ndarray:
    """``percent`` hundredths of whole scores, rounded to a whole score, without leaving the range of a long."""
    whole, rest = np.divmod(scores, 100)
    return whole * percent + (-(-rest * percent // 100) if round_up else rest * percent // 100)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Hard negatives of each anchor and each of its positives, from rows of (vec_id, label, vector).

    An anchor's positives are its first other rows of the same label; a negative has another label and a
    score within ``window`` percent of the positive's. Returns (anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score). An anchor without positives, or whose window is empty, has no rows.
    """
    spark, index = rows.sparkSession, index_rows(rows)
    anchors = index.where(is_anchor)
    count, width = anchors.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = -(-count * 8 * (width or 0) // BLOCK_BYTES)
    path = work_dir(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for block in range(blocks):
        here = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        if not len(here):
            continue
        everything = np.full(len(here), LEAST), np.full(len(here), -LEAST)
        near = np.array(here["angles"].tolist(), np.float64).reshape(len(here), -1)
        asks = Asks(here["vec_id"].to_numpy(), here["label"].to_numpy(), integer_matrix(here["vector"].tolist()), near, np.arange(len(here)), *everything)
        found = ranked(first_rows(index, asks, positives, True), positives).where("score >= 0").toPandas()
        if not len(found):
            continue
        scores = found["score"].to_numpy()
        low, high = _percent(scores, window[0], True), _percent(scores, window[1], False)
        pairs = pd.DataFrame({"ask": np.arange(len(found), dtype=np.int32), "anchor_id": asks.ids[found["ask"]], "positive_id": found["vec_id"], "positive_score": scores})
        wanted = replace(asks, anchor=found["ask"].to_numpy(), low=low.astype(np.float64), high=high.astype(np.float64))
        hard = ranked(first_rows(index, wanted, negatives, False), negatives).join(F.broadcast(spark.createDataFrame(pairs)), "ask")
        hard.selectExpr("anchor_id", "positive_id", "rank", "vec_id as negative_id", "positive_score", "score as negative_score").write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def embedding_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, after every seventh label was moved on by one.

    The moved labels stand for labelling errors: their rows are near to rows of another label.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, base_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"), moved.cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector")
    )
    return mine(rows, F.col("vec_id") % 100 == 0)
