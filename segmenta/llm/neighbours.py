"""Approximate nearest neighbours with learned partitions.

The index is fitted on a bounded sample: its nearest-neighbour graph is cut into parts of equal
size that break few edges, and a small neural classifier learns from these parts which ones hold the
neighbours of a vector. Every vector is stored in its most probable part; a query visits several of
its most probable parts and ranks what it finds by exact cosine. The number of visited parts is
the least that finds the wanted share of true neighbours within the sample.

Parts are searched in blocks of bounded size, so a part that holds a large share of all rows, many
equal vectors for instance, is spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmenta.llm.common import written
from segmenta.sources.tables import read_table

#: Most vectors in the sample that the index is fitted on, and the wanted number of vectors in a part.
MAX_SAMPLE, PART_ROWS = 8_192, 4_000

#: Most parts, and the share of true neighbours that the visited parts must hold in the sample.
MAX_PARTS, RECALL = 1_024, 0.97

#: Rows and queries that meet in one task at most.
BLOCK_ROWS, BLOCK_QUERIES = 4_096, 4_096

#: Parts smaller than this are visited by every query.
SMALL_PART = 64


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def neighbour_graph(vectors: np.ndarray, k: int = 10, block: int = 1_024) -> np.ndarray:
    """Places of the ``k`` nearest other vectors by cosine, for unit vectors."""
    k = min(k, len(vectors) - 1)
    near = np.empty((len(vectors), k), np.int64)
    for start in range(0, len(vectors), block):
        cosine = vectors[start : start + block] @ vectors.T
        cosine[np.arange(len(cosine)), np.arange(start, start + len(cosine))] = -np.inf
        near[start : start + block] = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    return near


def _share_out(wishes: np.ndarray, room: int) -> np.ndarray:
    """Each row gets its best column that still has room; stronger wishes go first."""
    rows, parts = wishes.shape
    label, left, wishes = np.full(rows, -1), np.full(parts, room), wishes.copy()
    while (open_rows := np.flatnonzero(label < 0)).size:
        best = wishes[open_rows].argmax(1)
        strength = wishes[open_rows, best]
        for part in np.unique(best):
            asking = open_rows[best == part]
            winners = asking[np.argsort(-strength[best == part], kind="stable")[: left[part]]]
            label[winners] = part
            left[part] -= len(winners)
        wishes[:, left == 0] = -np.inf
    return label


def cut_graph(vectors: np.ndarray, near: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Parts of equal size in which neighbours mostly stay together.

    Starts from the closest of ``parts`` random vectors; each round moves vectors to the part of most
    of their neighbours, as far as there is room.
    """
    room = int(np.ceil(1.05 * len(vectors) / parts))
    seeds = np.random.default_rng(3).choice(len(vectors), parts, replace=False)
    label = _share_out(vectors @ vectors[seeds].T, room)
    for _ in range(rounds):
        centres = np.zeros((parts, vectors.shape[1]))
        np.add.at(centres, label, vectors)
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-12
        label = _share_out(neighbour_votes(label, near, parts) + vectors @ centres.T, room)
    return label


def neighbour_votes(label: np.ndarray, near: np.ndarray, parts: int) -> np.ndarray:
    """Share of each vector's neighbours in each part."""
    votes = np.zeros((len(near), parts))
    np.add.at(votes, (np.arange(len(near))[:, None], label[near]), 1.0 / near.shape[1])
    return votes


@dataclass
class Router:
    """One hidden layer from unit vectors to the parts' log-odds, and the number of parts to visit."""

    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    visits: int

    @property
    def parts(self) -> int:
        return len(self.b2)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return np.maximum(vectors @ self.w1 + self.b1, 0) @ self.w2 + self.b2


def fit_router(vectors: np.ndarray, parts: int, hidden: int = 128, epochs: int = 40) -> Router:
    """Learn the parts of a sample of unit vectors. Fewer vectors than parts could use give a single part."""
    if parts < 2 or len(vectors) < 4 * parts:
        width = vectors.shape[1] if vectors.ndim == 2 else 0
        return Router(np.zeros((width, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1), 1)
    near = neighbour_graph(vectors)
    label = cut_graph(vectors, near, parts)
    wanted = 0.5 * np.eye(parts)[label] + 0.5 * neighbour_votes(label, near, parts)
    rng = np.random.default_rng(5)
    d = vectors.shape[1]
    weights = [rng.normal(0, 1.5, (d, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, (hidden, parts)), np.zeros(parts)]
    mean, square, t = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(len(vectors)), max(1, len(vectors) // 256)):
            x, t = vectors[rows], t + 1
            h = np.maximum(x @ weights[0] + weights[1], 0)
            z = h @ weights[2] + weights[3]
            p = np.exp(z - z.max(1, keepdims=True))
            error = (p / p.sum(1, keepdims=True) - wanted[rows]) / len(rows)
            back = (error @ weights[2].T) * (h > 0)
            for i, g in enumerate((x.T @ back, back.sum(0), h.T @ error, error.sum(0))):
                mean[i] += 0.1 * (g - mean[i])
                square[i] += 0.01 * (g * g - square[i])
                weights[i] -= rate * (mean[i] / (1 - 0.9**t)) / (np.sqrt(square[i] / (1 - 0.99**t)) + 1e-8)
    router = Router(*weights, visits=parts)
    order = np.argsort(-router.logits(vectors), axis=1)
    place = np.argsort(order, axis=1)  # place[i, p]: when vector i visits part p
    reached = place[np.arange(len(vectors))[:, None], order[:, 0][near[:, :5]]]
    shares = [(reached < v).mean() for v in range(1, parts + 1)]
    router.visits = min(parts, max(2, 1 + int(np.argmax(np.array(shares) >= RECALL))))
    return router


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    finite = ~F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda v: v != 0)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64).reshape(len(column), -1)


def _cosines(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Cosine of matching rows, summed in the same order for equal vectors wherever they stand."""
    return (queries * rows).sum(1) / (np.sqrt((queries * queries).sum(1)) * np.sqrt((rows * rows).sum(1)))


def nearest_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``rows`` for each query but itself; ties go to the smaller id."""
    columns = ["query_id", "vec_id", "score"]
    if not len(queries) or not len(rows):
        return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
    q, x = _matrix(queries["vector"]), _matrix(rows["vector"])
    q_id, x_id = queries["query_id"].to_numpy(), rows["vec_id"].to_numpy()
    rough = unit(q) @ unit(x).T
    rough[q_id[:, None] == x_id[None, :]] = -np.inf
    last = min(k, rough.shape[1]) - 1
    least = -np.partition(-rough, last, axis=1)[:, last]
    found = []
    for i in range(len(q)):  # recompute what is near enough to matter, so that ties are exact
        near = np.flatnonzero((rough[i] >= least[i] - 1e-9) & (rough[i] > -np.inf))
        score = _cosines(np.broadcast_to(q[i], (len(near), q.shape[1])), x[near])
        best = np.lexsort((x_id[near], -score))[:k]
        found.append(pd.DataFrame({"query_id": q_id[i], "vec_id": x_id[near][best], "score": score[best]}))
    return pd.concat(found)[columns]


def build_index(vectors: DataFrame, max_sample: int = MAX_SAMPLE, part_rows: int = PART_ROWS) -> tuple[Router, DataFrame]:
    """A router, and every usable row of (vec_id, vector) with the part it belongs to."""
    rows = vectors.where(usable("vector"))
    parts = int(min(MAX_PARTS, -(-rows.count() // part_rows)))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_sample).toPandas() if parts > 1 else pd.DataFrame({"vector": []})
    router = fit_router(unit(_matrix(sample["vector"])), parts) if len(sample) else fit_router(np.empty((0, 0)), 1)

    @F.pandas_udf("int")
    def part(vector: pd.Series) -> pd.Series:
        if router.parts == 1:
            return pd.Series(np.zeros(len(vector), np.int32))
        return pd.Series(router.logits(unit(_matrix(vector))).argmax(1).astype(np.int32))

    return router, written(rows.withColumn("part", part("vector")), "neighbours-index")


def search(router: Router, index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for each (query_id, vector), nearest first.

    Queries without a direction get no rows. Rows with the query's own id are no candidates.
    """
    sizes = {r["part"]: r["count"] for r in index.groupBy("part").count().collect()}
    small = [p for p, n in sizes.items() if n < SMALL_PART]

    @F.pandas_udf("array<int>")
    def visited(vector: pd.Series) -> pd.Series:
        if router.parts == 1:
            return pd.Series([[0]] * len(vector))
        best = np.argsort(-router.logits(unit(_matrix(vector))), axis=1)[:, : router.visits]
        return pd.Series([sorted({*b, *small}) for b in best.tolist()])

    asked = queries.where(usable("vector")).dropDuplicates(["query_id"])
    routed = written(asked.withColumn("part", F.explode(visited("vector"))), "neighbours-queries")
    asking = {r["part"]: r["count"] for r in routed.groupBy("part").count().collect()}
    blocks = index.sparkSession.createDataFrame(
        [(p, -(-n // BLOCK_ROWS), -(-asking.get(p, 0) // BLOCK_QUERIES)) for p, n in sizes.items()] or [(0, 1, 1)],
        "part int, row_blocks int, query_blocks int",
    )
    other = lambda column, count: F.explode(F.sequence(F.lit(0), F.col(count) - 1)).alias(column)
    own = lambda column, key, count: F.pmod(F.xxhash64(key), F.col(count)).cast("int").alias(column)
    left = routed.join(F.broadcast(blocks), "part").select("query_id", "vector", "part", own("query_block", "query_id", "query_blocks"), other("row_block", "row_blocks"))
    right = (
        index.join(F.broadcast(blocks.where("query_blocks > 0")), "part")
        .select("vec_id", "vector", "part", own("row_block", "vec_id", "row_blocks"), other("query_block", "query_blocks"))
    )
    key = ["part", "row_block", "query_block"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(
        lambda q, x: nearest_in_block(q, x, k), "query_id long, vec_id long, score double"
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth embedding."""
    vectors = read_table(spark, base_dir, "embeddings").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    router, index = build_index(vectors)
    queries = index.where("vec_id % 50 = 0").select(F.col("vec_id").alias("query_id"), "vector")
    return search(router, index, queries, 5)
