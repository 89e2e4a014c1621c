"""k-means on DataFrames: a reproducible Lloyd fit for many k at once, and MLlib's fit.

Reproducible mode
-----------------
Start centres are the feature vectors of the rows with the k smallest distinct ids
(ids 0..k-1 in that order). Each round assigns every row to its nearest centre by
squared Euclidean distance (ties to the lower id) and moves each centre to the mean of
its rows; a cluster with no rows keeps its centre. After the last round every row is
assigned to its nearest final centre.

The input is cached as packed blocks of a few thousand rows, so that a round moves a few
large values instead of every row. Every round is one Spark job over these blocks. A
``mapInArrow`` task finds, for its partition, the nearest centres for *all* requested k and
emits only per-cluster partial sums (count, squared norms, feature sums) as one row; the last
pass adds the distances to the final centres. These rows are added up in a tree, so that
the driver adds a few dozen at most. With integer-valued features the sums are exact in any
order, so the result does not depend on partitioning or row order. Distances are summed in feature
order, bit-for-bit like :func:`segmenta.functions.vectors.squared_distance`, so the
native assignment expression used by reports agrees with the fit exactly.

Silhouette
----------
The mean silhouette with squared Euclidean distance has a closed form that is linear
in the data: for a cluster c with n rows, mean mu and mean squared spread v, the mean
squared distance from x to the rows of c is ``|x - mu|^2 + v``. One more pass scores
every row for every k without any pairwise work.
"""

from __future__ import annotations

import sys
import time
from dataclasses import dataclass, field
from typing import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.functions.vectors import complete_features

DEFAULT_ROUNDS = 20

# The partition tasks below run in Python workers. Shipping this module's functions by
# value lets them run on executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class ClusterFit:
    """A fitted clustering: centres plus statistics of the final assignment."""

    k: int
    features: list[str]
    centres: np.ndarray
    sizes: np.ndarray = field(default=None)
    wss: float | None = None
    silhouette: float | None = None
    cluster_silhouette: np.ndarray | None = None
    rounds: int = 0
    fit_ms: int = 0

    @property
    def n_clusters(self) -> int:
        return int(self.centres.shape[0])

    def centre_list(self) -> list[list[float]]:
        return [[float(v) for v in row] for row in self.centres]


def fit_rows(df: DataFrame, id_col: str, features: Sequence[str]) -> DataFrame:
    """Rows whose features are all present, as (id, features).

    Features keep their stored numeric types (integer skills cache at half the size of
    doubles); every computation converts them to double.
    """
    return df.where(complete_features(df, features)).select(F.col(id_col), *[F.col(c) for c in features])


def smallest_distinct_ids(df: DataFrame, id_col: str, n: int) -> list:
    """The n smallest distinct non-null ids. Repeats are merged before the top-n, so only n ids are collected."""
    ids = df.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    return [r[0] for r in ids.orderBy(id_col).limit(n).collect()]


def start_centres(df: DataFrame, id_col: str, features: Sequence[str], k: int) -> np.ndarray:
    """Feature vectors of the rows with the k smallest distinct ids, in id order."""
    ids = smallest_distinct_ids(df, id_col, k)
    if not ids:
        return np.zeros((0, len(features)))
    rows = df.where(F.col(id_col).isin(ids)).select(id_col, *features).dropDuplicates([id_col]).collect()
    by_id = {r[0]: [float(v) for v in r[1:]] for r in rows}
    return np.array([by_id[i] for i in ids], dtype=np.float64)


def _squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """n x k squared distances, summed feature by feature (same order as the Spark expression)."""
    out = np.zeros((x.shape[0], centres.shape[0]))
    for j in range(x.shape[1]):
        diff = x[:, j : j + 1] - centres[None, :, j]
        out += diff * diff
    return out


def _gathered_distances(x: np.ndarray, centres: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Squared distance from each row to its chosen centre, summed in feature order."""
    picked = centres[chosen]
    out = np.zeros(x.shape[0])
    for j in range(x.shape[1]):
        diff = x[:, j] - picked[:, j]
        out += diff * diff
    return out


# Bound on the rounding error of |x|^2 - 2 x.c + |c|^2 relative to (|x| + |c|)^2, with a wide margin.
_EXPANSION_TOLERANCE = 1e-13


def _members(x: np.ndarray, norms: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """k x n: which centre each row belongs to, the nearest one (ties to the lowest id).

    A matrix product ranks the centres; only the centres within the product's rounding
    error of the best one are compared with exact feature-order sums, so the choice is
    exactly that of the feature-order distances.
    """
    c_norms = np.einsum("ij,ij->i", centres, centres)
    approx = centres @ x.T
    approx *= -2.0
    approx += c_norms[:, None]  # without |x|^2, which is the same for every centre
    tol = _EXPANSION_TOLERANCE * (np.sqrt(norms) + np.sqrt(c_norms.max())) ** 2 + 1e-300
    members = approx <= approx.min(axis=0) + 2.0 * tol
    if np.count_nonzero(members) > len(x):
        several = np.nonzero(members.sum(axis=0) > 1)[0]
        exact = np.where(members[:, several].T, _squared_distances(x[several], centres), np.inf)
        members[:, several] = False
        members[exact.argmin(axis=1), several] = True
    return members


def _nearest(x: np.ndarray, norms: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Nearest centre of each row (ties to the lowest id)."""
    return _members(x, norms, centres).argmax(axis=0)


def _matrix(batch: pa.RecordBatch, features: list[str]) -> np.ndarray:
    """The feature columns of an Arrow batch as an n x d float64 matrix, each column in one piece."""
    out = np.empty((len(features), batch.num_rows))
    for row, name in zip(out, features):
        row[:] = batch.column(name).to_numpy(zero_copy_only=False)
    return out.T


# Rows of a packed block: enough for fast matrix products, few enough to deal small inputs out evenly.
_BLOCK_ROWS = 4_096


def _packing_task(features: list[str]):
    """Partition task: the feature columns as packed blocks, whole numbers in the smallest type that holds them."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK_ROWS):
                x = _matrix(batch.slice(start, _BLOCK_ROWS), features).T
                small = next((t for t in ("u1", "i2", "i4") if x.min() >= np.iinfo(t).min and x.max() <= np.iinfo(t).max
                              and np.array_equal(x.astype(t), x)), "f8")
                yield pa.RecordBatch.from_pydict({"kind": [small], "block": pa.array([x.astype(small).tobytes()], pa.binary())})

    return task


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """The n x d float64 matrices of packed blocks."""
    for batch in batches:
        for kind, block in zip(batch.column("kind").to_pylist(), batch.column("block")):
            yield np.frombuffer(block.as_buffer(), kind).reshape(width, -1).astype(np.float64).T


def _stats_task(centre_sets: list[tuple[int, np.ndarray]], width: int, distances: bool):
    """Partition task: one row with the packed statistics of all k.

    Per cluster they are its distance sum (0 without ``distances``), its rows, squared-norm sum and feature sums; the
    seconds spent on each k follow.
    """
    offsets = np.cumsum([0] + [c.shape[0] for _, c in centre_sets])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, busy = np.zeros((offsets[-1], 3 + width)), np.zeros(len(centre_sets))
        for x in _blocks(batches, width):
            norms = np.einsum("ij,ij->i", x, x)
            summed = np.vstack([np.ones(len(x)), norms, x.T]).T
            for i, (_, centres) in enumerate(centre_sets):
                started = time.perf_counter()
                own = slice(offsets[i], offsets[i + 1])
                members = _members(x, norms, centres)
                totals[own, 1:] += members.astype(np.float64) @ summed
                if distances:
                    nearest = members.argmax(axis=0)
                    totals[own, 0] += np.bincount(nearest, _gathered_distances(x, centres, nearest), len(centres))
                busy[i] += time.perf_counter() - started
        yield pa.RecordBatch.from_pydict({"packed": [np.append(totals, busy).tobytes()]})

    return task


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partition task: the sum of packed statistics, as one row."""
    total = 0
    for batch in batches:
        total = sum((np.frombuffer(row) for row in batch.column("packed").to_pylist()), start=total)
    yield pa.RecordBatch.from_pydict({"packed": pa.array([total.tobytes()] if np.ndim(total) else [], pa.binary())})


# Partial sums that one task, or in the end the driver, adds up.
_FAN_IN = 64


def _tree_sum(partials: DataFrame, parts: int) -> np.ndarray:
    """The sum of packed statistics, one row from each of ``parts`` partitions, added up in a tree.

    Each level moves one small row per task. The tree is as deep as the number of partitions asks for.
    """
    while parts > _FAN_IN:
        parts = -(-parts // _FAN_IN)
        partials = partials.repartition(parts).mapInArrow(_added, "packed binary")
    return sum(np.frombuffer(r["packed"]) for r in partials.collect())


@dataclass
class _Stats:
    counts: np.ndarray
    wss: np.ndarray
    sq: np.ndarray
    sums: np.ndarray
    seconds: float = 0.0

    def means(self, old: np.ndarray) -> np.ndarray:
        """Cluster means; an empty cluster keeps its old centre."""
        out = old.copy()
        nonempty = self.counts > 0
        out[nonempty] = self.sums[nonempty] / self.counts[nonempty][:, None]
        return out


def _collect_stats(data: DataFrame, width: int, centre_sets: list[tuple[int, np.ndarray]], distances: bool) -> dict[int, _Stats]:
    """One pass over the packed data: statistics per k, each with its share of the pass's wall time.

    The share follows the time that the tasks spent on each k. Distance sums are left out without ``distances``.
    """
    started = time.perf_counter()
    partials = data.mapInArrow(_stats_task(centre_sets, width, distances), "packed binary")
    total = _tree_sum(partials, data.rdd.getNumPartitions())
    busy = total[-len(centre_sets):]
    rows = total[:-len(centre_sets)].reshape(-1, 3 + width)
    seconds = busy * (time.perf_counter() - started) / max(busy.sum(), 1e-9)
    out, at = {}, 0
    for (k, centres), spent in zip(centre_sets, seconds):
        own = rows[at:at + len(centres)]
        out[k] = _Stats(own[:, 1].astype(np.int64), own[:, 0], own[:, 2], own[:, 3:], float(spent))
        at += len(centres)
    return out


def _silhouette_task(sets: list[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]], width: int):
    """Partition task: per (k, cluster) sum of row silhouettes, from the closed form.

    ``sets`` holds, per k, (k, final centres, cluster means, mean spread, sizes).
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = [np.zeros(c.shape[0]) for _, c, _, _, _ in sets]
        for x in _blocks(batches, width):
            idx = np.arange(x.shape[0])
            norms = np.einsum("ij,ij->i", x, x)
            for i, (_, centres, mu, spread, sizes) in enumerate(sets):
                own = _nearest(x, norms, centres)
                nonempty = sizes > 0
                mu_norms = np.einsum("ij,ij->i", mu, mu)
                mean_d = np.maximum(norms[:, None] - 2.0 * (x @ mu.T) + mu_norms[None, :], 0.0) + spread[None, :]
                n_own = sizes[own].astype(np.float64)
                with np.errstate(divide="ignore", invalid="ignore"):
                    a = mean_d[idx, own] * n_own / (n_own - 1.0)
                others = np.where(nonempty[None, :], mean_d, np.inf)
                others[idx, own] = np.inf
                b = others.min(axis=1)
                with np.errstate(divide="ignore", invalid="ignore"):
                    s = (b - a) / np.maximum(a, b)
                s = np.where((n_own <= 1) | (a == b), 0.0, s)
                acc[i] += np.bincount(own, weights=s, minlength=centres.shape[0])
        ks, clusters, totals = [], [], []
        for (k, centres, _, _, sizes), total in zip(sets, acc):
            used = np.nonzero(sizes > 0)[0]
            ks.append(np.full(used.size, k, dtype=np.int32))
            clusters.append(used.astype(np.int32))
            totals.append(total[used])
        yield pa.RecordBatch.from_pydict({"k": np.concatenate(ks), "cluster": np.concatenate(clusters),
                                          "s": np.concatenate(totals)})

    return task


def _silhouettes(data: DataFrame, width: int, finals: dict[int, tuple[np.ndarray, _Stats]]) -> dict[int, np.ndarray]:
    """Per k, the mean silhouette of each cluster (NaN for empty ones, all NaN if one cluster)."""
    sets = []
    result = {}
    for k, (centres, st) in finals.items():
        nonempty = st.counts > 0
        if nonempty.sum() < 2:
            result[k] = np.full(centres.shape[0], np.nan)
            continue
        mu = st.means(centres)
        with np.errstate(divide="ignore", invalid="ignore"):
            spread = np.where(nonempty, st.sq / np.maximum(st.counts, 1) - np.einsum("ij,ij->i", mu, mu), 0.0)
        sets.append((k, centres, mu, np.maximum(spread, 0.0), st.counts))
    if sets:
        rows = data.mapInArrow(_silhouette_task(sets, width), "k int, cluster int, s double") \
            .groupBy("k", "cluster").agg(F.sum("s").alias("s")).collect()
        sums = {(r["k"], r["cluster"]): r["s"] for r in rows}
        for k, centres, _, _, sizes in sets:
            per = np.full(centres.shape[0], np.nan)
            for c in range(centres.shape[0]):
                if sizes[c] > 0:
                    per[c] = sums.get((k, c), 0.0) / sizes[c]
            result[k] = per
    return result


def _finish(fit: ClusterFit, st: _Stats, per_cluster: np.ndarray | None) -> ClusterFit:
    fit.sizes = st.counts.copy()
    fit.wss = float(st.wss.sum())
    if per_cluster is not None and not np.all(np.isnan(per_cluster)):
        total = float(np.nansum(per_cluster * np.where(st.counts > 0, st.counts, 0)))
        fit.silhouette = total / float(st.counts.sum())
        fit.cluster_silhouette = per_cluster
    else:
        fit.silhouette = None
        fit.cluster_silhouette = per_cluster
    return fit


def prepare(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """The features of the fit rows as packed blocks, persisted for repeated passes.

    Small inputs arrive in fewer partitions than the cluster has cores; their blocks are spread
    round-robin so that every pass uses the whole cluster. Large inputs keep their splits.
    """
    data = df.select(*features).mapInArrow(_packing_task(list(features)), "kind string, block binary") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if data.rdd.getNumPartitions() >= cores:
        return data
    spread = data.repartition(cores).persist(StorageLevel.MEMORY_AND_DISK)
    spread.count()
    data.unpersist()
    return spread


def fit_reproducible(df: DataFrame, id_col: str, features: Sequence[str], ks: Iterable[int],
                     rounds: int = DEFAULT_ROUNDS, evaluate: bool = True,
                     initial: dict[int, np.ndarray] | None = None) -> dict[int, ClusterFit]:
    """Fit the reproducible k-means for every k in ``ks`` over one shared, cached input.

    ``df`` holds the fit rows: ``id_col`` plus the feature columns, with no missing values
    (see :func:`fit_rows`). ``initial`` may supply start centres per k instead of the
    smallest-id rows. Returns one :class:`ClusterFit` per k with final sizes, WSS and,
    when ``evaluate`` is set, the silhouette.
    """
    features = list(features)
    ks = sorted(set(int(k) for k in ks))
    initial = dict(initial or {})
    missing = [k for k in ks if k not in initial]
    data, width = prepare(df, features), len(features)
    try:
        if missing:
            base = start_centres(df, id_col, features, max(missing))
            for k in missing:
                initial[k] = base[:k]
        centres = {k: np.asarray(initial[k], dtype=np.float64) for k in ks if len(initial[k])}
        finals: dict[int, tuple[np.ndarray, _Stats]] = {}
        done_rounds, seconds = {k: 0 for k in ks}, {k: 0.0 for k in ks}
        active = list(centres)
        for _ in range(rounds):
            if not active:
                break
            stats = _collect_stats(data, width, [(k, centres[k]) for k in active], distances=False)
            still = []
            for k in active:
                moved = stats[k].means(centres[k])
                done_rounds[k] += 1
                seconds[k] += stats[k].seconds
                if not np.array_equal(moved, centres[k]):
                    centres[k] = moved
                    still.append(k)
            active = still
        if centres:
            stats = _collect_stats(data, width, list(centres.items()), distances=True)
            for k in centres:
                finals[k] = (centres[k], stats[k])
                seconds[k] += stats[k].seconds
        per_cluster = _silhouettes(data, width, finals) if evaluate else {}
        out = {}
        for k in ks:
            if k not in finals:
                out[k] = ClusterFit(k, features, np.zeros((0, len(features))), np.zeros(0, dtype=np.int64), 0.0, None,
                                    None, 0, 0)
                continue
            c, st = finals[k]
            fit = ClusterFit(k, features, c, rounds=done_rounds[k], fit_ms=int(round(seconds[k] * 1000)))
            out[k] = _finish(fit, st, per_cluster.get(k))
        return out
    finally:
        data.unpersist()


def evaluate_centres(df: DataFrame, features: Sequence[str], centre_sets: dict[int, np.ndarray],
                     evaluate: bool = True) -> dict[int, ClusterFit]:
    """Sizes, WSS and silhouette of the nearest-centre assignment to given centres, for many k in one pass."""
    features = list(features)
    data = prepare(df, features)
    try:
        sets = [(k, np.asarray(c, dtype=np.float64)) for k, c in centre_sets.items()]
        stats = _collect_stats(data, len(features), sets, distances=True)
        finals = {k: (c, stats[k]) for k, c in sets}
        per_cluster = _silhouettes(data, len(features), finals) if evaluate else {}
        return {k: _finish(ClusterFit(k, features, c), stats[k], per_cluster.get(k)) for k, c in sets}
    finally:
        data.unpersist()


def moved_rows(df: DataFrame, features: Sequence[str], pairs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]) -> dict[int, int]:
    """Per k, the rows whose nearest centres in two fits are not partners.

    ``pairs`` holds, per k, both sets of centres and the place of each first centre's partner in the second set.
    """
    features = list(features)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moved = dict.fromkeys(pairs, 0)
        for batch in batches:
            x = _matrix(batch, features)
            norms = np.einsum("ij,ij->i", x, x)
            for k, (first, second, partner) in pairs.items():
                a, b = (_nearest(x, norms, c) for c in (first, second))
                moved[k] += int((partner[a] != b).sum())
        yield pa.RecordBatch.from_pydict({"k": pa.array(moved, pa.int32()), "moved": pa.array(moved.values(), pa.int64())})

    counted = df.select(*features).mapInArrow(task, "k int, moved long").groupBy("k").agg(F.sum("moved").alias("moved"))
    return dict.fromkeys(pairs, 0) | {r["k"]: r["moved"] for r in counted.collect()}


def fit_mllib(vectors: DataFrame, k: int, seed: int = 1, max_iter: int = 20, tol: float = 1e-4,
              init_steps: int = 2, features_col: str = "features") -> np.ndarray:
    """Fit MLlib's k-means (k-means|| start) and return its centres as a k' x d array (k' <= k)."""
    from pyspark.ml.clustering import KMeans

    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, initSteps=init_steps,
                   initMode="k-means||", featuresCol=features_col).fit(vectors)
    return np.array([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])


def as_vectors(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """One MLlib vector column built from the feature columns (arrays of non-null doubles)."""
    from pyspark.ml.functions import array_to_vector

    return df.select(array_to_vector(F.array(*[F.col(c).cast("double") for c in features])).alias(out))
