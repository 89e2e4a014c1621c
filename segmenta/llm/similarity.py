"""Documents that share most of their word n-grams: an exact Jaccard join and its connected groups.

Texts with the same set of n-grams are merged first. For the rest, n-grams are put in one order, rare
ones first. Two sets that are similar enough must then share a member among the first few of each, the
prefix; and if both prefixes are longer by l - 1 members, they must share l of them. Each text gets
the l that promises least work: a longer prefix costs postings, but leaves fewer candidates to verify.
The estimate comes from the n-grams that are frequent in the corpus.

Candidates are verified on the whole texts. A first round compares each text, for each
n-gram in its prefix, with the one text there whose own n-grams are most common: in a group of near
copies that is the one least edited. It links most such groups without forming all their pairs. A
second round takes all remaining candidates whose texts are not in the same group yet, unless a
checksum of the sets proves them too different. No link between
groups is lost: a pair that is never compared is already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.bloom import bloom_filter, may_contain
from segmenta.llm.common import lower_words, sent, text_rows, written
from segmenta.sources.tables import read_table

#: Most n-grams in the table of frequent ones, and the most that one task names. They only shape the order.
FREQUENT, FREQUENT_PER_TASK = 131_072, 20_000

#: N-grams that a counting task holds before it counts them.
HELD = 2_000_000

#: Largest l, and the cost of verifying a candidate relative to reading a posting.
MOST_MATCHES, VERIFY_COST = 6, 50.0

#: Bits of the parities by which most candidates are dismissed before their texts are fetched.
PARITY_BITS = 512

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def ngrams(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the n-grams of ``words`` words; of all words if there are fewer."""
    tokens = lower_words(text)
    if not tokens:
        return np.empty(0, np.uint64)
    n = min(words, len(tokens))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    last = len(hashes) - n + 1
    mixed = np.full(last, n, np.uint64)
    for i in range(n):
        mixed = (mixed ^ hashes[i : i + last]) * _MIX[i % len(_MIX)]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * |a and b| >= percent * |a or b|, for sorted distinct arrays."""
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def frequent_ngrams(documents: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of frequent n-grams and the number of texts seen with each.

    Tasks name what they meet most; the counts need not be exact, as any fixed order gives the same links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True) if held else (np.empty(0, np.uint64), np.empty(0, np.int64))
            held.clear()
            often = np.flatnonzero(n > 3)
            often = often[np.argsort(-n[often], kind="stable")[:FREQUENT_PER_TASK]]
            return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often].astype(np.int64))], ["ngram", "n"])

        size = 0
        for _, texts in text_rows(batches):
            for text in texts:
                held.append(ngrams(text, words))
                size += len(held[-1])
            if size > HELD:
                yield flush()
                size = 0
        yield flush()

    counts = documents.select("text").mapInArrow(count, "ngram bigint, n bigint").groupBy("ngram").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "ngram").limit(FREQUENT).toPandas().sort_values("ngram")
    order = np.argsort(rows["ngram"].to_numpy(np.int64).view(np.uint64))
    return rows["ngram"].to_numpy(np.int64).view(np.uint64)[order], rows["n"].to_numpy(np.int64)[order]


def parities(found: np.ndarray) -> np.ndarray:
    """A bit for each of ``PARITY_BITS`` residues: whether the set has an odd number of members there.

    Every member that only one of two sets has flips one bit, so the sets differ in at least as many
    members as their parities in bits.
    """
    odd = np.bincount((found % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def prefix(found: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> tuple[np.ndarray, int, int]:
    """The first n-grams of a set, rare ones first, the number of them that a similar set must share, and
    how common they are."""
    names, counts = frequent
    seen = np.ones(len(found), np.int64)
    if len(names):
        at = np.minimum(np.searchsorted(names, found), len(names) - 1)
        seen = np.where(names[at] == found, counts[at], 1)
    order = np.lexsort((found, seen))
    # The overlap of similar sets is at least percent / 100 of either.
    shortest = len(found) - -(-percent * len(found) // 100) + 1
    most = min(MOST_MATCHES, len(found) - shortest + 1)
    postings = np.cumsum(seen[order[: shortest + most - 1]])[shortest - 1 :]
    matches = np.arange(1, most + 1)
    best = int(np.argmin(postings * (1 + VERIFY_COST / matches)))
    return found[order[: shortest + best]], best + 1, int(postings[0])


def describe_sets(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, digest, prefix, matches, common, parities) of every whole text; texts without words have no digest."""
    fetch = sent(documents.sparkSession, frequent_ngrams(documents, words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = fetch()
        for part, texts in text_rows(batches):
            sets = [ngrams(t, words) for t in texts]
            first = [prefix(s, frequent, percent) if len(s) else (s, 0, 0) for s in sets]
            lengths = np.cumsum([0, *(len(p) for p, _, _ in first)]).astype(np.int32)
            values = np.concatenate([p for p, _, _ in first]).view(np.int64) if first else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(lengths), pa.array(values)),
                    pa.array([m for _, m, _ in first], pa.int32()),
                    pa.array([c for _, _, c in first], pa.int64()),
                    pa.array([parities(s) for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest", "prefix", "matches", "common", "parities"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(describe, "doc_id bigint, n_shingles bigint, digest binary, prefix array<bigint>, matches int, common bigint, parities array<bigint>")


def verified(documents: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ids whose whole texts are similar. Only texts named in a pair are moved."""
    named = bloom_filter(pairs.select("a").union(pairs.select("b")), "a")
    ids = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    texts = ids.where(may_contain(named, F.col("id")))
    joined = (
        pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, None
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(*(batch.column(c).to_pylist() for c in ("a", "text_a", "text_b"))):
                if last != (a, text_a):
                    last, own = (a, text_a), ngrams((text_a or "").encode(), words)
                keep.append(similar(own, ngrams((text_b or "").encode(), words), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return joined.mapInArrow(verify, "a bigint, b bigint")


def connected(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id that its links reach.

    Alternately hangs the larger neighbours of each id, then the id and its smaller neighbours, on the
    smallest one, until nothing changes. The number of rounds grows with the logarithm of the paths.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u != v").distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("low"))
        hung = edges.join(least, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = written(hung.union(least.select("u", "low")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        state = now


def _grouped(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with an ``id`` and the group it belongs to so far."""
    return rows.join(connected(links), "id", "left").withColumn("component", F.coalesce("component", "id"))


def similar_groups(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents are linked if their n-gram sets are similar by at least ``percent``; ``component_id``
    is the smallest id that links reach. Texts without words, null ones among them, are linked with
    nothing. Ids must be unique; a null id is linked with nothing.
    """
    sets = written(describe_sets(documents, words, percent), "sets")
    owners = sets.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("owner"))
    owners = written(owners.where("owner is not null"), "set-owners")
    owned = sets.join(owners.select(F.col("owner").alias("doc_id"), F.col("digest").alias("own")), "doc_id").where("digest = own")
    postings = owned.select(F.explode("prefix").alias("ngram"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "matches", "common")
    shared = postings.groupBy("ngram").agg(F.count("*").alias("texts"), F.max(F.struct("common", "id", "n", "matches")).alias("first")).where("texts > 1")
    postings = written(postings.join(shared, "ngram"), "postings")

    near = F.least("n", "first.n") * 100 >= F.greatest("n", "first.n") * percent
    stars = postings.where(near & (F.col("id") != F.col("first.id"))).groupBy(F.col("first.id").alias("a"), F.col("id").alias("b"))
    stars = stars.agg(F.count("*").alias("shared"), F.min(F.least("matches", "first.matches")).alias("matches"))
    links = written(verified(documents, written(stars.where("shared >= matches").select("a", "b"), "pairs"), words, percent), "links")

    postings = written(_grouped(postings.select("ngram", "id", "n", "matches"), links), "postings")
    open_ngrams = postings.groupBy("ngram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("ngram")
    left = postings.join(open_ngrams, "ngram", "left_semi").join(owned.select(F.col("doc_id").alias("id"), "parities"), "id")
    left = written(left, "open-postings")
    right = left.select("ngram", *[F.col(c).alias(f"{c}_b") for c in ("id", "n", "matches", "component", "parities")])
    differing = sum((F.bit_count(F.get("parities", F.lit(i)).bitwiseXOR(F.get("parities_b", F.lit(i)))) for i in range(PARITY_BITS // 64)), F.lit(0))
    may_be = differing * (100 + percent) <= (F.col("n") + F.col("n_b")) * (100 - percent)
    apart = (F.col("component") != F.col("component_b")) & ((F.col("n") < F.col("n_b")) | ((F.col("n") == F.col("n_b")) & (F.col("id") < F.col("id_b"))))
    pairs = left.join(right, "ngram").where(apart & (F.col("n") * 100 >= F.col("n_b") * percent) & may_be)
    pairs = pairs.groupBy(F.col("id").alias("a"), F.col("id_b").alias("b")).agg(F.count("*").alias("shared"), F.min(F.least("matches", "matches_b")).alias("matches"))
    more = written(verified(documents, written(pairs.where("shared >= matches").select("a", "b"), "pairs"), words, percent), "links")

    groups = connected(links.union(more)).withColumnRenamed("id", "owner")
    of_set = owners.join(groups, "owner", "left").select("digest", F.coalesce("component", "owner").alias("component"))
    return sets.join(of_set, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(read_table(spark, base_dir, "documents"), words=3, percent=90)


def one_row_per_id(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each repeated id, the least by its columns; rows without an id all stay."""
    repeated = documents.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    repeated = written(repeated, "repeated-ids")
    if repeated.isEmpty():
        return documents
    least = F.min(F.struct(*documents.columns)).alias("least")
    kept = documents.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(least).select("least.*")
    return documents.join(repeated, "doc_id", "left_anti").select(documents.columns).union(kept)


def one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without repeated ids and near copies: of each group, the one with the smallest id stays."""
    documents = one_row_per_id(documents)
    groups = similar_groups(documents, words, percent).where("component_id != doc_id").select("doc_id")
    return documents.join(groups, "doc_id", "left_anti").select(documents.columns)
