"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often each occurs. For every word and every slot of the
fingerprint, gamma and uniform draws fixed by the word give the time at which the word "rings" for
its weight; the slot keeps the word and the weight level that ring first. Two texts agree in a
slot with a probability equal to their generalised Jaccard similarity: the summed minima of the
word weights over the summed maxima. The share of equal slots estimates it.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.common import lower_words, schema_with, sent, text_rows
from segmenta.sources.tables import read_table

#: Slots of a fingerprint. The likeness has a standard error of at most 0.5 / sqrt(SLOTS).
SLOTS = 64

#: Words whose draws a worker remembers: those met first for good, all others until the room is used up.
KEPT, HELD = 1 << 16, 3 << 15

#: Words of a text that are compared at a time.
WORDS_PER_STEP = 512

#: Rows of one range of ids, the unit in which neighbours meet, and most ranges: beyond, they hold more rows.
ROWS_PER_RANGE, MAX_RANGES = 2_000, 8_192


def draws(hashes: np.ndarray) -> np.ndarray:
    """Per 64-bit word hash and slot: gamma(2, 1) draws r and log c, and uniform draws b.

    Each hash starts a counter-based generator of its own, so every word has draws of its own. A
    gamma(2, 1) draw is the negative log of a product of two uniform ones.
    """
    x = hashes[:, None] + np.arange(1, 5 * SLOTS // 2 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    # 23 bits and a half are exact in 32-bit floats and lie strictly between 0 and 1.
    u = (((x.view(np.uint32) >> np.uint32(9)).astype(np.float32) + np.float32(0.5)) * np.float32(2**-23)).reshape(-1, 5, SLOTS)
    return np.stack([-np.log(u[:, 0] * u[:, 1]), np.log(-np.log(u[:, 2] * u[:, 3])), u[:, 4]], 1)


class Draws:
    """The draws of words, remembered for ``HELD`` of them.

    ``once`` is when a word rings that occurs once, as most words of a text do.
    """

    def __init__(self):
        self.known: dict[bytes, int] = {}
        self.hashes: np.ndarray | None = None  # room is made where words are first asked for

    def make_room(self) -> None:
        self.hashes, self.once = np.zeros(HELD, np.uint64), np.zeros((HELD, SLOTS), np.float32)
        self.table = np.zeros((HELD, 3, SLOTS), np.float32)

    def places(self, words: list[bytes]) -> np.ndarray:
        """Where the figures of at most ``WORDS_PER_STEP`` different words stand until the next call."""
        if self.hashes is None:
            self.make_room()
        if len(self.known) + len(words) > HELD:
            while len(self.known) > KEPT:
                self.known.popitem()
        places = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(places < 0)
        if len(new):
            start, end = len(self.known), len(self.known) + len(new)
            names = [words[i] for i in new.tolist()]
            self.hashes[start:end] = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names))
            found = draws(self.hashes[start:end])
            self.table[start:end], self.once[start:end], places[new] = found, _rings(np.float32(0), found)[1], np.arange(start, end)
            self.known.update(zip(names, range(start, end)))
        return places


def _rings(weights: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Level and log time at which words of the given log counts ring."""
    rate, log_c, b = found[:, 0], found[:, 1], found[:, 2]
    level = np.floor(weights / rate + b)
    return level, log_c - rate * (level - b) - rate


def fingerprint(text: bytes, known: Draws) -> np.ndarray:
    """The sampled (word, weight level) of each slot, hashed to 32 bits; all ones for a text without words.

    The order and the spacing of words don't matter, letter case neither.
    """
    counts = Counter(lower_words(text))
    sampled, earliest, slots = np.full(SLOTS, 0xFFFFFFFF, np.uint32), np.full(SLOTS, np.inf, np.float32), np.arange(SLOTS)
    words = sorted(counts)
    for i in range(0, len(words), WORDS_PER_STEP):
        part = words[i : i + WORDS_PER_STEP]
        places, weights = known.places(part), np.log(np.array([counts[w] for w in part], np.float32))
        ring = known.once[places]
        often = np.flatnonzero(weights)
        ring[often] = _rings(weights[often, None], known.table[places[often]])[1]
        first = ring.argmin(axis=0)
        chosen = places[first]
        level = np.floor(weights[first] / known.table[chosen, 0, slots] + known.table[chosen, 2, slots])
        names = (known.hashes[chosen] ^ level.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        sooner = ring[first, slots] < earliest
        sampled[sooner], earliest[sooner] = names[sooner], ring[first, slots][sooner]
    return sampled


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def with_successors(documents: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """(doc_id, text, range, borrowed) such that every text's successor stands in its own range.

    The successor is the document with the next lower id; the lowest one is followed by the highest.
    Ids are cut into ranges of about ``rows_per_range`` rows, or more beyond MAX_RANGES; the top document of each range is lent
    to the range above it, so that no task ever needs more than a range. Rows come sorted by
    (range, borrowed, id descending, text). Null ids count as the lowest.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    keys = documents.select(key.alias("key"))
    n_ranges = min(MAX_RANGES, max(1, keys.count() // rows_per_range))
    shares = [i / n_ranges for i in range(1, n_ranges)]
    # Quantiles are doubles and may equal no id; they only cut roughly.
    cuts = keys.approxQuantile("key", shares, 0.2 / n_ranges) if shares else []
    cuts = np.unique(np.array([min(int(c), 2**63 - 1) for c in cuts], np.int64))

    @F.pandas_udf("int")
    def rough(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(np.int64), "left"))

    highest = sorted(r["top"] for r in keys.groupBy(rough("key")).agg(F.max("key").alias("top")).collect())
    tops, top = np.array(highest[:-1], np.int64), max(highest, default=None)

    @F.pandas_udf("array<struct<range:int,borrowed:boolean>>")
    def places(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(tops, ids.to_numpy(np.int64), "left")
        return pd.Series([_places(int(i), int(r), tops, top) for i, r in zip(ids, own)])

    return (
        documents.select("doc_id", "text", key.alias("key"))
        .select("doc_id", "text", "key", F.inline(places("key")))
        .repartitionById(len(tops) + 1, F.col("range"))
        .sortWithinPartitions("range", "borrowed", F.desc("key"), "text")
        .drop("key")
    )


def _places(key: int, own: int, tops: np.ndarray, top: int) -> list[dict]:
    """The range of an id, and the one it is lent to if it is the top of its range."""
    places = [{"range": own, "borrowed": False}]
    if key == top:
        places.append({"range": 0, "borrowed": True})
    elif own < len(tops) and key == tops[own]:
        places.append({"range": own + 1, "borrowed": True})
    return places


def splice(text: str, successor: str) -> str:
    """``text`` with its second half replaced by the beginning of ``successor``."""
    half = len(text) // 2
    return text[: len(text) - half] + successor[:half]


def _fingerprint_rows(batches: Iterator[pa.RecordBatch], known: Draws) -> Iterator[pa.RecordBatch]:
    before = None
    for batch in batches:
        out = []
        for doc_id, text, borrowed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "borrowed"))):
            text = text or ""
            own = fingerprint(text.encode(), known)
            if before:
                edited = splice(before[1], text).encode()
                other = fingerprint(edited, known)
                out.append((before[0], len(before[1]), hashlib.sha256(edited).hexdigest(), before[2].tobytes().hex(), other.tobytes().hex(), likeness(before[2], other), likeness(before[2], own)))
            before = None if borrowed else (doc_id, text, own)
        columns = [list(c) for c in zip(*out)] or [[] for _ in _COLUMNS]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [batch.schema.field("doc_id").type, *_COLUMNS[1:]])], _NAMES)


_NAMES = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_COLUMNS = [None, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]


def fingerprint_texts(documents: DataFrame, column: str = "fingerprint") -> DataFrame:
    """``documents`` with the fingerprint of every whole text in hexadecimal; null counts as empty."""
    rows = documents.drop(column)
    fetch = sent(documents.sparkSession, Draws())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = fetch()
        for part, texts in text_rows(batches):
            found = [fingerprint(t, known).tobytes().hex() for t in texts]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())], [*part.schema.names, column])

    return rows.mapInArrow(add, schema_with(rows, f"`{column}` string"))


def edit_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How fingerprints react to edits: each text against itself with its second half exchanged.

    The new half comes from the next document, whose own likeness is given too.
    """
    rows = with_successors(read_table(spark, base_dir, "documents"))
    schema = schema_with(
        rows.select("doc_id"),
        "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
    fetch = sent(spark, Draws())
    return rows.mapInArrow(lambda batches: _fingerprint_rows(batches, fetch()), schema)
