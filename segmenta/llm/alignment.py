"""Aligning the tokens of two tokenizers: which tokens of one vocabulary stand for which of the other.

Both tokenizers write the same bytes, a space and the text, so tokens meet by byte ranges. For each batch of
texts, ``pandas.merge_asof`` finds for every token start the other side's token that covers it; the union of both
directions gives all overlaps. Where two overlapping tokens end together, both texts can be cut: the tokens
between two cuts form a group, the smallest unit that both sides spell in full.

No token of either vocabulary reaches from one word into the space before the next. So texts are cut there first,
and a word that occurs again, in whatever document, is not aligned again. The join is keyed by these words.

Token ids are linked if they share a group. How often two ids are linked over a corpus tells which
token of the second vocabulary best stands for one of the first.

Odd input: a text that is null or empty, or that a tokenizer doesn't give back byte for byte, has no tokens.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmenta.llm.common import schema_with, sent, written
from segmenta.sources.tables import read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Bytes of text aligned at a time; a longer text is aligned by itself. Bytes of aligned words that a task remembers.
STEP_BYTES, REMEMBERED_BYTES = 1 << 18, 1 << 27

#: Linked ids whose counts are sent to the tasks at a time.
BLOCK_LINKS = 1 << 20

#: White space of Unicode, and that which does not start a word: tokens may join it to what stands before.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
INNER = WHITE.replace("\t-\r ", "\t\x0b-\r")

#: A word with the white space before it, from a space or line end to the next.
_WORD = re.compile(f"(?=.)[{WHITE}]*(?:[^{WHITE}]+(?:[{INNER}][{WHITE}]*)?)*", re.DOTALL)

#: Splits texts before byte pairs are merged: contractions, words, numbers, signs and white space.
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 bytes."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    """A byte-level BPE vocabulary: ids of a word with the space before it, and the bytes of each id."""

    def __init__(self, vocabulary: dict[str, int], special: set[str]):
        letters = byte_alphabet()
        self.ranks = {bytes(letters[c] for c in name): i for name, i in vocabulary.items() if name not in special}
        self.bytes = [b""] * (max(self.ranks.values()) + 1)
        for name, i in self.ranks.items():
            self.bytes[i] = name
        self.encoding = None

    @classmethod
    def load(cls, path: str) -> ByteTokens:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        return cls(stored["model"]["vocab"], {t["content"] for t in stored["added_tokens"]})

    def encode(self, word: str) -> list[int]:
        if self.encoding is None:  # built where it is used
            self.encoding = tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return self.encoding.encode_ordinary(word)


class PieceTokens:
    """A SentencePiece model. It puts a space before any text, so words follow a line end that is taken off again."""

    def __init__(self, model: bytes):
        self.model, self.processor = model, None
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        if crossing := [n for n in names if re.search("[^▁]▁|\n", n)]:
            raise ValueError(f"pieces reach from one word into the next: {crossing[:5]}")
        self.bytes = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]

    @classmethod
    def load(cls, path: str) -> PieceTokens:
        with open(path, "rb") as file:
            return cls(file.read())

    def encode(self, word: str) -> list[int]:
        if self.processor is None:
            self.processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        return self.processor.encode("\n" + word)[2:]


class Vocabularies:
    """The two tokenizers, with the number of bytes of each id and all ids as text with each mark behind them."""

    def __init__(self, first: ByteTokens, second: PieceTokens):
        self.both = first, second
        self.sizes = [np.array([len(b) for b in v.bytes]) for v in self.both]
        self.marked = [f"{i}{mark}" for i in range(max(map(len, self.sizes))) for mark in ",|;"]

    @classmethod
    def load(cls, byte_file: str, piece_file: str) -> Vocabularies:
        return cls(ByteTokens.load(byte_file), PieceTokens.load(piece_file))

    def encode(self, words: list[str]) -> tuple[list[int], list[int], list[int]]:
        """Ids of all words in both vocabularies, and the bytes of each word.

        Words stand together, for speed, unless one ends in white space or is not given back. A single
        word that a tokenizer changes has no ids and no bytes.
        """
        if not any(word[-1].isspace() for word in words[:-1]):
            whole = "".join(words)
            first, second = (v.encode(whole) for v in self.both)
            if all(b"".join(map(v.bytes.__getitem__, ids)) == whole.encode() for v, ids in zip(self.both, (first, second))):
                return first, second, [len(word.encode()) for word in words]
            if len(words) == 1:
                return [], [], [0]
        half = len(words) // 2
        return tuple(x + y for x, y in zip(self.encode(words[:half]), self.encode(words[half:])))


@dataclass
class Side:
    """Tokens of one tokenizer over a batch: word number, id and byte range, counted through the whole batch."""

    row: np.ndarray
    ids: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, ids: list[int], sizes: np.ndarray, word_ends: np.ndarray) -> Side:
        flat = np.array(ids, np.int64)
        end = np.cumsum(sizes[flat])
        return cls(np.searchsorted(word_ends, end), flat, end - sizes[flat], end)


def covering(tokens: Side, other: Side) -> np.ndarray:
    """For each token, the place of the other side's token that covers its start."""
    left = pd.DataFrame({"start": tokens.start, "row": tokens.row})
    right = pd.DataFrame({"start": other.start, "row": other.row, "place": np.arange(len(other.start))})
    return pd.merge_asof(left, right, on="start", by="row")["place"].to_numpy()


def overlaps(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of tokens that share a byte, in order."""
    of_a, of_b = covering(a, b), covering(b, a)
    later = b.start[of_a] != a.start  # pairs that start together are found from both sides
    first, second = np.concatenate([np.flatnonzero(later), of_b]), np.concatenate([of_a[later], np.arange(len(of_b))])
    order = np.argsort(first + second, kind="stable")
    return first[order], second[order]


class Alignment:
    """A batch of words as tokens of both vocabularies, cut into groups."""

    def __init__(self, words: list[str], vocabularies: Vocabularies):
        self.words, self.marked = len(words), vocabularies.marked
        *ids, sizes = vocabularies.encode(words)
        self.a, self.b = (Side.of(ids[s], vocabularies.sizes[s], np.cumsum(sizes)) for s in (0, 1))
        in_a, in_b = overlaps(self.a, self.b)
        cuts = self.a.end[in_a[self.a.end[in_a] == self.b.end[in_b]]]
        self.group_row = self.a.row[np.searchsorted(self.a.end, cuts)]
        self.group_a, self.group_b = (np.searchsorted(cuts, s.start, "right") for s in (self.a, self.b))

    def per_word(self, rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=self.words)

    def groups(self) -> list[str]:
        """Groups of each word, as ``ids|ids;ids|ids``: the first vocabulary's ids, then the second's."""
        last_a, last_b = (np.append(g[1:] != g[:-1], True) for g in (self.group_a, self.group_b))
        place_a = np.arange(len(self.group_a)) + np.searchsorted(self.group_b, self.group_a)
        place_b = np.arange(len(self.group_b)) + np.searchsorted(self.group_a, self.group_b, "right")
        codes = np.empty(len(place_a) + len(place_b), np.int64)
        codes[place_a] = 3 * self.a.ids + last_a[: len(place_a)]
        codes[place_b] = 3 * self.b.ids + 2 * last_b[: len(place_b)]
        words = list(map(self.marked.__getitem__, codes.tolist()))
        ends = np.cumsum(self.per_word(self.a.row) + self.per_word(self.b.row)).tolist()
        return ["".join(words[start:end])[:-1] for start, end in zip([0, *ends], ends)]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(word, id, other id, times): linked ids of each word, with the number of linked tokens."""
        (group, id_a, times_a), (group_b, id_b, times_b) = (
            (key >> 32, key & 0xFFFFFFFF, times)
            for key, times in (np.unique((g << 32) + s.ids, return_counts=True) for g, s in ((self.group_a, self.a), (self.group_b, self.b)))
        )
        partners = np.bincount(group_b, minlength=len(self.group_row))
        from_a = np.repeat(np.arange(len(group)), partners[group])
        before = np.cumsum(partners[group]) - partners[group]
        from_b = (np.cumsum(partners) - partners)[group[from_a]] + np.arange(len(from_a)) - before[from_a]
        row, first, second = self.group_row[group[from_a]], id_a[from_a], id_b[from_b]
        return added_up(row, first, second, times_a[from_a] * times_b[from_b])


def added_up(row: np.ndarray, a: np.ndarray, b: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (row, a, b) in order, with the sum of their times."""
    order = np.lexsort(((a << 32) + b, row))
    row, a, b, times = row[order], a[order], b[order], times[order]
    starts = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[: len(row)])
    return row[starts], a[starts], b[starts], np.add.reduceat(times, starts) if len(starts) else times


class Places(dict):
    """Numbers words in the order in which they are first asked for."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        self.new.append(word)
        return place


class AlignedWords:
    """Words met so far with their tokens, groups and links."""

    def __init__(self, vocabularies: Vocabularies):
        self.vocabularies = vocabularies
        self.clear()

    def clear(self) -> None:
        self.places = Places()
        self.groups: list[str] = []
        self.figures, self.links, self.bytes = array("q"), array("q"), 0  # four figures a word, three a link

    def learn(self) -> None:
        """Aligns the new words, all at once."""
        new, self.places.new = self.places.new, []
        found = Alignment(new, self.vocabularies)
        row, a, b, times = found.links()
        figures = [found.per_word(r) for r in (found.a.row, found.b.row, found.group_row, row)]
        groups = found.groups()
        self.groups += groups
        self.figures.frombytes(np.column_stack(figures).tobytes())
        self.links.frombytes(np.column_stack([a, b, times]).tobytes())
        self.bytes += sum(map(len, new)) + sum(map(len, groups)) + 200 * len(new) + 24 * len(row)

    def align(self, texts: list[str | None]) -> dict[str, np.ndarray | list | tuple]:
        """Token and group numbers, groups and links of whole texts."""
        if self.bytes > REMEMBERED_BYTES:
            self.clear()
        words = [_WORD.findall(" " + text) if text else [] for text in texts]
        places = np.fromiter(map(self.places.__getitem__, chain.from_iterable(words)), np.int64)
        self.learn()
        row = np.repeat(np.arange(len(texts)), list(map(len, words)))
        figures = np.frombuffer(self.figures, np.int64).reshape(-1, 4)
        lost = np.zeros(len(texts), bool)
        lost[row[figures[places, 0] == 0]] = True  # a tokenizer changed one of its words
        row, places = row[~lost[row]], places[~lost[row]]
        n_a, n_b, n_groups = (np.bincount(row, figures[places, i], len(texts)).astype(np.int64) for i in range(3))
        ends = np.cumsum(np.bincount(row, minlength=len(texts))).tolist()
        named = list(map(self.groups.__getitem__, places.tolist()))
        groups = [";".join(named[start:end]) for start, end in zip([0, *ends], ends)]
        key, repeats = np.unique((row << 32) + places, return_counts=True)
        held, of_word = figures[key & 0xFFFFFFFF, 3], np.cumsum(figures[:, 3]) - figures[:, 3]
        link = np.arange(held.sum()) + np.repeat(of_word[key & 0xFFFFFFFF] - np.cumsum(held) + held, held)
        a, b, times = np.frombuffer(self.links, np.int64).reshape(-1, 3)[link].T
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "groups": groups, "links": added_up(np.repeat(key >> 32, held), a, b, times * np.repeat(repeats, held))}


def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about STEP_BYTES of text each."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        sizes, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + STEP_BYTES, "right")))
            yield batch.slice(start, end - start)
            start = end


_ALIGNED = "n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,times:long>>"


def align_documents(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups, links) of each document; the driver reads both files.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``. ``links`` holds the distinct linked ids with the number of linked tokens.
    """
    fetch = sent(documents.sparkSession, AlignedWords(Vocabularies.load(byte_file, piece_file)))
    link = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64())])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = fetch()
        for part in steps(batches):
            found = words.align(part.column("text").to_pylist())
            row, a, b, times = found["links"]
            links = pa.StructArray.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(times, pa.int64())], fields=list(link))
            offsets = pa.array(np.append(0, np.cumsum(np.bincount(row, minlength=part.num_rows))), pa.int32())
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), **found, "links": pa.ListArray.from_arrays(offsets, links)})

    return documents.select("doc_id", "text").mapInArrow(align, schema_with(documents.select("doc_id"), _ALIGNED))


def count_links(aligned: DataFrame) -> DataFrame:
    """(a, b, count, best): in how many documents two ids are linked, and whether no other ``b`` has more with ``a``."""
    counts = aligned.selectExpr("inline(links)").groupBy("a", "b").agg(F.count("*").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))


def alignment_support(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How each document's tokens align between two vocabularies, and how usual its links are in the whole corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, base_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    aligned = align_documents(documents, os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    rows = written(aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", digest, "links"), "alignment")
    counts = written(count_links(rows), "alignment-links")
    blocks = max(1, -(-counts.count() // BLOCK_LINKS))
    links, block = rows.selectExpr("row", "inline(links)"), F.pmod(F.xxhash64("a", "b"), F.lit(blocks))
    found = reduce(DataFrame.union, [links.join(F.broadcast(counts.where(block == i)), ["a", "b"]) for i in range(blocks)])
    sums = found.groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    figures = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return rows.drop("links").join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *figures, "groups_sha256")
