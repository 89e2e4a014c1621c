"""Encoding text into the pieces of a SentencePiece vocabulary, with the best alternatives, and decoding it.

The segmentations of a text form a lattice of pieces. A forward Viterbi pass gives the best score
from the start to every position. These scores are exact estimates for an A* search that runs
backwards from the end, which therefore yields segmentations strictly in order of score.

No piece spans the border between a word and the white space after it, or that between letters and most
other characters, so each such part of a text has a lattice of its own, and one seen before is remembered. The best alternatives of a whole text change the words
where a change costs least.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, combinations
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.common import schema_with, sent, text_rows
from segmenta.sources.tables import read_table

#: File of the vocabulary within the folder of tokenizers, which ``TOKENIZER_DIR`` names by default.
MODEL_FILE = "piece_bpe_32k.model"

#: Segmentations kept of each text.
N_BEST = 3

#: Words that a worker remembers at most.
REMEMBERED = 400_000

#: How pieces write a space.
SPACE = "▁"

_score, _ids, _loss = itemgetter(0), itemgetter(1), itemgetter(2)


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Cuts a text where no piece can span: before spaces, around line ends, and between letters and other characters.

    Letters that some piece joins to another character, other than a space before them, count as other characters.
    """
    pairs = {pair for piece in pieces for pair in zip(piece, piece[1:]) if pair[0] != " "}
    joined, letter = "", re.compile(r"[^\W\d_]")
    while more := {c for pair in pairs if len(own := [c for c in pair if letter.match(c)]) == 1 for c in own}:
        joined += "".join(sorted(more))
        letter = re.compile(rf"[^\W\d_{re.escape(joined)}]")
    return re.compile(rf" *{letter.pattern}+| *(?:[^\w \n]+|[\d_{re.escape(joined)}]+)+| +|\n")


class Remembered(dict):
    """Words with their best segmentations. When full, it keeps only the later half of the words it met."""

    def __init__(self, lattice: "PieceLattice"):
        super().__init__()
        self.lattice = lattice
        self.earlier: dict[str, tuple] = {}

    def __missing__(self, word: str) -> tuple[float, tuple[int, ...], float]:
        known = self.earlier.get(word) or self.lattice.best(word)
        if len(self) >= self.lattice.remembered // 2:
            self.earlier = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = known
        return known


class PieceLattice:
    """Pieces with log probabilities, and the best segmentations of words.

    The vocabulary ranks its pieces; by Zipf's law, probabilities fall as one over the rank. Characters
    without a piece are written as bytes, at the cost of one rare piece for each byte.
    """

    def __init__(self, names: list[str], kinds: list[str], n_best: int = N_BEST, remembered: int = REMEMBERED):
        ranked = [i for i, kind in enumerate(kinds) if kind == "piece"]
        total = np.log(sum(1 / (r + 3) for r in range(len(ranked))))
        self.n_best, self.names, self.kinds, self.remembered = n_best, names, kinds, remembered
        self.pieces = {names[i].replace(SPACE, " "): (i, -float(np.log(r + 3) + total)) for r, i in enumerate(ranked)}
        self.longest = max(map(len, self.pieces))
        self.words = word_pattern(self.pieces)
        self.bytes = [names.index(f"<0x{b:02X}>") for b in range(256)]
        self.byte_cost = -float(np.log(len(ranked) + 3) + total) - 1
        # By character: what may follow it, and the log probability and ids of the piece that ends with it, if any.
        self.tree: dict[str, tuple[dict, float, tuple[int, ...]]] = {}
        for c in {piece[0] for piece in self.pieces}:
            self.tree[c] = self.single(c)
        for piece in sorted(self.pieces, key=len):
            following = self.tree
            for c in piece[:-1]:
                following = following.setdefault(c, ({}, 0.0, ()))[0]
            if len(piece) > 1:
                i, p = self.pieces[piece]
                following[piece[-1]] = ({}, p, (i,))
        self.decoded = [
            bytes([int(n[3:5], 16)]) if k == "byte" else b"" if k == "control" else n.replace(SPACE, " ").encode() for n, k in zip(names, kinds)
        ]
        self.word: Remembered | None = None

    @classmethod
    def load(cls, model_file: str, n_best: int = N_BEST, remembered: int = REMEMBERED) -> "PieceLattice":
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        kinds = ["byte" if model.is_byte(i) else "control" if model.is_control(i) or model.is_unknown(i) else "piece" for i in ids]
        return cls([model.id_to_piece(i) for i in ids], kinds, n_best, remembered)

    def single(self, c: str) -> tuple[dict, float, tuple[int, ...]]:
        """Entry of the tree for a character by itself: its piece or else its bytes."""
        if c in self.pieces:
            i, p = self.pieces[c]
            return {}, p, (i,)
        raw = c.encode()
        return {}, self.byte_cost * len(raw), tuple([self.bytes[b] for b in raw])

    def forward(self, word: str) -> tuple[list[float], list[float], list[tuple[int, tuple[int, ...]]]]:
        """Viterbi scores from the start to each position.

        Returns for each position the best score, the best score with another last piece, and the start
        and ids of the best last piece.
        """
        tree, longest = self.tree, self.longest
        best = [-np.inf] * (len(word) + 1)
        best[0] = 0.0
        second, last = best[:], [(0, ())] * len(best)
        for i, first in enumerate(word):
            if first not in tree:
                tree[first] = self.single(first)
            score, following, j = best[i], tree, i
            for c in word[i : i + longest]:
                if c not in following:
                    break
                following, p, ids = following[c]
                j += 1
                if ids:
                    total = score + p
                    if total > best[j]:
                        second[j], best[j], last[j] = best[j], total, (i, ids)
                    elif total > second[j]:
                        second[j] = total
        return best, second, last

    def best(self, word: str) -> tuple[float, tuple[int, ...], float]:
        """Score and ids of the best segmentation, and how much the next best one loses.

        Seen from the end, the next best leaves the best path at one place and takes the best way on from there.
        """
        best, second, last = self.forward(word)
        at, path, loss = len(word), [], np.inf
        while at:
            if best[at] - second[at] < loss:
                loss = best[at] - second[at]
            at, ids = last[at]
            path.append(ids)
        return best[-1], tuple(chain.from_iterable(reversed(path))), loss

    def segmentations(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n_best`` segmentations of a word as (log probability, ids), best first."""
        best, _, _ = self.forward(word)
        # Every waiting path knows its exact final loss, so only as many can matter as are still wanted.
        found: list[tuple[float, tuple[int, ...]]] = []
        waiting: list[tuple[float, int, tuple]] = [(0.0, len(word), ())]
        while waiting and len(found) < self.n_best:
            loss, at, path = waiting.pop(0)
            if at == 0:
                ids = []
                while path:
                    piece, path = path
                    ids += piece
                found.append((best[-1] - loss, tuple(ids)))
                continue
            loss += best[at]
            _, p, ids = self.tree[word[at - 1]]
            waiting.append((loss - best[at - 1] - p, at - 1, (ids, path)))
            for start in range(max(0, at - self.longest), at - 1):
                if word[start:at] in self.pieces:
                    i, p = self.pieces[word[start:at]]
                    waiting.append((loss - best[start] - p, start, ((i,), path)))
            waiting.sort(key=_score)
            del waiting[self.n_best - len(found) :]
        return found

    def encode(self, text: str) -> tuple[list[int], float, list[tuple[float, list[tuple[int, int, tuple[int, ...]]]]]]:
        """Ids and score of the best segmentation, and the next ones as (score, changes).

        A change (at, length, ids) replaces ``length`` ids from place ``at`` of the best segmentation.
        A space is put before the text, as the vocabulary expects. An empty text has no pieces.
        """
        if not text:
            return [], 0.0, []
        if self.word is None:
            self.word = Remembered(self)
        found = self.words.findall(" " + text)
        words = list(map(self.word.__getitem__, found))
        ids = list(chain.from_iterable(map(_ids, words)))
        score = sum(map(_score, words))
        if self.n_best < 2:
            return ids, score, []
        # The k best changes of a text lie among its k cheapest changes of single words and their combinations,
        # so only the k words that lose least need a search for their next segmentations.
        losses = np.array(list(map(_loss, words)))
        open_words = np.argpartition(losses, self.n_best - 2)[: self.n_best - 1] if len(losses) >= self.n_best else range(len(losses))
        changes = []
        for w in map(int, open_words):
            others = [(words[w][0] - s, w, other) for s, other in self.segmentations(found[w]) if other != words[w][1]]
            changes += others[: self.n_best - 1]
        cheapest = heapq.nsmallest(self.n_best - 1, changes)
        starts = {w: sum(map(len, map(_ids, words[:w]))) for _, w, _ in cheapest}
        plans = []
        for size in range(1, self.n_best):
            for plan in combinations(cheapest, size):
                if len({w for _, w, _ in plan}) == size:
                    plans.append((sum(loss for loss, _, _ in plan), sorted((w, other) for _, w, other in plan)))
        nearest = heapq.nsmallest(self.n_best - 1, plans)
        return ids, score, [(score - loss, [(starts[w], len(words[w][1]), other) for w, other in plan]) for loss, plan in nearest]

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation; undoes :meth:`encode` exactly."""
        return b"".join(map(self.decoded.__getitem__, ids))[1:].decode("utf-8", "replace")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


_RESULT = "ids array<int>, exact boolean, score double, alternatives array<struct<score:double,changes:array<struct<at:int,length:int,ids:array<int>>>>>"


def encode_texts(documents: DataFrame, model_file: str | None = None, n_best: int = N_BEST, remembered: int = REMEMBERED) -> DataFrame:
    """``documents`` with its ``text`` replaced by piece ids, their score, and the next best segmentations.

    Whole texts are encoded; null and empty ones have no pieces. ``exact`` tells whether the ids decode to the text again.
    The driver reads ``model_file``. Each Python worker remembers ``remembered`` words, at about half a kilobyte each.
    Columns ``ids``, ``exact``, ``score`` and ``alternatives`` are replaced.
    """
    rows = documents.drop("ids", "exact", "score", "alternatives")
    kept = [c for c in rows.columns if c != "text"]
    schema = schema_with(rows.select(kept), _RESULT)
    fetch = sent(documents.sparkSession, PieceLattice.load(model_file or default_model(), n_best, remembered))
    change = pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
    alternative = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = fetch()
        for part, texts in text_rows(batches):
            found = [lattice.encode(t.decode()) for t in texts]
            exact = [lattice.decode(f[0]).encode() == t for f, t in zip(found, texts)]
            others = [
                [{"score": s, "changes": [{"at": a, "length": n, "ids": list(i)} for a, n, i in changes]} for s, changes in nearest]
                for _, _, nearest in found
            ]
            ids, scores = pa.array([f[0] for f in found], pa.list_(pa.int32())), pa.array([f[1] for f in found], pa.float64())
            results = [ids, pa.array(exact, pa.bool_()), scores, pa.array(others, alternative)]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *results], [*kept, "ids", "exact", "score", "alternatives"])

    return rows.select(*kept, "text").mapInArrow(encode, schema)


def decode_texts(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``encoded`` with the text of its ``ids``; null ids give an empty text."""
    rows = encoded.drop("text")
    fetch = sent(encoded.sparkSession, PieceLattice.load(model_file or default_model()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = fetch()
        for batch in batches:
            texts = [lattice.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return rows.mapInArrow(decode, schema_with(rows, "text string"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as pieces, with its two next best segmentations."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return encode_texts(documents).select("doc_id", F.size("ids").alias("n_pieces"), "ids", "exact", "score", "alternatives")
