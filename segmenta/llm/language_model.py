"""Language-model scores of whole texts: log10 probabilities from a log-bilinear neural model.

A word's probability has two factors. The neural model gives its class from the classes before it:
the context vectors of the last words, scaled by position, are summed and multiplied with a vector
for each class. Frequent words are classes of their own, all others share one with the words of the
same ending. Within a class, discounted corpus counts give the word; the discounts make up the
probability of a word that the corpus lacks. Over all words, the unknown and the end of the text,
the probabilities sum to one.

The neural part is trained by noise-contrastive estimation: tell the true class from classes drawn
at random. A bounded sample gives the start; then every task trains on its share of the corpus and
the models are averaged. Counts cover the whole corpus. Only the most frequent words are sent to all
tasks, as many as ``DICTIONARY`` at most; the other words of a text meet their counts in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.common import id_remainder, lower_words, schema_with, sent, sigmoid, text_rows, written
from segmenta.sources.tables import read_table

#: Classes of the neural model: frequent words, endings, one for all other words, and the end of a text.
OWN_CLASSES, ENDINGS = 80, 46

#: Length of the class vectors, words of context, noise classes per batch, positions per batch.
WIDTH, CONTEXT, NOISE, BATCH = 16, 4, 64, 8_192

#: Most words whose counts are sent to every task, and most texts that the start is trained on.
DICTIONARY, START_TEXTS = 131_072, 1_000

#: Different words that a counting task holds before it passes their counts on.
HELD_WORDS = 200_000

#: Smoothing of the base score.
ADDED = 0.1


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n) over whole texts, lower-cased; words are counted per task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def flush():
            rows = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])
            held.clear()
            return rows

        for _, texts in text_rows(batches):
            for text in texts:
                held.update(lower_words(text))
                if len(held) > HELD_WORDS:
                    yield flush()
        yield flush()

    return documents.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Classes(dict):
    """Class of each word: listed words have their own, others that of their last two bytes, else ``other``."""

    def __init__(self, own: list[bytes], endings: list[bytes]):
        super().__init__({w: i for i, w in enumerate(own)})
        self.n_own = len(own)
        self.endings = {e: len(own) + i for i, e in enumerate(endings)}
        self.other = len(own) + len(endings)
        self.end = self.other + 1

    def __missing__(self, word: bytes) -> int:
        return self.endings.get(word[-2:], self.other)

    def __reduce__(self):
        own = sorted(self, key=self.get)
        return Classes, (own, sorted(self.endings, key=self.endings.get))

    def sequence(self, words: list[bytes]) -> list[int]:
        return [*map(self.__getitem__, words), self.end]


def windows(sequences: list[list[int]], pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes and, for each, the ``CONTEXT`` classes before it, nearest first; ``pad`` stands before a text."""
    start = [pad] * CONTEXT
    flat = np.array([c for s in sequences for c in (*start, *s)], np.int64)
    at = np.flatnonzero(flat != pad)
    return flat[at], np.stack([flat[at - i] for i in range(1, CONTEXT + 1)], 1)


@dataclass
class LogBilinear:
    """Context vectors ``r`` (the last is the padding), their scale by position ``p``, class vectors ``q``, biases ``b``."""

    r: np.ndarray
    p: np.ndarray
    q: np.ndarray
    b: np.ndarray

    @classmethod
    def new(cls, shares: np.ndarray) -> "LogBilinear":
        """Small random vectors; biases equal to the log shares of the classes."""
        rng = np.random.default_rng(11)
        n = len(shares)
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        return cls(draw(n + 1, WIDTH), np.ones((CONTEXT, WIDTH), np.float32), draw(n, WIDTH), np.log(shares).astype(np.float32))

    @property
    def arrays(self) -> list[np.ndarray]:
        return [self.r, self.p, self.q, self.b]

    def flat(self) -> np.ndarray:
        return np.concatenate([a.ravel() for a in self.arrays])

    def like(self, flat: np.ndarray) -> "LogBilinear":
        """A model of the same shape with the parameters of ``flat``."""
        ends = np.cumsum([a.size for a in self.arrays])[:-1]
        return LogBilinear(*[x.reshape(a.shape).astype(np.float32) for x, a in zip(np.split(np.asarray(flat), ends), self.arrays)])

    def predicted(self, context: np.ndarray) -> np.ndarray:
        return sum(self.r[context[:, i]] * self.p[i] for i in range(CONTEXT))

    def log_probabilities(self, target: np.ndarray, context: np.ndarray, block: int = 4_096) -> np.ndarray:
        """Natural log of each target's normalised probability, in blocks of matrix products."""
        out = np.empty(len(target), np.float64)
        for i in range(0, len(target), block):
            z = self.predicted(context[i : i + block]) @ self.q.T + self.b
            z -= z.max(1, keepdims=True)
            chosen = z[np.arange(len(z)), target[i : i + block]]
            out[i : i + block] = chosen - np.log(np.exp(z, out=z).sum(1))
        return out


class Trainer:
    """Noise-contrastive training with Adam steps."""

    def __init__(self, model: LogBilinear, shares: np.ndarray, rate: float, seed: int):
        self.model, self.rate, self.steps = model, rate, 0
        self.noise = shares / shares.sum()
        self.log_noise = np.log(NOISE * self.noise).astype(np.float32)
        self.rng = np.random.default_rng(seed)
        self.mean = [np.zeros_like(a) for a in model.arrays]
        self.square = [np.zeros_like(a) for a in model.arrays]

    def step(self, target: np.ndarray, context: np.ndarray) -> None:
        m, n = self.model, len(target)
        drawn = self.rng.choice(len(self.noise), NOISE, p=self.noise)
        h = m.predicted(context)
        true = sigmoid((h * m.q[target]).sum(1) + m.b[target] - self.log_noise[target]) - 1
        false = sigmoid(h @ m.q[drawn].T + m.b[drawn] - self.log_noise[drawn])
        back = true[:, None] * m.q[target] + false @ m.q[drawn]
        r, p = np.zeros_like(m.r), np.empty_like(m.p)
        for i in range(CONTEXT):
            r += _sum_by(context[:, i], back * m.p[i], len(m.r))
            p[i] = (back * m.r[context[:, i]]).sum(0)
        q = _sum_by(target, true[:, None] * h, len(m.q))
        b = np.bincount(target, true, len(m.b))
        np.add.at(q, drawn, false.T @ h)
        np.add.at(b, drawn, false.sum(0))
        self.steps += 1
        for a, g, mean, square in zip(m.arrays, (r, p, q, b), self.mean, self.square):
            g = g / n
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            a -= self.rate * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-8)

    def read(self, target: np.ndarray, context: np.ndarray) -> None:
        """One pass over shuffled positions."""
        order = self.rng.permutation(len(target))
        for i in range(0, len(order), BATCH):
            self.step(target[order[i : i + BATCH]], context[order[i : i + BATCH]])


def _sum_by(group: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(group, rows[:, j], n) for j in range(rows.shape[1])], 1).astype(np.float32)


@dataclass
class Corpus:
    """What is known of the training words: exact totals, counts of frequent words, and figures of each class."""

    tokens: int
    types: int
    ends: int
    frequent: dict[bytes, int]
    classes: Classes
    class_tokens: np.ndarray
    class_types: np.ndarray
    discount: float

    @property
    def shares(self) -> np.ndarray:
        return (self.class_tokens + 1.0) / (self.class_tokens + 1.0).sum()


def describe(counts: DataFrame, ends: int) -> Corpus:
    """Totals and classes of a table of (word, n) for a corpus of ``ends`` texts."""
    by_count = counts.groupBy(F.least("n", F.lit(1 << 20)).alias("n")).agg(F.count("*").alias("types"), F.sum("n").alias("tokens"))
    steps = sorted(((r["n"], r["types"], r["tokens"]) for r in by_count.collect()), reverse=True)
    once, twice = (next((t for n, t, _ in steps if n == k), 0) for k in (1, 2))
    room, least = DICTIONARY, (1 << 20) + 1
    for n, types, _ in steps:
        if types > room:
            break
        room, least = room - types, n
    frequent = {bytes(r["word"]): r["n"] for r in counts.where(F.col("n") >= least).collect()}
    own = sorted(frequent, key=lambda w: (-frequent[w], w))[:OWN_CLASSES]
    ending = F.substring("word", -2, 2)
    shared = counts.where(~F.col("word").isin(own)) if own else counts
    endings = (
        shared.groupBy(ending.alias("ending")).agg(F.sum("n").alias("tokens"), F.count("*").alias("types"))
        .orderBy(F.desc("tokens"), "ending").limit(ENDINGS).collect()
    )
    classes = Classes(own, [bytes(r["ending"]) for r in endings])
    words, types = sum(t for _, _, t in steps), sum(t for _, t, _ in steps)
    class_tokens = np.array([*(frequent[w] for w in own), *(r["tokens"] for r in endings), 0, ends], float)
    class_types = np.array([*(1 for _ in own), *(r["types"] for r in endings), 0, 1], float)
    class_tokens[classes.other] = words + ends - class_tokens.sum()
    class_types[classes.other] = types + 1 - class_types.sum()
    return Corpus(words + ends, types + (ends > 0), ends, frequent, classes, class_tokens, class_types, once / (once + 2 * twice) if once and twice else 0.5)


def _averaged(texts: DataFrame, classes: Classes, shares: np.ndarray, start: LogBilinear, rate: float, rounds: int) -> LogBilinear:
    """Every task trains ``start`` on its texts; the results are averaged by the words that they saw."""
    fetch, pad = sent(texts.sparkSession, (classes, shares, start)), len(shares)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, shares, start = fetch()
        model, seen = start.like(start.flat().copy()), 0
        teacher = Trainer(model, shares, rate, 1)
        for _, part in text_rows(batches):
            target, context = windows([classes.sequence(lower_words(t)) for t in part], pad)
            for _ in range(rounds):
                teacher.read(target, context)
            seen += len(target)
        if seen:
            flat = model.flat().astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * seen), pa.array(np.full(len(flat), seen))], ["place", "weighted", "seen"])

    learnt = texts.select("text").mapInArrow(learn, "place bigint, weighted double, seen bigint")
    rows = learnt.groupBy("place").agg((F.sum("weighted") / F.sum("seen")).alias("value")).collect()
    return start.like([r["value"] for r in sorted(rows, key=lambda r: r["place"])]) if rows else start


def train(documents: DataFrame, corpus: Corpus) -> LogBilinear:
    """A start from a bounded sample of texts in one task, then one pass over all texts."""
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(START_TEXTS)
    sample = documents.join(F.broadcast(chosen), "doc_id", "left_semi").repartition(1)
    start = _averaged(sample, corpus.classes, corpus.shares, LogBilinear.new(corpus.shares), 0.02, 6)
    return _averaged(documents, corpus.classes, corpus.shares, start, 0.003, 1)


def score_texts(documents: DataFrame, counts: DataFrame, corpus: Corpus, model: LogBilinear) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every whole text; a null text is an empty one.

    ``base_score`` comes from smoothed word counts alone, ``score`` from the model; both are log10
    probabilities of the text with its end.
    """
    fetch = sent(documents.sparkSession, (corpus, model))
    size = corpus.tokens + ADDED * (corpus.types + 1)
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, model = fetch()
        classes, frequent, pad = corpus.classes, corpus.frequent, len(corpus.class_tokens)
        known = {w: (np.log10((n + ADDED) / size), _within(corpus, classes[w], n)) for w, n in frequent.items()}
        end_score = np.log10((corpus.ends + ADDED) / size)
        for part, texts in text_rows(batches):
            words = [lower_words(t) for t in texts]
            target, context = windows([classes.sequence(w) for w in words], pad)
            text_of = np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])
            neural = np.bincount(text_of, model.log_probabilities(target, context), len(words)) / np.log(10)
            rare_rows, rare_words, rare_counts = [], [], []
            totals = []
            for row, own in zip(part.column("row").to_pylist(), words):
                n_known, base, within = int(corpus.ends > 0), end_score, 0.0
                for word, n in Counter(own).items():
                    if word in known:
                        a, b = known[word]
                        n_known, base, within = n_known + n, base + n * a, within + n * b
                    else:
                        rare_rows.append(row)
                        rare_words.append(word)
                        rare_counts.append(n)
                totals.append((n_known, base, within))
            n_texts, n_rare = len(words), len(rare_rows)
            known_part, base_part, within_part = (np.array(c, float) for c in zip(*totals))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([part.column("row"), pa.array(rare_rows, pa.int64())]),
                    pa.concat_arrays([part.column("doc_id"), pa.nulls(n_rare, part.column("doc_id").type)]),
                    pa.concat_arrays([pa.nulls(n_texts, pa.binary()), pa.array(rare_words, pa.binary())]),
                    pa.array([*(len(w) + 1 for w in words), *rare_counts], pa.int64()),
                    pa.array([*map(int, known_part), *[0] * n_rare], pa.int64()),
                    pa.array(np.concatenate([base_part, np.zeros(n_rare)])),
                    pa.array(np.concatenate([within_part + neural, np.zeros(n_rare)])),
                ],
                ["row", "doc_id", "word", "n", "n_known", "base_score", "score"],
            )

    schema = schema_with(rows.drop("text"), "word binary, n bigint, n_known bigint, base_score double, score double")
    parts = rows.mapInArrow(score, schema)
    found = parts.join(counts.where(F.col("n") < min(corpus.frequent.values(), default=1 << 62)).select("word", F.col("n").alias("c")), "word", "left")
    rare, c = F.col("word").isNotNull(), F.coalesce("c", F.lit(0))
    figure = _class_figures(corpus)
    within = F.when(c > 0, (c - corpus.discount) / F.greatest(figure["tokens"], F.lit(1.0))).otherwise(figure["unknown"])
    return (
        found.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum(F.when(rare, 0).otherwise(F.col("n"))).alias("n_tokens"),
            F.sum(F.when(rare & (c > 0), F.col("n")).otherwise(F.col("n_known"))).alias("n_known"),
            F.sum(F.when(rare, F.col("n") * F.log10((c + ADDED) / size)).otherwise(F.col("base_score"))).alias("base_score"),
            F.sum(F.when(rare, F.col("n") * F.log10(within)).otherwise(F.col("score"))).alias("score"),
        )
        .drop("row")
    )


def _unknown(corpus: Corpus) -> np.ndarray:
    """Probability of an unknown word within each class; certain where the corpus has no word of the class."""
    seen = np.maximum(corpus.class_tokens, 1)
    return np.where(corpus.class_tokens > 0, corpus.discount * corpus.class_types / seen, 1.0)


def _within(corpus: Corpus, group: int, n: int) -> float:
    """log10 probability of a word with ``n`` occurrences within its class."""
    return 0.0 if group < corpus.classes.n_own else float(np.log10((n - corpus.discount) / corpus.class_tokens[group]))


def _class_figures(corpus: Corpus) -> dict[str, Column]:
    """Class tokens and the probability of an unknown word, for the ``word`` of a row."""
    classes, unknown = corpus.classes, _unknown(corpus)
    ending = F.hex(F.substring("word", -2, 2))
    figures = {}
    for name, values in (("tokens", corpus.class_tokens), ("unknown", unknown)):
        pairs = [x for e, i in classes.endings.items() for x in (F.lit(e.hex().upper()), F.lit(float(values[i])))]
        other = F.lit(float(values[classes.other]))
        figures[name] = F.coalesce(F.element_at(F.create_map(*pairs), ending), other) if pairs else other
    return figures


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every document, learnt from nine tenths of them; ``held_out`` marks the rest."""
    held_out = id_remainder("doc_id", 10) == 0
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    training = documents.where(~held_out)
    counts = written(count_words(training), "word-counts")
    corpus = describe(counts, training.count())
    scores = score_texts(documents, counts, corpus, train(training, corpus))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(corpus.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
