"""Language identification, words first: known words count by their frequency in each language.

A word that no learned text holds is judged by its characters instead: by its longest n-grams that are known,
falling back from five characters to one. A text's evidence is the sum over its words; for the score it is
divided by the root of their number, as words that stand together are not independent.

Odd input: texts that are null or have no letter are ``und`` with score 0. If nothing is known of any word, the
language with most documents is taken. Documents without a language teach nothing.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.common import id_remainder, schema_with, sent, text_rows
from segmenta.sources.tables import read_table

#: Wanted number of texts that each language is learned from, and most words that are kept.
TEXTS_PER_LANGUAGE, MAX_WORDS = 5_000, 100_000

#: Longest character n-gram, and what is added to every count.
LONGEST, SMOOTHING = 5, 0.1

#: Words beyond the learned ones that a task remembers.
REMEMBERED = 100_000

UNKNOWN = "und"

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """Runs of letters, in lower case."""
    return _WORD.findall(text.lower())


def n_grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word; those of several characters also see a space at both ends."""
    padded = f" {word} " if n > 1 else word
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


def log_frequencies(counts: np.ndarray) -> np.ndarray:
    """Per-language log frequency of each row of counts."""
    smooth = counts + SMOOTHING
    return np.log(smooth / smooth.sum(0))


class WordFirst:
    """Log frequencies of words and n-grams in each language."""

    def __init__(self, languages: list[str], words: list[str], counts: np.ndarray):
        self.languages = languages
        self.places = {word: i for i, word in enumerate(words)}
        self.table = log_frequencies(counts)
        self.n_grams: dict[int, dict[str, np.ndarray]] = {}
        for n in range(LONGEST, 0, -1):
            totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
            for word, count in zip(words, counts):
                for gram in n_grams(word, n):
                    totals[gram] += count
            self.n_grams[n] = dict(zip(totals, log_frequencies(np.array(list(totals.values())).reshape(len(totals), len(languages)))))
        self.remembered: dict[str, np.ndarray] = {}

    def unseen(self, word: str) -> np.ndarray:
        """Evidence of a word that was not learned, from its longest known n-grams."""
        if word not in self.remembered:
            if len(self.remembered) >= REMEMBERED:
                self.remembered.clear()
            known = np.zeros(len(self.languages))
            for by_gram in self.n_grams.values():
                found = [by_gram[g] for g in n_grams(word, len(next(iter(by_gram), ""))) if g in by_gram]
                if found:
                    known = np.mean(found, axis=0)
                    break
            if len(word) > 64:
                return known
            self.remembered[word] = known
        return self.remembered[word]

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability."""
        words = words_of(text)
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        places = [self.places.get(w, -1) for w in words]
        evidence = self.table[[p for p in places if p >= 0]].sum(0)
        for word, times in Counter(w for w, p in zip(words, places) if p < 0).items():
            evidence = evidence + times * self.unseen(word)
        best = int(evidence.argmax())
        return self.languages[best], float(1 / np.exp((evidence - evidence[best]) / max(len(words), 1) ** 0.5).sum())


def learn_languages(documents: DataFrame, keep: Column, texts_per_language: int = TEXTS_PER_LANGUAGE, max_words: int = MAX_WORDS) -> WordFirst:
    """Word counts per language from the rows of (doc_id, text, lang) that ``keep`` allows.

    Of languages with more texts, about ``texts_per_language`` are read, chosen by a hash of the id. The most
    frequent ``max_words`` words are kept. One row per language and the kept words reach the driver.
    """
    labelled = documents.where(keep & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").toPandas()
    languages = sizes["lang"].tolist()
    if not languages:
        return WordFirst([], [], np.zeros((0, 0)))
    share = F.create_map(*(F.lit(x) for row in zip(languages, (texts_per_language / sizes["count"]).tolist()) for x in row))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_rows(batches):
            counts = Counter()
            for lang, text in zip(part.column("lang").to_pylist(), texts):
                counts.update((lang, word) for word in words_of(text.decode()))
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([k[0] for k in counts], pa.string()), "word": pa.array([k[1] for k in counts], pa.string()), "times": pa.array(counts.values(), pa.int64())}
            )

    by_language = [F.coalesce(F.sum(F.when(F.col("lang") == lang, F.col("times"))), F.lit(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    counted = chosen.mapInArrow(count, "lang string, word string, times long").groupBy("word").agg(F.sum("times").alias("all"), *by_language)
    kept = counted.orderBy(F.desc("all"), "word").limit(max_words).toPandas()
    return WordFirst(languages, kept["word"].tolist(), kept[[f"n{i}" for i in range(len(languages))]].to_numpy(np.float64))


def predict_languages(documents: DataFrame, model: WordFirst) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``; columns of these names are replaced."""
    rows = documents.drop("lang_pred", "score")
    fetch = sent(documents.sparkSession, model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fetch()
        for part, texts in text_rows(batches):
            found = pd.DataFrame([model.predict(t.decode()) for t in texts], columns=["lang_pred", "score"])
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(found["lang_pred"], pa.string()), pa.array(found["score"], pa.float64())], [*part.schema.names, "lang_pred", "score"]
            )

    return rows.mapInArrow(predict, schema_with(rows, "lang_pred string, score double"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents, held out, teaches nothing."""
    documents = read_table(spark, base_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    held_out = id_remainder("doc_id", 4) == 2
    model = learn_languages(documents, ~held_out)
    return predict_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
