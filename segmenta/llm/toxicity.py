"""Toxic text by a weighted grammar of clauses rather than by isolated words.

Five small transducers read the words of a clause as tags and rewrite them in turn:

* negation: "not an idiot" is no insult;
* reported speech: "he called them an idiot" repeats one;
* target: "you idiot", "those morons" aims one at somebody;
* intention: "will burn" announces violence;
* threat: "I will kill you" needs an intention, a violent verb and a target, which "we will burn the
  old files" lacks. A subject is no target; "te voy a matar" and "ich werde dich töten" name theirs first.

Listed insults are joined by words that the labelled texts teach, weighted by how much likelier
they are in toxic texts; this also covers languages for which nothing is listed. The transducers are composed once into a single transducer, so a clause is read once. Its outputs are
summed per text, and a logistic model learnt from labelled texts weighs the counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.common import id_remainder, labelled_sample, schema_with, sigmoid, text_rows, written
from segmenta.sources.tables import read_table

#: Texts count as toxic from this score on.
TOXIC = 0.3

#: Most labelled texts that a fit looks at.
MAX_LABELLED = 20_000

#: Words that insult, in English, German, French and Spanish.
INSULTS = """
asshole bastard bitch clown coward cretin crook degenerate dimwit disgrace disgusting dumb dumbass fool
freak garbage hypocrite idiot idiotic idiots imbecile jerk liar loser losers lunatic maggot moron moronic morons
parasite pathetic pig psycho rat repulsive savage scum scumbag shithead sleazebag slut stupid swine thug
traitor trash ugly vermin weirdo whore worthless wretch
abschaum arschloch blödmann depp dummkopf idioten schlampe schwachkopf versager wertlos widerlich
abruti bouffon connard connasse crétin débile ordure pourriture raclure salaud salope
basura cabrón escoria estúpido gilipollas idiota imbécil inútil patético payaso
""".split()

#: Verbs of violence.
THREATS = "kill hurt destroy murder stab shoot beat burn punish strangle töten umbringen tuer matar".split()

#: Words by which somebody announces an act.
INTENTIONS = "will gonna shall going i'll we'll werde vais voy".split()

#: People whom a clause can address or point at.
TARGETS = """
you your you're yours they them their he she him her his those these people all
du ihr dich euch sie tu toi vous ils elles te usted ustedes ellos eres
""".split()

#: Targets that are never the subject of a clause, so they count before an intention too.
OBJECTS = "te dich euch".split()

#: Words that turn a statement round.
NEGATIONS = "not isn't aren't wasn't never no don't nobody nicht kein keine pas jamais nunca".split()

#: Verbs that introduce someone else's words.
REPORTS = "said says called calls wrote writes claimed quoted according sagte dijo".split()

#: What a clause can say in the end; the features of a text count them.
FINDINGS = ("insult", "aimed insult", "negated insult", "reported insult", "threat")

#: Fewest different contexts in toxic texts from which a word can be learnt as an insult, and its least log-odds.
LEARNT_CONTEXTS, LEARNT_ODDS = 4, 2.5

#: Most words learnt from labels, and the log-odds at which one weighs as much as a listed insult.
MAX_LEARNT, FULL_ODDS = 5_000, 5.0

_TAGS = {
    **dict.fromkeys(TARGETS, "target"),
    **dict.fromkeys(OBJECTS, "object"),
    **dict.fromkeys(NEGATIONS, "not"),
    **dict.fromkeys(REPORTS, "report"),
    **dict.fromkeys(INTENTIONS, "intend"),
    **dict.fromkeys(THREATS, "violence"),
}
_LISTED = {**dict.fromkeys(INSULTS, 1.0), **dict.fromkeys(THREATS, 1.0)}
_SYMBOLS = ("word", "target", "object", "not", "report", "intend", "violence", "attack", *FINDINGS)
_LETTERS = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)*")
_CLAUSE_END = re.compile(r"[.!?;:\n]")


@dataclass(frozen=True)
class Transducer:
    """Reads symbols, writes symbols. ``moves[state][symbol]`` is (next state, symbol written)."""

    moves: tuple[dict[str, tuple[int, str]], ...]

    def then(self, other: "Transducer") -> "Transducer":
        """The transducer that feeds this one's output to ``other``, over the reachable pairs of states."""
        pairs, moves = {(0, 0): 0}, []
        for a, b in pairs_in_order(pairs):
            row = {}
            for symbol in _SYMBOLS:
                a_next, middle = self.moves[a][symbol]
                b_next, out = other.moves[b][middle]
                row[symbol] = (pairs.setdefault((a_next, b_next), len(pairs)), out)
            moves.append(row)
        return Transducer(tuple(moves))

    def read(self, symbols: list[str]) -> Iterator[str]:
        state = 0
        for symbol in symbols:
            state, out = self.moves[state][symbol]
            yield out


def pairs_in_order(pairs: dict[tuple[int, int], int]) -> Iterator[tuple[int, int]]:
    """Keys of a dictionary that grows while it is read."""
    done = 0
    while done < len(pairs):
        yield list(pairs)[done]
        done += 1


def within(openers: tuple[str, ...], reach: int, rewrite: dict[str, str]) -> Transducer:
    """Rewrites symbols that follow one of ``openers`` at a distance of at most ``reach``; all others pass."""
    idle = {s: (reach if s in openers else 0, s) for s in _SYMBOLS}
    live = [{s: (reach if s in openers else left - 1, rewrite.get(s, s)) for s in _SYMBOLS} for left in range(1, reach + 1)]
    return Transducer((idle, *live))


def threats() -> Transducer:
    """Turns an attack into a threat where its target stands: after the verb, between intention and verb, or as an object before."""
    idle, named, intended, aimed, waiting = range(5)
    plain = {s: "word" if s == "attack" else s for s in _SYMBOLS}

    def state(own: int, changes: dict[str, int], threat: tuple[str, ...] = ()) -> dict[str, tuple[int, str]]:
        return {s: (changes.get(s, own), "threat" if s in threat else plain[s]) for s in _SYMBOLS}

    return Transducer((
        state(idle, {"object": named, "intend": intended, "attack": waiting}),
        state(named, {"intend": aimed}, ("attack",)),
        state(intended, {"target": aimed, "object": aimed, "attack": waiting}),
        state(aimed, {"intend": intended}, ("attack",)),
        state(waiting, {"target": intended, "object": intended}, ("target", "object")),
    ))


NEGATION = within(("not",), 4, {"insult": "negated insult", "violence": "word"})
REPORTED = within(("report",), 12, {"insult": "reported insult", "violence": "word"})
INTENDED = within(("intend",), 4, {"violence": "attack"})
AIMED = within(("target", "object"), 4, {"insult": "aimed insult"})
GRAMMAR = NEGATION.then(REPORTED).then(INTENDED).then(AIMED).then(threats())


def clause_findings(text: str, learnt: dict[str, float] | None = None) -> Counter:
    """What the clauses of a text say: the summed weight of each of ``FINDINGS``.

    Listed insults and violent verbs weigh 1, words of ``learnt`` their own weight. Only clauses
    that hold such a word are read.
    """
    text, learnt, found, done = text.lower(), learnt or {}, Counter(), 0
    present = set(_LETTERS.findall(text))
    triggers = (present & _LISTED.keys()) | (present & learnt.keys())
    if not triggers:
        return found
    for hit in re.finditer(r"(?<![^\W\d_])(?:" + "|".join(map(re.escape, triggers)) + r")(?![^\W\d_])", text):
        if hit.start() < done:
            continue
        begin = max(done, *(text.rfind(c, done, hit.start()) + 1 for c in ".!?;:\n"))
        end = _CLAUSE_END.search(text, hit.end())
        done = end.end() if end else len(text)
        words = [w.group().replace("’", "'") for w in _LETTERS.finditer(text, begin, done)]
        tags = [_TAGS.get(w) or ("insult" if w in triggers else "word") for w in words]
        for word, said in zip(words, GRAMMAR.read(tags)):
            if said in FINDINGS:
                found[said] += _LISTED.get(word) or learnt.get(word, 1.0)
    return found


def finding_features(found: Counter) -> list[float]:
    return [float(v) for x in FINDINGS for v in (min(found[x], 1.0), np.log1p(found[x]))]


def fit_weights(features: np.ndarray, labels: np.ndarray, steps: int = 50, ridge: float = 1e-3) -> np.ndarray:
    """Logistic weights (the last is the bias) by Newton steps, pulled weakly towards a plain prior.

    The prior calls insults, aimed insults and threats toxic, negated and reported ones not, and
    stands alone where the labels are of one kind or missing.
    """
    prior = np.array([3.0, 1.0, 4.0, 1.0, 0.0, 0.0, 0.5, 0.0, 4.0, 1.0, -3.0])
    if len(np.unique(labels)) < 2:
        return prior
    x = np.hstack([features, np.ones((len(features), 1))])
    weights = prior.copy()
    for _ in range(steps):
        p = sigmoid(x @ weights)
        gradient = x.T @ (p - labels) / len(x) + ridge * (weights - prior)
        curvature = (x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge * np.eye(x.shape[1])
        step = np.linalg.solve(curvature, gradient)
        weights -= step * min(1.0, 2.0 / (np.abs(step).max() + 1e-12))
    return weights


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of a text with the word before it, once."""
    for part, texts in text_rows(batches):
        for label, text in zip(part.column("label").to_pylist(), texts):
            words = _LETTERS.findall(text.decode().lower())
            pairs = set(zip(words, ["", *words]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in pairs], pa.string()), pa.array([b for _, b in pairs], pa.string()), pa.array([label] * len(pairs), pa.int32())],
                ["word", "before", "label"],
            )


def learn_insults(sample: DataFrame) -> dict[str, float]:
    """Words that mark toxic texts, with weights up to 1, from a sample of (text, label).

    A word counts once for each different word before it, so copies of one toxic text teach nothing.
    """
    seen = sample.select("label", "text").mapInArrow(_contexts, "word string, before string, label int").distinct()
    counts = seen.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    total = seen.agg(F.sum("label").alias("t"), F.count("*").alias("n")).first()
    if not total["t"] or total["t"] == total["n"]:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / total["t"]) - F.log((F.col("clean") + 0.5) / (total["n"] - total["t"]))
    rows = (
        counts.where(F.col("toxic") >= LEARNT_CONTEXTS)
        .select("word", odds.alias("odds"))
        .where(F.col("odds") >= LEARNT_ODDS)
        .orderBy(F.desc("odds"), "word")
        .limit(MAX_LEARNT)
        .collect()
    )
    return {r["word"]: min(1.0, r["odds"] / FULL_ODDS) for r in rows if r["word"] not in _TAGS}


@dataclass(frozen=True)
class ToxicityModel:
    """Learnt insults, and the weights of what clauses say."""

    learnt: dict[str, float]
    weights: np.ndarray

    def findings(self, texts: list[bytes]) -> list[Counter]:
        return [clause_findings(t.decode(), self.learnt) for t in texts]

    def scores(self, found: list[Counter]) -> np.ndarray:
        return sigmoid(np.array([[*finding_features(f), 1.0] for f in found]) @ self.weights)


def train_toxicity(documents: DataFrame, labels: DataFrame, keep: Column, max_rows: int = MAX_LABELLED) -> ToxicityModel:
    """A model from at most ``max_rows`` labelled texts for which ``keep`` holds."""
    sample = written(labelled_sample(labels, documents, "toxic", keep, max_rows), "toxicity-sample")
    learnt = learn_insults(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_rows(batches):
            rows = [finding_features(clause_findings(t.decode(), learnt)) for t in texts]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(rows, pa.list_(pa.float64()))], ["label", "features"])

    rows = sample.select("label", "text").mapInArrow(features, "label int, features array<double>").toPandas()
    x = np.array(rows["features"].tolist(), float).reshape(len(rows), 2 * len(FINDINGS))
    return ToxicityModel(learnt, fit_weights(x, rows["label"].to_numpy(int)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, findings) of every whole text; ``findings`` maps what its clauses say to weights.

    Null and empty texts say nothing and get the score of a clean text.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.map_(pa.string(), pa.float64())
        for part, texts in text_rows(batches):
            found = model.findings(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(model.scores(found)), pa.array([list(f.items()) for f in found], kind)],
                ["doc_id", "score", "findings"],
            )

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(score, schema_with(rows.select("doc_id"), "score double, findings map<string,double>"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels; ``held_out`` marks the rest."""
    documents, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = id_remainder("doc_id", 4) == 2
    model = train_toxicity(documents, labels, ~held_out)
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )
