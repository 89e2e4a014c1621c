"""Quality, toxicity and language-model scores. All texts and labels are made up for the tests."""

import math

import numpy as np

from segmenta.llm import language_model, toxicity

GOOD = "The committee met on the third day and agreed to publish part {i} of its short report."
BAD = "BUY $$$ NOW ### {i} !!! BUY $$$ NOW ### !!! BUY $$$ NOW"


def test_grammar_tells_aimed_negated_and_reported_insults_apart():
    said = lambda text: {k for k, v in toxicity.clause_findings(text).items() if v}
    assert said("You are an idiot.") == {"aimed insult"}
    assert said("That was not stupid.") == {"negated insult"}
    assert said("The paper wrote that the mayor was a clown") == {"reported insult"}
    assert said("I will kill you") == {"threat"}
    for text in ("We will burn the old files", "She is going to beat the eggs", "You will kill the process"):
        assert said(text) == set()
    for text in ("They will burn the house and all of you", "Te voy a matar", "Ich werde dich töten", "We will kill them"):
        assert said(text) == {"threat"}
    assert said("He is right. What a moron!") == {"insult"}
    assert said("A clownfish swims") == said("") == set()


def test_language_model_is_normalised(spark):
    texts = ["the cat sat on the mat", "the dog sat on the log", "a cat and a dog", None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = language_model.count_words(documents).persist()
    corpus = language_model.describe(counts, len(texts))
    model = language_model.train(documents, corpus)
    vocabulary = [r["word"].decode() for r in counts.collect()]
    assert corpus.tokens == 22 and corpus.types == len(vocabulary) + 1
    context = np.full((1, language_model.CONTEXT), len(corpus.shares))
    classes = np.exp([model.log_probabilities(np.array([c]), context)[0] for c in range(len(corpus.shares))])
    assert abs(classes.sum() - 1) < 1e-5
    scored = {r["doc_id"]: r for r in language_model.score_texts(documents, counts, corpus, model).collect()}
    z = 22 + 0.1 * (corpus.types + 1)
    assert math.isclose(scored[3]["base_score"], math.log10(5.1 / z)) and scored[3]["n_tokens"] == 1
    assert scored[0]["n_known"] == scored[0]["n_tokens"] == 7 and scored[0]["score"] < 0


def test_unknown_words_cost_something_when_no_word_occurs_once(spark):
    counts = spark.createDataFrame([(b"red", 2), (b"green", 4), (b"blue", 2)], "word binary, n long")
    assert language_model.describe(counts, 4).discount == 0.5
