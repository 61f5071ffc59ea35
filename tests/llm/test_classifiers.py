"""Classifiers on made-up documents: accuracy on rows they have not seen, and odd input."""

import random

import numpy as np
import pytest

from scrapelake.llm import quality, toxicity
from scrapelake.llm.trees import fit_calibrated, fit_isotonic
from tests.llm.samples import ODD_TEXTS, documents, prose

INSULTS = ["blockhead", "nitwit", "dunderhead", "numbskull"]


@pytest.fixture(scope="module")
def texts():
    """Half of the documents with mild insults, some disguised, and a third of junk; all invented for this test."""
    rng = random.Random(7)
    rows = []
    for k in range(600):
        text, toxic, good = prose(rng, rng.randint(20, 120)), k % 2, int(k % 3 > 0)
        if toxic:
            insult = rng.choice(INSULTS)
            text += " you " + rng.choice([insult, insult.upper() + "!", insult.replace("i", "1").replace("e", "3")])
        if not good:
            text = " ".join(w + "%%" for w in text.split())
        rows.append((text, toxic, good))
    return rows


def test_both_classifiers_on_unseen_documents(spark, texts):
    docs = documents(spark, [t for t, _, _ in texts] + ODD_TEXTS).withColumnRenamed("lang", "Score")
    labels = [(i, good, toxic) for i, (_, toxic, good) in enumerate(texts[:400])] + [(None, 1, 1), (5000, 0, 1), (401, None, None)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    weights, model = quality.fit_quality(docs, labels), toxicity.fit_toxicity(docs, labels)
    for column, scored in ((2, quality.score_quality(docs, weights)), (1, toxicity.score_toxicity(docs, model))):
        assert scored.columns == ["doc_id", "text", "source", "n_chars", "score"]
        scores = {row.doc_id: row.score for row in scored.collect()}
        assert len(scores) == len(texts) + len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores.values())
        right = [(scores[i] >= 0.5) == texts[i][column] for i in range(400, 600)]
        assert np.mean(right) > 0.97
    kept = toxicity.remove_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() < docs.count()


def test_refitting_gives_the_same_scores(spark, texts):
    docs = documents(spark, [t for t, _, _ in texts[:200]])
    labels = spark.createDataFrame([(i, good, toxic) for i, (_, toxic, good) in enumerate(texts[:200])], "doc_id long, quality int, toxic int")
    for fit, score in ((quality.fit_quality, quality.score_quality), (toxicity.fit_toxicity, toxicity.score_toxicity)):
        runs = [score(docs, fit(docs.repartition(n), labels)).select("doc_id", "score").orderBy("doc_id").collect() for n in (1, 5)]
        assert runs[0] == runs[1]


def test_without_labels_or_documents(spark):
    docs = documents(spark, ["some text", None])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for fit, score in ((quality.fit_quality, quality.score_quality), (toxicity.fit_toxicity, toxicity.score_toxicity)):
        assert [row.score for row in score(docs, fit(docs, labels)).collect()] == [0.5, 0.5]
        assert score(docs.limit(0), fit(docs.limit(0), labels)).count() == 0


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.random((4000, 4))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    model = fit_calibrated(rows[:3000], labels[:3000])
    assert np.mean((model.scores(rows[3000:]) > 0.5) == labels[3000:]) > 0.95


def test_isotonic_curve_rises_and_follows_the_shares():
    rng = np.random.default_rng(1)
    margins = rng.normal(size=5000)
    labels = (rng.random(5000) < 1 / (1 + np.exp(-3 * margins))).astype(float)
    scores = fit_isotonic(margins, labels).scores(np.linspace(-2, 2, 50))
    assert np.all(np.diff(scores) >= 0)
    assert np.abs(scores - 1 / (1 + np.exp(-3 * np.linspace(-2, 2, 50)))).max() < 0.12
