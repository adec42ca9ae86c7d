"""Quality and toxicity scores: held-out accuracy and odd inputs."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlink.llm import chains, quality, toxicity
from ledgerlink.llm.labelled import hashed_sample

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def corpus(spark):
    # Made up: clean sentences, shouted junk, and sentences with two invented insults.
    rng = np.random.default_rng(7)
    words = ["river", "stone", "quiet", "garden", "window", "letter", "morning", "under", "walks", "bread", "paper", "light"]
    docs, labels = [], []
    for i in range(600):
        lines = [" ".join(rng.choice(words, 9)).capitalize() + "." for _ in range(rng.integers(1, 6))]
        good, toxic = i % 3 != 0, i % 5 == 0
        if not good:
            lines = [line.upper().replace(" ", "!! ") for line in lines]
        if toxic:
            lines[-1] += " " + rng.choice(["zorkhead", "Blimfool,"])
        docs.append((i, "\n".join(lines), "en"))
        labels.append((i, int(good), int(toxic)))
    docs += [(1000, None, None), (1001, "", "en"), (1002, "ä" * 200_000, "xx"), (1003, "same", "en"), (1003, "same", "en")]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels + [(None, 1, 1), (1001, None, None)], LABELS)


@pytest.mark.parametrize("score, label, least", [(quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy_and_odd_rows(corpus, score, label, least):
    docs, labels = corpus
    rows = score(docs, labels).toPandas()
    assert len(rows) == docs.count()
    assert rows.score.between(0, 1).all()
    judged = rows[rows.held_out].merge(labels.dropna().toPandas(), on="doc_id")
    assert len(judged) > 100
    assert (judged.predicted == judged[label]).mean() >= least
    assert rows[rows.doc_id == 1003].score.nunique() == 1


@pytest.mark.parametrize("score", [quality.document_quality, toxicity.document_toxicity])
def test_no_labels_and_no_documents(spark, corpus, score):
    docs, labels = corpus
    assert score(docs, labels.limit(0)).where("score is null").count() == 0
    assert score(docs.limit(0), labels).count() == 0


def test_harmless_labels_are_not_used(corpus):
    docs, labels = corpus
    known = toxicity.example_words(docs, toxicity.sample_ids(labels.where("toxic = 1"), 50))
    other = toxicity.example_words(docs, toxicity.sample_ids(labels, 400))
    model = toxicity.fit_positive_unlabelled(known, other, 0.2)
    assert model.weights.max() > 0
    assert toxicity.fit_positive_unlabelled([], other, 0.2).weights.size == 0


def _all_paths(scores, transitions):
    for labels in itertools.product(range(scores.shape[1]), repeat=len(scores)):
        yield labels, sum(scores[i, y] for i, y in enumerate(labels)) + sum(transitions[a, b] for a, b in zip(labels, labels[1:]))


def test_chain_recursions_match_enumeration():
    rng = np.random.default_rng(3)
    lengths = np.array([4, 1, 3, 5])
    scores, transitions = rng.normal(size=(lengths.sum(), 3)), rng.normal(size=(3, 3))
    found, pairs = chains.marginals(scores, lengths, transitions)
    best = chains.decode(scores, lengths, transitions)
    expected_pairs = np.zeros((3, 3))
    for start, n in zip(np.cumsum(lengths) - lengths, lengths):
        paths = list(_all_paths(scores[start:start + n], transitions))
        weights = np.exp([s for _, s in paths])
        weights /= weights.sum()
        expected = np.zeros((n, 3))
        for (labels, _), w in zip(paths, weights):
            expected[np.arange(n), labels] += w
            for a, b in zip(labels, labels[1:]):
                expected_pairs[a, b] += w
        assert np.allclose(found[start:start + n], expected)
        assert tuple(best[start:start + n]) == max(paths, key=lambda p: p[1])[0]
    assert np.allclose(pairs, expected_pairs)


@pytest.mark.parametrize("most", [0, 7, 300, 5000])
def test_hashed_sample_has_the_smallest_hashes(spark, most):
    rows = spark.range(2000).withColumnRenamed("id", "doc_id").repartition(7)
    expected = [r.doc_id for r in rows.orderBy(F.xxhash64("doc_id")).limit(most).collect()]
    assert [r.doc_id for r in hashed_sample(rows, most, "doc_id").collect()] == expected
