"""Held-out accuracy of the two classifiers on texts made up for the test."""

import random

import numpy as np
import pytest

from lendflow.llm import quality, toxicity

SYLLABLES = "ba de fi lo mu na pe ri so tu ka ne".split()


def sentence(pick, n):
    words = ["".join(pick.choices(SYLLABLES, k=pick.randrange(1, 4))) for _ in range(n)]
    return " ".join(words).capitalize() + "."


def labelled(spark, docs, make, n=240):
    pick = random.Random(6)
    labels = [i % 3 == 0 for i in range(n)]
    texts = [make(pick, label) for label in labels]
    table = spark.createDataFrame([(i, int(label)) for i, label in enumerate(labels) if i % 2], "doc_id long, label int")
    return docs(*texts, "", None), table, labels


def test_toxic_words_are_found_when_misspelled(spark, docs):
    roots = ["grumblex", "snarlwit", "foulgob"]  # invented insults

    def make(pick, toxic):
        text = sentence(pick, pick.randrange(20, 200)).split()
        for _ in range(3 * toxic):
            root = pick.choice(roots)
            at = pick.randrange(len(root))
            text.insert(pick.randrange(len(text)), root[:at] + pick.choice("aeiou") + root[at:])
        return " ".join(text)

    df, labels, truth = labelled(spark, docs, make, n=600)
    model = toxicity.fit(df, labels)
    scores = {r.doc_id: r.score for r in df.select("doc_id", toxicity.toxicity_score(df, model).alias("score")).collect()}
    held_out = [i for i in range(len(truth)) if i % 2 == 0]
    assert sum((scores[i] >= 0.5) == truth[i] for i in held_out) >= 0.95 * len(held_out)
    assert scores[len(truth)] == scores[len(truth) + 1] == 0


def test_badly_written_texts_are_found(spark, docs):
    def make(pick, good):
        text = " ".join(sentence(pick, 8) for _ in range(pick.randrange(1, 20)))
        return text if good else pick.choice([text.upper().replace(" ", "!! "), text.replace(" ", " | "), " ".join(["Buy"] * 50)])

    df, labels, truth = labelled(spark, docs, make)
    model = quality.fit(df, labels)
    scores = {r.doc_id: r.score for r in df.select("doc_id", quality.quality_score(df, model).alias("score")).collect()}
    held_out = [i for i in range(len(truth)) if i % 2 == 0]
    assert sum((scores[i] >= 0.5) == truth[i] for i in held_out) >= 0.95 * len(held_out)
    assert scores[len(truth)] == scores[len(truth) + 1] == pytest.approx(1 / 3, abs=0.05)


def test_leading_directions_are_singular_vectors():
    pick = np.random.default_rng(1)
    matrix, weights = pick.random((700, 60)) * 0.8 ** np.arange(60), pick.random(60) + 1
    found = quality.leading_directions(matrix, weights, 8)
    exact = np.linalg.svd(matrix * weights, full_matrices=False)[2][:8].T
    assert np.allclose(np.abs(found.T @ exact), np.eye(8), atol=1e-6)


@pytest.mark.parametrize("module, score", [(toxicity, "toxicity_score"), (quality, "quality_score")])
def test_without_labels_or_documents(spark, docs, module, score):
    df = docs("some text", "some text", None)
    none = spark.createDataFrame([(0, None)], "doc_id long, label int")
    model = module.fit(df, none)
    assert all(0 <= r[0] <= 1 for r in df.select(getattr(module, score)(df, model)).collect())
    assert df.limit(0).select(getattr(module, score)(df, model)).count() == 0
