"""Likelihoods compared with word frequencies counted in plain Python, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendflow.llm import language_model as lm


def tokens(text):
    lower = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + ["\n"]


def made_up(n, seed):
    """Made-up texts in two languages, each with words of its own and some that no other text has."""
    pick = random.Random(seed)
    rows = []
    for _ in range(n):
        start = pick.choice("ab")
        own = [f"{start}{i * i % 97}" for i in range(60)] + [str(pick.random())]
        rows.append(" ".join(pick.choices(own, weights=range(61, 0, -1), k=pick.randrange(1, 150))))
    return rows


@pytest.mark.parametrize("top_words", [lm.TOP_WORDS, 5])
def test_counts_and_base_score(docs, monkeypatch, top_words):
    monkeypatch.setattr(lm, "TOP_WORDS", top_words)
    corpus = [*made_up(60, 1), "É é \x00", None, ""]
    new = [*made_up(10, 2), None, "", "The unseen", "long " * 40_000, "x" * 100_000]
    known = Counter(token for text in corpus for token in tokens(text))
    n = sum(known.values())
    model, words = lm.fit(docs(*corpus))
    both = docs(*new).union(docs(*new).where("doc_id < 3"))
    got = lm.score_texts(both, model, words).collect()
    assert len(got) == len(new) + 3
    for row in got:
        found = tokens(new[row.doc_id])
        base = sum(math.log10((known[token] + 1) / (n + len(known) + 1)) for token in found)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(token in known for token in found), n)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_model_beats_word_frequencies_on_held_out_texts(docs):
    model, words = lm.fit(docs(*made_up(300, 3)).withColumn("lang", F.substring("text", 1, 1)))
    rows = lm.score_texts(docs(*made_up(50, 4)), model, words).collect()
    assert sum(row.score for row in rows) > sum(row.base_score for row in rows)
    text = made_up(1, 5)[0]
    mixed = " ".join(word[::-1] for word in text.split())
    plain, backwards = sorted(lm.score_texts(docs(text, mixed), model, words).collect(), key=lambda row: row.doc_id)
    assert plain.score > backwards.score


def test_rare_words_shape_the_model_too(docs, monkeypatch):
    monkeypatch.setattr(lm, "TOP_WORDS", 3)
    common = "a a a a b b b b " * 5
    zeds, mixed = ([common, " ".join(make(i) for i in range(2000))] for make in (lambda i: f"zzz{i}", lambda i: f"{i * 7919 % 10007}q"))
    one, other = (lm.fit(docs(*texts))[0] for texts in (zeds, mixed))
    assert one.code_length[ord("z")] < 4 < other.code_length[ord("z")]
    assert np.abs(one.weights - other.weights).max() > 0.05


def test_no_corpus_and_no_texts(docs):
    model, words = lm.fit(docs("a").limit(0))
    (row,) = lm.score_texts(docs("a b"), model, words).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and row.score < 0
    assert lm.score_texts(docs("a").limit(0), model, words).count() == 0


def test_probabilities_of_all_next_letters_sum_to_one():
    """The bits of all byte values after one context share out a whole: the code has no gaps."""
    code, length = lm.huffman([1 + i * i for i in range(256)])
    assert sum(2.0 ** -length) == pytest.approx(1)
    assert len({format(c | 1 << n, "b") for c, n in zip(code.tolist(), length.tolist())}) == 256
    bits = lm.spell([b"ab", b"\n"], code, length)
    assert bits.length.tolist() == [length[97] + length[98] + length[32], length[10] + length[32]]
    table = np.zeros((len(lm.ORDERS), 2, 1 << lm.TABLE_LOG), np.uint8)
    assert (lm.predictions(bits, table)[0] == 0).all()
