"""Toxicity from subword-bag embeddings averaged into a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so a misspelling that was never seen shares
most of its vector with the word it disguises. The word vectors of a passage are averaged and go through a
two-class softmax; a document scores as its most toxic passage, so a few words in a long text aren't diluted. The
n-gram vectors and the softmax weights are trained together in numpy on a bounded sample of labelled documents.

The model is linear in the n-gram vectors, so scoring needs one number for each n-gram: its vector times the softmax
direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.llm.common import labelled_sample, text_slices, worker_udf

BUCKETS = 1 << 17
GRAM_SIZES = (3, 4, 5)
DIMENSIONS = 8
PASSAGE_WORDS = 6
LABELLED_ROWS = 3000
LONGEST_TRAINING_TEXT = 50_000
WARM_STEPS, STEPS, RATE, DECAY = 20, 90, 0.05, 1e-6
AROUND_WORDS = ".,;:!?\"'()[]{}|<>*#&%$-"


@dataclass(frozen=True)
class ToxicityModel:
    """``grams``: each n-gram bucket's vector times the softmax direction; ``bias``: the softmax bias."""

    grams: np.ndarray
    bias: float


def word_grams(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions of words, their n-gram buckets as a matrix) for each word length; < and > mark a word's ends."""
    codes = np.frombuffer("".join(f"<{word}>" for word in words).encode("utf-32-le", "replace"), np.uint32)
    size = np.array([len(word) + 2 for word in words], np.int64)
    start = np.cumsum(size) - size
    for length in np.unique(size):
        same = np.flatnonzero(size == length)
        letters = codes[start[same][:, None] + np.arange(length)].astype(np.uint64)
        buckets = []
        for gram in GRAM_SIZES:
            if gram <= length:
                mixed = np.full((len(same), length - gram + 1), gram, np.uint64)
                for at in range(gram):
                    mixed = mixed * np.uint64(0x100000001B3) + letters[:, at : length - gram + 1 + at]
                buckets.append((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKETS.bit_length() + 1))
        if buckets:
            yield same, np.concatenate(buckets, axis=1).astype(np.int64)


def numbered_words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The words of all texts, lower-case and without signs around them; each text's bag of words; the bags' sizes.

    A bag is given by word numbers and holds a text's words once, in the order in which they first occur, so that
    neither a repeated word nor a repeated line weighs more than another.
    """
    bags = [dict.fromkeys(text.lower().split()) for text in texts]
    flat = [word for bag in bags for word in bag]
    number = dict(zip(dict.fromkeys(flat), count()))
    order = np.fromiter(map(number.__getitem__, flat), np.int64, len(flat))
    return [word.strip(AROUND_WORDS) for word in number], order, np.array([*map(len, bags)], np.int64)


def passages(n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Half-overlapping passages of all texts: their first word, the end, and the text they belong to."""
    half = PASSAGE_WORDS // 2
    each = np.maximum(1, -(-np.maximum(n_words - half, 0) // half)) * (n_words > 0)
    text = np.repeat(np.arange(len(n_words)), each)
    begins = np.cumsum(n_words) - n_words
    nth = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    start = begins[text] + nth * half
    return start, np.minimum(start + PASSAGE_WORDS, begins[text] + n_words[text]), text


def passage_means(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    upto = np.concatenate([[0.0], np.cumsum(values)])
    return (upto[end] - upto[start]) / np.maximum(end - start, 1)


def train(texts: list[str], labels: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Train n-gram vectors and softmax weights together.

    The first steps learn from all passages with their document's label. From then on each document teaches through
    its most toxic passage. Both classes weigh the same.
    """
    words, order, n_words = numbered_words(texts)
    grams = [(rows, buckets) for rows, buckets in word_grams(words)]
    start, end, text = passages(n_words)
    if not len(text) or len(np.unique(labels[text])) < 2:
        return ToxicityModel(np.zeros(BUCKETS), float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))))
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    direction = random.normal(0, 0.5, DIMENSIONS)
    bias = 0.0
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, direction, np.zeros(()))]
    first_of_text = np.flatnonzero(np.diff(text, prepend=-1))
    class_weight = 0.5 / np.bincount(labels[text[first_of_text]].astype(int), minlength=2)
    by_passage = 0.5 / np.bincount(labels[text].astype(int), minlength=2)
    for step in range(1, STEPS + 1):
        logits = passage_means(_word_values(vectors @ direction, grams, len(words))[order], start, end) + bias
        if step <= WARM_STEPS:
            chosen, weight = np.arange(len(text)), by_passage
        else:
            ranked = np.lexsort((logits, text))
            chosen, weight = ranked[np.append(first_of_text[1:], len(text)) - 1], class_weight
        truth = labels[text[chosen]]
        error = (1 / (1 + np.exp(-logits[chosen])) - truth) * weight[truth.astype(int)]
        share = np.zeros(len(order) + 1)
        np.add.at(share, start[chosen], error / (end - start)[chosen])
        np.add.at(share, end[chosen], -error / (end - start)[chosen])
        of_word = np.bincount(order, np.cumsum(share)[:-1], len(words))
        of_gram = np.zeros(BUCKETS)
        for rows, buckets in grams:
            part = np.repeat(of_word[rows] / buckets.shape[1], buckets.shape[1])
            of_gram += np.bincount(buckets.ravel(), part, BUCKETS)
        slopes = (of_gram[:, None] * direction + DECAY * vectors, vectors.T @ of_gram, np.array(error.sum()))
        moved = []
        for slope, moment in zip(slopes, moments):  # Adam
            moment[0] += 0.1 * (slope - moment[0])
            moment[1] += 0.01 * (slope**2 - moment[1])
            moved.append(RATE * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8))
        vectors -= moved[0]
        direction -= moved[1]
        bias -= float(moved[2])
    return ToxicityModel(vectors @ direction, bias)


def _word_values(of_gram: np.ndarray, grams: list[tuple[np.ndarray, np.ndarray]], n_words: int) -> np.ndarray:
    values = np.zeros(n_words)
    for rows, buckets in grams:
        values[rows] = of_gram[buckets].mean(axis=1)
    return values


def score_texts(model: ToxicityModel, texts: list[str]) -> np.ndarray:
    """The softmax share of the toxic class in each text's most toxic passage; 0 for texts without words."""
    words, order, n_words = numbered_words(texts)
    scores = np.zeros(len(texts))
    if words:
        values = _word_values(model.grams, word_grams(words), len(words))
        start, end, text = passages(n_words)
        logits = passage_means(values[order], start, end) + model.bias
        first = np.flatnonzero(np.diff(text, prepend=-1))
        scores[text[first]] = 1 / (1 + np.exp(-np.maximum.reduceat(logits, first)))
    return scores


def fit(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Train on documents that ``labels`` (doc_id, label 0 or 1) covers: at most ``rows`` / 2 of each label.

    Only this sample leaves out texts over LONGEST_TRAINING_TEXT characters, which bounds what the driver holds.
    """
    short = docs.where(F.length("text") <= LONGEST_TRAINING_TEXT)
    parts = [labelled_sample(short, labels.where(F.col("label") == label), rows // 2) for label in (0, 1)]
    sample = parts[0].union(parts[1]).toArrow()
    return train(sample["text"].to_pylist(), sample["label"].to_numpy().astype(np.float64))


def toxicity_score(docs: DataFrame, model: ToxicityModel, text: Column | str = "text") -> Column:
    """A double column from 0 to 1, higher for more toxic text. Null and empty texts score 0."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @worker_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            yield pa.array(score_texts(sent.value, texts), pa.float64())

    return scored(text)
