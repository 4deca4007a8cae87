"""Document quality by nearest-neighbour voting over latent-semantic vectors.

A document's terms say how it is written: the shape of every word (letters, capitals, digits and signs, so that
``Word,`` is ``Aaaa,``) and how often a word repeats the one before it. A bounded sample of labelled documents gives
a term-document matrix whose leading singular vectors span the latent space. Its labelled vectors are broadcast,
every document is projected and compared with all of them by exact cosine products, block by block, and the nearest
ones vote with their similarity as weight.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from lendflow.llm.common import labelled_sample, text_slices, worker_udf

TERMS = 2048
DIMENSIONS = 48
ITERATIONS = 60
NEIGHBOURS = 25
LABELLED_ROWS = 4000
LONGEST_SHAPE = 24
REPEATED = b"repeated"

#: Bytes to shape signs: a for small letters and all of a multi-byte letter, A for capitals, 0 for digits.
SHAPE = bytes(
    ord("a") if 97 <= b <= 122 or b >= 128 else ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else b
    for b in range(256)
)


@dataclass(frozen=True)
class QualityModel:
    """``projection`` takes weighted term shares to the latent space; ``vectors`` are unit vectors with ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_shares(texts: list[str]) -> np.ndarray:
    """A row per text: the square root of each hashed term's share of the words. No words give a row of zeros."""
    rows = np.zeros((len(texts), TERMS), np.float32)
    for row, text in zip(rows, texts):
        raw = text.encode("utf-8", "replace")
        words = raw.split()
        if not words:
            continue
        shapes = Counter(raw.translate(SHAPE).split())
        shapes[REPEATED] = 4 * sum(map(eq, words, words[1:]))
        for shape, n in shapes.items():
            row[zlib.crc32(shape[:LONGEST_SHAPE]) % TERMS] += n
        row /= len(words)
    return np.sqrt(rows)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def leading_directions(matrix: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` leading right singular vectors of a matrix with weighted columns, as columns.

    By subspace iteration with twice as many vectors, which takes a fraction of a full decomposition's memory.
    """
    products = np.zeros((len(weights), len(weights)))
    for at in range(0, len(matrix), 512):
        rows = matrix[at : at + 512] * weights
        products += rows.T @ rows
    found = np.linalg.qr(np.random.default_rng(0).standard_normal((len(weights), min(2 * k, len(weights)))))[0]
    for _ in range(ITERATIONS):
        found = np.linalg.qr(products @ found)[0]
    _, turned = np.linalg.eigh(found.T @ products @ found)
    return found @ turned[:, ::-1][:, :k]


def fit(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> QualityModel:
    """Fit on at most ``rows`` documents that ``labels`` (doc_id, label 0 or 1) covers, drawn evenly by hash of doc_id.

    Without any labelled document every text later scores 0.5.
    """

    @worker_udf("array<float>")
    def shares(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            yield pa.array(list(term_shares(texts)), pa.list_(pa.float32()))

    sample = labelled_sample(docs, labels, rows).select("label", shares("text").alias("shares")).toArrow()
    if not len(sample):
        return QualityModel(np.zeros((TERMS, 1), np.float32), np.zeros((1, 1), np.float32), np.array([0.5], np.float32))
    matrix = sample["shares"].combine_chunks().flatten().to_numpy().reshape(-1, TERMS)
    rarity = np.log((1 + len(matrix)) / (1 + (matrix > 0).sum(axis=0))) + 1
    leading = leading_directions(matrix, rarity, DIMENSIONS)
    projection = (rarity[:, None] * leading).astype(np.float32)
    return QualityModel(projection, _unit(matrix @ projection), sample["label"].to_numpy().astype(np.float32))


def vote(model: QualityModel, texts: list[str], neighbours: int = NEIGHBOURS) -> np.ndarray:
    """The share of good neighbours, weighted by similarity; a text without words gets the share of all labels."""
    shares = term_shares(texts)
    cosines = _unit(shares @ model.projection) @ model.vectors.T
    k = min(neighbours, len(model.labels))
    nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
    weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0) ** 8
    total = weights.sum(axis=1)
    known = total > 0
    score = np.full(len(texts), model.labels.mean(), np.float64)
    score[known] = (weights * model.labels[nearest]).sum(axis=1)[known] / total[known]
    return np.clip(score, 0, 1)


def quality_score(docs: DataFrame, model: QualityModel, text: Column | str = "text") -> Column:
    """A double column from 0 to 1, higher for better documents. Null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @worker_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            blocks = [vote(sent.value, texts[at : at + 512]) for at in range(0, len(texts), 512)]
            yield pa.array(np.concatenate(blocks), pa.float64())

    return scored(text)
