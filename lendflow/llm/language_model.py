"""How likely a text is under a language model learned from the corpus, and under plain word frequencies.

The model mixes contexts bit by bit. The bytes of a word are spelled by a Huffman code, so common letters take few bits.
For every bit, several predictors look up how often 0 and 1 followed the last letters, each for another number of letters, in
tables of hashed contexts. A gate, how well the longest context is known, picks the weights that combine them. Every text
refines the result as it is read: it learns how far to trust each gate from its own words so far.

Contexts lie within words, so the tables can be filled from the corpus's word counts, each distinct word once. Two more
guesses at whole words join the spelled one: from the language that a text has shown so far, and from the words it has used.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm.common import gathered_table, ragged, ship_package, text_slices
from lendflow.settings import fresh_run_dir

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Stands for the end of a text; no word can hold it.
END = b"\n"
#: Letters that each predictor sees.
ORDERS = (2, 3, 5)
TABLE_LOG = 21
#: Gates: how many predictors know their context if the longest one is new, else how often that was seen (by doublings).
GATES = len(ORDERS) + 10
#: Counts are kept in steps of an eighth of a doubling.
COUNTS = np.round(2 ** (np.arange(256) / 8) - 1).astype(np.float32)
PRIOR_COUNT = 0.3
#: Every gate starts with these weights, by predictor; all words of the corpus then correct them in so many steps.
FIRST_WEIGHTS, WEIGHT_STEPS = (0.3, 0.4, 0.6), 2
#: Languages (values of the column lang) whose word frequencies are kept apart, the largest ones.
LANGUAGES = 16
#: Frequent words whose counts are sent to every task.
TOP_WORDS = 65_536
#: Each text adjusts its factors after so many words; the prior holds them near 1 at first.
REFINE_WORDS, REFINE_PRIOR = 128, 40.0
#: Steps are small enough for a processor's cache.
CHARS_PER_SCORE, WORDS_PER_STEP, TEXTS_PER_STEP = 3_000_000, 2_000, 128
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def huffman(weights: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Code and its length in bits for each byte value."""
    order = count()
    heap = [(weight, next(order), [byte]) for byte, weight in enumerate(weights)]
    heapq.heapify(heap)
    code, length = [0] * len(weights), [0] * len(weights)
    while len(heap) > 1:
        zero, one = heapq.heappop(heap), heapq.heappop(heap)
        for bit, (_, _, values) in enumerate((zero, one)):
            for byte in values:
                code[byte] |= bit << length[byte]
                length[byte] += 1
        heapq.heappush(heap, (zero[0] + one[0], next(order), zero[2] + one[2]))
    return np.array(code, np.int64), np.array(length, np.int64)


@dataclass
class Bits:
    """The bits that spell some words: values, slots per predictor, and each word's first bit and number of bits."""

    value: np.ndarray
    slots: np.ndarray
    start: np.ndarray
    length: np.ndarray


def spell(words: list[bytes], code: np.ndarray, code_length: np.ndarray) -> Bits:
    text = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 1
    first = np.repeat(np.cumsum(size) - size, size)
    at = np.arange(len(text))
    letter = text.astype(np.uint64) + np.uint64(1)
    contexts = []
    for order in ORDERS:
        context = np.full(len(text), order, np.uint64)
        for back in range(1, order + 1):
            context = context * BASE + np.where(at - back >= first, letter[at - back], np.uint64(0))
        contexts.append(context)
    n = code_length[text]
    byte_at = np.repeat(at, n)
    left = np.repeat(np.cumsum(n), n) - np.arange(n.sum()) - 1  # bits of this byte still to come
    whole = code[text][byte_at] | np.int64(1) << n[byte_at]
    node = (whole >> left + 1).astype(np.uint64) * MIX
    slots = np.stack([(context[byte_at] ^ node) * BASE >> np.uint64(64 - TABLE_LOG) for context in contexts]).astype(np.int64)
    bits = np.add.reduceat(n, np.cumsum(size) - size) if len(words) else n
    return Bits(whole >> left & 1, slots, np.cumsum(bits) - bits, bits)


def predictions(bits: Bits, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each predictor's log odds for the bit that did come, and the gate, as they were before that bit was counted.

    ``table`` holds the steps of the counts by predictor, bit and slot.
    """
    odds, gate = np.empty(bits.slots.shape, np.float32), np.zeros(bits.slots.shape[1], np.int64)
    for order, slots in enumerate(bits.slots):
        came = np.maximum(COUNTS[table[order, bits.value, slots]] - 1, 0)
        other = COUNTS[table[order, 1 - bits.value, slots]]
        odds[order] = np.log((came + PRIOR_COUNT) / (other + PRIOR_COUNT))
        gate += came + other > 0
    return odds, np.where(came + other > 0, _often(came + other), gate)


def _often(seen: np.ndarray) -> np.ndarray:
    return np.minimum(len(ORDERS) + np.log2(np.maximum(seen, 1)).astype(np.int64), GATES - 1)


def odds_tables(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of a 1 by predictor and slot, in sixteenths, and the gate by slot of the longest context (0: new)."""
    zero, one = COUNTS[table[:, 0]], COUNTS[table[:, 1]]
    odds = np.round(16 * np.log((one + PRIOR_COUNT) / (zero + PRIOR_COUNT)))
    seen = zero[-1] + one[-1]
    return np.clip(odds, -127, 127).astype(np.int8), np.where(seen > 0, _often(seen), 0).astype(np.int8)


def _letter_counts(words: DataFrame) -> list[int]:
    """How often each byte value occurs in the corpus, with a space after each word."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(256)
        for batch in batches:
            found = batch["word"].to_pylist()
            size = np.fromiter(map(len, found), np.int64, len(found)) + 1
            text = np.frombuffer(b"".join(word + b" " for word in found), np.uint8)
            sums += np.bincount(text, np.repeat(batch["n"].to_numpy(), size), 256)
        yield pa.RecordBatch.from_arrays([pa.array(range(256)), pa.array(sums.astype(np.int64))], ["byte", "n"])

    counted = words.mapInArrow(add, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect()
    letters = dict(counted)
    return [letters.get(byte, 0) for byte in range(256)]


def correct_weights(words: DataFrame, weights: np.ndarray, code: np.ndarray, code_length: np.ndarray, table: np.ndarray) -> np.ndarray:
    """One Newton step from ``weights`` towards those that fit all words of the corpus best, each as often as it occurs.

    Tasks add up slopes and curvatures by gate, so neither their number nor the order of words matters.
    A word doesn't see itself: one occurrence is taken from the counts that predict it.
    """
    sent = words.sparkSession.sparkContext.broadcast((weights, code, code_length, table))
    n = len(ORDERS)
    pairs = [(a, b) for a in range(n) for b in range(a, n)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, code, code_length, table = sent.value
        sums = np.zeros((n + len(pairs), GATES))
        for batch in batches:
            bits = spell(batch["word"].to_pylist(), code, code_length)
            odds, gate = predictions(bits, table)
            wrong = 1 / (1 + np.exp(np.clip((weights[gate].T * odds).sum(axis=0), -15, 15)))
            slope = np.repeat(batch["n"].to_numpy(), bits.length) * wrong
            bend = slope * (1 - wrong)
            for row, one in enumerate(odds):
                sums[row] += np.bincount(gate, slope * one, GATES)
            for row, (a, b) in enumerate(pairs, n):
                sums[row] += np.bincount(gate, bend * odds[a] * odds[b], GATES)
        yield pa.RecordBatch.from_arrays([pa.array(range(sums.size)), pa.array(sums.ravel())], ["cell", "value"])

    found = words.mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    sums = np.zeros((n + len(pairs)) * GATES)
    for row in found:
        sums[row.cell] = row.value
    sums = sums.reshape(-1, GATES).T
    bend = np.zeros((GATES, n, n))
    for column, (a, b) in enumerate(pairs, n):
        bend[:, a, b] = bend[:, b, a] = sums[:, column]
    # Predictors that always agree share a correction, and gates without words stay as they are.
    bend += (1 + 0.01 * np.trace(bend, axis1=1, axis2=2))[:, None, None] * np.eye(n)
    step = np.linalg.solve(bend, sums[:, :n, None])[:, :, 0]
    return np.round(weights + np.clip(step, -0.5, 0.5), 6)


def _used_before(tokens: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """For each word of each text, its share of the words before it in that text."""
    text = np.repeat(np.arange(len(n_tokens)), n_tokens)
    order = np.lexsort((tokens, text))
    new = np.flatnonzero(np.diff(text[order], prepend=-1) | np.diff(tokens[order], prepend=-1))
    times = np.empty(len(tokens))
    times[order] = np.arange(len(tokens)) - np.repeat(new, np.diff(new, append=len(tokens)))
    return times / np.maximum(np.arange(len(tokens)) - (np.cumsum(n_tokens) - n_tokens)[text], 1)


def log_likelihood(
    tokens: np.ndarray, n_tokens: np.ndarray, start: np.ndarray, n_bits: np.ndarray, odds: np.ndarray, gate: np.ndarray, usual: np.ndarray, languages: np.ndarray
) -> np.ndarray:
    """log10 probability of each text, from the mixed log odds of the bits of its words.

    ``tokens`` are the texts' words one after another, as numbers of distinct words, of which each
    has ``n_bits`` bits from ``start`` on. ``usual`` has the share of each word
    in each language (0 for rare words) and ``languages`` the share of each language. What a text has shown of its language
    so far makes a second guess at each word, and the words it has used make a third. The guesses are weighted by how well
    they did in this text.
    """
    n_texts, first = len(n_tokens), np.cumsum(n_tokens) - n_tokens
    factor, trust = np.ones(n_texts * GATES, np.float32), np.full(n_texts * GATES, REFINE_PRIOR)
    belief, weight = np.tile(np.log(languages), (n_texts, 1)), np.tile([2.0, 2.0, 0.2], (n_texts, 1))
    used, every_word = _used_before(tokens, n_tokens), np.arange(len(tokens))
    total, begin = np.zeros(n_texts), 0
    while len(live := np.flatnonzero(n_tokens > begin)):
        step = min(max(begin, 8), REFINE_WORDS)
        n = np.minimum(n_tokens[live] - begin, step)
        place, text = ragged(every_word, first[live] + begin, n), np.repeat(np.arange(len(live)), n)
        words = tokens[place]
        begin += step
        length = n_bits[words]
        at = np.repeat(start[words] - np.cumsum(length) + length, length)
        at += np.arange(len(at))
        cell, known = np.repeat(text * GATES, length) + gate[at], odds[at]
        own = (live[:, None] * GATES + np.arange(GATES)).ravel()
        miss = np.exp(-factor[own][cell] * known)  # in range: tables and factors are bounded
        by_letters = -np.add.reduceat(np.log(1 + miss), np.cumsum(length) - length, dtype=np.float64)
        slope = miss / (1 + miss) * known
        trust[own] += np.bincount(cell, slope * known / (1 + miss), len(own))
        factor[own] = np.clip(factor[own] + np.bincount(cell, slope, len(own)) / trust[own], 0.2, 3)

        language = np.exp(belief[live] - belief[live].max(axis=1, keepdims=True))
        language /= language.sum(axis=1, keepdims=True)
        by_language = (usual[words] * language[text]).sum(axis=1)
        share = weight[live] / weight[live].sum(axis=1, keepdims=True)
        with np.errstate(divide="ignore"):
            guesses = np.log(share[text]) + np.stack([by_letters, np.log(by_language), np.log(used[place])], axis=1)
        guess = np.logaddexp.reduce(guesses, axis=1)
        total[live] += np.bincount(text, guess, len(live))
        for one in range(guesses.shape[1]):
            weight[live, one] += np.bincount(text, np.exp(guesses[:, one] - guess), len(live))
        frequent = usual[words, 0] > 0
        for one in range(len(languages)):
            belief[live, one] += np.bincount(text[frequent], np.log(usual[words[frequent], one]), len(live))
    return total / np.log(10)


@dataclass
class Model:
    """What scoring needs in every task; its size doesn't depend on the corpus."""

    code: np.ndarray
    code_length: np.ndarray
    odds: np.ndarray
    gates: np.ndarray
    weights: np.ndarray
    top: dict[bytes, int]  # frequent words with their row in the next two
    times: np.ndarray
    usual: np.ndarray
    languages: np.ndarray
    tokens: int
    words: int


def _tokens(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words, the texts' words one after another as numbers, each text with END, and each text's length."""
    words: list[bytes] = []
    sizes = []
    for text in texts:
        found = text.encode("utf-8", "replace").translate(LOWER).split()
        found.append(END)
        words += found
        sizes.append(len(found))
    number = dict(zip(dict.fromkeys(words), count()))
    return list(number), np.fromiter(map(number.__getitem__, words), np.int64, len(words)), np.array(sizes, np.int64)


def _word_counts(docs: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                own = batch.filter(pa.compute.equal(batch["lang"], lang))
                for texts in text_slices([own["text"]]):
                    words, tokens, _ = _tokens(texts)
                    columns = [pa.array([lang] * len(words)), pa.array(words, pa.binary()), pa.array(np.bincount(tokens))]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])

    texts = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), "text")
    return texts.mapInArrow(read, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _context_table(words: DataFrame, code: np.ndarray, code_length: np.ndarray) -> np.ndarray:
    """How often each bit followed each context, over all words of the corpus, in steps of `COUNTS`."""
    size = 1 << TABLE_LOG

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(ORDERS), 2, size))
        for batch in batches:
            bits = spell(batch["word"].to_pylist(), code, code_length)
            n = np.repeat(batch["n"].to_numpy().astype(np.float64), bits.length)
            for order, slots in enumerate(bits.slots):
                np.add.at(sums[order].reshape(-1), slots + bits.value * size, n)
        for part, some in enumerate(sums.reshape(-1, size)):
            used = np.flatnonzero(some)
            yield pa.RecordBatch.from_arrays([pa.array(used + part * size), pa.array(some[used])], ["slot", "n"])

    counted = words.mapInArrow(add, "slot long, n double").groupBy("slot").agg(F.sum("n").alias("n"))
    steps = F.least(F.round(8 * F.log2(F.col("n") + 1)), F.lit(255)).alias("value")
    parts_log = (2 * len(ORDERS) - 1).bit_length()
    table = gathered_table(counted.select("slot", steps), TABLE_LOG + parts_log)
    return table[: 2 * len(ORDERS) * size].reshape(len(ORDERS), 2, size)


def fit(docs: DataFrame) -> tuple[Model, DataFrame]:
    """The model of the texts in ``docs`` (text, lang), and the stored counts (word, n) of all their words."""
    spark = docs.sparkSession
    ship_package()
    folder = fresh_run_dir(spark, "language-model")
    _word_counts(docs).write.parquet(f"{folder}/by-language")
    by_language = spark.read.parquet(f"{folder}/by-language")
    by_language.groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    n_tokens, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    top = words.orderBy(F.desc("n"), "word").limit(TOP_WORDS).collect()
    row_of = {bytes(row.word): at for at, row in enumerate(top)}
    times = np.array([row.n for row in top], np.float64)
    largest = by_language.groupBy("lang").agg(F.sum("n").alias("size")).orderBy(F.desc("size"), "lang").limit(LANGUAGES).collect()
    usual = np.zeros((len(top), max(len(largest), 1)))
    column_of = {row.lang: at for at, row in enumerate(largest)}
    frequent = F.broadcast(spark.createDataFrame([(row.word,) for row in top], "word binary"))
    shares = by_language.join(frequent, "word").where(F.col("lang").isin(list(column_of)))
    for row in shares.toLocalIterator():  # at most TOP_WORDS x LANGUAGES
        usual[row_of[bytes(row.word)], column_of[row.lang]] = row.n
    sizes = np.array([row["size"] for row in largest] or [1.0], np.float64)
    usual = 0.95 * usual / sizes + 0.05 * times[:, None] / max(n_tokens, 1)

    code, code_length = huffman([n + 1 for n in _letter_counts(words)])
    table = _context_table(words, code, code_length)

    weights = np.tile(FIRST_WEIGHTS, (GATES, 1))
    for _ in range(WEIGHT_STEPS):
        weights = correct_weights(words, weights, code, code_length, table)
    return Model(code, code_length, *odds_tables(table), weights, row_of, times, usual, sizes / sizes.sum(), n_tokens, n_words), words


def _mixed(words: list[bytes], model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each word's bits start and how many it has, and for each bit its mixed log odds and gate."""
    parts = []
    for start in range(0, len(words), WORDS_PER_STEP):
        bits = spell(words[start : start + WORDS_PER_STEP], model.code, model.code_length)
        odds = [model.odds[order][slots] for order, slots in enumerate(bits.slots)]
        longest = model.gates[bits.slots[-1]]
        gate = np.where(longest > 0, longest, np.sum([one != 0 for one in odds], axis=0, dtype=np.int8))
        weights = (model.weights.T / 16).astype(np.float32)
        mixed = sum(weights[order][gate] * one for order, one in enumerate(odds))
        parts.append((bits.length, np.where(bits.value, mixed, -mixed), gate))
    n_bits, odds, gate = map(np.concatenate, zip(*parts))
    return np.cumsum(n_bits) - n_bits, n_bits, odds, gate


def _score(texts: list[str], model: Model) -> dict[str, pa.Array]:
    words, tokens, n_tokens = _tokens(texts)
    row = np.fromiter(map(model.top.get, words, repeat(-1)), np.int64, len(words))
    usual = np.vstack([model.usual, np.zeros((1, model.usual.shape[1]))])[row]
    mixed, score = _mixed(words, model), np.empty(len(texts))
    ends = np.cumsum(n_tokens)
    for some in np.array_split(np.argsort(n_tokens), -(-len(texts) // TEXTS_PER_STEP)):
        own = ragged(tokens, ends[some] - n_tokens[some], n_tokens[some])
        score[some] = log_likelihood(own, n_tokens[some], *mixed, usual, model.languages)

    text, frequent = np.repeat(np.arange(len(texts)), n_tokens), row[tokens] >= 0
    logs = np.log10(np.append(model.times, 0) + 1)[row[tokens]]
    code, n = np.unique(text[~frequent] * len(words) + tokens[~frequent], return_counts=True)
    rare = pa.StructArray.from_arrays([pa.array([words[i] for i in (code % len(words)).tolist()], pa.binary()), pa.array(n)], ["word", "n"])
    ends = np.searchsorted(code // len(words), np.arange(len(texts) + 1)).astype(np.int32)
    return {
        "n_tokens": pa.array(n_tokens),
        "frequent": pa.array(np.bincount(text, frequent, len(texts)).astype(np.int64)),
        "logs": pa.array(np.bincount(text, logs, len(texts))),
        "score": pa.array(score),
        "rare": pa.ListArray.from_arrays(pa.array(ends), rare),
    }


def score_texts(docs: DataFrame, model: Model, words: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), with how likely the text is by the model and by word frequencies.

    Texts are lower-cased (A-Z); their tokens are words between ASCII white space and one end, so null and empty texts have
    one token. ``score`` is the log10 probability of these tokens by the model. ``base_score`` is the sum of
    log10((c + 1) / (N + V + 1)) over the tokens: c counts the token in the corpus, N all tokens and V distinct ones.
    ``n_known`` counts tokens that the corpus has, ``train_tokens`` is N. Without a corpus every token is unknown.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices([batch["text"]], CHARS_PER_SCORE):
                ids = {name: batch[name].slice(at, len(texts)) for name in ("doc_id", "row")}
                at += len(texts)
                yield pa.RecordBatch.from_pydict(ids | _score(texts, sent.value))

    facts = "n_tokens long, frequent long, logs double, score double, rare array<struct<word: binary, n: long>>"
    folder = fresh_run_dir(spark, "likelihoods")
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    numbered.mapInArrow(read, f"doc_id {kind}, row long, {facts}").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    # The counts of rare words are too many to send to every task, so each text's rare words meet them in a join.
    rare = texts.select("row", F.inline("rare")).join(words.withColumnRenamed("n", "c"), "word").groupBy("row")
    rare = rare.agg(F.sum("n").alias("known"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("rare_logs"))
    new = F.log10(F.lit(float(model.tokens + model.words + 1)))
    return texts.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("frequent") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * new).alias("base_score"),
        "score",
    )
