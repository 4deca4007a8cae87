"""Collocations: phrases whose words stand together far more often than their parts would by chance.

Phrases are counted length by length. A phrase can only be frequent if the two phrases one word shorter inside it are, so
each pass over the texts leaves out what the pass before it ruled out. In a pass, words (or frequent phrases) are numbered by
frequency and each pair of neighbours is a cell of a grid, which is cut into tiles: tiles near the corner of frequent words
are dense and counted by direct address, all others as sorted coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lendflow.llm.common import gathered_table, join_unique, ship_package, text_slices
from lendflow.settings import fresh_run_dir

TILE_LOG = 9
#: Slots that tell which phrases may be frequent. Two phrases in one slot cost time, not results.
SLOTS_LOG = 24
#: A word's hash is turned by so many bits for every word before it in the phrase.
TURN = 19
CHARS_PER_COUNT = 1_500_000
BREAK = b"."
#: A-Z become lower case, and everything that ends a piece becomes BREAK, which no word can hold.
LETTERS = bytes(ord(BREAK) if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def tile_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs (left, right) with their counts, and for each position the number of its pair.

    The numbers should be ranks by frequency, so that frequent pairs share tiles.
    """
    side, mask = 1 << TILE_LOG, (1 << TILE_LOG) - 1
    across = (int(right.max(initial=0)) >> TILE_LOG) + 1
    tile = (left >> TILE_LOG) * across + (right >> TILE_LOG)
    dense = np.bincount(tile, minlength=1) >= side * side // 8
    pair_of = np.empty(len(left), np.int64)
    codes, counts, known = [], [], 0
    for one in np.flatnonzero(dense):
        inside = np.flatnonzero(tile == one)
        cell = (left[inside] & mask) << TILE_LOG | right[inside] & mask
        cells = np.bincount(cell, minlength=side * side)
        used = np.flatnonzero(cells)
        pair_of[inside] = known + (np.cumsum(cells > 0) - 1)[cell]
        codes.append(((one // across << TILE_LOG) + (used >> TILE_LOG)) << 32 | (one % across << TILE_LOG) + (used & mask))
        counts.append(cells[used])
        known += len(used)
    rest = np.flatnonzero(~dense[tile])
    sparse, number, n = np.unique(left[rest] << 32 | right[rest], return_inverse=True, return_counts=True)
    pair_of[rest] = known + number
    code = np.concatenate([*codes, sparse])
    return code >> 32, code & 0xFFFFFFFF, np.concatenate([*counts, n]), pair_of


def _by_frequency(unit_at: np.ndarray, n_units: int) -> tuple[np.ndarray, np.ndarray]:
    """The units that occur, most frequent first, and the places of ``unit_at`` renumbered in that order."""
    times = np.bincount(unit_at, minlength=n_units)
    order = np.argsort(-times, kind="stable")[: np.count_nonzero(times)]
    rank = np.empty(n_units, np.int64)
    rank[order] = np.arange(len(order))
    return order, rank[unit_at]


def _turned(hashes: np.ndarray, at: int) -> np.ndarray:
    bits = np.uint64(at * TURN % 64)
    return hashes << bits | hashes >> (np.uint64(64) - bits) if bits else hashes


def slot_of(words: int) -> Column:
    """The slot of ``phrase``, of so many words, in ``lang``: its words' hashes, each turned by its place, taken together."""
    turned = []
    for at in range(words):
        one, bits = F.xxhash64("lang", F.split("phrase", " ")[at]), at * TURN % 64
        turned.append(F.shiftleft(one, bits).bitwiseOR(F.shiftrightunsigned(one, 64 - bits)) if bits else one)
    return F.shiftrightunsigned(reduce(Column.bitwiseXOR, turned), 64 - SLOTS_LOG)


def phrase_counts(texts: list[str], seed: int, frequent: list[np.ndarray]) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """Phrases of one word more than ``frequent`` has tables, and how often each occurs in the texts.

    Each table says by slot which phrases of one length may be frequent; only phrases made of those are counted. Returns the
    distinct words, for each place in a phrase the numbers of the words there, and the counts.
    """
    words: list[bytes] = []
    for text in texts:
        words += text.encode("utf-8", "replace").translate(LETTERS).replace(BREAK, b" . ").split()
        words.append(BREAK)
    number = dict(zip(dict.fromkeys(words), count()))
    word_at = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    words.clear()  # the numbers say it all from here on
    order, word_at = _by_frequency(word_at, len(number))
    found = list(number)
    names = [found[i] for i in order.tolist()]
    at = np.flatnonzero(word_at != names.index(BREAK))
    units, unit_at = [np.arange(len(names))], word_at[at]
    if not frequent:
        n = np.bincount(unit_at, minlength=len(names))
        return pa.array(names, pa.binary()), [np.flatnonzero(n)], n[n > 0]
    hashes = np.fromiter(map(xxh64_intdigest, names, repeat(seed)), np.uint64, len(names))
    slots = hashes
    for length, table in enumerate(frequent, 1):
        likely = table[slots >> np.uint64(64 - SLOTS_LOG)][unit_at] > 0
        at, unit_at = at[likely], unit_at[likely]
        # The phrase one word later has to be frequent too, so it is among the places that are left.
        on = np.flatnonzero(np.diff(at) == 1)
        at, unit_at = at[on], unit_at[on]
        order, unit_at = _by_frequency(unit_at, len(slots))
        first, last, n, unit_at = tile_pairs(unit_at, word_at[at + length])
        first = order[first]
        units = [*(words_there[first] for words_there in units), last]
        slots = slots[first] ^ _turned(hashes[last], length)
    return pa.array(names, pa.binary()), units, n


def _counted(docs: DataFrame, frequent: list[np.ndarray]) -> DataFrame:
    """lang, phrase and n of all phrases of one length; see `phrase_counts`."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                seed = xxh64_intdigest(lang.encode("utf-8", "replace"), 42)
                own = batch.filter(pa.compute.equal(batch["lang"], lang))
                for texts in text_slices([own["text"]], CHARS_PER_COUNT):
                    names, units, n = phrase_counts(texts, seed, sent.value)
                    for start in range(0, len(n), 100_000):
                        words = [names.take(pa.array(there[start : start + 100_000])) for there in units]
                        some = pa.compute.binary_join_element_wise(*words, b" ").cast(pa.string())
                        columns = [pa.array([lang] * len(some)), some, pa.array(n[start : start + 100_000], pa.int64())]
                        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    found = texts.mapInArrow(read, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Stored tables: phrases of up to ``longest`` words that occur ``least`` times (lang, words, phrase, n); words per lang."""
    spark: SparkSession = docs.sparkSession
    ship_package()
    folder = fresh_run_dir(spark, "phrases")
    _counted(docs, []).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    frequent, tables = words.where(F.col("n") >= least).withColumn("words", F.lit(1)), []
    last = frequent
    for length in range(2, longest + 1):
        tables.append(gathered_table(last.select(slot_of(length - 1).alias("slot")).distinct().withColumn("value", F.lit(1)), SLOTS_LOG))
        _counted(docs, tables).where(F.col("n") >= least).write.parquet(f"{folder}/phrases-{length}")
        last = spark.read.parquet(f"{folder}/phrases-{length}")
        frequent = frequent.unionByName(last.withColumn("words", F.lit(length)))
    return frequent, words.groupBy("lang").agg(F.sum("n").alias("n"))


def _part(start: str, length: str) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), F.expr(start), F.expr(length)), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    ``docs`` has text and lang (null: ``und``). Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line
    ends; a phrase is 2 to ``longest`` words of one piece that occur together at least ``least`` times. Null and empty
    texts have no words; rows that come twice count twice.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the language; ``score`` is a
    million times a * a / (l * r), rounded down. Phrases inside a longer one that makes up half of their occurrences or
    more are left out. Ties go to the more frequent phrase, then by the phrase's bytes.
    """
    spark = docs.sparkSession
    counts, totals = frequent_phrases(docs, longest, least)
    folder = fresh_run_dir(spark, "collocations")

    known = counts.select("lang", "phrase", "n")
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    cuts = phrases.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)")))
    cuts.withColumns({"left": _part("1", "cut"), "right": _part("cut + 1", "words - cut")}).write.parquet(f"{folder}/cuts")
    cuts = spark.read.parquet(f"{folder}/cuts")
    cuts = join_unique(cuts, known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts.drop("left").write.parquet(f"{folder}/left")
    cuts = spark.read.parquet(f"{folder}/left")
    cuts = join_unique(cuts, known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    a, l, r = (f"cast({name} as decimal(16, 0))" for name in "alr")
    scored = cuts.withColumn("score", F.expr(f"{a} * {a} * 1000000 div ({l} * {r})"))
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    scored = scored.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "weakest.*")

    starts = F.explode(F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> "
                              "array_join(slice(split(phrase, ' '), i, k), ' '))))"))
    inside = phrases.where("words > 2").select("lang", starts.alias("phrase"), F.col("a").alias("longer"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = scored.join(inside, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
