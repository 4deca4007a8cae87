"""Benchmark decontamination by templates, which also finds questions with changed numbers, names and units.

Numbers, names and units become typed placeholders. Windows of words from documents and benchmark items are joined by
hash, a placeholder standing for "the first, second, ... value of this kind in the window". A copy with other values is
a copy only if each value of the item is replaced by one value throughout, and no two by the same. Windows are also
joined by their literal words in lower case, so that a verbatim copy is found whatever passes for a name in it.

Everything is DataFrame work; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 8
#: Windows of an item that must be found in a document: six windows cover 13 words. Shorter items need all of theirs.
FOUND_WINDOWS = 6
#: Windows with more values than this have no template.
MOST_VALUES = WINDOW // 2
#: Items of fewer words, such as "Thank you", are found in any text and say nothing about where it comes from.
SHORTEST_ITEM = 3
#: Up to so many benchmark windows are sent to every executor; more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000
#: Slots of the table of openings, at most. Beyond about as many openings it lets more windows through, but loses none.
MOST_SLOTS = 1 << 18

#: Any capitalised word, at the start of a sentence too: what stands before a word doesn't change its window.
NAME = r"(\p{Lu}(?<![\p{L}\p{N}]\p{Lu})\p{Ll}+)"
UNITS = (
    "mm cm m km in ft yd mi g kg mg lb lbs oz t ml cl l gal s sec min h hr hrs day days week weeks month months year "
    "years hour hours minute minutes second seconds meter meters metre metres kilometer kilometers mile miles foot feet "
    "inch inches gram grams kilogram kilograms pound pounds liter liters litre litres dollar dollars euro euros cent "
    "cents percent degrees kmh mph"
).split()
#: In capitals only right behind the number: "5KM", but not "5 In".
UNIT = rf"(\p{{N}})(?: (?=\p{{Ll}}))?((?i:{'|'.join(UNITS)}))(?![\p{{L}}\p{{N}}])"
#: Signs that mark names and units; like digits they sort before ":", and letters after it.
NAME_SIGN, UNIT_SIGN = "\x01", "\x02"


def words(text: Column) -> Column:
    """Lower-case words without signs between them; names and units carry a mark in front."""
    units = F.when(text.rlike(r"\p{N}"), F.regexp_replace(text, UNIT, f"$1 {UNIT_SIGN}$2")).otherwise(text)
    marked = F.regexp_replace(units, NAME, f"{NAME_SIGN}$1")
    return F.array_remove(F.split(F.lower(marked), rf"[^\p{{L}}\p{{N}}{NAME_SIGN}{UNIT_SIGN}]+"), "")


def _is_value(word: Column) -> Column:
    return word < ":"


def _kind(word: Column) -> Column:
    """A sign that no word holds, for each kind of value."""
    return F.when(word.startswith(NAME_SIGN) | word.startswith(UNIT_SIGN), F.substring(word, 1, 1)).otherwise("#")


def _unmarked(word: Column) -> Column:
    return F.transform(word, lambda w: F.ltrim(w, F.lit(NAME_SIGN + UNIT_SIGN)))


def _kinds(word: Column) -> Column:
    return F.transform(word, lambda w: F.when(_is_value(w), _kind(w)).otherwise(w))


def _opening(word: Column, at: Column) -> Column:
    """A slot for the first words of a window; the shortest item has as many."""
    return F.pmod(F.xxhash64(F.slice(word, at + 1, SHORTEST_ITEM)), F.lit(MOST_SLOTS)).cast("int")


def benchmark_openings(benchmark: DataFrame) -> bytes:
    """A table with 1 in the slot of each opening in ``benchmark``, by literal words and by kinds of values.

    Its length is a power of two that leaves most slots empty, up to MOST_SLOTS.
    """

    def slots(word: Column) -> Column:
        return F.transform(_starts(word, SHORTEST_ITEM), lambda at: _opening(word, at))

    word = benchmark.select(words(F.col("text")).alias("word"))
    both = word.select(F.explode(F.concat(slots(_unmarked(F.col("word"))), slots(_kinds(F.col("word"))))).alias("slot"))
    taken = [row.slot for row in both.distinct().collect()]
    table = bytearray(min(MOST_SLOTS, 1 << (16 * len(taken)).bit_length()))
    for slot in taken:
        table[slot % len(table)] = 1
    return bytes(table)


def _opened(word: Column, openings: bytes) -> Column:
    """Where windows start that open like one of the benchmark's."""

    def known(at: Column) -> Column:
        return F.substring(F.lit(openings), _opening(word, at) % len(openings) + 1, F.lit(1)) == F.lit(b"\1")

    return F.filter(_starts(word, SHORTEST_ITEM), known)


def text_windows(text: Column, short: Iterable[int] = (), openings: bytes | None = None) -> Column:
    """All windows of a text as array of (hash, at: number of the first word, values).

    Each window is there by its literal words, with null as values. One with values is there by its template too, with
    what stands behind the placeholders. Texts with fewer words than a window, and null, have none. ``short`` names further
    widths of windows, which are there by their literal words only. With ``openings``, only windows that open like one of
    the benchmark's are there: most texts have few, so most windows are never built.
    """
    forms = F.transform(
        F.array(words(text)),
        lambda word: F.struct(word.alias("marked"), _unmarked(word).alias("literal"), _kinds(word).alias("kinds")),
    )

    def starts(word: Column) -> Column:
        if openings is None:
            literal = template = _starts(word["marked"], min([WINDOW, *short]))
        else:
            literal, template = _opened(word["literal"], openings), _opened(word["kinds"], openings)
        return F.struct(word.alias("word"), literal.alias("literal"), template.alias("template"))

    def windows(one: Column) -> Column:
        literal = [_literal(one["word"]["literal"], one["literal"], width) for width in (WINDOW, *short)]
        return F.concat(*literal, _templates(one["word"]["marked"], one["template"]))

    return F.transform(F.transform(forms, starts), windows)[0]


def _starts(word: Column, width: int) -> Column:
    return F.when(F.size(word) >= width, F.sequence(F.lit(0), F.size(word) - width)).otherwise(F.array().cast("array<int>"))


def _whole(word: Column, starts: Column, width: int) -> Column:
    """The starts that have a window's words behind them."""
    return F.filter(starts, lambda at: at <= F.size(word) - width)


def _literal(word: Column, starts: Column, width: int) -> Column:
    return F.transform(
        _whole(word, starts, width),
        lambda at: F.struct(
            F.xxhash64(F.slice(word, at + 1, width)).alias("hash"),
            at.alias("at"),
            F.lit(None).cast("array<string>").alias("values"),
        ),
    )


def _templates(word: Column, starts: Column) -> Column:
    def template(window: Column) -> Column:
        return F.transform(
            window, lambda w: F.when(_is_value(w), F.concat(_kind(w), F.array_position(window, w))).otherwise(w)
        )

    each = F.transform(
        _whole(word, starts, WINDOW),
        lambda at: F.struct(
            at.alias("at"),
            F.slice(word, at + 1, WINDOW).alias("words"),
            F.filter(F.slice(word, at + 1, WINDOW), _is_value).alias("values"),
        ),
    )
    return F.transform(
        F.filter(each, lambda w: F.size(w["values"]).between(1, MOST_VALUES)),
        lambda w: F.struct(F.xxhash64(template(w["words"])).alias("hash"), w["at"].alias("at"), w["values"].alias("values")),
    )


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """item_id, n_words, at, hash, item_values, few, n_windows, n_templates for ``benchmark`` (item_id, text).

    An item shorter than a window is one window of its own width. Windows of which more than half are placeholders would
    fit too much as templates: they are there by their literal words only, ``few`` is false, and n_templates leaves them out.
    """
    word = words(F.col("text"))
    whole = F.struct(
        F.xxhash64(_unmarked(word)).alias("hash"), F.lit(0).alias("at"), F.lit(None).cast("array<string>").alias("values")
    )
    windows = F.when(F.size(word) < WINDOW, F.array(whole)).otherwise(text_windows(F.col("text")))
    spread = benchmark.where(F.size(word) >= SHORTEST_ITEM).select(
        "item_id",
        F.size(word).alias("n_words"),
        F.transform(F.array(word), _few_values)[0].alias("few"),
        F.explode(windows).alias("window"),
    )
    every = spread.select(
        "item_id",
        "n_words",
        "window.at",
        "window.hash",
        F.col("window.values").alias("item_values"),
        F.coalesce(F.get("few", F.col("window.at")), F.lit(False)).alias("few"),
    )
    sizes = every.groupBy("item_id").agg(
        F.count_distinct("at").alias("n_windows"), F.count_distinct(F.when(F.col("few"), F.col("at"))).alias("n_templates")
    )
    return every.join(sizes, "item_id")


def _few_values(word: Column) -> Column:
    """For each window, whether no more than half of it are values."""
    return F.transform(
        _starts(word, WINDOW), lambda at: F.size(F.filter(F.slice(word, at + 1, WINDOW), _is_value)) <= MOST_VALUES
    )


def _occurrences(shift: Column, words: Column) -> Column:
    """The groups of matches that may be one copy of an item, each match being ``shift`` words further on than in the item.

    In an unbroken copy all shifts are equal. Words added or left out change them, but by less than half the item, which
    two copies never do. A copy with longer passages in between is only seen in the document as a whole.
    """
    half = F.ceil(words / 2)
    groups = [shift, F.floor(shift / half), F.floor(shift / half + 0.5), F.lit(0)]
    return F.array(*[F.struct(F.lit(i).alias("kind"), group.cast("long").alias("at")) for i, group in enumerate(groups)])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, found_windows, n_windows, exact.

    Values must be replaced alike within one copy; several copies in a document may have different values. ``exact`` is
    false where only a copy with other values was found. Documents without a doc_id are left out, and repeated rows count
    as one document.
    """
    items = benchmark_windows(benchmark)
    short = F.collect_set(F.when(F.col("n_words") < WINDOW, F.col("n_words"))).alias("short")
    sizes = items.agg(F.count("*").alias("windows"), short).first()
    if sizes["windows"] <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    openings = benchmark_openings(benchmark)
    windows = F.explode(text_windows(F.col("text"), sorted(sizes["short"]), openings)).alias("window")
    matches = (
        docs.where("doc_id is not null")
        .select("doc_id", windows)
        .select("doc_id", F.col("window.at").alias("place"), "window.hash", "window.values")
        .join(items, "hash")
        .withColumn("shift", F.col("place") - F.col("at"))
        .repartition("doc_id", "item_id")
    )
    # Where a window fits several places, the one in line with most other windows counts.
    in_line = F.count("*").over(Window.partitionBy("doc_id", "item_id", "shift"))
    has_values = F.col("values").isNotNull()
    found = (
        matches.withColumn("in_line", in_line)
        .withColumn("occurrence", F.explode(_occurrences(F.col("shift"), F.col("n_words"))))
        .groupBy("doc_id", "item_id", "occurrence", "at")
        .agg(
            F.max(F.col("values").isNull()).alias("same"),
            F.max_by(F.struct("values", "item_values"), F.struct("in_line", -F.col("shift"), has_values)).alias("by"),
            F.first("few").alias("few"),
            F.first("n_windows").alias("n_windows"),
            F.first("n_templates").alias("n_templates"),
        )
    )
    replaced = F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("by.item_values", "by.values"))))
    by_occurrence = found.groupBy("doc_id", "item_id", "occurrence").agg(
        F.count("*").alias("found_windows"),
        F.count_if("same").alias("same_windows"),
        F.count_if("few").alias("found_templates"),
        F.first("n_windows").alias("n_windows"),
        F.first("n_templates").alias("n_templates"),
        replaced.alias("replaced"),
    )
    one_to_one = (F.size("replaced") == F.size(F.array_distinct("replaced.item_values"))) & (
        F.size("replaced") == F.size(F.array_distinct("replaced.values"))
    )
    verbatim = F.col("same_windows") >= F.least("n_windows", F.lit(FOUND_WINDOWS))
    by_template = F.col("found_templates") >= F.least("n_templates", F.lit(FOUND_WINDOWS))
    copies = by_occurrence.where(verbatim | ((F.col("n_templates") > 0) & by_template & one_to_one))
    return copies.groupBy("doc_id", "item_id").agg(
        F.max("found_windows").alias("found_windows"),
        F.first("n_windows").alias("n_windows"),
        F.max(verbatim).alias("exact"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; documents without a doc_id stay."""
    return docs.join(contaminated(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
