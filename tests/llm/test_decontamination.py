"""Benchmark items made up for the test, found in texts as they are and with other values."""

from lendflow.llm.decontamination import contaminated, without_benchmark

ITEM = "In the morning Anna buys 12 apples for 3 dollars, then Anna walks 5 km home and eats 12 apples with a friend."
OTHER = "In the morning Bruno buys 20 apples for 4 dollars, then Bruno walks 9 miles home and eats 20 apples with a friend."
MIXED = "In the morning Bruno buys 20 apples for 4 dollars, then Clara walks 9 km home and eats 31 apples with a friend."
PLAIN = "A ship sails past the old harbour while seven quiet people watch the grey water from a wooden bench."


def found(spark, docs, *texts):
    benchmark = spark.createDataFrame([(1, ITEM), (2, PLAIN), (3, "too short"), (4, None)], "item_id int, text string")
    return {(r.doc_id, r.item_id, r.exact) for r in contaminated(docs(*texts), benchmark).collect()}


def test_copies_with_and_without_new_values(spark, docs):
    before = "Some words stand in front of it. "
    texts = [before + ITEM + " And after.", before + OTHER, before + PLAIN.upper(), PLAIN.replace(" ", "  "), before, "", None]
    assert found(spark, docs, *texts) == {(0, 1, True), (1, 1, False), (2, 2, True), (3, 2, True)}


def test_values_must_be_replaced_alike(spark, docs):
    assert found(spark, docs, MIXED) == set()


def test_each_copy_has_its_own_values(spark, docs):
    third = OTHER.replace("Bruno", "Clara").replace("20", "7").replace("9 miles", "2 km")
    longer = [text.replace("walks", "slowly walks") for text in (OTHER, third)]
    assert found(spark, docs, f"{OTHER} {third}", " ".join(longer), f"{MIXED} {MIXED}") == {(0, 1, False), (1, 1, False)}


FIRST = "Anna buys 12 apples for 3 dollars. Anna eats 5 of them. How many of the apples does Anna have left now?"
QUESTION = "Which river flows through Vienna and Budapest before the Black Sea?"


def test_names_count_wherever_they_stand(spark, docs):
    benchmark = spark.createDataFrame([(1, FIRST), (2, QUESTION)], "item_id int, text string")
    texts = [FIRST.replace("Anna", "Bruno"), f"plain {QUESTION}", FIRST.upper(), f"Seen: {QUESTION.lower()}"]
    rows = contaminated(docs(*texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.exact) for r in rows} == {(0, 1, False), (1, 2, True), (2, 1, True), (3, 2, True)}


def test_short_items_and_items_full_of_numbers(spark, docs):
    items = [(1, "Sort these numbers: 5 3 9 1 7 2 8 4"), (2, "Who wrote Hamlet?"), (3, "What is 12 times 7?")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    texts = [f"Task 4. {text} Answer below." for _, text in items] + ["who wrote hamlet", "Sort these numbers: 5 3 9 1 7 2 8 6", "1 2 3 4"]
    rows = contaminated(docs(*texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.exact) for r in rows} == {(0, 1, True), (1, 2, True), (2, 3, True), (3, 2, True)}


def test_short_overlaps_and_short_texts_are_clean(spark, docs):
    assert found(spark, docs, "A ship sails past the old harbour while seven birds sing.", "too short", "1 2 3 4 5 6 7 8 9 10 11") == set()


def test_filter_keeps_columns_and_rows_without_id(spark, docs):
    benchmark = spark.createDataFrame([(1, PLAIN)], "item_id int, text string")
    df = docs(PLAIN, "clean").union(spark.createDataFrame([(None, PLAIN, None, None, None)], docs("").schema))
    kept = without_benchmark(df.union(df), benchmark)
    assert kept.columns == df.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "None", "None"]
    assert without_benchmark(df, benchmark.limit(0)).count() == 3
    assert contaminated(df.limit(0), benchmark).count() == 0
