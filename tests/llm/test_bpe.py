"""Encoding and decoding compared with the tokenizers library, on texts made up for the test."""

import os
import random

from tokenizers import Tokenizer

from lendflow.llm import bpe, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "\n\n  a", "it's  'twas 12³ ½ x_y", "naïve ÉTÉ 東京 🙂", "a" * 5000, "<|endoftext|> x<|endoftext|>", "\x1c \x85　b", " " * 300]


def random_texts(n):
    pick = random.Random(3)
    letters = [" ", "\n", "a", "th", "'s", "1", "²", "!", "é", "ß", "東", "_", "\x1f", " ", "<|endoftext|>"]
    return ["".join(pick.choices(letters, k=pick.randrange(40))) for _ in range(n)]


def test_ids_and_text_equal_the_library(spark, docs):
    library = Tokenizer.from_file(PATH)
    texts = ODD + random_texts(300)
    rows = {r.doc_id: r for r in bpe.encode_documents(docs(*texts, None), PATH).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text, add_special_tokens=False).ids
        assert rows[i].ids == ids
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False) == text
    assert (rows[len(texts)].ids, rows[len(texts)].decoded) == ([], "")


def test_long_and_short_words_merge_alike():
    codec = bpe.vocabulary(open(PATH, encoding="utf-8").read())
    pick = random.Random(5)
    for _ in range(200):
        word = "".join(pick.choices("abehnorst", k=pick.randrange(2, 60)))
        ids, _ = codec.encode([word])
        assert codec.merge_long([int(codec.byte_id[b]) for b in word.encode()]) == ids.tolist()


def test_decoding_ids_that_are_no_text(spark):
    library = Tokenizer.from_file(PATH)
    lists = [[220, 222, 30000], [50256], [], [127, 127, 97]]
    df = spark.createDataFrame([(i, ids) for i, ids in enumerate(lists)] + [(9, None)], "k int, ids array<int>")
    got = {r.k: r.text for r in df.select("k", bpe.decode(spark, "ids", PATH).alias("text")).collect()}
    assert got == {i: library.decode(ids, skip_special_tokens=False) for i, ids in enumerate(lists)} | {9: ""}


def test_no_documents_and_repeated_rows(docs):
    assert bpe.encode_documents(docs("a").limit(0), PATH).count() == 0
    twice = docs("one text").union(docs("one text"))
    assert bpe.encode_documents(twice, PATH).count() == 2


def test_histogram_answers_every_limit(spark, docs):
    texts = ["", None, "one", "one two", "one two three", "one two three", "a b c d e f g h " * 200, "x" * 300_000]
    lengths = [r.n_tokens for r in token_counts.count_tokens(docs(*texts), PATH).collect()]
    library = Tokenizer.from_file(PATH)
    assert lengths == [len(library.encode(text or "", add_special_tokens=False).ids) for text in texts]
    histogram = token_counts.token_counts(docs(*texts), PATH).cache()
    for row in histogram.collect():
        limit = row.n_tokens
        assert row.truncated_total == sum(min(n, limit) for n in lengths)
        assert row.docs_longer == sum(n > limit for n in lengths)
        assert row.total_tokens == sum(lengths)
    limits = [0, 1, 2, 3, 100, 10**6]
    got = {r.limit: r.truncated_total for r in token_counts.totals_at(histogram, limits).collect()}
    assert got == {limit: sum(min(n, limit) for n in lengths) for limit in limits}
    for share in (0.1, 0.5, 0.75, 1.0):
        want = min(n for n in lengths if sum(m <= n for m in lengths) >= share * len(lengths))
        assert token_counts.length_quantile(histogram, share).first().n_tokens == want
    assert token_counts.token_counts(docs("a").limit(0), PATH).count() == 0
