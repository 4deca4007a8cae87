"""Near-duplicate groups compared with all pairs, on texts made up for the test."""

import random
import re

import pytest

from lendflow.llm import near_duplicates as nd
from lendflow.llm.components import connected_components


def shingles(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def groups_of_all_pairs(texts):
    sets = [shingles(text) for text in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if sets[a] and 100 * shared >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    return {i: (len(sets[i]), group.index(group[i])) for i in range(len(sets))}


def families(n_families, copies, seed):
    """Copies of made-up texts with a few words changed, around the threshold, and a passage that many texts share."""
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = pick.choices(vocabulary, k=30)
    texts = []
    for _ in range(n_families):
        base = pick.choices(vocabulary, k=pick.randrange(6, 150))
        for _ in range(copies):
            words = list(base)
            for _ in range(pick.randrange(0, 1 + len(base) // 25)):
                words[pick.randrange(len(words))] = pick.choice(vocabulary)
            texts.append(" ".join(words + passage if pick.random() < 0.3 else words))
    pick.shuffle(texts)
    return texts


ODD = ["", None, "one", "One", "one two", "two one", " \t\n", "a b c d e", "A  b\tc d e", "a b c d f", "É b c d e", "é b c d e"]


@pytest.mark.parametrize("group_shingles", [nd.GROUP_SHINGLES, 150])
def test_groups_equal_all_pairs(docs, monkeypatch, group_shingles):
    monkeypatch.setattr(nd, "GROUP_SHINGLES", group_shingles)
    monkeypatch.setattr(nd, "BIN_SHINGLES", group_shingles)
    monkeypatch.setattr(nd, "SHARED_SETS", 3)
    texts = ODD + families(8, 12, seed=1) + ["long " * 20_000]
    rows = nd.near_duplicates(docs(*texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == groups_of_all_pairs(texts)


def test_repeated_rows_in_large_clusters(docs, monkeypatch):
    monkeypatch.setattr(nd, "GROUP_SHINGLES", 150)
    monkeypatch.setattr(nd, "BIN_SHINGLES", 150)
    texts = families(6, 8, seed=3)
    once = docs(*texts)
    rows = nd.near_duplicates(once.union(once).union(once).union(once).union(once)).collect()
    assert len(rows) == 5 * len(texts)
    assert {(r.doc_id, r.component_id) for r in rows} == {(i, group) for i, (_, group) in groups_of_all_pairs(texts).items()}


def test_no_documents_and_repeated_rows(docs):
    assert nd.near_duplicates(docs("a").limit(0)).count() == 0
    twice = docs("one two three four five six").union(docs("one two three four five six"))
    assert [(r.doc_id, r.component_id) for r in nd.near_duplicates(twice).collect()] == [(0, 0), (0, 0)]


def test_components_of_chains_rings_and_loops(spark):
    pick = random.Random(2)
    chain = [(i, i + 1) for i in range(100, 160)]
    pick.shuffle(chain)
    edges = chain + [(1, 2), (2, 3), (3, 1), (7, 7), (9, 8), (8, 9), (None, 4)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {1: 1, 2: 1, 3: 1, 8: 8, 9: 8}
