"""The conversation trie compared with one built in plain Python, on chats made up for the test."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from lendflow.llm import conversation_trie as ct

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(rows, turnless=()):
    talks = {conv_id: [] for conv_id in turnless}
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            talks.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {conv_id: tuple(turn[2:] for turn in sorted(talk)) for conv_id, talk in talks.items()}
    members = defaultdict(list)
    for conv_id, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv_id)
    children = Counter(opening[:-1] for opening in members if opening)
    leaves, saved = Counter(), Counter()
    for opening, ids in members.items():
        for depth in range(len(opening) + 1):
            leaves[opening[:depth]] += opening not in children
            saved[opening[:depth]] += (len(ids) - 1) * len(opening[-1][1]) if opening else 0
    nodes = []
    for opening, ids in members.items():
        ends = ",".join(str(conv_id) for conv_id in sorted(ids) if talks[conv_id] == opening)
        parent = min(members[opening[:-1]]) if opening else None
        facts = len(ids), children[opening], leaves[opening], saved[opening], sha256(ends.encode()).hexdigest()
        nodes.append((min(ids), len(opening), parent, *facts))
    return sorted(nodes, key=str)


def chats(seed):
    """Made-up chats of a few words, many of them alike or the start of another; turns are sparse and out of order."""
    pick = random.Random(seed)
    rows = []
    for conv_id in range(-20, 60):
        for turn in range(pick.randrange(0, 9)):
            rows.append((conv_id * 3, turn * 7 - 10, pick.choice(["user", "user", "bot"]), pick.choice(["hi", "hi", "é😀"]), "x"))
    rows += [(500, turn, "user", "hi", "x") for turn in range(60)] + [(501, turn, "user", "hi", "x") for turn in range(45)]
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("blocks", [(ct.BLOCK_LOG, ct.IDS_LOG), (1, 2)])
def test_trie_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(ct, "BLOCK_LOG", blocks[0])
    monkeypatch.setattr(ct, "IDS_LOG", blocks[1])
    odd = [(None, 1, "user", "hi", "x"), (900, None, None, None, None), (900, 3, "user", "hi", "x"), (900, 3, "user", "hi", "x"),
           (901, None, "", "", "x"), (902, 1, "user", "long " * 50_000, "x")]
    rows = chats(1) + odd
    turnless = spark.createDataFrame([(7000,), (7001,), (500,), (None,)], "conv_id long")
    got = ct.conversation_trie(spark.createDataFrame(rows, SCHEMA), turnless).collect()
    assert sorted((tuple(row) for row in got), key=str) == expected(rows, (7000, 7001))


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert ct.conversation_trie(nothing).count() == 0
    only = ct.conversation_trie(nothing, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(row) for row in only] == expected([], (4,))


def test_turns_are_numbered_in_order(spark):
    rows = [(1, turn, "user", str(turn), "x") for turn in (9000, None, -5, 4096, 4095, 4095)]
    got = ct.number_turns(spark.createDataFrame(rows, SCHEMA), "text").orderBy("position").collect()
    assert [(row.turn, row.position) for row in got] == [(None, 1), (-5, 2), (4095, 3), (4095, 4), (4096, 5), (9000, 6)]
