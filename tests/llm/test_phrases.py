"""Collocations compared with phrases counted in plain Python, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lendflow.llm import phrases

SCHEMA = "lang string, text string, phrase string"


def expected(rows, longest, least, top):
    counts = defaultdict(Counter)
    for lang, text, _ in rows:
        lower = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = tuple(re.findall("[^\x20\x09]+", piece))
            counts[lang or "und"].update(words[i:j] for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
    found = []
    for lang, known in counts.items():
        n = sum(times for phrase, times in known.items() if len(phrase) == 1)
        often = {phrase: a for phrase, a in known.items() if len(phrase) > 1 and a >= least}
        covered = Counter()
        for phrase, a in often.items():
            inside = {phrase[i:j] for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)} - {phrase}
            covered.update({part: max(a, covered[part]) - covered[part] for part in inside})
        ranked = []
        for phrase, a in often.items():
            if 100 * covered[phrase] < 50 * a:
                cuts = [(known[phrase[:k]], known[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(found)


def made_up(seed):
    pick = random.Random(seed)
    words = ["The", "é", "of", "😀", "x-1", "a", "b", "the", "ÀB", "\x00", "rare", "|"]
    rows = []
    for _ in range(150):
        text = "".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\r\n", "!"]) for _ in range(pick.randrange(40)))
        rows.append((pick.choice(["en", "en", "fr", None]), text + pick.choice(["", " New York City hall", " new york city"]), "x"))
    return rows


@pytest.mark.parametrize("tile_log, longest", [(phrases.TILE_LOG, 3), (2, 3), (1, 4)])
def test_collocations_equal_brute_force(spark, monkeypatch, tile_log, longest):
    monkeypatch.setattr(phrases, "TILE_LOG", tile_log)
    rows = made_up(3) + [("en", None, "x"), ("en", "", "x"), ("fr", "long " * 50_000, "x"), ("und", "a b", "x")]
    rows += rows[:20]
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA), longest, 5, 12).collect()
    assert sorted(tuple(row) for row in got) == expected(rows, longest, 5, 12)


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_of_dense_and_sparse_tiles(monkeypatch):
    monkeypatch.setattr(phrases, "TILE_LOG", 2)
    pick = np.random.default_rng(1)
    left, right = (pick.zipf(1.5, 3000) % 40).astype(np.int64), (pick.zipf(1.5, 3000) % 50).astype(np.int64)
    first, last, n, pair_of = phrases.tile_pairs(left, right)
    assert Counter(zip(left.tolist(), right.tolist())) == dict(zip(zip(first.tolist(), last.tolist()), n.tolist()))
    assert (first[pair_of] == left).all() and (last[pair_of] == right).all()
