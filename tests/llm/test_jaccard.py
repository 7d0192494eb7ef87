"""Similar texts equal a plain comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shopflow.llm import jaccard


def plain_components(rows: list[tuple], size: int, percent: int) -> set[tuple]:
    """Every pair compared; (id, number of n-grams, smallest id reachable)."""
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group, strict=True) if h == g) for g in group}
    return {(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True)}


def made_up_texts(rng: random.Random) -> list[tuple]:
    """Texts of invented words: edited copies, a shared passage, and odd rows."""
    word = lambda: rng.choice("abcdefgh") + str(rng.randint(0, 400))
    passage = [word() for _ in range(60)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (905, "one two"), (906, "É one two"), (907, "é one two")]
    for i in range(40):
        words = [word() for _ in range(rng.choice([5, 12, 40, 90, 300]))]
        if i % 4 == 0:
            words = passage + words[:rng.choice([2, 5, 8, 40])]
        for k in range(rng.choice([1, 1, 3, 8])):
            rows.append((i * 10 + k, " ".join(words)))
            words = list(words)
            for _ in range(rng.choice([0, 1, 1, 2])):
                words[rng.randrange(len(words))] = word()
    return rows


@pytest.mark.parametrize("percent", [90, 60])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, percent):
    rows = made_up_texts(random.Random(percent))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "'x' as key").repartition(4)
    want = plain_components(rows, 3, percent)
    assert len({w[2] for w in want}) < len(want) - 30
    assert set(map(tuple, jaccard.similar_texts(docs, percent=percent).collect())) == want
    monkeypatch.setattr(jaccard, "BLOCK_GRAMS", 200)        # groups of copies fall into several blocks
    monkeypatch.setattr(jaccard, "BROADCAST_IDS", 0)
    assert set(map(tuple, jaccard.similar_texts(docs, percent=percent).collect())) == want


def test_search_finds_exactly_the_similar_sets():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, n).astype(np.uint64)) for n in rng.integers(1, 60, 300)]
    lists = jaccard._Lists([str(i) for i in range(len(sets))], sets)
    for percent in (50, 75, 90):
        for grams in sets[:60]:
            want = [i for i, s in enumerate(sets) if 100 * len(np.intersect1d(s, grams)) >= percent * len(np.union1d(s, grams))]
            assert lists.search(grams, percent).tolist() == want


def test_repeated_rows_and_no_rows(spark):
    text = "the same few words again and again"
    docs = spark.createDataFrame([(1, text), (1, text), (1, "other words"), (5, text), (None, text), (7, "other words")], "doc_id long, text string")
    assert sorted(map(repr, map(tuple, jaccard.similar_texts(docs).collect()))) == sorted(map(repr, [
        (1, 5, 1), (1, 5, 1), (1, 1, 1), (5, 5, 1), (None, 5, None), (7, 1, 1)]))
    assert jaccard.similar_texts(docs.limit(0)).count() == 0
