"""The tree of shared openings equals one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from shopflow.llm import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string"


def plain_tree(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Members of every prefix, and sums over all prefixes that extend it."""
    members = defaultdict(list)
    for i, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return {(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(str(i) for i in sorted(own) if len(talks[i]) == len(node)).encode()).hexdigest())
            for node, own in members.items()}


def rows_of(talks: dict) -> list[tuple]:
    return [(i, n, *turn) for i, turns in talks.items() for n, turn in enumerate(turns)]


def made_up_talks(rng: random.Random) -> dict[int, list[tuple[str, str]]]:
    """Short invented chats with few different turns, a long one and its branches, and copies."""
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "a", "é", "ab"]))
    talks = {i * 700 - 9000: [turn() for _ in range(rng.randint(1, 6))] for i in range(120)}
    trunk = [turn() for _ in range(90)]
    for i in range(40):
        talks[10 ** 6 + i] = trunk[:rng.randint(1, 90)] + [turn() for _ in range(rng.randint(0, 3))]
    return talks | {2 * 10 ** 6 + i: trunk[:50] for i in range(30)}


@pytest.mark.parametrize("limit", [1, 25, 2000])
def test_tree_equals_one_built_turn_by_turn(spark, limit):
    talks = made_up_talks(random.Random(limit))
    turns = spark.createDataFrame(rows_of(talks), SCHEMA).selectExpr("*", "1 as node", "2 as size").repartition(5)
    ids = spark.createDataFrame([(i,) for i in [*talks, 5, 5, None]], "conv_id long")
    got = prefix_tree.shared_openings(turns, ids, limit).collect()
    want = plain_tree(talks | {5: []})
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 3, "user", "x"), (1, 3, "user", "x"), (2, 0, "", ""), (None, 0, "user", "x")]
    got = prefix_tree.shared_openings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert set(map(tuple, got)) == plain_tree({1: [("", ""), ("user", "x"), ("user", "x")], 2: [("", "")]})
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_tree.shared_openings(none).count() == 0
    alone = prefix_tree.shared_openings(none, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert set(map(tuple, alone)) == plain_tree({4: []})
