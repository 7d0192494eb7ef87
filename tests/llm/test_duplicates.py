"""Exact and near-duplicate groups equal those of a comparison of all pairs."""

from __future__ import annotations

import hashlib
import random

import pytest
import xxhash

from shopflow.llm import exact_dedup, simhash

SCHEMA = "doc_id long, __id string, text string"


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(1)
    base = [" ".join(rng.choices("abcdefgh", k=40)) for _ in range(30)]
    texts = [rng.choice(base) for _ in range(150)] + ["the same"] * 400 + [None, "", " ", "a b", "A b", "é É"]
    texts += [t.replace(" a ", " x ", 1) for t in base]
    rng.shuffle(texts)
    return [(i * 7, "kept", t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies(spark, docs, keep):
    got = exact_dedup.mark_copies(spark.createDataFrame(docs, SCHEMA).repartition(5), keep=keep).collect()
    groups = {}
    for i, _, text in docs:
        groups.setdefault(text or "", []).append(i)
    best = min if keep == "smallest" else max
    want = {(i, best(ids), len(ids), i == best(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert len(got) == len(docs)
    assert {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in got} == want


def test_rows_without_copies_stay_whole(spark, docs):
    extra = [(None, "x", "the same"), (None, "x", "alone"), (3, "x", "twice"), (3, "x", "twice")]
    table = spark.createDataFrame(docs + extra, SCHEMA)
    left = exact_dedup.drop_copies(table)
    assert left.columns == table.columns
    rows = left.collect()
    assert sorted(r["text"] or "" for r in rows) == sorted({t or "" for _, _, t in docs + extra})
    assert exact_dedup.drop_copies(table.limit(0)).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_copies(spark, docs):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(spark.createDataFrame(docs, SCHEMA), radius=6).collect()}
    prints = {i: plain_fingerprint(t) for i, _, t in docs}
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    near, root = {}, {i: i for i in prints}
    for a in prints:
        near[a] = [b for b in prints if (prints[a] ^ prints[b]).bit_count() <= 6]
    for start in sorted(prints):
        stack = [start] if root[start] == start else []
        while stack:
            for b in near[stack.pop()]:
                if root[b] > start:
                    root[b] = start
                    stack.append(b)
    assert {i: r["component_id"] for i, r in got.items()} == root


def test_one_of_each_near_group_stays(spark):
    rows = [(1, "x", "a b c d"), (2, "x", "A b c d"), (3, "x", None), (4, "x", ""), (None, "x", "a b c d"), (9, "x", "other words here")]
    table = spark.createDataFrame(rows, SCHEMA)
    left = simhash.drop_near_duplicates(table)
    assert left.columns == table.columns
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 1, 3, 9]
    assert simhash.near_duplicates(table.limit(0)).count() == 0
