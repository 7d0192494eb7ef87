"""Benchmark windows found in documents equal those of a word-by-word search."""

from __future__ import annotations

import random
import re

import pytest

from shopflow.llm import decontaminate

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(text, items, size=10):
    doc, hit, met = words(text), set(), set()
    for item, passage in items:
        own = words(passage)
        for window in {tuple(own[i:i + size]) for i in range(max(1, len(own) - size + 1))} if own else ():
            for i in range(len(doc) - len(window) + 1):
                if tuple(doc[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    met.add(str(item))
    return len(doc), len(hit), sorted(met)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(4)
    vocabulary = ["The", "of", "a", "É", "é", "xii", "7", "Über", "zu", "q"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.choice([1, 3, 9, 10, 11, 25, 40]))) for i in range(12)] + [(50, None), (51, "!?"), (None, "a a")]
    items += [(60, items[3][1]), (60, items[4][1])]
    docs = [(i, text(30) + " " + (rng.choice(items)[1] or "").upper() + "; " + text(12) if i % 2 else text(rng.randint(1, 200)))
            for i in range(60) if i != 7]
    return docs + [(100, None), (101, ""), (102, "..."), (103, docs[3][1]), (103, docs[3][1]), (None, docs[5][1])], items


@pytest.mark.parametrize("broadcast_chars", [10**6, 0])
def test_matches_word_by_word_search(spark, tables, broadcast_chars):
    docs, items = tables
    known = [(i, t) for i, t in items if i is not None]
    got = decontaminate.contamination(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"), broadcast_chars=broadcast_chars).collect()
    want = {(i, *brute_force(t, known)[:2], ",".join(brute_force(t, known)[2])) for i, t in docs}
    assert {(r["doc_id"], r["n_words"], r["n_hit"], ",".join(r["items"])) for r in got} == want
    assert len(got) == len(want)


def test_only_clean_documents_stay(spark, tables):
    docs = spark.createDataFrame([(1, "x", "one two three four"), (2, "y", "three"), (None, "z", "one two three"),
                                  (None, None, "clean"), (5, "y", None)], "doc_id long, items string, text string")
    items = spark.createDataFrame([("a", "One, two three")], "item_id string, text string")
    left = decontaminate.drop_contaminated(docs, items)
    assert left.columns == docs.columns
    assert {tuple(r) for r in left.collect()} == {(2, "y", "three"), (None, None, "clean"), (5, "y", None)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination(docs, items).first()["n_hit"] == 0
    assert decontaminate.contamination(docs.limit(0), items).count() == 0
