"""Spelling variants equal a plain search over all pairs of words."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shopflow.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one insertion, deletion or replacement turns a into b."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain_groups(counts: dict[str, int], ratio: int = 10) -> set[tuple]:
    rows, form = {}, {}
    for word, n in counts.items():
        others = sorted((o for o in counts if near(word, o)), key=lambda o: (-counts[o], o))
        form[word] = others[0] if others and counts[others[0]] >= ratio * n else None
        rows[word] = (n, len(others))
    out = set()
    for word, (n, n_near) in rows.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, n_near, counts[form[word]] if form[word] else None))
    return out


def found(df) -> set[tuple]:
    return {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_groups_equal_a_search_over_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    counts = {"aaaaaaa": 5000, "aaaaaab": 400, "aaaaabb": 30, "aaaabbb": 2, "aaaaaa": 7, "ÿÿÿÿÿÿÿ": 3, "ÿÿÿÿÿÿà": 40,
              "a" * 3000: 2, "a" * 2999 + "é": 30, "a" * 2999: 400}
    for _ in range(250):        # few letters, so that many words are neighbours
        counts["".join(rng.choices("abé", k=rng.randint(5, 8)))] = rng.choice([2, 2, 3, 20, 25, 300, 4000])
    df = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    want = plain_groups(counts)
    assert sum(r[1] is not None for r in want) > 50
    assert found(spelling.group_variants(df)) == want
    monkeypatch.setattr(spelling, "WORDS_PER_PASS", 60)     # several passes over the vocabulary
    monkeypatch.setattr(spelling, "PROBES", 500)
    assert found(spelling.group_variants(df)) == want


def test_words_of_texts(spark):
    texts = [("Etwas GRÖßERE, größere; ÄÖ größere",), (None,), ("",), ("größere1größeres größeres 見見見見見見見",)] + [("kleinere",)] * 20
    docs = spark.createDataFrame(texts, "text string").withColumn("word", F.lit("clash"))
    assert found(spelling.variants_in_texts(docs)) == {
        ("größere", None, "größere", 3, 1, None), ("größeres", None, "größeres", 2, 1, None),
        ("kleinere", None, "kleinere", 20, 0, None)}


def test_no_words(spark):
    assert spelling.variants_in_texts(spark.createDataFrame([], "text string")).count() == 0
