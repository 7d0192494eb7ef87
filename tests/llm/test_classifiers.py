"""Toxicity and quality on held-out texts made up for the test."""

from __future__ import annotations

import random

import pytest

from shopflow.llm import quality, toxicity

SCHEMA = "doc_id long, text string, label int"
COMMON = "river table green walk letter morning paper window garden under before".split()


def texts(seed, n, make):
    rng = random.Random(seed)
    return [(i, make(rng, i % 2), i % 2) for i in range(n)]


def toxic_text(rng, label):
    words = rng.choices(COMMON, k=60)
    for _ in range(3 * label):
        words.insert(rng.randrange(60), rng.choice(["blockhead", "nitwit", "dimwit"]))     # made-up insults
    return " ".join(words)


def good_text(rng, label):
    words = rng.choices(COMMON, k=60)
    return " ".join(words).capitalize() + "." if label else " | ".join(w.upper() + "!!" for w in words)


def test_toxicity_of_new_texts_and_spellings(spark):
    model = toxicity.fit(spark.createDataFrame(texts(1, 200, toxic_text), SCHEMA))
    rows = texts(2, 60, toxic_text) + [(100, "a nit.wit here", 1), (101, "green b l o c k h e a d", 1), (102, "NITxWIT!", 1),
                                       (103, None, 0), (104, "", 0), (105, "river " * 20_000, 0)]
    got = toxicity.score(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert [(r["doc_id"], int(r["toxicity"] >= 0.5)) for r in got] == [(i, y) for i, _, y in rows]
    left = toxicity.drop_toxic(spark.createDataFrame(rows, SCHEMA), model)
    assert left.columns == ["doc_id", "text", "label"] and {r["label"] for r in left.collect()} == {0}


def test_insults_in_a_few_clean_documents_stay_insults(spark):
    rows = texts(1, 200, toxic_text)
    flipped = [(i, text, 0 if i < 12 else label) for i, text, label in rows]      # six toxic texts labelled clean on purpose
    model = toxicity.fit(spark.createDataFrame(flipped, SCHEMA))
    new = texts(2, 60, toxic_text)
    got = toxicity.score(spark.createDataFrame(new, SCHEMA), model).collect()
    assert [int(r["toxicity"] >= 0.5) for r in got] == [y for _, _, y in new]


def test_insults_with_white_space_and_of_several_words(spark):
    rng = random.Random(4)
    rows = texts(1, 200, toxic_text)
    for i in range(200, 300):               # a made-up insult of words that clean texts use too
        words = rng.choices(COMMON + ["bag", "of", "wind"], k=60)
        rows.append((i, " ".join(words[:30] + ["bag of wind"] * (i % 2) + words[30:]), i % 2))
    model = toxicity.fit(spark.createDataFrame(rows, SCHEMA))
    toxic = ["n . i . t . w . i . t", "n - i - t - w - i - t", "n\ni\nt\nw\ni\nt", "nit wit", "block  head", "bag of wind", "b a g  o f  w i n d"]
    new = [f"green river {t} under table" for t in toxic] + ["the bag was green", "wind of the river", "a . b . c . d", "n i t"]
    got = toxicity.score(spark.createDataFrame([(i, t, 0) for i, t in enumerate(new)], SCHEMA), model).collect()
    assert [new[r["doc_id"]] for r in got if r["toxicity"] >= 0.5] == new[:len(toxic)]


def test_quality_of_new_texts(spark):
    model = quality.fit(spark.createDataFrame(texts(1, 200, good_text), SCHEMA), 0.5)
    rows = texts(2, 60, good_text)
    got = quality.score(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert [int(r["quality"] >= 0.5) for r in got] == [y for _, _, y in rows]
    odd = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "x", 0)], SCHEMA)
    assert all(0 <= r["quality"] <= 1 for r in quality.score(odd, model).collect())


@pytest.mark.parametrize("rows", [[], [(1, "only good", 0)]])
def test_too_few_labels(spark, rows):
    known, new = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1, "some text", None)], SCHEMA)
    assert toxicity.score(new, toxicity.fit(known)).first()["toxicity"] < 0.5
    assert quality.score(new, quality.fit(known, 0.5)).first()["quality"] == 0.5
