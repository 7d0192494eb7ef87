"""Base spans equal plain pattern search; numbers side by side are told apart."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from shopflow.llm import number_crf, pii

# Made-up addresses and numbers.
PHONE, CARD, IP = "+1 (017) 555-7713", "4111111111111111", "10.0.0.1"
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    return [(kind, *m.span(), True) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text)
            if kind == "email" or number_crf.is_valid(kind, m[0])]


def fitted(spark):
    clear = [(i, f"call {PHONE} or pay {CARD} at {IP}, version 2.0") for i in range(30)]
    return pii.fit(spark.createDataFrame(clear, "doc_id long, text string"))


def test_base_spans_are_those_of_the_patterns(spark):
    rng, weights = random.Random(5), fitted(spark)
    parts = ["1", "22", CARD, "4111 1111 1111 1111", " ", ".", "-", "(", "+", "@", "a", "b.c", PHONE, IP, "256.1.1.1", "é", "%", "0001"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert [s for s in pii.find_spans(text, weights) if s[3]] == plain_spans(text)


def test_neighbours_are_told_apart(spark):
    text = f"to {PHONE} {CARD} and more"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "7" * 100_000)], "doc_id long, text string")
    got = {r["doc_id"]: [(s["kind"], text[s["start"]:s["end"]]) for s in r["spans"]] for r in pii.personal_data(docs, fitted(spark)).collect()}
    assert got == {1: [("card", CARD), ("phone", PHONE)], 2: [], 3: [], 4: []}


def test_numbers_without_a_country_code_are_found(spark):
    weights = fitted(spark)
    for text, want in {"call (017) 555-7713 now": "(017) 555-7713", "or 017 555 7713.": "017 555 7713"}.items():
        assert [(kind, text[a:b]) for kind, a, b, _ in pii.find_spans(text, weights)] == [("phone", want)]
    for text in ("version 2.0.14", "on 2024-01-15", "12 and 13", "order 1234567"):
        assert pii.find_spans(text, weights) == []


def test_decoder_equals_a_search_over_all_cuts():
    rng = random.Random(2)
    for _ in range(300):
        n = rng.randint(1, 7)
        spans = [(i, j) for i in range(n) for j in range(i, n) if rng.random() < 0.5]
        found = [number_crf.Candidate(i, j, rng.choice(number_crf.KINDS), i, j, np.array([rng.uniform(-1, 2)])) for i, j in spans]
        best = max(sum(c.features[0] for c in some) for k in range(len(found) + 1) for some in itertools.combinations(found, k)
                   if k <= n and all(a.last < b.first or b.last < a.first for a, b in itertools.combinations(some, 2))) if len(found) < 14 else None
        if best is not None:
            got = number_crf.decode(found, n, np.ones(1))
            assert abs(sum(c.features[0] for c in got) - best) < 1e-9


def test_no_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, IP), (1, IP)], "doc_id long, text string")
    assert pii.personal_data(docs, fitted(spark)).count() == 2
    none = docs.limit(0)
    assert pii.personal_data(none, pii.fit(none)).count() == 0
