"""Forced boundaries give the very ids that the tokenizer gives whole texts."""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shopflow.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_same_ids_and_text_as_whole_encoding(spark, path):
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "'", "'s", "'ll", "a", "bed", "ж", "é", "é", " ", "　", "12", "?!",
             "<|endoftext|>", "<|endof", "漢字", "\x1c", "\x00", "🎉", "\r\n", "ſ"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)] + [None, "", "word " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = bpe.decode_ids(bpe.encode_texts(docs, path), path, text_col="back").collect()
    whole = Tokenizer.from_file(path)
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == whole.encode(text, add_special_tokens=False).ids
        assert row["back"] == text


def test_ids_that_spell_no_text(spark, path):
    whole = Tokenizer.from_file(path)
    lists = [[i, j] for i in range(0, 256, 7) for j in (120, 200, 464)] + [[], None]
    table = spark.createDataFrame([(x,) for x in lists], "ids array<int>")
    for row in bpe.decode_ids(table, path).collect():
        assert row["text"] == whole.decode(row["ids"] or [], skip_special_tokens=False)


def test_corpus_tokens_come_with_the_digest_of_their_text(spark):
    texts = ["a bed, été 漢字\n", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = corpus_pipeline.tokenize(spark, docs, "").collect()
    assert {r["doc_id"]: r["decoded_sha256"] for r in rows} == {
        i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}


def test_a_worker_remembers_few_fragments(path):
    encoder = bpe.ForcedBoundaryEncoder(path)
    words = map("".join, itertools.product("aent", repeat=9))       # made up; no certain cut within
    for _ in range(5):
        text = " ".join(itertools.islice(words, 40_000))
        assert encoder.decode(*one_list(encoder.encode([text])[0])) == [text]
    assert len(encoder.known) <= 110_000


def one_list(coded):
    ids = np.frombuffer(coded, "<i4")
    return ids, np.array([0, len(ids)])
