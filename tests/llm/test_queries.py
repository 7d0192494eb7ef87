"""The jobs over whole tables: every column against a plain version, on small tables made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shopflow.llm import bpe, decontaminate, exact_dedup, jaccard, pii, quality, simhash, toxicity, url_filter

ITEM = "one two three four five six seven eight nine ten eleven"
COMMON = "river table green walk letter morning paper window garden under before".split()


@pytest.fixture(scope="module")
def docs():
    """Invented texts, a third with made-up insults, beside copies, a benchmark passage and odd rows."""
    rng = random.Random(8)
    rows = {}
    for i in range(150):
        words = rng.choices(COMMON, k=40) + [f"w{i}{k}" for k in range(20)]
        for _ in range(3 * (i % 3 == 0)):
            words.insert(rng.randrange(40), rng.choice(["blockhead", "nitwit", "dimwit"]))
        rows[i] = " ".join(words)
    return rows | {200: rows[1], 201: rows[1], 202: f"Look: {ITEM.upper()} and more", 203: None, 204: "", 205: "mail me@example.org or +1 (017) 555-7713",
                   206: rows[4] + " end"}


@pytest.fixture(scope="module")
def root(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(i % 2), int(i % 3 == 0)) for i in range(150)]
    pages = [(i, f"http://{h}/{p}", "x") for i, (h, p) in enumerate([("a.example.net", "en/1"), ("example.net", "x"), ("EXAMPLE.org", "fr/"), ("x.de", "")] * 5)]
    for name, rows, schema in (
            ("documents", [(i, t, "en", "web", len(t or "")) for i, t in docs.items()], "doc_id long, text string, lang string, source string, n_chars int"),
            ("benchmark", [("q1", ITEM), ("q2", "not there at all"), ("q3", None)], "item_id string, text string"),
            ("labels", labels, "doc_id long, quality int, toxic int"), ("pages", [*pages, (99, None, None)], "page_id long, url string, html string")):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_contaminated_documents(spark, root, docs):
    got = by_id(decontaminate.contaminated_documents(spark, root))
    for i, text in docs.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        hit = 11 * (i == 202)
        assert tuple(got[i])[1:] == (len(words), hit, int(hit > 0), sha("q1" if hit else ""), hit > 0)


def test_copies_and_near_copies(spark, root, docs):
    got = by_id(exact_dedup.duplicate_documents(spark, root))
    assert (got[1].keep_id, got[1].group_size, got[1].kept, got[201].kept) == (201, 3, False, True)
    assert all(got[i].text_sha256 == sha(t or "") for i, t in docs.items()) and got[203].keep_id == 204
    near = by_id(simhash.near_duplicate_documents(spark, root))
    assert near[201].component_id == 1 and all(int(r.fingerprint, 16) == simhash.fingerprint(docs[i]) for i, r in near.items())
    similar = by_id(jaccard.similar_documents(spark, root))
    assert similar[206].component_id == 4 and similar[201].component_id == 1 and similar[203].n_shingles == 0


def test_classifiers_keep_their_fold_apart(spark, root, docs):
    for job, folds, fold, threshold in ((quality.rated_documents, 4, 2, 0.7), (toxicity.toxic_documents, 5, 0, 0.5)):
        got = by_id(job(spark, root))
        assert set(got) == set(docs)
        for i, r in got.items():
            assert r.held_out == (zlib.crc32(str(i).encode()) % folds == fold) and 0 <= r.score <= 1
            assert r.predicted == int(r.score >= threshold)
    assert all(got[i].predicted == int(i % 3 == 0) for i in range(150))


def test_judged_pages(spark, root):
    got = {r.page_id: r for r in url_filter.judged_pages(spark, root).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in (0, 1, 2)] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/x", "net/", "block"), ("example.org", "/fr/", "org/fr/", "allow")]
    assert (got[99].host, got[99].path, got[99].rule) == ("", "", None) and got[3].rule is None and got[3].verdict in ("allow", "block")


def test_documents_with_personal_data(spark, root, docs):
    got = by_id(pii.documents_with_personal_data(spark, root))
    mail, phone = (docs[205].index(x) for x in ("me@", "+1"))
    spans = f"email:{mail}:{mail + 14},phone:{phone}:{phone + 17}"
    assert tuple(got[205])[1:] == (1, 0, 0, 1, sha(spans), spans) and tuple(got[203])[1:] == (0, 0, 0, 0, sha(""), "")


def test_tokenized_documents(spark, root, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = by_id(bpe.tokenized_documents(spark, root))
    for i, text in docs.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert tuple(got[i])[1:] == (len(ids), sha(",".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False)))


def test_the_pipeline_keeps_one_clean_document_of_each_kind(spark, root, docs):
    left = by_id(corpus_pipeline.run(spark, root))
    clean = {i for i in range(150) if i % 3} - {1} | {201, 204, 205}
    assert set(left) - {206, 4} == clean - {4} and len(set(left) & {4, 206}) >= 1


def test_a_fit_doesnt_depend_on_the_order_of_rows(spark, root):
    tables = [spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels")]
    texts = ["a nitwit by the river", "green morning", "w17 dim wit"]
    scores = [toxicity.fit_on_tables(docs, labels).worst(texts).tolist() for docs, labels in (
        tables, [t.orderBy("doc_id", ascending=False).repartition(7) for t in tables])]
    assert scores[0] == scores[1]
