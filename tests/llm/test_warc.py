"""Pages come back from archives as they went in, and filters reach the reader."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

import pytest
from pyspark.sql.datasource import EqualTo, GreaterThan, StringContains
from pyspark.sql.types import StructType

from shopflow.llm import warc

PAGES = [(1, "http://a/", "same"), (5, "http://b/\r\nWARC-Type: x", "same"), (9, None, "same"), (2, "http://c/é", None),
         (3, "http://d/", ""), (4, "http://e/", "WARC/1.1\r\n\r\n ü \r\n\r\n"), (None, "http://f/", "same"),
         (6, "http://g/", "x" * 3_000_000), (7, "http://g/", "once")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "out")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    warc.write_archives(warc.page_records(pages), path)
    return path


def test_round_trip(spark, folder):
    rows = warc.archived_pages(spark, folder).collect()
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    refers = {1: 9, 5: 9, 2: 3}
    assert {(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows} == {
        (i, len((h or "").encode()), digest(h), "revisit" if i in refers else "response", refers.get(i)) for i, _, h in PAGES}
    assert len(rows) == len(PAGES) and all(r["intact"] in (True, None) for r in rows)


def test_only_wanted_payloads_are_decoded(spark, folder):
    warc.register(spark)
    archive = spark.read.format("warc").load(folder)
    rows = archive.where("record_type = 'response' and target_uri like 'http://g/%'").collect()
    assert sorted(len(r["payload"]) for r in rows) == [4, 3_000_000]
    reader = warc.WarcReader(f"file://{folder}", StructType.fromDDL("record_id string"))
    taken = [EqualTo(("record_type",), "response"), StringContains(("target_uri",), "g")]
    other = GreaterThan(("payload_bytes",), 3)
    assert list(reader.pushFilters([*taken, other])) == [other]
    batches = [b for p in reader.partitions() for b in reader.read(p)]
    assert sorted(x for b in batches for x in b.column(0).to_pylist()) == ["urn:page:6", "urn:page:7"]


def test_plain_files_and_no_pages(spark, folder, tmp_path):
    for name in os.listdir(folder):
        if name.endswith(".gz") and not name.startswith("."):
            with gzip.open(os.path.join(folder, name)) as f, open(tmp_path / name[:-3], "wb") as out:
                out.write(f.read())
    assert warc.archived_pages(spark, str(tmp_path)).count() == len(PAGES)
    empty = str(tmp_path / "empty")
    warc.write_archives(warc.page_records(spark.createDataFrame([], "page_id long, url string, html string")), empty)
    assert warc.archived_pages(spark, empty).count() == 0


def test_tasks_without_rows_leave_no_file(spark, tmp_path):
    path = str(tmp_path / "few")
    few = spark.createDataFrame(PAGES[:2], "page_id long, url string, html string")
    records = warc.page_records(few).repartition(7, "record_id")       # most of the seven tasks get no row
    warc.write_archives(records, path)
    assert 1 <= len(os.listdir(path)) <= 2 and all(os.path.getsize(f"{path}/{f}") for f in os.listdir(path))
    (tmp_path / "few" / "0.warc.gz").touch()                           # an empty archive of somebody else
    assert sorted(r["page_id"] for r in warc.archived_pages(spark, path).collect()) == [1, 5]
