"""Web archives (WARC files) as a Spark data source, for reading and writing.

    register(spark)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

A folder's files are the partitions of a read; small files share one. Of each
record the headers are parsed first. Filters on header columns are decided
there, and the payload of a record that fails them, or that nobody asks for, is
passed over without being decoded. To leave out columns, name the wanted ones
with `.schema(...)`.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, IsNull, StringContains, StringEndsWith,
                                    StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

#: Columns that come from a record's headers, and the header of each.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "record_date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
COLUMNS = ("record_id string, record_type string, target_uri string, record_date string, "
           "payload_digest string, refers_to string, payload_bytes long, intact boolean, payload binary")
ARROW = {**dict.fromkeys(HEADERS, pa.string()), "payload_bytes": pa.int64(), "intact": pa.bool_(),
         "payload": pa.binary()}
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_GROUP_BYTES = 64 << 20     # of small files that share a partition
BATCH_BYTES = 4 << 20           # of payload that one batch holds
STEP = 1 << 20                  # read at a time when passing over a block


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _test(kind: Filter) -> Callable[[str | None], bool] | None:
    """The filter as a function of a header's value; None if it can't be decided here."""
    value = getattr(kind, "value", None)
    if isinstance(kind, IsNotNull):
        return lambda x: x is not None
    if isinstance(kind, IsNull):
        return lambda x: x is None
    if isinstance(kind, EqualTo):
        return lambda x: x == value
    if isinstance(kind, In):
        return lambda x: x in value
    if isinstance(kind, StringStartsWith):
        return lambda x: x is not None and x.startswith(value)
    if isinstance(kind, StringEndsWith):
        return lambda x: x is not None and x.endswith(value)
    if isinstance(kind, StringContains):
        return lambda x: x is not None and value in x
    return None


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.names, self.filters = path, schema.fieldNames(), []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for kind in filters:
            if len(kind.attribute) == 1 and kind.attribute[0] in HEADERS and _test(kind):
                self.filters.append(kind)
            else:
                yield kind

    def partitions(self) -> list[Files]:
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True))
        groups, size = [], 0
        for file in sorted(found, key=lambda f: f.path):
            hidden = any(part.startswith(("_", ".")) for part in file.path[len(root):].split("/"))
            if file.type != fs.FileType.File or hidden or not file.path.endswith((".warc", ".warc.gz")):
                continue
            if not groups or size + file.size > FILE_GROUP_BYTES:
                groups.append(Files([]))
                size = 0
            groups[-1].paths.append(file.path)
            size += file.size
        return groups or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        tests = [(kind.attribute[0], _test(kind)) for kind in self.filters]
        rows, held = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                for row in self._records(gzip.open(raw) if path.endswith(".gz") else io.BufferedReader(raw), tests):
                    rows.append(row)
                    held += 500 + len(row.get("payload") or b"")
                    if held > BATCH_BYTES:
                        yield self._batch(rows)
                        rows, held = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r.get(n) for r in rows], ARROW[n]) for n in self.names], self.names)

    def _records(self, file, tests: list) -> Iterator[dict]:
        wants = {"payload", "intact", "payload_bytes"} & set(self.names)
        while (line := file.readline()):
            if not line.startswith(b"WARC/"):
                continue                                    # blank lines between records
            head = _headers(file)
            row = {name: head.get(header) for name, header in HEADERS.items()}
            for name in ("record_id", "refers_to"):
                row[name] = row[name] and row[name].strip("<>")
            row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
            left = int(head.get("content-length", 0))
            if not all(test(row[name]) for name, test in tests):
                _pass_over(file, left)
                continue
            if wants:
                size = None
                if head.get("content-type", "").startswith("application/http"):
                    start = file.tell()
                    file.readline()
                    size = _headers(file).get("content-length")
                    left -= file.tell() - start
                if row["record_type"] == "revisit":         # only tells how long the payload was
                    row["payload_bytes"] = size and int(size)
                else:
                    row["payload_bytes"] = left
                    if wants - {"payload_bytes"}:
                        row["payload"], left = file.read(left), 0
                        row["intact"] = sha1_base32(row["payload"]) == row["payload_digest"]
            _pass_over(file, left)
            yield row


def _headers(file) -> dict[str, str]:
    """Header lines up to the blank one, names in lower case."""
    head = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.partition(b":")
        head[name.decode("latin-1").strip().lower()] = value.decode("utf-8", "replace").strip()
    return head


def _pass_over(file, size: int) -> None:
    if isinstance(file, gzip.GzipFile):
        while size > 0:
            size -= len(file.read(min(size, STEP))) or size
    else:
        file.seek(file.tell() + size)


@dataclass
class Written(WriterCommitMessage):
    name: str


def _with_file(messages: list[Written | None]) -> list[Written]:
    return [m for m in messages if m and m.name]


class WarcWriter(DataSourceArrowWriter):
    """Each task with rows writes one file under a hidden name; the commit gives the successful ones their own."""

    def __init__(self, path: str):
        self.path = path

    def _folder(self) -> tuple[fs.FileSystem, str]:
        store, root = fs.FileSystem.from_uri(self.path)
        return store, root.rstrip("/")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = self._folder()
        store.create_dir(root, recursive=True)
        rows = (row for batch in iterator for row in batch.to_pylist())
        first = next(rows, None)
        if first is None:
            return Written("")
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/.{name}", compression=None) as out:
            for row in chain([first], rows):
                out.write(gzip.compress(_record(row), 4))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = self._folder()
        for message in _with_file(messages):
            store.move(f"{root}/.{message.name}", f"{root}/{message.name}")

    def abort(self, messages: list[Written | None]) -> None:
        store, root = self._folder()
        for message in _with_file(messages):
            store.delete_file(f"{root}/.{message.name}")


def _record(row: dict) -> bytes:
    """One record; a row with refers_to becomes a revisit, which keeps all but the payload."""
    payload, refers = row.get("payload") or b"", row.get("refers_to")
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
            "\r\n\r\n").encode()
    block = http if refers else http + payload
    head = {
        "WARC-Type": "revisit" if refers else "response",
        "WARC-Record-ID": f"<{row.get('record_id') or uuid.uuid4().urn}>",
        "WARC-Date": row.get("record_date") or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": row.get("target_uri") and quote(row["target_uri"], safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Refers-To": refers and f"<{refers}>", "WARC-Profile": refers and REVISIT,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def _path(self) -> str:
        path = self.options["path"]
        return path if ":/" in path else f"file://{path}"

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self._path(), schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added; write to a new folder")
        return WarcWriter(self._path())


def register(spark: SparkSession) -> None:
    """Make format("warc") known to the session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive records of (page_id, url, html) rows, repeated payloads as revisits.

    Of pages with equal payloads of at least `least_bytes` bytes, the one with the
    largest page_id keeps its payload and the others refer to it. A null html is an
    empty payload. Rows without a page_id keep theirs and get a random record id.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # Only ids and digests meet by digest, so a payload that fills much of the table stays spread out.
    narrow = rows.where(F.length("payload") >= least_bytes).select("page_id", "digest")
    first = (narrow.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    again = narrow.join(first, "digest").where("page_id <> kept").distinct()
    urn = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    return rows.join(again, ["page_id", "digest"], "left").select(
        urn("page_id").alias("record_id"), F.col("url").alias("target_uri"), urn("kept").alias("refers_to"), "payload")


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records (record_id, target_uri, refers_to, payload) as gzipped archives into a new folder."""
    register(records.sparkSession)
    records.write.format("warc").mode("append").save(folder)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The page records of an archive folder.

    page_id, payload_bytes, payload_digest, record_type, refers_to (a page_id),
    url (as stored: control characters, spaces and non-ASCII letters percent-encoded)
    and intact (whether a stored payload has the digest that its header states).
    """
    register(spark)
    records = spark.read.format("warc").load(folder).where(F.col("record_type").isin("response", "revisit"))
    page = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), F.col("target_uri").alias("url"), "intact")
