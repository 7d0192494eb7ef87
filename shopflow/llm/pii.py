"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain patterns find the base spans. They take the longest run from the left and
give up if it isn't valid, so two numbers side by side hide each other, and they
know phone numbers by their + only. A semi-Markov conditional random field reads
every run of digits, cuts it into entities of all kinds at once and adds the
spans that were missed. It learns from the clear cases of the same documents,
and from their phone numbers with the country code taken off.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import number_crf as crf
from shopflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Documents with long numbers that a fit reads at most, and digit runs among them.
FIT_DOCUMENTS, FIT_RUNS = 2000, 1500
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match can only start where a run of digits does, which keeps long runs cheap.
NUMBERS = {"ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+"),
           "card": re.compile(r"[0-9](?:[ -]?[0-9])+"), "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]")}
COUNTRY_CODE = re.compile(r"\+[0-9]{1,3}[ .-]")
#: Digit groups with nothing but separators between them.
RUN = re.compile(r"[0-9]+(?:[ ().+-]{1,4}[0-9]+)*")
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left: the run before each @ and the domain behind it."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if domain and start < at:
            last = domain.end()
            yield start, last
        else:
            last = at + 1
        at = text.find("@", last)


def base_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[int, int]]]:
    """The valid matches of every kind in order, and the places of number matches that aren't valid."""
    spans = [("email", *s) for s in emails(text)]
    failed = []
    for kind, pattern in NUMBERS.items():
        for m in pattern.finditer(text):
            if crf.is_valid(kind, m[0]):
                spans.append((kind, m.start(), m.end()))
            elif kind != "card" or m.end() - m.start() >= 13:
                failed.append(m.span())
    return spans, failed


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Digit groups of each run that is long enough for an entity."""
    for m in RUN.finditer(text):
        if m.end() - m.start() >= 7:
            yield [g.span() for g in crf.GROUP.finditer(text, m.start(), m.end())]


def _meets(start: int, end: int, spans: list[tuple[int, int]]) -> bool:
    return any(a < end and start < b for a, b in spans)


def find_spans(text: str, weights: np.ndarray) -> list[tuple[str, int, int, bool]]:
    """All spans, by kind and place; the last field tells base spans from added ones."""
    base, _ = base_spans(text)
    out = [(*s, True) for s in base]
    taken = [s[1:] for s in base]
    for groups in _runs(text):
        near = [t for t in taken if t[0] < groups[-1][1] and groups[0][0] <= t[1]]
        found = [c for c in crf.candidates(text, groups) if not _meets(c.start, c.end, near)]
        out += [(c.kind, c.start, c.end, False) for c in crf.decode(found, len(groups), weights)]
    return sorted(out, key=lambda s: (KINDS.index(s[0]), s[1]))


def _clear_examples(text: str) -> Iterator[tuple[list[crf.Candidate], int, set]]:
    """Runs whose entities are known: no match failed there, and nothing looks like a number without its country code."""
    base, failed = base_spans(text)
    known = set(base)
    for groups in _runs(text):
        found = crf.candidates(text, groups)
        national = any(c.kind == "phone" and text[c.start] in "(0" and c.last > c.first and not _meets(c.start, c.end, [k[1:] for k in base])
                       for c in found)
        if found and not national and (len(groups) == 1 or not _meets(groups[0][0] - 1, groups[-1][1], failed)):
            yield found, len(groups), known


def _national_examples(text: str) -> Iterator[tuple[list[crf.Candidate], int, set]]:
    """The text's phone numbers as they are written inside their country."""
    for kind, start, end in base_spans(text)[0]:
        code = COUNTRY_CODE.match(text, start, end) if kind == "phone" else None
        if code and crf.is_valid("phone", text[code.end():end]):
            before = text[max(start - 1, 0):start]
            short = before + text[code.end():end] + text[end:end + 1]
            for groups in _runs(short):
                yield crf.candidates(short, groups), len(groups), {("phone", len(before), len(before) + end - code.end())}


def fit(docs: DataFrame, text_col: str = "text", order_by: str = "doc_id", limit: int = FIT_DOCUMENTS) -> np.ndarray:
    """Train on the clear cases among at most `limit` texts with long numbers, chosen by hash.

    Without any, all weights are zero and nothing is added to the base spans.
    """
    # The ids are chosen first, so only `limit` texts come together.
    chosen = (docs.where(F.col(text_col).rlike("[0-9][0-9 ().+-]{5,}[0-9]")).select(order_by).distinct()
              .orderBy(F.xxhash64(order_by), order_by).limit(limit))
    rows = docs.join(F.broadcast(chosen), order_by).select(F.col(text_col).alias("text")).orderBy(F.xxhash64("text"), "text")
    examples = []
    for row in rows.toLocalIterator():
        examples += _clear_examples(row["text"])
        examples += _national_examples(row["text"])
        if len(examples) >= FIT_RUNS:
            break
    return crf.train(examples) if examples else np.zeros(crf.FEATURES * len(crf.KINDS))


def personal_data(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, spans): kind, start, end (characters, end exclusive) and base of each span.

    One row per input row; a null or empty text has no spans.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("kind", "start", "end", "base")
        for batch in batches:
            spans = [[dict(zip(names, s, strict=True)) for s in find_spans(t or "", weights)]
                     for t in (x.as_py() for x in batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(spans, SPANS)], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, spans array<struct<kind:string,start:int,end:int,base:boolean>>"
                           ).withColumnRenamed("id", id_col)


def documents_with_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Base span counts and digest, and all spans, of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = personal_data(docs, fit(docs))
    base = F.filter("spans", lambda s: s["base"])
    spelt = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(spelt(base), 256).alias("base_sha256"), spelt(F.col("spans")).alias("spans"))
