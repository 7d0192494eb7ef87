"""Exact duplicate texts found by sorting the content.

Texts are dealt into key ranges at sampled splitters and sorted, so equal texts
lie next to each other; one pass over the sorted rows compares neighbours in
full. The splitters order equal texts by identifier, so a text that makes up a
third of the table is cut into several ranges instead of filling one task; the
runs on both sides of such a cut are joined again by comparing their texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import checkpoint_root
from shopflow.sources.tables import read_table

#: Leading characters of a text that order the ranges; the digest orders the rest.
HEAD_CHARS = 32

RUN_SCHEMA = pa.schema([
    ("id", pa.int64()), ("text_sha256", pa.string()), ("keep_id", pa.int64()),
    ("group_size", pa.int64()), ("first", pa.bool_()), ("part", pa.int32()),
    ("edge", pa.bool_()), ("edge_text", pa.string())])
RUN_DDL = ("id long, text_sha256 string, keep_id long, group_size long, first boolean, "
           "part int, edge boolean, edge_text string")


def _run_rows(ids: np.ndarray, valid: np.ndarray, digest: str, text: str,
              edge: bool) -> pa.RecordBatch:
    """The rows of one run of equal texts; the run's first row is the one that stays."""
    n = len(ids)
    keep = pa.scalar(int(ids[0]) if valid[0] else None, pa.int64())
    first = np.zeros(n, bool)
    first[0] = True
    return pa.record_batch([
        pa.array(ids, mask=~valid), pa.repeat(digest, n), pa.repeat(keep, n),
        pa.repeat(pa.scalar(n, pa.int64()), n), pa.array(first),
        pa.repeat(pa.scalar(TaskContext.get().partitionId(), pa.int32()), n),
        pa.repeat(edge, n),
        pa.array([text if edge else None] + [None] * (n - 1), pa.string())], schema=RUN_SCHEMA)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark runs of equal neighbouring texts in one sorted range.

    Only the open run is held back, as one text and its identifiers.
    """
    open_text, open_digest, ids, valid = None, None, [], []
    at_start = True
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        id_col, text, digest = (batch.column(i) for i in range(3))
        id_values = id_col.fill_null(0).to_numpy(zero_copy_only=False)
        id_valid = id_col.is_valid().to_numpy(zero_copy_only=False)
        changes = pc.not_equal(text.slice(1), text.slice(0, n - 1)).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(changes) + 1
        if open_text is not None and text[0].as_py() != open_text:
            starts = np.concatenate([[0], starts])
        if open_text is None:
            open_text, open_digest = text[0].as_py(), digest[0].as_py()
        at = 0
        if len(starts):
            end = int(starts[0])
            yield _run_rows(np.concatenate([*ids, id_values[:end]]),
                            np.concatenate([*valid, id_valid[:end]]),
                            open_digest, open_text, at_start)
            at_start, ids, valid, at = False, [], [], int(starts[-1])
            if at > end:
                yield _closed_runs(id_col, digest, starts)
            open_text, open_digest = text[at].as_py(), digest[at].as_py()
        ids.append(id_values[at:])
        valid.append(id_valid[at:])
    if open_text is not None:
        yield _run_rows(np.concatenate(ids), np.concatenate(valid), open_digest, open_text, True)


def _closed_runs(ids: pa.Array, digest: pa.Array, starts: np.ndarray) -> pa.RecordBatch:
    """Rows of all runs that begin and end inside one batch."""
    begin, end = int(starts[0]), int(starts[-1])
    n = end - begin
    sizes = np.diff(starts)
    first = np.zeros(n, bool)
    first[starts[:-1] - begin] = True
    return pa.record_batch([
        ids.slice(begin, n), digest.slice(begin, n),
        ids.take(pa.array(np.repeat(starts[:-1], sizes))),
        pa.array(np.repeat(sizes, sizes).astype(np.int64)), pa.array(first),
        pa.repeat(pa.scalar(TaskContext.get().partitionId(), pa.int32()), n),
        pa.repeat(False, n), pa.nulls(n, pa.string())], schema=RUN_SCHEMA)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest",
                normalise: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Columns: id_col, keep_id (identifier of the row that stays), group_size,
    kept, text_sha256 (of the normalised text). `keep` is "smallest" or
    "largest" identifier. A null text counts as empty. Rows without an
    identifier stay only if their group has no other; of rows that repeat an
    identifier and its text exactly one is kept. Other columns are ignored; an
    empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       (normalise(text) if normalise else text).alias("text"))
    rows = rows.select("id", "text", F.sha2("text", 256).alias("digest"))
    order = F.col("id").desc_nulls_last() if keep == "largest" else F.col("id").asc_nulls_last()
    by_content = [F.substring("text", 1, HEAD_CHARS), F.col("digest"), order]
    runs = (rows.repartitionByRange(*by_content).sortWithinPartitions(*by_content)
            .mapInArrow(_runs, RUN_DDL).checkpoint())
    # At most two runs per range touch its edges; those with one text are one group.
    edges = (runs.where(F.col("edge_text").isNotNull())
             .groupBy("edge_text")
             .agg(F.min_by("keep_id", "part").alias("whole_keep"),
                  F.sum("group_size").alias("whole_size"), F.min("part").alias("whole_part"),
                  F.first("text_sha256").alias("whole_sha")).drop("edge_text"))
    inner = runs.where(~F.col("edge")).select(
        "id", "keep_id", "group_size", F.col("first").alias("kept"), "text_sha256")
    # At most two rows a range, without texts.
    outer = (runs.where("edge").join(F.broadcast(edges), F.col("text_sha256") == F.col("whole_sha"))
             .select("id", F.col("whole_keep").alias("keep_id"),
                     F.col("whole_size").alias("group_size"),
                     (F.col("first") & (F.col("part") == F.col("whole_part"))).alias("kept"),
                     "text_sha256"))
    return inner.unionByName(outer).withColumnRenamed("id", id_col)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest") -> DataFrame:
    """The input rows with one row left of each group of equal texts, columns unchanged."""
    marks = mark_copies(docs, id_col, text_col, keep).groupBy(F.col(id_col).alias("__id"), F.col("text_sha256").alias("__sha")).agg(
        F.max("kept").alias("__kept"), F.count("*").alias("n"))
    # Few rows of a corpus are copies, so only those are looked up; of repeated rows one stays.
    special = marks.where("not __kept or n > 1").drop("n")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).cast("long").alias("id"),
                       F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256).alias("sha"))
    rows = rows.join(special, F.col("id").eqNullSafe(F.col("__id")) & (F.col("sha") == F.col("__sha")), "left")
    again = rows.where("__kept").dropDuplicates(["id", "sha"])
    return rows.where("__kept is null").select("row.*").union(again.select("row.*"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with identical text; the largest doc_id of each group stays."""
    return mark_copies(read_table(spark, root, "documents"), keep="largest")
