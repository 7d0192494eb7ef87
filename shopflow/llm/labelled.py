"""Labelled texts for training: the held-out fold and a bounded sample."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out_fold(folds: int, fold: int, id_col: str = "doc_id") -> Column:
    """Whether a row belongs to the fold that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def sample_texts(docs: DataFrame, labels: DataFrame, label_col: str, limit: int) -> DataFrame:
    """(doc_id, text, label) of at most `limit` labels of either class, chosen by a hash of doc_id.

    The labels are chosen first, so only the texts that are needed leave the scan.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select("doc_id", F.col(label_col).alias("label"))
    chosen = reduce(DataFrame.union, [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
                                      for k in (1, 0)])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")    # at most 2 * limit rows
