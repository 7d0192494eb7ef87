"""Text quality from compressed sizes.

Two zstandard dictionaries are built, one from good and one from bad labelled
text. A text that the good dictionary shortens more than the bad one reads like
good text. The difference of the two sizes, per byte of text, is turned into a
probability by a logistic curve fitted on the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.labelled import held_out_fold, sample_texts
from shopflow.sources.tables import read_table

#: Labelled documents of either class that a fit reads at most, and blocks per dictionary.
FIT_DOCUMENTS, FIT_BLOCKS = 2000, 20_000
#: Folds and the one that no model learns from.
HELD_OUT = (4, 2)
#: Texts are compressed in blocks of this many bytes, so the dictionary matters throughout.
BLOCK_BYTES = 300
DICTIONARY_BYTES = 112_640
LEVEL = 3
#: A text counts as if this many bytes of average text followed it, so a few words decide little.
PRIOR_BYTES = 40


def blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary from sample blocks; too few samples are used as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


@dataclass
class QualityModel:
    """The two dictionaries, average advantage of good text, and the curve's two numbers."""

    good: bytes
    bad: bytes
    usual: float = 0.0
    slope: float = 10.0
    middle: float = 0.0

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for data in (self.good, self.bad):
            book = zstandard.ZstdCompressionDict(data)
            book.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=book, write_content_size=False,
                                                write_dict_id=False, write_checksum=False))
        return out

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    def advantage(self, text: str | None) -> float:
        """Bytes that the good dictionary saves per byte of text: of the whole and of its worst block."""
        good, bad = self.compressors
        parts = blocks(text)
        saved = np.array([len(bad.compress(b)) - len(good.compress(b)) for b in parts], float)
        size = np.array([len(b) for b in parts], float)
        whole = (saved.sum() + self.usual * PRIOR_BYTES) / (size.sum() + PRIOR_BYTES)
        each = (saved + self.usual * PRIOR_BYTES) / (size + PRIOR_BYTES)
        return float(whole + each.min(initial=self.usual)) / 2

    def probability(self, advantage: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (advantage - self.middle), -50, 50)))


def _fit_curve(value: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve by Newton steps with a weak ridge."""
    scale = value.std() or 1.0
    x = np.column_stack([np.ones(len(value)), value / scale])
    beta, ridge = np.array([0.0, 1.0]), np.diag([1e-3, 1e-3])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hess = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge
        beta = beta + np.clip(np.linalg.solve(hess, x.T @ (weight * (good - p)) - ridge @ beta), -2, 2)
    slope = max(beta[1], 1e-3)
    return float(slope / scale), float(-beta[0] * scale / slope)


def fit(labelled: DataFrame, good_share: float) -> QualityModel:
    """Learn from a bounded sample of (doc_id, text, label) rows, label 1 being good.

    Half of them build the dictionaries, the other half the curve, which takes
    `good_share` as the share of good texts at large. If a class has no text,
    the score says nothing and every text gets 0.5.
    """
    mixed = labelled.orderBy(F.xxhash64("doc_id"), "doc_id")     # so copies don't fill a dictionary
    sample = mixed.select(F.coalesce("text", F.lit("")).alias("text"), (F.col("label") == 1).alias("good")).toPandas()
    share = {True: good_share, False: 1 - good_share}
    samples = {}
    for good in (True, False):
        texts = sample.text[sample.good == good]
        samples[good] = [b for t in texts[::2] for b in blocks(t)][:FIT_BLOCKS]
    if not samples[True] or not samples[False]:
        return QualityModel(b"\0" * 8, b"\0" * 8, slope=0.0)
    model = QualityModel(build_dictionary(samples[True]), build_dictionary(samples[False]))
    curve = pd.concat([sample[sample.good][1::2], sample[~sample.good][1::2]])
    if curve.good.nunique() < 2:
        curve = sample
    counts = curve.good.value_counts()
    weight = curve.good.map({k: share[k] / counts[k] for k in counts.index}).to_numpy(float)
    weight *= len(curve) / weight.sum()
    good = curve.good.to_numpy(float)
    plain = np.array([model.advantage(t) for t in curve.text])
    model.usual = float(np.average(plain, weights=weight))
    value = np.array([model.advantage(t) for t in curve.text])
    model.slope, model.middle = _fit_curve(value, good, weight)
    return model


def score(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The input with column quality: the probability that the whole text is good.

    Null and empty texts get the score of average text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)   # two dictionaries of fixed size

    @F.pandas_udf("double")
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.fromiter(map(shared.value.advantage, texts), float, len(texts))
            yield pd.Series(shared.value.probability(values))

    return docs.withColumn("quality", quality(F.col(text_col).cast("string")))


def rated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and predicted (1 from 0.7 up)."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    known = read_table(spark, root, "labels").where(~held_out_fold(*HELD_OUT))
    good_share = known.agg(F.avg("quality")).first()[0] or 0.0
    model = fit(sample_texts(docs, known, "quality", FIT_DOCUMENTS), good_share)
    return score(docs, model).select(
        "doc_id", held_out_fold(*HELD_OUT).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.7).cast("int").alias("predicted"))
