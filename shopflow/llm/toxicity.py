"""Toxic documents, found by insults even if they are spelt with gaps or extra characters.

A document counts as toxic for its worst passage. Which words and phrases are
insults is first learnt from labelled documents: those met in several contexts of
toxic documents and far more often there than in clean ones, which may quote an
insult or be mislabelled. A string-kernel machine starts from them and is then
trained on the labelled sentences. It reads texts through overlapping windows in
which white space and punctuation don't count, and a logistic curve turns the
worst window's value into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.labelled import held_out_fold, sample_texts
from shopflow.llm.string_kernel import MARKS, StringMachine, train
from shopflow.sources.tables import read_table

#: Labelled documents of either class that a fit reads at most.
FIT_DOCUMENTS = 2000
#: Of these, documents of either class whose sentences train the machine, and as many for the logistic curve.
SENTENCE_DOCUMENTS = 500
#: Clean words, the commonest first, that a fit looks at.
CLEAN_WORDS = 100_000
#: Folds and the one that no model learns from.
HELD_OUT = (5, 0)
#: Words of one fit: suspected insults, and clean words per mining step.
FIT_INSULTS, FIT_CLEAN = 1000, 6000
#: How many times more often an insult occurs in toxic documents, counts smoothed by SMOOTHING.
INSULT_RATIO, SMOOTHING = 5.0, 0.5
#: Contexts and deviation from chance, in standard deviations, that make a phrase an insult.
PHRASE_CONTEXTS, PHRASE_DEVIATION = 3, 5.0
SENTENCE_END = re.compile(r"(?<=\w\w[.!?])\s+(?=\w\w)")
#: Characters of text that a worker reads at a time.
BLOCK_CHARS = 200_000


@dataclass
class ToxicityModel:
    """Value of a window, and the logistic curve from the worst window to a probability."""

    machine: StringMachine
    slope: float = 4.0
    middle: float = 0.5

    def worst(self, texts: list[str | None]) -> np.ndarray:
        """Value of each text's worst window."""
        out, block, size = [np.zeros(0)], [], 0
        for text in texts:
            block.append((text or "").replace("\0", " "))
            size += len(block[-1])
            if size >= BLOCK_CHARS:
                out.append(self.machine.worst_windows(block)[0])
                block, size = [], 0
        return np.concatenate([*out, self.machine.worst_windows(block)[0]])

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * (worst - self.middle)))


def _ratio(toxic, clean, toxic_total, clean_total):
    """How much more often toxic texts use a word than clean ones."""
    return (toxic + SMOOTHING) / (clean * toxic_total / clean_total + SMOOTHING)


def _insults(stats: pd.DataFrame, toxic: int, clean: int) -> pd.Series:
    """Which words and phrases are so much more frequent in toxic documents that they count as insults."""
    single = ~stats.word.str.contains(" ", regex=False)
    ratio = _ratio(stats.toxic_uses, stats.clean_uses, toxic, max(clean, 1))
    found = (stats.toxic >= 2) & (ratio >= INSULT_RATIO)
    # There are many more phrases than words, so chance makes more of them look toxic.
    share, uses = toxic / max(toxic + clean, 1), stats.toxic_uses + stats.clean_uses
    deviation = (stats.toxic_uses - uses * share) / np.sqrt(np.maximum(uses * share * (1 - share), 1e-9))
    known = set(stats.word[single & found])
    new = np.array([known.isdisjoint(w.split(" ")) for w in stats.word], bool)
    return found & (single | (new & (stats.toxic >= PHRASE_CONTEXTS) & (deviation >= PHRASE_DEVIATION)))


class _Examples:
    """Strings to train on: insults, clean words, and the worst windows of labelled sentences."""

    def __init__(self, stats: pd.DataFrame, toxic_uses: int, clean_uses: int):
        stats = stats.sort_values(["toxic", "word"], ascending=[False, True])
        suspected = _insults(stats, toxic_uses, clean_uses)
        insults = stats[suspected].head(FIT_INSULTS)
        clean = stats[(stats.clean > 0) & ~suspected & ~stats.word.str.contains(" ", regex=False)]
        self.clean = list(clean.sort_values(["clean", "word"], ascending=[False, True]).word)
        names = list(insults.word.str.replace(" ", ""))
        bent = [w[:i] + c + w[i:] for w in names[:200] for i, c in ((len(w) // 3 + 1, "x"), (2 * len(w) // 3, "0"))]
        self.good = names + bent
        self.weight = np.r_[insults.toxic, np.repeat(insults.toxic[:200] / 4, 2)].astype(float)
        self.words = self.clean[:FIT_CLEAN]
        self.sentences: dict[tuple[str, bool], int] = {}

    def machine(self) -> StringMachine:
        for _ in range(3):              # then add the clean words that look worst
            windows = list(self.sentences)
            strings = self.good + self.words + [w for w, _ in windows]
            positive = np.r_[np.arange(len(self.good) + len(self.words)) < len(self.good), [y for _, y in windows]]
            machine = train(strings, positive, np.r_[self.weight, np.ones(len(self.words)), list(self.sentences.values())])
            values = machine.values(self.clean) if self.clean else np.zeros(0)
            worst = np.argsort(-values, kind="stable")[:FIT_CLEAN // 2]
            self.words = list(dict.fromkeys([*self.words, *(self.clean[i] for i in worst if values[i] > -0.5)]))
        return machine

    def add_sentences(self, machine: StringMachine, text: str, toxic: bool) -> None:
        """Every sentence of a clean text is clean; of a toxic text, only the worst need be toxic."""
        values, windows = machine.worst_windows(SENTENCE_END.split(text.replace("\0", " ")))
        chosen = [int(np.argmax(values))] if toxic else np.flatnonzero(values > -0.5)
        for window in {windows[i] for i in chosen if windows[i] and values[i] > -0.5}:
            self.sentences[window, toxic] = self.sentences.get((window, toxic), 0) + 1


def _fit_curve(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve, by Newton steps with a weak prior."""
    beta, prior = np.array([-2.0, 4.0]), np.array([-2.0, 4.0])
    x = np.column_stack([np.ones(len(worst)), worst])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        grad = x.T @ (toxic - p) - 0.05 * (beta - prior)
        beta = beta + np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2),
                                              grad), -2, 2)
    slope = max(beta[1], 0.5)
    return float(slope), float(-beta[0] / slope)


def _word_contexts(labelled: DataFrame) -> DataFrame:
    """(word, toxic, clean, toxic_uses, clean_uses) of every word, and of phrases that toxic texts repeat.

    toxic and clean say in how many contexts, told by the word before, each class
    has it. Copies of a passage repeat its contexts, so they don't make its words
    suspicious. Uses count a context once for each text that has it.
    """
    plain = F.translate(F.lower(F.coalesce("text", F.lit(""))), MARKS, "")
    words = labelled.select("label", F.concat(F.array(F.lit("")), F.split(F.trim(plain), r"\s+")).alias("words"))
    longer = lambda pairs, n: F.zip_with(pairs, F.slice("words", F.lit(n + 1), F.size("words")),
                                         lambda before, word: F.concat(before, F.lit(" "), word))
    one = longer(F.col("words"), 1)
    two = longer(one, 2)
    pair = F.explode(F.array_distinct(F.array_compact(F.concat(one, two, longer(two, 3)))))
    pairs = words.select("label", pair.alias("pair")).groupBy("label", "pair").count()
    pairs = pairs.withColumn("word", F.expr("substring(pair, instr(pair, ' ') + 1)")).where("word <> ''")
    toxic, clean = F.col("label") == 1, F.col("label") == 0
    uses = lambda known: F.sum(F.when(known, F.col("count")).otherwise(0))
    return pairs.groupBy("word").agg(F.count_if(toxic).alias("toxic"), F.count_if(clean).alias("clean"),
                                     uses(toxic).alias("toxic_uses"), uses(clean).alias("clean_uses")
                                     ).where((F.instr("word", " ") == 0) | (F.col("toxic") >= PHRASE_CONTEXTS))


def _examples(labelled: DataFrame) -> _Examples:
    """The words that may be insults and the commonest others, chosen before they come to the driver."""
    stats = _word_contexts(labelled).checkpoint()
    single = F.instr("word", " ") == 0
    toxic, clean = (n or 0 for n in stats.where(single).agg(F.sum("toxic_uses"), F.sum("clean_uses")).first())
    ratio = _ratio(F.col("toxic_uses"), F.col("clean_uses"), F.lit(toxic), F.lit(max(clean, 1)))
    may_insult = (F.col("toxic") >= 2) & (ratio >= INSULT_RATIO * 0.999)       # the exact rule follows
    common = stats.where(single & ~may_insult & (F.col("clean") > 0)).orderBy(F.col("clean").desc(), "word").limit(CLEAN_WORDS)
    insults = stats.where(may_insult).orderBy(F.col("toxic").desc(), "word").limit(CLEAN_WORDS)
    return _Examples(insults.union(common).toPandas(), toxic, clean)


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn from a bounded sample of (text, label) rows, label 1 being toxic.

    The same rows give the same model, whatever their order or files. Without
    both labels every text gets a low probability.
    """
    examples = _examples(labelled)
    machine = examples.machine()
    labelled = labelled.where("label is not null").select("text", "label")
    half = F.crc32(F.coalesce("text", F.lit("")).cast("binary")) % 2       # the curve needs texts new to the machine

    def chosen(part: int) -> Iterator[Row]:
        texts = labelled.where(half == part).orderBy(F.xxhash64("text"), "text")
        for label in (1, 0):
            yield from texts.where(F.col("label") == label).limit(SENTENCE_DOCUMENTS).toLocalIterator()

    for row in chosen(0):
        examples.add_sentences(machine, row["text"] or "", row["label"] == 1)
    model = ToxicityModel(examples.machine())
    worst, toxic = [], []
    for row in chosen(1):
        worst.append(model.worst([row["text"]])[0])
        toxic.append(float(row["label"]))
    if len(set(toxic)) == 2:
        model.slope, model.middle = _fit_curve(np.array(worst), np.array(toxic))
    return model


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The input with column toxicity: the probability that the whole text is toxic.

    An input column of that name is replaced.
    Null and empty texts have no window and get the lowest probability.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)   # a fixed number of weights

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.probability(shared.value.worst(list(texts))))

    return docs.withColumn("toxicity", toxicity(F.col(text_col).cast("string")))


def fit_on_tables(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the labels table, leaving out the held-out fold."""
    return fit(sample_texts(docs, labels.where(~held_out_fold(*HELD_OUT)), "toxic", FIT_DOCUMENTS))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5,
               text_col: str = "text") -> DataFrame:
    """The input rows whose text is not toxic, columns unchanged."""
    marked = score(docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("__text")),
                   model, "__text")
    return marked.where(F.col("toxicity") < threshold).select("row.*")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (1 from 0.5 up)."""
    docs = read_table(spark, root, "documents")
    model = fit_on_tables(docs, read_table(spark, root, "labels"))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out_fold(*HELD_OUT).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
