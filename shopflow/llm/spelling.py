"""Spelling variants: words one edit apart, and the common spelling each belongs to.

Every possible single edit of a word is looked up in Bloom filters of the whole
vocabulary, one filter per word length. Only edits that a filter knows are
spelt out and joined with the vocabulary, which removes the false positives. A
pair is found once: by dropping a letter of the longer word, or by raising a
letter of the one that comes first in the alphabet.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.text_sql import lower_ascii
from shopflow.session import checkpoint_root

#: Letters a word can hold: a to z and U+00C0 to U+00FF.
LETTERS = string.ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))
#: A larger vocabulary is searched in several passes, each with filters of so many words.
WORDS_PER_PASS = 4_000_000
BITS_PER_WORD = 32
PROBES = 1_000_000          # edits held in memory at a time
BASE = 0x9E3779B97F4A7C15   # odd, so it has an inverse among 64-bit numbers
INVERSE = pow(BASE, -1, 2 ** 64)


def letter_runs(text: Column) -> Column:
    """The maximal runs of letters in a text, A-Z in lower case; none for null."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[^A-Za-zÀ-ÿ]+")
    return F.array_remove(F.transform(parts, lower_ascii), "")


def count_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): how often each word of at least `min_length` characters occurs."""
    return (words.where(F.length("word") >= min_length).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def _powers(n: int) -> np.ndarray:
    steps = np.full(n + 1, BASE, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _codes(words: list[str], length: int) -> np.ndarray:
    """Code points of equally long words, one row each."""
    return np.array(words, f"<U{length}").view(np.uint32).reshape(len(words), length).astype(np.uint64)


def _spread(key: np.ndarray) -> np.ndarray:
    key = (key ^ key >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    key = (key ^ key >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return key ^ key >> np.uint64(31)


def _mask(spread: np.ndarray) -> np.ndarray:
    """Four bits of a 64-bit block."""
    bits = np.zeros_like(spread)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (spread >> np.uint64(shift) & np.uint64(63))
    return bits


def _places(spread: np.ndarray, blocks: int) -> np.ndarray:
    return ((spread >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, list[str]]]:
    """(length, row numbers, words) of the batch, one length at a time."""
    words = batch.column(0).to_pylist()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield int(length), rows, [words[i] for i in rows]


def _filters(words: DataFrame, part: int, parts: int) -> dict[int, np.ndarray]:
    """Per word length the blocks of a Bloom filter of every `parts`-th word.

    At most 4 bytes a word, and WORDS_PER_PASS words or so.
    """
    words = words.where(F.pmod(F.xxhash64("word"), F.lit(parts)) == part)
    sizes = {r.length: max(1, r.n * BITS_PER_WORD // 64) for r in words.groupBy(
        F.length("word").alias("length")).agg(F.count("*").alias("n")).collect()}

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, some in _by_length(batch):
                spread = _spread((_codes(some, length) * _powers(length)[:-1]).sum(1, dtype=np.uint64))
                yield pa.record_batch([
                    pa.repeat(pa.scalar(length, pa.int32()), len(some)), pa.array(_places(spread, sizes[length])),
                    pa.array(_mask(spread).view(np.int64))], ["length", "place", "bits"])

    rows = (words.select("word").mapInArrow(blocks, "length int, place long, bits long")
            .groupBy("length", "place").agg(F.bit_or("bits").alias("bits")).toArrow())
    length, place, bits = (rows.column(i).to_numpy() for i in range(3))
    filters = {}
    for k, size in sizes.items():
        filters[k] = np.zeros(size, np.uint64)
        own = length == k
        filters[k][place[own]] = bits[own].view(np.uint64)
    return filters


def _known_edits(shared: Broadcast):
    """Per word: the edits of it that the broadcast filters may know."""
    letters = np.array([ord(c) for c in LETTERS], np.uint64)

    def known(keys: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        spread = _spread(keys)
        bits = _mask(spread)
        return blocks[_places(spread, len(blocks))] & bits == bits

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = shared.value
        for batch in batches:
            for length, rows, words in _by_length(batch):
                same, shorter = filters.get(length), filters.get(length - 1)
                if same is None and shorter is None:
                    continue
                power = _powers(length)
                step = max(1, PROBES // (length * len(letters)))
                for at in range(0, len(words), step):
                    some = words[at:at + step]
                    codes = _codes(some, length)
                    terms = codes * power[:-1]
                    whole = terms.sum(1, dtype=np.uint64)
                    found = []
                    if shorter is not None:
                        before = np.cumsum(terms, 1, dtype=np.uint64) - terms
                        keys = before + (whole[:, None] - before - terms) * np.uint64(INVERSE)
                        last = np.ones_like(codes, bool)        # of a run of one letter
                        last[:, :-1] = codes[:, :-1] != codes[:, 1:]
                        w, i = np.nonzero(last)
                        hit = known(keys[w, i], shorter)
                        found += [(k, some[k][:j] + some[k][j + 1:]) for k, j in zip(w[hit], i[hit], strict=True)]
                    if same is not None:
                        for first in range(0, length, cut := max(1, PROBES // (len(some) * len(letters)))):
                            piece = codes[:, first:first + cut]
                            w, i, c = np.nonzero(letters > piece[:, :, None])
                            keys = whole[w] + (letters[c] - piece[w, i]) * power[first + i]
                            hit = known(keys, same)
                            found += [(k, some[k][:j] + LETTERS[x] + some[k][j + 1:]) for k, j, x in zip(
                                w[hit], first + i[hit], c[hit], strict=True)]
                    if found:
                        source = pa.array([int(rows[at + k]) for k, _ in found])
                        yield pa.record_batch([batch.column(0).take(source), batch.column(1).take(source),
                                               pa.array([edit for _, edit in found], pa.string())], ["word", "n", "other"])

    return edits


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n, other, other_n): every pair of words one edit apart, in both directions.

    `counts` has distinct words of LETTERS with their counts. One edit inserts,
    deletes or replaces one character.
    """
    total = counts.count()
    parts = -(-total // WORDS_PER_PASS) or 1
    # Each word is asked about a thousand edits, so a small vocabulary is spread as well.
    tasks = max(counts.sparkSession.sparkContext.defaultParallelism, total // 50_000)
    spread = counts.select("word", "n").repartition(tasks, "word")
    pairs = None
    for part in range(parts):
        filters = counts.sparkSession.sparkContext.broadcast(_filters(counts, part, parts))
        found = spread.mapInArrow(_known_edits(filters), "word string, n long, other string")
        pairs = found if pairs is None else pairs.union(found)
    pairs = pairs.join(counts.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    pairs = pairs.select("word", "n", "other", "other_n").checkpoint()
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def group_variants(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """The common spelling of every word of `counts` (word, n).

    word, form, root, n, n_near, form_n: `form` is the near word of largest n
    (ties: the first in code-point order) if it occurs at least `ratio` (2 or
    more) times as often as the word, else null; `root` is where the forms
    lead in the end, the word itself without a form; `n_near` counts near
    words. Rows with a null word are left out; an empty table gives an empty
    result.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.where("word is not null").select("word", F.col("n").cast("long").alias("n")).checkpoint()
    best = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    rows = counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.less") >= F.col("n") * ratio, F.col("best")).alias("best"))
    rows = rows.select("word", "n", "n_near", F.col("best.other").alias("form"), (-F.col("best.less")).alias("form_n")).checkpoint()
    return (rows.join(_ends(rows.where("form is not null").select("word", "form")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _ends(forms: DataFrame) -> DataFrame:
    """(word, root): where each chain of forms ends. Every round doubles the steps taken."""
    ends = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = ends.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        ends = further.select("word", "root")
        if further.where("next is not null").isEmpty():
            return ends


def variants_in_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Spelling variants among the longer words of whole texts; see `group_variants`."""
    return group_variants(count_words(docs.select(F.explode(letter_runs(F.col(text_col))).alias("word"))))
