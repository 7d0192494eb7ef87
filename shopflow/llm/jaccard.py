"""Texts whose word n-grams overlap by a Jaccard similarity, found by T-occurrence search.

Equal n-gram sets are one class, so copies cost nothing. Whoever is similar to
a set holds at least T of its n-grams. Two filters choose where to look:

1. Of two similar sets, the smallest hashes must agree in part. A set too few
   of whose smallest hashes occur elsewhere has no partner and goes no further.
2. Of the rest, the rarest of those hashes say which sets meet in one task.

A task holds inverted lists of its sets. Each search merges the short lists and
looks the remaining candidates up in the long ones (DivideSkip).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.components import roots
from shopflow.session import checkpoint_root
from shopflow.sources.tables import read_table

#: n-grams of the inverted lists that one task holds at a time.
BLOCK_GRAMS = 1_000_000
#: Up to so many identifiers are sent to every executor; more are joined by shuffling.
BROADCAST_IDS = 1_000_000
#: How much dearer a step of a merge is than a look into a long list (DivideSkip's mu).
LONG_LIST_COST = 0.0085


def gram_set(text: str | None, size: int = 3) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams; the whole sequence if it is shorter."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    grams = [b" ".join(words)] if len(words) <= size else map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, grams), np.uint64))


def _loose(n, percent: int):
    """How many n-grams of a set of n a similar set may lack."""
    return n - -(-n * percent // 100)


def _key(grams: np.ndarray) -> str:
    """Names a set; equal sets have equal keys."""
    return xxhash.xxh3_128_hexdigest(grams.tobytes())


def _node(key: str) -> int:
    """A short name of a set, for choosing candidates only."""
    return int.from_bytes(bytes.fromhex(key[:16]), "little", signed=True)


def _profile(size: int, percent: int):
    """Per text: the size of its set, the set's names and its smallest hashes."""

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, keys, least = [], [], []
            for text in batch.column(1):
                grams = gram_set(text.as_py(), size)
                n.append(len(grams))
                keys.append(_key(grams))
                least.append(grams[:2 * _loose(len(grams), percent) + 1].view(np.int64))
            offsets = np.cumsum([0, *map(len, least)], dtype=np.int32)
            values = pa.array(np.concatenate(least) if least else [], pa.int64())
            yield pa.record_batch([
                batch.column(0), pa.array(n, pa.int64()), pa.array(keys, pa.string()), pa.array(map(_node, keys), pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets), values)], ["id", "n", "key", "node", "least"])

    return profiles


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    """(node, n, place): sets that may have a partner; two similar ones share a place.

    `sets` has node, n and least. A partner may lack e of a set's n-grams. So the
    2e + 1 smallest hashes of the larger set share e' + 1 or more with those of
    the smaller one, whose e is e'. `common` is what is certain for a set of n.
    """
    smaller = F.ceil(F.col("n") * percent / 100)
    surely = F.ceil(smaller * percent / 100)
    common = F.least(smaller - surely + 1, surely).cast("int")
    grams = sets.select("node", "n", F.explode("least").alias("gram"))
    # Sets that drop out in one round no longer count as partners in the next.
    for _ in range(3):
        lists = grams.groupBy("gram").agg(F.count("*").alias("length"), F.min("node").alias("place")).where("length > 1")
        held = (grams.join(lists, "gram").groupBy("node", "n")
                .agg(F.array_sort(F.collect_list(F.struct("length", "gram", "place"))).alias("held"))
                .where(F.size("held") >= common).checkpoint())
        grams = held.select("node", "n", F.explode("held.gram").alias("gram"))
    # Of two partners' common hashes, the rarest is among these of either.
    few = F.slice("held", F.lit(1), F.size("held") - common + 1)
    return held.select("node", "n", F.explode(F.array_distinct(F.transform(few, lambda g: g["place"]))).alias("place"))


class _Lists:
    """Inverted lists over a block of sets."""

    def __init__(self, keys: list[str], sets: list[np.ndarray]):
        self.keys, self.sizes = keys, np.array([len(s) for s in sets])
        self.place = {key: i for i, key in enumerate(keys)}
        self.group = np.arange(len(sets))                           # sets known to be linked have one number
        grams, owners = np.concatenate(sets), np.repeat(self.group, self.sizes)
        order = np.argsort(grams, kind="stable")
        self.owners = owners[order]
        self.grams, self.starts = np.unique(grams[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(grams))

    def search(self, grams: np.ndarray, percent: int, skip: int = -1) -> np.ndarray:
        """The sets with a similarity of `percent` or more, but for those of group `skip`."""
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        at = at[self.grams[at] == grams]
        least = -(-len(grams) * percent // 100)                     # T: fewer are never enough
        if len(at) < least:
            return np.empty(0, np.int64)
        lengths = self.ends[at] - self.starts[at]
        at = at[np.argsort(lengths, kind="stable")]
        n_long = min(least - 1, int(least / (LONG_LIST_COST * np.log2(lengths.max() + 1) + 1)))
        short, long = at[:len(at) - n_long], at[len(at) - n_long:]
        # The lists are sorted runs, which a stable sort merges.
        merged = np.sort(np.concatenate([self.owners[self.starts[i]:self.ends[i]] for i in short]), kind="stable")
        first = np.flatnonzero(np.diff(merged, prepend=-1))
        found, hits = merged[first], np.diff(first, append=len(merged))
        needed = -(-percent * (len(grams) + self.sizes[found]) // (100 + percent))
        stays = (hits + n_long >= needed) & (self.group[found] != skip)
        found, hits, needed = found[stays], hits[stays], needed[stays]
        for left, i in zip(range(n_long - 1, -1, -1), long, strict=True):
            if not len(found):
                break
            run = self.owners[self.starts[i]:self.ends[i]]
            hits = hits + (run[np.minimum(np.searchsorted(run, found), len(run) - 1)] == found)
            stays = hits + left >= needed
            if not stays.all():
                found, hits, needed = found[stays], hits[stays], needed[stays]
        return found

    def link(self, key: str, grams: np.ndarray, percent: int) -> list[str]:
        """One set of every group that the given set joins; they are one group from now on."""
        own = self.place.get(key)
        found = self.search(grams, percent, -1 if own is None else self.group[own])
        groups, one = np.unique(self.group[found], return_index=True)
        if len(groups):
            joined = groups if own is None else np.append(groups, self.group[own])
            self.group[np.isin(self.group, joined)] = joined[0]
        return [self.keys[i] for i in found[one]]


def _search_blocks(percent: int):
    """Per (place, block): build the lists of its own sets, then search them for every set of the place.

    Rows are place, block, guest, key, grams; own sets come first. A set gives
    one link for each group of linked sets it joins, not one for each partner.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, own, lists = None, {}, None
        for batch in batches:
            found = []
            for place, block, guest, key, grams in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (place, block) != at:
                    at, own, lists = (place, block), {}, None
                grams = np.frombuffer(grams, np.uint64)
                if not guest:
                    own[key] = grams
                    continue
                lists = lists or _Lists(list(own), list(own.values()))
                found += [(key, other) for other in lists.link(key, grams, percent)]
            yield pa.record_batch([pa.array([a for a, _ in found], pa.string()), pa.array([b for _, b in found], pa.string())],
                                  ["a", "b"])

    return links


def similar_links(docs: DataFrame, sets: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """(a, b): links between keys that connect all similar sets.

    `docs` has id and text, `sets` one row per distinct set: key, node, n, least
    and the id of a text that has it.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [gram_set(text.as_py(), size) for text in batch.column(0)]
            keys = [_key(s) for s in found]
            yield pa.record_batch([pa.array(map(_node, keys), pa.int64()), pa.array(keys, pa.string()),
                                   pa.array([s.tobytes() for s in found], pa.binary())], ["node", "key", "grams"])

    meetings = _meetings(sets, percent).checkpoint()
    blocks = meetings.groupBy("place").agg(F.ceil(F.sum("n") / BLOCK_GRAMS).cast("int").alias("blocks"), F.count("*").alias("sets"))
    rows = meetings.join(blocks.where("sets > 1"), "place").select("node", "place", "blocks")
    own = rows.select("node", "place", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"), F.lit(0).alias("guest"))
    guests = rows.select("node", "place", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), F.lit(1).alias("guest"))
    # A block without sets of its own has nobody to be found.
    guests = guests.join(own.select("place", "block").distinct(), ["place", "block"], "left_semi").select(own.columns)
    wanted = sets.join(rows.select("node").distinct(), "node", "left_semi").select("id").checkpoint()
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = docs.join(wanted, "id", "left_semi").select("text").mapInArrow(grams, "node long, key string, grams binary")
    return (own.union(guests).join(texts.dropDuplicates(["node", "key"]), "node").select("place", "block", "guest", "key", "grams")
            .repartition("place", "block").sortWithinPartitions("place", "block", "guest")
            .mapInArrow(_search_blocks(percent), "a string, b string"))


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3,
                  percent: int = 90) -> DataFrame:
    """(id_col, n_shingles, component_id) for every row of `docs`.

    n_shingles counts the distinct n-grams of `size` words, A-Z in lower case;
    component_id is the smallest identifier reachable over links between texts
    of which 100 * common n-grams >= percent * all n-grams of both, the row's own
    included. A text of fewer words is one n-gram. Texts without words and null
    texts are linked with nothing, and so are rows without an identifier, whose
    component is null. Rows that repeat an identifier count as documents of their own.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = docs.mapInArrow(_profile(size, percent), "id long, n long, key string, node long, least array<long>").checkpoint()
    sets = rows.where("n > 0 and id is not null").groupBy("key").agg(
        F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("node", "n", "least")]).checkpoint()
    linked = sets.select("key", "id").join(roots(similar_links(docs, sets, size, percent)).withColumnRenamed("node", "key"), "key")
    smallest = linked.groupBy("root").agg(F.min("id").alias("component"))
    classes = (sets.select("key", "id").join(linked.select("key", "root").join(smallest, "root"), "key", "left")
               .select("key", F.coalesce("component", "id").alias("component")))
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return (rows.select("id", "n", "key").join(classes, "key", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), component).alias("component_id")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents of the documents table that share nine tenths of their 3-word shingles."""
    return similar_texts(read_table(spark, root, "documents"), size=3, percent=90)
