"""Near-duplicate texts by SimHash fingerprints compared exactly in tiles.

Copies share a fingerprint, so only distinct fingerprints are compared. A tile
holds fingerprints with the same population count in each of four sections;
two fingerprints differ in at least as many bits as their section counts do,
so only pairs of tiles whose counts lie within the radius are compared, by
exclusive-or and bit counts over numpy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.components import roots
from shopflow.session import checkpoint_root
from shopflow.sources.tables import read_table

SECTIONS = 4            # of 16 bits each
TILE_BLOCK = 4096       # fingerprints of a tile held in memory at a time
HASH_SEED = 42
#: For each byte value, its eight bits, lowest first.
BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.int64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the lower-cased word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, HASH_SEED) for g in grams), "<u8")
    per_byte = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8, dtype=np.uint16) * 256
    counts = np.bincount(per_byte.ravel(), minlength=2048).reshape(8, 256) @ BITS
    bits = (counts.ravel() * 2 > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3) -> DataFrame:
    """(id, fp): one row per document, the fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).cast("long").alias("id"), simhash(text_col).alias("fp"))


def _compare_tiles(radius: int):
    """Per (tile, block): hold its own fingerprints, run the neighbours' past them.

    A fingerprint is linked once to each group of linked ones that it is near to,
    so a task returns fewer links than it reads rows.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, own_fp, own_node = None, np.empty(0, np.uint64), np.empty(0, np.int64)
        group = np.empty(0, np.int64)
        for batch in batches:
            tile, block, guest, fp, node = (
                c.to_numpy(zero_copy_only=False) for c in batch.columns)
            fp = fp.view(np.uint64)
            cuts = np.flatnonzero((np.diff(tile) != 0) | (np.diff(block) != 0)
                                  | (np.diff(guest) != 0)) + 1
            for i, j in zip([0, *cuts], [*cuts, len(tile)], strict=True):
                if i == j:
                    continue
                if (tile[i], block[i]) != key:
                    key = (tile[i], block[i])
                    own_fp, own_node = np.empty(0, np.uint64), np.empty(0, np.int64)
                    group = np.empty(0, np.int64)
                if not guest[i]:
                    own_fp = np.concatenate([own_fp, fp[i:j]])
                    own_node = np.concatenate([own_node, node[i:j]])
                    group = np.arange(len(own_fp))
                    continue
                for k in range(i, j, 256):
                    near = np.bitwise_count(own_fp[:, None] ^ fp[None, k:min(k + 256, j)]) <= radius
                    a, b = np.nonzero(near)
                    found = []
                    for g in np.unique(b[own_node[a] != node[k:j][b]]):
                        hit = np.flatnonzero(near[:, g])
                        groups, first = np.unique(group[hit], return_index=True)
                        itself = group[hit[own_node[hit] == node[k + g]]]
                        found += [(own_node[hit[f]], node[k + g]) for f, x in zip(first, groups, strict=True) if x not in itself]
                        group[np.isin(group, groups)] = groups[0]
                    if found:
                        yield pa.record_batch([pa.array([int(f[x]) for f in found], pa.int64()) for x in (0, 1)], ["a", "b"])

    return links


def near_links(nodes: DataFrame, radius: int = 2) -> DataFrame:
    """(a, b): links that connect all nodes whose fingerprints differ in at most `radius` bits.

    `nodes` has (fp, node) with distinct fingerprints. A fingerprint goes to
    its own tile and to the neighbouring tiles that come after it, so each pair
    meets once. Tiles with more than TILE_BLOCK fingerprints are cut in blocks
    and never held whole.
    """
    width = 64 // SECTIONS
    step = [(width + 1) ** i for i in range(SECTIONS)]
    mask = (1 << width) - 1
    ones = [F.bit_count(F.shiftrightunsigned("fp", i * width).bitwiseAND(F.lit(mask)))
            for i in range(SECTIONS)]
    nodes = nodes.select("fp", "node", F.array(*ones).alias("ones"))
    code = sum(F.col("ones")[i] * step[i] for i in range(SECTIONS))
    nodes = nodes.withColumn("tile", code)
    # As many rows as there are count vectors at most: 17 ** 4.
    sizes = (nodes.groupBy("tile").agg(F.count("*").alias("n"))
             .select("tile", F.ceil(F.col("n") / TILE_BLOCK).cast("int").alias("blocks")))
    moves = [d for d in product(range(-radius, radius + 1), repeat=SECTIONS)
             if sum(map(abs, d)) <= radius and d >= (0,) * SECTIONS]
    near = F.array(*[F.struct(*[F.lit(x).alias(f"d{i}") for i, x in enumerate(d)]) for d in moves])
    guests = nodes.select("fp", "node", "ones", F.explode(near).alias("d"))
    fits = F.lit(True)
    for i in range(SECTIONS):
        fits &= (F.col("ones")[i] + F.col(f"d.d{i}")).between(0, width)
    guests = guests.where(fits).select(
        sum((F.col("ones")[i] + F.col(f"d.d{i}")) * step[i] for i in range(SECTIONS)).alias("tile"),
        "fp", "node")
    guests = (guests.join(F.broadcast(sizes), "tile")
              .select("tile", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"),
                      F.lit(1).alias("guest"), "fp", "node"))
    own = (nodes.join(F.broadcast(sizes), "tile")
           .select("tile", F.pmod(F.xxhash64("fp"), "blocks").cast("int").alias("block"),
                   F.lit(0).alias("guest"), "fp", "node"))
    return (own.union(guests).repartition("tile", "block")
            .sortWithinPartitions("tile", "block", "guest")
            .mapInArrow(_compare_tiles(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, radius: int = 2) -> DataFrame:
    """(id_col, fingerprint, component_id) for every row of `docs`.

    The fingerprint is 16 hex digits; component_id is the smallest identifier
    reachable over links of at most `radius` differing bits, the row's own
    included. Null and blank texts have fingerprint zero and link like any
    other. Rows without an identifier get a null component and link nothing.
    """
    checkpoint_root(docs.sparkSession)
    members = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    nodes = members.where("id is not null").groupBy("fp").agg(F.min("id").alias("node"))
    # Several fingerprints whose smallest identifier is the same row's are linked by it.
    nodes = nodes.checkpoint()
    component = roots(near_links(nodes, radius))
    classes = (nodes.join(component, "node", "left")
               .select("fp", F.coalesce("root", "node").alias("component_id")))
    return (members.join(classes, "fp", "left")
            .select(F.col("id").alias(id_col),
                    F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, radius: int = 2) -> DataFrame:
    """The input rows with the smallest identifier of each component, columns unchanged.

    Rows without an identifier stay.
    """
    marks = near_duplicates(docs, id_col, text_col, shingle, radius)
    gone = (marks.where(F.col(id_col) != F.col("component_id"))
            .select(F.col(id_col).alias("__gone")))
    return docs.join(gone, docs[id_col] == gone["__gone"], "left_anti")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of the documents table: 3-word shingles, 2 differing bits."""
    return near_duplicates(read_table(spark, root, "documents"), shingle=3, radius=2)
