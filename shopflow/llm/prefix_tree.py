"""Conversations as a tree of shared openings, with totals over every subtree.

A node stands for all conversations that begin with the same turns. Totals are
rolled up by centroid decomposition, so neither a deep nor a broad tree makes
one task or a long row of steps: a component is cut at the node that leaves no
piece with more than half of it, the total of what hangs below the cut is added
to the nodes between it and the component's top, and the pieces go on alone. All
components are cut in the same round, until each is small enough for one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import checkpoint_root

#: Components of more turns (each conversation's own counted) are cut further.
COMPONENT_TURNS = 2_000
#: Identifiers that share all but so many low bits are spelt out as one piece.
PIECE_BITS = 12
ROOT = ""


def numbered(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, role, text): turns counted from 1 in the order of turn, role and text.

    Null turns come first; a null role or text becomes empty. Rows without a
    conv_id are left out, and repeated rows are repeated turns.
    """
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", F.row_number().over(order).alias("depth"), "role", "text")


def _steps(turns: DataFrame) -> DataFrame:
    """Every turn of every conversation with the node it leads to and the node before.

    A node is named by 128 bits that combine the hashes of all turns up to it,
    each hashed with its place.
    """
    order = Window.partitionBy("conv_id").orderBy("depth")
    whole = Window.partitionBy("conv_id")
    rows = numbered(turns)
    for i in (1, 2):
        rows = rows.withColumn(f"k{i}", F.bit_xor(F.xxhash64(F.lit(i), "depth", "role", "text")).over(order))
    rows = rows.select("conv_id", "depth", F.octet_length("text").alias("bytes"), F.concat_ws("-", F.hex("k1"), F.hex("k2")).alias("node"))
    return rows.select("*", F.lag("node", 1, ROOT).over(order).alias("parent"), F.first("node").over(order).alias("top"),
                       F.max("depth").over(whole).alias("turns"))


def _cut(tree: DataFrame, steps: DataFrame) -> DataFrame:
    """One round: every component of `tree` cut at its centroid.

    `tree` has node, conv_id (a member), depth, parent, part (component), size
    (turns below the node, inside the component), whole (of the component),
    own values leaves and saved, and what was added so far, more_leaves and
    more_saved. A cut node becomes a component without values.
    """
    above = 2 * F.col("size") >= F.col("whole")         # only the centroid and what lies between it and the top
    cuts = tree.where(above).groupBy("part").agg(F.max(F.struct("depth", "node", "size")).alias("cut"))
    below = steps.join(cuts.select("part", F.col("cut.node").alias("parent")), "parent").select("part", "conv_id", F.col("node").alias("piece"))
    tree = (tree.join(cuts, "part").join(below, ["part", "conv_id"], "left")
            .withColumn("piece", F.when(F.col("depth") > F.col("cut.depth"), F.col("piece")))
            .withColumn("is_cut", F.col("node") == F.col("cut.node"))).checkpoint()
    totals = tree.where("is_cut or piece is not null").groupBy("part").agg(
        F.sum("leaves").alias("part_leaves"), F.sum("saved").alias("part_saved"))

    def kept(column: str) -> Column:
        return F.when(F.col("is_cut"), 0).otherwise(F.col(column)).cast("long").alias(column)

    return tree.join(totals, "part").select(
        "node", "conv_id", "depth", "parent", F.when(F.col("is_cut"), F.col("node")).otherwise(F.coalesce("piece", "part")).alias("part"),
        (F.col("size") - F.when(above, F.col("cut.size")).otherwise(0)).alias("size"), kept("leaves"), kept("saved"),
        *[(F.col(f"more_{c}") + F.when(above, F.col(f"part_{c}")).otherwise(0)).alias(f"more_{c}") for c in ("leaves", "saved")])


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals inside small components, whose nodes come one component after the other, deepest first."""
    part, waiting = None, {}
    for batch in batches:
        leaves, saved = [], []
        for row in batch.select(["part", "node", "parent", "leaves", "saved"]).to_pylist():
            if row["part"] != part:
                part, waiting = row["part"], {}
            a, b = waiting.pop(row["node"], (0, 0))
            a, b = a + row["leaves"], b + row["saved"]
            c, d = waiting.get(row["parent"], (0, 0))
            waiting[row["parent"]] = (a + c, b + d)
            leaves.append(a)
            saved.append(b)
        more = [pa.array(x, pa.int64()) for x in (leaves, saved)]
        yield pa.record_batch([batch.column("node"), *[pc.add(batch.column(f"more_{n}"), x) for n, x in zip(
            ("leaves", "saved"), more, strict=True)]], ["node", "n_leaves", "saved_tokens"])


def subtree_totals(nodes: DataFrame, steps: DataFrame, limit: int = COMPONENT_TURNS) -> DataFrame:
    """(node, n_leaves, saved_tokens): leaves and saved of every node summed over its subtree.

    `nodes` has node, parent, conv_id, depth, part (the node of the first turn),
    size (turns of all conversations from here on), leaves and saved.
    """
    zero = F.lit(0).cast("long")
    tree = nodes.select("node", "conv_id", "depth", "parent", "part", "size", "leaves", "saved",
                        zero.alias("more_leaves"), zero.alias("more_saved"))
    small = None
    while True:
        parts = tree.groupBy("part").agg(F.max("size").alias("whole"))
        tree = tree.join(parts, "part").checkpoint()
        ready = tree.where(F.col("whole") <= limit).drop("whole")
        small = ready if small is None else small.union(ready)
        tree = tree.where(F.col("whole") > limit)
        if tree.isEmpty():
            break
        tree = _cut(tree, steps)
    return (small.repartition("part").sortWithinPartitions("part", F.col("depth").desc())
            .mapInArrow(_sum_up, "node string, n_leaves long, saved_tokens long"))


def _digests(pieces: DataFrame) -> DataFrame:
    """(node, sha): SHA-256 of the node's pieces in order, comma-joined, without holding them all."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if name != node:
                    if sha:
                        done.append((node, sha.hexdigest()))
                    node, sha = name, hashlib.sha256(text.encode())
                else:
                    sha.update(f",{text}".encode())
            yield pa.record_batch([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["node", "sha"])
        if sha:
            yield pa.record_batch([pa.array([node]), pa.array([sha.hexdigest()])], ["node", "sha"])

    return (pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
            .mapInArrow(digests, "node string, sha string"))


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None, limit: int = COMPONENT_TURNS) -> DataFrame:
    """The prefix tree of (conv_id, turn, role, text) rows, one row per node.

    conv_id (smallest member), depth, parent_conv_id (the parent's conv_id),
    n_convs (members: conversations that begin like this), n_children, n_leaves
    (nodes without children in the subtree), saved_tokens (over the subtree, the
    bytes of each node's last text times its members but one: what storing
    shared turns once saves) and ends_sha256 (digest of the comma-joined ids of
    the conversations that end here). The root, depth 0, has all conversations;
    `conversations` (conv_id) adds those without turns. Turns are ordered as in
    `numbered`; no conversations give no rows.
    """
    checkpoint_root(turns.sparkSession)
    steps = _steps(turns).checkpoint()
    ids = steps.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").where("conv_id is not null"))
    ids = ids.distinct()
    nodes = steps.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("top").alias("part"),
        F.sum(F.col("turns") - F.col("depth") + 1).alias("size"),
        ((F.count("*") - 1) * F.first("bytes")).alias("saved"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn(
        "leaves", F.col("n_children").isNull().cast("long")).checkpoint()
    root = (ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .join(nodes.agg(F.count_if(F.col("depth") == 1).alias("n_children"), F.sum("leaves").alias("n_leaves"),
                            F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens"))))
    columns = ["node", "parent", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    tree = nodes.join(subtree_totals(nodes, steps, limit), "node").select(columns).union(root.select(
        F.lit(ROOT).alias("node"), F.lit(None).alias("parent"), "conv_id", F.lit(0).alias("depth"), "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens"))

    ends = steps.where("depth = turns").select("node", "conv_id")
    ends = ends.union(ids.join(ends, "conv_id", "left_anti").select(F.lit(ROOT).alias("node"), "conv_id"))
    pieces = ends.groupBy("node", F.shiftright("conv_id", PIECE_BITS).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    parents = tree.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    long = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (tree.join(parents, "parent", "left").join(_digests(pieces), "node", "left").select(
        "conv_id", long("depth"), "parent_conv_id", long("n_convs"), long("n_children"), long("n_leaves"), long("saved_tokens"),
        F.coalesce("sha", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
