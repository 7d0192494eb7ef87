"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import checkpoint_root


def _smallest(links: DataFrame) -> DataFrame:
    """Per node u: the smallest of its neighbours and itself."""
    return (links.groupBy("u").agg(F.min("v").alias("m"))
            .select("u", F.least("u", "m").alias("m")))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (both.where("v > u").join(_smallest(both), "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = _smallest(links)
    return (links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", F.col("m").alias("v"))))


def roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link: the smallest node it can reach.

    `links` has two columns of comparable node ids; order, repeats, self links
    and rows with nulls don't matter. Each round contracts all components at
    once and writes the links to the shared checkpoint folder; the number of
    rounds grows with the logarithm of a component's size, and only a count
    and a checksum per round come to the driver.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    links = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        seen = state
        links = _small_star(_large_star(links)).where("u != v").distinct().checkpoint()
