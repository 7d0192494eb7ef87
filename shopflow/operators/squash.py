"""Newest-version-per-key squash of a change stream.

The newest change of a key is the one with the greatest (ts_ms, seq). The
squash is a `row_number() = 1` window; Spark plans it with a
`WindowGroupLimit` on both sides of the shuffle, so a key that receives a
large share of all changes is cut to one row per map task before it is
exchanged, and the hot key never piles up in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.specs import SPECS


def newest_per_key(changes: DataFrame, keys=("table_name", "pk_value"),
                   version=("ts_ms", "seq")) -> DataFrame:
    """Keep the newest change of each key, by descending version columns."""
    order = [F.col(v).desc_nulls_last() for v in version]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (changes.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def live_keys(newest: DataFrame) -> DataFrame:
    """Keys whose newest change is not a delete."""
    return newest.filter(F.col("op") != "d")


def typed_rows(live: DataFrame, table: str) -> DataFrame:
    """Decode the after-images of one table's live keys into typed columns."""
    spec = SPECS[table]
    # Exploding one element keeps the optimizer from parsing the image again for every column.
    rows = live.filter(F.col("table_name") == table).select(
        "pk_value", F.explode(F.array(spec.decode(F.col("after")))).alias("row"))
    # The id column is the routed key, which is what identifies the row.
    return rows.select(*[F.col("pk_value").alias(c) if c == spec.pk else F.col(f"row.{c}")
                         for c in spec.column_names])
