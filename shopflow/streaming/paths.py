"""Agreement of the three ingestion paths: full rescan, incremental, streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.specs import TABLE_ORDER
from shopflow.plans.current_state import live_state
from shopflow.plans.verify import images_equal
from shopflow.session import new_work_dir
from shopflow.sources.landing import read_landed
from shopflow.streaming.incremental import IncrementalLoader
from shopflow.streaming.stream import drained

KEYS = ["table_name", "pk_value"]


def compare_states(spark: SparkSession, rescan: DataFrame, incremental: DataFrame,
                   stream: DataFrame) -> DataFrame:
    """Per table: live keys of each path and keys that differ between them.

    A key differs when it is live in only some paths, or when its version
    (ts_ms, seq) or any column of its after-image differs between paths.
    """
    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select(*KEYS, F.struct("ts_ms", "seq").alias(f"v_{tag}"),
                         F.col("after").alias(f"a_{tag}"))

    j = (side(rescan, "r").join(side(incremental, "i"), KEYS, "full_outer")
         .join(side(stream, "s"), KEYS, "full_outer"))
    present = [F.col(f"v_{t}").isNotNull() for t in "ris"]
    all_present = present[0] & present[1] & present[2]
    same = (F.col("v_r").eqNullSafe(F.col("v_i")) & F.col("v_r").eqNullSafe(F.col("v_s"))
            & images_equal(F.col("table_name"), F.col("a_r"), F.col("a_i"))
            & images_equal(F.col("table_name"), F.col("a_r"), F.col("a_s")))
    bad = ~all_present | ~F.coalesce(same, F.lit(False))
    agg = j.groupBy("table_name").agg(
        F.count_if(present[0]).alias("rescan_rows"), F.count_if(present[1]).alias("incremental_rows"),
        F.count_if(present[2]).alias("stream_rows"), F.count_if(bad).alias("mismatched_rows"))
    names = spark.createDataFrame([(t,) for t in TABLE_ORDER], "table_name string")
    z = F.lit(0).cast("bigint")
    out = names.join(agg, "table_name", "left").select(
        "table_name", *[F.coalesce(c, z).alias(c) for c in
                        ["rescan_rows", "incremental_rows", "stream_rows", "mismatched_rows"]])
    return out.withColumn("agree", F.col("mismatched_rows") == 0)


def paths_agree(spark: SparkSession, root: str) -> DataFrame:
    """Load the same landed changes by rescan, in two increments and as a stream, and compare the three."""
    landed = read_landed(spark, root)
    increments = IncrementalLoader(spark, new_work_dir(spark, "paths-incremental"))
    increments.run_once(landed, landed.agg(F.percentile_approx("landed_at", 0.5, 10_000)).scalar())
    increments.run_once(landed)
    stream = drained(spark, root, new_work_dir(spark, "paths-stream"))
    return compare_states(spark, live_state(spark, root), increments.store.live(), stream.store.live())
