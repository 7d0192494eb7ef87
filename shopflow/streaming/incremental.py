"""Micro-batch loader: apply only landed objects not yet processed.

Each run lists the objects visible in the landing zone, removes those in the
ledger of processed object keys (an anti-join on the exact key, so an object
landing late in an old dt folder is still picked up), and applies the new
objects' lines as one committed run of the `RunStore`. A run with nothing
new writes nothing. Runs can be repeated every N seconds.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import new_work_dir
from shopflow.sources.landing import read_landed
from shopflow.streaming.store import RunStore, store_summary


class IncrementalLoader:
    def __init__(self, spark: SparkSession, store_dir: str, loader: str = "batch"):
        self.spark, self.store, self.loader = spark, RunStore(spark, store_dir), loader

    def run_once(self, landed: DataFrame, visible_before: Column | None = None) -> dict | None:
        """Apply every visible object not in the ledger; None when nothing is new.

        An object is visible once its last line has landed, so it is taken whole.
        """
        unseen = landed.join(self.store.ledger().select("object_key"), "object_key", "left_anti")
        new = unseen.groupBy("object_key").agg(F.max("landed_at").alias("landed_at"))
        if visible_before is not None:
            new = new.filter(F.col("landed_at") < visible_before)
        # The run's object list (one row per new object) feeds several writes.
        new = new.select("object_key", F.current_timestamp().alias("processed_at")).persist()
        try:
            if new.isEmpty():
                return None
            run = self.store.next_run()
            lines = landed.join(new.select("object_key"), "object_key", "left_semi")
            return self.store.write_run(run, lines, self.loader, new)
        finally:
            new.unpersist()

    def run(self, landed: DataFrame, every_seconds: float | None = None,
            max_runs: int | None = None) -> list[dict]:
        """Run once (no interval) or repeatedly every `every_seconds`."""
        done = []
        while True:
            result = self.run_once(landed)
            if result:
                done.append(result)
            if every_seconds is None or (max_runs is not None and len(done) >= max_runs):
                return done
            time.sleep(every_seconds)


def state_version(state: DataFrame) -> DataFrame:
    return state.select("table_name", "pk_value", "op", F.col("ts_ms").alias("source_ts_ms"),
                        F.col("seq").alias("source_seq"))


def incremental_load(spark: SparkSession, root: str, landed_before=None,
                     store_dir: str | None = None) -> DataFrame:
    """Three runs — objects landed before T, then all, then nothing new — and the live state.

    T defaults to the median landing time. The result equals the full rescan.
    """
    landed = read_landed(spark, root)
    cut = (landed.agg(F.percentile_approx("landed_at", 0.5, 10_000)).scalar()
           if landed_before is None else F.lit(landed_before).cast("timestamp"))
    loader = IncrementalLoader(spark, store_dir or new_work_dir(spark, "incremental"))
    loader.run_once(landed, cut)
    loader.run_once(landed)
    loader.run_once(landed)
    return state_version(loader.store.live())


def compact_load_store(spark: SparkSession, root: str, landed_before=None, store_dir: str | None = None) -> DataFrame:
    """Load the objects landed before a time, compact, load the rest, compact again; what the store then holds.

    The time defaults to the median landing time; it changes nothing in the result.
    """
    landed = read_landed(spark, root)
    cut = (landed.agg(F.percentile_approx("landed_at", 0.5, 10_000)).scalar()
           if landed_before is None else F.lit(landed_before).cast("timestamp"))
    loader = IncrementalLoader(spark, store_dir or new_work_dir(spark, "compacted"))
    for until in (cut, None):
        loader.run_once(landed, until)
        loader.store.compact()
    return store_summary(loader.store)
