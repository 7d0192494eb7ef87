"""Incremental and streaming loaders agree with the full rescan."""

from __future__ import annotations

import tempfile
import time
from datetime import datetime

from pyspark.sql import functions as F

from conftest import data_dir
from shopflow.operators.squash import live_keys
from shopflow.plans.current_state import change_state
from shopflow.session import checkpoint_root, list_dirs
from shopflow.sources.landing import read_landed
from shopflow.streaming.incremental import IncrementalLoader, incremental_load, state_version
from shopflow.streaming.paths import compare_states
from shopflow.streaming.store import RunStore
from shopflow.streaming.stream import StreamLoader, first_start, landing_stream


def _version(df):
    return {(r.table_name, r.pk_value, r.op, r.source_ts_ms, r.source_seq)
            for r in state_version(df).collect()}


def test_incremental_equals_rescan_and_rerun_is_noop(spark):
    root = data_dir()
    rescan = live_keys(change_state(spark, root))
    landed = read_landed(spark, root)
    store = tempfile.mkdtemp(prefix="inc-", dir="/tmp")
    loader = IncrementalLoader(spark, store)
    first = loader.run_once(landed, F.lit("2025-01-01T00:00:00Z").cast("timestamp"))
    second = loader.run_once(landed)
    assert first and second
    assert loader.run_once(landed) is None
    assert _version(loader.store.live()) == _version(rescan)
    ledger = loader.store.ledger()
    assert ledger.count() == landed.select("object_key").distinct().count()
    lag = loader.store.committed("lag")
    assert lag.filter(F.col("loader") != "batch").count() == 0


def test_incremental_load_query(spark):
    root = data_dir()
    assert _version(incremental_load(spark, root).withColumnRenamed("source_ts_ms", "ts_ms")
                    .withColumnRenamed("source_seq", "seq")) == \
        _version(live_keys(change_state(spark, root)))


def test_stream_with_restart_equals_rescan(spark):
    root = data_dir()
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    lines = read_landed(spark, root)
    objects = lines.groupBy("object_key").agg(F.max("landed_at").alias("t"))
    cut = "2025-01-01T00:00:00Z"
    early = lines.join(objects.filter(F.col("t") < F.lit(cut).cast("timestamp")), "object_key",
                       "left_semi")
    late = lines.join(early.select("object_key"), "object_key", "left_anti")
    early.repartition(3).write.parquet(f"{work}/landing/step=0")
    loader = StreamLoader(spark, f"{work}/store", f"{work}/ckpt")
    loader.drain(landing_stream(spark, f"{work}/landing", max_files_per_trigger=1))
    late.repartition(3).write.parquet(f"{work}/landing/step=1")
    restarted = StreamLoader(spark, f"{work}/store", f"{work}/ckpt")
    restarted.drain(landing_stream(spark, f"{work}/landing", max_files_per_trigger=1))
    rescan = live_keys(change_state(spark, root))
    assert _version(restarted.store.live()) == _version(rescan)
    agree = compare_states(spark, rescan, restarted.store.live(), restarted.store.live())
    assert all(r.agree for r in agree.collect())


def _line(pk, seq):
    return (f'{{"value":{{"op":"c","before":null,"after":{{"customer_id":{pk}}},'
            f'"source":{{"ts_ms":{seq},"seq":{seq}}}}}}}')


def test_object_is_loaded_whole_once_its_last_line_landed(spark, tmp_path):
    early, late, after = (datetime(2025, 1, d) for d in (1, 3, 5))
    key = "archive/oltp.shop.customers/dt=2025-01-01/0-0.jsonl"     # below a leading folder
    rows = [(key, 1, _line(1, 1), early), (key, 2, _line(2, 2), late),
            (key.replace("0-0", "0-9"), 1, _line(3, 3), early)]
    path = f"{tmp_path}/landed_changes.parquet"
    spark.createDataFrame(rows, "object_key string, line_no int, line string, landed_at timestamp").write.parquet(path)
    landed = read_landed(spark, str(tmp_path), ["customers"])
    assert landed.count() == 3
    loader = IncrementalLoader(spark, f"{tmp_path}/store")
    loader.run_once(landed, F.lit(datetime(2025, 1, 2)))
    assert {r.pk_value for r in loader.store.live().collect()} == {3}
    loader.run_once(landed, F.lit(after))
    assert {r.pk_value for r in loader.store.live().collect()} == {1, 2, 3}


def test_restart_keeps_the_first_start_time(spark, tmp_path):
    started = first_start(spark, f"{tmp_path}/started")
    time.sleep(0.01)
    assert first_start(spark, f"{tmp_path}/started") == started


class WatchedStore(RunStore):
    """Notes how many tables are cached while runs are written."""

    cached: list[int] = []

    def derive(self, newest, run, folder):
        self.cached.append(len(self.spark.sparkContext._jsc.getPersistentRDDs()))


def test_a_run_caches_no_lines_and_leaves_no_scratch_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(WatchedStore, "cached", [])
    before, folders = len(spark.sparkContext._jsc.getPersistentRDDs()), list_dirs(spark, checkpoint_root(spark))
    assert WatchedStore(spark, str(tmp_path)).write_run(0, read_landed(spark, data_dir("sf0.001")), "batch")["changes"] > 0
    assert WatchedStore.cached == [before]
    assert not [f for f in list_dirs(spark, checkpoint_root(spark)) if f.startswith("run-lines") and f not in folders]


def test_a_stream_caches_no_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(WatchedStore, "cached", [])
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    read_landed(spark, data_dir("sf0.001")).write.parquet(f"{tmp_path}/landing")
    StreamLoader(spark, f"{tmp_path}/store", f"{tmp_path}/checkpoint", WatchedStore).drain(landing_stream(spark, f"{tmp_path}/landing"))
    assert WatchedStore.cached == [before]


def test_lines_of_one_landed_file_are_dealt_out(spark, tmp_path):
    parts = []

    class CountingStore(RunStore):
        def write_run(self, run, lines, loader, ledger=None):
            parts.append(lines.select(F.spark_partition_id()).distinct().count())
            return super().write_run(run, lines, loader, ledger)

    read_landed(spark, data_dir("sf0.001")).coalesce(1).write.parquet(f"{tmp_path}/landing")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")       # small partitions would be put together
    try:
        StreamLoader(spark, f"{tmp_path}/store", f"{tmp_path}/checkpoint", CountingStore).drain(landing_stream(spark, f"{tmp_path}/landing"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert parts == [8]
