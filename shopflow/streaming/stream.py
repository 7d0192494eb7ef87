"""Continuous loader: the landing zone read as a Structured Streaming source.

Each micro-batch is applied through `foreachBatch` as one run of the
`RunStore`, numbered by the batch id: offsets and the batch id are tracked by
the streaming checkpoint, and a batch replayed after a crash is left alone if
its run was entered, so a restart neither loses nor double-applies changes.
No watermark is used: a change is never dropped for being late, it simply
loses to any newer version of its key when state is read.

Two landing layouts are read:

* `parquet` — landed line records (object_key, line_no, line, landed_at);
* `text`    — raw `.jsonl` change objects below the landing root; the object
  key is the path under the root and the landing time the file's
  modification time.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.specs import TABLE_ORDER
from shopflow.operators.squash import typed_rows
from shopflow.session import new_work_dir, path_exists
from shopflow.sources.landing import object_lines
from shopflow.sources.tables import save_table, table_path
from shopflow.sources.versions import Versions
from shopflow.streaming.incremental import state_version
from shopflow.streaming.store import RunStore

LANDED_SCHEMA = "object_key string, line_no int, line string, landed_at timestamp"


def landing_stream(spark: SparkSession, landing_dir: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None, since: datetime | None = None) -> DataFrame:
    """The landing zone as a stream of landed lines.

    `since` skips what landed earlier. A stream that is restarted needs the same
    time again, or it would skip what landed while it was down; `first_start`
    keeps it.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    root = landing_dir.rstrip("/")
    if fmt == "parquet":
        df = reader.schema(LANDED_SCHEMA).parquet(root)
    elif fmt == "text":
        df = object_lines(reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.jsonl").text(root))
    else:
        raise ValueError(f"unknown landing format {fmt!r}")
    if since is not None:
        df = df.filter(F.col("landed_at") >= F.lit(since))
    return df


def first_start(spark: SparkSession, folder: str) -> datetime:
    """When the loader that keeps its state beside `folder` first started; the first call sets it."""
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        spark.range(1).select(F.current_timestamp().alias("at")).coalesce(1).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).first()["at"]


class StreamLoader:
    """Keeps current state of all tables from a landing stream."""

    def __init__(self, spark: SparkSession, store_dir: str, checkpoint_dir: str, store: type[RunStore] = RunStore,
                 compact_after: int = 50):
        self.spark = spark
        self.store = store(spark, store_dir)
        self.checkpoint_dir, self.compact_after = checkpoint_dir, compact_after

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        # A landed file may be one large row group, which one task reads; dealt out, many tasks parse its lines.
        self.store.write_run(int(batch_id), batch.repartition("object_key", "line_no", "line"), "stream")
        if self.store.runs_since_snapshot() >= self.compact_after:
            self.store.compact()

    def start(self, stream: DataFrame, processing_time: str | None = None,
              available_now: bool = False) -> StreamingQuery:
        writer = (stream.writeStream.foreachBatch(self._apply)
                  .option("checkpointLocation", self.checkpoint_dir))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def drain(self, stream: DataFrame) -> None:
        """Process everything landed so far, then stop."""
        self.start(stream, available_now=True).awaitTermination()

    def run_until_idle(self, stream: DataFrame, idle_seconds: float = 60.0,
                       processing_time: str = "10 seconds", poll_seconds: float = 1.0) -> None:
        """Run continuously; stop once no input arrived for `idle_seconds`.

        A batch that takes longer is left to finish, and a failed stream raises its error.
        """
        query = self.start(stream, processing_time=processing_time)
        last_input = time.monotonic()
        try:
            while query.isActive:
                progress = query.lastProgress
                busy = query.status["isTriggerActive"] and query.status["isDataAvailable"]
                if busy or (progress and progress.get("numInputRows", 0) > 0):
                    last_input = time.monotonic()
                if time.monotonic() - last_input > idle_seconds:
                    break
                time.sleep(poll_seconds)
            if query.exception():
                raise query.exception()
        finally:
            query.stop()

    def publish_tables(self, out_dir: str) -> str:
        """Write the typed table of each source table, and line counts per table and op, as a new version."""
        versions = Versions(self.spark, out_dir)
        out, live = versions.begin(), self.store.live()
        for table in TABLE_ORDER:
            save_table(typed_rows(live, table), out, table)
        save_table(self.store.committed("counts").groupBy("table_name", "op").agg(F.sum("line_count").alias("line_count")), out, "_counts")
        versions.commit(out)
        return out


def drained(spark: SparkSession, root: str, folder: str, store: type[RunStore] = RunStore) -> StreamLoader:
    """A loader below `folder` that has read the landed_changes table as a stream to its end."""
    loader = StreamLoader(spark, f"{folder}/store", f"{folder}/checkpoint", store)
    # As a pattern the path may name one file or a folder of files.
    loader.drain(landing_stream(spark, f"{table_path(root, 'landed_changes')[:-1]}[t]"))
    return loader


def stream_current_state(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the landed changes as a stream, write the typed tables and return the live keys with their version.

    Called again with the same `out_dir`, it goes on where it stopped.
    """
    out = out_dir or new_work_dir(spark, "stream-state")
    loader = drained(spark, root, out)
    loader.publish_tables(f"{out}/tables")
    return state_version(loader.store.live())
