"""Windows, sessions and repeats over the stream of user events.

Each job reads the events table as a stream and returns its final result once
the stream is drained. By default rows count however late they are, so the state
grows with history. With a `delay`, rows that lie further behind the newest one
are left out, and what can't change any more leaves the state.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.squash import newest_per_key
from shopflow.session import new_work_dir
from shopflow.sources.tables import read_table, table_path
from shopflow.streaming.store import Runs, added_up

EVENT = "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string"


def event_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The events table as a stream, its times as UTC instants."""
    reader = spark.readStream.schema(read_table(spark, root, "events").schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern the path may name one file or a folder of files.
    events = reader.parquet(f"{table_path(root, 'events')[:-1]}[t]")
    if isinstance(events.schema["ts"].dataType, T.TimestampNTZType):
        events = events.withColumn("ts", F.concat(F.col("ts").cast("string"), F.lit("Z")).cast("timestamp"))
    return events


def drain(stream: DataFrame, folder: str, apply: Callable[[DataFrame, int], None], mode: str = "append", name: str = "checkpoint") -> None:
    """Pass what is new in a stream to `apply`, batch by batch, each with its number."""
    (stream.writeStream.outputMode(mode).foreachBatch(apply).option("checkpointLocation", f"{folder}/{name}")
     .trigger(availableNow=True).start().awaitTermination())


class WindowCounts(Runs):
    """Counts per window and type; a later run has the whole count of the windows it touched."""

    SCHEMAS = {"counts": "window_start timestamp, window_end timestamp, event_type string, event_count bigint, run int"}
    FOLDS = {"counts": lambda rows: newest_per_key(rows, ["window_start", "event_type"], ["run"])}

    def add(self, counts: DataFrame, run: int) -> None:
        self.write(run, counts=counts.select("window.start", "window.end", "event_type", "count", F.lit(run)).toDF(
            *["window_start", "window_end", "event_type", "event_count", "run"]))


def count_windows(spark: SparkSession, events: DataFrame, folder: str, length: str, slide: str | None = None,
                  delay: str | None = None) -> DataFrame:
    """Events per window and type so far. Called again with the same folder, it goes on where it stopped."""
    events = events.where("ts is not null")
    if delay:
        events = events.withWatermark("ts", delay)
    store = WindowCounts(spark, f"{folder}/store")
    drain(events.groupBy(F.window("ts", length, slide), "event_type").count(), folder, store.add, "update")
    return store.folded("counts").drop("run")


def tumbling_counts(spark: SparkSession, root: str, length: str = "1 hour", delay: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Events by type in consecutive windows aligned to 1970-01-01 UTC."""
    return count_windows(spark, event_stream(spark, root), out_dir or new_work_dir(spark, "tumbling"), length, None, delay)


def sliding_counts(spark: SparkSession, root: str, length: str = "1 hour", slide: str = "15 minutes",
                   delay: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Events by type in windows that start every `slide`."""
    return count_windows(spark, event_stream(spark, root), out_dir or new_work_dir(spark, "sliding"), length, slide, delay)


def merged(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Spans (user_id, session_start, last_event_at, event_count) joined where at most `gap` lies between them.

    A user's spans are joined within each day first, so a busy user's events
    don't all go to one task.
    """
    for keys in (["user_id", "day"], ["user_id"]):
        rows = spans.withColumn("day", F.date_trunc("day", "session_start"))
        order = Window.partitionBy(*keys).orderBy("session_start", "last_event_at")
        reached = F.max("last_event_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
        rows = rows.withColumn("starts", (reached.isNull() | (F.col("session_start") > reached + F.lit(gap))).cast("int"))
        rows = rows.withColumn("island", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        spans = rows.groupBy(*keys, "island").agg(
            F.min("session_start").alias("session_start"), F.max("last_event_at").alias("last_event_at"),
            F.sum("event_count").alias("event_count")).select("user_id", "session_start", "last_event_at", "event_count")
    return spans


SPAN = ["user_id", "session_start", "last_event_at", "event_count"]


class Sessions(Runs):
    """Sessions as differences: each run takes back the ones it changes and adds the new ones.

    `finished` has sessions that no event can join any more; runs don't look there.
    """

    SCHEMAS = {part: "user_id bigint, session_start timestamp, last_event_at timestamp, event_count bigint, sign int"
               for part in ("sessions", "finished")} | {"newest": "ts timestamp"}
    FOLDS = {"sessions": added_up(*SPAN), "newest": lambda rows: rows.groupBy().agg(F.max("ts").alias("ts"))}

    def add(self, events: DataFrame, run: int, gap: timedelta, delay: timedelta | None) -> None:
        events = events.where("ts is not null and user_id is not null")
        newest = self.committed("newest", run).agg(F.max("ts")).first()[0]
        if delay is not None and newest is not None:
            events = events.where(F.col("ts") >= F.lit(newest - delay))
        events = events.persist()
        try:
            fresh = merged(events.groupBy("user_id", F.col("ts").alias("session_start")).agg(
                F.col("session_start").alias("last_event_at"), F.count("*").alias("event_count")), gap)
            reach = events.groupBy("user_id").agg((F.min("ts") - F.lit(gap)).alias("low"), (F.max("ts") + F.lit(gap)).alias("high"))
            known = self.folded("sessions", run)
            old = known.join(reach, "user_id").where("last_event_at >= low and session_start <= high").select(*SPAN)
            signed = lambda rows, sign: rows.select(*SPAN, F.lit(sign).alias("sign"))
            changes = added_up(*SPAN)(signed(merged(fresh.union(old), gap), 1).union(signed(old, -1))).checkpoint()
            latest = events.agg(F.max("ts").alias("ts"))
            done = changes.limit(0)
            if delay is not None and (at := max(filter(None, (latest.first().ts, newest)), default=None)):
                now = added_up(*SPAN)(known.union(changes))
                done = now.where(F.col("last_event_at") < F.lit(at - delay - gap)).checkpoint()
            self.write(run, sessions=changes.union(signed(done, -1)), finished=done, newest=latest)
        finally:
            events.unpersist()


def find_sessions(spark: SparkSession, events: DataFrame, folder: str, gap: timedelta = timedelta(minutes=30),
                  delay: timedelta | None = None) -> DataFrame:
    """Sessions so far. Called again with the same folder, it goes on where it stopped."""
    store = Sessions(spark, f"{folder}/store")
    drain(events, folder, lambda batch, run: store.add(batch, run, gap, delay))
    return store.folded("sessions").union(store.committed("finished")).select(*SPAN)


def session_windows(spark: SparkSession, root: str, gap: timedelta = timedelta(minutes=30), delay: timedelta | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Each user's events grouped into visits that end after `gap` without an event."""
    return find_sessions(spark, event_stream(spark, root), out_dir or new_work_dir(spark, "sessions"), gap, delay)


class Distinct(Runs):
    SCHEMAS = {"events": EVENT, "quarantine": EVENT}


def pass_once(spark: SparkSession, events: DataFrame, folder: str, delay: str | None = None) -> DataFrame:
    """Every distinct event with a time once; events without one go to the store's quarantine.

    Two events are the same if all columns are. With a `delay` the state holds
    only events that recent; an older one is left out.
    """
    timed = events.where("ts is not null")
    if delay:
        timed = timed.withWatermark("ts", delay)
    store, aside = Distinct(spark, f"{folder}/store"), Distinct(spark, f"{folder}/quarantine")
    drain(timed.dropDuplicates(), folder, lambda batch, run: store.write(run, events=batch))
    drain(events.where("ts is null"), folder, lambda batch, run: aside.write(run, quarantine=batch), name="quarantine-checkpoint")
    return store.committed("events")


def dedup_within_watermark(spark: SparkSession, root: str, delay: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The events without the ones that were sent again."""
    return pass_once(spark, event_stream(spark, root), out_dir or new_work_dir(spark, "distinct-events"), delay)
