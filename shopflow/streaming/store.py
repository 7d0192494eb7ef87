"""Store of the loaders: runs of applied changes, and snapshots that replace older runs.

Every run and every snapshot is a version of its own (see `Versions`) with one
folder per part:

    updates     newest change per key among the run's changes
    ledger      objects applied by the run, with processing time
    lag         one lag record per applied change
    quarantine  lines the run could not apply
    counts      lines per table and op, tombstones included

A run that dies half-way was never entered, so nobody sees it and its objects
are applied again. Current state is the newest version per key over all runs: an
older change landing late never replaces a newer one, and a delete keeps
blocking older upserts. `compact` folds the runs so far into a snapshot; from
then on a run reads that and what came after it, not all history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.squash import live_keys, newest_per_key
from shopflow.session import scratch_dir
from shopflow.sources.landing import KNOWN_TABLES, parsed_lines, quarantine_reason, table_of_key, usable_changes
from shopflow.sources.tables import save_table
from shopflow.sources.versions import Version, Versions

STATE_COLUMNS = ["table_name", "pk_value", "op", "ts_ms", "seq", "after"]


def added_up(*groups: str):
    """Fold of differences: their sum per group, groups that come to nothing left out."""

    def fold(rows: DataFrame) -> DataFrame:
        sums = [c for c in rows.columns if c not in groups]
        total = rows.groupBy(*groups).agg(*[F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in sums])
        return total.where(" or ".join(f"{c} <> 0" for c in sums))

    return fold


class Runs:
    """Numbered runs with one folder per part, some of which snapshots fold up."""

    #: Columns of each part.
    SCHEMAS: dict[str, str] = {}
    #: How the rows of a part are folded into a snapshot. Other parts are logs and stay as written.
    FOLDS: dict[str, Callable[[DataFrame], DataFrame]] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.versions = Versions(spark, self.path)

    def _history(self) -> tuple[Version | None, dict[int, Version]]:
        """The newest snapshot, and every run by number. A run that was repeated counts once."""
        entries = self.versions.all()
        bases = [v for v in entries if v.kind == "base"]
        return bases[-1] if bases else None, {v.number: v for v in entries if v.kind == "run"}

    def _entered(self, run: int) -> bool:
        base, runs = self._history()
        return run in runs or (base is not None and run <= base.number)

    def next_run(self) -> int:
        base, runs = self._history()
        return max([*runs, base.number if base else -1], default=-1) + 1

    def committed(self, part: str, before: int | None = None) -> DataFrame:
        """A part over all runs, or over the runs before a number."""
        base, runs = self._history()
        use = [v for n, v in runs.items() if before is None or n < before]
        if part in self.FOLDS and base:
            use = [base, *[v for v in use if v.number > base.number]]
        if not use:
            return self.spark.createDataFrame([], self.SCHEMAS[part])
        return self.spark.read.schema(self.SCHEMAS[part]).parquet(*[f"{self.versions.path(v)}/{part}" for v in use])

    def folded(self, part: str, before: int | None = None) -> DataFrame:
        """A part with its runs put together."""
        return self.FOLDS[part](self.committed(part, before))

    def write(self, run: int, **parts: DataFrame) -> None:
        """Write the parts of a run and enter it. A run that was entered already is left alone."""
        if self._entered(run):
            return
        folder = self.versions.begin()
        for part, rows in parts.items():
            self._save(rows, folder, part)
        self.versions.commit(folder, run, "run")

    def compact(self) -> None:
        """Fold all runs so far into a snapshot. Readers see the runs or the snapshot, never a mixture."""
        base, runs = self._history()
        last = max(runs, default=-1)
        if last < 0 or (base and base.number >= last):
            return
        folder = self.versions.begin()
        for part, fold in self.FOLDS.items():
            self._save(fold(self.committed(part, last + 1)), folder, part)
        self.versions.commit(folder, last, "base")

    def runs_since_snapshot(self) -> int:
        base, runs = self._history()
        return sum(n > (base.number if base else -1) for n in runs)

    def _save(self, df: DataFrame, folder: str, part: str) -> DataFrame:
        df.write.parquet(f"{folder}/{part}")
        return self.spark.read.schema(self.SCHEMAS[part]).parquet(f"{folder}/{part}")


class RunStore(Runs):
    """What the loaders of landed changes keep."""

    SCHEMAS = {
        "updates": "table_name string, pk_value bigint, op string, ts_ms bigint, seq bigint, after string",
        "ledger": "object_key string, processed_at timestamp",
        "lag": "loader string, table_name string, op string, pk_value bigint, source_commit_ts timestamp, "
               "consumed_at timestamp, lag_seconds double",
        "quarantine": "object_key string, line_no int, reason string, line string",
        "counts": "table_name string, op string, line_count bigint"}
    FOLDS = {"updates": newest_per_key,
             "ledger": lambda rows: rows.groupBy("object_key").agg(F.min("processed_at").alias("processed_at"))}

    def state(self, before: int | None = None) -> DataFrame:
        """Newest change per key (deletes kept as markers)."""
        return newest_per_key(self.committed("updates", before))

    def live(self) -> DataFrame:
        return live_keys(self.state())

    def ledger(self) -> DataFrame:
        return self.committed("ledger")

    def write_run(self, run: int, lines: DataFrame, loader: str,
                  ledger: DataFrame | None = None) -> dict[str, int]:
        """Apply landed lines as run `run`. A run that was entered already is left alone."""
        if self._entered(run):
            return {"run": run, "changes": 0, "tombstones": 0}
        folder = self.versions.begin()
        # Parsed lines go to files: a cached partition would hold an input split's whole text, many times its size.
        with scratch_dir(self.spark, "run-lines") as scratch:
            classified = save_table(parsed_lines(lines.withColumn("_consumed_at", F.current_timestamp())), scratch, "lines")
            changes = usable_changes(classified)
            newest = self._save(newest_per_key(changes.select(*STATE_COLUMNS)), folder, "updates")
            if ledger is not None:
                self._save(ledger, folder, "ledger")
            else:
                self._save(classified.groupBy("object_key").agg(F.min("_consumed_at").alias("processed_at")), folder, "ledger")
            commit_ts = F.timestamp_millis(F.col("ts_ms"))
            self._save(changes.filter(F.col("ts_ms").isNotNull()).select(
                F.lit(loader).alias("loader"), "table_name", "op", "pk_value",
                commit_ts.alias("source_commit_ts"), F.col("_consumed_at").alias("consumed_at"),
                ((F.unix_micros("_consumed_at") - F.unix_micros(commit_ts)) / 1e6).alias("lag_seconds")), folder, "lag")
            self._save(classified.withColumn("reason", quarantine_reason()).filter(F.col("reason").isNotNull())
                       .select("object_key", "line_no", "reason", "line"), folder, "quarantine")
            counts = self._save(
                classified.filter(F.col("known") & F.col("kind").isin("change", "tombstone"))
                .groupBy("table_name", F.coalesce("op", F.lit("tombstone")).alias("op"))
                .agg(F.count(F.lit(1)).alias("line_count")), folder, "counts")
        self.derive(newest, run, folder)
        self.versions.commit(folder, run, "run")
        tombstones = F.col("op") == "tombstone"
        total = counts.agg(F.coalesce(F.sum(F.when(~tombstones, F.col("line_count"))), F.lit(0)).alias("changes"),
                           F.coalesce(F.sum(F.when(tombstones, F.col("line_count"))), F.lit(0)).alias("tombstones")).first()
        return {"run": run, "changes": total.changes, "tombstones": total.tombstones}

    def derive(self, newest: DataFrame, run: int, folder: str) -> None:
        """For stores that keep more: write further parts of a run from its newest changes."""


def store_summary(store: RunStore) -> DataFrame:
    """Per table with landed objects: how many were applied, and its live and deleted keys."""
    objects = store.ledger().groupBy(table_of_key(F.col("object_key")).alias("table_name")).agg(
        F.countDistinct("object_key").alias("object_count")).where(F.col("table_name").isin(KNOWN_TABLES))
    keys = store.state().groupBy("table_name").agg(
        F.count_if(F.col("op") != "d").alias("live_rows"), F.count_if(F.col("op") == "d").alias("deleted_keys"))
    zero = F.lit(0).cast("bigint")
    return objects.join(keys, "table_name", "left").select(
        "table_name", "object_count", F.coalesce("live_rows", zero).alias("live_rows"), F.coalesce("deleted_keys", zero).alias("deleted_keys"))


__all__ = ["RunStore", "Runs", "STATE_COLUMNS", "added_up", "store_summary"]
