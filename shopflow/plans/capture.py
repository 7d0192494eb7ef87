"""The logical change log replayed as a database would, with the whole row before and after each event.

Events of a key build on each other. A key with many events is cut by time into
stretches: what each stretch does to a row is worked out first, the stretches of
a key are then put together, and each one is replayed from the row it starts with.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.json_text import STRING
from shopflow.functions.timeparts import utc_date
from shopflow.plans.changelog import key_value
from shopflow.sources.tables import read_table
from shopflow.sources.versions import result_versions

#: Keys with more events are cut into stretches of so many days.
BUSY_KEY_EVENTS = 10_000
STRETCH_DAYS = 7
MAP = pa.map_(pa.string(), pa.string())
OBJECT = rf'(\{{(?:{STRING}|[^"{{}}])*+\}})'


class _Number(str):
    """A JSON number as it was spelt."""


def _members(payload: str | None) -> dict:
    return json.loads(payload, parse_int=_Number, parse_float=_Number) if payload else {}


def _spelt(value) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ", ".join(f"{json.dumps(k, ensure_ascii=False)}: {_spelt(v)}" for k, v in value.items()) + "}"
    return f"[{', '.join(map(_spelt, value))}]" if isinstance(value, list) else json.dumps(value, ensure_ascii=False)


def _texts(row: dict | None) -> list[tuple[str, str]] | None:
    """Column names and values, strings without quotes, nulls left out."""
    return None if row is None else [(k, str(v) if isinstance(v, str) else _spelt(v)) for k, v in row.items() if v is not None]


def _apply(row: dict | None, op: str, payload: str | None) -> dict | None:
    if op == "update":
        return None if row is None else row | _members(payload)
    return _members(payload) if op == "insert" else None


def _effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per stretch: whether it replaces the row, and the row it leaves or the columns it sets."""
    key, fixed, row = None, False, {}

    def rows(done: list) -> pa.RecordBatch:
        return pa.record_batch([pa.array([d[i] for d in done], t) for i, t in enumerate(
            (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.string()))], ["table_name", "pk_value", "stretch", "fixed", "effect"])

    for batch in batches:
        done = []
        for table, pk, stretch, op, payload in zip(*(batch.column(c).to_pylist() for c in (
                "table_name", "pk_value", "stretch", "op", "payload")), strict=True):
            if (table, pk, stretch) != key:
                if key:
                    done.append((*key, fixed, None if row is None else _spelt(row)))
                key, fixed, row = (table, pk, stretch), False, {}
            fixed = fixed or op != "update"
            row = _apply(row, op, payload)
        yield rows(done)
    if key:
        yield rows([(*key, fixed, None if row is None else _spelt(row))])


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per stretch of a key, in order: the row it starts with."""
    key, row = None, None
    for batch in batches:
        starts = []
        for table, pk, fixed, effect in zip(*(batch.column(c).to_pylist() for c in ("table_name", "pk_value", "fixed", "effect")), strict=True):
            if (table, pk) != key:
                key, row = (table, pk), None
            starts.append(None if row is None else _spelt(row))
            if fixed:
                row = None if effect is None else _members(effect)
            elif row is not None:
                row = row | _members(effect)
        yield pa.record_batch([*[batch.column(c) for c in ("table_name", "pk_value", "stretch")], pa.array(starts, pa.string())],
                              ["table_name", "pk_value", "stretch", "start"])


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per event that does something: op, and the row on either side as a map and as JSON."""
    key, row = None, None
    for batch in batches:
        kept, ops, sides = [], [], []
        for i, (table, pk, stretch, op, payload, start) in enumerate(zip(*(batch.column(c).to_pylist() for c in (
                "table_name", "pk_value", "stretch", "op", "payload", "start")), strict=True)):
            if (table, pk, stretch) != key:
                key, row = (table, pk, stretch), None if start is None else _members(start)
            before, row = row, _apply(row, op, payload)
            if before is not None or row is not None:
                kept.append(i)
                ops.append("d" if row is None else "c" if before is None else "u")
                sides.append((before, row))
        take = pa.array(kept, pa.int64())
        yield pa.record_batch([
            *[batch.column(c).take(take) for c in ("seq", "event_ts", "table_name", "pk_value")], pa.array(ops, pa.string()),
            *[pa.array([_texts(s[i]) for s in sides], MAP) for i in (0, 1)],
            *[pa.array([None if s[i] is None else _spelt(s[i]) for s in sides], pa.string()) for i in (0, 1)]],
            ["seq", "event_ts", "table_name", "pk_value", "op", "before", "after", "before_json", "after_json"])


def replayed(events: DataFrame) -> DataFrame:
    """Events (seq, event_ts, table_name, op, pk, payload) as row changes.

    seq, event_ts, table_name, pk_value, op (c, u or d), before and after (column
    name to value as spelt, nulls left out) and the same as JSON with its nulls.
    Exact repeats count once; events of a key apply by event_ts, then seq, and
    those without a key are left out.
    """
    events = events.distinct().select("seq", "event_ts", "table_name", "op", "payload", key_value(F.col("pk")).alias("pk_value"))
    events = events.where("pk_value is not null")
    keys = ["table_name", "pk_value"]
    busy = events.groupBy(*keys).count().where(F.col("count") > BUSY_KEY_EVENTS).select(*keys, F.lit(True).alias("busy"))
    stretch = F.floor(F.unix_micros("event_ts") / (STRETCH_DAYS * 86_400_000_000))
    events = events.join(busy, keys, "left").withColumn("stretch", F.when(F.col("busy"), stretch).otherwise(0).cast("long")).drop("busy")
    # Only stretches of busy keys start with a row; all others start from nothing.
    effects = events.join(busy, keys, "left_semi").repartition(*keys, "stretch").sortWithinPartitions(
        *keys, "stretch", "event_ts", "seq").mapInArrow(_effects, "table_name string, pk_value long, stretch long, fixed boolean, effect string")
    starts = effects.repartition(*keys).sortWithinPartitions(*keys, "stretch").mapInArrow(
        _starts, "table_name string, pk_value long, stretch long, start string")
    return (events.join(starts, [*keys, "stretch"], "left").repartition(*keys, "stretch")
            .sortWithinPartitions(*keys, "stretch", "event_ts", "seq").mapInArrow(
                _replay, "seq long, event_ts timestamp, table_name string, pk_value long, op string, before map<string,string>, "
                         "after map<string,string>, before_json string, after_json string"))


def read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """A change log of JSON lines: seq, event_ts, table, op, pk and payload. Blank lines are skipped."""
    lines = spark.read.text(path).where(F.col("value").rlike(r"\S"))
    head = F.from_json("value", "seq long, event_ts timestamp, table string, op string")
    member = lambda name: F.nullif(F.regexp_extract("value", rf'"{name}"\s*:\s*{OBJECT}', 1), F.lit(""))
    return lines.select(head.alias("e"), member("pk").alias("pk"), member("payload").alias("payload")).select(
        "e.seq", "e.event_ts", F.col("e.table").alias("table_name"), "e.op", "pk", "payload")


def write_event_lines(events: DataFrame, path: str) -> None:
    """Write a change log as JSON lines, one event each, its numbers spelt as they are."""
    head = F.to_json(F.struct("seq", "event_ts", F.col("table_name").alias("table"), "op"))
    null = F.lit("null")
    events.select(F.concat(F.regexp_replace(head, r"\}$", ""), F.lit(',"pk":'), F.coalesce("pk", null), F.lit(',"payload":'),
                           F.coalesce("payload", null), F.lit("}"))).write.text(path)


def _envelope() -> Column:
    """The change as loaders read it from landed objects."""
    null = F.lit("null")
    source = F.to_json(F.struct(F.unix_millis("event_ts").alias("ts_ms"), "seq"))
    return F.concat(F.lit('{"value":{"op":"'), F.col("op"), F.lit('","before":'), F.coalesce("before_json", null), F.lit(',"after":'),
                    F.coalesce("after_json", null), F.lit(',"source":'), source, F.lit("}}"))


def capture_row_changes(spark: SparkSession, root: str, log_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Replay the change log, write every row change as JSON lines and return them.

    Reads the change_events table, or the JSON lines at `log_path`. Below `out_dir`
    each run is a new version with the changes in `by_table`, foldered by table and
    UTC date, and once more in `flat`, all tables together with their names. Both
    are read back and compared with the rows before the version counts.
    """
    versions = result_versions(spark, out_dir, "row-changes")
    out = versions.begin()
    replayed(read_event_lines(spark, log_path) if log_path else read_table(spark, root, "change_events")).write.parquet(f"{out}/_rows")
    rows = spark.read.parquet(f"{out}/_rows")
    lines = rows.select("table_name", utc_date(F.col("event_ts")).alias("dt"), _envelope().alias("line"))
    lines.hint("rebalance", "table_name", "dt").write.partitionBy("table_name", "dt").text(f"{out}/by_table")
    name = F.to_json(F.struct(F.col("table_name").alias("table")))
    lines.select(F.concat(F.regexp_replace(name, r"\}$", ","), F.substring("line", 2, 2 ** 31 - 1))).write.text(f"{out}/flat")
    digest = [F.count("*"), F.expr("bit_xor(xxhash64(table_name, line))")]
    foldered = spark.read.schema("value string, table_name string, dt date").text(f"{out}/by_table").withColumnRenamed("value", "line")
    flat = spark.read.text(f"{out}/flat").select(F.get_json_object("value", "$.table").alias("table_name"),
                                                  F.regexp_replace("value", r'^\{"table":"[^"]*",', "{").alias("line"))
    if not lines.agg(*digest).first() == foldered.agg(*digest).first() == flat.agg(*digest).first():
        raise RuntimeError(f"the change files below {out} differ from the rows they were written from")
    versions.commit(out)
    return rows.drop("before_json", "after_json")
