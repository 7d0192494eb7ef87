"""Row history and captured row changes equal a replay event by event."""

from __future__ import annotations

import json
import random
import time
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from conftest import data_dir
from shopflow.plans import capture, changelog
from shopflow.sources.landing import landed_changes
from shopflow.sources.tables import read_table
from shopflow.sources.versions import current_path, read_written


def texts(row):
    return {k: v if isinstance(v, str) else json.dumps(v) for k, v in row.items() if v is not None}


def parsed(doc):
    """JSON with numbers left as text."""
    return json.loads(doc, parse_int=str, parse_float=str) if doc else {}


def plain_replay(events) -> set:
    rows, out = {}, set()
    for e in sorted(set(events), key=lambda e: (e.event_ts, e.seq)):
        key = (e.table_name, int(next(iter(json.loads(e.pk).values()))))
        before = rows.get(key)
        if e.op == "update" and before is None or e.op == "delete" and before is None:
            continue
        after = None if e.op == "delete" else parsed(e.payload) if e.op == "insert" else before | parsed(e.payload)
        rows[key] = after
        sides = [None if r is None else tuple(sorted(texts(r).items())) for r in (before, after)]
        out.add((e.seq, e.event_ts, *key, "d" if after is None else "u" if before is not None else "c", *sides))
    return out


def found(df) -> set:
    return {(r.seq, r.event_ts, r.table_name, r.pk_value, r.op, *(None if m is None else tuple(sorted(m.items())) for m in (r.before, r.after)))
            for r in df.collect()}


@pytest.mark.parametrize("busy", [10_000, 3])
def test_changes_equal_a_replay_event_by_event(spark, monkeypatch, busy):
    monkeypatch.setattr(capture, "BUSY_KEY_EVENTS", busy)       # few events make a key busy, so keys are cut by time
    for scale in ("odd", "sf0.001"):
        events = read_table(spark, data_dir(scale), "change_events")
        want = plain_replay(events.where("pk is not null").collect())
        assert len(want) > 100 and found(capture.replayed(events)) == want


def test_numbers_keep_their_spelling_in_files_too(spark, tmp_path):
    at = datetime(2025, 3, 1, tzinfo=timezone.utc)
    rows = [(1, at, "orders", "insert", '{"order_id": 5}', '{"order_id": 5, "price": 12.50, "big": 1E3, "note": "a \\"b\\": 1.0", "x": null}'),
            (2, at, "orders", "update", '{"order_id": 5}', '{"price": 100000000000000000000.10, "x": true}'),
            (3, at + timedelta(days=1), "orders", "delete", '{"order_id": 5}', None), (4, at, "orders", "insert", '{"order_id": 6}', None)]
    events = spark.createDataFrame(rows, "seq long, event_ts timestamp, table_name string, op string, pk string, payload string")
    log = f"{tmp_path}/log"
    capture.write_event_lines(events, log)
    out = f"{tmp_path}/out"
    got = {r.seq: r for r in capture.capture_row_changes(spark, "/nowhere", log, out).collect()}
    first = {"order_id": "5", "price": "12.50", "big": "1E3", "note": 'a "b": 1.0'}
    second = first | {"price": "100000000000000000000.10", "x": "true"}
    assert [(got[i].op, got[i].before, got[i].after) for i in (1, 2, 3, 4)] == [
        ("c", None, first), ("u", first, second), ("d", second, None), ("c", None, {})]
    again = capture.capture_row_changes(spark, "/nowhere", log, out)       # a rerun replaces
    assert again.count() == read_written(spark, out, "_rows").count() == 4
    flat = [r.value for r in spark.read.text(f"{current_path(spark, out)}/flat").collect()]
    assert any('"price": 12.50' in line for line in flat)


def test_replayed_rows_spell_numbers_as_written(spark):
    rows = [(1, datetime(2025, 1, 1), "orders", "insert", '{"order_id": 5}', '{"order_id": 5, "price": 12.50, "n": 1E3}', 5)]
    events = spark.createDataFrame(rows, "seq long, event_ts timestamp, table_name string, op string, pk string, payload string, pk_value long")
    assert changelog.replay_events(events).first().row == {"order_id": "5", "price": "12.50", "n": "1E3"}


def plain_history(changes) -> set:
    keys, out = defaultdict(dict), set()
    for c in changes:
        keys[c.table_name, c.pk_value][c.ts_ms, c.seq] = c
    for key, versions in keys.items():
        order = sorted(versions)
        for at, after in zip(order, [*order[1:], None], strict=True):
            c = versions[at]
            if c.op != "d":
                out.add((*key, *at, c.op, tuple(sorted(texts(parsed(c.after)).items())), at[0], after and after[0]))
    return out
