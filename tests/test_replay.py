"""Replay of the logical change log against a plain event-by-event fold."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from conftest import data_dir
from shopflow.plans import changelog
from shopflow.plans.changelog import apply_partial_changes


def spelt(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def fold(events):
    """One event at a time in (event_ts, seq) order, after removing exact repeats."""
    seen, rows, meta, columns = set(), {}, {}, {}
    uniq = []
    for e in events:
        if e.seq not in seen:
            seen.add(e.seq)
            uniq.append(e)
    for e in uniq:
        if e.payload:
            columns.setdefault(e.table_name, set()).update(json.loads(e.payload))
    for e in sorted(uniq, key=lambda e: (e.event_ts, e.seq)):
        key = (e.table_name, int(list(json.loads(e.pk).values())[0]))
        if e.op == "insert":
            payload = json.loads(e.payload or "{}")
            rows[key] = {c: payload.get(c) for c in columns[e.table_name]}
            meta[key] = [e.event_ts, e.event_ts]
        elif e.op == "update" and key in rows:
            rows[key].update(json.loads(e.payload or "{}"))
            meta[key][1] = e.event_ts
        elif e.op == "delete":
            rows.pop(key, None)
            meta.pop(key, None)
    return {k: ({c: spelt(v) for c, v in r.items()}, *meta[k]) for k, r in rows.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_matches_fold(spark, scale):
    import os
    root = data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    events = spark.read.parquet(f"{root}/change_events.parquet").collect()
    want = fold(events)
    got = {(r.table_name, r.pk_value): (dict(r.row), r.created_at, r.updated_at)
           for r in apply_partial_changes(spark, root).collect()}
    assert got.keys() == want.keys()
    for k in want:
        g, w = got[k], want[k]
        assert g[1:] == w[1:], k
        assert {c: (None if v is None else str(json.loads(v)) if v[:1] in "0123456789-" else v)
                for c, v in g[0].items()} == \
               {c: (None if v is None else str(json.loads(v)) if v[:1] in "0123456789-" else v)
                for c, v in w[0].items()}, k


def test_anomalies_of_a_small_log(spark, tmp_path):
    at = lambda day: datetime(2025, 1, day)
    log = [  # made-up events: key 1's insert follows its first update, key 2's precedes all, key 3 has none
        (1, at(2), "update", 1), (2, at(4), "insert", 1), (3, at(5), "update", 1),
        (4, at(5), "insert", 2), (5, at(6), "update", 2), (5, at(6), "update", 2), (6, at(1), "delete", 3)]
    rows = [(seq, ts, "customers", op, f'{{"customer_id":{pk}}}', None) for seq, ts, op, pk in log]
    spark.createDataFrame(rows, "seq bigint, event_ts timestamp, table_name string, op string, pk string, payload string"
                          ).write.parquet(f"{tmp_path}/change_events.parquet")
    row = changelog.change_log_anomalies(spark, str(tmp_path)).first()
    assert (row.rows, row.repeated_rows, row.keys_never_inserted, row.late_inserts, row.seq_inversions) == (7, 1, 1, 1, 1)
