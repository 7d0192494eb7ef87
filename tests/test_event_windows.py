"""Windows, sessions and distinct events from a stream in any batches equal a plain count."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from conftest import data_dir
from shopflow.sources.tables import read_table
from shopflow.streaming import events as ev

START = datetime(2025, 1, 1)
SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"


def made_up_events(rng: random.Random) -> list[tuple]:
    """Invented events of few users over two days, some repeated, some without a time, user or type."""
    rows = [(i, rng.choice([None] + [START + timedelta(minutes=rng.randint(0, 2880))] * 20), rng.choice([None, *range(5)]),
             rng.choice(["view", "click", None]), rng.choice([1.5, None]), "{}") for i in range(300)]
    return rows + rng.choices(rows, k=60)


@pytest.fixture(scope="module")
def batches(spark, tmp_path_factory):
    """A growing events table, and all its rows."""
    rows = made_up_events(random.Random(4))
    random.Random(5).shuffle(rows)
    root = str(tmp_path_factory.mktemp("events"))

    def land(part: int) -> None:
        spark.createDataFrame(rows[part::3], SCHEMA).repartition(2).write.mode("append").parquet(f"{root}/events.parquet")

    land(0)
    return root, land, rows


def sessions_of(rows: list[tuple]) -> Counter:
    found, last = [], {}
    for _, ts, user, *_ in sorted((r for r in rows if r[1] and r[2] is not None), key=lambda r: r[1]):
        if user in last and ts - last[user][2] <= timedelta(minutes=30):
            last[user][2:] = [ts, last[user][3] + 1]
        else:
            last[user] = [user, ts, ts, 1]
            found.append(last[user])
    return Counter(map(tuple, found))


def windows_of(rows: list[tuple], slide: int) -> Counter:
    return Counter((start, start + timedelta(hours=1), kind) for _, ts, _, kind, *_ in rows if ts for k in range(60 // slide)
                   if (start := START + timedelta(minutes=((ts - START) // timedelta(minutes=slide) - k) * slide)))


def test_results_after_restarts(spark, batches, tmp_path):
    root, land, rows = batches
    jobs = {
        "tumbling": lambda out: Counter({tuple(r)[:3]: r.event_count for r in ev.tumbling_counts(spark, root, out_dir=out).collect()}),
        "sliding": lambda out: Counter({tuple(r)[:3]: r.event_count for r in ev.sliding_counts(spark, root, out_dir=out).collect()}),
        "sessions": lambda out: Counter(map(tuple, ev.session_windows(spark, root, out_dir=out).collect())),
        "late": lambda out: Counter(map(tuple, ev.session_windows(spark, root, delay=timedelta(days=3), out_dir=out).collect())),
        "distinct": lambda out: Counter(map(tuple, ev.dedup_within_watermark(spark, root, out_dir=out).collect()))}
    for part in (1, 2, None):
        got = {name: job(f"{tmp_path}/{name}") for name, job in jobs.items()}
        if part:
            land(part)
    assert got["tumbling"] == windows_of(rows, 60) and got["sliding"] == windows_of(rows, 15)
    assert got["sessions"] == got["late"] == sessions_of(rows)
    assert got["distinct"] == Counter({r for r in rows if r[1]})
    aside = ev.Distinct(spark, f"{tmp_path}/distinct/quarantine").committed("quarantine")
    assert aside.count() == sum(r[1] is None for r in rows)


def test_finished_sessions_leave_the_state(spark, tmp_path):
    store, gap, delay = ev.Sessions(spark, str(tmp_path)), timedelta(minutes=30), timedelta(hours=2)
    event = lambda hours, user=1: (0, START + timedelta(hours=hours), user, "view", None, None)
    frame = lambda *rows: spark.createDataFrame(rows, ev.EVENT)
    store.add(frame(event(0), event(0.2), event(5)), 0, gap, delay)
    assert store.folded("sessions").count() == 1 and store.committed("finished").count() == 1
    store.add(frame(event(0.3), event(4.7), event(4.7)), 1, gap, delay)       # the first one comes too late
    store.compact()
    assert [r.event_count for r in store.folded("sessions").collect()] == [3]
    assert [r.event_count for r in store.committed("finished").collect()] == [2]


def test_sessions_of_the_events_table(spark, tmp_path):
    root = data_dir("odd")
    rows = [tuple(r) for r in read_table(spark, root, "events").select("event_id", "ts", "user_id").collect()]
    assert Counter(map(tuple, ev.session_windows(spark, root).collect())) == sessions_of(rows)
