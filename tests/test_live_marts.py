"""Marts kept by batches equal the ones built from all changes at once."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

import pytest

from conftest import data_dir
from shopflow.operators.squash import live_keys
from shopflow.plans import current_state, marts
from shopflow.sources.landing import landed_changes, read_landed
from shopflow.streaming.live_marts import MartStore, stream_marts
from shopflow.streaming.stream import StreamLoader, landing_stream


def rows(df, *names):
    return sorted(map(repr, df.select(*names or df.columns).collect()))


def made_up_lines(rng: random.Random) -> list[tuple]:
    """Invented changes of few orders, lines and customers, in no order, some of them twice."""
    lines, start = [], datetime(2025, 1, 1)
    for seq in range(600):
        table, pk = rng.choice([("orders", "order_id"), ("order_items", "order_item_id"), ("customers", "customer_id")])
        key = rng.randint(0, 12)
        row = {pk: key}
        if table == "orders":
            row |= {"customer_id": rng.randint(0, 12), "order_date": 20000 + rng.randint(0, 2), "channel": rng.choice(["web", None]),
                    "status": rng.choice(["completed", "completed", "cancelled"])}
        elif table == "order_items":
            row |= {"order_id": rng.choice([None, *range(13)]), "quantity": rng.randint(1, 3), "unit_price": rng.choice([1.1, 20.05]), "discount": 0.1}
        else:
            row |= {"region": rng.choice(["EU", "APAC"]), "acquisition_channel": rng.choice(["email", None])}
        op = rng.choice("cuuud")
        value = {"op": op, "before": {pk: key} if op == "d" else None, "after": None if op == "d" else row,
                 "source": {"ts_ms": 1735689600000 + rng.randint(0, 200), "seq": seq}}
        line = (f"oltp.shop.{table}/dt=2025-01-01/0-{seq}.jsonl", 1, json.dumps({"value": value}), start + timedelta(seconds=seq))
        lines += [line] * rng.choice([1, 1, 1, 2])
    rng.shuffle(lines)
    return [*lines, ("oltp.shop.orders/dt=2025-01-01/9.jsonl", 1, "{cut", start)]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_batches_and_restarts_give_the_same_marts(spark, tmp_path, seed):
    rng = random.Random(seed)
    lines = spark.createDataFrame(made_up_lines(rng), "object_key string, line_no int, line string, landed_at timestamp").collect()
    everything = f"{tmp_path}/landed_changes.parquet"
    spark.createDataFrame(lines, "object_key string, line_no int, line string, landed_at timestamp").write.parquet(everything)
    landing, at = f"{tmp_path}/landing", 0
    while at < len(lines):
        step = rng.choice([5, 60, 300])
        some = spark.createDataFrame(lines[at:at + step], "object_key string, line_no int, line string, landed_at timestamp")
        some.coalesce(1).write.mode("append").parquet(landing)
        at += step
        # A new loader each time: nothing is remembered but what is on disk.
        StreamLoader(spark, f"{tmp_path}/store", f"{tmp_path}/checkpoint", MartStore, compact_after=3).drain(landing_stream(spark, landing))
    store = MartStore(spark, f"{tmp_path}/store")
    last = max(v.number for v in store.versions.all())
    store.write_run(last, spark.read.parquet(everything).limit(0), "stream")
    root = str(tmp_path)
    assert rows(store.revenue_by_channel()) == rows(marts.revenue_by_channel_from(marts.order_facts(spark, root)))
    assert rows(store.order_facts()) == rows(marts.order_facts(spark, root))
    assert rows(store.customers_by_region()) == rows(marts.customers_by_region_from(current_state.live_table(spark, root, "customers")))
    assert store.committed("quarantine").count() == 1
    assert any(v.kind == "base" for v in store.versions.all())


def test_a_batch_writes_only_groups_it_touches(spark, tmp_path):
    root = data_dir("sf0.001")
    store, landed = MartStore(spark, str(tmp_path)), read_landed(spark, root)
    store.write_run(0, landed, "stream")
    order = live_keys(landed_changes(spark, root, ["orders"])).where("op <> 'd'").first()
    image = json.loads(order.after) | {"status": "completed", "order_date": 1, "channel": "web"}
    line = json.dumps({"value": {"op": "u", "after": image, "source": {"ts_ms": 2 ** 50, "seq": 2 ** 50}}})
    one = spark.createDataFrame([("oltp.shop.orders/dt=2030-01-01/0-0.jsonl", 1, line, None)], landed.schema)
    store.write_run(1, one, "stream")
    run = [v for v in store.versions.all() if v.number == 1][0]
    assert spark.read.parquet(f"{store.versions.path(run)}/revenue").count() <= 2
    assert spark.read.parquet(f"{store.versions.path(run)}/facts").count() == 1
    before = rows(store.revenue_by_channel())
    store.write_run(2, one.union(landed.limit(50)), "stream")       # delivered again
    assert rows(store.revenue_by_channel()) == before


def test_stream_marts_equals_the_batch_mart(spark, tmp_path):
    for scale in ("odd", "sf0.01"):
        out = f"{tmp_path}/{scale}"
        batch = marts.revenue_by_channel_from(marts.order_facts(spark, data_dir(scale)))
        assert rows(stream_marts(spark, data_dir(scale), out)) == rows(batch)
        assert rows(stream_marts(spark, data_dir(scale), out)) == rows(batch)       # nothing new


def test_changed_rows_are_not_cached(spark, tmp_path, monkeypatch):
    cached, facts = [], MartStore._facts

    def watched(store, changed, run):
        found = facts(store, changed, run)
        cached.append(len(spark.sparkContext._jsc.getPersistentRDDs()))
        return found

    monkeypatch.setattr(MartStore, "_facts", watched)
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    MartStore(spark, str(tmp_path)).write_run(0, read_landed(spark, data_dir("sf0.001")), "stream")
    assert cached == [before]
