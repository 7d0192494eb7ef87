"""Jobs over landed changes and baskets give what SQL states of them, on clean and on damaged tables."""

from __future__ import annotations

import random

import pytest

from compare import assert_frame_matches
from conftest import data_dir
from shopflow.operators.asof import state_at
from shopflow.plans import at_sale, baskets, landed_schema, nowcast, stock_history


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", [
    (at_sale.fct_orders_at_sale, at_sale.FCT_ORDERS_AT_SALE_SQL),
    (stock_history.changes_to_snapshots, stock_history.CHANGES_TO_SNAPSHOTS_SQL),
    (nowcast.nowcast_recent_orders, nowcast.NOWCAST_RECENT_ORDERS_SQL),
    (landed_schema.landed_schema_profile, landed_schema.LANDED_SCHEMA_PROFILE_SQL),
    (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_job_equals_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_frame_matches(job(spark, root), root, sql)


def test_state_at_equals_a_search_per_event(spark):
    rnd = random.Random(5)
    pick = lambda *more: rnd.choice([*range(4), *more])
    versions = [(pick(None), rnd.choice([*range(60), None]), n, rnd.choice([f"v{n}", None])) for n in range(80)]
    events = [(n, pick(None, 9), rnd.choice([*range(-5, 70), None])) for n in range(200)]

    def search(key, at):
        held = [(t, n, state) for k, t, n, state in versions if None not in (k, t, key, at) and k == key and t <= at]
        return max(held, key=lambda v: v[:2])[2] if held else None

    got = state_at(spark.createDataFrame(events, "id int, k int, at long"), spark.createDataFrame(versions, "k int, at long, n int, state string"),
                   "k", "at", ("n",), "state", 7).collect()
    assert {r.id: r.state for r in got} == {n: search(key, at) for n, key, at in events} and len(got) == len(events)
