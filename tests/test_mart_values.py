"""Stock, freshness and customer marts against plain SQL over the landed lines, and differences between loaders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_frame_matches
from conftest import data_dir
from shopflow.plans import changelog, current_state, marts
from shopflow.streaming.paths import compare_states

LIVE = current_state.LANDED_CHANGES_CTE_SQL
INVENTORY = LIVE + """
, stock as (
  select pk_value as inventory_id, cast(after->>'product_id' as bigint) as product_id, after->>'warehouse' as warehouse,
         cast(after->>'quantity_on_hand' as int) as on_hand, cast(after->>'quantity_reserved' as int) as reserved,
         cast(after->>'reorder_point' as int) as reorder_point, cast(after->>'snapshot_date' as int) as day
  from live where table_name = 'inventory'
)
select inventory_id, product_id, warehouse, on_hand as quantity_on_hand, reserved as quantity_reserved,
       on_hand - reserved as quantity_available, reorder_point, on_hand <= reorder_point as needs_reorder,
       cast(date '1970-01-01' + day as date) as as_of_date
from stock
"""
FRESHNESS = LIVE + """
select t as table_name, count(pk_value) as row_count,
       max(cast(replace(after->>'created_at', 'Z', '') as timestamp)) as max_created_at,
       max(cast(replace(after->>'updated_at', 'Z', '') as timestamp)) as max_updated_at
from pks left join live on table_name = t group by t
"""


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_marts_equal_plain_sql(spark, scale):
    root = data_dir(scale)
    assert_frame_matches(marts.mart_inventory_current(spark, root), root, INVENTORY)
    assert_frame_matches(current_state.mart_data_freshness(spark, root), root, FRESHNESS)


def test_slice_starts_at_its_time_and_keeps_the_order(spark):
    root = data_dir("sf0.01")
    rows = changelog.slice_change_log(spark, root, "2025-06-01T00:00:00Z", 40).collect()
    events = changelog.distinct_events(spark, root).where("event_ts >= timestamp '2025-06-01T00:00:00Z'").select("event_ts", "seq").collect()
    assert sorted((r.event_ts, r.seq) for r in rows) == sorted(map(tuple, events))[:40]


def test_loaders_that_differ_are_told_apart(spark):
    live = current_state.live_state(spark, data_dir("sf0.001")).persist()
    orders = live.where("table_name = 'orders'")
    lost, other = orders.orderBy("pk_value").limit(2).collect()
    fewer = live.where(~((F.col("table_name") == "orders") & (F.col("pk_value") == lost.pk_value)))
    changed = live.withColumn("after", F.when((F.col("table_name") == "orders") & (F.col("pk_value") == other.pk_value),
                                              F.regexp_replace("after", '"status":"[a-z]+"', '"status":"lost"')).otherwise(F.col("after")))
    found = {r.table_name: (r.mismatched_rows, r.agree) for r in compare_states(spark, live, fewer, changed).collect()}
    assert found.pop("orders") == (2, False) and set(found.values()) == {(0, True)}
