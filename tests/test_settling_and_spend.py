"""Revenue as known at an age equals one rescan per time; orders are credited to the session before them."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from compare import assert_frame_matches
from conftest import data_dir
from shopflow.plans import marts, settling, spend_returns


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_return_on_spend_equals_a_search_per_order(spark, scale):
    root = data_dir(scale)
    assert_frame_matches(spend_returns.channel_return_on_spend(spark, root), root, spend_returns.CHANNEL_RETURN_ON_SPEND_SQL)


def test_every_known_figure_equals_a_rescan_of_its_time(spark):
    root = data_dir("odd")
    rows = settling.revenue_settling(spark, root, (0, 2, 40)).collect()
    assert len(rows) % 3 == 0 and any(r.known_orders != r.final_orders for r in rows)

    def mart(before=None):
        tables = marts.CurrentTables(spark, root, landed_before=before)
        found = marts.revenue_by_channel_from(marts.order_facts(spark, root, tables)).groupBy("order_date").sum("order_count", "total_revenue")
        return {r[0]: (r[1], round(r[2], 6)) for r in found.collect()}

    final = mart()
    assert {r.order_date: (r.final_orders, round(r.final_revenue, 6)) for r in rows if r.final_orders} == {d: v for d, v in final.items() if d}
    changed = [r for r in rows if r.known_orders != r.final_orders]
    for r in [*changed[:3], *rows[:2], rows[-1]]:
        end = datetime(r.order_date.year, r.order_date.month, r.order_date.day, tzinfo=timezone.utc) + timedelta(days=r.age_days + 1)
        assert (r.known_orders, round(r.known_revenue, 6)) == mart(end).get(r.order_date, (0, 0.0))
