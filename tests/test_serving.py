"""Serving filters, paging, semantic requests, bounded SQL and parity checks."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shopflow.plans import catalog, marts, semantic, serving


def test_orders_page_is_a_slice_of_the_sorted_facts(spark):
    root = data_dir()
    facts = marts.fct_cdc_orders(spark, root).filter(F.col("status") == "completed")
    full = [r.order_id for r in facts.orderBy("order_date", "order_id").collect()]
    page = serving.orders_page(spark, root, status="completed", limit=7, offset=5).collect()
    assert [r.order_id for r in page] == full[5:12]
    assert [r.position for r in page] == list(range(6, 13))
    with pytest.raises(ValueError):
        serving.orders_page(spark, root, limit=501)


def test_empty_filter_applies_nothing(spark):
    root = data_dir()
    assert serving.serve_revenue(spark, root, channel="").count() == \
        marts.mart_revenue_by_channel(spark, root).count()
    web = serving.serve_revenue(spark, root, channel="web", start_date="2025-01-01")
    assert web.filter((F.col("channel") != "web") | (F.col("order_date") < "2025-01-01")).count() == 0


def test_semantic_matches_dimension_breakdown(spark):
    root = data_dir()
    got = {r.order_id__status: (r.total_revenue, r.order_count) for r in
           semantic.semantic_query(spark, root, ["total_revenue", "order_count"],
                                   ["order_id__status"]).collect()}
    want = {r.value: (r.total_revenue, r.order_count) for r in
            marts.metric_by_dimension(spark, root).filter("dimension = 'status'").collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][1] == want[k][1] and abs(got[k][0] - want[k][0]) < 1e-6


def test_semantic_where_and_refusal(spark):
    root = data_dir()
    web = semantic.semantic_query(spark, root, "order_count", "metric_time__month",
                                  where="{{ Dimension('order_id__channel') }} = 'web'")
    total = sum(r.order_count for r in web.collect())
    assert total == marts.fct_cdc_orders(spark, root).filter("channel = 'web'").count()
    with pytest.raises(semantic.SemanticError, match="did you mean"):
        semantic.semantic_query(spark, root, "total_revenu", "order_id__channel")


def test_bounded_sql_limits_and_refuses(spark):
    root = data_dir()
    res = catalog.bounded_sql(spark, root, "select * from order_items").first()
    assert res.ok and res.truncated and res.row_count == 200 and len(res.rows) == 200
    bad = catalog.bounded_sql(spark, root, "drop table customers").first()
    assert not bad.ok and bad.error
    two = catalog.bounded_sql(spark, root, "select 1; select 2").first()
    assert not two.ok
    doc = json.loads(catalog.bounded_sql_json(catalog.bounded_sql(
        spark, root, "select min(order_date) as d from shop_orders")))
    assert doc["rows"][0]["d"][:2] == "20"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keyset_pages_walk_the_sorted_facts(spark, scale):
    import os
    root = data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    facts = marts.fct_cdc_orders(spark, root).filter(F.col("channel") == "web")
    full = [r.order_id for r in facts.orderBy(F.col("order_date").asc_nulls_last(),
                                              F.col("order_id")).collect()]
    seen, after_date, after_id = [], None, None
    for _ in range(4):
        page = serving.orders_page_after(spark, root, after_date=after_date, after_id=after_id,
                                         channel="web", limit=9).collect()
        if not page:
            break
        seen += [r.order_id for r in page]
        last = page[-1]
        after_date = None if last.order_date is None else last.order_date.isoformat()
        after_id = last.order_id
    assert seen == full[:len(seen)] and len(seen) == min(36, len(full))
    with pytest.raises(ValueError):
        serving.orders_page_after(spark, root, limit=0)


def test_bounded_sql_returns_run_time_errors_and_reads_any_statement(spark):
    root = data_dir("sf0.001")
    failed = catalog.bounded_sql(spark, root, "select 1/0 as x").first()
    assert not failed.ok and "DIVIDE_BY_ZERO" in failed.error
    said = catalog.bounded_sql(spark, root, "select 'a;b' as x, 1 as x -- the end").first()
    assert said.ok and list(said.columns) == ["x", "x"] and "a;b" in said.rows[0]
