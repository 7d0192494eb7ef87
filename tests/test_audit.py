"""The audit finds each issue that a shop was damaged with, and no other; revenue is restated from repaired tables."""

from __future__ import annotations

import json
import os

import pytest

from compare import assert_frame_matches
from conftest import data_dir
from shopflow.plans import audit, issues
from shopflow.sources.tables import read_snapshot_tables, read_table
from shopflow.sources.versions import current_path, read_written


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_measures_and_restatement_equal_sql(spark, scale):
    root = data_dir(scale)
    assert_frame_matches(audit.detect_all_issues(spark, root), root, audit.DETECT_ALL_ISSUES_SQL)
    assert_frame_matches(audit.restated_revenue(spark, root), root, audit.RESTATED_REVENUE_SQL)


def test_damaged_shop_is_measured_and_reported(spark, tmp_path):
    damaged, out = str(tmp_path / "shop"), str(tmp_path / "audit")
    issues.inject_all_issues(spark, data_dir("sf0.001"), damaged)
    before = {r.issue: r.measure for r in audit.detect_all_issues(spark, data_dir("sf0.001")).collect()}
    after = {r.issue: r for r in audit.detect_all_issues(spark, damaged, out_dir=out).collect()}
    assert set(before) == set(after) == set(audit.KNOWN_ISSUES)
    for issue in ("missing_attribution", "duplicate_orders", "category_schema_drift",
                  "orphaned_references", "incomplete_inventory_snapshots"):
        assert after[issue].found and after[issue].measure > before[issue], issue
    assert after["currency_ambiguity"].found and after["truncated_marketing_history"].found
    folder = f"{current_path(spark, out)}/issues"
    report = [json.loads(line) for name in os.listdir(folder) if name.endswith(".json") for line in open(f"{folder}/{name}")]
    assert {r["id"] for r in report} == {i for i, r in after.items() if r.found}
    assert all(r["tables"] and r["description"] for r in report)


def test_repaired_tables_give_the_restated_figures(spark, tmp_path):
    root, out = data_dir("sf0.01"), str(tmp_path)
    stated = audit.restated_revenue(spark, root, out_dir=out).groupBy().sum("restated_revenue").first()[0]
    items, orders = read_written(spark, out, "order_items.parquet"), read_written(spark, out, "shop_orders.parquet")
    repaired = items.join(orders.where("status = 'completed'"), "order_id").selectExpr("sum(quantity * (unit_price - discount))").first()[0]
    assert repaired == pytest.approx(stated)
    assert items.columns == read_table(spark, root, "order_items").columns


def test_nothing_is_found_in_an_empty_shop(spark, tmp_path):
    for name, df in read_snapshot_tables(spark, data_dir("sf0.001")).items():
        df.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = {r.issue: r for r in audit.detect_all_issues(spark, str(tmp_path)).collect()}
    assert rows.pop("truncated_marketing_history").measure == 1, "a window has days even without spend"
    assert len(rows) == 8 and not any(r.found or r.measure is not None for r in rows.values())
    assert audit.restated_revenue(spark, str(tmp_path)).count() == 0
