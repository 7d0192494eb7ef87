"""Jobs that write tables: what they leave behind, and serving from a refresh."""

from __future__ import annotations

import json

import pytest

from conftest import data_dir
from shopflow.plans import current_state, issues, marts, quality, refresh, semantic, serving
from shopflow.sources.tables import read_table
from shopflow.sources.versions import current_path, read_written


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("refresh"))
    return out, refresh.refresh_marts(spark, data_dir("sf0.001"), out).collect()


def rows(df):
    return sorted(map(repr, df.collect()))


def test_serving_reads_a_refresh_and_no_landed_line(spark, refreshed):
    out, _ = refreshed
    root, gone = data_dir("sf0.001"), "/nowhere"
    for job in (serving.serve_revenue, serving.serve_customers, serving.serve_inventory, serving.orders_page,
                serving.orders_page_after, serving.order_detail, serving.facet_values):
        assert rows(job(spark, gone, marts_dir=out)) == rows(job(spark, root)), job.__name__
    facts = read_written(spark, out, "fct_cdc_orders")
    assert rows(semantic.semantic_query(spark, gone, facts=facts)) == rows(semantic.semantic_query(spark, root))


def test_refresh_counts_what_it_wrote_and_when(spark, refreshed):
    out, counts = refreshed
    for name, n in counts:
        assert read_written(spark, out, name).count() == n
    at = read_written(spark, out, "_refresh").first().refreshed_at
    report = current_state.freshness_report(spark, "/nowhere", now="2030-01-01T00:00:00Z", marts_dir=out)
    assert {r.marts_refreshed_at for r in report.collect()} == {at}
    plain = current_state.freshness_report(spark, data_dir("sf0.001"), now="2030-01-01T00:00:00Z")
    assert rows(report.drop("marts_refreshed_at")) == rows(plain)


def test_health_tells_missing_and_damaged_marts(spark, refreshed, tmp_path):
    out, counts = refreshed
    health = refresh.marts_health(spark, "/nowhere", out).collect()
    assert {r.mart_name: (r.status, r.row_count) for r in health} == {
        name: ("ok", n) for name, n in counts if name in refresh.MART_TABLES}
    newest = read_written(spark, out, "mart_data_freshness").agg({"max_updated_at": "max"}).first()[0]
    assert {(r.refreshed_at, r.data_as_of) for r in health} == {(read_written(spark, out, "_refresh").first()[0], newest)}
    none = refresh.marts_health(spark, "/nowhere", str(tmp_path / "none")).collect()
    assert [(r.status, r.row_count, r.refreshed_at, r.data_as_of) for r in none] == [("missing", None, None, None)] * 6
    (tmp_path / "bad" / "time_spine").mkdir(parents=True)
    (tmp_path / "bad" / "time_spine" / "x.parquet").write_text("not parquet")
    bad = {r.mart_name: r.status for r in refresh.marts_health(spark, "/nowhere", str(tmp_path / "bad")).collect()}
    assert bad["time_spine"] == "error" and bad["fct_cdc_orders"] == "missing"


def test_a_second_refresh_replaces_the_first_when_it_is_whole(spark, tmp_path, monkeypatch):
    out, root = str(tmp_path), data_dir("sf0.001")
    first = rows(refresh.refresh_marts(spark, root, out))
    before = current_path(spark, out)
    with monkeypatch.context() as broken:
        broken.setattr(refresh, "time_spine", lambda spark: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_marts(spark, root, out)
    assert current_path(spark, out) == before       # a refresh that failed half-way is never seen
    assert rows(refresh.refresh_marts(spark, root, out)) == first and current_path(spark, out) != before


def test_every_landed_line_is_applied_or_skipped_with_a_reason(spark, tmp_path):
    root, out = data_dir("sf0.001"), str(tmp_path)
    current_state.squash_current_state(spark, root, out)
    skipped = read_written(spark, out, "_skipped")
    applied = current_state.landed_changes(spark, root).count()
    assert applied + skipped.count() == read_table(spark, root, "landed_changes").count()
    counts = read_written(spark, out, "_skip_counts").groupBy().sum("line_count").first()[0]
    assert counts == skipped.count()


def test_archive_is_the_same_every_time(spark, tmp_path):
    root = str(tmp_path)
    few = read_table(spark, data_dir("sf0.001"), "landed_changes").filter("object_key like '%returns/dt=2025-0%'")
    few.union(few).write.parquet(f"{root}/landed_changes.parquet")      # everything delivered twice
    counts = current_state.write_change_archive(spark, root, f"{tmp_path}/a")
    current_state.write_change_archive(spark, root, f"{tmp_path}/b")
    one, two = (read_written(spark, f"{tmp_path}/{x}", "changes") for x in "ab")
    assert rows(one) == rows(two) and one.filter("op = 'd' and before is null").count() == 0
    assert counts.groupBy().sum("change_count").first()[0] == one.count()
    current_state.write_change_archive(spark, root, f"{tmp_path}/a")
    assert rows(read_written(spark, f"{tmp_path}/a", "changes")) == rows(one)      # replaced, not appended
    assert one.count() == one.select("table_name", "pk_value", "ts_ms", "seq").distinct().count()


def test_issue_report_counts_changed_rows_of_all_its_tables(spark, tmp_path):
    root, out = data_dir("sf0.001"), str(tmp_path)
    issues.inject_null_attribution(spark, root, seed=3, out_dir=out)
    changed = 0
    for table, column in (("customers", "acquisition_channel"), ("shop_orders", "channel")):
        nulls = [df.filter(f"{column} is null").count() for df in (read_table(spark, out, table), read_table(spark, root, table))]
        changed += nulls[0] - nulls[1]
    report = spark.read.json(f"{out}/_issues").first()
    assert (report.issue_id, report.tables, report.rows_changed) == (
        "missing_attribution", ["customers", "shop_orders"], changed)


def test_all_issues_write_a_whole_damaged_shop(spark, tmp_path):
    root, out = data_dir("sf0.001"), str(tmp_path)
    report = issues.inject_all_issues(spark, root, out)
    assert report.count() == 9 and report.filter("rows_changed < 0 or rows_changed is null").count() == 0
    assert json.loads(report.toJSON().first())["issue_id"]
    for table in ("customers", "products", "web_sessions"):
        assert read_table(spark, out, table).columns == read_table(spark, root, table).columns


def test_deduplicated_tables_hold_what_the_summary_says(spark, tmp_path):
    root, out = data_dir("sf0.01"), str(tmp_path)
    summary = quality.dedup_orders(spark, root, out).first()
    assert summary.orders_after == read_table(spark, out, "shop_orders").count() < summary.orders_before
    assert quality.dq_duplicate_orders(spark, out).count() == 0


def test_revenue_mart_agrees_with_its_recount(spark):
    assert marts.mart_cross_check(spark, data_dir("sf0.001")).count() == 0
