"""The change log derived from the tables replays into the same tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from shopflow.plans import changelog
from shopflow.sources.tables import read_table

TABLES = {"customers": ("customers", "customer_id"), "products": ("products", "product_id"),
          "orders": ("shop_orders", "order_id"), "returns": ("product_returns", "return_id")}


def test_log_replays_into_its_tables(spark, tmp_path):
    root = data_dir("sf0.001")
    changelog.tables_to_change_log(spark, root).write.parquet(f"{tmp_path}/change_events.parquet")
    log = read_table(spark, str(tmp_path), "change_events")
    kinds = {(r.table_name, r.op) for r in log.select("table_name", "op").distinct().collect()}
    assert {t for t, _ in kinds} == {"customers", "products", "orders", "order_items", "sessions", "returns",
                                     "marketing_spend", "inventory"}
    assert {("products", "update"), ("marketing_spend", "update"), ("inventory", "update")} <= kinds
    copies = log.count() - log.select("seq").distinct().count()
    assert copies == log.count() - log.distinct().count() > 0

    gone = {(r.table_name, r.pk) for r in log.filter("op = 'delete'").collect()}
    now = {}
    for r in changelog.apply_partial_changes(spark, str(tmp_path)).collect():
        now[r.table_name, r.pk_value] = r.row
    for name, (table, pk) in TABLES.items():
        for row in read_table(spark, root, table).collect():
            if (name, f'{{"{pk}":{row[pk]}}}') in gone:
                assert (name, row[pk]) not in now
                continue
            found = now[name, row[pk]]
            for column in ("status", "region", "category", "reason"):
                assert column not in row or found[column] == row[column]
            if name == "returns":
                assert float(found["refund_amount"]) == float(row.refund_amount)
            if name == "products":
                assert (found["discontinued_date"] is None) == (row.discontinued_date is None)
    clamped = changelog.clamp_after_parent(spark, str(tmp_path))
    assert clamped.filter(F.col("clamped_ts") != F.col("event_ts")).count() == 0
