"""Whole batch refresh of the landing zone into current-state tables and marts.

Steps, each writing Parquet below the output folder:

1. squash usable changes to the newest version per key, written as `_state`, and
   decode its live keys into the eight typed tables; lines that aren't applied
   go to `_skipped`
2. build the order fact and the marts from the written tables
3. record the refresh time in `_refresh`, last of all

Every refresh is a new version of the output folder. The serving jobs read the
newest whole one, and readers of the one before aren't disturbed.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.specs import TABLE_ORDER
from shopflow.operators.squash import live_keys
from shopflow.plans.current_state import data_freshness, refresh_current_state
from shopflow.plans.marts import (customers_by_region_from, inventory_current_from,
                                  order_facts_from, revenue_by_channel_from, time_spine)
from shopflow.plans.questions import line_facts
from shopflow.session import new_work_dir, path_exists
from shopflow.sources.tables import read_snapshot_tables, save_table
from shopflow.sources.versions import current_path, result_versions

MART_TABLES = ["fct_cdc_orders", "mart_revenue_by_channel", "mart_customers_by_region",
               "mart_inventory_current", "mart_data_freshness", "time_spine"]


def refresh_marts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rescan, write the eight current tables, the order fact, four marts and the calendar.

    Returns one row per written table with its row count. A rerun with the same
    `out_dir` takes the place of the refresh before.
    """
    versions = result_versions(spark, out_dir, "refresh")
    out = versions.begin()
    t = refresh_current_state(spark, root, out)
    written = {name: t[name] for name in TABLE_ORDER}

    def add(name: str, df: DataFrame) -> DataFrame:
        written[name] = save_table(df, out, name)
        return written[name]

    fact = add("fct_cdc_orders", order_facts_from(t["orders"], t["order_items"], t["customers"]))
    add("mart_revenue_by_channel", revenue_by_channel_from(fact))
    add("mart_customers_by_region", customers_by_region_from(t["customers"]))
    add("mart_inventory_current", inventory_current_from(t["inventory"]))
    add("mart_data_freshness", data_freshness(spark, root, live_keys(t["_state"])))
    add("time_spine", time_spine(spark))
    save_table(spark.range(1).select(F.current_timestamp().alias("refreshed_at")), out, "_refresh")
    versions.commit(out)
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in written.items()]
    return reduce(DataFrame.unionByName, counts)


def marts_health(spark: SparkSession, root: str, marts_dir: str | None = None) -> DataFrame:
    """Whether each of the six marts can be served: status, row_count, refreshed_at and data_as_of.

    Looks only at what the newest refresh below `marts_dir` wrote; without it a
    refresh is made first. status is ok, missing or error (there, but unreadable).
    """
    if marts_dir is None:
        marts_dir = new_work_dir(spark, "refresh")
        refresh_marts(spark, root, marts_dir)
    out = current_path(spark, marts_dir)

    def newest(table: str, column: str):
        try:
            return spark.read.parquet(f"{out}/{table}").agg(F.max(column)).first()[0]
        except (PySparkException, Py4JJavaError):
            return None

    rows = []
    for name in MART_TABLES:
        try:
            rows.append((name, "ok", spark.read.parquet(f"{out}/{name}").count()))
        except (PySparkException, Py4JJavaError):
            rows.append((name, "error" if path_exists(spark, f"{out}/{name}") else "missing", None))
    times = (newest("_refresh", "refreshed_at"), newest("mart_data_freshness", "max_updated_at"))
    return spark.createDataFrame([(*row, *times) for row in rows], "mart_name string, status string, row_count bigint, "
                                                                    "refreshed_at timestamp, data_as_of timestamp")


# Analyst-facing models over the snapshot tables: name -> source table.
PASS_THROUGH_MODELS = {
    "stg_customers": "customers", "stg_products": "products", "stg_orders": "shop_orders",
    "stg_order_items": "order_items", "stg_sessions": "web_sessions",
    "stg_returns": "product_returns", "stg_inventory": "inventory_snapshots",
    "stg_marketing_spend": "marketing_spend", "dim_customers": "customers",
    "dim_products": "products", "fct_marketing_spend": "marketing_spend",
    "fct_returns": "product_returns", "fct_inventory_snapshots": "inventory_snapshots",
}


def publish_snapshot_models(spark: SparkSession, root: str) -> DataFrame:
    """Register staging, dimension and fact models as views; row count per model."""
    tables = read_snapshot_tables(spark, root)
    models = {}
    for model, source in PASS_THROUGH_MODELS.items():
        df = tables[source]
        if "date" in df.columns and "spend_date" not in df.columns:
            df = df.withColumnRenamed("date", "spend_date")
        models[model] = df
    models["fct_orders"] = line_facts(spark, root, tables)
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("model"), "row_count") for name in models]
    return reduce(DataFrame.unionByName, counts)
