"""Serving queries over the marts: optional filters, stable order, paging.

A filter that is absent or empty applies nothing. Paging sorts by
(order_date, order_id) with a distributed top-N (`TakeOrderedAndProject`);
only the page itself is numbered on one partition.

Given the folder of a refresh (`marts_dir`), a query reads the mart written
there and no landed line; otherwise it builds the mart first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.plans.current_state import live_table
from shopflow.plans.marts import (customers_by_region_from, inventory_current_from,
                                  order_facts, revenue_by_channel_from)
from shopflow.sources.versions import read_written


def _given(value) -> bool:
    return value is not None and not (isinstance(value, str) and value.strip() == "")


def _order_facts(spark: SparkSession, root: str, marts_dir: str | None) -> DataFrame:
    return read_written(spark, marts_dir, "fct_cdc_orders") if marts_dir else order_facts(spark, root)


def _current(spark: SparkSession, root: str, marts_dir: str | None, table: str) -> DataFrame:
    return read_written(spark, marts_dir, table) if marts_dir else live_table(spark, root, table)


def _as_bool(value) -> bool:
    if isinstance(value, bool):
        return value
    text = str(value).strip().lower()
    if text in ("true", "1", "yes"):
        return True
    if text in ("false", "0", "no"):
        return False
    raise ValueError(f"needs_reorder must be true or false, not {value!r}")


def serve_revenue(spark: SparkSession, root: str, channel: str | None = None,
                  start_date: str | None = None, end_date: str | None = None, marts_dir: str | None = None) -> DataFrame:
    """Daily completed revenue by channel, optionally one channel and an inclusive date range."""
    mart = (read_written(spark, marts_dir, "mart_revenue_by_channel") if marts_dir
            else revenue_by_channel_from(order_facts(spark, root)))
    if _given(channel):
        mart = mart.filter(F.col("channel") == channel)
    if _given(start_date):
        mart = mart.filter(F.col("order_date") >= F.lit(start_date).cast("date"))
    if _given(end_date):
        mart = mart.filter(F.col("order_date") <= F.lit(end_date).cast("date"))
    return mart.orderBy(F.col("order_date").asc_nulls_last(), F.col("channel").asc_nulls_last())


def serve_customers(spark: SparkSession, root: str, region: str | None = None,
                    marts_dir: str | None = None) -> DataFrame:
    """Live customers by region and acquisition channel, optionally one region."""
    mart = customers_by_region_from(_current(spark, root, marts_dir, "customers"))
    if _given(region):
        mart = mart.filter(F.col("region") == region)
    return mart.orderBy(F.col("region").asc_nulls_last(),
                        F.col("acquisition_channel").asc_nulls_last())


def serve_inventory(spark: SparkSession, root: str, warehouse: str | None = None,
                    needs_reorder=None, marts_dir: str | None = None) -> DataFrame:
    """Current stock positions, optionally one warehouse and one reorder flag value."""
    mart = inventory_current_from(_current(spark, root, marts_dir, "inventory"))
    if _given(warehouse):
        mart = mart.filter(F.col("warehouse") == warehouse)
    if _given(needs_reorder):
        mart = mart.filter(F.col("needs_reorder") == F.lit(_as_bool(needs_reorder)))
    return mart.orderBy(F.col("product_id").asc_nulls_last(), F.col("warehouse").asc_nulls_last())


def orders_page(spark: SparkSession, root: str, status: str | None = None,
                channel: str | None = None, limit: int = 50, offset: int = 0,
                marts_dir: str | None = None) -> DataFrame:
    """One page of order facts sorted by (order_date, order_id), with 1-based positions."""
    if not isinstance(limit, int) or not 1 <= limit <= 500:
        raise ValueError("limit must be between 1 and 500")
    if not isinstance(offset, int) or offset < 0:
        raise ValueError("offset must be 0 or more")
    facts = _order_facts(spark, root, marts_dir)
    if _given(status):
        facts = facts.filter(F.col("status") == status)
    if _given(channel):
        facts = facts.filter(F.col("channel") == channel)
    order = [F.col("order_date").asc_nulls_last(), F.col("order_id").asc_nulls_last()]
    page = facts.orderBy(*order).offset(offset).limit(limit)
    w = Window.orderBy(*order)
    return page.select((F.row_number().over(w) + F.lit(offset)).cast("bigint").alias("position"),
                       "order_id", "order_date", "status", "channel", "customer_id",
                       "order_revenue", "total_quantity", "line_item_count")


def orders_page_after(spark: SparkSession, root: str, after_date: str | None = None,
                      after_id: int | None = None, status: str | None = None,
                      channel: str | None = None, limit: int = 50,
                      marts_dir: str | None = None) -> DataFrame:
    """The page of order facts that follows a cursor, sorted by (order_date, order_id).

    Keyset paging: the cursor is a filter applied before a top-`limit` sort,
    in which every task keeps at most `limit` rows, so a deep page costs the
    same as the first one. Pass the last row's order_date and order_id to get
    the next page; without `after_id` the first page is returned. Orders
    without a date sort last; a cursor with an id and no date pages through them.
    """
    if not isinstance(limit, int) or not 1 <= limit <= 500:
        raise ValueError("limit must be between 1 and 500")
    facts = _order_facts(spark, root, marts_dir)
    if _given(status):
        facts = facts.filter(F.col("status") == status)
    if _given(channel):
        facts = facts.filter(F.col("channel") == channel)
    d, i = F.col("order_date"), F.col("order_id")
    if after_id is not None:
        cid = F.lit(int(after_id)).cast("bigint")
        if after_date is None:
            facts = facts.filter(d.isNull() & (i > cid))
        else:
            cd = F.lit(after_date).cast("date")
            facts = facts.filter(d.isNull() | (d > cd) | ((d == cd) & (i > cid)))
    page = facts.orderBy(d.asc_nulls_last(), i.asc_nulls_last()).limit(limit)
    return page.select("order_id", "order_date", "status", "channel", "customer_id",
                       "order_revenue", "total_quantity", "line_item_count")


def order_detail(spark: SparkSession, root: str, order_id: int = 1, marts_dir: str | None = None) -> DataFrame:
    """The order fact row of one order id; no row means not found."""
    return _order_facts(spark, root, marts_dir).filter(
        F.col("order_id") == F.lit(order_id).cast("bigint"))


def facet_values(spark: SparkSession, root: str, marts_dir: str | None = None) -> DataFrame:
    """Distinct non-null order channels, customer regions and warehouses in current state."""
    fields = {"orders": "channel", "customers": "region", "inventory": "warehouse"}
    values = [_current(spark, root, marts_dir, table).select(F.lit(field).alias("facet"), F.col(field).alias("value"))
              for table, field in fields.items()]
    return reduce(DataFrame.unionByName, values).filter(F.col("value").isNotNull()).distinct()
