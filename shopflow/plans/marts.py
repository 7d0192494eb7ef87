"""Marts over the current state of the change feed.

`order_facts` is the order-grain fact: each live order with revenue, quantity
and line count of its live lines (aggregated per order before the join, so
the join sees one row per order) and its live customer's attributes. Money
is summed as exact decimals and returned as double, so totals do not depend
on how Spark splits the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.money import exact_sum, line_revenue_double, to_double
from shopflow.plans.current_state import (LANDED_CHANGES_CTE_SQL, data_freshness, live_state,
                                          live_table)
from shopflow.operators.squash import typed_rows
from shopflow.session import new_work_dir
from shopflow.sources.tables import save_table

FACT_COLUMNS = ["order_id", "customer_id", "order_date", "status", "channel", "promo_code",
                "customer_region", "customer_acquisition_channel", "order_revenue",
                "total_quantity", "line_item_count"]


class CurrentTables:
    """Typed live tables, from the landing zone or from a written refresh.

    Each table read from the landing zone is squashed on its own: its scan
    keeps only that table's topic, so no line is read for a table the job
    does not use.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 tables: dict[str, DataFrame] | None = None, landed_before=None):
        self.spark, self.root, self._tables, self.landed_before = spark, root, dict(tables or {}), landed_before

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = live_table(self.spark, self.root, name, self.landed_before)
        return self._tables[name]


def order_facts_from(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    per_order = (items.groupBy("order_id").agg(
        exact_sum(line_revenue_double(F.col("quantity"), F.col("unit_price"), F.col("discount")))
        .alias("_rev"),
        F.sum("quantity").cast("bigint").alias("_qty"),
        F.count(F.lit(1)).alias("_lines")))
    cust = customers.select("customer_id", F.col("region").alias("customer_region"),
                            F.col("acquisition_channel").alias("customer_acquisition_channel"))
    fact = (orders.select("order_id", "customer_id", "order_date", "status", "channel", "promo_code")
            .join(per_order, "order_id", "left")
            .join(cust, "customer_id", "left"))
    return fact.select(
        "order_id", "customer_id", "order_date", "status", "channel", "promo_code",
        "customer_region", "customer_acquisition_channel",
        to_double(F.coalesce("_rev", F.lit(0).cast("decimal(38,6)"))).alias("order_revenue"),
        F.coalesce("_qty", F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce("_lines", F.lit(0)).cast("bigint").alias("line_item_count"))


def order_facts(spark: SparkSession, root: str, tables: CurrentTables | None = None) -> DataFrame:
    t = tables or CurrentTables(spark, root)
    return order_facts_from(t["orders"], t["order_items"], t["customers"])


def _save(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    return save_table(df, out_dir or new_work_dir(df.sparkSession, "marts"), name)


def fct_cdc_orders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the order-grain fact over current state; orders without lines or customer kept."""
    return _save(order_facts(spark, root), out_dir, "fct_cdc_orders")


def revenue_by_channel_from(facts: DataFrame) -> DataFrame:
    done = facts.filter(F.col("status") == "completed")
    agg = done.groupBy("order_date", "channel").agg(
        F.count(F.lit(1)).alias("order_count"),
        exact_sum(F.col("order_revenue")).alias("_rev"))
    return agg.select(
        "order_date", "channel", "order_count",
        to_double(F.col("_rev")).alias("total_revenue"),
        to_double(F.round(F.col("_rev") / F.col("order_count"), 2)).alias("avg_order_value"))


def mart_revenue_by_channel(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write daily completed orders, revenue and average order value by order channel."""
    return _save(revenue_by_channel_from(order_facts(spark, root)), out_dir, "mart_revenue_by_channel")


def customers_by_region_from(customers: DataFrame) -> DataFrame:
    return (customers.groupBy("region", "acquisition_channel")
            .agg(F.count(F.lit(1)).alias("customer_count")))


def mart_customers_by_region(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write live customers by region and acquisition channel (nulls are their own group)."""
    return _save(customers_by_region_from(live_table(spark, root, "customers")), out_dir, "mart_customers_by_region")


def inventory_current_from(inventory: DataFrame) -> DataFrame:
    return inventory.select(
        "inventory_id", "product_id", "warehouse", "quantity_on_hand", "quantity_reserved",
        (F.col("quantity_on_hand") - F.col("quantity_reserved")).alias("quantity_available"),
        "reorder_point",
        (F.col("quantity_on_hand") <= F.col("reorder_point")).alias("needs_reorder"),
        F.col("snapshot_date").alias("as_of_date"))


def mart_inventory_current(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write current stock per product and warehouse with available quantity and reorder flag."""
    return _save(inventory_current_from(live_table(spark, root, "inventory")), out_dir, "mart_inventory_current")


def metric_over_time_from(facts: DataFrame) -> DataFrame:
    daily = facts.groupBy("order_date").agg(
        exact_sum(F.col("order_revenue")).alias("_rev"), F.count(F.lit(1)).alias("_n"))
    bounds = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("metric_time__day"))
    return (spine.join(daily, spine.metric_time__day == daily.order_date, "left")
            .select("metric_time__day",
                    to_double(F.coalesce("_rev", F.lit(0).cast("decimal(38,6)"))).alias("total_revenue"),
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("order_count")))


def metric_over_time(spark: SparkSession, root: str) -> DataFrame:
    """total_revenue and order_count for every day of the order period, zero-filled."""
    return metric_over_time_from(order_facts(spark, root))


def metric_by_dimension_from(facts: DataFrame,
                             dims=("status", "channel", "customer_region")) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"),
                                         F.col(d).cast("string").alias("value")) for d in dims]))
    return (facts.select(pairs.alias("p"), "order_revenue")
            .groupBy(F.col("p.dimension").alias("dimension"), F.col("p.value").alias("value"))
            .agg(exact_sum(F.col("order_revenue")).alias("_rev"),
                 F.count(F.lit(1)).alias("order_count"))
            .select("dimension", "value", to_double(F.col("_rev")).alias("total_revenue"),
                    "order_count"))


def metric_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Both metrics by status, channel and customer_region in one aggregation pass."""
    return metric_by_dimension_from(order_facts(spark, root))


def _bucket_sums(value: Column, key: Column, named: list[str]) -> list[Column]:
    out = [to_double(F.coalesce(exact_sum(F.when(key == n, value)),
                                F.lit(0).cast("decimal(38,6)"))).alias(n) for n in named]
    out.append(to_double(F.coalesce(exact_sum(F.when(key.isNull(), value)),
                                    F.lit(0).cast("decimal(38,6)"))).alias("unknown"))
    out.append(to_double(F.coalesce(exact_sum(F.when(~key.isin(*named), value)),
                                    F.lit(0).cast("decimal(38,6)"))).alias("other"))
    return out


ORDER_CHANNELS = ["web", "mobile_app", "marketplace"]
ACQUISITION_CHANNELS = ["organic_search", "paid_search", "social", "email", "referral", "direct"]


def revenue_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue per day, one zero-filled column per order channel."""
    done = order_facts(spark, root).filter(F.col("status") == "completed")
    return done.groupBy("order_date").agg(
        *_bucket_sums(F.col("order_revenue"), F.col("channel"), ORDER_CHANNELS))


def customers_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Live customers per region, one zero-filled column per acquisition channel."""
    cust = live_table(spark, root, "customers")
    ch = F.col("acquisition_channel")
    cols = [F.count_if(ch == n).alias(n) for n in ACQUISITION_CHANNELS]
    cols += [F.count_if(ch.isNull()).alias("unknown"),
             F.count_if(~ch.isin(*ACQUISITION_CHANNELS)).alias("other")]
    return cust.groupBy("region").agg(*cols)


def mart_cross_check(spark: SparkSession, root: str) -> DataFrame:
    """Days and channels where the revenue mart disagrees with an independent recount.

    The recount joins completed live orders straight to their live lines
    (no order fact, no pre-aggregation) and sums line revenue per day and
    channel; orders without lines count with zero revenue.
    """
    tables = CurrentTables(spark, root)
    mart = revenue_by_channel_from(order_facts(spark, root, tables))
    orders = tables["orders"].filter(F.col("status") == "completed") \
        .select("order_id", "order_date", "channel")
    lines = tables["order_items"].select(
        "order_id", line_revenue_double(F.col("quantity"), F.col("unit_price"),
                                        F.col("discount")).alias("rev"))
    check = (orders.join(lines, "order_id", "left")
             .groupBy("order_date", "channel")
             .agg(F.count_distinct("order_id").alias("check_orders"),
                  to_double(F.coalesce(exact_sum(F.col("rev")),
                                       F.lit(0).cast("decimal(38,6)"))).alias("check_revenue")))
    m = mart.select(F.col("order_date").alias("m_date"), F.col("channel").alias("m_channel"),
                    F.col("order_count").alias("mart_orders"),
                    F.col("total_revenue").alias("mart_revenue"))
    j = m.join(check, m.m_date.eqNullSafe(check.order_date) & m.m_channel.eqNullSafe(check.channel),
               "full_outer")
    rev_diff = F.abs(F.coalesce("mart_revenue", F.lit(0.0)) - F.coalesce("check_revenue", F.lit(0.0)))
    scale = F.greatest(F.abs(F.coalesce("mart_revenue", F.lit(0.0))),
                       F.abs(F.coalesce("check_revenue", F.lit(0.0))), F.lit(1e-12))
    bad = (~F.col("mart_orders").eqNullSafe(F.col("check_orders"))) | (rev_diff > scale * 1e-6)
    return j.filter(bad).select(
        F.coalesce("m_date", "order_date").alias("order_date"),
        F.coalesce("m_channel", "channel").alias("channel"),
        "mart_orders", "check_orders", "mart_revenue", "check_revenue")


def time_spine(spark: SparkSession, start: str = "2020-01-01", end: str = "2030-01-01") -> DataFrame:
    """Daily calendar, both ends inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date_day"))


__all__ = ["CurrentTables", "order_facts", "order_facts_from", "fct_cdc_orders",
           "mart_revenue_by_channel", "mart_customers_by_region", "mart_inventory_current",
           "metric_over_time", "metric_by_dimension", "revenue_pivot", "customers_pivot",
           "mart_cross_check", "time_spine", "data_freshness", "live_state", "typed_rows"]


# Reference SQL (DuckDB dialect) for the order fact and the revenue mart.
_FACT_CTE_SQL = LANDED_CHANGES_CTE_SQL + """, o as (
  select pk_value as order_id,
         cast(json_extract_string(after, '$.customer_id') as bigint) as customer_id,
         cast(date '1970-01-01' + cast(json_extract_string(after, '$.order_date') as integer) as date) as order_date,
         json_extract_string(after, '$.status') as status,
         json_extract_string(after, '$.channel') as channel,
         json_extract_string(after, '$.promo_code') as promo_code
  from live where table_name = 'orders'
), i as (
  select cast(json_extract_string(after, '$.order_id') as bigint) as order_id,
         cast(json_extract_string(after, '$.quantity') as integer) as quantity,
         cast(json_extract_string(after, '$.unit_price') as double) as unit_price,
         cast(json_extract_string(after, '$.discount') as double) as discount
  from live where table_name = 'order_items'
), c as (
  select pk_value as customer_id, json_extract_string(after, '$.region') as region,
         json_extract_string(after, '$.acquisition_channel') as acquisition_channel
  from live where table_name = 'customers'
), per_order as (
  select order_id, sum(cast(quantity * (unit_price - discount) as decimal(38,6))) as rev,
         sum(quantity) as qty, count(*) as n
  from i group by order_id
), fact as (
  select o.order_id, o.customer_id, o.order_date, o.status, o.channel, o.promo_code,
         c.region as customer_region, c.acquisition_channel as customer_acquisition_channel,
         cast(coalesce(p.rev, 0) as double) as order_revenue,
         cast(coalesce(p.qty, 0) as bigint) as total_quantity,
         cast(coalesce(p.n, 0) as bigint) as line_item_count
  from o left join per_order p on o.order_id = p.order_id
         left join c on o.customer_id = c.customer_id
)
"""

FCT_CDC_ORDERS_SQL = _FACT_CTE_SQL + "select * from fact"

MART_REVENUE_BY_CHANNEL_SQL = _FACT_CTE_SQL + """
select order_date, channel, order_count, cast(micros as double) / 1000000 as total_revenue,
       -- half away from zero, in exact integer arithmetic on micro-units
       cast(sign(micros) * ((2 * abs(micros) + 10000 * order_count) // (20000 * order_count))
            as double) / 100 as avg_order_value
from (select order_date, channel, count(*) as order_count,
             cast(sum(cast(order_revenue as decimal(38,6))) * 1000000 as hugeint) as micros
      from fact where status = 'completed' group by order_date, channel)
"""

MART_CUSTOMERS_BY_REGION_SQL = _FACT_CTE_SQL + """
select region, acquisition_channel, count(*) as customer_count from c group by all
"""
