"""How many orders recent days will have once the late ones are in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.timeparts import utc_date
from shopflow.plans.current_state import LANDED_CHANGES_CTE_SQL
from shopflow.session import new_work_dir
from shopflow.sources.landing import landed_changes
from shopflow.sources.tables import save_table


def nowcast_recent_orders(spark: SparkSession, root: str, as_of: str | None = None, days: int = 14, base: int = 90) -> DataFrame:
    """Arrived and estimated orders of each of the last `days` days up to `as_of` (default: the latest order date).

    arrived_share is how much of the `base` days before had landed as many days after
    the order date as have passed since; the estimate divides by it. Orders landed
    after `as_of` count nowhere.
    """
    changes = landed_changes(spark, root, ["orders"]).where("op <> 'd'")
    order_date = F.get_json_object("after", "$.order_date").try_cast("int")
    first = F.struct(F.col("ts_ms").isNull(), "ts_ms", F.col("seq").isNull(), "seq", order_date.alias("order_date"))
    orders = changes.groupBy("pk_value").agg(F.min(first).alias("first"), F.min("landed_at").alias("landed_at"))
    # One row per order date and landing date: all that follows is small.
    daily = save_table(orders.where("first.order_date is not null").groupBy(
        F.date_from_unix_date("first.order_date").alias("order_date"), utc_date(F.col("landed_at")).alias("landed")).agg(
        F.count(F.lit(1)).alias("orders")), new_work_dir(spark, "nowcast"), "arrivals")
    now = F.lit(as_of).cast("date") if as_of else daily.agg(F.max("order_date")).scalar()
    arrived = daily.withColumn("now", now).where("landed <= now").withColumns({
        "age": F.datediff("now", "order_date"), "delay": F.greatest(F.datediff("landed", "order_date"), F.lit(0))})
    ages = F.sequence(F.lit(0), F.lit(days - 1))
    recent = arrived.where(F.col("age").between(0, days - 1)).groupBy("age").agg(F.sum("orders").alias("arrived_orders"))
    settled = arrived.where(F.col("age").between(days, days + base - 1))
    shares = settled.withColumn("row_age", F.explode(ages)).groupBy("row_age").agg(
        (F.sum(F.when(F.col("delay") <= F.col("row_age"), F.col("orders")).otherwise(0)) / F.sum("orders")).alias("arrived_share"))
    rows = spark.range(1).select(now.alias("now"), F.explode(ages).alias("age")).where("now is not null")
    return (rows.join(recent, "age", "left").join(shares, F.col("age") == F.col("row_age"), "left")
            .select(F.expr("date_sub(now, age)").alias("order_date"), F.coalesce("arrived_orders", F.lit(0)).alias("arrived_orders"),
                    "arrived_share", F.try_divide(F.coalesce("arrived_orders", F.lit(0)), F.col("arrived_share")).alias("estimated_orders")))


NOWCAST_RECENT_ORDERS_SQL = LANDED_CHANGES_CTE_SQL + """
, orders as (
  select pk_value, cast(min(landed_at) as date) as landed,
         date '1970-01-01' + arg_min(coalesce(try_cast(json_extract_string(after, '$.order_date') as integer), -1000000), (ts_ms, seq)) as order_date
  from keyed where table_name = 'orders' and op <> 'd' group by 1
), dated as (select * from orders where order_date > date '1000-01-01'
), t as (select max(order_date) as t from dated
), days as (select t, t - a::integer as order_date, a from t, range(14) r(a) where t is not null
), counted as (
  select d.order_date, (select count(*) from dated o where o.order_date = d.order_date and landed <= t) as arrived_orders,
         (select avg(case when greatest(landed - o.order_date, 0) <= a then 1.0 else 0 end) from dated o
          where landed <= t and o.order_date between t - 103 and t - 14) as arrived_share
  from days d)
select order_date, arrived_orders, arrived_share, arrived_orders / nullif(arrived_share, 0) as estimated_orders from counted
"""
