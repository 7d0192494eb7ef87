"""Revenue won per unit of marketing spend, by the session that came before the order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.money import line_revenue, money_total
from shopflow.functions.timeparts import month_start
from shopflow.sources.tables import read_table


def last_session_channel(orders: DataFrame, sessions: DataFrame, days: int) -> DataFrame:
    """Rows (customer_id, order_date, ...) with the channel of the customer's last session up to `days` days before.

    On equal dates the greatest session_id wins; without a session the channel is
    null. Orders and sessions of a customer are put in one order of dates, so no
    order is paired with all sessions; each has one row a day at most.
    """
    visits = sessions.where("customer_id is not null and session_date is not null").groupBy(
        "customer_id", F.col("session_date").alias("order_date")).agg(F.max(F.struct("session_id", "channel")).alias("visit"))
    both = orders.where("customer_id is not null").unionByName(
        visits.select("customer_id", "order_date", F.struct("order_date", "visit.channel").alias("seen")), allowMissingColumns=True)
    # A day's sessions come before its orders.
    before = Window.partitionBy("customer_id").orderBy("order_date", F.col("seen").isNull().cast("int"))
    found = both.withColumn("last", F.last("seen", ignorenulls=True).over(before)).where("seen is null")
    recent = F.datediff("order_date", "last.order_date") <= days
    known = found.select(*orders.columns, F.when(recent, F.col("last.channel")).alias("channel"))
    return known.unionByName(orders.where("customer_id is null").withColumn("channel", F.lit(None).cast("string")))


def channel_return_on_spend(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Monthly completed orders, revenue, spend and their ratio by channel of the last session before each order."""
    orders = read_table(spark, root, "shop_orders").where("status = 'completed'").select("order_id", "customer_id", "order_date")
    items = read_table(spark, root, "order_items").groupBy("order_id").agg(
        money_total(line_revenue(F.col("quantity"), F.col("unit_price"), F.col("discount"))).alias("revenue"))
    daily = orders.join(items, "order_id", "left").groupBy("customer_id", "order_date").agg(
        F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    won = last_session_channel(daily, read_table(spark, root, "web_sessions"), days).select(
        month_start(F.col("order_date")).alias("month"), "channel", "orders", "revenue", F.lit(None).alias("spend"))
    spent = read_table(spark, root, "marketing_spend").distinct().select(
        month_start(F.col("spend_date")).alias("month"), "channel", F.lit(0).alias("orders"), F.lit(None).alias("revenue"), "spend")
    money = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("decimal(38,2)").alias(name)
    total = won.union(spent).groupBy("month", "channel").agg(F.sum("orders").alias("orders"), money("revenue"), money("spend"))
    return total.withColumn("return_on_spend", F.when(F.col("spend") != 0, F.col("revenue").cast("double") / F.col("spend").cast("double")))


CHANNEL_RETURN_ON_SPEND_SQL = """
with won as (
  select o.order_date, (
      select s.channel from web_sessions s
      where s.customer_id = o.customer_id and s.session_date between o.order_date - 30 and o.order_date
      order by s.session_date desc, s.session_id desc limit 1) as channel,
    coalesce((select sum(i.quantity * (i.unit_price - i.discount)) from order_items i where i.order_id = o.order_id), 0) as revenue
  from shop_orders o where o.status = 'completed'
), rows as (
  select date_trunc('month', order_date) as month, channel, 1 as n, revenue, 0 as spend from won
  union all
  select date_trunc('month', spend_date), channel, 0, 0, spend from (select distinct * from marketing_spend)
)
select cast(month as date) as month, channel, cast(sum(n) as bigint) as orders, cast(sum(revenue) as decimal(38,2)) as revenue,
       cast(sum(spend) as decimal(38,2)) as spend,
       case when sum(spend) <> 0 then cast(sum(revenue) as double) / cast(sum(spend) as double) end as return_on_spend
from rows group by 1, 2
"""
