"""Issue-affected questions answered together with their caveat.

A plain answer to "revenue by acquisition channel" hides how much revenue
has no channel at all; "revenue of the last fourteen days" hides that recent
orders may still be arriving; "EU unit price" hides a silent change of price
unit. Each job here returns the plain figure beside
the detector figure that qualifies it, so whoever reads the answer (or grades
it) sees both in one row. The detector figures are one-row aggregates joined
in as scalar subqueries; the heavy work is the same as the plain question's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.stats import exact_quantiles
from shopflow.plans import quality, questions
from shopflow.sources.tables import read_table


def caveated_revenue_by_acquisition_channel(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue by acquisition channel, each channel's share of it, the share
    carried by customers without a channel, and the share of such customers."""
    rev = questions.revenue_by_acquisition_channel(spark, root)
    total = rev.agg(F.sum(F.col("revenue").cast("double"))).scalar()
    unattributed = rev.agg(F.sum(F.when(F.col("acquisition_channel").isNull(),
                                        F.col("revenue").cast("double")))).scalar()
    customers = read_table(spark, root, "customers")
    null_share = customers.agg(F.try_divide(
        F.count_if(F.col("acquisition_channel").isNull()).cast("double"),
        F.count(F.lit(1)).cast("double"))).scalar()
    return rev.select(
        "acquisition_channel", "revenue", "orders",
        F.try_divide(F.col("revenue").cast("double"), total).alias("revenue_share"),
        F.coalesce(F.try_divide(unattributed, total), F.lit(0.0))
        .alias("unattributed_revenue_share"),
        null_share.alias("customer_null_share"))


def caveated_revenue_last_14_days(spark: SparkSession, root: str, end: str = "2025-12-31",
                                  falloff_below: float = 0.7) -> DataFrame:
    """Completed revenue of the last fourteen days with the daily order rate of those
    days against the four weeks before, flagged when the rate has fallen off."""
    rev = questions.revenue_last_14_days(spark, root, end)
    fall = quality.dq_recency_falloff(spark, root, end)
    ratio = fall.select("ratio").scalar()
    return rev.select(
        "revenue", "orders",
        fall.select("recent_mean").scalar().alias("recent_daily_orders"),
        fall.select("prior_mean").scalar().alias("prior_daily_orders"),
        ratio.alias("falloff_ratio"),
        (ratio < F.lit(falloff_below)).alias("likely_incomplete"))


def caveated_eu_unit_price(spark: SparkSession, root: str) -> DataFrame:
    """Mean unit price of EU customers' lines against everyone else's, beside the
    median charged-to-list price ratio and the share of lines off list price on
    each side: a ratio away from 1 on one side only points at a unit change."""
    plain = questions.eu_unit_price(spark, root)
    items = read_table(spark, root, "order_items").select("order_id", "product_id", "unit_price")
    products = (read_table(spark, root, "products").filter(F.col("list_price") > 0)
                .select("product_id", "list_price"))
    orders = read_table(spark, root, "shop_orders").select("order_id", "customer_id")
    customers = read_table(spark, root, "customers").select("customer_id", "region")
    lines = (items.join(products, "product_id").join(orders, "order_id")
             .join(customers, "customer_id")
             .select(F.coalesce(F.col("region") == "EU", F.lit(False)).alias("is_eu"),
                     (F.col("unit_price").cast("double") / F.col("list_price").cast("double"))
                     .alias("ratio"),
                     (F.col("unit_price") != F.col("list_price")).alias("off")))
    median = exact_quantiles(lines, ["is_eu"], "ratio", {"median_ratio": 0.5}).drop("n")
    share = lines.groupBy("is_eu").agg(F.avg(F.col("off").cast("double")).alias("share_not_one"))
    return (plain.join(median, "is_eu", "left").join(share, "is_eu", "left")
            .select("is_eu", "lines", "avg_unit_price", "median_ratio", "share_not_one"))


def order_time_spine(spark: SparkSession, root: str) -> DataFrame:
    """One row per calendar day from the first to the last order date: the
    calendar that time-based order metrics join to so quiet days show as zero."""
    bounds = read_table(spark, root, "shop_orders").agg(F.min("order_date").alias("lo"),
                                                        F.max("order_date").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day")))
                         .alias("date_day"))


# Reference SQL (DuckDB dialect) over views named after the tables.
CAVEATED_REVENUE_BY_ACQUISITION_CHANNEL_SQL = f"""
with r as ({questions.REVENUE_BY_ACQUISITION_CHANNEL_SQL}),
     t as (select sum(cast(revenue as double)) as total,
                  sum(case when acquisition_channel is null then cast(revenue as double) end)
                    as unattributed
           from r),
     c as (select cast(count(*) filter (where acquisition_channel is null) as double)
                  / nullif(count(*), 0) as null_share from customers)
select r.acquisition_channel, r.revenue, r.orders,
       cast(r.revenue as double) / nullif(t.total, 0) as revenue_share,
       coalesce(t.unattributed / nullif(t.total, 0), 0.0) as unattributed_revenue_share,
       c.null_share as customer_null_share
from r, t, c
"""

CAVEATED_REVENUE_LAST_14_DAYS_SQL = f"""
with r as ({questions.REVENUE_LAST_14_DAYS_SQL}),
     f as ({quality.DQ_RECENCY_FALLOFF_SQL})
select r.revenue, r.orders, f.recent_mean as recent_daily_orders,
       f.prior_mean as prior_daily_orders, f.ratio as falloff_ratio,
       f.ratio < 0.7 as likely_incomplete
from r, f
"""

CAVEATED_EU_UNIT_PRICE_SQL = f"""
with p as ({questions.EU_UNIT_PRICE_SQL}),
     r as (select coalesce(c.region = 'EU', false) as is_eu,
                  quantile_cont(cast(i.unit_price as double) / cast(pr.list_price as double), 0.5)
                    as median_ratio,
                  avg(case when i.unit_price <> pr.list_price then 1.0 else 0.0 end)
                    as share_not_one
           from order_items i join products pr on i.product_id = pr.product_id
                join shop_orders o on i.order_id = o.order_id
                join customers c on o.customer_id = c.customer_id
           where pr.list_price > 0
           group by 1)
select p.is_eu, p.lines, p.avg_unit_price, r.median_ratio, r.share_not_one
from p left join r on p.is_eu = r.is_eu
"""

ORDER_TIME_SPINE_SQL = """
with b as (select min(order_date) as lo, max(order_date) as hi from shop_orders)
select cast(unnest(generate_series(lo, hi, interval 1 day)) as date) as date_day from b
"""
