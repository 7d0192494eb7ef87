"""Data-quality detectors over the snapshot tables.

Each detector answers one question an analyst must ask before trusting a
number: how much attribution is missing, how far history reaches, whether
recent days are still arriving, whether orders were copied, whether a label
was renamed, whether prices changed unit, whether traffic was sampled,
which references dangle and where stock snapshots are missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.money import line_revenue, money_total
from shopflow.operators.stats import summary_with_quantiles
from shopflow.session import new_work_dir
from shopflow.sources.tables import read_table, save_table


def dq_null_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Null share of customer acquisition channel, order channel and customer ids."""
    def share(table: str, columns: list[str]) -> list[DataFrame]:
        df = read_table(spark, root, table)
        agg = df.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        return [agg.select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                           "rows", F.col(c).alias("null_rows")) for c in columns]
    parts = (share("customers", ["acquisition_channel"])
             + share("shop_orders", ["channel", "customer_id"])
             + share("web_sessions", ["customer_id"]))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("null_share", F.when(F.col("rows") > 0,
                                               F.col("null_rows") / F.col("rows")))


def dq_history_coverage(spark: SparkSession, root: str, start: str = "2024-01-01",
                        end: str = "2025-12-31") -> DataFrame:
    """Per spend channel: first/last date, days present and missing in the window, repeats."""
    ms = read_table(spark, root, "marketing_spend")
    w0, w1 = F.lit(start).cast("date"), F.lit(end).cast("date")
    distinct_rows = ms.groupBy(*ms.columns).agg(F.count(F.lit(1)).alias("_n"))
    per = distinct_rows.groupBy("channel").agg(
        F.min("spend_date").alias("first_date"), F.max("spend_date").alias("last_date"),
        F.count_distinct(F.when(F.col("spend_date").between(w0, w1), F.col("spend_date")))
        .alias("days_present"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_rows"))
    window_days = F.datediff(w1, w0) + 1
    return per.select("channel", "first_date", "last_date", "days_present",
                      (window_days - F.col("days_present")).cast("bigint").alias("missing_days"),
                      "repeated_rows")


def dq_recency_falloff(spark: SparkSession, root: str, end: str = "2025-12-31") -> DataFrame:
    """Mean daily orders of the last 14 days against the 28 days before (days without orders count 0)."""
    e = F.lit(end).cast("date")
    d = F.col("order_date")
    o = read_table(spark, root, "shop_orders").filter(d.between(F.date_sub(e, 41), e))
    agg = o.agg(F.count_if(d >= F.date_sub(e, 13)).alias("recent"),
                F.count_if(d <= F.date_sub(e, 14)).alias("prior"))
    recent, prior = F.col("recent") / 14.0, F.col("prior") / 28.0
    return agg.select(recent.alias("recent_mean"), prior.alias("prior_mean"),
                      F.when(prior != 0, recent / prior).alias("ratio"))


HEADER = ["customer_id", "order_date", "status", "channel", "promo_code"]


def order_fingerprints(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order with lines: its header and an order-free fingerprint of its line multiset.

    The fingerprint is the count of lines and two sums of independent 64-bit
    hashes of each (product_id, quantity, unit_price, discount): equal
    multisets give equal sums, and the sums partial-aggregate, so no order's
    lines are ever collected into a list.
    """
    line = F.struct("product_id", "quantity", "unit_price", "discount")
    fp = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("fp_lines"),
        F.sum(F.xxhash64(line).cast("decimal(38,0)")).alias("fp_a"),
        F.sum(F.xxhash64(line, F.lit("shopflow")).cast("decimal(38,0)")).alias("fp_b"))
    return orders.select("order_id", *HEADER).join(fp, "order_id")


def duplicate_groups(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Groups of two or more orders with equal header (null equals null) and equal lines."""
    fp = order_fingerprints(orders, items)
    key = HEADER + ["fp_lines", "fp_a", "fp_b"]
    return (fp.groupBy(*key)
            .agg(F.min("order_id").alias("keep_order_id"), F.count(F.lit(1)).alias("_size"),
                 F.sort_array(F.collect_list("order_id")).alias("order_ids"))
            .filter(F.col("_size") > 1))


def dq_duplicate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders that copy another under a new id: keeper, all ids, number of copies."""
    g = duplicate_groups(read_table(spark, root, "shop_orders"),
                         read_table(spark, root, "order_items"))
    return g.select("keep_order_id", "order_ids", (F.col("_size") - 1).cast("int").alias("copies"))


def copied_order_ids(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Ids of orders that are copies (every group member except its smallest id)."""
    fp = order_fingerprints(orders, items)
    key = HEADER + ["fp_lines", "fp_a", "fp_b"]
    keep = fp.groupBy(*key).agg(F.min("order_id").alias("keep_order_id"))
    joined = fp.join(keep, [fp[k].eqNullSafe(keep[k]) for k in key])
    return joined.filter(F.col("order_id") != F.col("keep_order_id")).select("order_id")


def deduplicate_orders(orders: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    copies = copied_order_ids(orders, items)
    return (orders.join(copies, "order_id", "left_anti"),
            items.join(copies, "order_id", "left_anti"))


def dedup_orders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write orders and lines without copies; returns order count and completed revenue before and after."""
    out = out_dir or new_work_dir(spark, "deduplicated")
    orders, items = read_table(spark, root, "shop_orders"), read_table(spark, root, "order_items")
    kept_orders, kept_items = deduplicate_orders(orders, items)
    kept_orders = save_table(kept_orders, out, "shop_orders.parquet")
    kept_items = save_table(kept_items, out, "order_items.parquet")

    def revenue(o: DataFrame, i: DataFrame) -> Column:
        done = o.filter(F.col("status") == "completed").select("order_id")
        return done.join(i, "order_id").agg(
            money_total(line_revenue(F.col("quantity"), F.col("unit_price"), F.col("discount")))).scalar()

    return spark.range(1).select(
        orders.agg(F.count(F.lit(1))).scalar().alias("orders_before"),
        kept_orders.agg(F.count(F.lit(1))).scalar().alias("orders_after"),
        revenue(orders, items).alias("revenue_before"), revenue(kept_orders, kept_items).alias("revenue_after"))


def dq_category_drift(spark: SparkSession, root: str) -> DataFrame:
    """Label pairs where one (lower-cased, trimmed) starts with the other plus a space.

    Candidate parents of a label are its own prefixes ending before a space,
    so the pairing is an equi-join on the prefix, not a pairwise comparison.
    """
    p = read_table(spark, root, "products")
    stats = p.groupBy("category").agg(F.count(F.lit(1)).alias("n"),
                                      F.min("launch_date").alias("first"),
                                      F.max("launch_date").alias("last"))
    norm = F.lower(F.trim(F.col("category")))
    words = F.split(norm, " ")
    prefixes = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))),
                           lambda k: F.array_join(F.slice(words, 1, k), " "))
    variants = stats.select(
        F.col("category").alias("variant"), F.col("n").alias("variant_products"),
        F.col("first").alias("variant_first"), F.col("last").alias("variant_last"),
        F.explode(F.when(F.size(words) > 1, prefixes)
                  .otherwise(F.array().cast("array<string>"))).alias("prefix"))
    labels = stats.select(
        F.col("category").alias("label"), norm.alias("prefix"),
        F.col("n").alias("label_products"), F.col("first").alias("label_first"),
        F.col("last").alias("label_last"))
    pairs = labels.join(variants, "prefix").filter(F.col("label") != F.col("variant"))
    overlap = ((F.col("label_first") <= F.col("variant_last"))
               & (F.col("variant_first") <= F.col("label_last")))
    return pairs.select("label", "variant", "label_products", "variant_products", "label_first",
                        "label_last", "variant_first", "variant_last",
                        overlap.alias("overlap")).dropDuplicates(["label", "variant"])


def dq_price_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Median charged-to-list price ratio per customer region, and share of lines off 1."""
    items = read_table(spark, root, "order_items").select("order_id", "product_id", "unit_price")
    products = read_table(spark, root, "products").filter(F.col("list_price") > 0) \
        .select("product_id", "list_price")
    orders = read_table(spark, root, "shop_orders").select("order_id", "customer_id")
    customers = read_table(spark, root, "customers").select("customer_id", "region")
    lines = (items.join(products, "product_id").join(orders, "order_id")
             .join(customers, "customer_id")
             .select("region", (F.col("unit_price") / F.col("list_price")).alias("ratio"),
                     (F.col("unit_price") != F.col("list_price")).alias("off")))
    return summary_with_quantiles(
        lines, "region", "ratio", {"median_ratio": 0.5}, F.count(F.lit(1)).alias("lines"),
        F.avg(F.col("off").cast("double")).alias("share_not_one")).select(
        "region", "lines", "median_ratio", "share_not_one")


def dq_volume_drop(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sessions against the mean of the three months before.

    The window runs over the monthly aggregate (one row per month), not over
    sessions, so its single ordered partition stays tiny at any scale.
    """
    s = read_table(spark, root, "web_sessions")
    monthly = s.groupBy(F.trunc("session_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"))
    bounds = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month")))
                           .alias("month"))
    full = months.join(monthly, "month", "left").select(
        "month", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"))
    w = Window.orderBy("month").rowsBetween(-3, -1)
    prior = F.when(F.count(F.lit(1)).over(w) == 3, F.avg("sessions").over(w))
    out = full.withColumn("prior_mean", prior.cast("double"))
    return out.withColumn("ratio", F.when(F.col("prior_mean") != 0,
                                          F.col("sessions") / F.col("prior_mean")))


# Foreign-key edges of the shop tables: (child table, column, parent table, column).
FK_EDGES = [
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("web_sessions", "customer_id", "customers", "customer_id"),
    ("product_returns", "order_id", "shop_orders", "order_id"),
    ("inventory_snapshots", "product_id", "products", "product_id"),
]


def dq_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Dangling references per foreign-key edge: rows and distinct values without a parent."""
    parts = []
    for child, ccol, parent, pcol in FK_EDGES:
        c = read_table(spark, root, child).select(F.col(ccol).alias("v"))
        p = read_table(spark, root, parent).select(F.col(pcol).alias("v"))
        total = c.agg(F.count(F.lit(1)).alias("child_rows"))
        orphans = (c.filter(F.col("v").isNotNull()).join(p, "v", "left_anti")
                   .agg(F.count(F.lit(1)).alias("orphan_rows"),
                        F.count_distinct("v").alias("orphan_keys")))
        parts.append(total.crossJoin(orphans).select(
            F.lit(f"{child}.{ccol}").alias("child"), F.lit(f"{parent}.{pcol}").alias("parent"),
            "child_rows", "orphan_rows", "orphan_keys"))
    return reduce(DataFrame.unionByName, parts)


def snapshot_gaps(inventory: DataFrame) -> DataFrame:
    """Runs of missing weekly snapshots per warehouse (gaps and islands)."""
    present = inventory.select("warehouse", "snapshot_date").distinct()
    bounds = present.agg(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi"))
    grid = (present.select("warehouse").distinct().crossJoin(bounds)
            .select("warehouse", F.explode(F.sequence("lo", "hi", F.expr("interval 7 days")))
                    .alias("snapshot_date")))
    missing = grid.join(present, ["warehouse", "snapshot_date"], "left_anti")
    w = Window.partitionBy("warehouse").orderBy("snapshot_date")
    island = F.date_sub(F.col("snapshot_date"), (F.row_number().over(w) * 7).cast("int"))
    return (missing.withColumn("_island", island)
            .groupBy("warehouse", "_island")
            .agg(F.min("snapshot_date").alias("gap_start"), F.max("snapshot_date").alias("gap_end"),
                 F.count(F.lit(1)).cast("int").alias("missing_weeks"))
            .drop("_island"))


def dq_snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Weeks in which a warehouse has no stock snapshot at all, as intervals."""
    return snapshot_gaps(read_table(spark, root, "inventory_snapshots"))


# Reference SQL (DuckDB dialect) for the detectors that SQL states directly.
DQ_NULL_ATTRIBUTION_SQL = """
select 'customers' as table_name, 'acquisition_channel' as column_name, count(*) as rows,
       count(*) - count(acquisition_channel) as null_rows,
       (count(*) - count(acquisition_channel)) / count(*) as null_share from customers
union all
select 'shop_orders', 'channel', count(*), count(*) - count(channel),
       (count(*) - count(channel)) / count(*) from shop_orders
union all
select 'shop_orders', 'customer_id', count(*), count(*) - count(customer_id),
       (count(*) - count(customer_id)) / count(*) from shop_orders
union all
select 'web_sessions', 'customer_id', count(*), count(*) - count(customer_id),
       (count(*) - count(customer_id)) / count(*) from web_sessions
"""

DQ_HISTORY_COVERAGE_SQL = """
with d as (select channel, spend_date, spend, impressions, clicks, count(*) as n
           from marketing_spend group by all)
select channel, min(spend_date) as first_date, max(spend_date) as last_date,
       count(distinct spend_date) filter (where spend_date between date '2024-01-01' and date '2025-12-31')
         as days_present,
       731 - count(distinct spend_date) filter (where spend_date between date '2024-01-01' and date '2025-12-31')
         as missing_days,
       cast(sum(n - 1) as bigint) as repeated_rows
from d group by channel
"""

DQ_RECENCY_FALLOFF_SQL = """
with a as (select count(*) filter (where order_date between date '2025-12-18' and date '2025-12-31') / 14.0 as r,
                  count(*) filter (where order_date between date '2025-11-20' and date '2025-12-17') / 28.0 as p
           from shop_orders)
select r as recent_mean, p as prior_mean, case when p <> 0 then r / p end as ratio from a
"""

DQ_ORPHANS_SQL = """
select 'shop_orders.customer_id' as child, 'customers.customer_id' as parent, count(*) as child_rows,
       count(*) filter (where customer_id is not null and customer_id not in (select customer_id from customers)) as orphan_rows,
       count(distinct customer_id) filter (where customer_id not in (select customer_id from customers)) as orphan_keys
from shop_orders
union all
select 'order_items.order_id', 'shop_orders.order_id', count(*),
       count(*) filter (where order_id is not null and order_id not in (select order_id from shop_orders)),
       count(distinct order_id) filter (where order_id not in (select order_id from shop_orders))
from order_items
union all
select 'order_items.product_id', 'products.product_id', count(*),
       count(*) filter (where product_id is not null and product_id not in (select product_id from products)),
       count(distinct product_id) filter (where product_id not in (select product_id from products))
from order_items
union all
select 'web_sessions.customer_id', 'customers.customer_id', count(*),
       count(*) filter (where customer_id is not null and customer_id not in (select customer_id from customers)),
       count(distinct customer_id) filter (where customer_id not in (select customer_id from customers))
from web_sessions
union all
select 'product_returns.order_id', 'shop_orders.order_id', count(*),
       count(*) filter (where order_id is not null and order_id not in (select order_id from shop_orders)),
       count(distinct order_id) filter (where order_id not in (select order_id from shop_orders))
from product_returns
union all
select 'inventory_snapshots.product_id', 'products.product_id', count(*),
       count(*) filter (where product_id is not null and product_id not in (select product_id from products)),
       count(distinct product_id) filter (where product_id not in (select product_id from products))
from inventory_snapshots
"""

DQ_PRICE_RATIO_SQL = """
select c.region, count(*) as lines,
       quantile_cont(cast(i.unit_price as double) / cast(p.list_price as double), 0.5) as median_ratio,
       avg(case when i.unit_price <> p.list_price then 1.0 else 0.0 end) as share_not_one
from order_items i join products p on i.product_id = p.product_id
     join shop_orders o on i.order_id = o.order_id join customers c on o.customer_id = c.customer_id
where p.list_price > 0
group by c.region
"""

DQ_VOLUME_DROP_SQL = """
with m as (select date_trunc('month', session_date)::date as month, count(*) as sessions
           from web_sessions group by 1),
     b as (select min(month) as lo, max(month) as hi from m),
     s as (select unnest(generate_series(lo, hi, interval 1 month))::date as month from b),
     f as (select s.month, coalesce(m.sessions, 0) as sessions from s left join m using (month)),
     w as (select month, sessions,
                  avg(sessions) over (order by month rows between 3 preceding and 1 preceding) as a,
                  count(*) over (order by month rows between 3 preceding and 1 preceding) as k
           from f)
select month, cast(sessions as bigint) as sessions, case when k = 3 then a end as prior_mean,
       case when k = 3 and a <> 0 then sessions / a end as ratio
from w
"""

DQ_SNAPSHOT_GAPS_SQL = """
with p as (select distinct warehouse, snapshot_date from inventory_snapshots),
     b as (select min(snapshot_date) as lo, max(snapshot_date) as hi from p),
     g as (select w.warehouse, unnest(generate_series(b.lo, b.hi, interval 7 day))::date as snapshot_date
           from (select distinct warehouse from p) w, b),
     m as (select * from g where (warehouse, snapshot_date) not in (select (warehouse, snapshot_date) from p)),
     i as (select *, snapshot_date - 7 * cast(row_number() over (partition by warehouse order by snapshot_date) as integer) as isl
           from m)
select warehouse, min(snapshot_date) as gap_start, max(snapshot_date) as gap_end,
       cast(count(*) as integer) as missing_weeks
from i group by warehouse, isl
"""

DQ_DUPLICATE_ORDERS_SQL = """
with c as (select order_id,
                  string_agg(product_id || ':' || quantity || ':' || unit_price || ':' || discount, ','
                             order by product_id, quantity, unit_price, discount) as content
           from order_items group by order_id),
     g as (select o.order_id, o.customer_id, o.order_date, o.status, o.channel, o.promo_code, c.content
           from shop_orders o join c using (order_id))
select min(order_id) as keep_order_id, list(order_id order by order_id) as order_ids,
       cast(count(*) - 1 as integer) as copies
from g group by customer_id, order_date, status, channel, promo_code, content
having count(*) > 1
"""


def expected_snapshot_grid(spark: SparkSession, root: str, start: str = "2024-01-01",
                           end: str = "2025-12-31") -> DataFrame:
    """Every Monday snapshot that should exist per product and warehouse while it is sold.

    The grid is products × the distinct warehouses, each expanded to the
    Mondays of its selling window; the warehouse list is a distinct aggregate,
    which adaptive execution broadcasts when it is small at run time.
    """
    products = read_table(spark, root, "products").select("product_id", "launch_date",
                                                          "discontinued_date")
    inv = read_table(spark, root, "inventory_snapshots")
    warehouses = inv.select("warehouse").distinct()
    w0, w1 = F.lit(start).cast("date"), F.lit(end).cast("date")
    lo = F.greatest(F.col("launch_date"), w0)
    first_monday = F.next_day(F.date_sub(lo, 1), "Mon")
    hi = F.least(F.coalesce(F.col("discontinued_date"), w1), w1)
    mondays = F.when(first_monday <= hi, F.sequence(first_monday, hi, F.expr("interval 7 days"))) \
        .otherwise(F.array().cast("array<date>"))
    grid = products.crossJoin(warehouses).select(
        "product_id", "warehouse", F.explode(mondays).alias("snapshot_date"))
    present = (inv.select("product_id", "warehouse", "snapshot_date").distinct()
               .withColumn("_p", F.lit(True)))
    return (grid.join(present, ["product_id", "warehouse", "snapshot_date"], "left")
            .select("product_id", "warehouse", "snapshot_date",
                    F.coalesce("_p", F.lit(False)).alias("present")))


EXPECTED_SNAPSHOT_GRID_SQL = """
with w as (select distinct warehouse from inventory_snapshots),
     g as (select p.product_id, w.warehouse,
                  unnest(generate_series(date '2024-01-01', date '2025-12-31', interval 7 day))::date as d,
                  p.launch_date, p.discontinued_date
           from products p, w)
select g.product_id, g.warehouse, g.d as snapshot_date,
       exists (select 1 from inventory_snapshots s where s.product_id = g.product_id
               and s.warehouse = g.warehouse and s.snapshot_date = g.d) as present
from g where g.launch_date <= g.d and (g.discontinued_date is null or g.d <= g.discontinued_date)
"""
