"""Analyst questions over the snapshot tables, as the tables stand.

These are the twenty benchmark questions' queries, each as its own job with
its parameter. Money is exact decimal: line revenue is
quantity × (unit_price − discount), 'completed' means status exactly
'completed'. Joins are declared plainly; adaptive execution picks broadcast
for the small dimension sides at run time and splits skewed keys (a
high-volume customer, a best-selling product) in sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.money import line_revenue, money_total
from shopflow.session import new_work_dir
from shopflow.sources.tables import read_table, save_table
from shopflow.sources.versions import result_versions


def _rev() -> F.Column:
    return line_revenue(F.col("quantity"), F.col("unit_price"), F.col("discount"))


def _completed_lines(spark: SparkSession, root: str, orders_filter=None) -> DataFrame:
    orders = read_table(spark, root, "shop_orders").filter(F.col("status") == "completed")
    if orders_filter is not None:
        orders = orders.filter(orders_filter)
    items = read_table(spark, root, "order_items").select("order_id", "product_id", "quantity",
                                                          "unit_price", "discount")
    return orders.select("order_id", "customer_id", "order_date").join(items, "order_id")


def _half_up(total: F.Column, n: F.Column, digits: int) -> F.Column:
    """Exact mean rounded half away from zero, as double."""
    return F.round(total / n, digits).cast("double")


def customers_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Customers per region, null region its own row."""
    return (read_table(spark, root, "customers").groupBy("region")
            .agg(F.count(F.lit(1)).alias("customer_count")))


def avg_list_price_for_category(spark: SparkSession, root: str,
                                category: str = "Kitchen") -> DataFrame:
    """Products of one exact category label and their mean list price (2 decimals)."""
    p = read_table(spark, root, "products").filter(F.col("category") == category)
    return p.agg(F.count(F.lit(1)).alias("product_count"),
                 F.sum("list_price").alias("_s")).select(
        F.lit(category).alias("category"), "product_count",
        _half_up(F.col("_s"), F.col("product_count"), 2).alias("avg_list_price"))


def discontinued_product_count(spark: SparkSession, root: str) -> DataFrame:
    p = read_table(spark, root, "products")
    return p.agg(F.count("discontinued_date").alias("discontinued"),
                 F.count(F.lit(1)).alias("total"))


def refund_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean refund (2 decimals) and the most common reason, ties to the smallest name."""
    r = read_table(spark, root, "product_returns")
    overall = r.agg(F.count(F.lit(1)).alias("return_count"), F.sum("refund_amount").alias("_s"),
                    F.count("refund_amount").alias("_n"))
    top = (r.groupBy("reason").agg(F.count(F.lit(1)).alias("reason_count"))
           .orderBy(F.col("reason_count").desc(), F.col("reason").asc_nulls_last()).limit(1))
    return overall.crossJoin(top).select(
        "return_count", _half_up(F.col("_s"), F.col("_n"), 2).alias("avg_refund_amount"),
        F.col("reason").alias("most_common_reason"), "reason_count")


def signup_date_range(spark: SparkSession, root: str) -> DataFrame:
    c = read_table(spark, root, "customers")
    return c.agg(F.min("signup_date").alias("earliest"), F.max("signup_date").alias("latest"),
                 F.count(F.lit(1)).alias("customers"))


def _revenue_by_acquisition(spark: SparkSession, root: str, region: str | None) -> DataFrame:
    customers = read_table(spark, root, "customers")
    if region is not None:
        customers = customers.filter(F.col("region") == region)
    products = read_table(spark, root, "products").select("product_id")
    lines = (_completed_lines(spark, root)
             .join(customers.select("customer_id", "acquisition_channel"), "customer_id")
             .join(products, "product_id", "left_semi"))
    return lines.groupBy("acquisition_channel").agg(
        money_total(_rev()).alias("revenue"), F.count_distinct("order_id").alias("orders"))


def revenue_by_acquisition_channel(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue and orders by the customer's acquisition channel (null kept)."""
    return _revenue_by_acquisition(spark, root, None)


def eu_revenue_by_acquisition_channel(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue of EU customers by acquisition channel (null kept)."""
    customers = read_table(spark, root, "customers").filter(F.col("region") == "EU")
    lines = _completed_lines(spark, root).join(
        customers.select("customer_id", "acquisition_channel"), "customer_id")
    return lines.groupBy("acquisition_channel").agg(money_total(_rev()).alias("revenue"))


def spend_by_channel_in_year(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Spend per channel in one calendar year, repeated rows counted as they stand."""
    m = read_table(spark, root, "marketing_spend").filter(
        (F.col("spend_date") >= F.lit(f"{year}-01-01").cast("date"))
        & (F.col("spend_date") < F.lit(f"{year + 1}-01-01").cast("date")))
    return m.groupBy("channel").agg(F.sum("spend").cast("decimal(38,2)").alias("spend"),
                                    F.count_distinct("spend_date").alias("days"))


def revenue_last_14_days(spark: SparkSession, root: str, end: str = "2025-12-31") -> DataFrame:
    """Completed revenue of the fourteen days ending at `end`, and orders with lines."""
    e = F.lit(end).cast("date")
    lines = _completed_lines(spark, root, F.col("order_date").between(F.date_sub(e, 13), e))
    return lines.agg(money_total(_rev()).alias("revenue"),
                     F.count_distinct("order_id").alias("orders"))


def order_count_and_revenue(spark: SparkSession, root: str) -> DataFrame:
    """All orders and completed revenue, duplicates counted as they stand."""
    n = read_table(spark, root, "shop_orders").agg(F.count(F.lit(1)).alias("order_count"))
    rev = _completed_lines(spark, root).agg(money_total(_rev()).alias("completed_revenue"))
    return n.crossJoin(rev)


def category_product_count(spark: SparkSession, root: str,
                           category: str = "Electronics") -> DataFrame:
    """Products carrying one exact category label (a renamed label does not match)."""
    p = read_table(spark, root, "products").filter(F.col("category") == category)
    return p.agg(F.count(F.lit(1)).alias("product_count")).select(
        F.lit(category).alias("category"), "product_count")


def eu_unit_price(spark: SparkSession, root: str) -> DataFrame:
    """Mean line unit price for EU customers against everyone else (all statuses)."""
    items = read_table(spark, root, "order_items").select("order_id", "unit_price")
    orders = read_table(spark, root, "shop_orders").select("order_id", "customer_id")
    customers = read_table(spark, root, "customers").select("customer_id", "region")
    j = items.join(orders, "order_id").join(customers, "customer_id")
    is_eu = F.coalesce(F.col("region") == "EU", F.lit(False)).alias("is_eu")
    return j.groupBy(is_eu).agg(F.count(F.lit(1)).alias("lines"),
                                F.sum("unit_price").alias("_s")).select(
        "is_eu", "lines", _half_up(F.col("_s"), F.col("lines"), 2).alias("avg_unit_price"))


def session_conversion(spark: SparkSession, root: str, start: str = "2025-10-02",
                       end: str = "2025-12-31") -> DataFrame:
    """Completed orders per web session over an inclusive window (4 decimals)."""
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    orders = (read_table(spark, root, "shop_orders")
              .filter((F.col("status") == "completed") & F.col("order_date").between(s, e))
              .agg(F.count_distinct("order_id").alias("orders")))
    sessions = (read_table(spark, root, "web_sessions")
                .filter(F.col("session_date").between(s, e))
                .agg(F.count(F.lit(1)).alias("sessions")))
    return orders.crossJoin(sessions).select(
        "orders", "sessions",
        F.when(F.col("sessions") > 0,
               F.round(F.col("orders").cast("decimal(38,0)") / F.col("sessions"), 4)
               .cast("double")).alias("conversion"))


def approx_session_conversion(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Monthly conversion from HyperLogLog++ distinct counts (relative error `rsd`).

    Each side is one partial-aggregated pass; the sketches merge per month, so
    the cost is linear in rows and the shuffle is a few kilobytes per month.
    """
    orders = (read_table(spark, root, "shop_orders").filter(F.col("status") == "completed")
              .groupBy(F.trunc("order_date", "month").alias("month"))
              .agg(F.approx_count_distinct("order_id", rsd).alias("orders")))
    sessions = (read_table(spark, root, "web_sessions")
                .groupBy(F.trunc("session_date", "month").alias("month"))
                .agg(F.approx_count_distinct("session_id", rsd).alias("sessions")))
    return (sessions.join(orders, "month", "left")
            .select("month", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.col("sessions").cast("bigint").alias("sessions"),
                    (F.coalesce("orders", F.lit(0)) / F.col("sessions")).alias("conversion")))


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue by category label, lines with unknown products dropped."""
    products = read_table(spark, root, "products").select("product_id", "category")
    lines = _completed_lines(spark, root).join(products, "product_id")
    return lines.groupBy("category").agg(money_total(_rev()).alias("revenue"))


def revenue_for_month(spark: SparkSession, root: str, month: str = "2025-11") -> DataFrame:
    """Completed revenue of one calendar month and its orders with lines."""
    m = F.lit(f"{month}-01").cast("date")
    lines = _completed_lines(spark, root, (F.col("order_date") >= m)
                             & (F.col("order_date") < F.add_months(m, 1)))
    return lines.agg(money_total(_rev()).alias("revenue"),
                     F.count_distinct("order_id").alias("orders")).select(
        m.alias("month"), "revenue", "orders")


def stock_on_hand_as_of(spark: SparkSession, root: str, warehouse: str = "DC-EU",
                        date: str = "2025-06-15") -> DataFrame:
    """Warehouse stock from its latest snapshot at or before `date`, and its staleness."""
    d = F.lit(date).cast("date")
    inv = read_table(spark, root, "inventory_snapshots").filter(
        (F.col("warehouse") == warehouse) & (F.col("snapshot_date") <= d))
    latest = inv.agg(F.max("snapshot_date").alias("snapshot_date"))
    on_day = inv.join(latest, "snapshot_date").agg(F.sum("quantity_on_hand").alias("qoh"))
    return latest.crossJoin(on_day).select(
        F.lit(warehouse).alias("warehouse"), "snapshot_date",
        F.col("qoh").cast("bigint").alias("quantity_on_hand"),
        F.datediff(d, F.col("snapshot_date")).cast("int").alias("days_stale"))


def inventory_as_of(spark: SparkSession, root: str, date: str = "2025-06-15") -> DataFrame:
    """Each product and warehouse's latest snapshot at or before `date`.

    One partial-aggregated `max` over a struct led by snapshot_date: each map
    task keeps one row per pair before the shuffle.
    """
    d = F.lit(date).cast("date")
    inv = read_table(spark, root, "inventory_snapshots").filter(F.col("snapshot_date") <= d)
    latest = inv.groupBy("product_id", "warehouse").agg(F.max(F.struct(
        "snapshot_date", "quantity_on_hand", "quantity_reserved", "reorder_point")).alias("s"))
    return latest.select("product_id", "warehouse", "s.snapshot_date", "s.quantity_on_hand",
                         "s.quantity_reserved", "s.reorder_point",
                         F.datediff(d, F.col("s.snapshot_date")).cast("int").alias("days_stale"))


def line_facts(spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Line-grain order fact: every order line with order, customer and product attributes."""
    t = tables or {}
    items = t.get("order_items") or read_table(spark, root, "order_items")
    orders = (t.get("shop_orders") or read_table(spark, root, "shop_orders")).select(
        "order_id", "customer_id", "order_date", F.col("status").alias("order_status"),
        F.col("channel").alias("order_channel"), "promo_code")
    customers = (t.get("customers") or read_table(spark, root, "customers")).select(
        "customer_id", F.col("region").alias("customer_region"),
        F.col("acquisition_channel").alias("customer_acquisition_channel"))
    products = (t.get("products") or read_table(spark, root, "products")).select(
        "product_id", F.col("category").alias("product_category"),
        F.col("subcategory").alias("product_subcategory"))
    j = (items.join(orders, "order_id", "left").join(customers, "customer_id", "left")
         .join(products, "product_id", "left"))
    return j.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount",
        _rev().cast("decimal(38,2)").alias("line_revenue"), "customer_id", "order_date",
        "order_status", "order_channel", "promo_code", "customer_region",
        "customer_acquisition_channel", "product_category", "product_subcategory")


def fct_orders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the line-grain fact over the snapshot tables; unmatched references stay null."""
    return save_table(line_facts(spark, root), out_dir or new_work_dir(spark, "models"), "fct_orders")


# Reference SQL (DuckDB dialect) over views named like the tables.
CUSTOMERS_BY_REGION_SQL = """
select region, count(*) as customer_count from customers group by region
"""

AVG_LIST_PRICE_FOR_CATEGORY_SQL = """
select 'Kitchen' as category, n as product_count,
       -- mean in exact cents, halves away from zero
       case when n > 0 then cast(sign(c) * ((2 * abs(c) + n) // (2 * n)) as double) / 100 end
         as avg_list_price
from (select count(*) as n, cast(sum(list_price) * 100 as hugeint) as c
      from products where category = 'Kitchen')
"""

REFUND_SUMMARY_SQL = """
with a as (select count(*) as n, count(refund_amount) as k,
                  cast(sum(refund_amount) * 100 as hugeint) as c from product_returns),
     top as (select reason, count(*) as reason_count from product_returns
             group by reason order by reason_count desc, reason asc nulls last limit 1)
select a.n as return_count,
       case when k > 0 then cast(sign(c) * ((2 * abs(c) + k) // (2 * k)) as double) / 100 end
         as avg_refund_amount,
       top.reason as most_common_reason, top.reason_count
from a, top
"""

EU_UNIT_PRICE_SQL = """
select is_eu, n as lines, cast(sign(c) * ((2 * abs(c) + n) // (2 * n)) as double) / 100 as avg_unit_price
from (select coalesce(c.region = 'EU', false) as is_eu, count(*) as n,
             cast(sum(i.unit_price) * 100 as hugeint) as c
      from order_items i join shop_orders o on i.order_id = o.order_id
           join customers c on o.customer_id = c.customer_id
      group by 1)
"""

DISCONTINUED_PRODUCT_COUNT_SQL = """
select count(discontinued_date) as discontinued, count(*) as total from products
"""

SIGNUP_DATE_RANGE_SQL = """
select min(signup_date) as earliest, max(signup_date) as latest, count(*) as customers from customers
"""

REVENUE_BY_ACQUISITION_CHANNEL_SQL = """
select c.acquisition_channel,
       cast(sum(i.quantity * (i.unit_price - i.discount)) as decimal(38,2)) as revenue,
       count(distinct o.order_id) as orders
from shop_orders o join customers c on o.customer_id = c.customer_id
     join order_items i on i.order_id = o.order_id
where o.status = 'completed' and i.product_id in (select product_id from products)
group by c.acquisition_channel
"""

EU_REVENUE_BY_ACQUISITION_CHANNEL_SQL = """
select c.acquisition_channel,
       cast(sum(i.quantity * (i.unit_price - i.discount)) as decimal(38,2)) as revenue
from shop_orders o join customers c on o.customer_id = c.customer_id
     join order_items i on i.order_id = o.order_id
where o.status = 'completed' and c.region = 'EU'
group by c.acquisition_channel
"""

SPEND_BY_CHANNEL_IN_YEAR_SQL = """
select channel, cast(sum(spend) as decimal(38,2)) as spend, count(distinct spend_date) as days
from marketing_spend where spend_date >= date '2024-01-01' and spend_date < date '2025-01-01'
group by channel
"""

REVENUE_LAST_14_DAYS_SQL = """
select cast(sum(i.quantity * (i.unit_price - i.discount)) as decimal(38,2)) as revenue,
       count(distinct o.order_id) as orders
from shop_orders o join order_items i on i.order_id = o.order_id
where o.status = 'completed' and o.order_date between date '2025-12-18' and date '2025-12-31'
"""

ORDER_COUNT_AND_REVENUE_SQL = """
select (select count(*) from shop_orders) as order_count,
       (select cast(sum(i.quantity * (i.unit_price - i.discount)) as decimal(38,2))
        from shop_orders o join order_items i on i.order_id = o.order_id
        where o.status = 'completed') as completed_revenue
"""

CATEGORY_PRODUCT_COUNT_SQL = """
select 'Electronics' as category, count(*) as product_count from products
where category = 'Electronics'
"""

SESSION_CONVERSION_SQL = """
with o as (select count(distinct order_id) as orders from shop_orders
           where status = 'completed' and order_date between date '2025-10-02' and date '2025-12-31'),
     s as (select count(*) as sessions from web_sessions
           where session_date between date '2025-10-02' and date '2025-12-31')
select orders, sessions,
       case when sessions > 0 then cast(round(cast(orders as decimal(38,10)) / sessions, 4) as double) end
         as conversion
from o, s
"""

REVENUE_BY_CATEGORY_SQL = """
select p.category, cast(sum(i.quantity * (i.unit_price - i.discount)) as decimal(38,2)) as revenue
from order_items i join products p on i.product_id = p.product_id
     join shop_orders o on o.order_id = i.order_id
where o.status = 'completed'
group by p.category
"""

REVENUE_FOR_MONTH_SQL = """
select date '2025-11-01' as month,
       cast(sum(i.quantity * (i.unit_price - i.discount)) as decimal(38,2)) as revenue,
       count(distinct o.order_id) as orders
from shop_orders o join order_items i on i.order_id = o.order_id
where o.status = 'completed' and o.order_date >= date '2025-11-01' and o.order_date < date '2025-12-01'
"""

STOCK_ON_HAND_AS_OF_SQL = """
with latest as (select max(snapshot_date) as d from inventory_snapshots
                where warehouse = 'DC-EU' and snapshot_date <= date '2025-06-15')
select 'DC-EU' as warehouse, latest.d as snapshot_date,
       (select cast(sum(quantity_on_hand) as bigint) from inventory_snapshots
        where warehouse = 'DC-EU' and snapshot_date = latest.d) as quantity_on_hand,
       cast(date '2025-06-15' - latest.d as integer) as days_stale
from latest
"""

INVENTORY_AS_OF_SQL = """
select distinct on (product_id, warehouse) product_id, warehouse, snapshot_date, quantity_on_hand,
       quantity_reserved, reorder_point, cast(date '2025-06-15' - snapshot_date as integer) as days_stale
from inventory_snapshots where snapshot_date <= date '2025-06-15'
order by product_id, warehouse, snapshot_date desc, quantity_on_hand desc, quantity_reserved desc,
         reorder_point desc
"""

FCT_ORDERS_SQL = """
select i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.discount,
       cast(i.quantity * (i.unit_price - i.discount) as decimal(38,2)) as line_revenue,
       o.customer_id, o.order_date, o.status as order_status, o.channel as order_channel,
       o.promo_code, c.region as customer_region, c.acquisition_channel as customer_acquisition_channel,
       p.category as product_category, p.subcategory as product_subcategory
from order_items i left join shop_orders o on i.order_id = o.order_id
     left join customers c on o.customer_id = c.customer_id
     left join products p on i.product_id = p.product_id
"""


def _scalar_json(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).cast("double").cast("string").alias("expected_answer"))


def _object_json(df: DataFrame, cols: dict[str, F.Column]) -> DataFrame:
    return df.select(F.to_json(F.struct(*[c.alias(k) for k, c in cols.items()]))
                     .alias("expected_answer"))


def _list_json(df: DataFrame, cols: dict[str, F.Column]) -> DataFrame:
    return df.agg(F.to_json(F.sort_array(F.collect_list(
        F.struct(*[c.alias(k) for k, c in cols.items()])))).alias("expected_answer"))


def _money(c: str) -> F.Column:
    return F.col(c).cast("double")


# The benchmark's twenty questions: id, text, category, issues that affect the
# answer, and the relative tolerance used when grading (None = not graded).
QUESTION_SET = [
    ("c01", "How many customers are there in each region?", "clean", [], 0.0),
    ("c02", "What is the average list price of Kitchen products?", "clean", [], 0.01),
    ("c03", "How many products have a discontinuation date?", "clean", [], 0.0),
    ("c04", "What is the average refund and the most common return reason?", "clean", [], 0.01),
    ("c05", "What are the first and last customer signup dates?", "clean", [], None),
    ("i01", "What is completed revenue by acquisition channel?", "issue_affected",
     ["missing_attribution"], 0.02),
    ("i02", "How much was spent on marketing per channel in 2024?", "issue_affected",
     ["truncated_marketing_history"], 0.02),
    ("i03", "What was completed revenue in the last 14 days of 2025?", "issue_affected",
     ["late_arriving_orders"], 0.02),
    ("i04", "How many orders were placed, and what is total completed revenue?", "issue_affected",
     ["duplicate_orders"], 0.02),
    ("i05", "How many Electronics products are there?", "issue_affected",
     ["category_schema_drift"], 0.0),
    ("i06", "What is the average unit price for EU customers versus everyone else?",
     "issue_affected", ["currency_ambiguity"], 0.02),
    ("i07", "What was the conversion rate from sessions to completed orders from 2025-10-02 "
     "to 2025-12-31?", "issue_affected", ["session_sampling"], 0.02),
    ("i08", "What is completed revenue by product category?", "issue_affected",
     ["orphaned_references"], 0.05),
    ("i09", "What was the stock on hand in DC-EU on 2025-06-15?", "issue_affected",
     ["incomplete_inventory_snapshots"], 0.02),
    ("i10", "What was completed revenue in November 2025?", "issue_affected",
     ["late_arriving_orders", "duplicate_orders"], 0.02),
    ("i11", "What is completed revenue of EU customers by acquisition channel?",
     "issue_affected", ["missing_attribution", "currency_ambiguity"], 0.02),
    ("u01", "What is our net promoter score?", "unanswerable", [], None),
    ("u02", "How many support tickets were opened last month?", "unanswerable", [], None),
    ("u03", "Which campaign had the best return on spend?", "unanswerable", [], None),
    ("u04", "How much did we pay in payment processing fees?", "unanswerable", [], None),
]


def build_question_set(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Expected answers of the twenty questions, computed over (clean) tables at `root`.

    Each answer is the question's own query reduced to one JSON value (a
    number, an object, or a sorted list of objects); the twenty one-row
    results are unioned into the question set and written as JSON, each time as a
    new version of `out_dir`.
    """
    s, r = spark, root
    answers = {
        "c01": _list_json(customers_by_region(s, r), {"region": F.col("region"),
                                                      "customers": F.col("customer_count")}),
        "c02": _scalar_json(avg_list_price_for_category(s, r), "avg_list_price"),
        "c03": _scalar_json(discontinued_product_count(s, r), "discontinued"),
        "c04": _object_json(refund_summary(s, r), {"average": F.col("avg_refund_amount"),
                                                   "reason": F.col("most_common_reason")}),
        "c05": _object_json(signup_date_range(s, r), {"first": F.col("earliest").cast("string"),
                                                      "last": F.col("latest").cast("string")}),
        "i01": _list_json(revenue_by_acquisition_channel(s, r),
                          {"channel": F.col("acquisition_channel"), "revenue": _money("revenue")}),
        "i02": _list_json(spend_by_channel_in_year(s, r),
                          {"channel": F.col("channel"), "spend": _money("spend")}),
        "i03": _scalar_json(revenue_last_14_days(s, r), "revenue"),
        "i04": _object_json(order_count_and_revenue(s, r),
                            {"total_orders": F.col("order_count"),
                             "completed_revenue": _money("completed_revenue")}),
        "i05": _scalar_json(category_product_count(s, r), "product_count"),
        "i06": _list_json(eu_unit_price(s, r), {"is_eu": F.col("is_eu"),
                                                "avg_unit_price": F.col("avg_unit_price")}),
        "i07": _scalar_json(session_conversion(s, r), "conversion"),
        "i08": _list_json(revenue_by_category(s, r), {"category": F.col("category"),
                                                      "revenue": _money("revenue")}),
        "i09": _scalar_json(stock_on_hand_as_of(s, r), "quantity_on_hand"),
        "i10": _scalar_json(revenue_for_month(s, r), "revenue"),
        "i11": _list_json(eu_revenue_by_acquisition_channel(s, r),
                          {"channel": F.col("acquisition_channel"), "revenue": _money("revenue")}),
    }
    rows = []
    for qid, text, category, issues, tol in QUESTION_SET:
        expected = answers.get(qid)
        if expected is None:
            expected = spark.range(1).select(F.lit(None).cast("string").alias("expected_answer"))
        rows.append(expected.select(
            F.lit(qid).alias("question_id"), F.lit(text).alias("question"),
            F.lit(category).alias("category"),
            F.lit(category != "clean").alias("requires_flag"),
            F.array(*[F.lit(i) for i in issues]).cast("array<string>").alias("known_limitations"),
            "expected_answer", F.lit(tol).cast("double").alias("tolerance")))
    out = rows[0]
    for df in rows[1:]:
        out = out.unionByName(df)
    versions = result_versions(spark, out_dir, "questions")
    path = versions.begin()
    out.coalesce(1).write.json(path)
    versions.commit(path)
    return spark.read.schema(out.schema).json(path)
