"""An audit of a whole shop for its nine known data issues, and revenue with the known defects repaired."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.money import line_revenue
from shopflow.functions.timeparts import month_start
from shopflow.operators.stats import exact_quantiles
from shopflow.plans.quality import HEADER, copied_order_ids, order_fingerprints
from shopflow.sources.tables import read_snapshot_tables, save_table
from shopflow.sources.versions import result_versions

#: Per issue: the largest measure that is still normal, the tables it damages, and what it means.
KNOWN_ISSUES = {
    "missing_attribution": (0.0, ["customers", "shop_orders"], "Acquisition or order channels are missing."),
    "truncated_marketing_history": (0.0, ["marketing_spend"], "Days of the reporting window have no marketing spend."),
    "late_arriving_orders": (0.5, ["shop_orders", "order_items"], "The last two weeks have far fewer orders than the four before."),
    "session_sampling": (0.5, ["web_sessions"], "The last 90 days have far fewer sessions than the 90 before."),
    "duplicate_orders": (0.01, ["shop_orders", "order_items"], "Orders repeat others under new ids."),
    "category_schema_drift": (0.0, ["products"], "Some category labels extend others, as renamed ones do."),
    "currency_ambiguity": (0.0, ["order_items"], "EU customers' prices don't match list prices, as if in another currency."),
    "orphaned_references": (0.0, ["order_items", "shop_orders"], "Order lines or orders point at missing products or customers."),
    "incomplete_inventory_snapshots": (0.0, ["inventory_snapshots"], "Some warehouses lack stock snapshots that others have."),
}


def _missing_attribution(t: dict[str, DataFrame]) -> DataFrame:
    channels = t["customers"].select(F.col("acquisition_channel").alias("channel")).union(t["shop_orders"].select("channel"))
    return channels.agg(F.try_divide(F.count_if(F.col("channel").isNull()), F.count(F.lit(1))))


def _truncated_history(t: dict[str, DataFrame], start: Column, end: Column) -> DataFrame:
    days = F.datediff(end, start) + 1
    spent = t["marketing_spend"].where(F.col("spend_date").between(start, end))
    return spent.agg(1 - F.count_distinct("spend_date") / days)


def _fall_off(rows: DataFrame, day: str, end: Column, recent: int, before: int) -> DataFrame:
    """1 less the daily rows of the last `recent` days over those of the `before` days ahead of them."""
    is_recent = F.col(day) > F.date_sub(end, recent)
    window = rows.where((F.col(day) > F.date_sub(end, recent + before)) & (F.col(day) <= end))
    return window.agg(1 - F.try_divide(F.count_if(is_recent) / recent, F.count_if(~is_recent) / before))


def _copied_orders(t: dict[str, DataFrame]) -> DataFrame:
    prints = order_fingerprints(t["shop_orders"], t["order_items"])
    groups = prints.groupBy(*HEADER, "fp_lines", "fp_a", "fp_b").agg(F.count(F.lit(1)).alias("orders"))
    return groups.agg(F.try_divide(F.sum(F.col("orders") - 1), F.sum("orders")))


def _extended_labels(t: dict[str, DataFrame]) -> DataFrame:
    """Share of products whose category is another one's, a space and more text; labels meet on their prefixes."""
    labels = t["products"].groupBy("category").agg(F.count(F.lit(1)).alias("products"))
    ends = F.filter(F.sequence(F.lit(1), F.length("category")), lambda i: (F.substring("category", i, F.lit(1)) == " ") & (i < F.length("category")))
    prefixes = labels.where("length(category) > 1").select("category", F.explode(F.transform(
        ends, lambda i: F.substring("category", F.lit(1), i - 1))).alias("label"))
    extended = prefixes.join(labels.select(F.col("category").alias("label")), "label", "left_semi").select("category").distinct()
    marked = labels.join(extended.withColumn("extended", F.lit(True)), "category", "left")
    return marked.agg(F.try_divide(F.coalesce(F.sum(F.when(F.col("extended"), F.col("products"))), F.lit(0)), F.sum("products")))


def _price_gap(t: dict[str, DataFrame]) -> DataFrame:
    buyers = t["shop_orders"].select("order_id", "customer_id").join(
        t["customers"].where("region = 'EU'").select("customer_id"), "customer_id", "left_semi")
    ratios = t["order_items"].select("order_id", "product_id", "unit_price").join(buyers, "order_id", "left_semi").join(
        t["products"].where("list_price > 0").select("product_id", "list_price"), "product_id").select(
        F.lit(1).alias("all"), (F.col("unit_price").cast("double") / F.col("list_price").cast("double")).alias("ratio"))
    return exact_quantiles(ratios, ["all"], "ratio", {"median": 0.5}).agg(F.abs(1 - F.max("median")))


def _dangling(t: dict[str, DataFrame]) -> DataFrame:
    def references(child: str, parent: str, key: str) -> DataFrame:
        known = t[parent].select(key).distinct().withColumn("known", F.lit(True))
        return t[child].select(key).where(F.col(key).isNotNull()).join(known, key, "left").select("known")

    both = references("order_items", "products", "product_id").union(references("shop_orders", "customers", "customer_id"))
    return both.agg(F.try_divide(F.count_if(F.col("known").isNull()), F.count(F.lit(1))))


def _snapshot_holes(t: dict[str, DataFrame]) -> DataFrame:
    present = t["inventory_snapshots"].select("warehouse", "snapshot_date").distinct()
    return present.agg(1 - F.try_divide(F.count(F.lit(1)), F.count_distinct("warehouse") * F.count_distinct("snapshot_date")))


def detect_all_issues(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2025-12-31",
                      out_dir: str | None = None) -> DataFrame:
    """How strongly each of the nine known issues shows (a share), and whether it is there.

    Writes the issue report, one JSON object per issue found (id, affected tables,
    description), as a new version of `out_dir`. A measure without rows to take it
    from is null and counts as not found.
    """
    t = read_snapshot_tables(spark, root)
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    measures = {
        "missing_attribution": _missing_attribution(t),
        "truncated_marketing_history": _truncated_history(t, first, last),
        "late_arriving_orders": _fall_off(t["shop_orders"], "order_date", last, 14, 28),
        "session_sampling": _fall_off(t["web_sessions"], "session_date", last, 90, 90),
        "duplicate_orders": _copied_orders(t),
        "category_schema_drift": _extended_labels(t),
        "currency_ambiguity": _price_gap(t),
        "orphaned_references": _dangling(t),
        "incomplete_inventory_snapshots": _snapshot_holes(t),
    }
    rows = []
    for issue, found in measures.items():
        limit, tables, description = KNOWN_ISSUES[issue]
        measure = found.toDF("measure").select(F.col("measure").cast("double"))
        rows.append(measure.select(
            F.lit(issue).alias("issue"), "measure", F.coalesce(F.col("measure") > limit, F.lit(False)).alias("found"),
            F.array(*[F.lit(name) for name in tables]).alias("tables"), F.lit(description).alias("description")))
    versions = result_versions(spark, out_dir, "audit")
    out = versions.begin()
    audit = save_table(reduce(DataFrame.unionByName, rows).coalesce(1), out, "measures")
    audit.where("found").select(F.col("issue").alias("id"), "tables", "description").write.json(f"{out}/issues")
    versions.commit(out)
    return audit.select("issue", "measure", "found")


def restated_revenue(spark: SparkSession, root: str, rate: str = "0.91", renamed: dict[str, str] | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Completed revenue by month and category: as stated, without order copies, and with EU prices converted back too.

    `renamed` maps new category labels to the ones they replaced; `rate` is what EU
    customers' unit prices were multiplied by (discounts weren't). Of orders equal in
    header and lines the smallest id is kept. Lines of missing products have a null
    category. The repaired products, shop_orders and order_items are written as a new
    version of `out_dir`, the converted prices unrounded.
    """
    labels = {"Electronics & Devices": "Electronics"} if renamed is None else renamed
    t = read_snapshot_tables(spark, root, ["customers", "products", "shop_orders", "order_items"])
    versions = result_versions(spark, out_dir, "restated")
    out = versions.begin()
    original = reduce(lambda c, new: F.when(F.col("category") == new, labels[new]).otherwise(c), labels, F.col("category"))
    products = save_table(t["products"].withColumn("category", original), out, "products.parquet")
    copies = save_table(copied_order_ids(t["shop_orders"], t["order_items"]), out, "_copies")
    orders = save_table(t["shop_orders"].join(copies, "order_id", "left_anti").select(t["shop_orders"].columns), out, "shop_orders.parquet")
    eu = t["customers"].where("region = 'EU'").select("customer_id").distinct()
    converted = orders.join(eu, "customer_id", "left_semi").select("order_id", F.lit(True).alias("eu"))
    price = F.col("unit_price").cast("double")
    kept = t["order_items"].join(copies, "order_id", "left_anti").join(converted, "order_id", "left")
    save_table(kept.withColumn("unit_price", F.when(F.col("eu"), price / float(rate)).otherwise(price)).select(t["order_items"].columns),
               out, "order_items.parquet")
    versions.commit(out)

    done = (t["shop_orders"].where("status = 'completed'").select("order_id", "customer_id", month_start(F.col("order_date")).alias("month"))
            .join(copies.withColumn("copy", F.lit(True)), "order_id", "left")
            .join(eu.withColumn("eu", F.lit(True)), "customer_id", "left"))
    lines = (t["order_items"].select("order_id", "product_id", "quantity", "unit_price", "discount").join(done, "order_id")
             .join(products.select("product_id", "category"), "product_id", "left"))
    revenue = line_revenue(F.col("quantity"), F.col("unit_price"), F.col("discount"))
    kept_line, in_eu = F.col("copy").isNull(), F.col("eu").isNotNull()

    def total(value: Column, where: Column) -> Column:
        """An exact sum; only the sum of converted prices is divided, so it doesn't depend on the order of rows."""
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast("double")

    elsewhere = total(revenue, kept_line & ~in_eu)
    gross = total(F.col("quantity") * F.col("unit_price"), kept_line & in_eu)
    discounts = total(F.col("quantity") * F.col("discount"), kept_line & in_eu)
    return lines.groupBy("month", "category").agg(
        total(revenue, F.lit(True)).alias("stated_revenue"), total(revenue, kept_line).alias("deduplicated_revenue"),
        (elsewhere + gross / float(rate) - discounts).alias("restated_revenue"))


# Reference SQL (DuckDB dialect) over views named like the tables.
_COPIES_SQL = """
prints as (
  select o.order_id, row_number() over (
    partition by o.customer_id, o.order_date, o.status, o.channel, o.promo_code, i.lines order by o.order_id) as nth
  from shop_orders o join (
    select order_id, list_sort(list((product_id, quantity, unit_price, discount)::varchar)) as lines from order_items group by 1) i
  on i.order_id = o.order_id)
"""

DETECT_ALL_ISSUES_SQL = f"""
with {_COPIES_SQL}, m as (
  select 'missing_attribution' as issue, 0 as lim, (select avg(case when c is null then 1.0 else 0 end) from (
    select acquisition_channel as c from customers union all select channel from shop_orders)) as measure
  union all select 'truncated_marketing_history', 0, 1 - (
    select count(distinct spend_date) from marketing_spend where spend_date between '2024-01-01' and '2025-12-31') / 731
  union all select 'late_arriving_orders', 0.5, 1 - (
    select count(*) from shop_orders where order_date between '2025-12-18' and '2025-12-31') / 14 / nullif((
    select count(*) from shop_orders where order_date between '2025-11-20' and '2025-12-17') / 28, 0)
  union all select 'session_sampling', 0.5, 1 - (
    select count(*) from web_sessions where session_date between '2025-10-03' and '2025-12-31') / 90 / nullif((
    select count(*) from web_sessions where session_date between '2025-07-05' and '2025-10-02') / 90, 0)
  union all select 'duplicate_orders', 0.01, (select avg(case when nth > 1 then 1.0 else 0 end) from prints)
  union all select 'category_schema_drift', 0, (select avg(case when exists (
    select 1 from products q where starts_with(p.category, q.category || ' ') and length(p.category) > length(q.category) + 1)
    then 1.0 else 0 end) from products p)
  union all select 'currency_ambiguity', 0, (select abs(1 - median(cast(i.unit_price as double) / cast(p.list_price as double)))
    from order_items i join products p using (product_id) join shop_orders o using (order_id) join customers c using (customer_id)
    where c.region = 'EU' and p.list_price > 0)
  union all select 'orphaned_references', 0, (select avg(case when known then 0.0 else 1 end) from (
    select product_id in (select product_id from products) as known from order_items where product_id is not null
    union all select customer_id in (select customer_id from customers) from shop_orders where customer_id is not null))
  union all select 'incomplete_inventory_snapshots', 0, (select 1 - count(distinct (warehouse, snapshot_date))
    / nullif(count(distinct warehouse) * count(distinct snapshot_date), 0) from inventory_snapshots)
)
select issue, cast(measure as double) as measure, coalesce(measure > lim, false) as found from m
"""

RESTATED_REVENUE_SQL = f"""
with {_COPIES_SQL}, lines as (
  select cast(date_trunc('month', o.order_date) as date) as month,
         case when p.category = 'Electronics & Devices' then 'Electronics' else p.category end as category,
         i.quantity * (i.unit_price - i.discount) as revenue, coalesce(f.nth, 1) = 1 as kept,
         i.quantity * (i.unit_price / case when c.region = 'EU' then 0.91::double else 1 end - i.discount) as restated
  from order_items i join shop_orders o on o.order_id = i.order_id left join prints f on f.order_id = o.order_id
       left join customers c on c.customer_id = o.customer_id left join products p on p.product_id = i.product_id
  where o.status = 'completed')
select month, category, cast(sum(revenue) as double) as stated_revenue,
       cast(coalesce(sum(revenue) filter (where kept), 0) as double) as deduplicated_revenue,
       cast(coalesce(sum(restated) filter (where kept), 0) as double) as restated_revenue
from lines group by 1, 2
"""
