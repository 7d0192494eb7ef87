"""Order lines with what was known of customer and product when the order was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.money import line_revenue_double
from shopflow.functions.specs import SPECS
from shopflow.functions.timeparts import MICROS_PER_DAY
from shopflow.operators.asof import state_at
from shopflow.operators.squash import live_keys, newest_per_key, typed_rows
from shopflow.plans.current_state import LANDED_CHANGES_CTE_SQL, write_classified
from shopflow.sources.tables import save_table
from shopflow.sources.versions import result_versions


def _versions(changes: DataFrame, table: str, key: str, columns: list[str]) -> DataFrame:
    """Every state a table's rows were in, from `at` (microseconds) on; null after a delete."""
    rows = changes.where(F.col("table_name") == table).select(
        F.col("pk_value").alias(key), (F.col("ts_ms") * 1000).alias("at"), "seq", "op",
        F.explode(F.array(SPECS[table].decode(F.col("after")))).alias("row"))
    return rows.select(key, "at", "seq", F.when(F.col("op") != "d", F.struct(*[f"row.{c}" for c in columns])).alias(table))


def fct_orders_at_sale(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the order lines with customer and product as they stood when the order was placed.

    Lines and orders are the current ones; a line without its order is left out.
    Region, acquisition channel, category and cost are those of the newest change up to
    the order's created_at, and null if there was none or it was a delete. A rerun with
    the same `out_dir` takes the place of the result before; lines that can't be read
    are in its `_skipped`.
    """
    versions = result_versions(spark, out_dir, "orders-at-sale")
    out = versions.begin()
    changes, _ = write_classified(spark, root, out, ["orders", "order_items", "customers", "products"])
    live = live_keys(newest_per_key(changes.where(F.col("table_name").isin("orders", "order_items"))))
    orders = save_table(typed_rows(live, "orders").select(
        "order_id", "customer_id", F.col("created_at").alias("ordered_at"), F.unix_micros("created_at").alias("at")), out, "_orders")
    customers = _versions(changes, "customers", "customer_id", ["region", "acquisition_channel"])
    products = _versions(changes, "products", "product_id", ["category", "cost"])
    placed = state_at(orders, customers, "customer_id", "at", ("seq",), "customers", 30 * MICROS_PER_DAY)
    items = typed_rows(live, "order_items").select("order_item_id", "order_id", "product_id", line_revenue_double(
        F.col("quantity"), F.col("unit_price"), F.col("discount")).alias("line_revenue"))
    sold = save_table(items.join(placed, "order_id"), out, "_lines")
    # A product may be in a third of all lines, so its lines are ordered day by day.
    lines = state_at(sold, products, "product_id", "at", ("seq",), "products", MICROS_PER_DAY)
    facts = save_table(lines.select(
        "order_item_id", "order_id", "customer_id", "product_id", "ordered_at", "line_revenue",
        F.col("customers.region").alias("customer_region"), F.col("customers.acquisition_channel").alias("customer_acquisition_channel"),
        F.col("products.category").alias("product_category"), F.col("products.cost").alias("product_cost")), out, "fct_orders_at_sale")
    versions.commit(out)
    return facts


FCT_ORDERS_AT_SALE_SQL = LANDED_CHANGES_CTE_SQL + """
, orders as (
  select pk_value as order_id, cast(json_extract_string(after, '$.customer_id') as bigint) as customer_id,
         cast(replace(json_extract_string(after, '$.created_at'), 'Z', '') as timestamp) as ordered_at
  from live where table_name = 'orders'
), lines as (
  select l.pk_value as order_item_id, o.*, cast(json_extract_string(l.after, '$.product_id') as bigint) as product_id,
         cast(json_extract_string(l.after, '$.quantity') as integer) * (cast(json_extract_string(l.after, '$.unit_price') as double)
           - cast(json_extract_string(l.after, '$.discount') as double)) as line_revenue
  from live l join orders o on o.order_id = cast(json_extract_string(l.after, '$.order_id') as bigint)
  where l.table_name = 'order_items'
), states as (
  select order_item_id, k.table_name, arg_max(case when k.op <> 'd' then k.after else 'null'::json end, (k.ts_ms, coalesce(k.seq, -1))) as after
  from lines join keyed k on k.ts_ms * 1000 <= epoch_us(ordered_at)
    and ((k.table_name = 'customers' and k.pk_value = customer_id) or (k.table_name = 'products' and k.pk_value = product_id))
  group by all
)
select order_item_id, order_id, customer_id, product_id, ordered_at, line_revenue,
       json_extract_string(c.after, '$.region') as customer_region,
       json_extract_string(c.after, '$.acquisition_channel') as customer_acquisition_channel,
       json_extract_string(p.after, '$.category') as product_category,
       cast(json_extract_string(p.after, '$.cost') as double) as product_cost
from lines left join (from states where table_name = 'customers') c using (order_item_id)
     left join (from states where table_name = 'products') p using (order_item_id)
"""
