"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.tables import read_table


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Each two products that share an order: in how many, and how much oftener than by chance (lift).

    An order counts a product once, whatever its lines or status. Lift is 1 for products
    that are bought independently of each other.
    """
    bought = read_table(spark, root, "order_items").select("order_id", "product_id").where(
        "order_id is not null and product_id is not null").distinct()
    baskets = bought.agg(F.count_distinct("order_id")).scalar()
    sizes = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    pairs = (bought.withColumnRenamed("product_id", "product_a").join(bought.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    expected = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (pairs.join(sizes.toDF("product_a", "baskets_a"), "product_a").join(sizes.toDF("product_b", "baskets_b"), "product_b")
            .select("product_a", "product_b", "orders", (F.col("orders").cast("double") * baskets / expected).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
with b as (select distinct order_id, product_id from order_items),
     n as (select product_id, count(*) as n from b group by 1)
select x.product_id as product_a, y.product_id as product_b, count(*) as orders,
       count(*)::double * (select count(distinct order_id) from b) / (any_value(p.n) * any_value(q.n)) as lift
from b x join b y on x.order_id = y.order_id and x.product_id < y.product_id
     join n p on p.product_id = x.product_id join n q on q.product_id = y.product_id
group by 1, 2
"""
