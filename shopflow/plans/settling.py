"""How much of a day's revenue was known so many days later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.money import exact_sum, line_revenue_double, to_double
from shopflow.functions.specs import SPECS
from shopflow.functions.timeparts import MICROS_PER_DAY
from shopflow.sources.landing import landed_changes


def known_versions(changes: DataFrame) -> DataFrame:
    """Each row version with the landing times between which it was the newest one known.

    table_name, pk_value, op, after, known_from and known_until, in microseconds: a
    version counts once it has landed and until a newer one has; later arrivals of
    older versions never count. known_until is null for the current version.
    """
    keys = ["table_name", "pk_value"]
    once = changes.groupBy(*keys, "ts_ms", "seq").agg(
        F.min(F.unix_micros("landed_at")).alias("known_from"), F.min(F.struct("op", "after")).alias("c"))
    newer = (Window.partitionBy(*keys).orderBy(F.col("ts_ms").desc_nulls_last(), F.col("seq").desc_nulls_last())
             .rowsBetween(Window.unboundedPreceding, -1))
    rows = once.select(*keys, "c.*", "known_from", F.min("known_from").over(newer).alias("known_until"))
    return rows.where("op <> 'd' and (known_until is null or known_from < known_until)")


def _known(row: str, at: Column) -> Column:
    """Whether a version is the one known just before `at`; null stands for now."""
    since, until = F.col(f"{row}.known_from"), F.col(f"{row}.known_until")
    return F.when(at.isNull(), until.isNull()).otherwise((since < at) & (until.isNull() | (until >= at)))


def revenue_settling(spark: SparkSession, root: str, ages: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Completed orders and revenue per order date as known `ages` days later, beside what is known now.

    One pass over the changes serves all dates and ages. Orders of date D count at
    age A if they were known at the end of day D + A (UTC).
    """
    versions = known_versions(landed_changes(spark, root, ["orders", "order_items"]))

    def rows(table: str) -> DataFrame:
        found = versions.where(F.col("table_name") == table)
        return found.select("pk_value", "known_from", "known_until", F.explode(F.array(SPECS[table].decode(F.col("after")))).alias("row"))

    orders = rows("orders").where("row.status = 'completed' and row.order_date is not null").select(
        F.col("pk_value").alias("order_id"), "row.order_date", "known_from", "known_until",
        F.explode(F.array(*[F.lit(a) for a in (*ages, None)])).alias("age_days"))
    cut = (F.unix_date("order_date") + F.col("age_days") + 1) * F.lit(MICROS_PER_DAY)
    orders = orders.withColumn("cut", cut).alias("o").where(_known("o", F.col("cut"))).select("order_id", "order_date", "age_days", "cut")
    items = rows("order_items").select(F.col("row.order_id"), "known_from", "known_until", line_revenue_double(
        F.col("row.quantity"), F.col("row.unit_price"), F.col("row.discount")).alias("revenue")).alias("i")
    lines = orders.join(items, "order_id").where(_known("i", F.col("cut"))).select(
        "order_date", "age_days", F.lit(0).alias("orders"), "revenue")
    totals = (orders.select("order_date", "age_days", F.lit(1).alias("orders"), F.lit(0.0).alias("revenue")).union(lines)
              .groupBy("order_date", "age_days").agg(F.sum("orders").alias("orders"), exact_sum(F.col("revenue")).alias("revenue")))

    def of(age: int | None, column: str) -> Column:
        mine = F.col("age_days").isNull() if age is None else F.col("age_days") == age
        return F.coalesce(F.max(F.when(mine, F.col(column))), F.lit(0))

    days = totals.groupBy("order_date").agg(F.array(*[F.struct(
        F.lit(a).alias("age_days"), of(a, "orders").alias("known_orders"), to_double(of(a, "revenue")).alias("known_revenue"),
        of(None, "orders").alias("final_orders"), to_double(of(None, "revenue")).alias("final_revenue")) for a in ages]).alias("ages"))
    return days.select("order_date", F.inline("ages"))
