"""Marts kept current while changes land.

Every batch looks up what it knew of the touched keys, and writes only what
changes: the facts of touched orders, and for every touched group of a mart the
difference, the old contribution taken back and the new one added. A mart is the
sum of its differences, so a restart, a repeated delivery or an older change
landing late alters nothing. Snapshots add the differences up.

Stock and freshness come from the current rows themselves, and the customer's
attributes join the order facts when they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.money import EXACT, exact_sum, line_revenue_double, to_double
from shopflow.functions.specs import SPECS
from shopflow.operators.squash import newest_per_key, typed_rows
from shopflow.plans.current_state import data_freshness
from shopflow.plans.marts import FACT_COLUMNS, inventory_current_from
from shopflow.session import new_work_dir, scratch_dir
from shopflow.sources.tables import save_table
from shopflow.sources.versions import Versions
from shopflow.streaming.store import RunStore, added_up
from shopflow.streaming.stream import drained

ORDER = ["customer_id", "order_date", "status", "channel", "promo_code"]
LINES = ["revenue", "quantity", "lines"]


class MartStore(RunStore):
    SCHEMAS = RunStore.SCHEMAS | {
        "facts": f"order_id bigint, live boolean, customer_id bigint, order_date date, status string, channel string, "
                 f"promo_code string, revenue {EXACT}, quantity bigint, lines bigint, run int",
        "revenue": f"order_date date, channel string, orders bigint, revenue {EXACT}",
        "customers": "region string, acquisition_channel string, customers bigint"}
    FOLDS = RunStore.FOLDS | {
        "facts": lambda rows: newest_per_key(rows, ["order_id"], ["run"]),
        "revenue": added_up("order_date", "channel"),
        "customers": added_up("region", "acquisition_channel")}

    def derive(self, newest: DataFrame, run: int, folder: str) -> None:
        with scratch_dir(self.spark, "run-changed") as scratch:
            changed = save_table(self._changed(newest, run), scratch, "changed")
            facts, before = self._facts(changed, run)
            facts = self._save(facts, folder, "facts")
            sides = [facts.withColumn("sign", F.lit(1)), before.withColumn("sign", F.lit(-1))]
            done = sides[0].unionByName(sides[1]).where("live and status = 'completed'")
            self._save(added_up("order_date", "channel")(done.select(
                "order_date", "channel", F.col("sign").cast("bigint").alias("orders"), (F.col("revenue") * F.col("sign")).cast(EXACT).alias("revenue"))),
                folder, "revenue")
            people = _images(changed, "customers", ["region", "acquisition_channel"])
            self._save(added_up("region", "acquisition_channel")(
                people.select("region", "acquisition_channel", F.col("sign").cast("bigint").alias("customers"))), folder, "customers")

    def _changed(self, newest: DataFrame, run: int) -> DataFrame:
        """Changes newer than what was known, with the row before and after (null where there is none)."""
        keys = ["table_name", "pk_value"]
        known = self.state(run).join(newest.select(*keys), keys, "left_semi").select(
            *keys, F.struct("ts_ms", "seq").alias("old_version"), F.when(F.col("op") != "d", F.col("after")).alias("old"))
        version = F.struct("ts_ms", "seq")
        return newest.join(known, keys, "left").where(F.col("old_version").isNull() | (version > F.col("old_version"))).select(
            *keys, "old", F.when(F.col("op") != "d", F.col("after")).alias("new"))

    def _facts(self, changed: DataFrame, run: int) -> tuple[DataFrame, DataFrame]:
        """The touched orders' facts after the batch, and before it."""
        items = _images(changed, "order_items", ["order_id", "quantity", "unit_price", "discount"]).where("order_id is not null")
        revenue = line_revenue_double(F.col("quantity"), F.col("unit_price"), F.col("discount"))
        items = items.groupBy("order_id").agg(
            exact_sum(F.coalesce(revenue, F.lit(0.0)).cast(EXACT) * F.col("sign")).alias("d_revenue"),
            F.sum(F.coalesce("quantity", F.lit(0)) * F.col("sign")).alias("d_quantity"), F.sum("sign").alias("d_lines"))
        orders = changed.where("table_name = 'orders'").select(
            F.col("pk_value").alias("order_id"), F.lit(True).alias("touched"), SPECS["orders"].decode(F.col("new")).alias("row"),
            F.col("new").isNotNull().alias("exists"))
        touched = orders.join(items, "order_id", "full_outer").checkpoint()
        before = newest_per_key(self.committed("facts", run).join(touched.select("order_id"), "order_id", "left_semi"), ["order_id"], ["run"])

        def now(name: str) -> Column:
            return F.when(F.col("touched"), F.col(f"row.{name}")).otherwise(F.col(f"b.{name}")).alias(name)

        def total(name: str) -> Column:
            parts = [F.coalesce(c, F.lit(0)) for c in (f"b.{name}", f"d_{name}")]
            return (parts[0] + parts[1]).cast(EXACT if name == "revenue" else "bigint").alias(name)

        after = touched.join(before.alias("b"), "order_id", "left").select(
            "order_id", F.when(F.col("touched"), F.col("exists")).otherwise(F.coalesce("b.live", F.lit(False))).alias("live"),
            *map(now, ORDER), *map(total, LINES), F.lit(run).alias("run"))
        return after, before

    def order_facts(self) -> DataFrame:
        """One row per live order, with the attributes of its live customer."""
        facts = newest_per_key(self.committed("facts"), ["order_id"], ["run"]).where("live")
        customers = typed_rows(self.live(), "customers").select(
            "customer_id", F.col("region").alias("customer_region"), F.col("acquisition_channel").alias("customer_acquisition_channel"))
        return facts.join(customers, "customer_id", "left").select(
            *FACT_COLUMNS[:-3], to_double(F.col("revenue")).alias("order_revenue"), F.col("quantity").alias("total_quantity"),
            F.col("lines").alias("line_item_count"))

    def revenue_by_channel(self) -> DataFrame:
        """Daily completed orders, revenue and average order value by order channel."""
        total = added_up("order_date", "channel")(self.committed("revenue")).where("orders > 0")
        return total.select("order_date", "channel", F.col("orders").alias("order_count"), to_double(F.col("revenue")).alias("total_revenue"),
                            to_double(F.round(F.col("revenue") / F.col("orders"), 2)).alias("avg_order_value"))

    def customers_by_region(self) -> DataFrame:
        total = added_up("region", "acquisition_channel")(self.committed("customers"))
        return total.withColumnRenamed("customers", "customer_count")

    def publish(self, out_dir: str) -> str:
        """Write the order fact and the four marts as a new version of `out_dir`."""
        versions = Versions(self.spark, out_dir)
        out, live = versions.begin(), self.live()
        save_table(self.order_facts(), out, "fct_cdc_orders")
        save_table(self.revenue_by_channel(), out, "mart_revenue_by_channel")
        save_table(self.customers_by_region(), out, "mart_customers_by_region")
        save_table(inventory_current_from(typed_rows(live, "inventory")), out, "mart_inventory_current")
        save_table(data_freshness(self.spark, "", live), out, "mart_data_freshness")
        versions.commit(out)
        return out


def _images(changed: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """The rows that a table's changes take back (sign -1) and bring (sign 1)."""
    rows = changed.where(F.col("table_name") == table).select(F.explode(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("old").alias("image")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("image")))).alias("side"))
    rows = rows.where("side.image is not null").select("side.sign", F.explode(F.array(SPECS[table].decode(F.col("side.image")))).alias("row"))
    return rows.select("sign", *[f"row.{c}" for c in columns])


def stream_marts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the landed changes as a stream that keeps the marts current, write them and return the revenue mart.

    Called again with the same `out_dir`, it goes on where it stopped.
    """
    out = out_dir or new_work_dir(spark, "stream-marts")
    loader = drained(spark, root, out, MartStore)
    return spark.read.parquet(f"{loader.store.publish(f'{out}/marts')}/mart_revenue_by_channel")
