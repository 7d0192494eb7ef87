"""Issue-injection jobs: damage a clean shop the way real pipelines do.

Each issue is a function from the shop's tables to a `Damage`: the rewritten
tables and how to count what was changed. A job writes the tables below a folder,
counts from what it wrote, and returns the rewritten rows; `inject_all_issues`
applies all nine, each to the tables that the ones before it left.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import rewrites as rw
from shopflow.session import new_work_dir
from shopflow.sources.tables import read_snapshot_tables, save_table

Tables = dict[str, DataFrame]
#: New and copied order ids: written beside the tables of the shop, not one of them.
COPIES = "_order_copies"


def _rows(df: DataFrame) -> Column:
    """The number of rows, as a scalar subquery."""
    return df.agg(F.count(F.lit(1))).scalar()


@dataclass(frozen=True)
class Damage:
    issue_id: str
    tables: Tables              # the rewritten ones
    rows_changed: Callable[[Tables], Column]    # given the rewritten tables, as they were written
    detail: str

    def report(self, spark: SparkSession, written: Tables) -> DataFrame:
        """One row: issue_id, tables, rows_changed (over all of them) and detail."""
        names = [F.lit(t) for t in self.tables if t != COPIES]
        return spark.range(1).select(F.lit(self.issue_id).alias("issue_id"), F.array(*names).alias("tables"),
                                     self.rows_changed(written).alias("rows_changed"), F.lit(self.detail).alias("detail"))


def _removed(before: Tables) -> Callable[[Tables], Column]:
    """Counts the rows that the rewritten tables lack."""
    return lambda new: reduce(Column.__add__, [_rows(before[name]) - _rows(df) for name, df in new.items()])


def missing_attribution(t: Tables, seed: int = 42) -> Damage:
    c, o = rw.null_attribution(t["customers"], t["shop_orders"], seed)

    def missing(tables: Tables) -> Column:
        return _rows(tables["customers"].filter("acquisition_channel is null")) + _rows(tables["shop_orders"].filter("channel is null"))

    return Damage("missing_attribution", {"customers": c, "shop_orders": o}, lambda new: missing(new) - missing(t),
                  "about 10 % of acquisition_channel and order channel set to null")


def truncated_marketing_history(t: Tables, end: str = "2025-12-31") -> Damage:
    kept = rw.truncate_history(t["marketing_spend"], end)
    return Damage("truncated_marketing_history", {"marketing_spend": kept}, _removed(t),
                  f"rows before {end} minus 240 days removed")


def late_arriving_orders(t: Tables, end: str = "2025-12-31", seed: int = 42) -> Damage:
    orders, items, _ = rw.thin_recent_orders(t["shop_orders"], t["order_items"], end, seed=seed)
    return Damage("late_arriving_orders", {"shop_orders": orders, "order_items": items}, _removed(t),
                  "about 70 % of the last 14 days' orders and their lines removed")


def duplicate_orders(t: Tables, seed: int = 42) -> Damage:
    orders, items, copies = rw.duplicate_orders(t["shop_orders"], t["order_items"], seed=seed)
    return Damage("duplicate_orders", {"shop_orders": orders, "order_items": items, COPIES: copies},
                  lambda new: _rows(new[COPIES]),
                  "about 2 % of orders copied with their lines under new ids; rows_changed counts orders")


def category_schema_drift(t: Tables, label: str = "Electronics", new_label: str = "Electronics & Gadgets",
                          cutoff: str = "2024-12-31") -> Damage:
    renamed, is_new = rw.rename_category(t["products"], label, new_label, cutoff), F.col("category") == new_label
    return Damage("category_schema_drift", {"products": renamed},
                  lambda new: _rows(new["products"].filter(is_new)) - _rows(t["products"].filter(is_new)),
                  f"{label} relabelled {new_label} for products launched after {cutoff}")


def currency_ambiguity(t: Tables) -> Damage:
    scaled, hit = rw.scale_region_prices(t["order_items"], t["shop_orders"], t["customers"])
    return Damage("currency_ambiguity", {"order_items": scaled},
                  lambda new: _rows(new["order_items"].join(hit, "order_id", "left_semi")), "EU customers' unit prices scaled by 0.91")


def session_sampling(t: Tables, end: str = "2025-12-31", seed: int = 42) -> Damage:
    kept = rw.sample_recent_sessions(t["web_sessions"], end, seed=seed)
    return Damage("session_sampling", {"web_sessions": kept}, _removed(t),
                  "only about 20 % of the last 90 days' sessions kept")


def orphaned_references(t: Tables, seed: int = 42) -> Damage:
    items, orders = rw.orphan_references(t["order_items"], t["products"], t["shop_orders"], t["customers"], seed=seed)

    def orphans(children: DataFrame, parent: str, key: str) -> Column:
        return _rows(children.filter(F.col(key).isNotNull()).join(t[parent], key, "left_anti"))

    def dangling(tables: Tables) -> Column:
        return orphans(tables["order_items"], "products", "product_id") + orphans(tables["shop_orders"], "customers", "customer_id")

    return Damage("orphaned_references", {"order_items": items, "shop_orders": orders}, lambda new: dangling(new) - dangling(t),
                  "about 1 % of product and customer references point at missing ids")


def incomplete_inventory_snapshots(t: Tables, warehouse: str = "DC-EU", start: str = "2024-06-29") -> Damage:
    kept = rw.drop_warehouse_window(t["inventory_snapshots"], warehouse, start)
    return Damage("incomplete_inventory_snapshots", {"inventory_snapshots": kept}, _removed(t),
                  f"{warehouse} snapshots removed for 120 days from {start}")


def _write_reports(spark: SparkSession, reports: list[DataFrame], out: str) -> DataFrame:
    report = reduce(DataFrame.unionByName, reports)
    report.coalesce(1).write.json(f"{out}/_issues")
    return spark.read.schema(report.schema).json(f"{out}/_issues")


def _inject(spark: SparkSession, damage: Damage, out_dir: str | None) -> Tables:
    """Write the rewritten tables and the report, and read the tables back."""
    out = out_dir or new_work_dir(spark, "issues")
    written = {name: save_table(df, out, f"{name}.parquet") for name, df in damage.tables.items()}
    _write_reports(spark, [damage.report(spark, written)], out)
    return written


def inject_null_attribution(spark: SparkSession, root: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Customers with about a tenth of acquisition channels nulled (orders alike)."""
    written = _inject(spark, missing_attribution(read_snapshot_tables(spark, root), seed), out_dir)
    return written["customers"].select("customer_id", "signup_date", "region", "acquisition_channel", "email_domain")


def truncate_marketing_history(spark: SparkSession, root: str, end: str = "2025-12-31",
                               out_dir: str | None = None) -> DataFrame:
    """Marketing spend without history before end − 240 days."""
    written = _inject(spark, truncated_marketing_history(read_snapshot_tables(spark, root), end), out_dir)
    return written["marketing_spend"].select("spend_date", "channel", "spend", "impressions", "clicks")


def thin_recent_orders(spark: SparkSession, root: str, end: str = "2025-12-31", seed: int = 42,
                       out_dir: str | None = None) -> DataFrame:
    """Orders kept after dropping about 70 % of the last fourteen days' orders."""
    written = _inject(spark, late_arriving_orders(read_snapshot_tables(spark, root), end, seed), out_dir)
    return written["shop_orders"].select("order_id", "customer_id", "order_date", "status", "channel", "promo_code")


def duplicate_some_orders(spark: SparkSession, root: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Copies made of about 2 % of orders: new id and the id it copies."""
    written = _inject(spark, duplicate_orders(read_snapshot_tables(spark, root), seed), out_dir)
    return written[COPIES].select("new_order_id", "source_order_id")


def rename_category_after_cutoff(spark: SparkSession, root: str, label: str = "Electronics",
                                 new_label: str = "Electronics & Gadgets", cutoff: str = "2024-12-31",
                                 out_dir: str | None = None) -> DataFrame:
    """Products of one category under a new label if launched after a date."""
    damage = category_schema_drift(read_snapshot_tables(spark, root), label, new_label, cutoff)
    return _inject(spark, damage, out_dir)["products"].select("product_id", "category", "launch_date")


def scale_eu_prices(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Order lines with EU customers' unit prices scaled by 0.91."""
    written = _inject(spark, currency_ambiguity(read_snapshot_tables(spark, root)), out_dir)
    return written["order_items"].select("order_item_id", "order_id", "unit_price", "discount")


def sample_recent_sessions(spark: SparkSession, root: str, end: str = "2025-12-31", seed: int = 42,
                           out_dir: str | None = None) -> DataFrame:
    """Sessions with about a fifth of the last 90 days' kept."""
    written = _inject(spark, session_sampling(read_snapshot_tables(spark, root), end, seed), out_dir)
    return written["web_sessions"].select("session_id", "customer_id", "session_date", "channel", "device")


def orphan_some_references(spark: SparkSession, root: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Order lines with about 1 % of product ids pointing nowhere (customers of orders alike)."""
    written = _inject(spark, orphaned_references(read_snapshot_tables(spark, root), seed), out_dir)
    return written["order_items"].select("order_item_id", "order_id", "product_id")


def drop_warehouse_snapshots(spark: SparkSession, root: str, warehouse: str = "DC-EU", start: str = "2024-06-29",
                             out_dir: str | None = None) -> DataFrame:
    """Stock snapshots without 120 days of one warehouse."""
    damage = incomplete_inventory_snapshots(read_snapshot_tables(spark, root), warehouse, start)
    return _inject(spark, damage, out_dir)["inventory_snapshots"].select(
        "product_id", "warehouse", "snapshot_date", "quantity_on_hand", "quantity_reserved", "reorder_point")


def inject_all_issues(spark: SparkSession, root: str, out_dir: str | None = None, seed: int = 42,
                      end: str = "2025-12-31") -> DataFrame:
    """Damage the shop with all nine issues; writes all tables and returns the issue report.

    Every issue's tables are written before the next one reads them, the final ones
    below `out_dir` and those in between in a folder of their own.
    """
    out, between = out_dir or new_work_dir(spark, "issues"), new_work_dir(spark, "issue-steps")
    tables, reports = read_snapshot_tables(spark, root), []
    issues = [lambda t: missing_attribution(t, seed), lambda t: truncated_marketing_history(t, end),
              lambda t: late_arriving_orders(t, end, seed), lambda t: duplicate_orders(t, seed),
              category_schema_drift, currency_ambiguity, lambda t: session_sampling(t, end, seed),
              lambda t: orphaned_references(t, seed), incomplete_inventory_snapshots]
    last = {name: i for i, issue in enumerate(issues) for name in issue(tables).tables}
    for name in tables.keys() - last.keys():
        save_table(tables[name], out, f"{name}.parquet")
    for i, issue in enumerate(issues):
        damage = issue(tables)
        written = {name: save_table(df, out if last[name] == i else f"{between}/{i}", f"{name}.parquet")
                   for name, df in damage.tables.items()}
        reports.append(damage.report(spark, written))
        tables |= written
    return _write_reports(spark, reports, out)


# Reference SQL (DuckDB dialect) for the deterministic rewrites.
TRUNCATE_MARKETING_HISTORY_SQL = """
select spend_date, channel, spend, impressions, clicks from marketing_spend
where spend_date >= date '2025-12-31' - interval 240 day
"""

RENAME_CATEGORY_AFTER_CUTOFF_SQL = """
select product_id,
       case when category = 'Electronics' and launch_date > date '2024-12-31'
            then 'Electronics & Gadgets' else category end as category,
       launch_date
from products
"""

SCALE_EU_PRICES_SQL = """
select i.order_item_id, i.order_id,
       case when i.order_id in (select o.order_id from shop_orders o join customers c
                                on o.customer_id = c.customer_id where c.region = 'EU')
            then cast(round(i.unit_price * 0.91, 2) as decimal(10,2)) else i.unit_price end as unit_price,
       i.discount
from order_items i
"""

DROP_WAREHOUSE_SNAPSHOTS_SQL = """
select product_id, warehouse, snapshot_date, quantity_on_hand, quantity_reserved, reorder_point
from inventory_snapshots
where not (warehouse = 'DC-EU' and snapshot_date between date '2024-06-29' and date '2024-06-29' + interval 120 day)
"""
