"""Full-rescan jobs over the change landing zone.

`change_state` is the core: every usable change of the landing zone squashed
to the newest version per (table_name, pk_value). Live keys are those whose
newest change is not a delete; `live_table` decodes one table's live rows.
Repeated deliveries of one change collapse in the squash, and a late object
in an old dt folder competes by version like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.specs import SPECS, TABLE_ORDER
from shopflow.functions.timeparts import utc_date, utc_date_of_millis
from shopflow.operators.squash import live_keys, newest_per_key, typed_rows
from shopflow.session import new_work_dir
from shopflow.sources.landing import (classify_lines, dt_of_key, landed_changes, parsed_lines, quarantine_reason,
                                      read_landed, table_of_key, usable_changes)
from shopflow.sources.tables import save_table
from shopflow.sources.versions import read_written, result_versions


def change_state(spark: SparkSession, root: str, tables: list[str] | None = None,
                 landed_before=None) -> DataFrame:
    """Newest change per key, deletes included (they block older upserts)."""
    return newest_per_key(landed_changes(spark, root, tables, landed_before))


def live_state(spark: SparkSession, root: str, tables: list[str] | None = None,
               landed_before=None) -> DataFrame:
    return live_keys(change_state(spark, root, tables, landed_before))


def live_table(spark: SparkSession, root: str, table: str, landed_before=None) -> DataFrame:
    """Typed current rows of one table."""
    return typed_rows(live_state(spark, root, [table], landed_before), table)


def write_classified(spark: SparkSession, root: str, out: str, tables: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse each landed line once; returns the usable changes and, written as `_skipped`, the other lines.

    `_skip_counts` has how many were skipped per topic and reason, tombstones and
    other topics included.
    """
    classified = save_table(parsed_lines(read_landed(spark, root, tables)), out, "_classified")
    skipped = save_table(skipped_lines(classified), out, "_skipped")
    save_table(skipped.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("line_count")), out, "_skip_counts")
    return usable_changes(classified).select("table_name", "pk_value", "op", "ts_ms", "seq", "after"), skipped


def refresh_current_state(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Write the squashed state, the eight typed tables and what was skipped below `out`.

    `_state` holds the newest change per key, deletes included.
    """
    changes, _ = write_classified(spark, root, out)
    # A folder per table, so each of the typed tables reads only its own rows.
    state = save_table(newest_per_key(changes).hint("rebalance", "table_name"), out, "_state", partition_by=("table_name",))
    live = live_keys(state)
    return {t: save_table(typed_rows(live, t), out, t) for t in TABLE_ORDER} | {"_state": state}


def squash_current_state(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild and write all eight tables; returns the live keys with the version of their newest change.

    A rerun with the same `out_dir` takes the place of the result before.
    """
    versions = result_versions(spark, out_dir, "current-state")
    out = versions.begin()
    written = refresh_current_state(spark, root, out)
    versions.commit(out)
    return live_keys(written["_state"]).select(
        "table_name", "pk_value", "op", F.col("ts_ms").alias("source_ts_ms"), F.col("seq").alias("source_seq"))


def write_current_table(spark: SparkSession, root: str, table: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild one table from its topic and write it below `out_dir`, beside the lines that were skipped."""
    versions = result_versions(spark, out_dir, f"current-{table}")
    out = versions.begin()
    changes, _ = write_classified(spark, root, out, [table])
    rows = save_table(typed_rows(live_keys(newest_per_key(changes)), table), out, table)
    versions.commit(out)
    return rows


def current_customers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return write_current_table(spark, root, "customers", out_dir)


def current_products(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return write_current_table(spark, root, "products", out_dir)


def current_orders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return write_current_table(spark, root, "orders", out_dir)


def current_order_items(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return write_current_table(spark, root, "order_items", out_dir)


def current_marketing_spend(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return write_current_table(spark, root, "marketing_spend", out_dir)


def current_sessions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return write_current_table(spark, root, "sessions", out_dir)


def current_returns(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return write_current_table(spark, root, "returns", out_dir)


def current_inventory(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return write_current_table(spark, root, "inventory", out_dir)


def quarantined_lines(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    """Lines a loader must skip, with the reason and the raw text."""
    lines = read_landed(spark, root) if lines is None else lines
    return (classify_lines(lines)
            .withColumn("reason", quarantine_reason())
            .filter(F.col("reason").isNotNull())
            .select("object_key", "line_no", "reason", "line"))


def skipped_lines(classified: DataFrame) -> DataFrame:
    """Classified lines that no loader applies: bad ones and tombstones."""
    reason = F.coalesce(quarantine_reason(), F.when(F.col("kind") == "tombstone", "tombstone"))
    return (classified.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("table_name", "object_key", "line_no", "reason", "line", "landed_at"))


def quarantine_bad_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every line that cannot be applied with its raw text: blank, malformed, unknown_table, no_key."""
    out = out_dir or new_work_dir(spark, "quarantine")
    return save_table(quarantined_lines(spark, root), out, "_quarantine").select("object_key", "line_no", "reason")


def op_counts(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines per table and op, tombstones included, repeats counted."""
    c = classify_lines(read_landed(spark, root, list(SPECS)))
    return (c.filter(F.col("known") & F.col("kind").isin("change", "tombstone"))
            .select("table_name",
                    F.when(F.col("kind") == "tombstone", F.lit("tombstone"))
                    .otherwise(F.col("op")).alias("op"))
            .groupBy("table_name", "op").agg(F.count(F.lit(1)).alias("line_count")))


def landed_object_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed object: table, folder date, landing time, line kinds, days late."""
    c = classify_lines(read_landed(spark, root))
    summary = c.groupBy("object_key").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("kind") == "change").alias("change_count"),
        F.count_if(F.col("kind") == "tombstone").alias("tombstone_count"),
        F.count_if(~F.col("kind").isin("change", "tombstone")).alias("bad_count"))
    return summary.select(
        "object_key",
        table_of_key(F.col("object_key")).alias("table_name"),
        dt_of_key(F.col("object_key")).alias("dt"),
        "landed_at", "line_count", "change_count", "tombstone_count", "bad_count",
        F.datediff(utc_date(F.col("landed_at")), dt_of_key(F.col("object_key")))
        .cast("int").alias("late_days"))


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Live order lines whose order is still live: deleting an order removes its lines."""
    items = live_table(spark, root, "order_items").select("order_item_id", "order_id")
    orders = live_state(spark, root, ["orders"]).select(F.col("pk_value").alias("order_id"))
    return items.join(orders, "order_id", "left_semi").select("order_item_id", "order_id")


def data_freshness(spark: SparkSession, root: str, state: DataFrame | None = None) -> DataFrame:
    """Per table of the feed: live rows and newest created_at / updated_at.

    One pass over the live state of all tables; the audit columns are read
    straight from each after-image, so no per-table decode is needed.
    """
    live = live_state(spark, root) if state is None else state
    agg = (live.select(
        "table_name",
        F.try_to_timestamp(F.get_json_object("after", "$.created_at")).alias("created_at"),
        F.try_to_timestamp(F.get_json_object("after", "$.updated_at")).alias("updated_at"))
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("row_count"),
             F.max("created_at").alias("max_created_at"),
             F.max("updated_at").alias("max_updated_at")))
    names = spark.createDataFrame([(t,) for t in TABLE_ORDER], "table_name string")
    return (names.join(F.broadcast(agg), "table_name", "left")
            .select("table_name",
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                    "max_created_at", "max_updated_at"))


def mart_data_freshness(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write live rows and newest created_at / updated_at of each table."""
    return save_table(data_freshness(spark, root), out_dir or new_work_dir(spark, "marts"), "mart_data_freshness")


def freshness_report(spark: SparkSession, root: str, now=None, marts_dir: str | None = None) -> DataFrame:
    """Newest update per table and overall, its age at `now` and a stale flag (> 600 s).

    With the folder of a refresh, the report is about the marts written there
    and has one more column, marts_refreshed_at.
    """
    if marts_dir:
        mart = read_written(spark, marts_dir, "mart_data_freshness")
        fresh = mart.filter("row_count > 0").select("table_name", "max_updated_at")
    else:
        fresh = data_freshness(spark, root).filter("row_count > 0").select("table_name", "max_updated_at")
    overall = fresh.agg(F.max("max_updated_at").alias("max_updated_at")) \
        .select(F.lit("all").alias("table_name"), "max_updated_at")
    now_col = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    lag = (F.unix_micros(now_col) - F.unix_micros(F.col("max_updated_at"))) / F.lit(1e6)
    report = (fresh.unionByName(overall)
              .filter(F.col("max_updated_at").isNotNull() | (F.col("table_name") != "all"))
              .select("table_name", "max_updated_at", lag.alias("lag_seconds"),
                      (lag > 600).alias("stale")))
    if marts_dir:
        refreshed = read_written(spark, marts_dir, "_refresh").agg(F.max("refreshed_at")).scalar()
        report = report.withColumn("marts_refreshed_at", refreshed)
    return report


def distinct_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change once, with its event date and the first object key that brought it."""
    return (landed_changes(spark, root).groupBy("table_name", "pk_value", "ts_ms", "seq")
            .agg(F.min(F.struct("object_key", "op", "before", "after")).alias("c"))
            .select("table_name", utc_date_of_millis(F.col("ts_ms")).alias("dt"), "pk_value", "c.op", "ts_ms", "seq",
                    "c.before", "c.after", "c.object_key"))


def write_change_archive(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Re-file each distinct change under <out>/changes/table_name=<t>/dt=<event date>/.

    The same input always gives the same rows in the same folders, and a rerun
    takes the place of the archive before. A busy day is written by several tasks. Returns change counts per folder, read back
    from what was written.
    """
    versions = result_versions(spark, out_dir, "change-archive")
    out = versions.begin()
    filed = distinct_changes(spark, root).hint("rebalance", "table_name", "dt")
    written = save_table(filed, out, "changes", ("table_name", "dt"))
    versions.commit(out)
    return written.groupBy("table_name", "dt").agg(F.count(F.lit(1)).alias("change_count"))


# Reference SQL (DuckDB dialect) for the rescan, over a view named landed_changes.
# It states the same rules independently: route by object key, parse each line,
# keep c/u/r/d changes of the eight tables with a key, newest by (ts_ms, seq).
LANDED_CHANGES_CTE_SQL = r"""
with routed as (
  select object_key, line_no, line, landed_at,
         regexp_extract(object_key, 'oltp\.shop\.([^/]*)/', 1) as table_name,
         case when json_valid(line) and json_type(line) = 'OBJECT' then line end as doc
  from landed_changes
), pks(t, pk) as (
  values ('customers', 'customer_id'), ('products', 'product_id'), ('orders', 'order_id'),
         ('order_items', 'order_item_id'), ('marketing_spend', 'marketing_spend_id'),
         ('sessions', 'session_id'), ('returns', 'return_id'), ('inventory', 'inventory_id')
), changes as (
  select r.table_name, r.object_key, r.landed_at,
         json_extract_string(r.doc, '$.value.op') as op,
         try_cast(json_extract_string(r.doc, '$.value.source.ts_ms') as bigint) as ts_ms,
         try_cast(json_extract_string(r.doc, '$.value.source.seq') as bigint) as seq,
         json_extract(r.doc, '$.value.after') as after,
         try_cast(json_extract_string(r.doc,
             case when json_extract_string(r.doc, '$.value.op') = 'd'
                  then '$.value.before.' || p.pk else '$.value.after.' || p.pk end) as bigint) as pk_value
  from routed r join pks p on r.table_name = p.t
  where r.doc is not null and json_extract_string(r.doc, '$.value.op') in ('c', 'u', 'r', 'd')
), keyed as (
  select * from changes where pk_value is not null
), newest as (
  select * from (
    select *, row_number() over (partition by table_name, pk_value
                                 order by ts_ms desc nulls last, seq desc nulls last) as rn
    from keyed) where rn = 1
), live as (
  select * from newest where op <> 'd'
)
"""

SQUASH_CURRENT_STATE_SQL = LANDED_CHANGES_CTE_SQL + """
select table_name, pk_value, op, ts_ms as source_ts_ms, seq as source_seq from live
"""


def _typed_select_sql(table: str) -> str:
    spec = SPECS[table]
    cols = []
    for c in spec.columns:
        text = f"json_extract_string(after, '$.{c.name}')"
        if c.name == spec.pk:
            cols.append(f"pk_value as {c.name}")
        elif c.kind == "date":
            cols.append(f"cast(date '1970-01-01' + cast({text} as integer) as date) as {c.name}")
        elif c.kind == "ts":
            cols.append(f"cast(replace({text}, 'Z', '') as timestamp) as {c.name}")
        elif c.type == "string":
            cols.append(f"{text} as {c.name}")
        else:
            duck = {"bigint": "bigint", "int": "integer", "double": "double"}[c.type]
            cols.append(f"cast({text} as {duck}) as {c.name}")
    return (LANDED_CHANGES_CTE_SQL + "select " + ", ".join(cols)
            + f" from live where table_name = '{table}'")


CURRENT_CUSTOMERS_SQL = _typed_select_sql("customers")
CURRENT_PRODUCTS_SQL = _typed_select_sql("products")
CURRENT_ORDERS_SQL = _typed_select_sql("orders")
CURRENT_ORDER_ITEMS_SQL = _typed_select_sql("order_items")
CURRENT_MARKETING_SPEND_SQL = _typed_select_sql("marketing_spend")
CURRENT_SESSIONS_SQL = _typed_select_sql("sessions")
CURRENT_RETURNS_SQL = _typed_select_sql("returns")
CURRENT_INVENTORY_SQL = _typed_select_sql("inventory")

CASCADE_DELETE_SQL = LANDED_CHANGES_CTE_SQL + """
select i.pk_value as order_item_id, cast(json_extract_string(i.after, '$.order_id') as bigint) as order_id
from live i
where i.table_name = 'order_items'
  and cast(json_extract_string(i.after, '$.order_id') as bigint) in
      (select pk_value from live where table_name = 'orders')
"""

OP_COUNTS_SQL = r"""
with routed as (
  select regexp_extract(object_key, 'oltp\.shop\.([^/]*)/', 1) as table_name,
         case when json_valid(line) and json_type(line) = 'OBJECT' then line end as doc
  from landed_changes
)
select table_name,
       case when json_type(doc, '$.value') = 'NULL' then 'tombstone'
            else json_extract_string(doc, '$.value.op') end as op,
       count(*) as line_count
from routed
where table_name in ('customers', 'products', 'orders', 'order_items', 'marketing_spend',
                     'sessions', 'returns', 'inventory')
  and doc is not null
  and (json_type(doc, '$.value') = 'NULL'
       or json_extract_string(doc, '$.value.op') in ('c', 'u', 'r', 'd'))
group by all
"""
