"""Weekly stock snapshots rebuilt from the inventory changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.specs import SPECS
from shopflow.functions.timeparts import utc_date_of_millis
from shopflow.plans.current_state import LANDED_CHANGES_CTE_SQL, write_classified
from shopflow.sources.tables import save_table
from shopflow.sources.versions import result_versions


def changes_to_snapshots(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write what was in stock at the end of every Monday, from the first change to the last.

    A row keeps its last state over weeks without changes and is absent while it is
    deleted; keys of the same product and warehouse stay apart. A rerun with the same
    `out_dir` takes the place of the result before; lines that can't be read are in its
    `_skipped`.
    """
    versions = result_versions(spark, out_dir, "stock-snapshots")
    out = versions.begin()
    changes, _ = write_classified(spark, root, out, ["inventory"])
    dated = changes.where("ts_ms is not null").withColumn("day", utc_date_of_millis(F.col("ts_ms")))
    last_monday = F.date_sub(F.next_day(dated.agg(F.max("day")).scalar(), "Mon"), 7)
    # One state per key and week goes on: the newest by the Monday that first shows it.
    weekly = dated.groupBy("pk_value", F.next_day(F.date_sub("day", 1), "Mon").alias("monday")).agg(
        F.max(F.struct("ts_ms", "seq", "op", "after")).alias("c"))
    following = F.lead("monday").over(Window.partitionBy("pk_value").orderBy("monday"))
    held = weekly.withColumn("until", F.coalesce(F.date_sub(following, 7), last_monday)).where("c.op <> 'd' and monday <= until")
    rows = held.select("pk_value", "monday", "until", F.explode(F.array(SPECS["inventory"].decode(F.col("c.after")))).alias("row"))
    snapshots = save_table(rows.select(
        F.col("pk_value").alias("inventory_id"), F.explode(F.sequence("monday", "until", F.expr("interval 7 days"))).alias("snapshot_date"),
        "row.product_id", "row.warehouse", "row.quantity_on_hand", "row.quantity_reserved", "row.reorder_point"), out, "inventory_snapshots")
    versions.commit(out)
    return snapshots


CHANGES_TO_SNAPSHOTS_SQL = LANDED_CHANGES_CTE_SQL + """
, stock as (
  select *, cast(make_timestamp(ts_ms * 1000) as date) as day from keyed where table_name = 'inventory' and ts_ms is not null
), mondays as (
  select cast(d as date) as snapshot_date
  from (select unnest(generate_series(min(day)::timestamp, max(day)::timestamp, interval 1 day)) as d from stock) where isodow(d) = 1
), states as (
  select pk_value, snapshot_date, arg_max((op, after), (ts_ms, coalesce(seq, -1))) as s
  from mondays join stock on day <= snapshot_date group by all
)
select pk_value as inventory_id, snapshot_date,
       cast(json_extract_string(s[2], '$.product_id') as bigint) as product_id, json_extract_string(s[2], '$.warehouse') as warehouse,
       cast(json_extract_string(s[2], '$.quantity_on_hand') as integer) as quantity_on_hand,
       cast(json_extract_string(s[2], '$.quantity_reserved') as integer) as quantity_reserved,
       cast(json_extract_string(s[2], '$.reorder_point') as integer) as reorder_point
from states where s[1] <> 'd'
"""
