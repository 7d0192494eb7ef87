"""Jobs over the logical change log (`change_events`) and change-log building.

The logical log carries full rows on insert, only the changed columns on
update (explicit nulls allowed) and nothing on delete. Replay is expressed
as set operations instead of a per-event loop: the last insert-or-delete of
a key decides whether it exists, and each column takes the last value
written at or after that insert.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.json_text import json_map
from shopflow.operators.rewrites import picked
from shopflow.operators.windows import next_in_order
from shopflow.sources.tables import read_table

MAP = "map<string,string>"


def key_value(pk: Column) -> Column:
    """The key inside a pk JSON object such as {"order_id": 7}."""
    return F.map_values(F.from_json(pk, MAP))[0].try_cast("bigint")


def distinct_events(spark: SparkSession, root: str) -> DataFrame:
    """Change events with exact repeats removed (copies share their seq)."""
    ev = read_table(spark, root, "change_events").dropDuplicates(["seq"])
    return ev.withColumn("pk_value", key_value(F.col("pk")))


def replay_events(events: DataFrame) -> DataFrame:
    """Current rows after applying inserts, partial updates and deletes in order."""
    pos = F.struct("event_ts", "seq")
    keys = ["table_name", "pk_value"]
    ev = events.filter(F.col("pk_value").isNotNull()).withColumn("_pos", pos)
    resets = (ev.filter(F.col("op").isin("insert", "delete"))
              .groupBy(*keys).agg(F.max_by(F.struct("op", "event_ts", "_pos"), "_pos").alias("r"))
              .filter(F.col("r.op") == "insert")
              .select(*keys, F.col("r.event_ts").alias("created_at"),
                      F.col("r._pos").alias("_from")))
    applied = (ev.filter(F.col("op").isin("insert", "update"))
               .join(resets, keys).filter(F.col("_pos") >= F.col("_from")))
    # Last value of each written column; an event writing nothing keeps a null
    # cell so that it still counts for updated_at.
    cells = (applied.select(*keys, "_pos", "event_ts",
                            F.explode_outer(json_map(F.col("payload"))).alias("c", "v"))
             .groupBy(*keys, "c").agg(F.max_by("v", "_pos").alias("v"),
                                      F.max_by("event_ts", "_pos").alias("_ts"),
                                      F.max("_pos").alias("_p")))
    written = cells.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.when(F.col("c").isNotNull(),
                                                 F.struct("c", "v")))).alias("_w"),
        F.max_by("_ts", "_p").alias("updated_at"))
    # Every column a table's payloads ever name: one short row per table.
    columns = (events.filter(F.col("payload").isNotNull())
               .select("table_name", F.explode(F.map_keys(F.from_json("payload", MAP))).alias("c"))
               .groupBy("table_name").agg(F.array_sort(F.collect_set("c")).alias("_cols")))
    row = F.map_from_entries(F.transform(
        "_cols", lambda c: F.struct(c.alias("c"), F.try_element_at("_w", c).alias("v"))))
    return (written.join(columns, "table_name").join(resets, keys)
            .select("table_name", "pk_value", row.alias("row"), "created_at", "updated_at"))


def apply_partial_changes(spark: SparkSession, root: str) -> DataFrame:
    """Replay the logical change log into the current rows of each table."""
    return replay_events(distinct_events(spark, root))


def change_log_anomalies(spark: SparkSession, root: str, bucket: int = 1_000_000) -> DataFrame:
    """Per table: repeats, keys never inserted, late inserts, same-instant events, seq inversions."""
    raw = read_table(spark, root, "change_events")
    totals = raw.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
    ev = raw.distinct().withColumn("pk_value", key_value(F.col("pk")))
    distinct_n = ev.groupBy("table_name").agg(F.count(F.lit(1)).alias("_distinct"))
    keys = ["table_name", "pk_value"]
    per_key = ev.groupBy(*keys).agg(
        F.count_if(F.col("op") == "insert").alias("_ins"),
        F.count_if(F.col("op").isin("update", "delete")).alias("_other"),
        F.min(F.when(F.col("op") == "update", F.col("event_ts"))).alias("_first_update"))
    never = (per_key.filter((F.col("_ins") == 0) & (F.col("_other") > 0))
             .groupBy("table_name").agg(F.count(F.lit(1)).alias("keys_never_inserted")))
    late = (ev.filter(F.col("op") == "insert").join(per_key, keys)
            .filter(F.col("event_ts") > F.col("_first_update"))
            .groupBy("table_name").agg(F.count(F.lit(1)).alias("late_inserts")))
    same = (ev.groupBy(*keys, "event_ts").agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1).groupBy("table_name")
            .agg(F.sum("_n").cast("bigint").alias("same_instant_events")))
    nxt = next_in_order(ev.select("table_name", "seq", "event_ts"), ["table_name"], "seq",
                        "event_ts", bucket)
    inversions = (nxt.filter(F.col("next_event_ts") < F.col("event_ts"))
                  .groupBy("table_name").agg(F.count(F.lit(1)).alias("seq_inversions")))
    out = totals.join(distinct_n, "table_name", "left")
    for part in (never, late, same, inversions):
        out = out.join(part, "table_name", "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "table_name", "rows", (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
        F.coalesce("keys_never_inserted", z).alias("keys_never_inserted"),
        F.coalesce("late_inserts", z).alias("late_inserts"),
        F.coalesce("same_instant_events", z).alias("same_instant_events"),
        F.coalesce("seq_inversions", z).alias("seq_inversions"))


def slice_change_log(spark: SparkSession, root: str, start: str = "2025-06-01T00:00:00Z",
                     count: int = 500) -> DataFrame:
    """Replay window: events from `start`, the first `count` in (event_ts, seq) order.

    The order-by-limit runs as a distributed top-N; only `count` rows reach
    the final single-partition numbering.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    ev = read_table(spark, root, "change_events").filter(
        F.col("event_ts") >= F.lit(start).cast("timestamp"))
    top = ev.orderBy("event_ts", "seq").limit(count)
    w = Window.orderBy("event_ts", "seq")
    return top.select(F.row_number().over(w).cast("int").alias("position"), "seq", "event_ts",
                      "table_name", "op", "pk", "payload")


# Child tables of the change log and the payload column naming their parent.
PARENTS = [("order_items", "order_id", "orders"), ("returns", "order_id", "orders"),
           ("orders", "customer_id", "customers"), ("sessions", "customer_id", "customers")]


def clamp_after_parent(spark: SparkSession, root: str) -> DataFrame:
    """Child inserts moved to at least one second after their parent's first insert."""
    ev = distinct_events(spark, root).filter(F.col("op") == "insert")
    parent_first = (ev.groupBy(F.col("table_name").alias("parent_table"),
                               F.col("pk_value").alias("parent_id"))
                    .agg(F.min("event_ts").alias("parent_ts")))
    ref = None
    for child, col, parent in PARENTS:
        cond = F.when(F.col("table_name") == child,
                      F.struct(F.lit(parent).alias("t"),
                               F.get_json_object("payload", f"$.{col}").try_cast("bigint").alias("id")))
        ref = cond if ref is None else ref.when(F.col("table_name") == child, F.struct(
            F.lit(parent).alias("t"),
            F.get_json_object("payload", f"$.{col}").try_cast("bigint").alias("id")))
    children = (ev.filter(F.col("table_name").isin(*[c for c, _, _ in PARENTS]))
                .withColumn("_ref", ref))
    j = children.join(parent_first, (F.col("_ref.t") == F.col("parent_table"))
                      & (F.col("_ref.id") == F.col("parent_id")), "left")
    clamped = F.greatest(F.col("event_ts"), F.col("parent_ts") + F.expr("interval 1 second"))
    return j.select("seq", "table_name", "event_ts", clamped.alias("clamped_ts"))


def _dedup_snapshots(inv: DataFrame) -> DataFrame:
    return inv.dropDuplicates(["product_id", "warehouse", "snapshot_date"])


def snapshots_to_changes(spark: SparkSession, root: str) -> DataFrame:
    """Weekly stock snapshots as change events: first per product and warehouse inserts."""
    inv = _dedup_snapshots(read_table(spark, root, "inventory_snapshots"))
    first = inv.groupBy("product_id", "warehouse").agg(F.min("snapshot_date").alias("_first"))
    return inv.join(first, ["product_id", "warehouse"]).select(
        "product_id", "warehouse", "snapshot_date",
        F.when(F.col("snapshot_date") == F.col("_first"), "insert").otherwise("update").alias("op"),
        "quantity_on_hand", "quantity_reserved", "reorder_point")


def snapshot_diff(spark: SparkSession, root: str, old_date: str = "2025-06-02",
                  new_date: str = "2025-06-09") -> DataFrame:
    """Created, deleted and changed product-warehouse rows between two snapshot dates."""
    inv = _dedup_snapshots(read_table(spark, root, "inventory_snapshots"))
    cols = ["quantity_on_hand", "quantity_reserved", "reorder_point"]
    old = inv.filter(F.col("snapshot_date") == F.lit(old_date).cast("date")).select(
        "product_id", "warehouse", *[F.col(c).alias("o_" + c) for c in cols], F.lit(True).alias("_o"))
    new = inv.filter(F.col("snapshot_date") == F.lit(new_date).cast("date")).select(
        "product_id", "warehouse", *[F.col(c).alias("n_" + c) for c in cols], F.lit(True).alias("_n"))
    j = old.join(new, ["product_id", "warehouse"], "full_outer")
    changed = ~(F.col("o_quantity_on_hand").eqNullSafe(F.col("n_quantity_on_hand"))
                & F.col("o_quantity_reserved").eqNullSafe(F.col("n_quantity_reserved"))
                & F.col("o_reorder_point").eqNullSafe(F.col("n_reorder_point")))
    op = (F.when(F.col("_o").isNull(), "c").when(F.col("_n").isNull(), "d")
          .when(changed, "u"))
    return j.withColumn("op", op).filter(F.col("op").isNotNull()).select(
        "product_id", "warehouse", "op",
        F.col("o_quantity_on_hand").alias("old_on_hand"), F.col("n_quantity_on_hand").alias("new_on_hand"),
        F.col("o_quantity_reserved").alias("old_reserved"),
        F.col("n_quantity_reserved").alias("new_reserved"))


def _at_nine(d: Column) -> Column:
    """Domain date at 09:00 UTC."""
    return F.to_timestamp(F.concat(d.cast("string"), F.lit("T09:00:00Z")))


def _lag(key: Column, seed: int, lo: int, hi: int, unit: str) -> Column:
    n = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(hi - lo + 1)) + lo
    return F.make_dt_interval(days=n) if unit == "days" else F.make_dt_interval(mins=n)


def tables_to_change_log(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Derive a replayable logical change log from the snapshot tables.

    Rows are inserted at 09:00 UTC of their own date, 3 % of them 1-10 days
    late, and never before the row they refer to. Later events:

        orders            that didn't end completed were until 1-14 days later
        products          get their discontinued_date on that date
        returns           5 % have their refund lowered after 2-10 days
        marketing_spend   10 % are restated after 3-20 days
        inventory         every snapshot but a stock's first is an update
        sessions, returns 1 % are deleted after 1-30 days

    1 % of the events are delivered twice, under the same `seq`. Replaying the log
    gives back the tables without the deleted rows. Which rows are hit and how
    late follow seeded key hashes. `seq` grows with event time.
    """
    def rows(table: str, pk: str, day: str, parent: DataFrame | None = None, ref: str = "") -> DataFrame:
        df = read_table(spark, root, table)
        df = df.select(*[c for c in df.columns if c not in ("created_at", "updated_at")])
        if pk not in df.columns:
            df = df.withColumn(pk, F.xxhash64("spend_date", "channel"))
        own = _at_nine(F.col(day)) + F.when(picked(F.col(pk), seed + 1, 0.03), _lag(F.col(pk), seed + 2, 1, 10, "days")) \
            .otherwise(F.make_dt_interval())
        if parent is None:
            return df.withColumn("_ts", own)
        return df.join(parent, ref, "left").withColumn(
            "_ts", F.greatest(own, F.col("_parent_ts") + F.expr("interval 1 second"))).drop("_parent_ts")

    def inserted(df: DataFrame, pk: str) -> DataFrame:
        return df.groupBy(pk).agg(F.min("_ts").alias("_parent_ts"))

    def later(key: str, day: str, n: int, share: float, lo: int, hi: int) -> Column:
        """A time lo to hi days after `day` for a share of the keys, else null."""
        return F.when(picked(F.col(key), seed + n, share), _at_nine(F.col(day)) + _lag(F.col(key), seed + n + 1, lo, hi, "days"))

    customers = rows("customers", "customer_id", "signup_date")
    of_customer = inserted(customers, "customer_id")
    orders = rows("shop_orders", "order_id", "order_date", of_customer, "customer_id")
    of_order = inserted(orders, "order_id")
    dates = read_table(spark, root, "shop_orders").groupBy("order_id").agg(F.min("order_date").alias("_day"))
    items = read_table(spark, root, "order_items").join(dates, "order_id", "left").join(of_order, "order_id", "left") \
        .withColumn("_ts", F.greatest(_at_nine(F.col("_day")), F.col("_parent_ts") + F.expr("interval 1 second"))) \
        .drop("_day", "_parent_ts")
    stock = snapshots_to_changes(spark, root).withColumn("inventory_id", F.xxhash64("product_id", "warehouse"))
    measures = ["snapshot_date", "quantity_on_hand", "quantity_reserved", "reorder_point"]

    parts = [
        _events("customers", "customer_id", customers),
        _events("products", "product_id", rows("products", "product_id", "launch_date"),
                _at_nine(F.col("discontinued_date")), {"discontinued_date": F.lit(None)}),
        _events("orders", "order_id", orders,
                F.when(F.col("status") != "completed", _at_nine(F.col("order_date"))
                       + _lag(F.col("order_id"), seed + 3, 1, 14, "days")), {"status": F.lit("completed")}),
        _events("order_items", "order_item_id", items),
        _events("sessions", "session_id", rows("web_sessions", "session_id", "session_date", of_customer, "customer_id"),
                deleted_at=later("session_id", "session_date", 6, 0.01, 1, 30)),
        _events("returns", "return_id", rows("product_returns", "return_id", "return_date", of_order, "order_id"),
                later("return_id", "return_date", 4, 0.05, 2, 10),
                {"refund_amount": F.round(F.col("refund_amount") / 0.9, 2)},
                later("return_id", "return_date", 8, 0.01, 1, 30)),
        _events("marketing_spend", "marketing_spend_id", rows("marketing_spend", "marketing_spend_id", "spend_date"),
                later("marketing_spend_id", "spend_date", 10, 0.10, 3, 20), {"spend": F.round(F.col("spend") * 0.95, 2)}),
        stock.select(_at_nine(F.col("snapshot_date")).alias("event_ts"), F.lit("inventory").alias("table_name"), "op",
                     F.to_json(F.struct("inventory_id")).alias("pk"),
                     F.when(F.col("op") == "insert", _payload(stock, ["inventory_id", "product_id", "warehouse"] + measures))
                     .otherwise(_payload(stock, measures)).alias("payload"), F.col("inventory_id").alias("_k"))]
    ordered = reduce(DataFrame.unionByName, parts).orderBy("event_ts", "table_name", "_k", "op")
    numbered = ordered.withColumn("seq", F.monotonically_increasing_id())
    twice = picked(F.struct("_k", "event_ts"), seed + 12, 0.01)
    return numbered.withColumn("_copy", F.explode(F.when(twice, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1))))) \
        .select("seq", "event_ts", "table_name", "op", "pk", "payload")


def _payload(df: DataFrame, columns: list[str], values: dict[str, Column] | None = None) -> Column:
    """Columns as they travel: dates as days since 1970-01-01, money as numbers, nulls spelt out."""
    types, out = dict(df.dtypes), []
    for c in columns:
        value = (values or {}).get(c, F.col(c)).cast(types[c])
        if types[c] == "date":
            value = F.unix_date(value)
        elif types[c].startswith("decimal"):
            value = value.cast("double")
        out.append(value.alias(c))
    return F.to_json(F.struct(*out), {"ignoreNullFields": "false"})


def _events(table: str, pk: str, df: DataFrame, changed_at: Column | None = None,
            before: dict[str, Column] | None = None, deleted_at: Column | None = None) -> DataFrame:
    """Insert, update and delete of each row. `before` holds what columns were until `changed_at`.

    A row inserted after its own change arrives with the final values; a delete
    always comes last.
    """
    never, before = F.lit(None).cast("timestamp"), before or {}
    df = df.withColumns({"_changed": never if changed_at is None else changed_at,
                         "_deleted": never if deleted_at is None else deleted_at})
    columns = [c for c in df.columns if not c.startswith("_")]
    first = {c: F.when(F.col("_changed") > F.col("_ts"), old).otherwise(F.col(c)) for c, old in before.items()}
    last = F.greatest("_deleted", F.greatest("_ts", "_changed") + F.expr("interval 1 second"))

    def event(ts: Column, op: str, payload: Column) -> Column:
        return F.struct(ts.alias("event_ts"), F.lit(op).alias("op"), payload.alias("payload"))

    events = [event(F.col("_ts"), "insert", _payload(df, columns, first))]
    if before:
        events.append(F.when(F.col("_changed").isNotNull(),
                             event(F.col("_changed"), "update", _payload(df, list(before)))))
    if deleted_at is not None:
        events.append(F.when(F.col("_deleted").isNotNull(), event(last, "delete", F.lit(None).cast("string"))))
    return df.select(F.explode(F.array_compact(F.array(*events))).alias("e"), F.col(pk).alias("_k")).select(
        "e.event_ts", F.lit(table).alias("table_name"), "e.op", F.to_json(F.struct(F.col("_k").alias(pk))).alias("pk"),
        "e.payload", "_k")


# Reference SQL (DuckDB dialect) over a view named change_events.
CHANGE_LOG_ANOMALIES_SQL = """
with raw as (select table_name, count(*) as rows from change_events group by 1),
     d as (select distinct seq, event_ts, table_name, op, pk, payload from change_events),
     k as (select *, cast(json_extract_string(pk, '$.' || json_keys(pk)[1]) as bigint) as pk_value from d),
     dn as (select table_name, count(*) as n from d group by 1),
     per_key as (select table_name, pk_value, count(*) filter (where op = 'insert') as ins,
                        count(*) filter (where op in ('update', 'delete')) as other,
                        min(event_ts) filter (where op = 'update') as first_update
                 from k group by 1, 2),
     never as (select table_name, count(*) as c from per_key where ins = 0 and other > 0 group by 1),
     late as (select k.table_name, count(*) as c from k join per_key p using (table_name, pk_value)
              where k.op = 'insert' and k.event_ts > p.first_update group by 1),
     same as (select table_name, sum(n) as c from (select table_name, pk_value, event_ts, count(*) as n
              from k group by 1, 2, 3 having count(*) > 1) group by 1),
     inv as (select table_name, count(*) as c from (
               select table_name, event_ts,
                      lead(event_ts) over (partition by table_name order by seq) as nxt from k)
             where nxt < event_ts group by 1)
select raw.table_name, raw.rows, raw.rows - dn.n as repeated_rows,
       coalesce(never.c, 0) as keys_never_inserted, coalesce(late.c, 0) as late_inserts,
       cast(coalesce(same.c, 0) as bigint) as same_instant_events, coalesce(inv.c, 0) as seq_inversions
from raw join dn using (table_name) left join never using (table_name)
     left join late using (table_name) left join same using (table_name) left join inv using (table_name)
"""

CLAMP_AFTER_PARENT_SQL = """
with d as (select distinct on (seq) * from change_events),
     ins as (select *, cast(json_extract_string(pk, '$.' || json_keys(pk)[1]) as bigint) as pk_value
             from d where op = 'insert'),
     parent as (select table_name, pk_value, min(event_ts) as ts from ins group by 1, 2),
     child as (select *, case when table_name in ('order_items', 'returns') then 'orders' else 'customers' end as pt,
                      cast(json_extract_string(payload, case when table_name in ('order_items', 'returns')
                           then '$.order_id' else '$.customer_id' end) as bigint) as pid
               from ins where table_name in ('order_items', 'returns', 'orders', 'sessions'))
select c.seq, c.table_name, c.event_ts,
       case when p.ts is null then c.event_ts else greatest(c.event_ts, p.ts + interval 1 second) end as clamped_ts
from child c left join parent p on p.table_name = c.pt and p.pk_value = c.pid
"""

SNAPSHOTS_TO_CHANGES_SQL = """
with d as (select distinct on (product_id, warehouse, snapshot_date) * from inventory_snapshots)
select product_id, warehouse, snapshot_date,
       case when snapshot_date = min(snapshot_date) over (partition by product_id, warehouse)
            then 'insert' else 'update' end as op,
       quantity_on_hand, quantity_reserved, reorder_point
from d
"""

SNAPSHOT_DIFF_SQL = """
with d as (select distinct on (product_id, warehouse, snapshot_date) * from inventory_snapshots),
     o as (select * from d where snapshot_date = date '2025-06-02'),
     n as (select * from d where snapshot_date = date '2025-06-09')
select coalesce(o.product_id, n.product_id) as product_id, coalesce(o.warehouse, n.warehouse) as warehouse,
       case when o.product_id is null then 'c' when n.product_id is null then 'd' else 'u' end as op,
       o.quantity_on_hand as old_on_hand, n.quantity_on_hand as new_on_hand,
       o.quantity_reserved as old_reserved, n.quantity_reserved as new_reserved
from o full join n on o.product_id = n.product_id and o.warehouse = n.warehouse
where o.product_id is null or n.product_id is null
   or o.quantity_on_hand is distinct from n.quantity_on_hand
   or o.quantity_reserved is distinct from n.quantity_reserved
   or o.reorder_point is distinct from n.reorder_point
"""
