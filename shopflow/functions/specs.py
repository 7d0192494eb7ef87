"""Table specifications shared by the batch, incremental and streaming loaders.

Each source table of the change feed has one id column and a fixed list of
columns. On the wire, dates travel as days since 1970-01-01, timestamps as
ISO-8601 text ending in Z and money as JSON numbers; `kind` says which decode
a column needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Topic prefix of landed objects: oltp.shop.<table>/dt=YYYY-MM-DD/<part>-<offset>.jsonl
TOPIC_PREFIX = "oltp.shop."


@dataclass(frozen=True)
class Col:
    name: str
    type: str          # Spark SQL type of the decoded column
    kind: str = "plain"  # plain | date (epoch days) | ts (ISO text)


@dataclass(frozen=True)
class TableSpec:
    name: str
    pk: str
    columns: tuple[Col, ...]

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def wire_schema(self) -> T.StructType:
        """Schema used to parse an after-image as it travels."""
        fields = []
        for c in self.columns:
            if c.kind == "date":
                dtype = T.IntegerType()
            elif c.kind == "ts":
                dtype = T.StringType()
            else:
                dtype = T._parse_datatype_string(c.type)
            fields.append(T.StructField(c.name, dtype, True))
        return T.StructType(fields)

    def decoded_columns(self, parsed: Column) -> list[Column]:
        """Typed columns from a parsed wire struct."""
        out = []
        for c in self.columns:
            field = parsed.getField(c.name)
            if c.kind == "date":
                value = F.date_from_unix_date(field)
            elif c.kind == "ts":
                value = F.try_to_timestamp(field)
            else:
                value = field
            out.append(value.cast(c.type).alias(c.name))
        return out

    def decode(self, after_json: Column) -> Column:
        """The typed columns of an after-image as one struct; the JSON is parsed once."""
        parsed = F.array(F.from_json(after_json, self.wire_schema()))
        return F.get(F.transform(parsed, lambda row: F.struct(*self.decoded_columns(row))), F.lit(0))


def _audit() -> tuple[Col, ...]:
    return (Col("created_at", "timestamp", "ts"), Col("updated_at", "timestamp", "ts"))


# The eight tables of the change feed, their id column and decoded columns.
SPECS: dict[str, TableSpec] = {
    "customers": TableSpec("customers", "customer_id", (
        Col("customer_id", "bigint"), Col("signup_date", "date", "date"),
        Col("region", "string"), Col("acquisition_channel", "string"),
        Col("email_domain", "string")) + _audit()),
    "products": TableSpec("products", "product_id", (
        Col("product_id", "bigint"), Col("category", "string"), Col("subcategory", "string"),
        Col("cost", "double"), Col("list_price", "double"),
        Col("launch_date", "date", "date"), Col("discontinued_date", "date", "date")) + _audit()),
    "orders": TableSpec("orders", "order_id", (
        Col("order_id", "bigint"), Col("customer_id", "bigint"),
        Col("order_date", "date", "date"), Col("status", "string"),
        Col("channel", "string"), Col("promo_code", "string")) + _audit()),
    "order_items": TableSpec("order_items", "order_item_id", (
        Col("order_item_id", "bigint"), Col("order_id", "bigint"), Col("product_id", "bigint"),
        Col("quantity", "int"), Col("unit_price", "double"), Col("discount", "double")) + _audit()),
    "marketing_spend": TableSpec("marketing_spend", "marketing_spend_id", (
        Col("marketing_spend_id", "bigint"), Col("spend_date", "date", "date"),
        Col("channel", "string"), Col("spend", "double"), Col("impressions", "int"),
        Col("clicks", "int")) + _audit()),
    "sessions": TableSpec("sessions", "session_id", (
        Col("session_id", "bigint"), Col("customer_id", "bigint"),
        Col("session_date", "date", "date"), Col("channel", "string"),
        Col("device", "string")) + _audit()),
    "returns": TableSpec("returns", "return_id", (
        Col("return_id", "bigint"), Col("order_id", "bigint"),
        Col("return_date", "date", "date"), Col("reason", "string"),
        Col("refund_amount", "double")) + _audit()),
    "inventory": TableSpec("inventory", "inventory_id", (
        Col("inventory_id", "bigint"), Col("product_id", "bigint"), Col("warehouse", "string"),
        Col("snapshot_date", "date", "date"), Col("quantity_on_hand", "int"),
        Col("quantity_reserved", "int"), Col("reorder_point", "int")) + _audit()),
}

# Fixed order in which reports list the tables.
TABLE_ORDER = ["customers", "products", "orders", "order_items",
               "marketing_spend", "sessions", "returns", "inventory"]

# Snapshot (analytical) tables and the name each has on disk.
SNAPSHOT_TABLES = ["customers", "products", "shop_orders", "order_items",
                   "web_sessions", "product_returns", "inventory_snapshots", "marketing_spend"]
