"""The change landing zone: one row per line of a landed change object.

A landed line is normally a change envelope
`{"value":{"op":..,"before":..,"after":..,"source":{"ts_ms":..,"seq":..}}}`.
`classify_lines` parses each line exactly once and labels it:

    change     one JSON object, value.op is c, u, r or d
    tombstone  one JSON object whose value is null
    blank      empty or white space
    malformed  anything else (cut-off text, text behind the object, no value, unknown op)

and adds the table routed from the object key, the event version
(ts_ms, seq) and the key taken from after.<pk> (c, u, r) or before.<pk> (d).
Before- and after-images stay JSON text; they are decoded only for the rows
that survive the squash, so the expensive typed decode runs once per live key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.specs import SPECS
from shopflow.sources.tables import read_table

# Versions are read as text, so quoted numbers count as well.
ENVELOPE_SCHEMA = ("array<struct<value struct<op string, before string, after string, "
                   "source struct<ts_ms string, seq string>>>>")
CHANGE_OPS = ["c", "u", "r", "d"]
KNOWN_TABLES = list(SPECS)


def read_landed(spark: SparkSession, root: str, tables: list[str] | None = None,
                landed_before=None) -> DataFrame:
    """Landed lines, optionally only some topics and objects landed before a time.

    Topics are told from the object key by the same rule as in `classify_lines`,
    so a key below a leading folder counts everywhere or nowhere.
    """
    df = read_table(spark, root, "landed_changes")
    if tables:
        df = df.filter(table_of_key(F.col("object_key")).isin(tables))
    if landed_before is not None:
        df = df.filter(F.col("landed_at") < landed_before)
    return df


def read_objects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The lines of landed `.jsonl` objects, all date folders, as the landed_changes table has them.

    The object key is the path from the topic on, the landing time the file's
    modification time; lines aren't numbered.
    """
    text = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.jsonl").text(landing_dir)
    return object_lines(text)


def object_lines(text: DataFrame) -> DataFrame:
    """Landed lines from text files read in batch or as a stream."""
    return text.select(F.regexp_extract(F.col("_metadata.file_path"), r"(oltp\.shop\.[^/]+/dt=[^/]+/[^/]+)$", 1).alias("object_key"),
                       F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"),
                       F.col("_metadata.file_modification_time").alias("landed_at"))


def table_of_key(key: Column) -> Column:
    """Text between 'oltp.shop.' and the next '/' of an object key ('' if none)."""
    return F.regexp_extract(key, r"oltp\.shop\.([^/]*)/", 1)


def dt_of_key(key: Column) -> Column:
    return F.try_to_date(F.regexp_extract(key, r"dt=(\d{4}-\d{2}-\d{2})", 1))


def _pk_expr(table: Column, before: Column, after: Column, op: Column) -> Column:
    image = F.when(op == "d", before).otherwise(after)
    expr = None
    for name, spec in SPECS.items():
        value = F.get_json_object(image, f"$.{spec.pk}").try_cast("bigint")
        expr = F.when(table == name, value) if expr is None else expr.when(table == name, value)
    return expr


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse and label landed lines (see module doc). Keeps the input columns."""
    # Read as the only element of an array, a line with text behind its object doesn't parse.
    parsed = F.from_json(F.concat(F.lit("["), F.col("line"), F.lit("]")), ENVELOPE_SCHEMA)
    # A one-element explode is a plan barrier: the optimizer cannot inline the
    # parsed struct into every later expression (from_json runs interpreted,
    # so each inlined copy would parse the line again).
    df = (lines.withColumn("table_name", table_of_key(F.col("object_key")))
          .select("*", F.explode(F.array(parsed)).alias("_p")))
    value = F.get("_p", F.lit(0)).getField("value")
    op = value.getField("op")
    blank = F.col("line").isNull() | ~F.col("line").rlike(r"\S")
    # Asked only of the few lines without a usable value: is there a value, and is it null?
    null_value = (F.array_contains(F.json_object_keys("line"), "value")
                  & F.get_json_object("line", "$.value").isNull())
    kind = (F.when(blank, "blank")
            .when(F.col("_p").isNull() | (F.size("_p") != 1), "malformed")
            .when(op.isin(*CHANGE_OPS), "change")
            .when(value.isNull() & null_value, "tombstone")
            .otherwise("malformed"))
    df = df.select(
        *lines.columns,
        "table_name",
        kind.alias("kind"),
        F.when(kind == "change", op).alias("op"),
        value.getField("source").getField("ts_ms").try_cast("bigint").alias("ts_ms"),
        value.getField("source").getField("seq").try_cast("bigint").alias("seq"),
        value.getField("before").alias("before"),
        value.getField("after").alias("after"),
    )
    known = F.col("table_name").isin(*KNOWN_TABLES)
    return df.withColumn("known", known).withColumn(
        "pk_value",
        F.when((F.col("kind") == "change") & known,
               _pk_expr(F.col("table_name"), F.col("before"), F.col("after"), F.col("op"))))


def usable_changes(classified: DataFrame) -> DataFrame:
    """Changes of known tables that carry a key: what loaders apply."""
    return classified.filter((F.col("kind") == "change") & F.col("known")
                             & F.col("pk_value").isNotNull())


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Classified lines to be written and read several times.

    The text of a usable change is left out, as all that is used of it is parsed.
    """
    usable = F.coalesce((F.col("kind") == "change") & F.col("known") & F.col("pk_value").isNotNull(), F.lit(False))
    return classify_lines(lines).select(
        "table_name", "kind", "known", "op", "ts_ms", "seq", "pk_value", "after", *[c for c in lines.columns if c != "line"],
        F.when(~usable, F.col("line")).alias("line"))


def landed_changes(spark: SparkSession, root: str, tables: list[str] | None = None,
                   landed_before=None) -> DataFrame:
    """Usable changes: table_name, pk_value, op, ts_ms, seq, before, after, object_key, landed_at."""
    lines = read_landed(spark, root, tables, landed_before)
    ch = usable_changes(classify_lines(lines))
    if tables:
        ch = ch.filter(F.col("table_name").isin(*tables))
    return ch.select("table_name", "pk_value", "op", "ts_ms", "seq", "before", "after",
                     "object_key", "landed_at")


def quarantine_reason() -> Column:
    """Why a classified line cannot be applied; null for usable changes and tombstones."""
    return (F.when(F.col("kind") == "blank", "blank")
            .when(F.col("kind") == "malformed", "malformed")
            .when(F.col("kind") == "tombstone", F.lit(None))
            .when(~F.col("known"), "unknown_table")
            .when(F.col("pk_value").isNull(), "no_key"))
