"""Which fields landed rows carry, of which type and since when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.landing import read_landed, table_of_key


def landed_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per topic, field and JSON type of its value, with how often and when it was seen.

    Reads the after-images of all topics, known to the loaders or not. A field missing
    from a row isn't null; numbers are one type, however written. Repeated deliveries count.
    """
    # As the only element of an array, a line with text behind its object doesn't parse.
    line = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit("]")))
    parsed = read_landed(spark, root).select(table_of_key(F.col("object_key")).alias("table_name"), F.explode(F.array(line)).alias("line"))

    def at(path: str, kind: str) -> F.Column:
        return F.try_variant_get("line", f"$[0].value.{path}", kind)

    images = parsed.where(F.try_variant_get("line", "$[1]", "variant").isNull() & at("op", "string").isin("c", "u", "r")).select(
        "table_name", at("after", "variant").alias("after"), at("source.ts_ms", "bigint").alias("ts_ms"))
    rows = images.where(F.schema_of_variant("after").startswith("OBJECT<"))
    fields = rows.select("table_name", "ts_ms", F.explode(F.col("after").cast("map<string,variant>")).alias("field", "value"))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    name = (F.when(F.col("value").isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind == "OBJECT", "object").when(kind == "ARRAY", "array").otherwise("number"))
    return fields.groupBy("table_name", "field", name.alias("json_type")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.timestamp_millis(F.min("ts_ms")).alias("first_seen"),
        F.timestamp_millis(F.max("ts_ms")).alias("last_seen"))


LANDED_SCHEMA_PROFILE_SQL = r"""
with images as (
  select regexp_extract(object_key, 'oltp\.shop\.([^/]*)/', 1) as table_name, json_extract(line, '$.value.after') as after,
         try_cast(json_extract_string(line, '$.value.source.ts_ms') as bigint) as ts_ms
  from (select object_key, case when json_valid(line) then line end as line from landed_changes)
  where json_extract_string(line, '$.value.op') in ('c', 'u', 'r') and json_type(line, '$.value.after') = 'OBJECT'
), fields as (
  select table_name, ts_ms, after, unnest(json_keys(after)) as field from images
)
select table_name, field,
       case json_type(json_extract(after, '$."' || field || '"')) when 'VARCHAR' then 'string' when 'BOOLEAN' then 'boolean'
            when 'OBJECT' then 'object' when 'ARRAY' then 'array' when 'NULL' then 'null' else 'number' end as json_type,
       count(*) as occurrences, make_timestamp(min(ts_ms) * 1000) as first_seen, make_timestamp(max(ts_ms) * 1000) as last_seen
from fields group by 1, 2, 3
"""
