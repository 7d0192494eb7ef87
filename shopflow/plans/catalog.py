"""What an analyst can see and run: the catalog, answerability and bounded SQL."""

from __future__ import annotations

import json

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.specs import SNAPSHOT_TABLES
from shopflow.sources.tables import read_table, register_views

MAX_ROWS = 200


def catalog_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the eight snapshot tables with its position and Spark type."""
    rows = []
    for name in SNAPSHOT_TABLES:
        for i, field in enumerate(read_table(spark, root, name).schema.fields, start=1):
            rows.append((name, field.name.lower(), i, field.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, ordinal int, data_type string")


# Columns each unanswerable benchmark question would need.
DEFAULT_REQUIREMENTS = {
    "u01": ["nps_score"],
    "u02": ["ticket_id", "opened_at"],
    "u03": ["campaign_id", "spend"],
    "u04": ["payment_fee"],
}


def dq_answerable(spark: SparkSession, root: str,
                  requirements: dict[str, list[str]] | None = None) -> DataFrame:
    """Per question: whether the catalog has every column it needs, and which are missing."""
    reqs = requirements or DEFAULT_REQUIREMENTS
    need = spark.createDataFrame([(q, c) for q, cols in reqs.items() for c in cols],
                                 "question_id string, column_name string")
    have = catalog_columns(spark, root).select(F.lower("column_name").alias("_c")).distinct()
    missing = need.join(have, F.lower(need.column_name) == have._c, "left_anti")
    per_q = missing.groupBy("question_id").agg(
        F.sort_array(F.collect_list("column_name")).alias("missing"))
    questions = need.select("question_id").distinct()
    return (questions.join(per_q, "question_id", "left")
            .select("question_id",
                    F.coalesce("missing", F.array().cast("array<string>")).alias("missing"))
            .select("question_id", (F.size("missing") == 0).alias("answerable"), "missing"))


RESULT_SCHEMA = ("ok boolean, columns array<string>, rows array<string>, row_count int, "
                 "truncated boolean, error string")


def _refusal(spark: SparkSession, message: str) -> DataFrame:
    return spark.createDataFrame([(False, [], [], 0, False, message)], RESULT_SCHEMA)


def bounded_sql(spark: SparkSession, root: str,
                query: str = "select region, count(*) as customers from customers group by region "
                             "order by region") -> DataFrame:
    """Run a read-only query over the shop tables; at most 200 rows, JSON text per row.

    The query is wrapped as a subquery with LIMIT 201, so only a query can
    parse (DDL, DML and a second statement are refused by the parser) and at
    most 201 rows are ever produced; `truncated` says whether more existed.
    Errors of the query, also while it runs, come back as a row with ok = false.
    """
    text = query.strip().rstrip(";")
    register_views(spark, root)
    try:
        result = spark.sql(f"SELECT * FROM (\n{text}\n) AS q LIMIT {MAX_ROWS + 1}")
        columns = result.columns
        rows = [r[0] for r in result.toDF(*[f"_{i}" for i in range(len(columns))])
                .select(_json_row(columns)).collect()]
    except PySparkException as exc:
        lines = [ln.strip() for ln in str(exc).splitlines() if ln.strip()]
        return _refusal(spark, lines[0] if lines else type(exc).__name__)
    return spark.createDataFrame([(True, columns, rows[:MAX_ROWS], min(len(rows), MAX_ROWS),
                                   len(rows) > MAX_ROWS, None)], RESULT_SCHEMA)


def _json_row(columns: list[str]) -> Column:
    return F.to_json(F.struct(*[F.col(f"_{i}").alias(c) for i, c in enumerate(columns)]))


def bounded_sql_json(df: DataFrame) -> str:
    """The one-row result of `bounded_sql` as a JSON document."""
    row = df.first()
    return json.dumps({"ok": row.ok, "columns": list(row.columns),
                       "rows": [json.loads(r) for r in row.rows], "row_count": row.row_count,
                       "truncated": row.truncated, "error": row.error})
