"""Readers for the analytical snapshot tables and the operational logs.

Every table lives as `<root>/<name>.parquet`. Reads are lazy; callers select
only the columns they need so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.functions.specs import SNAPSHOT_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the shop folder as a DataFrame."""
    return spark.read.parquet(table_path(root, name))


def save_table(df: DataFrame, folder: str, name: str, partition_by: tuple[str, ...] = (), rows_per_file: int = 0) -> DataFrame:
    """Write a table below `folder` and read it back. A table that is already there is an error, never replaced.

    Small files (`rows_per_file`, 0: no limit) spread the work of later reads, as one
    task reads at least a whole row group.
    """
    df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(*partition_by).parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def read_snapshot_tables(spark: SparkSession, root: str,
                         names: list[str] | None = None) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in (names or SNAPSHOT_TABLES)}


def register_views(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Register tables as temporary views under their own names, for SQL users."""
    names = names or SNAPSHOT_TABLES
    for n in names:
        read_table(spark, root, n).createOrReplaceTempView(n)
    return names
