"""Parquet tables laid out as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one table; listing the columns keeps the Parquet read schema narrow."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
