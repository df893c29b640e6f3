"""Delimited and JSON files, with declared schemas, and their writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickmart.schemas import RATINGS, ROUTED_EVENT


def read_tsv(spark: SparkSession, path: str, schema: T.StructType, mode: str = "PERMISSIVE") -> DataFrame:
    """Headerless tab-separated files with a declared schema."""
    return (spark.read.schema(schema)
            .option("sep", "\t").option("header", "false").option("mode", mode)
            .csv(path))


def read_ratings(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Ratings as headerless TSV; ``strict`` aborts on a malformed field."""
    return read_tsv(spark, path, RATINGS, mode="FAILFAST" if strict else "PERMISSIVE")


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines with a declared (possibly nested) schema."""
    return spark.read.schema(schema).json(path)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with the schema inferred from all of the data (one extra pass)."""
    return spark.read.json(path)


def read_partitioned_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read a routed ``buy/`` or ``view/`` folder; ``p_date`` comes back from
    the ``p_date=yyyyMMdd`` folder names as text (the partition of NULL dates
    reads back as NULL).  A filter on ``p_date`` prunes whole folders."""
    schema = T.StructType(ROUTED_EVENT.fields + [T.StructField("p_date", T.StringType())])
    return spark.read.schema(schema).json(folder)


def write_tsv(df: DataFrame, path: str) -> None:
    """One ordered, headerless TSV part file, replacing earlier output.

    Meant for small ranked results: the single partition is taken after the
    sort and limit have already cut the data down."""
    df.coalesce(1).write.mode("overwrite").option("sep", "\t").option("header", "false").csv(path)


def write_json_document(df: DataFrame, path: str) -> None:
    """Write a one-row result as a single JSON document (arrays kept)."""
    df.coalesce(1).write.mode("overwrite").json(path)


def write_partitioned_json(df: DataFrame, path: str, column: str = "p_date", mode: str = "errorifexists") -> None:
    """JSON lines partitioned by ``column``; by default fails if the folder
    exists rather than overwriting it.

    The rows are rebalanced by the partition column: unlike a plain
    repartition by day, which sends a whole day to one task, adaptive
    execution splits large days and merges small ones into tasks of the
    advisory size, so each folder gets a few well-sized files."""
    df.hint("rebalance", column).write.mode(mode).partitionBy(column).json(path)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
