"""Corpus tables, read so that Python workers can run this package's code."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clickmart.session import run_folder
from clickmart.sources.tables import read_table

PACKAGE = Path(__file__).resolve().parent.parent
ARCHIVE = f"{PACKAGE.name}-package.zip"


def ship_package(spark: SparkSession) -> None:
    """Give the session's Python workers this package, once for a session.

    It has the effect of ``spark-submit --py-files`` and spares callers that
    start a session of their own from setting it."""
    context = spark.sparkContext
    if any(path.endswith(ARCHIVE) for path in context._python_includes):
        return
    archive = Path(tempfile.mkdtemp(prefix="package-")) / ARCHIVE
    with zipfile.ZipFile(archive, "w") as target:
        for source in sorted(PACKAGE.rglob("*.py")):
            target.write(source, source.relative_to(PACKAGE.parent))
    context.addPyFile(str(archive))


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``, for operators with Python tasks."""
    ship_package(spark)
    return read_table(spark, root, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read again, so
    that later steps neither recompute it nor depend on any one executor."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
