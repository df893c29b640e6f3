"""Dated Parquet snapshots laid out as ``<folder>/<yyyyMMdd>/``.

A version counts only when its folder name is eight digits and the writer's
``_SUCCESS`` marker is present, so half-written folders are never read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.sources import fs

_VERSION = re.compile(r"^\d{8}$")


class NoSnapshot(FileNotFoundError):
    """No complete snapshot exists under the folder."""


def snapshot_versions(spark: SparkSession, folder: str) -> list[str]:
    """Complete versions under ``folder``, oldest first."""
    root = folder.rstrip("/")
    names = [name for name, is_dir in fs.list_children(spark, root) if is_dir and _VERSION.match(name)]
    return sorted(n for n in names if fs.exists(spark, f"{root}/{n}/_SUCCESS"))


def latest_snapshot_version(spark: SparkSession, folder: str) -> str:
    versions = snapshot_versions(spark, folder)
    if not versions:
        raise NoSnapshot(f"no complete snapshot under {folder}")
    return versions[-1]


def read_snapshot(spark: SparkSession, folder: str, version: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{version}")


def read_latest_snapshot(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    version = latest_snapshot_version(spark, folder)
    return version, read_snapshot(spark, folder, version)


def latest_snapshot_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the newest complete version and its number of users."""
    version, matrix = read_latest_snapshot(spark, folder)
    return matrix.agg(F.lit(version).alias("version"), F.count(F.lit(1)).alias("users"))


def write_snapshot(df: DataFrame, folder: str, version: str) -> str:
    """Write (or replace) version ``version`` only; other versions stay."""
    path = f"{folder.rstrip('/')}/{version}"
    df.write.mode("overwrite").parquet(path)
    return path
