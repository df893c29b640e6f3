"""Exploding, flattening, pivoting and melting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def segment_members(segment: DataFrame, column: str = "autousers") -> DataFrame:
    """Distinct non-NULL ids listed in any array of the segment table.
    NULL and empty arrays contribute nothing; an id listed twice counts once."""
    return (segment.select(F.explode(column).alias("uid"))
            .where(F.col("uid").isNotNull())
            .distinct())


def flatten_visits(weblogs: DataFrame) -> DataFrame:
    """One row per element of each row's visit array: (uid, timestamp, url).
    NULL or empty arrays produce nothing; NULL fields are kept."""
    return weblogs.select("uid", F.inline("visits")).select("uid", "timestamp", "url")


def pivot_count(df: DataFrame, key: str, label: str, labels: list[str]) -> DataFrame:
    """One zero-filled count column per label, for a known label list.

    Passing the labels avoids the extra job that discovers them.  NULL labels
    get no column, but the key's row stays."""
    if not labels:
        return df.select(key).distinct()
    return df.groupBy(key).pivot(label, labels).count().na.fill(0, subset=[quote_name(n) for n in labels])


def quote_name(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """A text quoted for a SQL expression."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def widen(cells: DataFrame, key: str, label: str, value: str, labels: list[str]) -> DataFrame:
    """Turn long (key, label, value) cells into one column per label, in the
    given order, with 0 for missing cells.

    With the labels given, Spark plans a two-phase pivot (a grouped sum per
    (key, label) with map-side combining, then one pass placing each sum in
    its slot), and no job runs to discover the labels.  Rows whose label is
    not listed (a NULL label, for instance) still give their key a row."""
    if not labels:
        return cells.select(key).distinct()
    wide = cells.groupBy(key).pivot(label, labels).agg(F.sum(value))
    return wide.na.fill(0, subset=[quote_name(n) for n in labels])


def unpivot_matrix(matrix: DataFrame, key: str = "uid", label: str = "label", value: str = "count") -> DataFrame:
    """Melt every column after ``key`` into (key, label, value) rows, zero
    cells included.  Names with dots, quotes or non-ASCII letters are
    handled like any other."""
    columns = [c for c in matrix.columns if c != key]
    if not columns:
        return matrix.select(key).withColumn(label, F.lit(None).cast("string")).withColumn(value, F.lit(None).cast("bigint")).limit(0)
    return matrix.unpivot(key, [F.col(quote_name(c)) for c in columns], label, value)
