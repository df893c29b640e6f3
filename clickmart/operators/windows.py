"""Per-key window columns that keep every row.

``features.calendar_features`` computes the same shares with one grouped
aggregation when one row per user is wanted; these keep the row grain, for
callers that need the user's totals beside each visit."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def partition_count(key: str) -> Column:
    """The number of rows sharing the row's key."""
    return F.count(F.lit(1)).over(Window.partitionBy(key))


def hour_band_share(key: str, hour: Column, lo: int, hi: int) -> Column:
    """Share of the key's rows whose hour lies in [lo, hi)."""
    w = Window.partitionBy(key)
    in_band = F.when((hour >= lo) & (hour < hi), 1).otherwise(0)
    return F.sum(in_band).over(w) / F.count(F.lit(1)).over(w)
