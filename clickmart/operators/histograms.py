"""Fixed-bin histograms as zero-filled arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dense_histogram(value: Column, bins: list[int], where: Column | None = None) -> Column:
    """An aggregate giving one count per bin value, 0 for empty bins.

    Each slot is a ``count_if`` so the whole array is a single aggregation
    with map-side combining; rows outside the bins fall in no slot."""
    slots = []
    for b in bins:
        hit = value == F.lit(b)
        if where is not None:
            hit = hit & where
        slots.append(F.count_if(F.coalesce(hit, F.lit(False))))
    return F.array(*slots)
