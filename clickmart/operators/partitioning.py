"""Broadcasts of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame


# Row limit under which a lookup side is broadcast.  Segment ids and
# (domain, category) pairs are short strings, so two million rows stay well
# under a few hundred megabytes per executor.
BROADCAST_ROW_LIMIT = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame | None:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else None.

    The size is checked with one count over the (small) lookup table itself,
    so a caller can take a broadcast plan when it is safe and a shuffle plan
    beyond it."""
    if df.limit(max_rows + 1).count() <= max_rows:
        from pyspark.sql import functions as F
        return F.broadcast(df)
    return None
