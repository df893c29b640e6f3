"""Per-user timelines without one task per user.

A crawler can hold a third of all events, so no step sorts a whole user.  Time
is cut into blocks; the rows of one (user, block) are sorted together, and only
one or two summary rows per block travel on to the step that looks across
blocks.  Both functions take times in epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_MS = 3_600_000


def _block(time: Column, block_ms: int) -> Column:
    return F.floor(time / F.lit(block_ms))


def attach_latest(rows: DataFrame, facts: DataFrame, value: str, block_ms: int = BLOCK_MS) -> DataFrame:
    """``rows`` with the ``value`` of the same user's latest fact at or before
    the row's time, NULL if there is none.

    Both sides have the columns ``uid`` and ``time``, never NULL; a fact's
    value is not NULL.  Of several facts at one time the smallest value wins.
    A block's rows see its own facts and, before them, the last fact of an
    earlier block."""
    facts = facts.groupBy("uid", "time").agg(F.min(value).alias(value))
    facts = facts.withColumn("_block", _block(F.col("time"), block_ms))
    rows = rows.withColumn("_block", _block(F.col("time"), block_ms))
    last = facts.groupBy("uid", "_block").agg(F.max_by(value, "time").alias(value))
    asked = rows.select("uid", "_block").distinct().withColumn("_asked", F.lit(True))
    earlier = Window.partitionBy("uid").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (last.join(asked, ["uid", "_block"], "full_outer")
               .withColumn(value, F.last(value, ignorenulls=True).over(earlier))
               .where(F.col("_asked") & F.col(value).isNotNull())
               .select("uid", "_block", value, F.lit(0).alias("_kind")))
    events = (rows.withColumn("_kind", F.lit(2))
              .unionByName(facts.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
              .unionByName(carried, allowMissingColumns=True))
    # The carried fact has no time and sorts first; facts come before rows of the same time.
    so_far = (Window.partitionBy("uid", "_block").orderBy(F.col("time").asc_nulls_first(), "_kind")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (events.withColumn(value, F.last(value, ignorenulls=True).over(so_far))
            .where(F.col("_kind") == 2).drop("_block", "_kind"))


def session_starts(times: DataFrame, gap_ms: int, block_ms: int = BLOCK_MS) -> DataFrame:
    """(uid, time, start): each distinct time with the start of its session.
    A time more than ``gap_ms`` after the one before it starts a session.

    Sessions are first cut inside each block.  The pieces, at most
    ``block_ms / gap_ms`` and one more a block, are then joined up where the
    silence between them is short enough."""
    times = times.select("uid", "time").distinct().withColumn("_block", _block(F.col("time"), block_ms))
    inside = Window.partitionBy("uid", "_block").orderBy("time")
    before = F.lag("time").over(inside)
    opens = before.isNull() | (F.col("time") - before > gap_ms)
    cut = (times.withColumn("_opens", F.when(opens, F.col("time")))
           .withColumn("_piece", F.max("_opens").over(inside)).select("uid", "time", "_piece"))
    across = Window.partitionBy("uid").orderBy("_piece")
    silence = F.col("_piece") - F.lag("_end").over(across)
    pieces = (cut.groupBy("uid", "_piece").agg(F.max("time").alias("_end"))
              .withColumn("_first", F.when(silence.isNull() | (silence > gap_ms), F.col("_piece")))
              .withColumn("start", F.max("_first").over(across)))
    return cut.join(pieces.select("uid", "_piece", "start"), ["uid", "_piece"]).select("uid", "time", "start")
