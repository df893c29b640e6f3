"""Top-k vocabularies and count vectors over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_vocabulary(counts: DataFrame, term: str, weight: str, k: int) -> DataFrame:
    """The k terms with the largest weight (ties to the smaller term, byte
    order), numbered by ``slot`` in ascending term order.

    ``orderBy`` + ``limit`` is a per-partition top-k, so at most k rows per
    partition move; the slot numbering then runs over those k rows only."""
    best = counts.orderBy(F.col(weight).desc(), F.col(term).asc()).limit(k)
    slot = (F.row_number().over(Window.orderBy(F.col(term).asc())) - 1).cast("int")
    return best.select(slot.alias("slot"), term, weight)


def count_vectors(pair_counts: DataFrame, vocabulary: DataFrame, key: str, term: str,
                  count: str, users: DataFrame) -> DataFrame:
    """One ``array<double>`` per key: the count of each vocabulary slot's term.

    The vocabulary is at most k rows (a top-k), so it is computed once,
    collected, and joined back as a small local relation that Spark
    broadcasts; the vector length is then a constant.  ``pair_counts`` holds
    (key, term, count) already summed, so after that join each key's group
    holds at most one entry per slot.  Keys in ``users`` without any
    vocabulary term get an all-zero vector."""
    spark = pair_counts.sparkSession
    slots = vocabulary.select("slot", term).collect()
    size = len(slots)
    if size == 0:
        return users.select(key, F.array().cast("array<double>").alias("features"))
    local = spark.createDataFrame(slots, f"slot INT, {term} STRING")
    hits = (pair_counts.join(F.broadcast(local), term, "inner")
            .groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("slot", F.col(count).cast("double")))).alias("m")))
    vector = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                         lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0.0)))
    return users.select(key).join(hits, key, "left").select(key, vector.alias("features"))
