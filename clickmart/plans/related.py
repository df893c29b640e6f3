"""Items bought by the same users.

Pairs are counted inside each user's basket.  A basket is cut into chunks of
bounded size and the pairs come from pairs of chunks, so the work of one heavy
buyer spreads over many tasks.  Counts are added up in each task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.plans.matrix import user_item_counts
from clickmart.plans.routing import ROUTE_EVENTS_SQL, route_events
from clickmart.sources.tables import read_table

RELATED = 10
CHUNK = 128


def buyers(routed: DataFrame) -> DataFrame:
    """Distinct (uid, item) of purchases; an item is named by its label."""
    return user_item_counts(routed.where(F.col("event_type") == "buy")).select("uid", F.col("label").alias("item"))


def common_buyers(bought: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """(item, related_item, common_buyers) for every two items with a common
    buyer, in both directions, from distinct (uid, item) rows."""
    sizes = bought.groupBy("uid").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    number = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / F.lit(chunk)))
    chunks = (bought.join(sizes, "uid").groupBy("uid", number.alias("chunk"))
              .agg(F.sort_array(F.collect_list("item")).alias("items")))
    tiles = (chunks.alias("a").join(chunks.alias("b"), "uid").where(F.col("a.chunk") <= F.col("b.chunk"))
             .select("uid", F.col("a.chunk").alias("left"), F.col("b.chunk").alias("right"),
                     F.col("a.items").alias("items"), F.col("b.items").alias("others"))
             .repartition("uid", "left", "right"))
    pairs = (tiles.select("left", "right", "others", F.explode("items").alias("x"))
             .select("left", "right", "x", F.explode("others").alias("y"))
             .where((F.col("left") < F.col("right")) | (F.col("x") < F.col("y"))))
    counts = (pairs.groupBy(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
              .agg(F.count(F.lit(1)).alias("common_buyers")))
    both = F.array(F.struct(F.col("x").alias("item"), F.col("y").alias("related_item")),
                   F.struct(F.col("y").alias("item"), F.col("x").alias("related_item")))
    return counts.select(F.inline(both), "common_buyers")


def related_items(routed: DataFrame, top: int = RELATED) -> DataFrame:
    """For each item the ``top`` others with the most common buyers, ties to
    the smaller name."""
    order = Window.partitionBy("item").orderBy(F.col("common_buyers").desc(), "related_item")
    ranked = common_buyers(buyers(routed)).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("item", "rank", "related_item", "common_buyers")


def related_items_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return related_items(route_events(read_table(spark, root, "shop_messages")))


# DuckDB statement of the related items, as a join of all buyers with themselves.
RELATED_ITEMS_SQL = f"""
WITH bought AS (
  SELECT DISTINCT uid, 'buy_' || lower(translate(item_id, '- ', '__')) AS item
  FROM ({ROUTE_EVENTS_SQL}) r WHERE event_type = 'buy' AND uid IS NOT NULL AND item_id IS NOT NULL),
pairs AS (
  SELECT a.item, b.item AS related_item, count(*) AS common_buyers
  FROM bought a JOIN bought b ON a.uid = b.uid AND a.item <> b.item GROUP BY ALL)
SELECT item, CAST(row_number() OVER (PARTITION BY item ORDER BY common_buyers DESC, related_item) AS INTEGER) AS rank,
       related_item, common_buyers
FROM pairs QUALIFY rank <= {RELATED}
"""
