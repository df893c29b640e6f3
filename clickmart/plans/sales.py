"""Hourly sales metrics from shop events.

Per epoch-aligned UTC hour window: ``revenue`` sums the prices of ``buy``
events (NULL or non-numeric prices add 0), ``visitors`` counts events that
carry a user (events, not distinct users), ``purchases`` counts buys and
``aov`` is revenue / purchases (NULL without purchases).  The same function
serves a bounded table and a stream: the aggregation is a plain grouped
aggregate over ``window(event_time)``, which Structured Streaming keeps in
its state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.events import price_amount, with_event_fields
from clickmart.functions.times import from_epoch_ms
from clickmart.sources.tables import read_table

WINDOW = "1 hour"
METRIC_COLUMNS = ["start_ts", "end_ts", "revenue", "visitors", "purchases", "aov"]
MESSAGE_FIELDS = ["revenue", "visitors", "purchases", "aov", "start_ts", "end_ts"]


def timed_events(records: DataFrame) -> DataFrame:
    """Events with a non-NULL time: event fields, ``event_time`` and the
    record's arrival time."""
    arrivals = records.select("value", F.col("timestamp").alias("arrival"))
    return (with_event_fields(arrivals, ["arrival"])
            .where(F.col("timestamp").isNotNull())
            .withColumn("event_time", from_epoch_ms(F.col("timestamp"))))


def sales_totals() -> list:
    is_buy = F.coalesce(F.col("event_type") == F.lit("buy"), F.lit(False))
    return [
        F.sum(F.when(is_buy, F.coalesce(price_amount(F.col("item_price")), F.lit(0.0))).otherwise(F.lit(0.0))).alias("revenue"),
        F.count("uid").alias("visitors"),
        F.count_if(is_buy).alias("purchases"),
    ]


def windowed_sales(events: DataFrame, window: str = WINDOW, keys: tuple[str, ...] = ()) -> DataFrame:
    """The hourly metrics per window (and per extra key columns)."""
    grouped = events.groupBy(F.window("event_time", window).alias("w"), *keys).agg(*sales_totals())
    return grouped.select(
        F.unix_seconds(F.col("w.start")).alias("start_ts"),
        F.unix_seconds(F.col("w.end")).alias("end_ts"),
        *keys,
        "revenue", "visitors", "purchases",
        F.try_divide(F.col("revenue"), F.col("purchases")).alias("aov"))


def keyed_messages(metrics: DataFrame) -> DataFrame:
    """(key, value) as the output topic receives them: the window start as
    text and the metrics as a JSON object (``aov`` absent when NULL)."""
    return metrics.select(F.col("start_ts").cast("string").alias("key"),
                          F.to_json(F.struct(*MESSAGE_FIELDS)).alias("value"))


def late_events_per_window(events: DataFrame, window: str = WINDOW) -> DataFrame:
    """Per window: events, those arriving at or after the window's end, and
    the greatest arrival delay in whole seconds (rounded down)."""
    delay_us = F.unix_micros(F.col("arrival")) - F.col("timestamp") * F.lit(1000)
    grouped = events.withColumn("w", F.window("event_time", window)).groupBy("w").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("arrival") >= F.col("w.end")).alias("late_events"),
        F.max(delay_us).alias("max_delay_us"))
    return grouped.select(F.unix_seconds(F.col("w.start")).alias("start_ts"), "events", "late_events",
                          F.floor(F.col("max_delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"))


def approx_unique_visitors(events: DataFrame, window: str = WINDOW, lg_k: int = 12) -> DataFrame:
    """Distinct users per window, estimated with a mergeable HLL sketch of
    fixed size (2^lg_k buckets, about 1.6% error at lg_k = 12).  The sketch
    holds exact coupons while a window has few users, so small counts come
    out exact.  A letter before each id lets the empty id count as a user."""
    grouped = events.groupBy(F.window("event_time", window).alias("w")).agg(
        F.hll_sketch_agg(F.concat(F.lit("u"), "uid"), lg_k).alias("sketch"))
    return grouped.select(F.unix_seconds(F.col("w.start")).alias("start_ts"),
                          F.unix_seconds(F.col("w.end")).alias("end_ts"),
                          F.hll_sketch_estimate("sketch").cast("double").alias("unique_visitors"))


def _events(spark, root):
    return timed_events(read_table(spark, root, "shop_messages", ["value", "timestamp"]))


def windowed_sales_batch_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return windowed_sales(_events(spark, root))


def sales_window_messages_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return keyed_messages(windowed_sales(_events(spark, root)))


def hourly_sales_by_category_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return windowed_sales(_events(spark, root), keys=("category",))


def late_events_per_window_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return late_events_per_window(_events(spark, root))


def approx_hourly_unique_visitors_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return approx_unique_visitors(_events(spark, root))


def _late_events_sql() -> str:
    from clickmart.plans.messages import PARSED_EVENTS_SQL
    return f"""
SELECT start_ts, count(*) AS events,
       count_if(epoch_us(arrival) >= (start_ts + 3600) * 1000000) AS late_events,
       CAST(floor(max(epoch_us(arrival) - "timestamp" * 1000) / 1000000) AS BIGINT) AS max_delay_s
FROM (SELECT *, CAST(floor("timestamp" / 3600000) AS BIGINT) * 3600 AS start_ts
      FROM ({PARSED_EVENTS_SQL}) e WHERE "timestamp" IS NOT NULL) w
GROUP BY start_ts
"""


# DuckDB statement of the arrival delays per hour window.
LATE_EVENTS_PER_WINDOW_SQL = _late_events_sql()
