"""The streaming jobs.

Each ``start_*`` function takes a streaming DataFrame of topic records (from
``sources.kafka.read_kafka_stream`` or ``sources.topic_files``), a checkpoint
folder and a trigger, and returns the started query.  ``trigger`` is passed
to ``DataStreamWriter.trigger`` (for example ``{"processingTime": "5
seconds"}`` for the live job or ``{"availableNow": True}`` to drain what is
there and stop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.plans.matrix import user_item_counts
from clickmart.functions.events import with_event_fields
from clickmart.plans.routing import KINDS, ROUTED_COLUMNS, route_events
from clickmart.plans.sales import keyed_messages, timed_events, windowed_sales
from clickmart.streaming import tables

LIVE = {"processingTime": "5 seconds"}
SALES_SCHEMA = "start_ts BIGINT, end_ts BIGINT, revenue DOUBLE, visitors BIGINT, purchases BIGINT, aov DOUBLE"
COUNTS_SCHEMA = "uid STRING, label STRING, events BIGINT"
INGEST_SCHEMA = ("partition INT, offset BIGINT, arrival TIMESTAMP, category STRING, event_type STRING, "
                 "item_id STRING, item_price STRING, uid STRING, timestamp BIGINT")


def sales_table(folder: str) -> tables.StreamTable:
    """Hourly windows, each row replaced by its newest values."""
    return tables.StreamTable(folder, SALES_SCHEMA, ("start_ts",), "replace")


def counts_table(folder: str) -> tables.StreamTable:
    """Long user x item counts, each batch's counts added."""
    return tables.StreamTable(folder, COUNTS_SCHEMA, ("uid", "label"), "add")


def ingest_table(folder: str) -> tables.StreamTable:
    """Parsed messages, each (partition, offset) stored once."""
    return tables.StreamTable(folder, INGEST_SCHEMA, ("partition", "offset"), "first")


def sales_metrics_stream(records: DataFrame, watermark: str | None = None) -> DataFrame:
    """Hourly metrics over a record stream.  Without a watermark every late
    event still revises its window and the state keeps every window; with
    one, windows older than the watermark close and their late events drop."""
    events = timed_events(records)
    if watermark:
        events = events.withWatermark("event_time", watermark)
    return windowed_sales(events)


def _into(table: tables.StreamTable, checkpoint: str):
    """A ``foreachBatch`` function that stores batches under the checkpoint's name."""
    names: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if not names:
            names.append(tables.writer_name(batch.sparkSession, checkpoint))
        table.write_batch(batch, batch_id, names[0])
    return write


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str, batch_fn=None, name: str | None = None):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or LIVE))
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    return writer.start()


def start_sales_to_kafka(records: DataFrame, servers: str, topic: str, checkpoint: str, every: str = "5 seconds"):
    """The live job: publish each updated window as (start_ts text, JSON)."""
    from clickmart.sources.kafka import write_kafka_stream
    return write_kafka_stream(keyed_messages(sales_metrics_stream(records)), servers, topic, checkpoint, every)


def start_sales_table(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                      watermark: str | None = None):
    """Keep a table of windows current: each updated window replaces the row
    with the same ``start_ts``."""
    metrics = sales_metrics_stream(records, watermark)
    return _start(metrics, checkpoint, trigger, "update", _into(sales_table(table), checkpoint))


def start_sales_batches(records: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None):
    """Keep every micro-batch's output (the cumulative totals of the windows
    it touched), tagged with the batch id."""
    return _start(sales_metrics_stream(records), checkpoint, trigger, "update", tables.append_batches(folder))


def start_routing(records: DataFrame, output_prefix: str, checkpoint: str, trigger: dict | None = None) -> list:
    """Append routed events to ``buy/`` and ``view/`` partitioned by
    ``p_date``.  One file-sink query per kind: the file sink commits each
    batch's files in its own log, so a restart neither loses nor repeats a
    record, and late events land in their own day's folder."""
    routed = route_events(records)
    queries = []
    prefix, ckpt = output_prefix.rstrip("/"), checkpoint.rstrip("/")
    for kind in KINDS:
        out = routed.where(F.col("kind") == F.lit(kind)).select(*ROUTED_COLUMNS)
        writer = (out.writeStream.format("json").partitionBy("p_date")
                  .option("path", f"{prefix}/{kind}")
                  .option("checkpointLocation", f"{ckpt}/{kind}")
                  .outputMode("append")
                  .trigger(**(trigger or LIVE)))
        queries.append(writer.start())
    return queries


def start_user_item_counts(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Merge each batch's (uid, label) counts into the stored table.

    The stream itself keeps no state: each micro-batch's routed events are
    counted inside the batch and added to the stored rows of the same key."""
    store = _into(counts_table(table), checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        store(user_item_counts(batch), batch_id)
    return _start(route_events(records), checkpoint, trigger, "append", write)


def ingest_rows(records: DataFrame) -> DataFrame:
    """Parsed messages with their arrival time, as the ingest table holds them."""
    arrivals = records.select("partition", "offset", "value", F.col("timestamp").alias("arrival"))
    return with_event_fields(arrivals, ["partition", "offset", "arrival"])


def start_ingest(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Load parsed messages keyed by (partition, offset); a record already
    stored is not stored again, so overlapping re-reads add nothing."""
    return _start(ingest_rows(records), checkpoint, trigger, "append", _into(ingest_table(table), checkpoint))


def ingest_batch(spark, records: DataFrame, table: str, load_id: int) -> None:
    """Load one bounded read of the topic into the ingest table as load
    ``load_id`` (loads are applied in increasing id order)."""
    ingest_table(table).write_batch(ingest_rows(records), load_id)
