"""Streams over a file-backed topic: restart on a checkpoint, routing and
merged counts equal their batch forms."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from clickmart.plans import routing, sales
from clickmart.sources.tables import read_table
from clickmart.sources.topic_files import read_topic_files_stream
from clickmart.streaming import jobs, tables

DRAIN = {"availableNow": True}


def stage(spark, root, folder, parts, which):
    """Append arrival-time slices of the topic table to a file-backed topic."""
    records = read_table(spark, root, "shop_messages").withColumn("_t", F.unix_micros("timestamp"))
    cuts = [None, *records.approxQuantile("_t", [i / parts for i in range(1, parts)], 0.001), None]
    for i in which:
        lo, hi = cuts[i], cuts[i + 1]
        part = records
        if lo is not None:
            part = part.where(F.col("_t") > lo)
        if hi is not None:
            part = part.where(F.col("_t") <= hi)
        part.drop("_t").coalesce(1).write.mode("append").parquet(folder)


def run(query):
    for q in (query if isinstance(query, list) else [query]):
        q.awaitTermination()


def rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_restart_resumes_without_loss_or_double_count(spark, sf0001, tmp_path):
    archive, ckpt, table = (str(tmp_path / n) for n in ("topic", "ckpt", "table"))
    stage(spark, sf0001, archive, 4, range(0, 2))
    run(jobs.start_sales_table(read_topic_files_stream(spark, archive, 1), table, ckpt, DRAIN))
    stage(spark, sf0001, archive, 4, range(2, 4))
    run(jobs.start_sales_table(read_topic_files_stream(spark, archive, 1), table, ckpt, DRAIN))
    got = rows(jobs.sales_table(table).read(spark), ["start_ts"])
    want = rows(sales.windowed_sales_batch_from_tables(spark, sf0001), ["start_ts"])
    assert got.keys() == want.keys()
    for k in want:
        for c in ("visitors", "purchases", "end_ts"):
            assert got[k][c] == want[k][c]
        assert abs(got[k]["revenue"] - want[k]["revenue"]) < 1e-6


def test_replayed_batch_is_not_added_twice(spark, tmp_path):
    store = tables.StreamTable(str(tmp_path / f"t-{uuid.uuid4().hex}"), jobs.COUNTS_SCHEMA, ("uid", "label"),
                               "add", compact_every=2)
    batch = spark.createDataFrame([("u", "view_a", 2), ("v", "buy_b", 1)], jobs.COUNTS_SCHEMA)
    store.write_batch(batch, 0)
    store.write_batch(batch, 1)   # compacts batches 0 and 1 into a base
    store.write_batch(batch, 1)   # replay after a failure
    store.write_batch(batch.where("uid = 'u'"), 2)
    got = {(r.uid, r.label): r.events for r in store.read(spark).collect()}
    assert got == {("u", "view_a"): 6, ("v", "buy_b"): 2}
    assert {(r.uid, r.events) for r in store.read(spark, upto=0).collect()} == {("u", 2), ("v", 1)}


def test_replace_and_first_modes(spark, tmp_path):
    schema = "k BIGINT, v STRING"
    latest = tables.StreamTable(str(tmp_path / "r"), schema, ("k",), "replace", compact_every=2)
    first = tables.StreamTable(str(tmp_path / "f"), schema, ("k",), "first", compact_every=2)
    for i, rows in enumerate([[(1, "a"), (2, "b")], [(1, "c")], [(2, "d"), (3, "e")]]):
        df = spark.createDataFrame(rows, schema)
        latest.write_batch(df, i)
        first.write_batch(df, i)
    assert dict(latest.read(spark).collect()) == {1: "c", 2: "d", 3: "e"}
    assert dict(first.read(spark).collect()) == {1: "a", 2: "b", 3: "e"}


def _topic_file(spark, folder, events, first_offset):
    import json as _json
    rows = [(None, _json.dumps({"event_type": e, "uid": u, "item_price": p, "timestamp": t}).encode(),
             "shop-events", 0, first_offset + i, t // 1000, 0) for i, (e, u, p, t) in enumerate(events)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, s bigint, timestampType int")
    df.select("key", "value", "topic", "partition", "offset", F.timestamp_seconds("s").alias("timestamp"),
              "timestampType").coalesce(1).write.mode("append").parquet(folder)


def test_update_batches_and_late_event_across_restart(spark, tmp_path):
    t0 = 1577836800000  # 2020-01-01 00:00:00 UTC
    archive, ckpt, out = (str(tmp_path / n) for n in ("topic", "ckpt", "batches"))
    _topic_file(spark, archive, [("buy", "u1", "100", t0), ("view", "u1", "50", t0 + 1000),
                                 ("buy", None, "300", t0 + 2000), ("view", "u1", "50", t0 + 2500),
                                 ("view", "u2", "10", t0 + 3600000)], 0)
    run(jobs.start_sales_batches(read_topic_files_stream(spark, archive, 1), out, ckpt, DRAIN))
    _topic_file(spark, archive, [("buy", "u3", "200", t0 + 3000)], 5)  # late, after the restart
    run(jobs.start_sales_batches(read_topic_files_stream(spark, archive, 1), out, ckpt, DRAIN))
    batches = {}
    for r in tables.read_batches(spark, out).collect():
        batches.setdefault(r.batch_id, {})[r.start_ts] = (r.revenue, r.visitors, r.purchases, r.aov, r.end_ts)
    first, second = sorted(batches)
    assert batches[first] == {1577836800: (400.0, 3, 2, 200.0, 1577840400), 1577840400: (0.0, 1, 0, None, 1577844000)}
    assert batches[second] == {1577836800: (600.0, 4, 3, 200.0, 1577840400)}


def test_watermark_drops_events_behind_it(spark, tmp_path):
    t0 = 1577836800000
    archive, ckpt, table = (str(tmp_path / n) for n in ("topic", "ckpt", "table"))
    _topic_file(spark, archive, [("buy", "u1", "100", t0), ("view", "u2", "1", t0 + 5 * 3600000)], 0)
    run(jobs.start_sales_table(read_topic_files_stream(spark, archive, 1), table, ckpt, DRAIN, watermark="1 hour"))
    _topic_file(spark, archive, [("buy", "u3", "200", t0 + 1000)], 2)  # four hours behind the watermark
    run(jobs.start_sales_table(read_topic_files_stream(spark, archive, 1), table, ckpt, DRAIN, watermark="1 hour"))
    got = {r.start_ts: r.revenue for r in jobs.sales_table(table).read(spark).collect()}
    assert got[1577836800] == 100.0


def _ingested(spark, table):
    return sorted((r["partition"], r["offset"]) for r in jobs.ingest_table(table).read(spark).collect())


@pytest.mark.parametrize("compacted", [False, True])
def test_ingest_from_a_new_checkpoint_keeps_every_message_once(spark, tmp_path, compacted):
    """Batch ids start at 0 again on a new checkpoint and its offsets overlap."""
    store = jobs.ingest_table(str(tmp_path / f"ingest-{compacted}"))

    def batch(offsets):
        rows = [(0, offset, None, "c", "buy", "i", "1", "u", offset) for offset in offsets]
        return spark.createDataFrame(rows, jobs.INGEST_SCHEMA)

    store.write_batch(batch(range(0, 3)), 0, "first")
    store.write_batch(batch(range(3, 5)), 1, "first")
    if compacted:
        store.compact(spark, 1)
    store.write_batch(batch(range(2, 8)), 0, "second")
    store.write_batch(batch(range(2, 8)), 0, "second")   # replay after a failure
    assert _ingested(spark, store.folder) == [(0, offset) for offset in range(8)]
    stored = store._parts(spark, None).count()
    assert stored == 8   # no message is stored twice


@pytest.mark.parametrize("compacted", [False, True])
def test_stream_that_begins_anew_at_the_same_path_loses_nothing(spark, tmp_path, compacted):
    """The checkpoint was emptied: its batch ids start at 0 again."""
    topic, checkpoint, folder = (str(tmp_path / name) for name in ("topic", "checkpoint", "table"))
    table = jobs.ingest_table(folder)
    for start in (0, 5):
        spark.range(start, start + 5).selectExpr(
            "CAST(NULL AS BINARY) AS key", "CAST('{}' AS BINARY) AS value", "'shop-events' AS topic", "0 AS partition",
            "id AS offset", "timestamp_seconds(id) AS timestamp", "0 AS timestampType").coalesce(1).write.mode("append").parquet(topic)
        run(jobs.start_ingest(read_topic_files_stream(spark, topic, 1), folder, checkpoint, DRAIN))
        if compacted:
            table.compact(spark, 0)
        os.rename(checkpoint, f"{checkpoint}-{start}")
    assert sorted(r.offset for r in table.read(spark).collect()) == list(range(10))
