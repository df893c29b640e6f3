"""Routing into day folders and the hourly sales metrics."""

import json

import pytest
from pyspark.sql import functions as F

from clickmart.plans import routing, sales

T = 1577836800000  # Wednesday 2020-01-01 00:00:00 UTC


def records(spark, events, arrival_ms=None):
    rows = []
    for i, e in enumerate(events):
        value = None if e is None else (e if isinstance(e, str) else json.dumps(e)).encode()
        rows.append((None, value, "shop-events", 0, i, (arrival_ms or T) // 1000, 0))
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, ts_s bigint, timestampType int")
    return df.select("key", "value", "topic", "partition", "offset",
                     F.timestamp_seconds("ts_s").alias("timestamp"), "timestampType")


def test_routing_round_trip(spark, tmp_path):
    recs = records(spark, [{"event_type": "view", "uid": None, "item_id": "TV-1", "timestamp": T - 1},
                           '{"event_type": "buy", "uid": "u1", "item_id": "TV-1", "item_price": 5.50, "timestamp": %d}' % T,
                           {"event_type": "click", "uid": "u1", "timestamp": T},
                           {"event_type": "Buy", "uid": "u1", "timestamp": T},
                           {"event_type": "view", "uid": "u2"}, None])
    prefix = str(tmp_path / "routed")
    routed = routing.route_events_job(spark, recs, prefix)
    assert routed.count() == 3
    view = routing.read_routed_events(spark, prefix, "view").collect()
    buy = routing.read_routed_events(spark, prefix, "buy").collect()
    assert sorted((r.p_date or "", r.date or "") for r in view) == [("", ""), ("20191231", "20191231")]
    assert [(r.p_date, r.item_price, r.uid) for r in buy] == [("20200101", "5.50", "u1")]
    assert (tmp_path / "routed" / "view" / "p_date=20191231").is_dir()
    quarantined = spark.read.json(prefix + "/quarantine").collect()
    assert sorted((r.offset, r.reason) for r in quarantined) == [(4, "no_timestamp"), (5, "null_value")]
    with pytest.raises(routing.OutputExists):
        routing.write_routed(spark, routed, prefix)
    counts = {(r.kind, r.p_date): (r.records, r.null_uids) for r in routing.routed_partition_counts(routed).collect()}
    assert counts == {("view", "20191231"): (1, 1), ("view", None): (1, 0), ("buy", "20200101"): (1, 0)}
    latest = routing.latest_event_date(routed).first()
    assert (latest.version, latest.records) == ("20200101", 3)
    assert routing.latest_event_date(routed, after="20200101").count() == 0


def test_windowed_sales_worked_example(spark):
    events = [("buy", "u1", "100", T), ("view", "u1", "50", T + 1000), ("buy", None, "300", T + 2000),
              ("view", "u1", "50", T + 2500), ("view", "u2", "10", T + 3600000), ("buy", "u3", "200", T + 3000),
              ("buy", "u4", "abc", T + 4000), ("buy", "u4", None, T + 4000)]
    recs = records(spark, [{"event_type": e, "uid": u, "item_price": p, "timestamp": t} for e, u, p, t in events])
    got = {r.start_ts: r for r in sales.windowed_sales(sales.timed_events(recs)).collect()}
    first, second = got[T // 1000], got[T // 1000 + 3600]
    assert (first.revenue, first.visitors, first.purchases, first.end_ts) == (600.0, 6, 5, T // 1000 + 3600)
    assert first.aov == pytest.approx(120.0)
    assert (second.revenue, second.visitors, second.purchases, second.aov) == (0.0, 1, 0, None)
    msgs = {r.key: json.loads(r.value) for r in sales.keyed_messages(sales.windowed_sales(sales.timed_events(recs))).collect()}
    assert list(msgs[str(T // 1000 + 3600)]) == ["revenue", "visitors", "purchases", "start_ts", "end_ts"]
    assert list(msgs[str(T // 1000)]) == ["revenue", "visitors", "purchases", "aov", "start_ts", "end_ts"]


def test_category_split_adds_up(spark, sf001):
    total = {r.start_ts: r for r in sales.windowed_sales_batch_from_tables(spark, sf001).collect()}
    split = sales.hourly_sales_by_category_from_tables(spark, sf001).groupBy("start_ts").agg(
        F.sum("revenue").alias("revenue"), F.sum("visitors").alias("visitors"), F.sum("purchases").alias("purchases"))
    for r in split.collect():
        assert r.revenue == pytest.approx(total[r.start_ts].revenue)
        assert (r.visitors, r.purchases) == (total[r.start_ts].visitors, total[r.start_ts].purchases)
    assert len(total) == split.count()


def test_unique_visitors_within_bounds(spark, sf001):
    events = sales._events(spark, sf001)
    exact = {r.start_ts: r.n for r in events.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count_distinct("uid").alias("n")).select(F.unix_seconds(F.col("w.start")).alias("start_ts"), "n").collect()}
    got = {r.start_ts: r.unique_visitors for r in sales.approx_hourly_unique_visitors_from_tables(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n < 50:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.1 * n


def test_late_events(spark):
    recs = records(spark, [{"event_type": "view", "uid": "u", "timestamp": T}], arrival_ms=T + 7200500)
    r = sales.late_events_per_window(sales.timed_events(recs)).first()
    assert (r.events, r.late_events, r.max_delay_s) == (1, 1, 7200)


def test_partitioned_json_round_trip(spark, tmp_path):
    from pyspark.sql.utils import AnalysisException

    from clickmart.sources import files
    rows = [("Books", "view", "B-1", "5.50", T, "u1", "20200101", "20200101"),
            (None, "view", None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "category string, event_type string, item_id string, item_price string, "
                                     "timestamp bigint, uid string, date string, p_date string")
    path = str(tmp_path / "view")
    files.write_partitioned_json(df, path)
    back = files.read_partitioned_events(spark, path)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    with pytest.raises(AnalysisException):
        files.write_partitioned_json(df, path)


def test_times_beyond_the_calendar_stop_nothing(spark):
    """Seconds, microseconds, nanoseconds and the largest long as event times."""
    times = [1709251200000, 1709251200, 1709251200000000, 1709251200000000000, 2**63 - 1]
    rows = [(0, i, bytearray(f'{{"event_type":"buy","item_price":5,"uid":"u","timestamp":{t}}}', "utf-8"))
            for i, t in enumerate(times)]
    records = spark.createDataFrame(rows, "partition INT, offset BIGINT, value BINARY")
    days = [r["date"] for r in routing.route_events(records).orderBy("timestamp").collect()]
    assert days == ["19700120", "20240301", None, None, None]
    arrived = records.withColumn("timestamp", F.current_timestamp())
    assert sales.windowed_sales(sales.timed_events(arrived)).agg(F.sum("revenue")).first()[0] == 10.0


def test_only_decimal_prices_count(spark):
    prices = ['"NaN"', '"Infinity"', '"5d"', '"7.5"', "2", "null"]
    rows = [(bytearray(f'{{"event_type":"buy","item_price":{p},"uid":"u","timestamp":1709251200000}}', "utf-8"),)
            for p in prices]
    records = spark.createDataFrame(rows, "value BINARY").withColumn("timestamp", F.current_timestamp())
    row = sales.windowed_sales(sales.timed_events(records)).first()
    assert (row["revenue"], row["purchases"]) == (9.5, 6)


def test_a_value_is_either_parsed_or_quarantined(spark):
    """The values are deliberately corrupted for the test."""
    values = [b'{"timestamp":1}', b'{"timestamp":1} junk', b'{"timestamp":1}{"b":2}', b"{'timestamp':1}",
              b'{"timestamp":1,"uid":"\xff"}', b"[1]", b"", None]
    records = spark.createDataFrame([(0, i, v if v is None else bytearray(v)) for i, v in enumerate(values)],
                                    "partition INT, offset BIGINT, value BINARY")
    from clickmart.plans import messages
    parsed = {r["offset"] for r in messages.parse_messages(records).where("timestamp is not null").collect()}
    bad = {r["offset"] for r in messages.quarantine_bad_messages(records).collect()}
    assert parsed == {0} and bad == set(range(1, 8))


def test_routing_resumes_after_a_failure_between_the_folders(spark, tmp_path):
    rows = [(0, i, bytearray(f'{{"event_type":"{kind}","timestamp":1709251200000}}', "utf-8"))
            for i, kind in enumerate(["buy", "view", "view"])]
    routed = routing.route_events(spark.createDataFrame(rows, "partition INT, offset BIGINT, value BINARY"))
    prefix = str(tmp_path / "routed")
    routed.where("kind = 'buy'").select(*routing.ROUTED_COLUMNS).write.partitionBy("p_date").json(f"{prefix}/buy")
    with pytest.raises(routing.OutputExists):
        routing.write_routed(spark, routed, prefix)
    routing.write_routed(spark, routed, prefix, resume=True)
    assert [routing.read_routed_events(spark, prefix, kind).count() for kind in routing.KINDS] == [1, 2]
