"""Parsing shop messages against Python's json module, the quarantine law,
inferred schemas and offset slices."""

import json
import os

import pyarrow.parquet as pq

from clickmart.plans import messages
from conftest import data_dir

FIELDS = ["category", "event_type", "item_id", "item_price", "uid", "timestamp"]


def python_event(value):
    """The declared-schema parse, written with the json module."""
    try:
        obj = json.loads(value.decode("utf-8")) if value else None
    except (ValueError, UnicodeDecodeError):
        obj = None
    if not isinstance(obj, dict):
        return {f: None for f in FIELDS}
    out = {}
    for f in FIELDS[:-1]:
        v = obj.get(f)
        out[f] = v if isinstance(v, str) or v is None else None
    ts = obj.get("timestamp")
    out["timestamp"] = ts if isinstance(ts, int) and not isinstance(ts, bool) else None
    return out


def test_parse_matches_json_module(spark):
    root = data_dir("odd")
    table = pq.read_table(os.path.join(root, "shop_messages.parquet")).to_pylist()
    got = {(r["partition"], r["offset"]): r.asDict()
           for r in messages.parse_shop_messages_from_tables(spark, root).collect()}
    assert len(got) == len(table)
    for rec in table:
        want = python_event(rec["value"])
        have = got[(rec["partition"], rec["offset"])]
        for f in ("category", "event_type", "item_id", "uid", "timestamp"):
            assert have[f] == want[f], (rec["value"], f)
        raw = rec["value"]
        obj = None
        try:
            obj = json.loads(raw.decode("utf-8")) if raw else None
        except (ValueError, UnicodeDecodeError):
            pass
        if isinstance(obj, dict) and isinstance(obj.get("item_price"), (int, float)) and not isinstance(obj.get("item_price"), bool):
            # a number keeps its spelling
            assert have["item_price"] is not None and float(have["item_price"]) == float(obj["item_price"])
            assert have["item_price"] in raw.decode("utf-8")


def test_number_price_keeps_spelling(spark):
    values = [b'{"item_price":5.50,"timestamp":1}', b'{"item_price":"7","timestamp":1}', b'{"item_price":1E3}']
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset bigint, value binary")
    assert [r.item_price for r in messages.parse_messages(df).orderBy("offset").collect()] == ["5.50", "7", "1E3"]


def test_quarantine_and_parsable_rows_make_up_the_table(spark, sf001):
    records = messages._records(spark, sf001)
    bad = messages.quarantine_bad_messages(records)
    good = messages.event_date_keys(records)
    assert bad.count() + good.count() == records.count()
    assert bad.join(good, ["partition", "offset"]).count() == 0
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {
        "null_value", "empty_value", "bad_json", "no_timestamp"}


def test_quarantine_reasons(spark):
    # made-up values for the test: NULL, empty, truncated JSON, no time, good
    values = [None, b"", b'{"a":1', b'{"event_type":"buy"}', b'{"timestamp":5}', b"\xff\xfe"]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset bigint, value binary")
    got = {r.offset: r.reason for r in messages.quarantine_bad_messages(df).collect()}
    assert got == {0: "null_value", 1: "empty_value", 2: "bad_json", 3: "no_timestamp", 5: "bad_json"}


def test_inferred_schema_keeps_extra_fields(spark, sf001):
    df = messages.parse_shop_messages_inferred_from_tables(spark, sf001)
    types = dict(df.dtypes)
    for f in ("category", "event_type", "item_id", "uid"):
        assert types[f] == "string"
    assert types["timestamp"] == "bigint"
    assert "session_id" in types and "referrer" in types
    valid = messages.quarantine_bad_messages_from_tables(spark, sf001).where("reason != 'no_timestamp'").count()
    assert df.count() + valid == messages._records(spark, sf001).count()


def test_offsets(spark, sf001):
    records = messages._records(spark, sf001)
    assert messages.records_from_offsets(records, "earliest").count() == records.count()
    lowest = records.agg({"partition": "min"}).first()[0]
    sliced = messages.records_from_offsets(records, 100)
    want = records.where(f"partition != {lowest} OR offset >= 100").count()
    assert sliced.count() == want
    per_partition = messages.records_from_offsets(records, {lowest: 100, lowest + 1: 5})
    assert per_partition.count() == records.where(
        f"NOT ((partition = {lowest} AND offset < 100) OR (partition = {lowest + 1} AND offset < 5))").count()


def test_item_labels(spark, sf001):
    rows = messages.item_labels_from_tables(spark, sf001).collect()
    assert rows
    for r in rows:
        assert "-" not in r.view_label and " " not in r.view_label
        assert r.view_label == "view_" + r.item_id.lower().replace("-", "_").replace(" ", "_")
        assert r.buy_label == "buy_" + r.view_label[len("view_"):]


def test_inferred_schema_of_odd_values(spark):
    # made-up values: a line break between fields, a mixture, a fraction, text that is no object
    values = [b'{"event_type":"buy",\n"extra":1}', b'{"extra":"x","size":1.5}', b'{"size":2,"a.b":null}', b"[1]", None]
    schema = "partition int, offset bigint, value binary"
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], schema)
    parsed = messages.parse_messages_inferred(spark, df)
    types = dict(parsed.dtypes)
    assert parsed.columns[:8] == ["partition", "offset", *FIELDS]
    assert (types["extra"], types["size"], types["a.b"], types["timestamp"]) == ("string", "double", "string", "bigint")
    rows = {r.offset: r for r in parsed.collect()}
    assert sorted(rows) == [0, 1, 2]
    assert (rows[0].event_type, rows[0].extra, rows[1].extra, rows[2]["size"]) == ("buy", "1", "x", 2.0)
    nothing = messages.parse_messages_inferred(spark, df.where("offset > 2"))
    assert nothing.columns == ["partition", "offset", *FIELDS] and nothing.count() == 0


def test_only_whole_objects_are_events(spark):
    values = ['{"uid":"a","uid":"b","timestamp":1}', '{"uid":"a"} {}', '{"uid":"a"},{}', '{"uid":"a"', "{'uid':'a'}", '[{"uid":"a"}]',
              '{"uid":"a","x":NaN}', '{"uid":"a","timestamp":"5"}', '{"uid":"a","x":{"y":[}}', "null", " "]
    df = spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)], "partition int, offset bigint, value binary")
    assert [r.uid for r in messages.parse_messages(df).orderBy("offset").collect()] == ["b"] + 6 * [None] + ["a"] + 3 * [None]
    reasons = {r.offset: r.reason for r in messages.quarantine_bad_messages(df).collect()}
    assert reasons == {i: "no_timestamp" if i == 7 else "bad_json" for i in range(1, len(values))}


def test_one_parse_per_message(spark, sf0001):
    plan = messages.parse_shop_messages_from_tables(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_inferred_json_files_hold_every_field(spark, tmp_path):
    from clickmart.sources.files import read_json_inferred
    (tmp_path / "a.json").write_text('{"a":1}\n{"a":2.5,"b":"x"}\n')
    (tmp_path / "b.json").write_text('{"c":[1]}\n')
    rows = read_json_inferred(spark, str(tmp_path))
    assert rows.dtypes == [("a", "double"), ("b", "string"), ("c", "array<bigint>")] and rows.count() == 3
