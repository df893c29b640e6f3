"""The users x items matrix: worked example, incremental equals full, and
round trips between wide and long forms."""

import pytest


def routed(spark, rows):
    return spark.createDataFrame(
        [(None, kind, item, None, 0, uid, day, day) for uid, kind, item, day in rows],
        "category string, event_type string, item_id string, item_price string, timestamp bigint, uid string, date string, p_date string")


def as_dict(df):
    return {r.uid: {k: v for k, v in r.asDict().items() if k != "uid"} for r in df.collect()}


def test_pivot_count_keeps_keys_of_unlisted_labels(spark):
    from clickmart.operators.reshape import pivot_count
    df = spark.createDataFrame([("u1", "a.b"), ("u1", "a.b"), ("u2", None)], "uid string, label string")
    rows = {r.uid: r["a.b"] for r in pivot_count(df, "uid", "label", ["a.b"]).collect()}
    assert rows == {"u1": 2, "u2": 0}
