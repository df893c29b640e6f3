"""Generated inputs: the decoded-domain rule and the event parse agree with
plain-Python statements of the same rules."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickmart.functions import urls
from clickmart.plans import messages
from test_functions import decoded_domain
from test_messages import python_event

PIECES = st.sampled_from(["http://", "HTTPS://", "ftp://", "file://", " ", "www.", "WWW.", "a", "Б", "_", ".", ":",
                          "80", "/", "?", "#", "@", "u:p@", "[::1]", "%", "%2", "%2F", "%3A", "%zz", "%C3", "%A9",
                          "%D0%91", "%FF", "+", "%2B", "%EF%BF%BD", "�", "-", "x.ru", "javascript:"])
URLS = st.lists(PIECES, min_size=0, max_size=8).map("".join)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(URLS, min_size=1, max_size=60))
def test_decoded_domain_agrees_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "url string")
    for r in df.select("url", urls.url_domain(F.col("url")).alias("d")).collect():
        assert r.d == decoded_domain(r.url), r.url


SCALARS = st.one_of(st.none(), st.booleans(), st.integers(-10**15, 10**15), st.text(max_size=5),
                    st.floats(allow_nan=False, allow_infinity=False, width=32))
EVENTS = st.dictionaries(st.sampled_from(["category", "event_type", "item_id", "uid", "timestamp", "extra"]),
                         SCALARS, max_size=6)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(EVENTS.map(json.dumps), st.sampled_from(["", "{", "[1]", "null", "{\"a\":"])),
                min_size=1, max_size=40))
def test_event_parse_agrees_with_json_module(spark, texts):
    rows = [(0, i, t.encode()) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value binary")
    got = {r.offset: r for r in messages.parse_messages(df).collect()}
    for i, text in enumerate(texts):
        want = python_event(text.encode())
        obj = json.loads(text) if text not in ("", "{", "{\"a\":") else None
        for f in ("category", "event_type", "item_id", "uid"):
            value = obj.get(f) if isinstance(obj, dict) else None
            if value is None or isinstance(value, str):
                assert got[i][f] == want[f], (text, f)
            else:
                # a non-text JSON value is kept as its JSON text
                assert got[i][f] is not None, (text, f)
        assert got[i]["timestamp"] == want["timestamp"], text
