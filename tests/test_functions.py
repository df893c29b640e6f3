"""URL, label and time expressions against hand-worked cases and a plain
Python statement of the same rules."""

import re
import urllib.parse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clickmart.functions import labels, times, urls
from conftest import data_dir


def decoded_domain(url):
    """The decoded rule written out in plain Python."""
    if url is None:
        return None
    if re.search(r"%(?![0-9A-Fa-f]{2})", url):
        return ""
    try:
        text = urllib.parse.unquote_plus(url, encoding="utf-8", errors="strict")
    except UnicodeDecodeError:
        return ""
    m = re.match(r"(?i)^\s*(?:https?|ftp|file)://(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)", text)
    host = m.group(1) if m else ""
    return host[4:] if host.startswith("www.") else host


CASES = [
    ("http%3A%2F%2Fwww.a.ru%2Fx", "a.ru"),
    ("http://a.ru/", "a.ru"),
    ("junk", ""),
    ("%zz", ""),
    ("https://user:pw@www.Host.ru:80/p", "Host.ru"),
    ("http://[::1]:80/", "[::1]"),
    ("  HTTP://a_b.ru/x y", "a_b.ru"),
    ("javascript:alert(1)", ""),
    ("http://%D1%81%D0%B5%D0%BB.test/", "сел.test"),
    ("http://%C3%28.ru/", ""),
    ("http://a.ru%", ""),
    ("ftp://", ""),
    ("http://www2.a.ru", "www2.a.ru"),
    ("http://WWW.a.ru", "WWW.a.ru"),
    ("http://www.www.a.ru", "www.a.ru"),
    ("http://host?x@y", "host"),
    ("http://a+b.ru/", "a b.ru"),
    ("http://a%2Bb.ru/", "a+b.ru"),
    ("", ""),
]


def test_decoded_domain_cases(spark):
    df = spark.createDataFrame([(u,) for u, _ in CASES], "url string")
    got = dict(df.select("url", urls.url_domain(F.col("url")).alias("d")).collect())
    for url, want in CASES:
        assert got[url] == want, url
        assert decoded_domain(url) == want, url


def test_decoded_domain_matches_plain_python_on_odd_logs(spark):
    path = data_dir("odd") + "/url_logs.parquet"
    values = [u for u in pq.read_table(path, columns=["url"]).column("url").to_pylist() if u is not None]
    df = spark.createDataFrame([(u,) for u in set(values)], "url string")
    rows = df.select("url", urls.url_domain(F.col("url")).alias("d")).collect()
    assert rows
    for r in rows:
        assert r.d == decoded_domain(r.url), r.url


def test_parsed_host_and_www_pattern(spark):
    cases = [("http://www.B.ru/", "www.b.ru", "b.ru"), ("http://awwwb.test/", "awwwb.test", "a.test"),
             ("http://www2.b.test/x", "www2.b.test", ".b.test"), ("junk", None, None),
             ("http://a_b.ru/", None, None), ("http://селзел.испытание/x", None, None),
             ("https://u@Host:8080/p?q#f", "host", "host"), ("http://a.ru/путь", "a.ru", "a.ru")]
    df = spark.createDataFrame([(c[0],) for c in cases], "url string")
    got = {r.url: (r.h, r.d) for r in df.select(
        "url", urls.parsed_host(F.col("url")).alias("h"), urls.visit_domain(F.col("url")).alias("d")).collect()}
    for url, host, dom in cases:
        assert got[url] == (host, dom), url


def test_labels_and_age(spark):
    df = spark.createDataFrame([("Kids-toys 26", 17), ("Décor Lights-3", 25), (None, 55), ("a", None), ("b", 54)],
                               "item string, age int")
    rows = df.select(labels.normalize_label("view_", F.col("item")).alias("l"),
                     labels.age_bucket(F.col("age")).alias("a")).collect()
    assert [r.l for r in rows] == ["view_kids_toys_26", "view_décor_lights_3", None, "view_a", "view_b"]
    assert [r.a for r in rows] == ["18-24", "25-34", ">=55", None, "45-54"]


def test_times_are_utc_whatever_the_session_zone(spark):
    t = 1577836800000  # Wednesday 2020-01-01 00:00:00 UTC
    df = spark.createDataFrame([(t,), (t - 1,), (None,), (-1,)], "ms long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = df.select(times.date_key(F.col("ms")).alias("d"), times.hour_of_day(F.col("ms")).alias("h"),
                         times.weekday_label(F.col("ms")).alias("w")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r.d, r.h, r.w) for r in rows] == [("20200101", 0, "wed"), ("20191231", 23, "tue"),
                                               (None, None, None), ("19691231", 23, "wed")]
