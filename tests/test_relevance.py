"""Domain relevance: the worked example, laws, the sketch bound, brute force
and the file job."""

import collections
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickmart.plans import relevance
from conftest import data_dir
from test_functions import decoded_domain


def small_inputs(spark, segment=("u1",)):
    logs = [("u1", "1", "http%3A%2F%2Fwww.a.ru%2Fx"), ("u1", "2", "http%3A%2F%2Fwww.a.ru%2Fx"),
            ("u2", "3", "http://a.ru/"), ("u1", "4", "http://b.ru/"), ("u2", "5", "http://c.ru/"),
            ("u1", "6", "junk"), ("-", "7", "http://a.ru/"), ("u1", "8", "-"), (None, "9", "http://a.ru/")]
    return (spark.createDataFrame(logs, "uid string, ts string, url string"),
            spark.createDataFrame([(list(segment) + ["u1"],), ([],), (None,)], "autousers array<string>"))


def test_worked_example(spark):
    logs, segment = small_inputs(spark)
    rows = relevance.domain_relevance(logs, segment).collect()
    assert [(r.domain, r.rank) for r in rows] == [("a.ru", 1), ("", 2), ("b.ru", 3), ("c.ru", 4)]
    assert [r.relevance for r in rows] == pytest.approx([1 / 3, 0.25, 0.25, 0.0])
    total = relevance.segment_row_total(logs, segment).first()
    assert (total.segment_rows, total.clean_rows) == (4, 6)


def test_empty_segment_gives_null_relevance(spark):
    logs, _ = small_inputs(spark)
    empty = spark.createDataFrame([([],)], "autousers array<string>")
    assert all(r.relevance is None for r in relevance.domain_relevance_all(logs, empty).collect())
    assert relevance.segment_row_total(logs, empty).first().segment_rows == 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_counts_match_brute_force(spark, sf):
    sf0001 = data_dir(sf)
    logs = pq.read_table(os.path.join(sf0001, "url_logs.parquet")).to_pylist()
    seg = {u for r in pq.read_table(os.path.join(sf0001, "segment_lists.parquet")).to_pylist()
           for u in (r["autousers"] or []) if u is not None}
    rows, seg_rows = collections.Counter(), collections.Counter()
    for r in logs:
        if r["uid"] in (None, "-") or r["url"] in (None, "-"):
            continue
        d = decoded_domain(r["url"])
        rows[d] += 1
        seg_rows[d] += r["uid"] in seg
    got = {r.domain: (r.segment_rows, r.rows)
           for r in relevance.domain_segment_counts_from_tables(spark, sf0001).collect()}
    assert got == {d: (seg_rows[d], rows[d]) for d in rows}
    total = sum(seg_rows.values())
    rel = {r.domain: r.relevance for r in relevance.domain_relevance_all_from_tables(spark, sf0001).collect()}
    for d in rows:
        if total == 0:
            assert rel[d] is None
            continue
        assert rel[d] == pytest.approx(seg_rows[d] ** 2 / (rows[d] * total))
        assert 0.0 <= rel[d] <= 1.0
    top = relevance.domain_relevance_from_tables(spark, sf0001).collect()
    score = (lambda d: 0.0) if total == 0 else (lambda d: -seg_rows[d] ** 2 / (rows[d] * total))
    want = sorted(rows, key=lambda d: (score(d), d.encode()))[:200]
    assert [r.domain for r in top] == want
    assert [r.rank for r in top] == list(range(1, len(want) + 1))


def test_approx_top_domains_bounds(spark, sf001):
    exact = {r.domain: r.rows for r in relevance.domain_segment_counts_from_tables(spark, sf001).collect()}
    n = sum(exact.values())
    got = {r.domain: r.rows_estimate for r in relevance.approx_top_domains_from_tables(spark, sf001).collect()}
    for d, c in exact.items():
        if c >= 0.01 * n:
            assert d in got
        if c < 0.009 * n:
            assert d not in got
    for d, est in got.items():
        assert abs(est - exact[d]) <= 0.001 * n


def test_cleaning_is_idempotent_and_counts_add_up(spark, sf001):
    logs = relevance._logs(spark, sf001)
    once = relevance.clean_url_logs(logs)
    assert once.count() == relevance.clean_url_logs(once).count()
    rejected = sum(r.rows for r in relevance.rejected_url_logs_from_tables(spark, sf001).collect())
    assert rejected + once.count() == logs.count()


def test_url_domains_one_row_per_url(spark, sf001):
    df = relevance.url_domains_from_tables(spark, sf001)
    assert df.count() == df.select("url").distinct().count()
    assert df.where(F.col("domain").isNull()).count() == 0


def test_file_job_writes_one_ordered_tsv(spark, tmp_path):
    logs, segment = small_inputs(spark)
    logs_dir, seg_dir, out = str(tmp_path / "logs"), str(tmp_path / "seg"), str(tmp_path / "out")
    logs.write.option("sep", "\t").csv(logs_dir)
    segment.write.json(seg_dir)
    for _ in range(2):  # the second run replaces the first
        relevance.domain_relevance_job(spark, logs_dir, seg_dir, out, k=3)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    lines = open(os.path.join(out, parts[0]), encoding="utf-8").read().splitlines()
    assert [ln.split("\t")[0] for ln in lines] == ["a.ru", '""', "b.ru"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_broadcast_and_shuffle_plans_agree(spark, sf):
    logs, segment = relevance._logs(spark, data_dir(sf)), relevance._segment(spark, data_dir(sf))
    for fn in (relevance.domain_segment_counts, relevance.segment_row_total):
        small = sorted(fn(logs, segment).collect())
        large = sorted(fn(logs, segment, broadcast_rows=0).collect())
        assert small == large


def test_mart_broadcast_and_shuffle_plans_agree(spark, sf001):
    from clickmart.plans import mart
    logs, cats = mart._weblogs(spark, sf001), mart._cats(spark, sf001)
    for fn in (mart.visit_categories, mart.uncategorised_domains):
        assert sorted(fn(logs, cats).collect(), key=repr) == sorted(fn(logs, cats, broadcast_rows=0).collect(), key=repr)
