"""Timelines, sessions, referring sites, related items, lookalikes and
recommendations, against plain Python and DuckDB."""

import os
import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from clickmart.operators.timelines import attach_latest, session_starts
from clickmart.plans import mart, messages, recommendations, related, relevance, routing, sessions
from clickmart.sources.configured import CatalogTable, MissingColumns

CASES = [
    (sessions.WEB_SESSIONS_SQL, sessions.web_sessions_from_tables),
    (sessions.PURCHASE_REFERRING_DOMAINS_SQL, sessions.purchase_referring_domains_from_tables),
    (related.RELATED_ITEMS_SQL, related.related_items_from_tables),
    (relevance.SEGMENT_LOOKALIKES_SQL, relevance.segment_lookalikes_from_tables),
    (mart.LOAD_CLIENT_MART_SQL, mart.load_client_mart_from_tables),
    (messages.ROUTING_QUARANTINE_REPORT_SQL, routing.routing_quarantine_report_from_tables),
]


@pytest.mark.parametrize("sql,query", CASES, ids=[q.__name__ for _, q in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_query_matches_sql(spark, sql, query, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    con = duckdb.connect()
    for name in ("url_logs", "segment_lists", "client_profiles", "weblogs", "shop_messages", "shop_visits", "domain_cats"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")

    def rows(found):
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in found), key=repr)
    assert rows(query(spark, root).collect()) == rows(con.execute(sql).fetchall())


@pytest.mark.parametrize("block_ms", [7, 50, 10_000])
def test_latest_fact_before_each_row(spark, block_ms):
    rng = random.Random(block_ms)
    facts = [(rng.choice("abc"), rng.randrange(-40, 200), rng.choice("xyz")) for _ in range(60)]
    rows = [(rng.choice("abcd"), rng.randrange(-60, 220), i) for i in range(80)]
    got = attach_latest(spark.createDataFrame(rows, "uid string, time bigint, id int"),
                        spark.createDataFrame(facts, "uid string, time bigint, site string"), "site", block_ms)
    want = {}
    for uid, time, i in rows:
        seen = [(-t, site) for u, t, site in facts if u == uid and t <= time]
        want[i] = min(seen)[1] if seen else None
    assert {r.id: r.site for r in got.collect()} == want


@pytest.mark.parametrize("block_ms", [5, 20, 10_000])
def test_sessions_cross_block_borders(spark, block_ms):
    rng = random.Random(block_ms)
    times = [(uid, rng.randrange(-50, 400)) for uid in "ab" for _ in range(60)] + [("c", 0), ("c", 10), ("c", 21)]
    got = session_starts(spark.createDataFrame(times, "uid string, time bigint"), 10, block_ms)
    want = {}
    for uid in "abc":
        before = start = None
        for t in sorted({t for u, t in times if u == uid}):
            start = t if before is None or t - before > 10 else start
            before = want[uid, t] = t, start
            before = t
    assert {(r.uid, r.time): (r.time, r.start) for r in got.collect()} == want


def test_common_buyers_do_not_depend_on_chunks(spark):
    rng = random.Random(5)
    bought = sorted({(rng.choice("abcd"), f"i{rng.randrange(25)}") for _ in range(70)} | {("e", "i1")})
    want = defaultdict(int)
    for u, x in bought:
        for v, y in bought:
            if u == v and x != y:
                want[x, y] += 1
    rows = spark.createDataFrame(bought, "uid string, item string")
    for chunk in (3, 128):
        got = {(r.item, r.related_item): r.common_buyers for r in related.common_buyers(rows, chunk).collect()}
        assert got == want


def test_predictions_keep_the_error_limit(spark, sf001):
    ratings = recommendations.valid_ratings(spark.read.parquet(f"{sf001}/ratings.parquet")).collect()
    got = {(r.user_id, r.item_id): r.prediction for r in recommendations.rating_predictions_from_tables(spark, sf001).collect()}
    training = [r for r in ratings if r.ts < recommendations.TRAIN_BEFORE]
    later = [r for r in ratings if r.ts >= recommendations.TRAIN_BEFORE]
    assert set(got) == {(r.user_id, r.item_id) for r in later} and all(1 <= p <= 5 for p in got.values())
    mean = sum(r.rating for r in training) / len(training)
    items = defaultdict(list)
    for r in training:
        items[r.item_id].append(r.rating)

    def error(predict):
        return (sum((predict(r) - r.rating) ** 2 for r in later) / len(later)) ** 0.5
    plain = error(lambda r: (sum(items[r.item_id]) + 5 * mean) / (len(items[r.item_id]) + 5))
    assert error(lambda r: got[r.user_id, r.item_id]) <= 1.03 * plain


def test_recommendations_are_the_best_unrated_items(spark):
    rng = random.Random(2)
    effects = {i: rng.randrange(4) / 4 for i in range(14)}
    rated = {(u, rng.randrange(14)) for u in range(6) for _ in range(3 * u + 1)} | {(9, i) for i in range(14)}
    model = recommendations.RatingModel(3.0, spark.createDataFrame(list(effects.items()), "item_id bigint, item_effect double"),
                                        spark.createDataFrame([(1, 0.5)], "user_id bigint, user_effect double"))
    got = defaultdict(list)
    for r in recommendations.recommend(model, spark.createDataFrame(sorted(rated), "user_id bigint, item_id bigint"), 4).collect():
        got[r.user_id].append((r["rank"], r.item_id))
    best = sorted(effects, key=lambda i: (-effects[i], i))
    for u in {u for u, _ in rated}:
        free = [i for i in best if (u, i) not in rated][:4]
        assert [i for _, i in sorted(got[u])] == free
        assert [k for k, _ in sorted(got[u])] == list(range(1, len(free) + 1))


def test_model_without_training_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1, 2, 5, recommendations.TRAIN_BEFORE), (1, None, 5, 0), (1, 2, 9, 0)],
                                 "user_id bigint, item_id bigint, rating int, ts bigint")
    assert [tuple(r) for r in recommendations.rating_predictions(rows, str(tmp_path / "model")).collect()] == [(1, 2, 3.0)]
    assert spark.read.parquet(str(tmp_path / "model/recommendations")).count() == 0


def test_catalog_table_keeps_its_definition(spark, tmp_path):
    table = CatalogTable("kept_definition", str(tmp_path / "table"))
    table.replace_rows(spark.createDataFrame([("a", 1, 2), ("b", 3, 4)], "uid string, `shop_a.b` bigint, web_c bigint"))
    table.replace_rows(spark.createDataFrame([("c", 5)], "uid string, `shop_a.b` int"))
    stored = table.read(spark)
    assert stored.dtypes == [("uid", "string"), ("shop_a.b", "bigint"), ("web_c", "bigint")]
    assert [tuple(r) for r in stored.collect()] == [("c", 5, None)]
    with pytest.raises(MissingColumns, match="web_new"):
        table.replace_rows(stored.withColumn("web_new", F.lit(1)))
    spark.sql("DROP TABLE kept_definition")
