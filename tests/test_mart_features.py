"""The client mart and the web features: worked examples and laws."""

import pytest
from pyspark.sql import functions as F

from clickmart.plans import mart

T = 1577836800000  # Wednesday 2020-01-01 00:00:00 UTC
H = 3600000


def weblogs(spark, rows):
    return spark.createDataFrame(rows, "uid string, visits array<struct<timestamp:bigint,url:string>>")


def test_mart_worked_example(spark):
    clients = spark.createDataFrame([("u1", "F", 17), ("u2", "M", 55), ("u3", "F", None)], "uid string, gender string, age int")
    shop = spark.createDataFrame([("u1", "Mobile-phones"), ("u1", "Mobile-phones"), ("u2", "Home Garden"), (None, "Books")],
                                 "uid string, category string")
    logs = weblogs(spark, [("u1", [(T, "http://www.a.ru/"), (T, "http://z.ru/")])])
    cats = spark.createDataFrame([("a.ru", "Auto Moto")], "domain string, category string")
    rows = {r.uid: r.asDict() for r in mart.client_mart(clients, shop, logs, cats).collect()}
    assert rows["u1"] == {"uid": "u1", "gender": "F", "age_cat": "18-24", "shop_home_garden": 0,
                          "shop_mobile_phones": 2, "web_auto_moto": 1}
    assert rows["u2"] == {"uid": "u2", "gender": "M", "age_cat": ">=55", "shop_home_garden": 1,
                          "shop_mobile_phones": 0, "web_auto_moto": None}
    assert rows["u3"] == {"uid": "u3", "gender": "F", "age_cat": None, "shop_home_garden": None,
                          "shop_mobile_phones": None, "web_auto_moto": None}
    missing = {r.domain: (r.visits, r.users) for r in mart.uncategorised_domains(logs, cats).collect()}
    assert missing == {"z.ru": (1, 1)}


def test_two_category_domain_counts_in_both(spark, sf001):
    visits = mart.visit_categories_from_tables(spark, sf001)
    assert visits.where(F.col("label") != F.concat(F.lit("web_"), F.lower(F.translate("category", "- ", "__")))).count() == 0
    uncategorised = mart.uncategorised_domains_from_tables(spark, sf001)
    assert uncategorised.join(visits.select("domain").distinct(), "domain").count() == 0


def test_flat_visits_row_count(spark, sf001):
    from clickmart.sources.tables import read_table
    logs = read_table(spark, sf001, "weblogs")
    want = logs.select(F.explode("visits")).count()
    assert mart.flat_visits_from_tables(spark, sf001).count() == want


def test_categories_match_brute_force_on_odd_tables(spark):
    import collections
    import os

    import pyarrow.parquet as pq

    from conftest import data_dir
    from test_functions import decoded_domain
    root = data_dir("odd")
    cats = collections.defaultdict(set)
    for r in pq.read_table(os.path.join(root, "domain_cats.parquet")).to_pylist():
        cats[r["domain"]].add(r["category"])
    visits, users = collections.Counter(), collections.defaultdict(set)
    matched = collections.Counter()
    for row in pq.read_table(os.path.join(root, "weblogs.parquet")).to_pylist():
        for v in row["visits"] or []:
            if row["uid"] is None or v["url"] is None:
                continue
            d = decoded_domain(v["url"])
            if d in cats:
                for c in cats[d]:
                    matched[(row["uid"], d, c)] += 1
            else:
                visits[d] += 1
                users[d].add(row["uid"])
    got = collections.Counter((r.uid, r.domain, r.category) for r in mart.visit_categories_from_tables(spark, root).collect())
    assert got == matched
    missing = {r.domain: (r.visits, r.users) for r in mart.uncategorised_domains_from_tables(spark, root).collect()}
    assert missing == {d: (visits[d], len(users[d])) for d in visits}
