"""Command-line jobs and connector options."""

import json
import os

from clickmart import __main__ as cli
from clickmart.sources import kafka, stores


def test_ratings_job_from_settings(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame([(1, 9, 5, 0), (2, 3, 1, 0)], "a bigint, b bigint, c int, d bigint").write.option("sep", "\t").csv(src)
    spark.conf.set("spark.ratings.input", src)
    spark.conf.set("spark.ratings.output", out)
    try:
        cli.run("ratings", spark)
    finally:
        spark.conf.unset("spark.ratings.input")
        spark.conf.unset("spark.ratings.output")
    part = [p for p in os.listdir(out) if p.startswith("part-")][0]
    assert json.loads(open(os.path.join(out, part)).read()) == {"hist_film": [0, 0, 0, 0, 1], "hist_all": [1, 0, 0, 0, 1]}


def test_starting_offsets():
    assert kafka.starting_offsets("t", "earliest") == "earliest"
    assert json.loads(kafka.starting_offsets("t", 100)) == {"t": {"0": 100}}
    assert json.loads(kafka.starting_offsets("t", 100, [1, 2, 3])) == {"t": {"1": 100, "2": -2, "3": -2}}
    assert json.loads(kafka.starting_offsets("t", {2: 7}, [1, 2])) == {"t": {"1": -2, "2": 7}}


def test_store_options():
    assert stores.jdbc_options("jdbc:x", "clients", {"user": "u"}) == {"url": "jdbc:x", "dbtable": "clients", "user": "u"}
    es = stores.elasticsearch_options("host", 9200)
    assert es["es.nodes.wan.only"] == "true" and es["es.read.metadata"] == "true"
    assert stores.cassandra_options("ks", "clients") == {"keyspace": "ks", "table": "clients"}
    assert kafka.kafka_options("s:1", "t", startingOffsets="earliest")["subscribe"] == "t"


def test_run_folders_live_under_the_checkpoint_root(spark):
    from clickmart.session import checkpoint_root, run_folder
    root = checkpoint_root(spark)
    assert spark.sparkContext.getCheckpointDir()
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b and a.startswith(root.rstrip("/") + "/x-")


def test_numeric_offset_names_every_partition(monkeypatch):
    class Reader:
        def format(self, name):
            return self

        def options(self, **options):
            self.given = options
            return self

        def load(self):
            return self.given

    class Session:
        read = Reader()

    monkeypatch.setattr(kafka, "topic_partitions", lambda spark, servers, topic: [0, 1, 2])
    given = kafka.read_kafka_batch(Session(), "s:1", "t", 100)
    assert json.loads(given["startingOffsets"]) == {"t": {"0": 100, "1": -2, "2": -2}}
    assert kafka.read_kafka_batch(Session(), "s:1", "t")["startingOffsets"] == "earliest"


def test_mart_job_from_settings(spark, tmp_path, monkeypatch):
    clients = spark.createDataFrame([("u1", "F", 30), ("u2", "M", 50)], "uid string, gender string, age int")
    shop = spark.createDataFrame([("u1", "Toys"), ("u1", "Toys")], "uid string, category string")
    categories = spark.createDataFrame([("a.ru", "news")], "domain string, category string")
    logs = str(tmp_path / "logs")
    spark.createDataFrame([("u2", [(0, "http://www.a.ru/x")])],
                          "uid string, visits array<struct<timestamp:bigint,url:string>>").write.json(logs)
    written = {}
    monkeypatch.setattr(stores, "read_cassandra", lambda spark, keyspace, table: clients)
    monkeypatch.setattr(stores, "read_elasticsearch", lambda spark, index, nodes: shop)
    monkeypatch.setattr(stores, "read_jdbc", lambda spark, url, table, options: categories)
    monkeypatch.setattr(stores, "write_jdbc", lambda df, url, table, options: written.update({(url, table): df.collect()}))
    settings = {"keyspace": "k", "clients": "c", "es_nodes": "n", "shop_visits": "v", "weblogs": logs,
                "categories_url": "jdbc:a", "categories": "d", "output_url": "jdbc:b", "output": "mart"}
    for key, value in settings.items():
        spark.conf.set(f"spark.mart.{key}", value)
    try:
        cli.run("mart", spark)
    finally:
        for key in settings:
            spark.conf.unset(f"spark.mart.{key}")
    rows = {r.uid: (r.shop_toys, r.web_news) for r in written["jdbc:b", "mart"]}
    assert rows == {"u1": (2, None), "u2": (None, 1)}
