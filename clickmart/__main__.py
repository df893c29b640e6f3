"""Run a job from the command line (``spark-submit`` or ``python -m clickmart``).

Jobs take their settings from the Spark configuration, so they can be set
with ``--conf`` at submit time:

* ``ratings``      spark.ratings.input, spark.ratings.output, [spark.ratings.item=9, spark.ratings.strict=false]
* ``relevance``    spark.relevance.logs, spark.relevance.segment, spark.relevance.output, [spark.relevance.top=200]
* ``filter``       spark.filter.kafka_servers, spark.filter.topic_name, spark.filter.offset
                   ('earliest' or a number), spark.filter.output_dir_prefix
* ``agg``          spark.agg.kafka_servers, spark.agg.topic_in, spark.agg.topic_out, spark.agg.checkpoint
* ``users_items``  spark.users_items.input_dir, spark.users_items.output_dir, spark.users_items.update (0 or 1)
* ``features``     spark.features.weblogs (JSON), spark.features.matrix (snapshot folder), spark.features.output
* ``mart``         spark.mart.keyspace and spark.mart.clients (Cassandra table), spark.mart.es_nodes and
                   spark.mart.shop_visits (Elasticsearch index), spark.mart.weblogs (JSON), spark.mart.categories_url
                   and spark.mart.categories, spark.mart.output_url and spark.mart.output (JDBC tables),
                   [spark.mart.user, spark.mart.password]
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from clickmart.session import build_session


def _setting(spark: SparkSession, name: str, default: str | None = None) -> str:
    value = spark.conf.get(name, None) or spark.sparkContext.getConf().get(name, default)
    if value is None:
        raise SystemExit(f"missing setting {name}")
    return value


def run(job: str, spark: SparkSession) -> None:
    def get(name: str, default: str | None = None) -> str:
        return _setting(spark, name, default)

    if job == "ratings":
        from clickmart.plans.ratings import rating_histogram_job
        rating_histogram_job(spark, get("spark.ratings.input"), get("spark.ratings.output"),
                             int(get("spark.ratings.item", "9")), get("spark.ratings.strict", "false") == "true")
    elif job == "relevance":
        from clickmart.plans.relevance import domain_relevance_job
        domain_relevance_job(spark, get("spark.relevance.logs"), get("spark.relevance.segment"),
                             get("spark.relevance.output"), int(get("spark.relevance.top", "200")))
    elif job == "filter":
        from clickmart.plans.routing import route_events_job
        from clickmart.sources.kafka import read_kafka_batch
        offset = get("spark.filter.offset", "earliest")
        records = read_kafka_batch(spark, get("spark.filter.kafka_servers"), get("spark.filter.topic_name"),
                                   offset if offset == "earliest" else int(offset))
        route_events_job(spark, records, get("spark.filter.output_dir_prefix"))
    elif job == "agg":
        from clickmart.sources.kafka import read_kafka_stream
        from clickmart.streaming.jobs import start_sales_to_kafka
        records = read_kafka_stream(spark, get("spark.agg.kafka_servers"), get("spark.agg.topic_in"))
        start_sales_to_kafka(records, get("spark.agg.kafka_servers"), get("spark.agg.topic_out"),
                             get("spark.agg.checkpoint")).awaitTermination()
    elif job == "users_items":
        from clickmart.plans.matrix import users_items_job
        users_items_job(spark, get("spark.users_items.input_dir"), get("spark.users_items.output_dir"),
                        int(get("spark.users_items.update")))
    elif job == "features":
        from clickmart.plans.features import user_features_job
        from clickmart.schemas import WEBLOG
        from clickmart.sources.files import read_json
        from clickmart.sources.snapshots import read_latest_snapshot
        _, matrix = read_latest_snapshot(spark, get("spark.features.matrix"))
        user_features_job(spark, read_json(spark, get("spark.features.weblogs"), WEBLOG), matrix,
                          get("spark.features.output"))
    elif job == "mart":
        from clickmart.plans.mart import client_mart_job
        from clickmart.schemas import WEBLOG
        from clickmart.sources import stores
        from clickmart.sources.files import read_json
        login = {key: get(f"spark.mart.{key}", "") for key in ("user", "password")}
        login = {key: value for key, value in login.items() if value}
        client_mart_job(
            stores.read_cassandra(spark, get("spark.mart.keyspace"), get("spark.mart.clients")),
            stores.read_elasticsearch(spark, get("spark.mart.shop_visits"), get("spark.mart.es_nodes")),
            read_json(spark, get("spark.mart.weblogs"), WEBLOG),
            stores.read_jdbc(spark, get("spark.mart.categories_url"), get("spark.mart.categories"), login),
            get("spark.mart.output_url"), get("spark.mart.output"), login)
    else:
        raise SystemExit(f"unknown job {job!r}; one of ratings, relevance, filter, agg, users_items, features, mart")


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if len(argv) != 1:
        raise SystemExit(__doc__)
    spark = build_session(app_name=f"clickmart-{argv[0]}")
    try:
        run(argv[0], spark)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
