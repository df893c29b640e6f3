"""External stores: relational tables over JDBC, a Cassandra table and an
Elasticsearch index.  Each reader and writer needs its connector (the JDBC
driver, the Cassandra or Elasticsearch Spark connector) on the classpath; the
option building is plain Python.  Credentials are passed in by the caller,
never stored here."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, table: str, options: dict[str, str] | None = None) -> dict[str, str]:
    opts = {"url": url, "dbtable": table}
    opts.update(options or {})
    return opts


def read_jdbc(spark: SparkSession, url: str, table: str, options: dict[str, str] | None = None) -> DataFrame:
    """Read a table; pass ``partitionColumn``/``lowerBound``/``upperBound``/
    ``numPartitions`` in ``options`` to read it in parallel slices."""
    return spark.read.format("jdbc").options(**jdbc_options(url, table, options)).load()


def write_jdbc(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None,
               truncate: bool = True) -> None:
    """Replace the table's rows.  With ``truncate`` the table definition is
    kept (so a new column fails the write); without it the table is
    recreated from the DataFrame's schema."""
    opts = jdbc_options(url, table, options)
    opts["truncate"] = "true" if truncate else "false"
    df.write.format("jdbc").options(**opts).mode("overwrite").save()


def cassandra_options(keyspace: str, table: str, options: dict[str, str] | None = None) -> dict[str, str]:
    opts = {"keyspace": keyspace, "table": table}
    opts.update(options or {})
    return opts


def read_cassandra(spark: SparkSession, keyspace: str, table: str, options: dict[str, str] | None = None) -> DataFrame:
    return (spark.read.format("org.apache.spark.sql.cassandra")
            .options(**cassandra_options(keyspace, table, options)).load())


def elasticsearch_options(nodes: str, port: int = 9200, options: dict[str, str] | None = None) -> dict[str, str]:
    """Options for reading an index with its document metadata, talking only
    to the given nodes (WAN mode)."""
    opts = {"es.nodes": nodes, "es.port": str(port), "es.nodes.wan.only": "true",
            "es.read.metadata": "true", "es.net.ssl": "false"}
    opts.update(options or {})
    return opts


def read_elasticsearch(spark: SparkSession, index: str, nodes: str, port: int = 9200,
                       options: dict[str, str] | None = None) -> DataFrame:
    return (spark.read.format("org.elasticsearch.spark.sql")
            .options(**elasticsearch_options(nodes, port, options)).load(index))
