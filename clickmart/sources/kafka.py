"""Kafka topics, bounded and streaming.

These need the ``spark-sql-kafka`` connector on the classpath; the option
building is plain Python and is what the tests exercise."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def starting_offsets(topic: str, offset: str | int | dict[int, int] = "earliest",
                     partitions: list[int] | None = None) -> str:
    """The ``startingOffsets`` option.

    ``'earliest'`` stays as is.  A single number applies to the lowest
    partition; when the topic's partitions are given the others start at
    their earliest offset (-2), as a bounded read must name them all.  A
    mapping names a start per partition."""
    if offset == "earliest" or offset == "latest":
        return str(offset)
    if isinstance(offset, dict):
        starts = {int(p): int(o) for p, o in offset.items()}
        for p in partitions or []:
            starts.setdefault(int(p), -2)
    else:
        lowest = min(partitions) if partitions else 0
        starts = {int(p): -2 for p in (partitions or [])}
        starts[lowest] = int(offset)
    return json.dumps({topic: {str(p): o for p, o in sorted(starts.items())}})


def kafka_options(servers: str, topic: str, **extra: str) -> dict[str, str]:
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def topic_partitions(spark: SparkSession, servers: str, topic: str) -> list[int]:
    """The partition numbers of a topic, asked from its brokers."""
    java = spark._jvm
    settings = java.java.util.Properties()
    settings.put("bootstrap.servers", servers)
    admin = java.org.apache.kafka.clients.admin.AdminClient.create(settings)
    try:
        topics = admin.describeTopics(java.java.util.Collections.singletonList(topic)).allTopicNames().get()
        return sorted(found.partition() for found in topics.get(topic).partitions())
    finally:
        admin.close()


def read_kafka_batch(spark: SparkSession, servers: str, topic: str,
                     offset: str | int | dict[int, int] = "earliest",
                     partitions: list[int] | None = None) -> DataFrame:
    """A bounded read from the start offsets to the end present now.  The
    topic's partitions are looked up when the offsets must name them all."""
    if partitions is None and offset not in ("earliest", "latest"):
        partitions = topic_partitions(spark, servers, topic)
    opts = kafka_options(servers, topic, startingOffsets=starting_offsets(topic, offset, partitions),
                         endingOffsets="latest")
    return spark.read.format("kafka").options(**opts).load()


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, offset: str = "latest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic as a stream (a new query starts at ``offset``;
    a restarted one resumes from its checkpoint)."""
    extra = {"startingOffsets": offset}
    if max_offsets_per_trigger:
        extra["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**kafka_options(servers, topic, **extra)).load()


def write_kafka_stream(df: DataFrame, servers: str, topic: str, checkpoint: str,
                       every: str = "5 seconds", output_mode: str = "update"):
    """Publish (key, value) rows to a topic from a checkpointed stream."""
    return (df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .outputMode(output_mode)
            .trigger(processingTime=every)
            .start())
