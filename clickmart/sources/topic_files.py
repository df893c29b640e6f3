"""A topic archived as Parquet files of topic records (key, value, topic,
partition, offset, timestamp, timestampType), read as a stream.

New files are picked up in the order they arrive, so an archive that is
appended to behaves like the live topic; the stream's checkpoint records
which files were processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.schemas import TOPIC_RECORD


def read_topic_files_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
