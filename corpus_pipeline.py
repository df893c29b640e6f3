"""Prepare the ``documents`` table for training, stage by stage.

Every stage gets what the one before it kept, written as Parquet and read
again, so a restarted job goes on from the last finished stage's table and no
stage recomputes another.  All but the last return the columns of
``documents``; the last encodes the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.llm import decontamination, near_duplicates, prefix_bpe, secret_scan, toxicity
from clickmart.llm.tables import corpus_table, ship_package
from clickmart.session import run_folder


def toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    return toxicity.drop_toxic(docs, corpus_table(spark, sf_dir, "labels"))


def copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    ship_package(spark)
    return near_duplicates.drop_near_duplicates(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.remove_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secret_scan.redact_secrets(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text; returns its ids and what they decode to as digests."""
    ship_package(spark)
    return prefix_bpe.encoding_digests(docs)


STAGES = [
    ("toxicity", toxic_documents),
    ("near_duplicates", copies),
    ("decontamination", benchmark_passages),
    ("secrets", secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    folder = run_folder(spark, "corpus")
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
