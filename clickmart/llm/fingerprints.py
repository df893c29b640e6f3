"""Document fingerprints by consistent weighted sampling.

A text is a set of weighted terms: its words, each weighing its number of
occurrences times its length, so that short function words count little.  For
each of 64 samples every term draws two gamma variates and a uniform one from
its own hash, which together with its weight give it a rank; the term of lowest
rank, with the step of its weight, is the sample.  Two texts agree in a sample
with the probability of their generalised Jaccard similarity, the sum of the
smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.llm.tables import corpus_table
from clickmart.llm.words import letter_words, small_batches

SAMPLES = 64
MAX_BLOCKS, BLOCK_ROWS = 100_000, 500
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_STREAMS = np.arange(1, 3 * SAMPLES + 1, dtype=np.uint64) * _GOLDEN


def _mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers in place, so that all bits depend on all."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def _uniform(bits: np.ndarray) -> np.ndarray:
    return (bits.astype(np.float32) + np.float32(0.5)) * np.float32(2.0 ** -32)


def term_samples(terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For hashed terms and their weights the rank and the 16-bit code of each
    in every sample; the code stands for the term and the step of its weight."""
    ranks = np.empty((len(terms), SAMPLES), np.float32)
    codes = np.empty((len(terms), SAMPLES), np.uint16)
    for start in range(0, len(terms), 2048):
        part = slice(start, start + 2048)
        bits = _mix(terms[part, None] ^ _STREAMS)
        high, low = _uniform(bits >> np.uint64(32)), _uniform(bits & np.uint64(0xFFFFFFFF))
        gamma = -np.log(high[:, :2 * SAMPLES] * low[:, :2 * SAMPLES] + np.float32(1e-30))
        scale, draw, shift = gamma[:, :SAMPLES], gamma[:, SAMPLES:], high[:, 2 * SAMPLES:]
        step = np.floor(np.log(weights[part, None].astype(np.float32)) / scale + shift)
        ranks[part] = np.log(draw) - scale * (step - shift) - scale
        codes[part] = (_mix(terms[part, None] + step.astype(np.int64).view(np.uint64) * _GOLDEN) >> np.uint64(48))
    return ranks, codes


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of 64 16-bit samples for each text; zeros for one without words."""
    numbers: dict[tuple[bytes, int], int] = {}
    rows = [[numbers.setdefault(term, len(numbers)) for term in Counter(letter_words(text)).items()] for text in texts]
    hashed = np.fromiter((xxhash.xxh3_64_intdigest(word) for word, _ in numbers), np.uint64, len(numbers))
    weights = np.fromiter((count * len(word) for word, count in numbers), np.float32, len(numbers))
    ranks, codes = term_samples(hashed, weights)
    out = np.zeros((len(texts), SAMPLES), np.uint16)
    columns = np.arange(SAMPLES)
    for at, found in enumerate(rows):
        best = np.full(SAMPLES, np.inf, np.float32)
        for start in range(0, len(found), 4096):
            part = np.array(found[start:start + 4096])
            lowest = ranks[part].argmin(0)
            rank = ranks[part[lowest], columns]
            out[at] = np.where(rank < best, codes[part[lowest], columns], out[at])
            best = np.minimum(best, rank)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of samples in which fingerprints agree, row by row."""
    return (a == b).mean(-1)


def fingerprint_table(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (256 hexadecimal digits) of every text.
    Null and empty texts have no terms and share the fingerprint of zeros."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = fingerprints([text or "" for text in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([row.tobytes().hex() for row in rows])], ["doc_id", "fingerprint"])

    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        sample, "doc_id long, fingerprint string")


def with_next(documents: DataFrame) -> DataFrame:
    """The rows in blocks of descending ``doc_id``, each block followed by the
    first row of the next one (``ahead`` is 1), and the last by the very first.

    A block is a range of ids.  There are at most ``MAX_BLOCKS`` of them, so
    the table of their first ids is small enough to broadcast."""
    low, high, rows = documents.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    width = max(1, -(-((high or 0) - (low or 0) + 1) // max(1, min(MAX_BLOCKS, rows // BLOCK_ROWS))))
    blocked = documents.withColumn("block", F.coalesce(
        F.expr(f"({high or 0}L - doc_id) div {width}L"), F.lit(MAX_BLOCKS + 1).cast("long")))
    order = Window.orderBy("block")
    first = blocked.groupBy("block").agg(F.max("doc_id").alias("first_id")).select(
        "first_id", F.coalesce(F.lag("block").over(order), F.max("block").over(
            order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("block"))
    ahead = documents.join(F.broadcast(first), documents["doc_id"].eqNullSafe(first["first_id"])).drop("first_id")
    return (blocked.withColumn("ahead", F.lit(0)).unionByName(ahead.withColumn("ahead", F.lit(1)))
            .repartition("block").sortWithinPartitions("block", "ahead", F.desc("doc_id"), "text"))


def edit_likeness(documents: DataFrame) -> DataFrame:
    """How fingerprints follow an edit.  Each text is compared with a copy whose
    last third is replaced by the start of the next document, and with that
    document, in descending order of the ids (the first follows the last).

    Null texts count as empty.  Rows that share an id are ordered by text."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for batch in small_batches(batches, 2 << 20):
            rows = waiting + list(zip(*(column.to_pylist() for column in batch.columns)))
            pairs = [(at, at + 1) for at in range(len(rows) - 1) if not rows[at][1] and rows[at][0] == rows[at + 1][0]]
            texts = [row[3] or "" for row in rows]
            edited = []
            for at, after in pairs:
                cut = len(texts[at]) // 3
                edited.append(texts[at][:len(texts[at]) - cut] + texts[after][:cut])
            found = fingerprints(texts + edited)
            own, other = found[[at for at, _ in pairs]], found[[after for _, after in pairs]]
            changed = found[len(texts):]
            yield pa.RecordBatch.from_arrays([
                pa.array([rows[at][2] for at, _ in pairs], pa.int64()),
                pa.array([len(texts[at]) for at, _ in pairs], pa.int64()),
                pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
                pa.array([row.tobytes().hex() for row in own], pa.string()),
                pa.array([row.tobytes().hex() for row in changed], pa.string()),
                pa.array(likeness(own, changed), pa.float64()), pa.array(likeness(own, other), pa.float64()),
            ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
            waiting = rows[-1:]

    return with_next(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).select(
        "block", "ahead", "doc_id", "text").mapInArrow(compare, (
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double"))


def edit_likeness_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return edit_likeness(corpus_table(spark, root, "documents"))
