"""Near-duplicate documents by a Hamming join of MinHash signatures.

A document's set holds its distinct runs of five words.  Its signature has 64
values of 16 bits, each equal in two documents with the probability of their
sets' Jaccard similarity.  Two signatures that differ in fewer than 32 values
differ in at most one value of some chunk of four, so they share one of the 64
keys made by leaving one value out of a chunk: no pair under that distance is
missed.  Documents at a similarity of 0.75 differ in 16 values on average, and
in 32 or more about once in 100,000 pairs.

Documents of equal sets form one class, and only classes are joined.  In a
bucket of one key every class is first compared with the bucket's most central
one, which links a large group of copies without listing its pairs.  Classes
that met the same centre and are still apart are then compared with each other.  Every link is
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.components import connected_components
from clickmart.llm.tables import corpus_table, stored
from clickmart.llm.words import small_batches, visible_words

SHINGLE_WORDS = 5
PERCENT = 75
VALUES, CHUNK = 64, 4
MAX_DISTANCE = 2 * (VALUES // CHUNK) - 1
TILE = 1024
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                    0xD6E8FEB86659FD93], np.uint64)
_random = np.random.default_rng(20240301)
_FACTORS = _random.integers(1, 1 << 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, VALUES, np.uint64)


class _WordHashes(dict):
    """64-bit hashes of words, kept while a batch is worked on."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(words: list[bytes], hashes: dict[bytes, int]) -> np.ndarray:
    """The sorted distinct hashes of all runs of five words; of the whole
    sequence if it is shorter; empty without words."""
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return values
    runs = len(words) - size + 1
    total = np.full(runs, size, np.uint64)
    for place in range(size):
        total += values[place:place + runs] * _PLACES[place]
        total ^= total >> np.uint64(31)
    total *= _MIX
    total ^= total >> np.uint64(29)
    return np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """64 MinHash values of a set, cut to 16 bits."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        part = shingles[start:start + 1024, None] * _FACTORS
        part ^= _SHIFTS
        np.minimum(least, part.min(0), out=least)
    return ((least * _MIX) >> np.uint64(48)).astype("<u2")


def similar(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether the sets' intersection is ``percent`` of their union or more."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def sketches(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the set, and ``signature``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in small_batches(batches):
            if len(hashes) > 300_000:
                hashes.clear()
            sets = [shingle_set(visible_words(text), hashes) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(map(len, sets), pa.int64()),
                pa.array([xxhash.xxh3_128_digest(found.tobytes()) for found in sets], pa.binary()),
                pa.array([signature(found).tobytes() if len(found) else None for found in sets], pa.binary()),
            ], ["doc_id", "n_shingles", "digest", "signature"])

    return documents.mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, signature binary")


def _bucket_keys(classes: DataFrame) -> DataFrame:
    """``doc_id`` and ``key``: one row for each way to leave one value out of
    one chunk of the signature."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u2").reshape(-1, VALUES // CHUNK, CHUNK)
            out = np.empty((len(values), VALUES), np.uint64)
            for left_out in range(CHUNK):
                rest = np.delete(values, left_out, 2).astype(np.uint64)
                packed = rest[..., 0] << np.uint64(32) | rest[..., 1] << np.uint64(16) | rest[..., 2]
                number = np.arange(VALUES // CHUNK, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(left_out)
                out[:, left_out::CHUNK] = (packed << np.uint64(6) | number) * _MIX
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), VALUES)), pa.array(out.ravel().view(np.int64))],
                ["doc_id", "key"])

    return classes.select("doc_id", "signature").mapInArrow(keys, "doc_id long, key long")


def _close(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose signatures are under the distance threshold."""
    signatures = classes.select("doc_id", "signature")
    both = pairs.join(signatures.toDF("a", "signature_a"), "a").join(signatures.toDF("b", "signature_b"), "b")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(name).to_pylist()), "<u2").reshape(-1, VALUES)
                           for name in ("signature_a", "signature_b"))
            yield batch.select(["a", "b"]).filter(pa.array((left != right).sum(1) <= MAX_DISTANCE))

    return both.select("a", "b", "signature_a", "signature_b").mapInArrow(keep, "a long, b long")


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int = PERCENT, members: int = 500) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar.

    The texts of up to ``members`` partners of one ``b`` meet its own text in a
    task, one after the other, so a much-compared document is spread out."""
    pairs = stored(pairs, "pairs")
    sizes = pairs.groupBy("b").agg(F.ceil(F.count("*") / members).alias("parts"))
    dealt = pairs.join(sizes, "b").withColumn("part", F.pmod(F.xxhash64("a"), "parts"))
    asked = dealt.select(F.col("a").alias("doc_id"), "b", "part", F.lit(1).alias("turn")).unionByName(
        dealt.select(F.col("b").alias("doc_id"), "b", "part", F.lit(0).alias("turn")).distinct())
    rows = asked.join(texts, "doc_id").repartition("b", "part").sortWithinPartitions("b", "part", "turn")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, own = _WordHashes(), None
        for batch in small_batches(batches):
            if len(hashes) > 300_000:
                hashes.clear()
            found = []
            for doc_id, b, turn, text in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "b", "turn", "text"))):
                shingles = shingle_set(visible_words(text), hashes)
                if turn == 0:
                    own = shingles
                elif similar(shingles, own, percent):
                    found.append((doc_id, b))
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.int64()),
                                              pa.array([b for _, b in found], pa.int64())], ["a", "b"])

    return stored(rows.select("doc_id", "b", "turn", "text").mapInArrow(compare, "a long, b long"), "links")


def _with_centres(buckets: DataFrame) -> DataFrame:
    """Pairs of each class with its buckets' most central class: the one whose
    own buckets hold the most classes."""
    weights = buckets.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    centres = buckets.join(weights, "doc_id").groupBy("key").agg(
        F.max(F.struct("weight", (-F.col("doc_id")).alias("id"))).alias("top"))
    return buckets.join(centres.select("key", (-F.col("top.id")).alias("b")), "key").where("doc_id <> b").select(
        F.col("doc_id").alias("a"), "b").distinct()


def _links_apart(stars: DataFrame, components: DataFrame, classes: DataFrame, texts: DataFrame,
                 percent: int) -> DataFrame:
    """Links between classes that were compared with the same centre and are
    not yet in one component: any two classes that share a bucket are in one
    such group.  Large groups are compared tile by tile.  A tile gives no more
    links than connect its components."""
    members = stars.select(F.col("a").alias("doc_id"), F.col("b").alias("centre")).unionByName(
        stars.select(F.col("b").alias("doc_id"), F.col("b").alias("centre")).distinct())
    members = members.join(components.toDF("doc_id", "component"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    groups = members.groupBy("centre").agg(
        F.ceil(F.count("*") / TILE).cast("int").alias("tiles"), F.count("*").alias("size"),
        F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high and size > 2")
    rows = members.join(groups.select("centre", "tiles"), "centre").withColumn(
        "tile", F.pmod(F.xxhash64("doc_id"), "tiles").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    rows = rows.select("centre", F.least("tile", "other").alias("row"), F.greatest("tile", "other").alias("column"),
                       "doc_id", "component").join(classes.select("doc_id", "signature"), "doc_id").join(texts, "doc_id")

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, hashes = table.column("doc_id").to_pylist(), _WordHashes()
        _, labels = np.unique(table.column("component").to_numpy(), return_inverse=True)
        values = np.frombuffer(b"".join(table.column("signature").to_pylist()), "<u2").reshape(-1, VALUES)
        sets: dict[int, np.ndarray] = {}

        def set_of(at: int) -> np.ndarray:
            if at not in sets:
                sets[at] = shingle_set(visible_words(table.column("text")[at].as_py()), hashes)
            return sets[at]

        found = []
        for at in range(len(ids) - 1):
            near = at + 1 + np.flatnonzero((labels[at + 1:] != labels[at])
                                           & ((values[at + 1:] != values[at]).sum(1) <= MAX_DISTANCE))
            for other in near.tolist():
                if labels[other] != labels[at] and similar(set_of(at), set_of(other), percent):
                    found.append((ids[at], ids[other]))
                    labels[labels == labels[other]] = labels[at]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return stored(rows.groupBy("centre", "row", "column").applyInArrow(compare, "a long, b long"), "links")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to) and ``kept``, true for that document.

    Null and empty texts have no shingles and stay alone.  Rows with a null id
    are returned unlinked, with a null component, and are kept.  An id that
    occurs twice stands for one document, whose texts are linked."""
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    drawn = stored(sketches(texts), "sketches")
    classes = stored(drawn.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "classes")
    # Few keys are shared and few classes are compared.  Both lists are stored
    # before they are joined, so that Spark plans by their true size and moves
    # neither all keys nor all texts to meet a short list.
    keys = _bucket_keys(classes)
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "shared")
    buckets = stored(keys.join(shared, "key"), "buckets")
    stars = stored(_with_centres(buckets), "stars")
    compared = stored(stars.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    texts = stored(texts.join(compared, "doc_id", "left_semi"), "texts")
    links = confirmed(_close(stars, classes), texts, percent)
    more = _links_apart(stars, connected_components(links), classes, texts, percent)
    same = drawn.join(classes.select("digest", F.col("doc_id").alias("b")), "digest").where("doc_id <> b").select(
        F.col("doc_id").alias("a"), "b")
    components = connected_components(links.unionByName(more).unionByName(same))
    return drawn.join(components, drawn["doc_id"] == components["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicates_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates(corpus_table(spark, root, "documents"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one of each group of near-duplicates, all columns.

    NULL and empty texts and rows without an id stay; rows that share an id go
    together.  The ids to drop are stored first, so that Spark plans by their
    size."""
    dropped = stored(near_duplicates(documents).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped")), "dropped")
    return documents.join(dropped, documents["doc_id"] == dropped["_dropped"], "left_anti")
