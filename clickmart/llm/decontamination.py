"""Find benchmark passages in a corpus with suffix arrays.

The corpus is taken in shards of a few thousand documents.  The word positions
of a shard are sorted by the words that follow them (a suffix array), and every
suffix of every benchmark text is looked up by binary search, which gives all
verbatim matches and where they stand.  A passage counts from ``window`` words
on; a benchmark text of fewer words counts as a whole.

A position enters the array only if the words after it all occur in the
benchmark, for as many words as the shortest passage has; no other position can
start a match, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.tables import corpus_table, stored
from clickmart.llm.words import letter_words, small_batches

WINDOW = 10
# Benchmark text that one pass over the corpus looks for, held by every task.
PASS_BYTES = 32 << 20


class Passages:
    """All windows of some benchmark texts, as rows of word numbers."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.names = [name for name, _ in items]
        self.numbers: dict[bytes, int] = {}
        found: dict[int, list[tuple[int, int, list[int]]]] = {}
        for item, (_, text) in enumerate(items):
            ids = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in letter_words(text)]
            size = min(window, len(ids))
            for start in range(len(ids) - size + 1 if ids else 0):
                found.setdefault(size, []).append((item, start, ids[start:start + size]))
        # By length: the items, the places in them, and the words of each window.
        self.windows = {size: (np.array([row[0] for row in rows]), np.array([row[1] for row in rows]),
                               np.array([row[2] for row in rows], np.int32)) for size, rows in found.items()}
        self.shortest, self.longest = min(found, default=0), max(found, default=0)


class SuffixArray:
    """Sorted suffixes of word numbers; 0 stands for any word that the
    benchmark lacks and for the end of a document."""

    def __init__(self, words: np.ndarray, shortest: int, depth: int):
        known = np.concatenate([[0], np.cumsum(words != 0)])
        last = len(words) - shortest + 1
        starts = np.flatnonzero(known[shortest:shortest + max(last, 0)] - known[:max(last, 0)] == shortest)
        padded = np.concatenate([words, np.zeros(depth, words.dtype)])
        following = padded[starts[:, None] + np.arange(depth)]
        order = np.lexsort(following.T[::-1])
        self.starts, self.following = starts[order], following[order]

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query the first and the end row of the suffixes it starts."""
        return self._bound(queries, False), self._bound(queries, True)

    def _bound(self, queries: np.ndarray, after: bool) -> np.ndarray:
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(self.starts), np.int64)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            suffix, query = self.following[middle, :queries.shape[1]], queries[open_]
            differs = suffix != query
            at = differs.argmax(1)
            rows = np.arange(len(open_))
            less = np.where(differs[rows, at], suffix[rows, at] < query[rows, at], after)
            low[open_] = np.where(less, middle + 1, low[open_])
            high[open_] = np.where(less, high[open_], middle)
        return low


def match_shard(texts: list[str | None], passages: Passages) -> list[tuple[int, list[tuple[int, int]], list[int], int]]:
    """Per text: its number of words, the spans of words inside passages, the
    items that occur in it, and its longest verbatim match in words."""
    number = passages.numbers.get
    split = [letter_words(text) for text in texts]
    sizes = np.array([len(words) + 1 for words in split])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    out = [(len(words), [], [], 0) for words in split]
    if not passages.windows or not texts:
        return out
    ids = np.zeros(offsets[-1], np.int32)
    for offset, words in zip(offsets, split):
        ids[offset:offset + len(words)] = [number(word, 0) for word in words]
    array = SuffixArray(ids, passages.shortest, passages.longest)
    if not len(array.starts):
        return out
    edges = np.zeros(len(ids) + 1, np.int64)
    pairs, longest = [], np.zeros(len(texts), np.int64)
    for size, (items, places, queries) in passages.windows.items():
        first, end = array.find(queries)
        counts = end - first
        hits = np.flatnonzero(counts)
        if not hits.size:
            continue
        rows = np.repeat(hits, counts[hits])
        rank = np.arange(len(rows)) - np.repeat(np.cumsum(counts[hits]) - counts[hits], counts[hits])
        starts = array.starts[first[rows] + rank]
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + size, -1)
        document = np.searchsorted(offsets, starts, "right") - 1
        pairs.append(np.unique(np.stack([document, items[rows]], 1), axis=0))
        # Windows that follow each other in both texts are one longer match.
        order = np.lexsort([starts, starts - places[rows], items[rows]])
        item, shift, start = items[rows][order], (starts - places[rows])[order], starts[order]
        breaks = np.flatnonzero(np.concatenate([[True], (np.diff(item) != 0) | (np.diff(shift) != 0)
                                                | (np.diff(start) != 1)]))
        lengths = np.diff(np.concatenate([breaks, [len(start)]])) + size - 1
        np.maximum.at(longest, document[order][breaks], lengths)
    inside = np.cumsum(edges[:-1]) > 0
    change = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    for start, end in change.reshape(-1, 2).tolist():
        at = int(np.searchsorted(offsets, start, "right")) - 1
        out[at][1].append((start - int(offsets[at]), end - int(offsets[at])))
    for at, item in np.concatenate(pairs).tolist() if pairs else []:
        out[at][2].append(item)
    return [(n, spans, items, int(length)) for (n, spans, items, _), length in zip(out, longest)]


def _passes(benchmark: DataFrame, item_column: str, text_column: str, pass_bytes: int) -> Iterator[list]:
    """The benchmark in parts of bounded size, streamed through the driver."""
    part, size = [], 0
    for row in benchmark.select(F.col(item_column).cast("string"), F.col(text_column)).toLocalIterator():
        part.append((row[0], row[1]))
        size += len(row[1] or "") + 50
        if size > pass_bytes:
            yield part
            part, size = [], 0
    yield part


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
                  text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
                  pass_bytes: int = PASS_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``spans`` (start and end
    word of each stretch inside benchmark passages), ``items`` (the benchmark
    ids found, sorted) and ``longest``, the longest verbatim match in words.

    A benchmark larger than ``pass_bytes`` takes several passes over the
    corpus, whose spans are united.  Null texts have no words, an empty
    benchmark matches nothing, and repeated items are found alike.  Rows with
    the same ``doc_id`` are separate documents, repeated rows included."""
    spark = documents.sparkSession
    selected = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    schema = "doc_id long, same string, n_words long, spans array<struct<start: long, end: long>>, items array<string>, longest long"
    passes = []
    for part in _passes(benchmark, item_column, item_text_column, pass_bytes):
        held = spark.sparkContext.broadcast(Passages(part, window))

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            passages = held.value
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            for batch in small_batches(batches):
                texts = batch.column(1).to_pylist()
                found = match_shard(texts, passages)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([xxhash.xxh3_128_hexdigest(text or "") for text in texts], pa.string()), pa.array([row[0] for row in found], pa.int64()),
                    pa.array([[{"start": a, "end": b} for a, b in row[1]] for row in found], kind),
                    pa.array([sorted({passages.names[item] or "" for item in row[2]}) for row in found],
                             pa.list_(pa.string())),
                    pa.array([row[3] for row in found], pa.int64()),
                ], ["doc_id", "same", "n_words", "spans", "items", "longest"])

        passes.append(selected.mapInArrow(search, schema))
    if len(passes) == 1:
        return passes[0].drop("same")
    united = passes[0]
    for found in passes[1:]:
        united = united.unionByName(found)
    # Every pass finds each row once, so equal rows are counted and given back.
    copies = (F.count("*") / len(passes)).cast("int")
    return united.groupBy("doc_id", "same").agg(
        F.max("n_words").alias("n_words"), _united(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.max("longest").alias("longest"), copies.alias("copies")).select(
        "doc_id", "n_words", "spans", "items", "longest", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("col")


def _united(spans):
    """Sorted spans with those that touch or overlap joined."""
    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)"), add)


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document how many words stand inside benchmark passages, and a
    digest of the items they come from."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return find_passages(documents, benchmark).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
        "spans", "longest")


def contamination_report_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return contamination_report(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.

    NULL and empty texts stay; rows that share an id go together, and an empty
    benchmark removes nothing.  The ids to drop are stored first, so that Spark
    plans by their size."""
    affected = find_passages(documents, benchmark).where(F.size("spans") > 0).select(F.col("doc_id").alias("_affected"))
    affected = stored(affected, "affected")
    return documents.join(affected, documents["doc_id"] == affected["_affected"], "left_anti")
