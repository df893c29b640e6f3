"""Group spelling variants of a corpus: typing errors and the words they stand for.

Words are near if they differ by exactly one inserted, deleted or replaced
character.  Then one half of a word is free of errors: each word is looked up
once with an exact left half and an error allowed behind it, and once mirrored,
with an exact right half and an error allowed before it (see ``fm_index``).

The sorted vocabulary is cut into shards of bounded size, each indexed by one
task.  A word is only searched in the shards that hold words with its exact
half, so neither the vocabulary nor an index has to fit into one task.

NULL and empty texts have no words.  Words are of Latin letters up to U+00FF,
with A-Z lower-cased.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.fm_index import WordIndex
from clickmart.llm.tables import ship_package, stored

MIN_LENGTH = 5
MIN_COUNT = 3
# A form must be this many times as frequent as its variant.
DOMINANCE = 2
SHARD_WORDS = 50_000
# Distinct words that a task counts before it passes them on.
HELD_WORDS = 300_000

_LOWER = bytes(byte + 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte >= 0xC0 else 32 for byte in range(256))


def latin_words(text: str | None) -> list[bytes]:
    """The words of a text as Latin-1 bytes."""
    return (text or "").encode("latin-1", "replace").translate(_LOWER).split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def rows():
        found = {word.decode("latin-1"): n for word, n in counts.items() if len(word) >= MIN_LENGTH}
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])
    for batch in batches:
        for text in batch.column(0):
            counts.update(latin_words(text.as_py()))
            if len(counts) > HELD_WORDS:
                yield rows()
                counts.clear()
    yield rows()


def vocabulary(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): words of at least five letters with their number in all texts."""
    ship_package(docs.sparkSession)
    return (docs.select("text").mapInArrow(_count_words, "word STRING, n BIGINT")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _limits(words: DataFrame, shards: int) -> list[str]:
    """The first word of each shard but the first, one for each shard."""
    ranges = words.repartitionByRange(shards, "word").groupBy(F.spark_partition_id()).agg(F.min("word").alias("first"))
    return sorted(row["first"] for row in ranges.collect())[1:]


def _dealt(limits: dict[bool, list[str]]):
    """Send every word to the shard that holds it and those to search it in."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                for mirrored, firsts in limits.items():
                    read = word[::-1] if mirrored else word
                    exact = len(word) - len(word) // 2 if mirrored else len(word) // 2
                    home = bisect_right(firsts, read)
                    for shard in range(bisect_right(firsts, read[:exact]), bisect_right(firsts, read[:exact] + "Ā") + 1):
                        rows.append((mirrored, shard, read, exact, n, shard == home))
            columns = [pa.array(column) for column in zip(*rows)] or [pa.array([], kind) for kind in (
                pa.bool_(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["mirrored", "shard", "word", "exact", "n", "held"])
    return deal


def _search(table: pa.Table) -> pa.Table:
    """For every word searched in one shard: how many near words the shard
    holds, and the most frequent of them."""
    mirrored = table.column("mirrored")[0].as_py()
    held = table.filter(table.column("held"))
    words, counts = held.column("word").to_pylist(), held.column("n").to_numpy()
    queries, exact = table.column("word").to_pylist(), table.column("exact").to_pylist()
    plain = [word[::-1] for word in words] if mirrored else words
    order = np.empty(len(words), dtype=np.int64)
    order[np.array(sorted(range(len(words)), key=plain.__getitem__), dtype=np.int64)] = np.arange(len(words))
    out: dict[str, list] = {"word": [], "n_near": [], "form": [], "form_n": []}
    if words:
        index = WordIndex([word.encode("latin-1") for word in words])
        for query, found in index.near([word.encode("latin-1") for word in queries], exact):
            if mirrored:
                # Words that also share the left half are found by the other search.
                new = [words[b][exact[a] - len(queries[a]):] != queries[a][exact[a]:]
                       for a, b in zip(query.tolist(), found.tolist())]
                query, found = query[new], found[new]
            best = np.lexsort((order[found], -counts[found], query))
            query, found = query[best], found[best]
            asked, first, near = np.unique(query, return_index=True, return_counts=True)
            asked = [queries[at] for at in asked]
            out["word"] += [word[::-1] for word in asked] if mirrored else asked
            out["n_near"] += near.tolist()
            out["form"] += [plain[at] for at in found[first]]
            out["form_n"] += counts[found[first]].tolist()
    return pa.table(out, pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())]))


def near_words(words: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(word, n_near, form, form_n) for each word with near words: their number
    and the most frequent one, ties to the smallest."""
    shards = words.count() // shard_words + 1
    limits = {False: _limits(words, shards), True: _limits(words.select(F.reverse("word").alias("word")), shards)}
    dealt = words.mapInArrow(_dealt(limits), "mirrored BOOLEAN, shard BIGINT, word STRING, exact BIGINT, n BIGINT, held BOOLEAN")
    found = dealt.groupBy("mirrored", "shard").applyInArrow(_search, "word STRING, n_near BIGINT, form STRING, form_n BIGINT")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")))


def _with_roots(words: DataFrame) -> DataFrame:
    """The words with ``root``, the end of their chain of forms.

    Each pass makes every word point to where its target points, which doubles
    the steps taken.  Counts at least double along a chain, so it is short."""
    now = stored(words.withColumn("root", F.coalesce("form", "word")), "forms")
    while True:
        steps = now.where("root <> word").select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        moved = now.join(steps, F.col("root") == F.col("_at"), "left")
        if moved.where("_next IS NOT NULL").isEmpty():
            return now
        now = stored(moved.withColumn("root", F.coalesce("_next", "root")).drop("_at", "_next"), "forms")


def spelling_variants(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the vocabulary.

    A word's form is its most frequent near word if that is at least twice as
    frequent, else NULL; its root is the last word reached by following forms.
    ``docs`` needs ``text``; a table without words gives an empty result."""
    words = stored(vocabulary(docs), "vocabulary")
    near = near_words(words, shard_words).withColumnRenamed("word", "_word")
    formed = F.col("form_n") >= DOMINANCE * F.col("n")
    rows = words.join(near, F.col("word") == F.col("_word"), "left").select(
        "word", F.when(formed, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(formed, F.col("form_n")).alias("form_n"))
    return _with_roots(rows).select("word", "form", "root", "n", "n_near", "form_n")
