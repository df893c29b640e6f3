"""A quality classifier learnt from weak labels.

Several rough rules vote on every document (good, bad, or no opinion).  None is
reliable, but over the whole corpus expectation-maximisation finds how often
each is right from how they agree, and so how probably each document is good.
These probabilities train a linear scorer on hashed features of the words,
which also judges documents on which the rules say little.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.chunks import Recent
from clickmart.llm.tables import corpus_table
from clickmart.llm.words import small_batches

BUCKETS = 1 << 14
MAX_SAMPLE = 4000
BLOCK_WORDS = 1000
START_ACCURACY = 0.8
_SHAPES = bytes(65 if 65 <= byte <= 90 else 97 if 97 <= byte <= 122 or byte >= 128 else 48 if 48 <= byte <= 57 else byte
                for byte in range(256))


def labellers(text: Column) -> dict[str, Column]:
    """The rules, each 1 (good), 0 (bad) or -1 (no opinion) for a text."""
    n = F.greatest(F.length(text), F.lit(1))
    marks = F.length(F.translate(text, "#$%&*+<=>@[]^_`{|}~!\\/", "")) * -1 + F.length(text)
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    spaces = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    words = F.slice(F.split(text, " "), 1, 1 << 30)
    # Longer texts repeat more words by nature, so distinct ones are counted in
    # blocks of equal size.
    distinct = F.transform(F.array(words), lambda held: F.aggregate(
        F.sequence(F.lit(1), F.size(held), F.lit(BLOCK_WORDS)), F.lit(0),
        lambda total, at: total + F.size(F.array_distinct(F.slice(held, at, BLOCK_WORDS)))) / F.size(held))[0]

    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, 0).when(good, 1).otherwise(-1)

    return {
        "marks": vote(marks > 0.08 * n, marks < 0.01 * n),
        "capitals": vote(capitals > 0.3 * n, capitals < 0.08 * n),
        "word_length": vote((spaces * 14 < n) | (spaces * 3 > n), (spaces * 9 > n) & (spaces * 4 < n)),
        "length": vote(n < 40, n > 400),
        "repetition": vote(distinct < 0.35, (distinct > 0.5) & (n > 200)),
        "sentences": vote(~text.contains(".") & (n > 200), text.rlike(r"[a-z]\. [A-Z]|[a-z]\.\n[A-Z]")),
    }


def fit_labellers(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over vote patterns and how many documents show
    them: the share of good documents, and how often each rule is right when it
    votes (a row for truly bad documents, one for truly good ones)."""
    votes = np.array([votes for votes, _ in patterns])
    counts = np.array([count for _, count in patterns], float)
    share, right = 0.7, np.full((2, votes.shape[1]), START_ACCURACY)
    for _ in range(rounds):
        good = posteriors(votes, share, right)
        share = float(np.clip((counts @ good + 1) / (counts.sum() + 2), 0.01, 0.99))
        for truth, weight in ((0, counts * (1 - good)), (1, counts * good)):
            voted = weight @ (votes >= 0)
            right[truth] = np.clip((weight @ (votes == truth) + 4 * START_ACCURACY) / (voted + 4), 0.05, 0.99)
    return share, right


def posteriors(votes: np.ndarray, share: float, right: np.ndarray) -> np.ndarray:
    """How probably a document with these votes is good."""
    odds = np.full(len(votes), np.log(share / (1 - share)))
    for rule in range(votes.shape[1]):
        says_good = np.log(right[1, rule] / (1 - right[0, rule]))
        says_bad = np.log((1 - right[1, rule]) / right[0, rule])
        odds += np.select([votes[:, rule] == 1, votes[:, rule] == 0], [says_good, says_bad], 0.0)
    return 1 / (1 + np.exp(-odds))


@cache
def _memory() -> Recent:
    return Recent(300_000)


def hashed_features(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text the buckets of its words' shapes and of its repeated
    neighbours, with weights of length one in all."""
    split = [(text or "").encode("utf-8", "replace").split() for text in texts]
    known = _memory()
    for word in known.missing(set().union(*split)):
        known.known[word] = xxhash.xxh3_64_intdigest(word.translate(_SHAPES)) % (BUCKETS - 1) + 1
    out = []
    for words in split:
        found = np.fromiter(map(known.known.__getitem__, words), np.int64, len(words))
        repeats = sum(map(bytes.__eq__, words[1:], words))
        buckets, counts = np.unique(np.concatenate([found, np.zeros(repeats, np.int64)]), return_counts=True)
        weights = np.sqrt(counts)
        out.append((buckets, weights / max(np.sqrt((weights ** 2).sum()), 1e-9)))
    return out


def train_scorer(rows: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, epochs: int = 8) -> np.ndarray:
    """Logistic regression on soft labels by stochastic gradient steps; the
    last weight is the constant."""
    weights, order = np.zeros(BUCKETS + 1), np.random.default_rng(1)
    for epoch in range(epochs):
        for at in order.permutation(len(rows)):
            buckets, values = rows[at]
            error = targets[at] - 1 / (1 + np.exp(-(weights[buckets] @ values + weights[-1])))
            weights[buckets] += 2.0 / (1 + epoch) * error * values
            weights[-1] += 0.1 / (1 + epoch) * error
    return weights


def quality_scores(documents: DataFrame, max_sample: int = MAX_SAMPLE) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (of the trained scorer, 0 to
    1) and ``kept``, true from a score of 0.5 on.

    The rules' accuracies come from all documents, reduced to counts of their
    vote patterns; the scorer is fitted on at most ``max_sample`` documents,
    drawn by a hash of the id.  Null texts count as empty."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    votes = F.array(*labellers(F.col("text")).values()).alias("votes")
    patterns = [(tuple(row["votes"]), row["count"]) for row in texts.select(votes).groupBy("votes").count().collect()]
    if not patterns:
        return documents.sparkSession.createDataFrame([], "doc_id long, score double, kept boolean")
    share, right = fit_labellers(patterns)
    sample = texts.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(max_sample).distinct()
    rows = texts.join(F.broadcast(sample), "doc_id").orderBy("doc_id", "text").select("text", votes).collect()
    targets = posteriors(np.array([row["votes"] for row in rows]).reshape(-1, right.shape[1]), share, right)
    weights = documents.sparkSession.sparkContext.broadcast(
        train_scorer(hashed_features([row["text"] for row in rows]), targets))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learnt = weights.value
        for batch in small_batches(batches):
            found = hashed_features(batch.column("text").to_pylist())
            scores = 1 / (1 + np.exp(-np.array([learnt[buckets] @ values + learnt[-1] for buckets, values in found])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(scores >= 0.5)],
                                             ["doc_id", "score", "kept"])

    return texts.mapInArrow(score, "doc_id long, score double, kept boolean")


def quality_scores_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return quality_scores(corpus_table(spark, root, "documents"))
