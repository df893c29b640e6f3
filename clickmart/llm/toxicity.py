"""Toxic documents by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on toxic
text.  Each word of a document, in a short window of common words, is
compressed with both; what the toxic dictionary saves, against the square root
of the word's length, says how much the word belongs to toxic text.  A document
is described by how many words save how much, and by how many begin like the
words that only the toxic dictionary holds.  Labelled documents that the
dictionaries have not seen choose which words those are and turn the
description into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.chunks import Recent, kept_encoders
from clickmart.llm.tables import corpus_table, stored
from clickmart.llm.words import letter_words, small_batches

SHARED_WORDS, TAIL_WORDS, LEVEL = 200, 6, 6
MIN_DOCUMENTS = 5
# By how many standard deviations a toxic beginning must be too frequent.
DEVIATIONS = (4.0, 5.0, 6.0, 7.0, 8.0)
# Levels of what the toxic dictionary saves on a word.
THRESHOLDS = (1.0, 1.3, 1.5, 1.8, 2.1)


@dataclass
class Dictionaries:
    """The contents of both dictionaries, the words that end a window, and the
    beginnings of the words that only the toxic dictionary holds."""
    ordinary: bytes
    toxic: bytes
    tail: bytes
    beginnings: frozenset[bytes]
    _compressors: list = field(default_factory=list, repr=False)

    def __getstate__(self):
        return {"ordinary": self.ordinary, "toxic": self.toxic, "tail": self.tail,
                "beginnings": self.beginnings, "_compressors": []}

    def saving(self, word: bytes) -> float:
        """What the toxic dictionary saves on a word, against the root of its length."""
        if not self._compressors:
            for content in (self.ordinary, self.toxic):
                trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                trained.precompute_compress(level=LEVEL)
                self._compressors.append(zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=trained, write_content_size=False, write_dict_id=False).compress)
        window = b" " + word + self.tail
        ordinary, toxic = (len(compress(window)) for compress in self._compressors)
        return (ordinary - toxic) / math.sqrt(len(word))

    def kind(self, word: bytes) -> int:
        """Twice the number of thresholds that the word's saving reaches, and 1
        more if it begins like a toxic word."""
        saving = self.saving(word)
        return 2 * sum(saving >= threshold for threshold in THRESHOLDS) + (
            not self.beginnings.isdisjoint(_starts_of(word + b" ")))


def _beginnings(word: bytes) -> list[bytes]:
    """The beginnings of a word from 4 bytes on, then the word with its end."""
    return [*(word[:size] for size in range(4, min(len(word) + 1, 12))), word + b" "]


def _starts_of(part: bytes) -> list[bytes]:
    """The beginnings that ``part``, itself a beginning, starts with."""
    return [*(part[:size] for size in range(4, min(len(part), 12))), part]


def train_dictionaries(toxic: list[list[bytes]], ordinary: list[list[bytes]],
                       deviations: tuple[float, ...] = DEVIATIONS) -> list[Dictionaries]:
    """Dictionaries of equal size from the words of labelled documents, a pair
    for each limit in ``deviations``.

    Both hold the most common ordinary words.  The toxic one adds all words
    whose beginning occurs in more toxic documents than chance allows, by the
    limit in standard deviations; the ordinary one further ordinary words."""
    counts = [Counter(), Counter()]
    for words in toxic:
        counts[0].update({part for word in set(words) for part in _beginnings(word)})
    frequent = {part for part, n in counts[0].items() if n >= MIN_DOCUMENTS}
    for words in ordinary:  # of these only whole words and what may mark toxic text
        seen = set(words)
        counts[1].update(frequent.intersection(part for word in seen for part in _beginnings(word)[:-1]))
        counts[1].update(word + b" " for word in seen)
    share = len(toxic) / max(1, len(toxic) + len(ordinary))

    def deviation(part: bytes) -> float:
        n = counts[0][part] + counts[1][part]
        return (counts[0][part] - n * share) / math.sqrt(n * share * (1 - share) or 1)

    common = [part[:-1] for part, _ in sorted(counts[1].items(), key=lambda item: (-item[1], item[0]))
              if part.endswith(b" ") and deviation(part) < 3]
    tail = b" " + b" ".join(common[:TAIL_WORDS]) + b" "
    shared = b" " + b" ".join(reversed(common[TAIL_WORDS:SHARED_WORDS]))
    further = b" " + b" ".join(common[SHARED_WORDS:])
    ranked = sorted(frequent, key=lambda part: (-deviation(part), -len(part), part))
    beginnings: dict[bytes, float] = {}  # none starts with another
    started: set[bytes] = set()
    for part in ranked:
        if deviation(part) < min(deviations):
            break
        if part not in started and beginnings.keys().isdisjoint(_starts_of(part)):
            beginnings[part] = deviation(part)
            started.update(_starts_of(part))
    pairs = []
    for limit in deviations:
        chosen = frozenset(part for part, found in beginnings.items() if found >= limit)
        marked = [part[:-1] for part in ranked if part.endswith(b" ") and not chosen.isdisjoint(_starts_of(part))]
        added = b" " + b" ".join(reversed(marked))
        filler = further.ljust(len(added))[:len(added)]
        pairs.append(Dictionaries(shared + filler + tail, shared + added + tail, tail, chosen))
    return pairs


@dataclass
class ToxicityModel:
    dictionaries: Dictionaries
    weights: tuple[float, ...] = (0.0,) * (2 * len(THRESHOLDS) + 3)

    @staticmethod
    def features(kinds: np.ndarray) -> np.ndarray:
        """A constant, then how many words reach each threshold and how many
        begin like toxic ones, as logarithms and against the text's length."""
        counts = np.bincount(kinds, minlength=2 * len(THRESHOLDS) + 2).reshape(-1, 2)
        found = np.append(counts.sum(axis=1)[::-1].cumsum()[-2::-1], counts[:, 1].sum())
        return np.concatenate([[1.0], np.log1p(found), found / math.sqrt(max(1, len(kinds)))])

    def probability(self, kinds: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(kinds) @ np.array(self.weights), -30, 30))))


def _logistic(rows: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Ridge-regularised logistic regression by Newton's method, and its loss."""
    weights, ridge = np.zeros(rows.shape[1]), np.diag([1e-3] + [1.0] * (rows.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge, rows.T @ (labels - p) - ridge @ weights)
        weights += step
    p = np.clip(1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30))), 1e-9, 1 - 1e-9)
    return weights, float(-(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean())


def train_model(examples: list[tuple[str | None, int]]) -> ToxicityModel:
    """Fit on (text, 0 or 1): two thirds make the dictionaries, one third
    chooses among them and sets the probabilities."""
    shared: dict[bytes, bytes] = {}  # equal words are held once
    split = [([shared.setdefault(word, word) for word in letter_words(text)], label) for text, label in examples]
    fitted = [row for at, row in enumerate(split) if at % 3]
    pairs = train_dictionaries([words for words, label in fitted if label],
                               [words for words, label in fitted if not label])
    held = split[::3]
    labels = np.array([label for _, label in held], float)
    best = (math.inf, ToxicityModel(pairs[-1]))
    for dictionaries in pairs if held else ():
        known = {word: dictionaries.kind(word) for word in set().union(*(words for words, _ in held))}
        rows = [ToxicityModel.features(np.array([known[word] for word in words], int)) for words, _ in held]
        weights, loss = _logistic(np.array(rows), labels)
        best = min(best, (loss, ToxicityModel(dictionaries, tuple(weights))), key=lambda item: item[0])
    return best[1]


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_documents: int = 6000) -> ToxicityModel:
    """Fit on a sample of at most ``max_documents`` labelled documents, drawn by
    a hash of the id.  Rows without a label are not used."""
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "toxic").limit(max_documents)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(
        F.xxhash64("doc_id"), "toxic", "text").select("text", "toxic").collect()
    return train_model([(row["text"], int(row["toxic"])) for row in rows])


def score_batches(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and ``score`` of batches of ids and texts."""
    kept_encoders.clear()
    kinds = Recent(300_000)
    for batch in small_batches(batches):
        split = [letter_words(text) for text in batch.column(1).to_pylist()]
        new = kinds.missing(set().union(*split))
        kinds.known.update(zip(new, map(model.dictionaries.kind, new)))
        found = kinds.known.__getitem__
        scores = [model.probability(np.fromiter(map(found, words), int, len(words))) for words in split]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the whole text is toxic.
    Null and empty texts get the score of a text without toxic words."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: score_batches(batches, shared.value), "doc_id long, score double")


def held_out(doc_id: str = "doc_id"):
    """The fifth of all ids that no model is fitted on."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents by a model that has seen only labels outside the
    held-out fifth; ``predicted`` is 1 from a score of 0.5 on."""
    model = fit_toxicity(documents, labels.where(~held_out()))
    return score_toxicity(documents, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return toxicity_scores(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that are more likely toxic than not.

    NULL and empty texts are scored like any other; rows that share an id go
    together, and an empty table stays empty.  The few ids to drop are stored
    first, so that Spark plans by their size and need not move the texts."""
    model = fit_toxicity(documents, labels.where(~held_out()))
    toxic = stored(score_toxicity(documents, model).where("score >= 0.5").select(F.col("doc_id").alias("_toxic")), "toxic")
    return documents.join(toxic, documents["doc_id"] == toxic["_toxic"], "left_anti")
