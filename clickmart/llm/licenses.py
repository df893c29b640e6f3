"""License texts by template matching.

A template is a license's wording with markup: ``<<optional>>...<</optional>>``
may be absent, and ``<<any:n>>`` stands for up to ``n`` words of any kind, such
as a holder's name.  It is compiled to an automaton over words.  A text is
accepted where all mandatory words follow each other exactly; only case and
punctuation are free.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.tables import corpus_table
from clickmart.llm.words import letter_words, small_batches

# Phrases that name a license, and the label of each.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices and grants of public licenses.  The wording is theirs.
TEMPLATES = {
    "apache-2.0-notice": "licensed under the apache license <<optional>>version 2.0<</optional>>",
    "mit-notice": "<<optional>>released<</optional>> under the <<optional>>terms of the<</optional>> mit license",
    "mit-grant": """permission is hereby granted free of charge to any person obtaining a copy of this software and
        associated documentation files the software to deal in the software without restriction including without
        limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the
        software and to permit persons to whom the software is furnished to do so subject to the following
        conditions""",
    "gpl-notice": """<<optional>>this program is free software you can<</optional>> redistribute it and or modify it
        under the terms of the gnu <<optional>>lesser<</optional>> <<optional>>affero<</optional>> general public
        license""",
    "gpl-reference": """licensed under the <<optional>>terms of the<</optional>> <<optional>>gnu<</optional>>
        <<optional>>lesser<</optional>> general public license <<optional>>version<</optional>> <<any:2>>""",
    "bsd-grant": """redistribution and use in source and binary forms with or without modification are permitted
        provided that the following conditions are met""",
    "isc-grant": """permission to use copy modify and or distribute this software for any purpose with or without fee
        is hereby granted provided that the above copyright notice and this permission notice appear in all
        copies""",
    "copyright-line": "copyright <<optional>>c<</optional>> <<any:6>> all rights reserved",
    "spdx-tag": "spdx license identifier <<any:1>>",
}
_MARKUP = re.compile(r"<<(/?optional|any:\d+)>>")


class TokenAutomaton:
    """A compiled template: for every state the words that lead on, the states
    reached without a word, and those reached by any word."""

    def __init__(self, template: str):
        self.steps: list[dict[bytes, int]] = [{}]
        self.free: list[set[int]] = [set()]
        self.any_word: list[set[int]] = [set()]
        opened: list[int] = []
        for part in _MARKUP.split(template):
            if part == "optional":
                opened.append(len(self.steps) - 1)
            elif part == "/optional":
                self.free[opened.pop()].add(len(self.steps) - 1)
            elif part.startswith("any:"):
                start = len(self.steps) - 1
                for _ in range(int(part[4:])):
                    self.any_word[-1].add(self._add_state())
                for state in range(start, len(self.steps) - 1):
                    self.free[state].add(len(self.steps) - 1)
            else:
                for word in letter_words(part):
                    self.steps[-1][word] = len(self.steps)
                    self._add_state()
        self.final = len(self.steps) - 1
        self.closures = [self._closure(state) for state in range(len(self.steps))]
        # Every match holds all mandatory words, and starts with one of these.
        self.first = {word for state in self.closures[0] for word in self.steps[state]}
        self.mandatory = self._mandatory(template)

    def _add_state(self) -> int:
        self.steps.append({})
        self.free.append(set())
        self.any_word.append(set())
        return len(self.steps) - 1

    def _closure(self, state: int) -> frozenset[int]:
        seen, todo = {state}, [state]
        while todo:
            for other in self.free[todo.pop()] - seen:
                seen.add(other)
                todo.append(other)
        return frozenset(seen)

    @staticmethod
    def _mandatory(template: str) -> set[bytes]:
        depth, words = 0, set()
        for part in _MARKUP.split(template):
            depth += {"optional": 1, "/optional": -1}.get(part, 0)
            if not depth and not part.startswith(("any:", "/optional")):
                words.update(letter_words(part))
        return words

    def match(self, words: list[bytes], start: int) -> int | None:
        """The end of the longest match that begins at ``start``, if any."""
        states, end = self.closures[0], None
        for at in range(start, len(words) + 1):
            if self.final in states:
                end = at
            if at == len(words):
                break
            reached = {self.steps[state][words[at]] for state in states if words[at] in self.steps[state]}
            reached.update(*(self.any_word[state] for state in states))
            if not reached:
                break
            states = frozenset().union(*(self.closures[state] for state in reached))
        return end


@cache
def _automata() -> dict[str, TokenAutomaton]:
    return {label: TokenAutomaton(template) for label, template in TEMPLATES.items()}


def find_phrases(words: list[bytes]) -> list[tuple[int, int, str]]:
    """Start, end and label of every place where a phrase's words stand."""
    found, seen = [], set(words)
    for phrase, label in PHRASES.items():
        parts = phrase.encode().split()
        if seen.issuperset(parts):
            found += [(at, at + len(parts), label) for at, word in enumerate(words)
                      if word == parts[0] and words[at:at + len(parts)] == parts]
    return sorted(found)


def find_templates(words: list[bytes]) -> list[tuple[int, int, str]]:
    """Start, end and label of every template's matches, leftmost first and
    without overlaps within a template."""
    found, seen = [], set(words)
    for label, automaton in _automata().items():
        if not seen.issuperset(automaton.mandatory):
            continue
        free_from = 0
        for at, word in enumerate(words):
            if at >= free_from and word in automaton.first and (end := automaton.match(words, at)):
                found.append((at, end, label))
                free_from = end
    return sorted(found)


def find_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``phrases`` and
    ``templates``, whose items hold start and end word and label.  Null and
    empty texts have no words."""
    spans = "array<struct<start: long, end: long, label: string>>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string())]))
        for batch in small_batches(batches):
            split = [letter_words(text) for text in batch.column(1).to_pylist()]
            columns = [[[dict(zip(("start", "end", "label"), span)) for span in search(words)] for words in split]
                       for search in (find_phrases, find_templates)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, split), pa.int64()), *(pa.array(rows, kind) for rows in columns)],
                ["doc_id", "n_words", "phrases", "templates"])

    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        find, f"doc_id long, n_words long, phrases {spans}, templates {spans}")


def license_report(documents: DataFrame) -> DataFrame:
    """Per document the places that name a license and all labels found.
    ``score`` is 0 without any, 0.5 if a license is only named, and 1 where a
    whole notice or grant is accepted."""
    labels = F.array_sort(F.array_distinct(F.col("phrases.label")))
    every = F.array_sort(F.array_distinct(F.concat(F.col("phrases.label"), F.col("templates.label"))))
    return find_licenses(documents).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"), F.array_join(every, ",").alias("labels"),
        F.when(F.size("templates") > 0, 1.0).when(F.size("phrases") > 0, 0.5).otherwise(0.0).alias("score"), "templates")


def license_report_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return license_report(corpus_table(spark, root, "documents"))
