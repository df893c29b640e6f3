"""Near-duplicates, fingerprints and components against brute force."""

import hashlib
from collections import Counter

import numpy as np
from helpers import by_id, empty_documents, odd_documents, prose

from clickmart.llm import fingerprints, near_duplicates
from clickmart.llm.components import connected_components
from clickmart.llm.tables import ship_package


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))} if words else set()


def edited(text, *places):
    words = text.split()
    for place in places:
        words[place] = f"edit{place}"
    return " ".join(words)


def test_components_equal_brute_force(spark):
    ship_package(spark)
    base = prose(50, 200)
    extra = [(100 + at, edited(base, *range(0, 10 * (at % 9), 10)), None) for at in range(60)]
    documents = odd_documents(spark, extra)
    rows = documents.collect()
    sets = {row["doc_id"]: shingles(row["text"]) for row in rows}
    parent = {doc_id: doc_id for doc_id in sets}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a in sets:
        for b in sets:
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and both and 100 * both >= 75 * either:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = by_id(near_duplicates.near_duplicates(documents))
    assert {doc_id: row["component_id"] for doc_id, row in found.items()} == {doc_id: root(doc_id) for doc_id in sets}
    assert {doc_id: row["n_shingles"] for doc_id, row in found.items()} == {doc_id: len(s) for doc_id, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {row["doc_id"] for row in kept.collect()} == {root(doc_id) for doc_id in sets}


def test_no_documents_have_no_duplicates(spark):
    ship_package(spark)
    assert near_duplicates.near_duplicates(empty_documents(spark)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(at, at + 1) for at in range(40)] + [(100, 99)], "a long, b long")
    found = {row["node"]: row["component"] for row in connected_components(links).collect()}
    assert found == dict.fromkeys(range(41), 0) | {99: 99, 100: 99}


def test_likeness_estimates_the_weighted_jaccard_similarity():
    errors = []
    for seed in range(60):
        # Words of their own for each pair, as equal words would draw equally.
        a = " ".join(f"{word}{seed}" for word in prose(seed, 80).split())
        b = " ".join(a.split()[:20 + seed]) + " " + " ".join(
            f"{word}{seed}" for word in prose(seed + 500, 60 - seed).split())
        weights = [{word: n * len(word) for word, n in Counter(text.split()).items()} for text in (a, b)]
        either = {*weights[0], *weights[1]}
        true = (sum(min(w.get(word, 0) for w in weights) for word in either)
                / sum(max(w.get(word, 0) for w in weights) for word in either))
        rows = fingerprints.fingerprints([a, b])
        errors.append(float(fingerprints.likeness(rows[0], rows[1])) - true)
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.09


def test_edits_follow_descending_ids(spark):
    ship_package(spark)
    documents = odd_documents(spark)
    found = by_id(fingerprints.edit_likeness(documents))
    assert len(found) == 8 and found[3]["fingerprint"] == found[4]["fingerprint"]
    assert found[1]["n_chars"] == 0 and found[4]["near_next"] == 1.0
    assert fingerprints.edit_likeness(empty_documents(spark)).count() == 0


def test_edited_texts_equal_brute_force(spark):
    """One id lies far from all others; one text is null, one empty."""
    texts = {at * 3: prose(at, at % 50) for at in range(1, 1500)} | {10 ** 15: "far off", 9: None, 12: ""}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = by_id(fingerprints.edit_likeness(documents))
    ids = sorted(texts, reverse=True)
    for at, after in zip(ids, [*ids[1:], ids[0]]):
        text, other = texts[at] or "", texts[after] or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + other[:cut]
        assert found[at]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest(), at
        assert found[at]["n_chars"] == len(text)
    assert len(found) == len(ids)
