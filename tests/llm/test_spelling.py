"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

import pytest

from clickmart.llm.fm_index import WordIndex
from clickmart.llm.spelling import latin_words, spelling_variants


def one_error(a, b):
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def test_index_finds_every_error_behind_the_exact_start():
    rng = random.Random(1)
    words = sorted({"".join(rng.choice("abé") for _ in range(rng.randrange(1, 8))) for _ in range(400)} | {"z" * 300, "z" * 301})
    coded = [word.encode("latin-1") for word in words]
    got = [(int(a), int(b)) for part in WordIndex(coded).near(coded, [len(w) // 2 for w in coded], 50) for a, b in zip(*part)]
    want = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_error(a, b) and b.startswith(a[:len(a) // 2])}
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("shard_words", [7, 50_000])
def test_variants_of_a_corpus(spark, shard_words):
    rng = random.Random(3)
    words = ["".join(rng.choice("abü") for _ in range(rng.randrange(4, 8))) for _ in range(150)]
    texts = [" ".join(rng.choice(words[:rng.randrange(1, 150)]) for _ in range(rng.randrange(60))).title() for _ in range(60)]
    rows = [(text, 1) for text in texts] + [(None, 1), ("", 1), ("Ünit-1, x×y÷z €uro", 1)]
    counts = Counter(word.decode("latin-1") for text, _ in rows for word in latin_words(text))
    known = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in known if one_error(word, other)] for word in known}
    best = {word: min(near[word], key=lambda other: (-known[other], other), default=None) for word in known}
    form = {word: other if other and known[other] >= 2 * known[word] else None for word, other in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    got = {tuple(r) for r in spelling_variants(spark.createDataFrame(rows, "text string, n int"), shard_words).collect()}
    assert got == {(word, form[word], root(word), n, len(near[word]), known.get(form[word])) for word, n in known.items()}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
