"""Personal data, plain and disguised.  All names and numbers are made up."""

import hashlib
import random
import re

import pytest

from clickmart.llm.personal_data import Rewritten, find_personal_data, mask, personal_data_report

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def by_pattern(text):
    """The plain matches, straight from one pattern a kind."""
    spans = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for found in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", found[0])
            checksum = sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(digits[::-1]))
            if {"email": True, "ip": kind == "ip" and all(int(part) <= 255 for part in found[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and checksum % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                spans.append((found.start(), rank, found.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


def test_plain_matches_equal_the_patterns():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("a1+@.- 9(é") for _ in range(rng.randrange(30)))
        assert find_personal_data(text)[0] == by_pattern(text)
    assert find_personal_data("4111 1111 1111 1111")[0] == [(0, 19, "card")]


@pytest.mark.parametrize("hidden,kind", [
    ("john dot smith at example dot com", "email"), ("john [at] example [dot] com", "email"), ("john(at)example.com", "email"),
    ("j.doe7 at mail.example.com", "email"), ("jоhn@exаmple.com", "email"), ("john​@exam­ple.com", "email"),
    ("user＠example．com", "email"), ("one nine two dot one six eight dot zero dot one", "ip"),
    ("four one one one 1111 1111 1111", "card"), ("plus one four one five five five five zero one nine nine", "phone"),
    ("null eins sieben zwei neun neun acht drei vier", "phone")])
def test_disguised_data_is_found_in_the_source(hidden, kind):
    for before, after in (("", ""), ("Größe: ", " bitte."), ("​​see: ", "\n\nat the end.")):
        text = before + hidden + after
        assert find_personal_data(text) == ([], [(len(before), len(before) + len(hidden), kind)])
        assert mask(text) == f"{before}<{kind}>{after}"


@pytest.mark.parametrize("text", [
    "Meet at example.com today.", "A polka dot dress at work.", "one, two, three, four, five", "Look at this. dot com", "a @ b", "",
    None, "Привет, мир", "from 1990 to 2000 at 3 percent", "x" * 100_000 + "@" + "1" * 100_000])
def test_ordinary_text_has_none(text):
    assert find_personal_data(text) == ([], []) and mask(text) == text


def test_replacements_keep_their_places():
    now = Rewritten("aXXbYc")
    now.replace(re.compile("XX|Y"), lambda found: "" if found[0] == "XX" else "123")
    now.replace(re.compile("b1"), lambda found: "-")
    assert now.text == "a-23c"
    assert [now.source(at, at + 1) for at in range(5)] == [(0, 1), (3, 5), (4, 5), (4, 5), (5, 6)]


def test_report(spark):
    rows = [(1, "a@b.c and d at e dot com", 5), (2, None, 5), (3, "", 5), (1, "a@b.c and d at e dot com", 5)]
    got = sorted(tuple(r) for r in personal_data_report(spark.createDataFrame(rows, "doc_id bigint, text string, spans int")).collect())
    sha = [hashlib.sha256(text).hexdigest() for text in (b"email:0:5", b"")]
    assert got == 2 * [(1, 1, 0, 0, 0, sha[0], "email:0:5,email:10:24")] + [(2, 0, 0, 0, 0, sha[1], ""), (3, 0, 0, 0, 0, sha[1], "")]
    assert personal_data_report(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
