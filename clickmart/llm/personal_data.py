"""Find personal data in texts, disguised or not.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found
in the text as it is.  For disguised ones the text is rewritten in three steps:
letters and digits that only look like ASCII, digits spelled as words, and "at"
and "dot" in words or brackets.  Each step remembers where its replacements came
from, so what is found in the rewritten text is reported by its place in the
source.

A disguise alone is no proof: "meet at example.com" is ordinary text.  A bare
"at" counts only if a dot is disguised too or the name before it could not be a
word.  NULL texts are empty, and an empty text holds nothing.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickmart.llm.tables import corpus_table, ship_package
from clickmart.llm.words import small_batches

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_NAME = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_NAME_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Only from the first digit of a number; a digit to begin with is found fastest.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGITS = re.compile(r"[^0-9]+")


def find_emails(text: str) -> Iterator[Span]:
    """Looks around each ``@``, so that long words cost nothing."""
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _NAME_LETTERS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def find_ips(text: str) -> Iterator[Span]:
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            yield found.span()


def passes_luhn(digits: str) -> bool:
    """The checksum of card numbers: every second digit from the right doubled."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def find_cards(text: str) -> Iterator[Span]:
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 12:
            digits = _NO_DIGITS.sub("", found[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                yield found.span()


def find_phones(text: str) -> Iterator[Span]:
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 9 <= len(_NO_DIGITS.sub("", found[0])) <= 15:
                yield found.span()


FINDERS: dict[str, Callable[[str], Iterator[Span]]] = {
    "email": find_emails, "ip": find_ips, "card": find_cards, "phone": find_phones}


@dataclass
class _Layer:
    """The replacements of one step: where they stand now and stood before."""
    starts: list[int]
    ends: list[int]
    old_starts: list[int]
    old_ends: list[int]

    def old(self, at: int) -> Span:
        """The place of one character before this step."""
        last = bisect_right(self.starts, at) - 1
        while last >= 0 and self.starts[last] == self.ends[last]:
            last -= 1
        if last >= 0 and at < self.ends[last]:
            return self.old_starts[last], self.old_ends[last]
        last = bisect_right(self.starts, at) - 1
        moved = at + (self.old_ends[last] - self.ends[last] if last >= 0 else 0)
        return moved, moved + 1


class Rewritten:
    """A text under replacement that knows where each character came from."""

    def __init__(self, text: str):
        self.text = text
        self._layers: list[_Layer] = []

    def replace(self, pattern: re.Pattern, new: Callable[[re.Match], str | None]) -> None:
        """Replace each match by ``new(match)``; None leaves it."""
        parts, layer, done, size = [], _Layer([], [], [], []), 0, 0
        for found in pattern.finditer(self.text):
            text = new(found)
            if text is None:
                continue
            parts += [self.text[done:found.start()], text]
            size += found.start() - done
            layer.starts.append(size)
            size += len(text)
            layer.ends.append(size)
            layer.old_starts.append(found.start())
            layer.old_ends.append(found.end())
            done = found.end()
        if parts:
            self.text = "".join([*parts, self.text[done:]])
            self._layers.append(layer)

    @property
    def changed(self) -> bool:
        return bool(self._layers)

    def source(self, start: int, end: int) -> Span:
        """The place in the source of what now stands at ``start`` to ``end``."""
        for layer in reversed(self._layers):
            start, end = layer.old(start)[0], layer.old(end - 1)[1]
        return start, end


# Letters of other scripts that look like the ASCII letters below them.
_LOOKALIKES = dict(zip("АВЕКМНОРСТУХЅІЈԚԜаеорсухѕіјԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονρ",
                       "ABEKMHOPCTYXSIJQWaeopcyxsijqwABEZHIKMNOPTYXovp"))
# Full-width ASCII, the digits of other scripts, and signs that look like ASCII ones.
_LOOKALIKES |= {chr(code + 0xFEE0): chr(code) for code in range(0x21, 0x7F)}
_LOOKALIKES |= {chr(zero + digit): str(digit) for zero in (0x660, 0x6F0, 0x966) for digit in range(10)}
_LOOKALIKES |= {"․": ".", "。": ".", "‐": "-", "‑": "-", "﹫": "@", " ": " ", " ": " "}
# Characters that are not seen.
_LOOKALIKES |= dict.fromkeys("­​‌‍⁠﻿", "")
_BEYOND_LATIN = re.compile("[\xa0\xad\u0100-\U0010ffff]")
_LOOKALIKE = re.compile(f"[{re.escape(''.join(_LOOKALIKES))}]")

# The digits 0 to 9 in English, German, French and Spanish.
_SPELLED = {word: str(digit) for words in (
    "zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve")
    for digit, word in enumerate(words.split())} | {"oh": "0"}
_DIGIT_WORD = rf"\b(?:{'|'.join(sorted(_SPELLED, key=len, reverse=True))})\b"
_GAP = r"[ ,-]{1,2}"
# Fewer digit words in a row are ordinary counting.
MIN_SPELLED = 4
_SPELLED_RUN = re.compile(
    rf"(?:\bplus{_GAP})?(?:[0-9]+{_GAP})*{_DIGIT_WORD}(?:(?:{_GAP}| (?:dot|point|punkt|punto) )(?:{_DIGIT_WORD}|[0-9]+\b))+", re.I)
_SPELLED_PART = re.compile(rf"{_DIGIT_WORD}|[0-9]+|plus|dot|point|punkt|punto", re.I)
_SPELLED_PAIR = re.compile(rf"{_DIGIT_WORD}{_GAP}(?:{_DIGIT_WORD}|[0-9])", re.I)

_AT_DOT = re.compile(
    r"(?P<at>\s{0,3}[(\[{<]\s{0,3}(?:at|arroba|@)\s{0,3}[)\]}>]\s{0,3}|(?<=\S) {1,3}@ {0,3}(?=\S)|(?<=\S)@ {1,3}(?=\S))"
    r"|(?P<dot>\s{0,3}[(\[{<]\s{0,3}(?:dot|punkt|punto|point|\.)\s{0,3}[)\]}>]\s{0,3}|(?<=\w) {1,3}dot {1,3}(?=\w))"
    r"|(?P<bare>(?<=\w) {1,3}at {1,3}(?=[a-z0-9-]{1,63}(?:\.[a-z0-9]| {1,3}dot |\s{0,3}[(\[{<]\s{0,3}(?:dot|\.)\s{0,3}[)\]}>])))", re.I)
_BRACKETS = re.compile(r"[(\[{<]\s{0,3}[aA@dDpP.]")
_BARE_AT = re.compile(r" at {1,3}[a-z0-9-]{1,63}\.[a-z0-9]")
_TOP_DOMAIN = re.compile(r"\.[A-Za-z]{2,24}\Z")
_NO_WORD = re.compile(r"[A-Za-z].*[0-9._%+-]|[0-9._%+-].*[A-Za-z]")


def _spelled(found: re.Match) -> str | None:
    parts = [part.lower() for part in _SPELLED_PART.findall(found[0])]
    if sum(part in _SPELLED for part in parts) < MIN_SPELLED:
        return None
    return "".join("+" if part == "plus" else _SPELLED.get(part, part if part.isdigit() else ".") for part in parts)


def _may_spell_numbers(lower: str) -> bool:
    """Whether a lower-cased text has enough digit words; a quick look before
    the slower patterns."""
    words = lower.replace(",", " ").replace("-", " ").split(" ")
    return not _SPELLED.keys().isdisjoint(words) and sum(map(_SPELLED.__contains__, words)) >= MIN_SPELLED


def _may_hide_at_or_dot(lower: str) -> bool:
    return (" dot " in lower or " @" in lower or "@ " in lower or _BRACKETS.search(lower) is not None
            or " at " in lower and _BARE_AT.search(lower) is not None)


def rewrite(text: str) -> Rewritten:
    """The text with look-alikes, spelled digits and "at" and "dot" undone."""
    now = Rewritten(text)
    if _BEYOND_LATIN.search(text):
        now.replace(_LOOKALIKE, lambda found: _LOOKALIKES[found[0]])
    lower = now.text.lower()
    if _may_spell_numbers(lower):
        now.replace(_SPELLED_RUN, _spelled)
    if _may_hide_at_or_dot(lower):
        now.replace(_AT_DOT, lambda found: "." if found["dot"] else "@")
    return now


def _is_disguised(kind: str, source: str, found: str) -> bool:
    """Whether a match in the rewritten text is personal data in disguise."""
    if source == found:
        return False
    if kind != "email":
        return True
    name, domain = found.split("@")
    plain = re.fullmatch(r"(.*\S) {1,3}at {1,3}(\S*)", source, re.I | re.S)
    return bool(_TOP_DOMAIN.search(domain)) and (plain is None or plain[2] != domain or bool(_NO_WORD.search(name)))


def find_disguised(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) in the source of personal data only seen once the
    text is rewritten.  A number spelled in words is a phone number if it has
    as many digits and is no card, even without a plus sign."""
    now = rewrite(text)
    if not now.changed:
        return []
    spans = []
    for kind, find in FINDERS.items():
        for start, end in find(now.text):
            source = now.source(start, end)
            if _is_disguised(kind, text[slice(*source)], now.text[start:end]):
                spans.append((*source, kind))
    taken = [span[:2] for span in spans]
    for found in _CARD.finditer(now.text):
        source = now.source(*found.span())
        letters = text[slice(*source)]
        if (9 <= len(_NO_DIGITS.sub("", found[0])) <= 15 and _SPELLED_PAIR.search(letters)
                and not any(start < source[1] and source[0] < end for start, end in taken)):
            spans.append((*source, "phone"))
    return spans


def find_personal_data(text: str | None) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """(start, end, kind) of plain and of disguised personal data, by start and
    then by kind.  Disguised data inside a plain match is left out."""
    text = text or ""

    def order(span):
        return span[0], KINDS.index(span[2]), span[1]
    plain = sorted(((*span, kind) for kind, find in FINDERS.items() for span in find(text)), key=order)
    hidden = {new for new in find_disguised(text)
              if not any(start <= new[0] and new[1] <= end for start, end, _ in plain)}
    return plain, sorted(hidden, key=order)


def _written(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        out: dict[str, list] = {name: [] for name in ("doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans")}
        out["doc_id"] = batch.column("doc_id").to_pylist()
        for text in batch.column("text"):
            plain, hidden = find_personal_data(text.as_py())
            for kind in KINDS:
                out[f"n_{kind}"].append(sum(span[2] == kind for span in plain))
            out["base_sha256"].append(hashlib.sha256(_written(plain).encode()).hexdigest())
            out["spans"].append(_written(sorted(plain + hidden, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))))
        yield pa.RecordBatch.from_pydict(out, pa.schema(
            [("doc_id", pa.int64()), *((f"n_{kind}", pa.int64()) for kind in KINDS), ("base_sha256", pa.string()), ("spans", pa.string())]))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of plain matches of each kind, a digest of their
    places, and ``spans``, all places as ``kind:start:end`` in code points with
    the disguised ones."""
    ship_package(docs.sparkSession)
    counts = ", ".join(f"n_{kind} BIGINT" for kind in KINDS)
    return docs.select("doc_id", "text").mapInArrow(_task, f"doc_id BIGINT, {counts}, base_sha256 STRING, spans STRING")


def mask(text: str | None) -> str | None:
    """The text with each piece of personal data replaced by its kind."""
    if text is None:
        return None
    parts, done = [], 0
    for start, end, kind in sorted(sum(find_personal_data(text), []), key=lambda span: (span[0], -span[1])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def personal_data_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return personal_data_report(corpus_table(spark, root, "documents"))
