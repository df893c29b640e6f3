"""Secrets in texts: known forms, and strings that pass for random.

Known forms are assignments to names like ``password``, cloud access keys and
long hexadecimal strings.  All other strings that mix digits, capitals and small
letters go through a battery of tests, each with the alphabet that the string's
encoding uses:

* chi-squared: are the alphabet's characters equally frequent?
* serial correlation: does a character say something about the next one?
* runs: do digits, capitals and small letters change more often than in ordinary
  names and paths of that alphabet?
* letters: are more of them rare ones than in ordinary words?

Strings that look uniform and uncorrelated count as random if their runs and
letters together are improbable for ordinary text.  How improbable they must be
is set per length by false-discovery control over all strings of the corpus:
short strings, which prove little, have to be further out.

All work on texts is done by SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators.reshape import quote_name
from clickmart.session import checkpointed
from clickmart.sources.tables import read_table

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Each kind's pattern, the group whose length counts, and the least length.
# The lengths of the last two stand in their patterns: a run of characters that
# is too short holds no longer match.
KINDS = {
    "assign": (ASSIGN, 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# Whole strings of eight characters or more in which digits, capitals and small
# letters meet; the tests prove next to nothing about shorter ones.
_CHARACTER = "[A-Za-z0-9+/_-]"
MIXED = "[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]"
CANDIDATE = f"(?<!{_CHARACTER})(?={_CHARACTER}*?(?:{MIXED})){_CHARACTER}{{8,}}"
SPAN = "array<struct<start: int, end: int, value: string>>"
# How often neighbours differ in class in ordinary names: those with letters of
# one case, those with both, and those with marks as well.
CASE_CHANGE, MIXED_CHANGE, MARKED_CHANGE = 0.1, 0.3, 0.35
# The letters that make up most of ordinary words, and the share of all others.
FREQUENT_LETTERS, RARE_SHARE = "etaoinsrhlduc", 0.14
MAX_DEVIATION = 3.0
FALSE_DISCOVERIES = 0.01
BINS_PER_UNIT, BAND_CHARS, MAX_BAND = 20, 4, 24


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Start, end (exclusive, in code points) and value of ``group`` of every
    leftmost non-overlapping match."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    state = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {SPAN})").alias("found"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["whole"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.when(part["whole"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found")))

    return F.when(text.rlike(pattern), F.aggregate(parts, state, step)["found"]).otherwise(
        F.expr(f"cast(array() as {SPAN})"))


def _alphabet_size(value: Column) -> Column:
    """The size of the smallest usual alphabet that holds the string."""
    return (F.when(value.rlike("^[0-9]+$"), 10).when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16)
            .when(value.rlike("^[A-Z2-7]+$"), 32).when(value.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), 36)
            .when(value.rlike("^[0-9A-Za-z]+$"), 62).otherwise(64)).cast("double")


def _above(count: Column, n: Column, share: Column) -> Column:
    """By how many standard deviations ``count`` of ``n`` exceeds a usual share.
    The arcsine keeps this true for small shares and short strings."""
    found = F.coalesce(F.try_divide(count, n), share)
    return 2 * F.sqrt(n) * (F.asin(F.sqrt(found)) - F.asin(F.sqrt(share)))


def _battery(span: Column) -> Column:
    """A candidate with its test results: ``uniform`` and ``serial`` are
    deviations from a random string and ``strange`` (runs and letters) is one
    from ordinary text, all in standard deviations."""
    value = span["value"]
    n, size = F.length(value).cast("double"), _alphabet_size(value)
    characters = F.split(value, "")
    squares = F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda total, c: total + F.pow(
        n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)))
    chi = size * squares / n - n
    uniform = (chi - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
    classes = F.translate(value, "bcdefghijklmnopqrstuvwxyzBCDEFGHIJKLMNOPQRSTUVWXYZ123456789/_-",
                          "a" * 25 + "A" * 25 + "0" * 9 + "+++")
    changes = F.length(F.regexp_replace(classes, r"(.)\1*", "$1")) - 1
    runs = _above(changes, n - 1, F.when(size <= 36, CASE_CHANGE).when(size == 62, MIXED_CHANGE).otherwise(MARKED_CHANGE))
    letters = F.translate(F.lower(value), "0123456789+/_-", "")
    rare = _above(F.length(F.translate(letters, FREQUENT_LETTERS, "")), F.length(letters), F.lit(RARE_SHARE))
    codes = F.transform(characters, lambda c: F.ascii(c).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda total, c: total + c) / n
    centred = F.transform(codes, lambda c: c - mean)
    spread = F.aggregate(centred, F.lit(0.0), lambda total, c: total + c * c)
    products = F.zip_with(F.slice(centred, 1, F.size(centred) - 1), F.slice(centred, 2, F.size(centred)),
                          lambda a, b: a * b)
    serial = F.try_divide(F.aggregate(products, F.lit(0.0), lambda total, c: total + c), spread) * F.sqrt(n)
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), uniform.alias("uniform"),
                    ((runs + rare) / math.sqrt(2)).alias("strange"), F.coalesce(serial, F.lit(99.0)).alias("serial"),
                    F.least(F.floor(n / BAND_CHARS), F.lit(MAX_BAND)).cast("int").alias("band"))


def _long_enough(spans: Column, least: int) -> Column:
    return F.filter(spans, lambda span: F.length(span["value"]) >= least)


def _of_kind(spans: Column, rank: int, kind: str) -> Column:
    """Spans as ``start``, ``rank``, ``end`` and ``kind``, which sort in order."""
    return F.transform(spans, lambda span: F.struct(
        span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"), F.lit(kind).alias("kind")))


def _count(kind: str) -> Column:
    return F.size(F.filter("known", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


def scan(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``known`` (spans of the known forms, by start and kind) and
    ``candidates`` (other mixed strings with their test results)."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = documents.withColumns({f"_{kind}": _long_enough(find_all(text, pattern, group), least)
                                   for kind, (pattern, group, least) in KINDS.items()}
                                  | {"_strings": find_all(text, CANDIDATE)})
    found = found.withColumn("known", F.array_sort(F.concat(
        *(_of_kind(F.col(f"_{kind}"), rank, kind) for rank, kind in enumerate(KINDS)))))
    others = F.filter("_strings", lambda span: ~F.exists(
        "known", lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"])))
    return found.withColumn("candidates", F.transform(others, _battery)).drop(
        "_strings", *(f"_{kind}" for kind in KINDS))


def _plausible(candidate: Column) -> Column:
    return (candidate["uniform"] <= MAX_DEVIATION) & (F.abs(candidate["serial"]) <= MAX_DEVIATION)


def thresholds(scanned: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> dict[int, float]:
    """By band of lengths, the least ``strange`` deviation at which at most the
    given share of the strings beyond it is expected to be ordinary text.

    The corpus is reduced to counts in narrow steps of the deviation, at most a
    few thousand rows, from which the Benjamini-Hochberg limit follows."""
    candidate = F.col("candidate")
    step = F.greatest(F.lit(-200), F.least(F.lit(1000), F.floor(candidate["strange"] * BINS_PER_UNIT))).cast("int")
    counts = scanned.select(F.explode("candidates").alias("candidate")).groupBy(
        candidate["band"].alias("band"), step.alias("step")).agg(
        F.count("*").alias("tested"), F.count_if(_plausible(candidate)).alias("plausible")).collect()
    limits = {}
    for band in {row["band"] for row in counts}:
        rows = sorted((row for row in counts if row["band"] == band), key=lambda row: -row["step"])
        tested, beyond = sum(row["tested"] for row in rows), 0
        for row in rows:
            beyond += row["plausible"]
            deviation = row["step"] / BINS_PER_UNIT
            if beyond and tested * math.erfc(deviation / math.sqrt(2)) / 2 <= false_discoveries * beyond:
                limits[band] = deviation
    return limits


def secret_spans(scanned: DataFrame, limits: dict[int, float]) -> DataFrame:
    """Replace ``candidates`` by ``secrets``: known and random strings alike,
    as ``start``, ``rank``, ``end`` and ``kind``, in order."""
    limit = F.create_map(*(F.lit(value) for item in ({-1: 0.0} | limits).items() for value in item))
    chosen = F.filter("candidates", lambda c: _plausible(c) & F.coalesce(
        c["strange"] >= F.try_element_at(limit, c["band"]), F.lit(False)))
    random = _of_kind(chosen, len(KINDS), "random")
    return scanned.withColumn("secrets", F.array_sort(F.concat("known", random))).drop("candidates")


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """One row per document: how many secrets of each known form it holds, a
    digest of their places, and ``spans``, the places of all secrets as
    ``kind:start:end``.  Null and empty texts hold none."""
    scanned = checkpointed(scan(documents.select("doc_id", "text")).drop("text"))
    return secret_spans(scanned, thresholds(scanned)).select(
        "doc_id", *map(_count, KINDS), F.sha2(_listed("known"), 256).alias("base_sha256"), _listed("secrets").alias("spans"))


def secret_report_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return secret_report(read_table(spark, root, "documents"))


def redact_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``.

    All other columns stay as they are, whatever their names; NULL and empty
    texts hold no secrets."""
    limits = thresholds(checkpointed(scan(documents.select("text")).select("candidates")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(
            span["start"] >= done["at"], F.concat(done["text"], gap, F.lit(mark))).otherwise(done["text"]).alias("text"))

    cleaned = F.aggregate("secrets", start, step)
    rows = documents.select("text", F.struct(*[documents[quote_name(name)] for name in documents.columns]).alias("_row"))
    text = F.when(F.size("secrets") == 0, F.col("text")).otherwise(
        F.concat("_cleaned.text", F.substring(F.col("text"), F.col("_cleaned.at") + 1, F.length("text"))))
    return secret_spans(scan(rows), limits).withColumn("_cleaned", cleaned).withColumn("_text", text).select(
        *[F.col("_text").alias("text") if name == "text" else F.col("_row")[name].alias(name) for name in documents.columns])
