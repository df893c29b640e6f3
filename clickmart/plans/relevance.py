"""Which web domains does a user segment favour?

From a browsing log and a segment of users (car owners), every log line with a
known user and URL is mapped to the host of its decoded URL.  Per domain,
``a`` counts the segment's lines, ``n`` all lines, and ``total`` the
segment's lines over all domains; the relevance

    a^2 / (n * total) = P(segment and domain)^2 / (P(domain) * P(segment))

lies in [0, 1].  The ranking keeps the top ``k`` domains.

Plan shape: the segment's distinct ids are counted first.  A segment of
checked, bounded size is broadcast, so every line is flagged where it is
read and only per-task partial counts per domain are shuffled.  A larger
segment takes the shuffle plan: lines are counted per (uid, domain) with
map-side combining, so a crawler uid that makes a tenth of the log shrinks to
one row per domain before the join on uid.  The grand total is a scalar
subquery over the checkpointed per-domain counts (one row per domain), so
no join attaches it and the log is read once; the top-k runs as a bounded
per-partition top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.functions.urls import url_domain
from clickmart.operators.cleaning import clean_url_logs
from clickmart.operators.partitioning import BROADCAST_ROW_LIMIT, checked_broadcast
from clickmart.operators.reshape import segment_members
from clickmart.schemas import SEGMENT, URL_LOG
from clickmart.session import checkpointed
from clickmart.sources import files
from clickmart.sources.tables import read_table

DEFAULT_TOP = 200


def url_domains(logs: DataFrame) -> DataFrame:
    """Each distinct non-NULL URL with its decoded domain (never NULL).
    Distinct first, so each URL is decoded once."""
    urls = logs.select("url").where(F.col("url").isNotNull()).distinct()
    return urls.select("url", url_domain(F.col("url")).alias("domain"))


def clean_domains(logs: DataFrame) -> DataFrame:
    """(uid, domain) for every clean log line."""
    return clean_url_logs(logs).select("uid", url_domain(F.col("url")).alias("domain"))


def segment_flags(segment: DataFrame) -> DataFrame:
    """(uid, in_segment = True) for every distinct segment member."""
    return segment_members(segment).select("uid", F.lit(True).alias("in_segment"))


def flag_segment(rows: DataFrame, flags: DataFrame) -> DataFrame:
    """Left join on uid adding ``in_segment`` (False for non-members).
    ``flags`` is ``segment_flags`` or its broadcast."""
    return (rows.join(flags, "uid", "left")
            .withColumn("in_segment", F.coalesce(F.col("in_segment"), F.lit(False))))


def domain_segment_counts(logs: DataFrame, segment: DataFrame, broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Per domain: clean lines (``rows``) and those of segment users
    (``segment_rows``).  Lines, not users, are counted.

    When the distinct segment ids number at most ``broadcast_rows`` (checked
    by counting them), each log line is flagged through a broadcast join and
    counted per domain straight away, so only per-task partial counts per
    domain are shuffled.  Beyond that, lines are first counted per (uid,
    domain) with map-side combining and joined to the segment by a shuffle on
    uid, where a hot uid arrives as one row per domain."""
    flags = segment_flags(segment)
    small = checked_broadcast(flags, broadcast_rows)
    if small is not None:
        flagged = flag_segment(clean_domains(logs).withColumn("lines", F.lit(1)), small)
    else:
        per_user = clean_domains(logs).groupBy("uid", "domain").agg(F.count(F.lit(1)).alias("lines"))
        flagged = flag_segment(per_user, flags)
    return (flagged.groupBy("domain")
            .agg(F.sum(F.when(F.col("in_segment"), F.col("lines")).otherwise(F.lit(0))).cast("bigint").alias("segment_rows"),
                 F.sum("lines").cast("bigint").alias("rows")))


def segment_row_total(logs: DataFrame, segment: DataFrame, broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """One row: clean lines of segment users and all clean lines (same
    broadcast-or-shuffle choice as ``domain_segment_counts``)."""
    flags = segment_flags(segment)
    small = checked_broadcast(flags, broadcast_rows)
    if small is not None:
        flagged = flag_segment(clean_url_logs(logs).select("uid", F.lit(1).alias("lines")), small)
    else:
        per_user = clean_url_logs(logs).groupBy("uid").agg(F.count(F.lit(1)).alias("lines"))
        flagged = flag_segment(per_user, flags)
    return flagged.agg(
        F.coalesce(F.sum(F.when(F.col("in_segment"), F.col("lines"))), F.lit(0)).cast("bigint").alias("segment_rows"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("clean_rows"))


def relevance_score(a, n, total):
    """a^2 / (n * total) in doubles (no integer overflow); NULL when the
    divisor is 0."""
    a, n, total = (x.cast("double") for x in (a, n, total))
    return F.try_divide(a * a, n * total)


def domain_relevance_all(logs: DataFrame, segment: DataFrame) -> DataFrame:
    """Relevance of every domain with at least one clean line.

    The per-domain counts (one row per domain) are checkpointed, so the log
    is scanned and decoded once; the grand total is a scalar subquery over
    the checkpointed counts."""
    counts = checkpointed(domain_segment_counts(logs, segment))
    total = counts.agg(F.sum("segment_rows")).scalar()
    return counts.select("domain", relevance_score(F.col("segment_rows"), F.col("rows"), total).alias("relevance"))


def top_k(df: DataFrame, k: int) -> DataFrame:
    """The k best rows by relevance descending (NULLs last), then domain
    ascending, numbered 1..k.  ``orderBy`` + ``limit`` plans a per-partition
    top-k, so only k rows per partition ever move."""
    order = [F.col("relevance").desc_nulls_last(), F.col("domain").asc()]
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def domain_relevance(logs: DataFrame, segment: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """The top ``k`` domains with relevance and rank."""
    return top_k(domain_relevance_all(logs, segment), k).select("domain", "relevance", "rank")


def segment_lookalikes(logs: DataFrame, segment: DataFrame, broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Users outside the segment, scored by how relevant their visited domains
    are to it: the mean relevance over their clean lines, NULL when no line
    belongs to the segment.

    Lines are counted per (uid, domain) once; the domains' relevance and the
    users' scores both come from these counts.  Popular domains are hot keys,
    so their relevance is broadcast under the checked limit and joined by a
    shuffle beyond it."""
    per_user = clean_domains(logs).groupBy("uid", "domain").agg(F.count(F.lit(1)).alias("lines"))
    counts = checkpointed(flag_segment(per_user, segment_flags(segment)))
    inside = F.sum(F.when(F.col("in_segment"), F.col("lines")).otherwise(F.lit(0)))
    domains = counts.groupBy("domain").agg(inside.alias("a"), F.sum("lines").alias("n"))
    total = counts.agg(inside).scalar()
    scored = checkpointed(domains.select("domain", relevance_score(F.col("a"), F.col("n"), total).alias("relevance")))
    small = checked_broadcast(scored, broadcast_rows)
    outside = counts.where(~F.col("in_segment")).join(small if small is not None else scored, "domain")
    return (outside.groupBy("uid").agg(F.sum("lines").alias("lines"),
                                       F.sum(F.col("lines") * F.col("relevance")).alias("relevance"))
            .select("uid", "lines", (F.col("relevance") / F.col("lines")).alias("score")))


def approx_top_domains(logs: DataFrame, share: float = 0.01, slack: float = 0.001,
                       tracked: int = 16384) -> DataFrame:
    """Heavily visited domains in one pass with bounded memory.

    A frequent-items sketch (``approx_top_k``) tracking ``tracked`` items is
    built per partition and merged; its count error is a small fraction of
    the line count N (about 3.5 N / tracked).  Domains whose estimate reaches
    ``(share - slack / 2) * N`` are listed, so every domain at or above
    ``share * N`` appears and none below ``(share - slack) * N`` does.
    """
    keep = int(1.0 / (share - slack)) + 1
    domains = clean_domains(logs).select("domain")
    summary = domains.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(domain, {keep}, {tracked})").alias("top"))
    threshold = F.col("n") * F.lit(share - slack / 2.0)
    return (summary.select("n", F.explode("top").alias("t"))
            .select(F.col("t.item").alias("domain"), F.col("t.count").cast("double").alias("rows_estimate"), "n")
            .where(F.col("rows_estimate") >= threshold)
            .select("domain", "rows_estimate"))


# --- jobs over files -------------------------------------------------------

def domain_relevance_job(spark: SparkSession, logs_path: str, segment_path: str,
                         output_path: str, k: int = DEFAULT_TOP) -> DataFrame:
    """Read headerless TSV logs and the JSON segment with declared schemas,
    rank, and write (domain, relevance) as one ordered TSV file replacing
    earlier output.  Returns the ranked rows."""
    logs = files.read_tsv(spark, logs_path, URL_LOG)
    segment = files.read_json(spark, segment_path, SEGMENT)
    ranked = domain_relevance(logs, segment, k)
    files.write_tsv(ranked.orderBy("rank").select("domain", "relevance"), output_path)
    return ranked


# --- the same plans over the Parquet tables --------------------------------

def _logs(spark, root):
    return read_table(spark, root, "url_logs", ["uid", "ts", "url"])


def _segment(spark, root):
    return read_table(spark, root, "segment_lists", ["autousers"])


def domain_relevance_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return domain_relevance(_logs(spark, root), _segment(spark, root))


def domain_relevance_all_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return domain_relevance_all(_logs(spark, root), _segment(spark, root))


def domain_segment_counts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return domain_segment_counts(_logs(spark, root), _segment(spark, root))


def segment_row_total_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return segment_row_total(_logs(spark, root), _segment(spark, root))


def segment_members_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return segment_members(_segment(spark, root))


def clean_url_logs_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return clean_url_logs(_logs(spark, root))


def rejected_url_logs_from_tables(spark: SparkSession, root: str) -> DataFrame:
    from clickmart.operators.cleaning import rejected_url_logs
    return rejected_url_logs(_logs(spark, root))


def url_domains_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return url_domains(_logs(spark, root))


def approx_top_domains_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_domains(_logs(spark, root))


def segment_lookalikes_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return segment_lookalikes(_logs(spark, root), _segment(spark, root))


# DuckDB statements over ``url_logs`` and ``segment_lists`` views.
CLEAN_URL_LOGS_SQL = """
SELECT uid, ts, url FROM url_logs
WHERE uid IS NOT NULL AND url IS NOT NULL AND uid <> '-' AND url <> '-'
"""

REJECTED_URL_LOGS_SQL = """
SELECT reason, count(*) AS rows FROM (
  SELECT CASE WHEN uid IS NULL THEN 'null_uid' WHEN uid = '-' THEN 'placeholder_uid'
              WHEN url IS NULL THEN 'null_url' WHEN url = '-' THEN 'placeholder_url' END AS reason
  FROM url_logs) r
WHERE reason IS NOT NULL
GROUP BY reason
"""

SEGMENT_MEMBERS_SQL = """
SELECT DISTINCT uid FROM (SELECT unnest(autousers) AS uid FROM segment_lists) s
WHERE uid IS NOT NULL
"""

SEGMENT_ROW_TOTAL_SQL = """
WITH members AS (
  SELECT DISTINCT uid FROM (SELECT unnest(autousers) AS uid FROM segment_lists) s WHERE uid IS NOT NULL),
clean AS (
  SELECT uid FROM url_logs
  WHERE uid IS NOT NULL AND url IS NOT NULL AND uid <> '-' AND url <> '-')
SELECT CAST(count(m.uid) AS BIGINT) AS segment_rows, CAST(count(*) AS BIGINT) AS clean_rows
FROM clean c LEFT JOIN members m ON c.uid = m.uid
"""


def url_domain_sql(url: str) -> str:
    """The decoded domain rule as a DuckDB expression over column ``url``:
    '' for a bad escape or invalid UTF-8, else the host of the decoded text
    (case kept) without one leading 'www.'."""
    decoded = f"try(url_decode(replace({url}, '+', '%20')))"
    host = (f"coalesce(regexp_extract({decoded}, "
            r"'(?i)^\s*(?:https?|ftp|file)://(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)', 1), '')")
    return (f"CASE WHEN regexp_matches({url}, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN '' "
            f"ELSE regexp_replace({host}, '^www[.]', '') END")


URL_DOMAINS_SQL = f"""
SELECT url, {url_domain_sql('url')} AS domain
FROM (SELECT DISTINCT url FROM url_logs WHERE url IS NOT NULL) u
"""

DOMAIN_SEGMENT_COUNTS_SQL = f"""
WITH members AS (
  SELECT DISTINCT uid FROM (SELECT unnest(autousers) AS uid FROM segment_lists) s WHERE uid IS NOT NULL),
clean AS (
  SELECT uid, {url_domain_sql('url')} AS domain FROM url_logs
  WHERE uid IS NOT NULL AND url IS NOT NULL AND uid <> '-' AND url <> '-')
SELECT domain, CAST(count(m.uid) AS BIGINT) AS segment_rows, CAST(count(*) AS BIGINT) AS rows
FROM clean c LEFT JOIN members m ON c.uid = m.uid
GROUP BY domain
"""

DOMAIN_RELEVANCE_ALL_SQL = f"""
WITH counts AS ({DOMAIN_SEGMENT_COUNTS_SQL}),
total AS (SELECT sum(segment_rows) AS t FROM counts)
SELECT domain,
       (CAST(segment_rows AS DOUBLE) * CAST(segment_rows AS DOUBLE))
       / (CAST(rows AS DOUBLE) * CAST(NULLIF(t, 0) AS DOUBLE)) AS relevance
FROM counts, total
"""

DOMAIN_RELEVANCE_SQL = f"""
SELECT domain, relevance, rank FROM (
  SELECT domain, relevance,
         CAST(row_number() OVER (ORDER BY relevance DESC NULLS LAST, domain ASC) AS INTEGER) AS rank
  FROM ({DOMAIN_RELEVANCE_ALL_SQL}) r) ranked
WHERE rank <= 200
"""

SEGMENT_LOOKALIKES_SQL = f"""
WITH members AS (
  SELECT DISTINCT uid FROM (SELECT unnest(autousers) AS uid FROM segment_lists) s WHERE uid IS NOT NULL),
lines AS (
  SELECT uid, {url_domain_sql('url')} AS domain FROM url_logs
  WHERE uid IS NOT NULL AND url IS NOT NULL AND uid <> '-' AND url <> '-')
SELECT uid, count(*) AS lines, avg(relevance) AS score
FROM lines JOIN ({DOMAIN_RELEVANCE_ALL_SQL}) r USING (domain)
WHERE uid NOT IN (SELECT uid FROM members)
GROUP BY uid
"""
