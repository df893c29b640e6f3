"""Web visits in time order: sessions, and the site that led to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.events import price_amount
from clickmart.functions.urls import url_domain
from clickmart.operators.reshape import flatten_visits
from clickmart.operators.timelines import attach_latest, session_starts
from clickmart.plans.relevance import url_domain_sql
from clickmart.plans.sales import timed_events
from clickmart.sources.tables import read_table

SESSION_GAP_MS = 1_800_000


def timed_visits(weblogs: DataFrame) -> DataFrame:
    """(uid, time, domain) of visits with a user and a time; the domain is
    NULL where the URL is missing or has no host."""
    domain = F.nullif(url_domain(F.col("url")), F.lit(""))
    return (flatten_visits(weblogs).where(F.col("uid").isNotNull() & F.col("timestamp").isNotNull())
            .select("uid", F.col("timestamp").alias("time"), domain.alias("domain")))


def web_sessions(weblogs: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each user's visits grouped into sessions: a visit more than ``gap_ms``
    after the one before it starts a new one.  Visits of all rows of a user
    count together, repeated ones each time; ``domains`` counts distinct
    domains."""
    counted = timed_visits(weblogs).groupBy("uid", "time", "domain").agg(F.count(F.lit(1)).alias("n"))
    return (counted.join(session_starts(counted, gap_ms), ["uid", "time"])
            .groupBy("uid", F.col("start").alias("start_ms"))
            .agg(F.max("time").alias("end_ms"), F.sum("n").alias("visits"), F.count_distinct("domain").alias("domains")))


def purchase_referring_domains(records: DataFrame, weblogs: DataFrame) -> DataFrame:
    """Purchases and revenue per website, each purchase credited to the site
    its buyer visited last, at or before it.

    Purchases without a user or an earlier visit go to the NULL domain.
    Purchases are added up per user and time before they are matched."""
    bought = (timed_events(records).where((F.col("event_type") == "buy") & F.col("event_time").isNotNull())
              .groupBy("uid", F.col("timestamp").alias("time"))
              .agg(F.count(F.lit(1)).alias("purchases"),
                   F.sum(F.coalesce(price_amount(F.col("item_price")), F.lit(0.0))).alias("revenue")))
    visits = timed_visits(weblogs).where(F.col("domain").isNotNull())
    matched = attach_latest(bought.where(F.col("uid").isNotNull()), visits, "domain")
    unknown = bought.where(F.col("uid").isNull())
    return (matched.unionByName(unknown, allowMissingColumns=True).groupBy("domain")
            .agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")))


def _weblogs(spark, root):
    return read_table(spark, root, "weblogs", ["uid", "visits"])


def web_sessions_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return web_sessions(_weblogs(spark, root))


def purchase_referring_domains_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return purchase_referring_domains(read_table(spark, root, "shop_messages", ["value", "timestamp"]), _weblogs(spark, root))


_TIMED_VISITS_SQL = f"""
SELECT uid, "timestamp" AS t, CASE WHEN url IS NOT NULL THEN nullif({url_domain_sql('url')}, '') END AS domain
FROM (SELECT uid, v."timestamp" AS "timestamp", v.url AS url FROM (SELECT uid, unnest(visits) AS v FROM weblogs) w) f
WHERE uid IS NOT NULL AND "timestamp" IS NOT NULL
"""

# DuckDB statement of the sessions, each user sorted as a whole.
WEB_SESSIONS_SQL = f"""
WITH gaps AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY uid ORDER BY t) > {SESSION_GAP_MS}, true) AS opens
  FROM ({_TIMED_VISITS_SQL}) v),
numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY uid ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM gaps)
SELECT uid, min(t) AS start_ms, max(t) AS end_ms, count(*) AS visits, count(DISTINCT domain) AS domains
FROM numbered GROUP BY uid, session
"""


def _purchase_referring_domains_sql() -> str:
    from clickmart.plans.messages import PARSED_EVENTS_SQL
    return f"""
WITH visits AS (SELECT uid, t, min(domain) AS domain FROM ({_TIMED_VISITS_SQL}) v WHERE domain IS NOT NULL GROUP BY uid, t),
bought AS (
  SELECT uid, "timestamp" AS t, coalesce(try_cast(item_price AS DOUBLE), 0) AS price
  FROM ({PARSED_EVENTS_SQL}) e WHERE event_type = 'buy' AND "timestamp" IS NOT NULL)
SELECT v.domain, count(*) AS purchases, sum(b.price) AS revenue
FROM bought b ASOF LEFT JOIN visits v ON b.uid = v.uid AND b.t >= v.t
GROUP BY v.domain
"""


# DuckDB statement of the purchases per referring site.
PURCHASE_REFERRING_DOMAINS_SQL = _purchase_referring_domains_sql()
