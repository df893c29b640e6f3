"""The client data mart.

One row per client: gender, age category, event counts per shop category
(``shop_*``) and visit counts per web category (``web_*``).  Web categories
come from the visited URL's decoded domain looked up in the domain category
table; visits to uncategorised domains drop out (and are reported by
``uncategorised_domains``).  A client absent from a side has NULL in that
side's columns, which keeps "no data" apart from "zero".
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.labels import age_bucket, normalize_label
from clickmart.functions.urls import url_domain
from clickmart.operators.partitioning import BROADCAST_ROW_LIMIT, checked_broadcast
from clickmart.operators.reshape import flatten_visits, quote_name, widen
from clickmart.session import checkpointed, run_folder
from clickmart.sources.configured import CatalogTable, Source
from clickmart.sources.tables import read_table, table_path


def client_age_buckets(clients: DataFrame) -> DataFrame:
    return clients.select("uid", "gender", age_bucket(F.col("age")).alias("age_cat"))


def mart_visits(weblogs: DataFrame) -> DataFrame:
    """Visits with a user and a URL, with the decoded-rule domain."""
    visits = flatten_visits(weblogs).where(F.col("uid").isNotNull() & F.col("url").isNotNull())
    return visits.select("uid", "timestamp", url_domain(F.col("url")).alias("domain"))


def visit_categories(weblogs: DataFrame, domain_cats: DataFrame, broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Each visit joined to the distinct categories of its domain (exact,
    case-sensitive); a two-category domain gives two rows, unmatched visits
    drop.  The category pairs are broadcast when their checked count is at
    most ``broadcast_rows``, so the visits are never shuffled for the join;
    a larger table is joined by a shuffle on domain."""
    cats = domain_cats.select("domain", "category").distinct()
    small = checked_broadcast(cats, broadcast_rows)
    joined = mart_visits(weblogs).join(small if small is not None else cats, "domain", "inner")
    return joined.select("uid", "timestamp", "domain", "category",
                         normalize_label("web_", F.col("category")).alias("label"))


def uncategorised_domains(weblogs: DataFrame, domain_cats: DataFrame, broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Visited domains with no category: visits and distinct users (the
    known domains are broadcast under the same checked limit)."""
    known = domain_cats.select("domain").distinct()
    small = checked_broadcast(known, broadcast_rows)
    missing = mart_visits(weblogs).join(small if small is not None else known, "domain", "left_anti")
    return missing.groupBy("domain").agg(F.count(F.lit(1)).alias("visits"),
                                         F.count_distinct("uid").alias("users"))


def _category_counts(cells: DataFrame) -> DataFrame:
    return cells.groupBy("uid", "label").agg(F.count(F.lit(1)).alias("count"))


def _labels(cells: DataFrame) -> list[str]:
    return sorted(r[0] for r in cells.select("label").where(F.col("label").isNotNull()).distinct().collect())


def client_mart(clients: DataFrame, shop_visits: DataFrame, weblogs: DataFrame,
                domain_cats: DataFrame, fill: int | None = None) -> DataFrame:
    """The mart; ``fill`` replaces the NULLs of absent sides when given.

    The per-(uid, category) counts of each side are checkpointed once, then
    read for their label list and for widening."""
    shop = checkpointed(_category_counts(shop_visits.where(F.col("uid").isNotNull())
                                         .select("uid", normalize_label("shop_", F.col("category")).alias("label"))))
    web = checkpointed(_category_counts(visit_categories(weblogs, domain_cats).select("uid", "label")))
    shop_labels, web_labels = _labels(shop), _labels(web)
    mart = (client_age_buckets(clients)
            .join(widen(shop, "uid", "label", "count", shop_labels), "uid", "left")
            .join(widen(web, "uid", "label", "count", web_labels), "uid", "left"))
    if fill is not None:
        mart = mart.na.fill(fill, subset=[quote_name(n) for n in shop_labels + web_labels])
    return mart


def write_mart_jdbc(mart: DataFrame, url: str, table: str, options: dict[str, str] | None = None) -> None:
    """Replace the table's rows, keeping its definition (``truncate``)."""
    from clickmart.sources.stores import write_jdbc
    write_jdbc(mart, url, table, options)


def client_mart_job(clients: DataFrame, shop_visits: DataFrame, weblogs: DataFrame, domain_cats: DataFrame,
                    url: str, table: str, options: dict[str, str] | None = None) -> None:
    """Build the mart and replace the rows of a relational table with it."""
    write_mart_jdbc(client_mart(clients, shop_visits, weblogs, domain_cats), url, table, options)


def source_report(name: str, rows: DataFrame, clients: DataFrame | None) -> DataFrame:
    """One row on what a source can contribute: its rows, those without a user
    and those of a user who is no client.  Without ``clients`` both are NULL.
    Rows are counted per user before they meet the clients, so a hot user is
    one row there."""
    if clients is None:
        return rows.agg(F.lit(name).alias("source"), F.count(F.lit(1)).alias("rows"),
                        F.lit(None).cast("bigint").alias("without_uid"), F.lit(None).cast("bigint").alias("unknown_client"))
    per_user = rows.groupBy("uid").agg(F.count(F.lit(1)).alias("n"))
    known = clients.select("uid").distinct().withColumn("_known", F.lit(True))

    def total(which) -> F.Column:
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("bigint")
    return per_user.join(known, "uid", "left").agg(
        F.lit(name).alias("source"), total(F.lit(True)).alias("rows"), total(F.col("uid").isNull()).alias("without_uid"),
        total(F.col("uid").isNotNull() & F.col("_known").isNull()).alias("unknown_client"))


def load_client_mart(spark: SparkSession, sources: dict[str, Source], target: CatalogTable) -> DataFrame:
    """Read clients, shop visits, web logs and categories from wherever
    ``sources`` says, replace the rows of ``target`` with the mart, and report
    on all five tables.  The mart's line is read back from the stored table."""
    tables = {name: source.read(spark) for name, source in sources.items()}
    clients = tables["client_profiles"]
    target.replace_rows(client_mart(clients, tables["shop_visits"], tables["weblogs"], tables["domain_cats"]))
    tables["client_mart"] = target.read(spark)
    reports = [source_report(name, rows, None if name == "domain_cats" else clients) for name, rows in tables.items()]
    return reduce(DataFrame.unionByName, reports)


def _weblogs(spark, root):
    return read_table(spark, root, "weblogs", ["uid", "visits"])


def _cats(spark, root):
    return read_table(spark, root, "domain_cats", ["domain", "category"])


def client_age_buckets_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return client_age_buckets(read_table(spark, root, "client_profiles", ["uid", "gender", "age"]))


def flat_visits_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return flatten_visits(_weblogs(spark, root))


def visit_categories_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return visit_categories(_weblogs(spark, root), _cats(spark, root))


def uncategorised_domains_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return uncategorised_domains(_weblogs(spark, root), _cats(spark, root))


def client_mart_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return client_mart(read_table(spark, root, "client_profiles", ["uid", "gender", "age"]),
                       read_table(spark, root, "shop_visits", ["uid", "category"]),
                       _weblogs(spark, root), _cats(spark, root))


def load_client_mart_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The job over the Parquet tables, into a table of its own."""
    folder = run_folder(spark, "client_mart")
    sources = {name: Source("parquet", table_path(root, name))
               for name in ("client_profiles", "shop_visits", "weblogs", "domain_cats")}
    return load_client_mart(spark, sources, CatalogTable(folder.rsplit("/", 1)[1].replace("-", "_"), folder))


# DuckDB statements over ``client_profiles`` and ``weblogs`` views.
CLIENT_AGE_BUCKETS_SQL = """
SELECT uid, gender,
       CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
            WHEN age < 55 THEN '45-54' WHEN age >= 55 THEN '>=55' END AS age_cat
FROM client_profiles
"""

FLAT_VISITS_SQL = """
SELECT uid, v."timestamp" AS "timestamp", v.url AS url
FROM (SELECT uid, unnest(visits) AS v FROM weblogs) w
"""


def _mart_visits_sql() -> str:
    from clickmart.plans.relevance import url_domain_sql
    return f"""
SELECT uid, "timestamp", {url_domain_sql('url')} AS domain
FROM (SELECT uid, v."timestamp" AS "timestamp", v.url AS url FROM (SELECT uid, unnest(visits) AS v FROM weblogs) w) f
WHERE uid IS NOT NULL AND url IS NOT NULL
"""


VISIT_CATEGORIES_SQL = f"""
SELECT v.uid, v."timestamp", v.domain, c.category,
       'web_' || lower(translate(c.category, '- ', '__')) AS label
FROM ({_mart_visits_sql()}) v JOIN (SELECT DISTINCT domain, category FROM domain_cats) c ON v.domain = c.domain
"""

UNCATEGORISED_DOMAINS_SQL = f"""
SELECT domain, count(*) AS visits, count(DISTINCT uid) AS users
FROM ({_mart_visits_sql()}) v
WHERE domain NOT IN (SELECT domain FROM domain_cats)
GROUP BY domain
"""


def _load_client_mart_sql() -> str:
    counts = " UNION ALL ".join(f"""
SELECT '{name}' AS source, count(*) AS rows, count(*) - count(uid) AS without_uid,
       count_if(uid IS NOT NULL AND uid NOT IN (SELECT uid FROM client_profiles)) AS unknown_client
FROM {table}""" for name, table in (("client_profiles", "client_profiles"), ("shop_visits", "shop_visits"),
                                    ("weblogs", "weblogs"), ("client_mart", "client_profiles")))
    return f"{counts} UNION ALL SELECT 'domain_cats', count(*), NULL, NULL FROM domain_cats"


# DuckDB statement of the report; the mart has one row per client.
LOAD_CLIENT_MART_SQL = _load_client_mart_sql()
