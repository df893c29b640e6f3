"""Routing shop events into day-partitioned folders.

Messages whose JSON event type is exactly ``buy`` or ``view`` are written as
JSON lines under ``<prefix>/buy/`` and ``<prefix>/view/``, partitioned by
``p_date`` (the UTC day, ``yyyyMMdd``), with ``date`` kept in each record.
Other types, unparsable and empty values are dropped; NULL users are kept.

The topic is read once into the checkpoint folder, and each kind's folder is
written directly: nothing is moved or deleted, and a run that broke off can be
resumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.times import date_key
from clickmart.plans.messages import parse_messages
from clickmart.schemas import EVENT_FIELDS
from clickmart.session import checkpointed, run_folder
from clickmart.sources import files, fs
from clickmart.sources.tables import read_table

KINDS = ("buy", "view")
ROUTED_COLUMNS = EVENT_FIELDS + ["date", "p_date"]


class OutputExists(FileExistsError):
    """Routing never overwrites an existing output folder."""


def route_events(records: DataFrame) -> DataFrame:
    """The routed rows: six event fields, ``date``, ``p_date`` and ``kind``."""
    events = parse_messages(records).where(F.col("event_type").isin(*KINDS))
    day = date_key(F.col("timestamp"))
    return events.select(*EVENT_FIELDS, day.alias("date"), day.alias("p_date"),
                         F.col("event_type").alias("kind"))


def write_routed(spark: SparkSession, routed: DataFrame, output_prefix: str, resume: bool = False) -> None:
    """Write ``buy/`` and ``view/`` under ``output_prefix``.

    Fails if either folder already exists.  After a run that broke off,
    ``resume`` keeps the folders that are complete and writes the others,
    which hold no committed files."""
    prefix = output_prefix.rstrip("/")
    missing = [kind for kind in KINDS if not (resume and fs.exists(spark, f"{prefix}/{kind}/_SUCCESS"))]
    for kind in missing:
        if not resume and fs.exists(spark, f"{prefix}/{kind}"):
            raise OutputExists(f"{prefix}/{kind} already exists")
    for kind in missing:
        # Rebalance by day: adaptive execution splits a large day and merges the
        # sparse late-event days, so each day folder gets a few well-sized files.
        rows = routed.where(F.col("kind") == kind).select(*ROUTED_COLUMNS).hint("rebalance", "p_date")
        rows.write.mode("append" if resume else "errorifexists").partitionBy("p_date").json(f"{prefix}/{kind}")


def route_events_job(spark: SparkSession, records: DataFrame, output_prefix: str,
                     quarantine: bool = True, resume: bool = False) -> DataFrame:
    """Route a bounded read of the topic (see ``sources.kafka``) into the
    output folders and return the routed rows.  Messages that cannot yield
    an event are written as JSON lines to ``quarantine/`` beside them, with
    the reason, and counted per arrival day and reason in
    ``quarantine_report/``.

    The topic is read once, into the checkpoint folder: all outputs cover the
    same messages even while new ones arrive."""
    from clickmart.plans.messages import quarantine_bad_messages, quarantine_report
    records = checkpointed(records.select("partition", "offset", "value", "timestamp"))
    routed = route_events(records)
    write_routed(spark, routed, output_prefix, resume)
    bad = f"{output_prefix.rstrip('/')}/quarantine"
    if quarantine and not (resume and fs.exists(spark, f"{bad}/_SUCCESS")):
        quarantine_bad_messages(records).write.mode("append" if resume else "errorifexists").json(bad)
    report = f"{output_prefix.rstrip('/')}/quarantine_report"
    if quarantine and not (resume and fs.exists(spark, f"{report}/_SUCCESS")):
        quarantine_report(records).write.mode("append" if resume else "errorifexists").json(report)
    return routed


def read_quarantine_report(spark: SparkSession, output_prefix: str) -> DataFrame:
    return spark.read.schema("day STRING, reason STRING, messages BIGINT").json(f"{output_prefix.rstrip('/')}/quarantine_report")


def read_routed_events(spark: SparkSession, output_prefix: str, kind: str = "view") -> DataFrame:
    """Read back one kind's folder with ``p_date`` from the folder names."""
    return files.read_partitioned_events(spark, f"{output_prefix.rstrip('/')}/{kind}").select(*ROUTED_COLUMNS)


def routed_partition_counts(routed: DataFrame) -> DataFrame:
    """Records and NULL-uid records per (kind, p_date)."""
    return (routed.groupBy("kind", "p_date")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("uid").isNull()).alias("null_uids")))


def latest_event_date(routed: DataFrame, after: str | None = None) -> DataFrame:
    """One row naming the matrix version (the greatest event day) and the
    number of records, counting only days after ``after`` when given.  No
    row when there are no records."""
    rows = routed if after is None else routed.where(F.col("date") > F.lit(after))
    summary = rows.agg(F.max("date").alias("version"), F.count(F.lit(1)).alias("records"))
    return summary.where(F.col("records") > 0)


def _routed(spark, root):
    return route_events(read_table(spark, root, "shop_messages"))


def route_events_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return _routed(spark, root)


def routed_partition_counts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return routed_partition_counts(_routed(spark, root))


def latest_event_date_from_tables(spark: SparkSession, root: str, after: str | None = "20240314") -> DataFrame:
    """The version an update of the 20240314 snapshot would name."""
    return latest_event_date(_routed(spark, root), after)


def read_routed_events_from_tables(spark: SparkSession, root: str, kind: str = "view") -> DataFrame:
    """Route the topic table into a fresh folder under the checkpoint root
    and read one kind back from its day partitions."""
    prefix = run_folder(spark, "routed")
    write_routed(spark, _routed(spark, root), prefix)
    return read_routed_events(spark, prefix, kind)


def routing_quarantine_report_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Run the routing job on the topic table and read its report back."""
    prefix = run_folder(spark, "routed")
    route_events_job(spark, read_table(spark, root, "shop_messages"), prefix)
    return read_quarantine_report(spark, prefix)


def _routed_sql() -> str:
    from clickmart.plans.messages import PARSED_EVENTS_SQL
    return f"""
SELECT category, event_type, item_id, item_price, "timestamp", uid,
       strftime(DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER), '%Y%m%d') AS date,
       strftime(DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER), '%Y%m%d') AS p_date,
       event_type AS kind
FROM ({PARSED_EVENTS_SQL}) e
WHERE event_type IN ('buy', 'view')
"""


# DuckDB statements of the routed rows and their summaries.
ROUTE_EVENTS_SQL = _routed_sql()

ROUTED_PARTITION_COUNTS_SQL = f"""
SELECT kind, p_date, count(*) AS records, count_if(uid IS NULL) AS null_uids
FROM ({ROUTE_EVENTS_SQL}) r GROUP BY kind, p_date
"""

LATEST_EVENT_DATE_AFTER_SNAPSHOT_SQL = f"""
SELECT max(date) AS version, count(*) AS records
FROM ({ROUTE_EVENTS_SQL}) r WHERE date > '20240314'
HAVING count(*) > 0
"""

READ_ROUTED_VIEW_SQL = f"""
SELECT category, event_type, item_id, item_price, "timestamp", uid, date, p_date
FROM ({ROUTE_EVENTS_SQL}) r WHERE kind = 'view'
"""
