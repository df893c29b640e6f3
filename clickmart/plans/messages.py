"""Shop events read from a message-queue topic.

Each record's value is one JSON event.  These functions parse the values
with the declared six-field schema (or with a schema inferred from all of
them), set aside records that cannot yield an event, label items and slice
the topic by offsets.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.functions.events import is_json_object, value_text, with_event_fields
from clickmart.functions.labels import normalize_label
from clickmart.functions.times import date_key, from_epoch_ms
from clickmart.schemas import SHOP_EVENT
from clickmart.sources.tables import read_table


# Column order of parsed messages.
PARSED_ORDER = ["category", "event_type", "item_id", "item_price", "uid", "timestamp"]


def parse_messages(records: DataFrame) -> DataFrame:
    """(partition, offset, six event fields) for every record; a value that
    is NULL, empty or not a JSON object gives NULL fields but keeps its row."""
    return with_event_fields(records, ["partition", "offset"]).select("partition", "offset", *PARSED_ORDER)


def parse_messages_inferred(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Parse values with a schema inferred from every parsable value.

    One aggregation merges the types of all values (whole numbers give
    BIGINT, fractions DOUBLE, text or mixtures STRING); the records are then
    parsed with that schema, so unknown fields survive as columns.  Event
    fields that no value holds are NULL.  Text columns keep numbers exactly as
    written.  Records whose value is not a JSON object drop.
    """
    text = value_text(F.col("value"))
    valid = records.select("partition", "offset", text.alias("text")).where(is_json_object(F.col("text")))
    found = valid.agg(F.schema_of_variant_agg(F.try_parse_json("text"))).first()[0]
    schema = _column_type(T.DataType.fromDDL(_OBJECT.sub(lambda m: m[1] or "STRUCT<", found)))
    inferred = {f.name: f for f in schema.fields} if isinstance(schema, T.StructType) else {}
    fields = [inferred.pop(name, SHOP_EVENT[name]) for name in PARSED_ORDER] + list(inferred.values())
    parsed = valid.select("partition", "offset", "text", F.from_json("text", T.StructType(fields)).alias("event"))
    columns = []
    for field in fields:
        value = F.col("event")[field.name]
        if isinstance(field.dataType, T.StringType):
            value = _number_as_written(F.col("text"), field.name, value)
        columns.append(value.alias(field.name))
    return parsed.select("partition", "offset", *columns)


# The start of an object's type in a merged schema, or a quoted field name.
_OBJECT = re.compile(r"(`(?:[^`]|``)*`)|OBJECT<")


def _column_type(found: T.DataType) -> T.DataType:
    """The column type for a merged JSON type: fractions are DOUBLE, mixtures
    and fields that are always null STRING."""
    if isinstance(found, T.StructType):
        return T.StructType([T.StructField(f.name, _column_type(f.dataType)) for f in found.fields])
    if isinstance(found, T.ArrayType):
        return T.ArrayType(_column_type(found.elementType))
    if isinstance(found, T.DecimalType):
        return T.DoubleType()
    return T.StringType() if isinstance(found, (T.VariantType, T.NullType)) else found


def _number_as_written(text, name: str, parsed):
    """Replace a reformatted JSON number with its original spelling."""
    key = name.replace("\\", "\\\\").replace('"', '\\"')
    pattern = r'"' + _regex_escape(key) + r'"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]'
    raw = F.regexp_extract(text, pattern, 1)
    same = F.coalesce(raw.try_cast("double") == parsed.try_cast("double"), F.lit(False))
    return F.when((raw != "") & same, raw).otherwise(parsed)


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in s)


def quarantine_reason(event_time: F.Column) -> F.Column:
    """Why a record cannot yield an event (given its parsed event time),
    else NULL."""
    value = F.col("value")
    text = value_text(value)
    return (F.when(event_time.isNotNull(), None)
            .when(value.isNull(), "null_value")
            .when(F.length(value) == 0, "empty_value")
            .when(~is_json_object(text), "bad_json")
            .otherwise("no_timestamp"))


def quarantine_bad_messages(records: DataFrame) -> DataFrame:
    """Records that cannot yield an event, with the reason and the value
    decoded as UTF-8 text (invalid byte sequences shown as U+FFFD)."""
    parsed = with_event_fields(records, ["partition", "offset", "value"])
    text = F.make_valid_utf8(value_text(F.col("value")))
    return (parsed.select("partition", "offset", quarantine_reason(F.col("timestamp")).alias("reason"),
                          text.alias("value_text"))
            .where(F.col("reason").isNotNull()))


def quarantine_report(records: DataFrame) -> DataFrame:
    """Quarantined records per UTC day of arrival and reason; these records
    have no event time to go by."""
    parsed = with_event_fields(records.withColumnRenamed("timestamp", "arrival"), ["arrival", "value"])
    return (parsed.select(date_key(F.unix_millis("arrival")).alias("day"), quarantine_reason(F.col("timestamp")).alias("reason"))
            .where(F.col("reason").isNotNull()).groupBy("day", "reason").agg(F.count(F.lit(1)).alias("messages")))


def event_date_keys(records: DataFrame) -> DataFrame:
    """Each parsable event with a time: its instant and UTC day key."""
    events = parse_messages(records).where(F.col("timestamp").isNotNull())
    return events.select("partition", "offset",
                         from_epoch_ms(F.col("timestamp")).alias("event_time"),
                         date_key(F.col("timestamp")).alias("date"))


def item_labels(records: DataFrame) -> DataFrame:
    """Each distinct item id with its matrix column labels."""
    items = parse_messages(records).select("item_id").where(F.col("item_id").isNotNull()).distinct()
    return items.select("item_id",
                        normalize_label("view_", F.col("item_id")).alias("view_label"),
                        normalize_label("buy_", F.col("item_id")).alias("buy_label"))


def records_from_offsets(records: DataFrame, start: str | int | dict[int, int] = "earliest") -> DataFrame:
    """The records at or after a start offset per partition.

    ``'earliest'`` keeps everything; a single number applies to the lowest
    partition only (others start at their first record); a mapping gives a
    start per partition (missing partitions start at their first record)."""
    if start == "earliest":
        return records
    if isinstance(start, dict):
        # One row per topic partition: a small table, safe to broadcast.
        starts = records.sparkSession.createDataFrame(
            [(int(p), int(o)) for p, o in start.items()], "partition INT, _start BIGINT")
        joined = records.join(F.broadcast(starts), "partition", "left")
        kept = joined.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
        return kept.select(*records.columns)
    lowest = records.agg(F.min("partition")).scalar()
    return records.where((F.col("partition") != lowest) | (F.col("offset") >= F.lit(int(start))))


def _records(spark, root):
    return read_table(spark, root, "shop_messages")


def parse_shop_messages_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return parse_messages(_records(spark, root))


def parse_shop_messages_inferred_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return parse_messages_inferred(spark, _records(spark, root))


def quarantine_bad_messages_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_bad_messages(_records(spark, root))


def event_date_keys_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return event_date_keys(_records(spark, root))


def item_labels_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return item_labels(_records(spark, root))


def read_messages_from_offset_from_tables(spark: SparkSession, root: str, start=100) -> DataFrame:
    return records_from_offsets(_records(spark, root), start)


# DuckDB statement of the declared-schema parse over a ``shop_messages``
# view: fields of a JSON object value, a number price in its own spelling, a
# whole-number time; anything else NULL.
PARSED_EVENTS_SQL = r"""
WITH raw AS (
  SELECT "partition", "offset", "timestamp" AS arrival, decode(value) AS v FROM shop_messages),
valid AS (
  SELECT *, CASE WHEN json_valid(v) THEN v END AS jv FROM raw),
objects AS (
  SELECT "partition", "offset", arrival, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS j FROM valid)
SELECT "partition", "offset", arrival,
  json_extract_string(j, '$.category') AS category,
  json_extract_string(j, '$.event_type') AS event_type,
  json_extract_string(j, '$.item_id') AS item_id,
  CASE WHEN json_type(j, '$.item_price') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
       THEN regexp_extract(j, '"item_price"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]', 1)
       ELSE json_extract_string(j, '$.item_price') END AS item_price,
  json_extract_string(j, '$.uid') AS uid,
  CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT')
       THEN CAST(json_extract(j, '$.timestamp') AS BIGINT) END AS "timestamp"
FROM objects
"""

PARSE_SHOP_MESSAGES_SQL = f"""
SELECT "partition", "offset", category, event_type, item_id, item_price, uid, "timestamp"
FROM ({PARSED_EVENTS_SQL}) e
"""

ITEM_LABELS_SQL = f"""
SELECT item_id, 'view_' || lower(translate(item_id, '- ', '__')) AS view_label,
       'buy_' || lower(translate(item_id, '- ', '__')) AS buy_label
FROM (SELECT DISTINCT item_id FROM ({PARSED_EVENTS_SQL}) e WHERE item_id IS NOT NULL) i
"""

ROUTING_QUARANTINE_REPORT_SQL = f"""
SELECT strftime(e.arrival, '%Y%m%d') AS day,
       CASE WHEN m.value IS NULL THEN 'null_value' WHEN octet_length(m.value) = 0 THEN 'empty_value'
            WHEN try(json_type(decode(m.value))) IS DISTINCT FROM 'OBJECT' THEN 'bad_json' ELSE 'no_timestamp' END AS reason,
       count(*) AS messages
FROM ({PARSED_EVENTS_SQL}) e JOIN shop_messages m USING ("partition", "offset")
WHERE e."timestamp" IS NULL GROUP BY ALL
"""
