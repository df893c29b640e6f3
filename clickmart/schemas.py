"""Declared schemas of every input the jobs read.

Declaring them (instead of inferring) keeps scans to one pass, lets Spark
prune columns at the reader and makes the output schema independent of the
data that happens to arrive.
"""

from pyspark.sql import types as T

# Browsing log: one page hit per line, headerless and tab separated.
URL_LOG = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("url", T.StringType()),
])

# User segment: JSON lines, each holding an array of user ids.
SEGMENT = T.StructType([
    T.StructField("autousers", T.ArrayType(T.StringType())),
])

# Web visit history: JSON lines with a nested array of visits.
VISIT = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("url", T.StringType()),
])
WEBLOG = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("visits", T.ArrayType(VISIT)),
])

# Ratings: headerless tab separated integers.
RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("ts", T.LongType()),
])

# Client master data.
CLIENTS = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

# Web category per domain.
DOMAIN_CATS = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("category", T.StringType()),
])

# One shop event, as carried in the JSON value of a topic record.  The
# fields are in the order the routed JSON files and the matrix job use.
SHOP_EVENT = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("item_price", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("uid", T.StringType()),
])
EVENT_FIELDS = [f.name for f in SHOP_EVENT.fields]

# Shop events as indexed documents.
SHOP_VISIT = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("uid", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("item_price", T.LongType()),
    T.StructField("timestamp", T.LongType()),
])

# A record of a message-queue topic, as the Kafka source returns it.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# A routed event: the six event fields plus its UTC day key.  ``p_date`` is
# the partition column and comes back from the folder names.
ROUTED_EVENT = T.StructType(SHOP_EVENT.fields + [T.StructField("date", T.StringType())])
