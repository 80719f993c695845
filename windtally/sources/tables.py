"""Stored tables of the activity rollup, read with fixed schemas.

Each table is one Parquet dataset named after the table inside a folder, so
``read_table(spark, folder, "arrived_entries")`` reads
``folder/arrived_entries.parquet``.  Fixed schemas mean no inference pass and
let Parquet prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Decoded entries with the clock at which each reached the stream.
ARRIVED_ENTRIES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("distance", T.IntegerType()),
    T.StructField("arrival", T.LongType()),
])

# The entry topic in Kafka's record form.
TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The same with the headers that publishers set; null in topics that were landed without them.
RECORDS_WITH_HEADERS = T.StructType([
    *TOPIC_RECORDS.fields,
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]))),
])

# Request bodies as the gateway received them.
ENTRY_BODIES = T.StructType([
    T.StructField("body_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Window results posted back to the gateway, in receipt order.
RESULT_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("city", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("distance", T.LongType()),
])

# The processor's posts to the result endpoint, one row per attempt.
DELIVERY_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("attempted_at", T.TimestampType()),
    T.StructField("city", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("pane_index", T.IntegerType()),
    T.StructField("distance", T.LongType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

# Decoded entries with the time at which the stream could first read them.
LANDED_ENTRIES = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("distance", T.IntegerType()),
    T.StructField("arrival", T.LongType()),
    T.StructField("landed", T.LongType()),
])

SCHEMAS = {
    "arrived_entries": ARRIVED_ENTRIES,
    "topic_records": TOPIC_RECORDS,
    "entry_bodies": ENTRY_BODIES,
    "result_posts": RESULT_POSTS,
    "delivery_attempts": DELIVERY_ATTEMPTS,
    "landed_entries": LANDED_ENTRIES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def arrived_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "arrived_entries")


def result_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "result_posts")


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each record once: copies landed twice share ``(topic, partition, offset)``."""
    return unique_records(read_table(spark, folder, "topic_records"))


def entry_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Each request once: a body landed twice keeps its ``body_id``."""
    return unique_bodies(read_table(spark, folder, "entry_bodies"))


def unique_records(records: DataFrame) -> DataFrame:
    return records.dropDuplicates(["topic", "partition", "offset"])


def unique_bodies(bodies: DataFrame) -> DataFrame:
    return bodies.dropDuplicates(["body_id"])
