"""The entry topic, read with Spark's Kafka connector.

Records have Kafka's source schema (``key, value, topic, partition, offset,
timestamp, timestampType, headers``); the value is one JSON entry and the key is
never set.  The same record shape is used when a topic is landed as Parquet, so a
landed topic can be replayed through exactly the same decode path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Read ``topic`` from the brokers at ``servers`` from ``starting_offsets``."""
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
    )
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()
