"""Entry ingest and decode: landed bodies and topic records to typed entries.

The gateway binds each request body leniently and republishes it as
canonical JSON; the processor decodes each topic record strictly.  Rejected
input is never silently lost: each operator has a quarantine twin that keeps
the original text and a reason.  All of it is column expressions over one
scan, so ingest is a map-only stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.functions.jsoncols import bind_entries, entry_json, rows_where
from windtally.functions.timecols import timestamp_to_millis


def _bodies_bound(bodies: DataFrame) -> DataFrame:
    return bind_entries(bodies, "body", "b", strict=False)


def normalize_entries(bodies: DataFrame, *more: str) -> DataFrame:
    """Accepted bodies as ``body_id, city, time, distance`` under the gateway's rules, and the columns ``more``."""
    bound = _bodies_bound(bodies)
    return rows_where(
        bound, F.col("b.reason").isNull(), F.col("body_id"), F.col("b.city"), F.col("b.time"), F.col("b.distance"),
        *[F.col(c) for c in more],
    )


def normalize_rejects(bodies: DataFrame) -> DataFrame:
    """Bodies the gateway cannot bind, kept as landed with the reason."""
    bound = _bodies_bound(bodies)
    return rows_where(
        bound,
        F.col("b.reason").isNotNull(),
        F.col("body_id"),
        F.col("received_at"),
        F.col("body"),
        F.col("b.reason").alias("reason"),
    )


def record_arrivals(records: DataFrame) -> DataFrame:
    """Each topic record's position, payload text and arrival in epoch ms."""
    return records.select(
        "partition",
        "offset",
        F.col("value").cast("string").alias("value"),
        timestamp_to_millis("timestamp").alias("arrival"),
    )


def _records_bound(records: DataFrame) -> DataFrame:
    return bind_entries(record_arrivals(records), "value", "d", strict=True)


def decode_entries(records: DataFrame) -> DataFrame:
    """Topic records decoded under the processor's strict rules, with arrival."""
    bound = _records_bound(records)
    return rows_where(
        bound,
        F.col("d.reason").isNull(),
        *[F.col(c) for c in ("partition", "offset", "d.city", "d.time", "d.distance", "arrival")],
    )


def decode_rejects(records: DataFrame) -> DataFrame:
    """Topic records the processor cannot decode, with position, text and reason."""
    bound = _records_bound(records)
    return rows_where(
        bound,
        F.col("d.reason").isNotNull(),
        *[F.col(c) for c in ("partition", "offset", "value", "arrival")],
        F.col("d.reason").alias("reason"),
    )


def encode_entries(entries: DataFrame) -> DataFrame:
    """Each entry as the canonical JSON text the gateway publishes."""
    return entries.select("seq", entry_json("city", "time", "distance").alias("value"))


def result_payloads(totals: DataFrame) -> DataFrame:
    """Window totals as the JSON bodies posted to the result endpoint."""
    return totals.select("city", "time", entry_json("city", "time", "distance").alias("body"))


def binding_disagreements(records: DataFrame) -> DataFrame:
    """Topic payloads that the lenient and the strict rules bind differently.

    A row per record where only one side accepts, or both accept with a
    different ``(city, time, distance)`` (null equal to null).  The strict
    rules are the lenient ones plus "no unknown key" and "a missing city is
    empty", so one lenient binding that flags those two facts decides both
    sides: the gateway accepts and the processor either rejects an unknown
    key or binds a missing city as "" where the gateway binds null.
    """
    arrivals = record_arrivals(records).select("partition", "offset", "value")
    bound = bind_entries(arrivals, "value", "g", strict=False, audit=True)
    gateway_ok = F.col("g.reason").isNull()
    processor_ok = gateway_ok & ~F.col("g.unknown_key")
    processor_city = F.when(
        processor_ok, F.when(F.col("g.city_missing"), F.lit("")).otherwise(F.col("g.city"))
    )
    return rows_where(
        bound,
        gateway_ok & (F.col("g.unknown_key") | F.col("g.city_missing")),
        F.col("partition"),
        F.col("offset"),
        F.col("value"),
        gateway_ok.alias("gateway_accepts"),
        processor_ok.alias("processor_accepts"),
        F.col("g.city").alias("gateway_city"),
        processor_city.alias("processor_city"),
    )


def topic_offset_gaps(raw_records: DataFrame) -> DataFrame:
    """Per topic partition: offsets covered, copies landed twice and offsets missing.

    Counts distinct offsets with two partially aggregated steps instead of a
    distinct-count aggregate: first per offset, then per partition.
    """
    per_offset = raw_records.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("records"),
            (F.sum("n") - F.count(F.lit(1))).alias("copies"),
        )
        .withColumn(
            "missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
        )
    )


TOPIC_RECORD_ARRIVALS_SQL = """
SELECT DISTINCT partition, "offset", decode(value) AS value,
       epoch_us(timestamp) // 1000 AS arrival
FROM topic_records
"""

TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS records, count(*) - count(DISTINCT "offset") AS copies,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM topic_records GROUP BY topic, partition
"""
