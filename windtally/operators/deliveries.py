"""What failed on the way: entries that never reached the topic and results that never reached the gateway."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.functions.jsoncols import entry_json

OUTCOME_SUMMARY_SQL = """
WITH revisions AS (
    SELECT city, time, pane_index, bool_or(coalesce(http_status BETWEEN 200 AND 299, false)) AS delivered,
           last(http_status ORDER BY attempted_at, attempt_id) AS status
    FROM delivery_attempts GROUP BY ALL
)
SELECT CASE WHEN delivered THEN 'delivered' WHEN status IS NULL THEN 'connection_error' ELSE 'http_error' END AS outcome,
       CASE WHEN NOT delivered THEN status END AS http_status, count(*) AS revisions,
       count(DISTINCT {'c': city, 't': time}) AS keys
FROM revisions GROUP BY ALL
"""

UNPUBLISHED_ENTRIES_SQL = """
WITH a AS (SELECT city, time, distance, count(*) AS accepted, min(received_at) AS first_received, max(received_at) AS last_received
           FROM accepted GROUP BY ALL),
     p AS (SELECT city, time, distance, count(*) AS published FROM published GROUP BY ALL)
SELECT a.city, a.time, a.distance, accepted, coalesce(published, 0) AS published, accepted - coalesce(published, 0) AS missing,
       first_received, last_received
FROM a LEFT JOIN p ON a.city IS NOT DISTINCT FROM p.city AND a.time = p.time AND a.distance = p.distance
WHERE accepted > coalesce(published, 0)
"""


def _delivered() -> Column:
    return F.coalesce(F.col("http_status").between(200, 299), F.lit(False))


def outcome_summary(attempts: DataFrame) -> DataFrame:
    """Revisions and distinct result keys by outcome.

    A revision is delivered if any of its attempts was; otherwise its last attempt decides.
    """
    revisions = attempts.groupBy("city", "time", "pane_index").agg(
        F.max(_delivered()).alias("delivered"),
        F.max(F.struct("attempted_at", "attempt_id", "http_status"))["http_status"].alias("last_status"),
    )
    outcome = F.when(F.col("delivered"), "delivered").when(F.col("last_status").isNull(), "connection_error").otherwise("http_error")
    status = F.when(~F.col("delivered"), F.col("last_status"))
    return revisions.groupBy(outcome.alias("outcome"), status.alias("http_status")).agg(
        F.count("*").alias("revisions"), F.count_distinct(F.struct("city", "time")).alias("keys")
    )


def resend_queue(attempts: DataFrame) -> DataFrame:
    """Result keys for which the gateway holds nothing or another revision than the newest, with the newest one's body."""
    order = ["attempted_at", "attempt_id"]
    keys = attempts.groupBy("city", "time").agg(
        F.max(F.struct("pane_index", *order, "distance")).alias("newest"),
        F.max(F.when(_delivered(), F.struct(*order, "pane_index")))["pane_index"].alias("held_pane_index"),
    )
    return keys.where(~F.col("held_pane_index").eqNullSafe(F.col("newest.pane_index"))).select(
        "city", "time", "newest.pane_index", "held_pane_index",
        entry_json("city", "time", F.col("newest.distance")).alias("body"),
    )


def unpublished_entries(accepted: DataFrame, published: DataFrame) -> DataFrame:
    """Contents (city, time, distance) accepted more often than published, and when they were received.

    Both sides are counted in one aggregation, so a content sent by very many
    clients is summed before it moves.
    """
    content = ["city", "time", "distance"]
    sides = accepted.select(*content, "received_at", F.lit(1).alias("in_accepted")).union(
        published.select(*content, F.lit(None).cast("timestamp"), F.lit(0))
    )
    counted = sides.groupBy(*content).agg(
        F.sum("in_accepted").alias("accepted"), F.sum(1 - F.col("in_accepted")).alias("published"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
    )
    missing = F.col("accepted") - F.col("published")
    return counted.where(missing > 0).select(
        *content, "accepted", "published", missing.alias("missing"), "first_received", "last_received"
    )
