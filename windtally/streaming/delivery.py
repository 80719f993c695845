"""Delivery stage: POST every streamed revision to the result endpoint.

The new and changed revisions of each micro-batch are posted from the executors
(see :func:`windtally.sources.http.post_results`) and the outcome of every row is
written to a :class:`BatchTable`, so failed deliveries are data that can be retried
or audited.  A replayed batch posts its rows again; the endpoint replaces results by
key, so a resend is harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.functions.jsoncols import entry_json
from windtally.sources.http import DEFAULT_RESULT_URL, Poster, http_transport, post_results
from windtally.streaming.sinks import BatchTable


def revision_poster(
    outcomes: BatchTable, url: str = DEFAULT_RESULT_URL, transport: Callable[[str], Poster] = http_transport
) -> Callable[[DataFrame, int], None]:
    """An ``after_batch`` hook of the revisions stage that posts its new and changed revisions.

    The revisions of one window go out in order, from one task.
    """

    def post(changed: DataFrame, batch_id: int) -> None:
        ordered = changed.repartition("city", "time").sortWithinPartitions("city", "time", "pane_index")
        outcomes.write(post_results(ordered.select("city", "time", "pane_index", "distance"), url, transport), batch_id)

    return post


def delivered_revisions(revisions: DataFrame, outcomes: BatchTable) -> DataFrame:
    """Each revision with its body, whether a post of that body was delivered, and the last post's status."""
    key = ["city", "time", "pane_index", "body"]
    sent = outcomes.read(
        revisions.sparkSession, "city string, time bigint, pane_index int, body string, status int, delivered boolean"
    ).select(*key, F.struct("batch_id", "status").alias("last"), "delivered", F.lit(False).alias("current"))
    due = revisions.withColumn("body", entry_json("city", "time", "distance")).select(
        *key, F.lit(None).cast(sent.schema["last"].dataType).alias("last"), F.lit(False).alias("delivered"), F.lit(True).alias("current")
    )
    told = due.union(sent).groupBy(*key).agg(
        F.max("delivered").alias("delivered"), F.max("last")["status"].alias("http_status"), F.max("current").alias("current")
    )
    return told.where("current").drop("current")
