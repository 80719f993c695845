"""Result upsert stage: merge received result posts into the keyed result table.

Each micro-batch keeps its last post per ``(city, time)`` and writes it to
its batch folder; the table resolves the post with the largest receipt
order across all batches.  A replayed batch rewrites its own folder with the
same rows, so replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from windtally.operators.results import latest_results
from windtally.sources.landed import read_landed_stream
from windtally.sources.tables import RESULT_POSTS
from windtally.streaming.sinks import BatchTable, start


def post_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_landed_stream(spark, path, RESULT_POSTS, max_files_per_trigger)


def apply_posts(posts: DataFrame, table: BatchTable, batch_id: int, order: str = "post_id") -> None:
    """Merge one batch of posts into the table: its last post per key, in the batch's own folder."""
    table.write(latest_results(posts, order), batch_id)


def start_result_upsert(
    posts: DataFrame, table: BatchTable, checkpoint: str, order: str = "post_id", available_now: bool = True
) -> StreamingQuery:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_posts(batch, table, batch_id, order)

    return start(posts, checkpoint, each_batch=each_batch, available_now=available_now)


def current_results(spark: SparkSession, table: BatchTable, order: str = "post_id") -> DataFrame:
    """The result table: per key the post with the largest receipt order."""
    rows = table.read(spark, f"city string, time bigint, distance bigint, {order} bigint")
    return latest_results(rows.drop("batch_id"), order).select("city", "time", "distance", order)
