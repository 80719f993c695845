"""The processor as one live job: entry topic in, revisions posted to the result endpoint.

One streaming query decodes the records, sets undecodable ones aside, emits the revisions that are
due and posts them.  It runs until it is stopped, and takes up where it was when it is started again
under the same folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windtally.policy import DEFAULT_POLICY, WindowPolicy
from windtally.sources.http import DEFAULT_RESULT_URL, Poster, http_transport
from windtally.sources.kafka import read_topic
from windtally.streaming.decode import REJECTED, bound_records
from windtally.streaming.delivery import revision_poster
from windtally.streaming.revisions import RevisionStage, RevisionTables, clock_ticks, flush_revisions
from windtally.streaming.sinks import BatchTable, start

DEFAULT_SERVERS, DEFAULT_TOPIC = "localhost:9092", "kafka"
REJECTS = "partition int, offset bigint, value string, arrival bigint, reason string"


@dataclass(frozen=True)
class LiveProcessor:
    """A live job whose tables and checkpoint lie below ``root``."""

    root: str
    policy: WindowPolicy = DEFAULT_POLICY
    url: str = DEFAULT_RESULT_URL
    transport: Callable[[str], Poster] = http_transport
    every: str = "1 second"

    @property
    def revisions(self) -> RevisionTables:
        return RevisionTables(f"{self.root}/revisions")

    @property
    def outcomes(self) -> BatchTable:
        return BatchTable(f"{self.root}/outcomes")

    @property
    def rejects(self) -> BatchTable:
        return BatchTable(f"{self.root}/rejects")

    def start(self, records: DataFrame, ticks: DataFrame | None = None) -> StreamingQuery:
        """Start the job on a stream of topic records; ``ticks`` move its clock on a silent topic."""
        bound = bound_records(records)
        ticks = clock_ticks(records.sparkSession) if ticks is None else ticks
        revise = RevisionStage(self.revisions, self.policy, revision_poster(self.outcomes, self.url, self.transport))

        def each_batch(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            try:
                rejected = batch.where(F.col("status") == REJECTED)
                self.rejects.write(rejected.select("partition", "offset", "value", "arrival", "reason"), batch_id)
                # A rejected record says as much about the time as any other.
                revise(batch.withColumn("time", F.when(F.col("reason").isNull(), F.col("time"))), batch_id)
            finally:
                batch.unpersist()

        rows = bound.unionByName(ticks, allowMissingColumns=True)
        return start(rows, f"{self.root}/checkpoint", each_batch=each_batch, available_now=False, processing_time=self.every)

    def start_on_kafka(self, spark: SparkSession, servers: str = DEFAULT_SERVERS, topic: str = DEFAULT_TOPIC) -> StreamingQuery:
        return self.start(read_topic(spark, servers, topic))

    def drain(self, spark: SparkSession) -> None:
        """After a stop for good: emit and post what is still pending."""
        flush_revisions(spark, self.revisions, self.policy, revision_poster(self.outcomes, self.url, self.transport))


def has_read_all(query: StreamingQuery) -> bool:
    """Whether the query's record source had nothing new for the last batch, after it had been read."""
    progress = query.recentProgress
    from_records = [sum(s.numInputRows for s in p.sources if "RateStream" not in s.description) for p in progress]
    return len(progress) > 1 and from_records[-1] == 0
