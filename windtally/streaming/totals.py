"""Window totals stage: stream entries into per-city window totals.

Every micro-batch sums its own counted entries (arrival before the window's
lateness limit) per ``(city, label)`` and adds these sums to a
:class:`SlicedBatchTable`.  Readers add up the sums of all batches, so the stage
holds no state, and a replayed batch replaces its own sums.  Entries may reach the
stream in any order and with any event time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windtally.functions.timecols import arrival_class, iso_label, is_counted, with_window
from windtally.functions.text import header_line, report_line
from windtally.operators.results import pivot_report, REPORT_CITIES, write_report
from windtally.operators.windows import window_totals
from windtally.policy import DEFAULT_POLICY, WindowPolicy
from windtally.streaming.sinks import BatchTable, SlicedBatchTable, start


def start_window_totals(
    entries: DataFrame,
    table: SlicedBatchTable,
    checkpoint: str,
    policy: WindowPolicy = DEFAULT_POLICY,
    after_batch: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the totals stage; ``after_batch`` sees the sums that each batch added."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        added = window_totals(batch, policy).persist()
        try:
            table.write(added, batch_id, "time", "city")
            if after_batch is not None:
                after_batch(added, batch_id)
        finally:
            added.unpersist()

    return start(entries, checkpoint, each_batch=each_batch, available_now=available_now)


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("city", "time").agg(F.sum("distance").alias("distance"))


def current_totals(spark: SparkSession, table: SlicedBatchTable) -> DataFrame:
    """The result table: the total per ``(city, time)``."""
    rows = table.read(spark)
    if rows is None:
        return spark.createDataFrame([], "city string, time bigint, distance bigint")
    return _summed(rows)


DAY_MS = 86_400_000


def report_refresher(totals: SlicedBatchTable, report: BatchTable, page: BatchTable | None = None, cities=REPORT_CITIES):
    """An ``after_batch`` hook that re-pivots only the report rows whose times changed.

    Only the slices of the changed times are read, so a refresh costs what
    the batch touched, not the table's history.  The text of ``page`` is
    likewise laid out anew only for the UTC days of these times.
    """

    def refresh(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        times = changed.select("time").distinct()
        touched = times.select(totals.slice_of(F.col("time")).alias("slice")).distinct().collect()
        rows = totals.read(spark, sorted(r.slice for r in touched))
        if rows is None:
            return
        current = _summed(rows.join(times, "time", "left_semi"))
        report.write(pivot_report(current, cities), batch_id)
        if page is not None:
            day = F.floor(F.col("time") / DAY_MS)
            days = [r.day for r in times.select(day.alias("day")).distinct().collect()]
            page.write(page_parts(current_report(spark, report, cities).where(day.isin(days)), cities), batch_id)

    return refresh


def page_parts(pivot: DataFrame, cities=REPORT_CITIES) -> DataFrame:
    """The report's lines in time order, joined to one text per UTC day: ``day, text``."""
    line = report_line(iso_label("time"), [F.col(city) for city in cities])
    in_order = F.sort_array(F.collect_list(F.struct("time", line.alias("line"))))
    return pivot.groupBy(F.floor(F.col("time") / DAY_MS).alias("day")).agg(F.array_join(in_order["line"], "\n").alias("text"))


def write_page(spark: SparkSession, page: BatchTable, path: str, cities=REPORT_CITIES) -> None:
    """Join the page's days below their heading and write them as one text file to ``path``, which must be new."""
    heading = spark.range(1).select(F.lit(None).cast("bigint").alias("line_no"), header_line(cities).alias("line"))  # nulls come first
    days = page.current(spark, "day bigint, text string").select(F.col("day").alias("line_no"), F.col("text").alias("line"))
    write_report(heading.union(days), path)


def current_report(spark: SparkSession, report: BatchTable, cities=REPORT_CITIES) -> DataFrame:
    """The live report: per time the row of the latest batch that refreshed it."""
    return report.current(spark, "time bigint, " + ", ".join(f"`{city}` bigint" for city in cities)).select("time", *cities)


def start_dropped_quarantine(
    entries: DataFrame, out_path: str, checkpoint: str, policy: WindowPolicy = DEFAULT_POLICY,
    available_now: bool = True,
) -> StreamingQuery:
    """Divert entries past their window's lateness limit to a side table."""
    dropped = (
        with_window(entries, policy)
        .where(~is_counted("arrival", "window_end", policy.lateness_ms))
        .select("partition", "offset", "city", "time", "distance", "arrival", "label")
    )
    return start(dropped, checkpoint, path=out_path, available_now=available_now)


def start_late_monitor(
    entries: DataFrame,
    table: BatchTable,
    checkpoint: str,
    policy: WindowPolicy = DEFAULT_POLICY,
    available_now: bool = True,
) -> StreamingQuery:
    """Count entries per arrival hour and arrival class, updating the table every batch."""
    hourly = (
        with_window(entries, policy)
        .withColumn("class", arrival_class("arrival", "window_end", policy.lateness_ms))
        .groupBy(F.date_trunc("hour", F.timestamp_millis("arrival")).alias("hour"), "class")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum(F.col("distance").cast("bigint")).alias("distance"))
    )
    return start(hourly, checkpoint, output_mode="update", each_batch=table.write, available_now=available_now)


def current_hourly_counts(spark: SparkSession, table: BatchTable) -> DataFrame:
    return table.current(spark, "hour timestamp, class string, entries bigint, distance bigint").select("hour", "class", "entries", "distance")


def dropped_entries(spark: SparkSession, out_path: str) -> DataFrame:
    """The side table of dropped entries; ``label`` is null where the window does not fit 64 bits."""
    return spark.read.schema(
        "partition int, offset bigint, city string, time bigint, distance int, arrival bigint, label bigint"
    ).parquet(out_path)
