"""Revisions stage: emit each early, on-time and late revision once it is due.

Revisions are judged on the arrival clock: the latest arrival seen so far, of any
entry, counted or not, or of a tick (see :func:`clock_ticks`).  Each micro-batch

1. appends its pre-summed ``(city, window_end, arrival)`` totals to the
   instant table, sliced by window end;
2. advances the clock;
3. takes up the fold of each open window where the last batch left it, adds the new
   arrivals and writes the revisions due by the new clock.

An entry that lands after later ones of its window were told would change what has been
emitted.  Such a window alone is folded again from all its stored arrivals, and all its
revisions are written anew.  Every revision carries the batch from which on its window's
revisions hold (``since``), and readers take those of the latest.

Every write goes to its batch's own folder and each batch reads only what earlier ones
wrote, so a replayed batch writes the same rows.  ``flush_revisions`` ends a finite
replay by letting the clock run out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from functools import partial

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from windtally.operators.revisions import EARLY, LATE, ON_TIME, WindowFold, instant_totals, record_batch
from windtally.policy import DEFAULT_POLICY, WindowPolicy
from windtally.sources.folders import finished_folders
from windtally.streaming.sinks import HOUR_MS, SlicedBatchTable, start

FIRINGS = "city string, time bigint, pane_index int, timing string, fired_at bigint, distance bigint"
KEY = ["city", "time", "pane_index"]

# A window's fold as it is stored between batches; the names are those of WindowFold, and since.
_OPEN = (
    "city string, end bigint, total bigint, pending bigint, opened bigint, owes_on_time boolean, fired int,"
    " settled bigint, since bigint"
)
# What a fold gives: firings, which leave a window's further state null, open windows and windows to fold again.
_TOLD = f"kind string, pane_index int, fired_at bigint, {_OPEN}"
FIRED, OPEN, DISORDERED = "fired", "open", "disordered"


@dataclass(frozen=True)
class RevisionTables:
    """Folders of the revisions stage; instants and firings are stored in slices of ``slice_ms`` of window time."""

    root: str
    slice_ms: int = HOUR_MS

    @property
    def instants(self) -> SlicedBatchTable:
        return SlicedBatchTable(f"{self.root}/instants", self.slice_ms)

    @property
    def firings(self) -> SlicedBatchTable:
        return SlicedBatchTable(f"{self.root}/firings", self.slice_ms)

    def open_windows(self, batch_id: int) -> str:
        return f"{self.root}/open/batch-{batch_id:012d}"

    def clock(self, batch_id: int) -> str:
        return f"{self.root}/clocks/batch-{batch_id:012d}"

    def flushed(self, batch_id: int) -> str:
        return f"{self.root}/flushed/batch-{batch_id:012d}"

    def last_batch(self, spark: SparkSession) -> int:
        """The last batch that was written to its end; its clock is written last."""
        return max((int(name[6:]) for name in finished_folders(spark, f"{self.root}/clocks")), default=-1)

    def was_flushed(self, spark: SparkSession, batch_id: int) -> bool:
        return f"batch-{batch_id:012d}" in finished_folders(spark, f"{self.root}/flushed")


def clock_ticks(spark: SparkSession, behind_s: float = 5.0) -> DataFrame:
    """A tick each second, so that revisions fall due on a silent topic too.

    Ticks stay ``behind_s`` behind the wall clock, the time that a record may take from its arrival
    to this stage.  Later ones are still counted, as corrections.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", "1").load()
    return ticks.select((F.unix_millis("timestamp") - F.lit(int(behind_s * 1000))).alias("arrival"))


def _take_up(
    batches: Iterator[pa.RecordBatch], now: float, batch_id: int, policy: WindowPolicy, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Fold each window's stored state, if any, and its new arrivals, in this order, up to ``now``."""
    names = [field.name for field in fields(WindowFold)]
    window, since, disordered, told = None, batch_id, False, []

    def tell_due(by: float) -> None:
        for city, end, pane_index, fired_at, total, opened in window.due(by):
            told.append((FIRED, pane_index, fired_at, city, end, total, None, opened, None, None, None, since))

    def close() -> None:
        if window is None:
            return
        if not disordered:
            tell_due(now)
        if disordered or window.end + policy.lateness_ms > now:
            told.append((DISORDERED if disordered else OPEN, None, None, *(getattr(window, name) for name in names), since))

    for batch in batches:
        columns = (batch.column(name).to_pylist() for name in ("city", "end", "arrival", "total"))
        for at, (city, end, arrival, total) in enumerate(zip(*columns)):
            if window is None or end != window.end or city != window.city:
                close()
                window, since, disordered = WindowFold(city, end), batch_id, False
            if arrival is None:
                row = batch.slice(at, 1).to_pylist()[0]
                window, since = WindowFold(**{name: row[name] for name in names}), row["since"]
            elif window.settled is not None and arrival < window.settled:
                disordered = True
            elif not disordered:
                tell_due(arrival)
                window.add(arrival, total, policy)
        if told:
            yield record_batch(told, schema)
            told.clear()
    close()
    if told:
        yield record_batch(told, schema)


def _fold(instants: DataFrame, stored: DataFrame | None, now: int | None, batch_id: int, policy: WindowPolicy) -> DataFrame:
    rows = instants.select("city", F.col("window_end").alias("end"), "arrival", "total")
    if stored is not None:
        rows = stored.unionByName(rows, allowMissingColumns=True)
    else:
        rows = instants.sparkSession.createDataFrame([], _OPEN).unionByName(rows, allowMissingColumns=True)
    # A stored state has no arrival, so it comes first.
    in_order = rows.repartition("city", "end").sortWithinPartitions("city", "end", "arrival")
    schema = StructType.fromDDL(_TOLD)
    limit = math.inf if now is None else now
    return in_order.mapInArrow(partial(_take_up, now=limit, batch_id=batch_id, policy=policy, schema=to_arrow_schema(schema)), schema)


def _firings(told: DataFrame) -> DataFrame:
    """FIRINGS and ``since`` from what a fold told."""
    end, fired_at = F.col("end"), F.col("fired_at")
    timing = F.when(fired_at < end, F.lit(EARLY)).when(fired_at == end, F.lit(ON_TIME)).otherwise(F.lit(LATE))
    return told.where(F.col("kind") == FIRED).select(
        "city", (end - F.lit(1).cast("bigint")).alias("time"), "pane_index", timing.alias("timing"), "fired_at",
        F.col("total").alias("distance"), "since",
    )


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return [left[c].eqNullSafe(right[c]) for c in columns]


class RevisionStage:
    """The work of one micro-batch of the revisions stage."""

    def __init__(
        self, tables: RevisionTables, policy: WindowPolicy = DEFAULT_POLICY,
        after_batch: Callable[[DataFrame, int], None] | None = None,
    ):
        self.tables, self.policy, self.after_batch = tables, policy, after_batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Take in ``city, time, distance, arrival``; rows with an arrival alone only move the clock."""
        spark, tables = batch.sparkSession, self.tables
        batch = batch.select("city", "time", "distance", "arrival").persist(StorageLevel.MEMORY_AND_DISK)
        old = spark.read.schema("clock bigint").parquet(tables.clock(batch_id - 1)).first()["clock"] if batch_id else None
        clock = max((c for c in (old, batch.agg(F.max("arrival")).first()[0]) if c is not None), default=None)
        instants = instant_totals(batch.where("time is not null"), self.policy).persist(StorageLevel.MEMORY_AND_DISK)
        tables.instants.write(instants, batch_id, "window_end", "city", "arrival")

        if clock is None:  # nothing has arrived yet
            clock_rows, told = [(None,)], spark.createDataFrame([], _TOLD)
        else:
            clock_rows = [(clock,)]
            is_closed = F.lit(False) if old is None else F.col("window_end") + self.policy.lateness_ms <= F.lit(old)
            stored = spark.read.schema(_OPEN).parquet(tables.open_windows(batch_id - 1)) if batch_id else None
            told = _fold(instants.where(~is_closed), stored, clock, batch_id, self.policy)
        told = told.persist(StorageLevel.MEMORY_AND_DISK)
        again = told.where(F.col("kind") == DISORDERED).select("city", F.col("end").alias("window_end"))
        if clock is not None:
            again = again.union(instants.where(is_closed).select("city", "window_end")).distinct()
        touched = [row[0] for row in again.select(tables.instants.slice_of(F.col("window_end"))).distinct().collect()]
        fired, still_open = _firings(told), told.where(F.col("kind") == OPEN)
        if touched:
            arrivals = tables.instants.read(spark, touched).where(F.col("batch_id") <= batch_id)
            arrivals = arrivals.join(again, _same(arrivals, again, ["city", "window_end"]), "left_semi")
            retold = _fold(arrivals, None, clock, batch_id, self.policy).persist(StorageLevel.MEMORY_AND_DISK)
            fired = fired.union(_firings(retold))
            still_open = still_open.union(retold.where(F.col("kind") == OPEN))
        tables.firings.write(fired, batch_id, "time", "city", "pane_index")
        still_open.select(*spark.createDataFrame([], _OPEN).columns).write.mode("overwrite").parquet(tables.open_windows(batch_id))
        if self.after_batch is not None:
            self.after_batch(self._changed(fired, batch_id, touched), 2 * batch_id)
        spark.createDataFrame(clock_rows, "clock bigint").coalesce(1).write.mode("overwrite").parquet(tables.clock(batch_id))
        for held in (batch, instants, told):
            held.unpersist()

    def _changed(self, fired: DataFrame, batch_id: int, touched: list[int]) -> DataFrame:
        """The revisions fired that are new or report another distance than before.

        Only a window folded again can repeat revisions, so only the slices of such windows are read.
        """
        spark, tables = fired.sparkSession, self.tables
        before = []
        if touched and (rows := tables.firings.read(spark, touched)) is not None:
            before.append(_latest(rows.where(F.col("batch_id") < batch_id)))
        if batch_id and tables.was_flushed(spark, batch_id - 1):
            before.append(spark.read.parquet(tables.flushed(batch_id - 1)))
        for rows in before:
            told = rows.select(*(F.col(c).alias(f"old_{c}") for c in (*KEY, "distance")))
            fired = fired.join(told, [fired[c].eqNullSafe(told[f"old_{c}"]) for c in (*KEY, "distance")], "left_anti")
        return fired.drop("since")


def _latest(firings: DataFrame) -> DataFrame:
    """Each window's revisions as they hold now."""
    last = firings.groupBy("city", "time").agg(F.max("since").alias("last"))
    last = last.select(F.col("city").alias("of_city"), F.col("time").alias("of_time"), "last")
    same = firings["city"].eqNullSafe(last["of_city"]) & (firings["time"] == last["of_time"]) & (firings["since"] == last["last"])
    return firings.join(last, same, "left_semi")


def start_revisions(
    entries: DataFrame,
    tables: RevisionTables,
    checkpoint: str,
    policy: WindowPolicy = DEFAULT_POLICY,
    after_batch: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
    ticks: DataFrame | None = None,
) -> StreamingQuery:
    """Start the revisions stage over a stream of decoded entries.

    ``after_batch`` gets each batch's new and changed revisions and a number that rises from one call to the
    next: twice the batch's, so that those of a flush have one of their own.  ``ticks`` is a stream of arrivals that
    move the clock without an entry.
    """
    rows = entries.select("city", "time", "distance", "arrival")
    if ticks is not None:
        rows = rows.unionByName(ticks, allowMissingColumns=True)
    return start(rows, checkpoint, each_batch=RevisionStage(tables, policy, after_batch), available_now=available_now)


def flush_revisions(
    spark: SparkSession, tables: RevisionTables, policy: WindowPolicy = DEFAULT_POLICY,
    after_batch: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """End a finite replay: emit every revision still pending after the last batch.

    They hold until another batch comes, which takes up the windows where the last one left them.
    """
    last = tables.last_batch(spark)
    if last < 0 or tables.was_flushed(spark, last):
        return
    none = spark.createDataFrame([], "city string, window_end bigint, arrival bigint, total bigint")
    pending = _firings(_fold(none, spark.read.schema(_OPEN).parquet(tables.open_windows(last)), None, last, policy))
    pending.write.mode("overwrite").parquet(tables.flushed(last))
    if after_batch is not None:
        after_batch(spark.read.parquet(tables.flushed(last)).drop("since"), 2 * last + 1)


def emitted_revisions(spark: SparkSession, tables: RevisionTables) -> DataFrame:
    """Every revision emitted so far, flushed ones included."""
    columns, last = [*StructType.fromDDL(FIRINGS).names, "since"], tables.last_batch(spark)
    rows = tables.firings.read(spark)
    rows = spark.createDataFrame([], f"{FIRINGS}, since bigint") if rows is None else rows.where(F.col("batch_id") <= last).select(*columns)
    if last >= 0 and tables.was_flushed(spark, last):
        rows = rows.union(spark.read.parquet(tables.flushed(last)).select(*columns))
    return _latest(rows).drop("since")
