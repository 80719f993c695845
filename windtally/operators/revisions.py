"""Early, on-time and late cumulative revisions of each window total.

A live stream does not publish one total per window: it publishes revisions.
Per ``(city, window)`` and in arrival order, an entry that arrives while no
revision is pending schedules one: ``early_ms`` later (at most at the window
end) if it arrived before the end, else ``late_ms`` later (at most at the
lateness limit).  A revision at instant ``f`` reports the cumulative total of
counted entries that arrived before ``f``; an entry arriving exactly at ``f``
opens the next pane.  A window with any on-time entry always publishes at
its end.  A zero delay is taken as 1 ms so that a pane holds its first entry.

Each firing depends on the one before, so this is a sequential fold, not a
window aggregate:

1. counted entries are pre-summed per ``(city, window, arrival ms)`` with a
   partially aggregated shuffle, so a hot key is reduced map-side to at most
   one row per distinct arrival millisecond;
2. each window's sums are sorted by arrival within one partition, where Spark
   can spill them, and a single pass turns them into firings.

The pass holds one window's few numbers at a time, however many arrivals the
window has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windtally.functions.timecols import DROPPED, LATE as LATE_ARRIVAL, ON_TIME as ON_TIME_ARRIVAL
from windtally.operators.windows import classify_arrivals, counted_entries
from windtally.policy import DEFAULT_POLICY, WindowPolicy

EARLY = "EARLY"
ON_TIME = "ON_TIME"
LATE = "LATE"

_FIRINGS = "city string, window_end bigint, pane_index int, fired_at bigint, distance bigint, opened_at bigint"


@dataclass
class WindowFold:
    """What has to be known of a window's arrivals so far to tell its next firings."""

    city: str | None
    end: int
    total: int = 0
    pending: int | None = None  # instant of the scheduled firing
    opened: int | None = None  # arrival that scheduled it
    owes_on_time: bool = False  # an entry came before the end, and no firing at the end yet
    fired: int = 0
    settled: int | None = None  # last arrival or firing: earlier arrivals would change what was told

    def add(self, arrival: int, total: int, policy: WindowPolicy) -> None:
        if self.pending is None:
            self.opened = arrival
            if arrival < self.end:
                self.pending = min(arrival + max(policy.early_ms, 1), self.end)
            else:
                self.pending = min(arrival + max(policy.late_ms, 1), self.end + policy.lateness_ms)
        self.total += total
        self.settled = arrival
        self.owes_on_time |= arrival < self.end

    def due(self, now: float) -> Iterator[tuple]:
        """The firings due by ``now``, as rows of _FIRINGS."""
        if self.pending is not None and self.pending <= now:
            yield self._fire(self.pending, self.opened)
            self.pending = None
        if self.owes_on_time and self.end <= now:
            yield self._fire(self.end, None)

    def _fire(self, at: int, opened: int | None) -> tuple:
        self.owes_on_time &= at != self.end
        self.fired += 1
        self.settled = at
        return self.city, self.end, self.fired - 1, at, self.total, opened


def _fold_firings(batches: Iterator[pa.RecordBatch], policy: WindowPolicy, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Firings from rows of ``city, window_end, arrival, total`` in that order."""
    window = None
    for batch in batches:
        rows: list[tuple] = []
        for city, end, arrival, total in zip(*(column.to_pylist() for column in batch.columns)):
            if window is None or end != window.end or city != window.city:
                if window is not None:
                    rows += window.due(math.inf)
                window = WindowFold(city, end)
            rows += window.due(arrival)
            window.add(arrival, total, policy)
        if rows:
            yield record_batch(rows, schema)
    if window is not None:
        yield record_batch([*window.due(math.inf)], schema)


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def instant_totals(entries: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Counted distance per ``(city, window_end, arrival)``: the fold's input."""
    return (
        counted_entries(entries.select("city", "time", "distance", "arrival"), policy)
        .groupBy("city", "window_end", "arrival")
        .agg(F.sum(F.col("distance").cast("bigint")).alias("total"))
    )


def window_revisions(entries: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every revision per city and window: ``city, time, pane_index, timing, fired_at, distance``."""
    return fold_revisions(instant_totals(entries, policy), policy)


def fold_revisions(per_instant: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Revisions from per-instant totals ``city, window_end, arrival, total``."""
    return fold_revisions_with_openers(per_instant, policy).drop("opened_at")


def fold_revisions_with_openers(per_instant: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Revisions plus ``opened_at``: the arrival of the entry that opened each firing's pane.

    ``opened_at`` is null for an on-time revision published because the
    window closed while no pane was pending.
    """
    columns = ["city", "window_end", "arrival", "total"]
    schema = StructType.fromDDL(_FIRINGS)
    in_order = per_instant.select(*columns).repartition("city", "window_end").sortWithinPartitions(*columns[:3])
    firings = in_order.mapInArrow(partial(_fold_firings, policy=policy, schema=to_arrow_schema(schema)), schema)
    end, fired_at = F.col("window_end"), F.col("fired_at")
    return firings.select(
        "city",
        (end - F.lit(1).cast("bigint")).alias("time"),
        "pane_index",
        F.when(fired_at < end, F.lit(EARLY)).when(fired_at == end, F.lit(ON_TIME)).otherwise(F.lit(LATE)).alias("timing"),
        "fired_at",
        "distance",
        "opened_at",
    )


def latency_profile(entries: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per timing: revisions, those opened by an entry, and how long after that entry they fired.

    The latency of a revision is ``fired_at`` minus the arrival of the entry
    that opened its pane; an on-time revision published only because the
    window closed has no opening entry and no latency.
    """
    revs = fold_revisions_with_openers(instant_totals(entries, policy), policy)
    latency = F.col("fired_at") - F.col("opened_at")
    return revs.groupBy("timing").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count("opened_at").alias("opened"),
        F.min(latency).alias("min_latency_ms"),
        F.avg(latency).alias("avg_latency_ms"),
        F.max(latency).alias("max_latency_ms"),
    )


def revisions_of_timing(revisions: DataFrame, timing: str) -> DataFrame:
    """The revisions of one timing, without the timing column."""
    return revisions.where(F.col("timing") == timing).drop("timing")


def firing_summary(revisions: DataFrame) -> DataFrame:
    """Per city: windows, firings of each timing, and the longest settle after a window end."""
    per_window = revisions.groupBy("city", "time").agg(
        F.count(F.when(F.col("timing") == EARLY, 1)).alias("early"),
        F.count(F.when(F.col("timing") == ON_TIME, 1)).alias("on_time"),
        F.count(F.when(F.col("timing") == LATE, 1)).alias("late"),
        (F.max("fired_at") - F.col("time") - F.lit(1)).alias("settle_ms"),
    )
    return per_window.groupBy("city").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("early").alias("early"),
        F.sum("on_time").alias("on_time"),
        F.sum("late").alias("late"),
        F.max("settle_ms").alias("max_settle_ms"),
    )


def apply_revisions(revisions: DataFrame) -> DataFrame:
    """Apply revisions in firing order, each replacing its key's value; count those applied."""
    return revisions.groupBy("city", "time").agg(
        F.max_by("distance", "fired_at").alias("distance"),
        F.count(F.lit(1)).alias("revisions"),
    )


def compare_policies(entries: DataFrame, policies: Sequence[WindowPolicy]) -> DataFrame:
    """One row per policy: its windows, entries by arrival class, and firings by timing."""
    measures = ["windows", "on_time_entries", "late_entries", "dropped_entries", "early_firings", "on_time_firings", "late_firings"]
    counted = lambda column, value: F.count(F.when(F.col(column) == value, 1))
    rows = []
    for policy in policies:
        classes = [counted("class", c).alias(m) for c, m in zip((ON_TIME_ARRIVAL, LATE_ARRIVAL, DROPPED), measures[1:4])]
        per_window = classify_arrivals(entries, policy).groupBy("city", "label").agg(*classes)
        is_counted = (F.col("on_time_entries") + F.col("late_entries") > 0).cast("bigint")
        firings = window_revisions(entries, policy).groupBy().agg(
            *[counted("timing", t).alias(m) for t, m in zip((EARLY, ON_TIME, LATE), measures[4:])]
        )
        both = per_window.withColumn("windows", is_counted).unionByName(firings, allowMissingColumns=True)
        sums = [F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures]
        rows.append(both.agg(*sums).select(
            F.lit(policy.window_ms // 1000).alias("window_s"), F.lit(policy.lateness_ms // 1000).alias("lateness_s"), *measures
        ))
    return reduce(DataFrame.union, rows)


def revisions_sql(window_ms: int, lateness_ms: int, early_ms: int, late_ms: int) -> str:
    """Reference SQL (DuckDB) of the revisions: a recursive chain of pane openers."""
    d, lt, e, f = window_ms, lateness_ms, max(early_ms, 1), max(late_ms, 1)
    return f"""
WITH RECURSIVE w AS (
    SELECT city, time - ((time % {d}) + {d}) % {d} + {d} AS e, arrival, distance FROM arrived_entries),
g AS (SELECT city, e, arrival, sum(distance) AS s FROM w WHERE arrival < e + {lt} GROUP BY ALL),
chain(city, e, o) AS (
    SELECT city, e, min(arrival) FROM g GROUP BY city, e
    UNION ALL
    SELECT c.city, c.e, min(g.arrival)
    FROM chain c JOIN g ON g.city IS NOT DISTINCT FROM c.city AND g.e = c.e
     AND g.arrival >= CASE WHEN c.o < c.e THEN least(c.o + {e}, c.e) ELSE least(c.o + {f}, c.e + {lt}) END
    GROUP BY c.city, c.e),
fires AS (
    SELECT city, e, CASE WHEN o < e THEN least(o + {e}, e) ELSE least(o + {f}, e + {lt}) END AS f FROM chain
    UNION
    SELECT city, e, e FROM g GROUP BY city, e HAVING min(arrival) < e),
sums AS (
    SELECT fi.city, fi.e, fi.f, CAST(coalesce(sum(g.s), 0) AS BIGINT) AS distance
    FROM fires fi LEFT JOIN g ON g.city IS NOT DISTINCT FROM fi.city AND g.e = fi.e AND g.arrival < fi.f
    GROUP BY fi.city, fi.e, fi.f)
SELECT city, e - 1 AS time,
       CAST(row_number() OVER (PARTITION BY city, e ORDER BY f) - 1 AS INTEGER) AS pane_index,
       CASE WHEN f < e THEN 'EARLY' WHEN f = e THEN 'ON_TIME' ELSE 'LATE' END AS timing,
       f AS fired_at, distance
FROM sums
"""


BACKFILL_REVISIONS_SQL = revisions_sql(60_000, 180_000, 12_000, 54_000)
HOURLY_REVISIONS_SQL = revisions_sql(3_600_000, 10_800_000, 720_000, 3_240_000)

EARLY_TOTALS_SQL = (
    "SELECT city, time, pane_index, fired_at, distance FROM (" + BACKFILL_REVISIONS_SQL + ") WHERE timing = 'EARLY'"
)
LATE_CORRECTIONS_SQL = (
    "SELECT city, time, pane_index, fired_at, distance FROM (" + BACKFILL_REVISIONS_SQL + ") WHERE timing = 'LATE'"
)
REVISION_FIRING_SUMMARY_SQL = """
WITH r AS (""" + BACKFILL_REVISIONS_SQL + """),
pw AS (SELECT city, time, count(*) FILTER (WHERE timing = 'EARLY') AS early,
              count(*) FILTER (WHERE timing = 'ON_TIME') AS on_time,
              count(*) FILTER (WHERE timing = 'LATE') AS late,
              max(fired_at) - time - 1 AS settle_ms
       FROM r GROUP BY city, time)
SELECT city, count(*) AS windows, CAST(sum(early) AS BIGINT) AS early, CAST(sum(on_time) AS BIGINT) AS on_time,
       CAST(sum(late) AS BIGINT) AS late, max(settle_ms) AS max_settle_ms
FROM pw GROUP BY city
"""
REVISIONS_REPLACE_NOT_ADD_SQL = """
WITH r AS (""" + BACKFILL_REVISIONS_SQL + """)
SELECT city, time, arg_max(distance, fired_at) AS distance, count(*) AS revisions FROM r GROUP BY city, time
"""


def latency_profile_sql(window_ms: int, lateness_ms: int, early_ms: int, late_ms: int) -> str:
    """Reference SQL (DuckDB) of the latency profile, from the same recursive chain of pane openers."""
    d, lt, e, f = window_ms, lateness_ms, max(early_ms, 1), max(late_ms, 1)
    return f"""
WITH RECURSIVE w AS (
    SELECT city, time - ((time % {d}) + {d}) % {d} + {d} AS e, arrival, distance FROM arrived_entries),
g AS (SELECT city, e, arrival, sum(distance) AS s FROM w WHERE arrival < e + {lt} GROUP BY ALL),
chain(city, e, o) AS (
    SELECT city, e, min(arrival) FROM g GROUP BY city, e
    UNION ALL
    SELECT c.city, c.e, min(g.arrival)
    FROM chain c JOIN g ON g.city IS NOT DISTINCT FROM c.city AND g.e = c.e
     AND g.arrival >= CASE WHEN c.o < c.e THEN least(c.o + {e}, c.e) ELSE least(c.o + {f}, c.e + {lt}) END
    GROUP BY c.city, c.e),
opened AS (
    SELECT city, e, o, CASE WHEN o < e THEN least(o + {e}, e) ELSE least(o + {f}, e + {lt}) END AS f FROM chain),
closes AS (
    SELECT city, e, e AS f, CAST(NULL AS BIGINT) AS o FROM g GROUP BY city, e HAVING min(arrival) < e),
fires AS (
    SELECT city, e, f, o FROM opened
    UNION ALL
    SELECT c.city, c.e, c.f, c.o FROM closes c
    WHERE NOT EXISTS (SELECT 1 FROM opened p WHERE p.city IS NOT DISTINCT FROM c.city AND p.e = c.e AND p.f = c.e))
SELECT CASE WHEN f < e THEN 'EARLY' WHEN f = e THEN 'ON_TIME' ELSE 'LATE' END AS timing,
       count(*) AS revisions, count(o) AS opened, min(f - o) AS min_latency_ms,
       avg(f - o) AS avg_latency_ms, max(f - o) AS max_latency_ms
FROM fires GROUP BY 1
"""


REVISION_LATENCY_PROFILE_SQL = latency_profile_sql(60_000, 180_000, 12_000, 54_000)
