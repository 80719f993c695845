"""What a processor holds in memory at its peaks, and what it loses when it falls behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windtally.operators.windows import counted_entries
from windtally.policy import DEFAULT_POLICY, WindowPolicy

HOUR_MS = 3_600_000


def _hourly_peaks(spans: DataFrame, hours: DataFrame, peak: str) -> DataFrame:
    """The most spans (start inclusive, end exclusive) that cover one instant of each of the ``hours``.

    Changes are summed per millisecond first, so an hour is ordered within one task of bounded size;
    only one row per hour takes part in the running total over all hours.
    """
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("change"))
    changes = spans.select(F.inline(F.array(change("start", 1), change("end", -1))))
    # An hour begins with what earlier ones left, even if nothing changes then.
    changes = changes.union(hours.select(F.col("hour") * HOUR_MS, F.lit(0))).groupBy("at").agg(F.sum("change").alias("change"))
    level = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    each = changes.withColumn("hour", F.floor(F.col("at") / HOUR_MS)).withColumn("level", level)
    each = each.groupBy("hour").agg(F.max("level").alias("top"), F.sum("change").alias("net"))
    left = F.sum("net").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    return each.select("hour", (F.coalesce(left, F.lit(0)) + F.col("top")).alias(peak))


def held_state_peaks(entries: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per hour in which a counted entry arrived: the most city windows and entries held at one instant.

    An entry is held from its arrival until its window's lateness limit.
    """
    held = counted_entries(entries.select("city", "time", "distance", "arrival"), policy).select(
        "city", "window_end", F.col("arrival").alias("start"), (F.col("window_end") + policy.lateness_ms).alias("end")
    )
    windows = held.groupBy("city", "window_end", "end").agg(F.min("start").alias("start"))
    hours = held.select(F.floor(F.col("start") / HOUR_MS).alias("hour")).distinct()
    peaks = hours.join(_hourly_peaks(windows, hours, "peak_windows"), "hour").join(_hourly_peaks(held, hours, "peak_entries"), "hour")
    return peaks.select(F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour"), "peak_windows", "peak_entries")


def late_read_losses(landed: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """City windows that lack entries which arrived in time but were read (``landed``) past the lateness limit.

    ``published`` is what a processor that judges entries by when it reads them has told of the window, null
    when it told nothing; ``total`` is what the window should say.
    """
    was_lost = F.col("landed") >= F.col("window_end") + policy.lateness_ms
    distance = F.col("distance").cast("bigint")
    return (
        counted_entries(landed.select("city", "time", "distance", "arrival", "landed"), policy)
        .groupBy("city", F.col("label").alias("time"))
        .agg(
            F.count(F.when(was_lost, 1)).alias("lost_entries"),
            F.sum(F.when(~was_lost, distance)).alias("published"),
            F.sum(distance).alias("total"),
        )
        .where("lost_entries > 0")
    )


# Reference SQL (DuckDB) of both, with the default policy.
HELD_STATE_PEAKS_SQL = """
WITH held AS (
    SELECT city, arrival AS s, time - ((time % 60000) + 60000) % 60000 + 240000 AS e FROM arrived_entries
    WHERE arrival < time - ((time % 60000) + 60000) % 60000 + 240000),
hours AS (SELECT DISTINCT s - s % 3600000 AS h FROM held),
spans AS (SELECT 'w' AS kind, min(s) AS s, e FROM held GROUP BY city, e UNION ALL SELECT 'e', s, e FROM held),
changes AS (
    SELECT kind, ms, sum(change) AS change FROM (
        SELECT kind, s AS ms, 1 AS change FROM spans UNION ALL SELECT kind, e, -1 FROM spans
        UNION ALL SELECT k.kind, h, 0 FROM hours, (VALUES ('w'), ('e')) k(kind))
    GROUP BY kind, ms),
levels AS (SELECT kind, ms, sum(change) OVER (PARTITION BY kind ORDER BY ms) AS level FROM changes)
SELECT make_timestamptz(h * 1000) AS hour, CAST(max(level) FILTER (WHERE kind = 'w') AS BIGINT) AS peak_windows,
       CAST(max(level) FILTER (WHERE kind = 'e') AS BIGINT) AS peak_entries
FROM hours JOIN levels ON ms - ms % 3600000 = h GROUP BY h
"""
LATE_READ_LOSSES_SQL = """
WITH w AS (
    SELECT *, time - ((time % 60000) + 60000) % 60000 + 60000 AS e FROM landed_entries),
c AS (SELECT *, landed >= e + 180000 AS lost FROM w WHERE arrival < e + 180000)
SELECT city, e - 1 AS time, count(*) FILTER (WHERE lost) AS lost_entries,
       CAST(sum(distance) FILTER (WHERE NOT lost) AS BIGINT) AS published, CAST(sum(distance) AS BIGINT) AS total
FROM c GROUP BY city, e HAVING count(*) FILTER (WHERE lost) > 0
"""
