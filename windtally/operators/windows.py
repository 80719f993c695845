"""Tumbling event-time windows judged on the arrival clock.

An entry belongs to the window ``[start, end)`` holding its claimed ``time``.
Whether it counts is decided by when it *arrived*: before ``end`` it is on
time, before ``end + lateness`` it is late but still counted, and after that
it is dropped.  Totals are 64-bit sums per exact city text and window label.

All operators are built-in expressions plus at most one aggregation, so each
is one scan, one partially aggregated shuffle on ``(city, label)`` and no
Python.  The lateness filter runs before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.functions.timecols import (
    DROPPED,
    LATE,
    ON_TIME,
    arrival_class,
    is_counted,
    window_end,
    with_window,
    wrap_int32,
)
from windtally.policy import DEFAULT_POLICY, WindowPolicy


def assign_windows(entries: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every entry with its window's start, end and result label; nothing is dropped."""
    d = F.lit(policy.window_ms).cast("bigint")
    start = F.col("time") - F.pmod(F.col("time"), d)
    return entries.select(
        "seq",
        "city",
        start.alias("window_start"),
        (start + d).alias("window_end"),
        (start + d - F.lit(1).cast("bigint")).alias("label"),
    )


def classify_arrivals(entries: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``window_end``, ``label`` and ``class`` (on_time, late or dropped)."""
    return with_window(entries, policy).withColumn(
        "class", arrival_class("arrival", "window_end", policy.lateness_ms)
    )


def counted_entries(entries: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Entries that arrived before their window's lateness limit, with ``window_end`` and ``label``."""
    return with_window(entries, policy).where(
        is_counted("arrival", "window_end", policy.lateness_ms)
    )


def window_totals(entries: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Total distance per exact city and window label, counted entries only.

    Output ``city, time, distance``; ``time`` is the label and ``distance`` a
    BIGINT that does not wrap.  Null and empty cities are keys of their own.
    """
    return (
        counted_entries(entries.select("city", "time", "distance", "arrival"), policy)
        .groupBy("city", F.col("label").alias("time"))
        .agg(F.sum(F.col("distance").cast("bigint")).alias("distance"))
    )


def dropped_entries(entries: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Entries past their window's lateness limit, with how far past it they arrived."""
    limit = F.col("window_end") + F.lit(policy.lateness_ms).cast("bigint")
    return (
        with_window(entries, policy)
        .where(F.col("arrival") >= limit)
        .select(
            "seq", "city", "time", "distance", "arrival", "label",
            (F.col("arrival") - limit).alias("overdue_ms"),
        )
    )


def grouped_entries(entries: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """The bag of counted entries per city and window, as sorted ``seq`` arrays."""
    return (
        counted_entries(entries.select("seq", "city", "time", "arrival"), policy)
        .groupBy("city", F.col("label").alias("time"))
        .agg(F.sort_array(F.collect_list("seq")).alias("seqs"), F.count(F.lit(1)).alias("entries"))
    )


def window_totals_int32(entries: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Window totals next to the same sums wrapped to a signed 32-bit integer."""
    return window_totals(entries, policy).withColumn("distance32", wrap_int32("distance"))


def totals_as_of(entries: DataFrame, as_of_ms: int, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Window totals from what had arrived before ``as_of_ms``.

    ``settled`` tells whether the window's lateness limit had passed by then,
    so that no later entry could still change the total.
    """
    as_of = F.lit(as_of_ms).cast("bigint")
    limit_ms = F.lit(policy.lateness_ms).cast("bigint")
    return (
        counted_entries(
            entries.select("city", "time", "distance", "arrival").where(F.col("arrival") < as_of),
            policy,
        )
        .groupBy("city", F.col("label").alias("time"))
        .agg(F.sum(F.col("distance").cast("bigint")).alias("distance"))
        .withColumn("settled", as_of >= F.col("time") + F.lit(1).cast("bigint") + limit_ms)
    )


def late_adjustment(entries: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per window: on-time and late distance, the final total and the late entry count."""
    late = F.col("arrival") >= F.col("window_end")
    dist = F.col("distance").cast("bigint")
    zero = F.lit(0).cast("bigint")
    return (
        counted_entries(entries.select("city", "time", "distance", "arrival"), policy)
        .groupBy("city", F.col("label").alias("time"))
        .agg(
            F.sum(F.when(~late, dist).otherwise(zero)).alias("on_time_distance"),
            F.sum(F.when(late, dist).otherwise(zero)).alias("late_distance"),
            F.sum(dist).alias("final_distance"),
            F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_entries"),
        )
        .select("city", "time", "on_time_distance", "late_distance", "final_distance", "late_entries")
    )


def on_time_totals(entries: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """The total published when each window closes: entries that arrived before its end."""
    return (
        with_window(entries.select("city", "time", "distance", "arrival"), policy)
        .where(F.col("arrival") < F.col("window_end"))
        .groupBy("city", F.col("label").alias("time"), F.col("window_end").alias("fired_at"))
        .agg(F.sum(F.col("distance").cast("bigint")).alias("distance"))
    )


def arrival_class_counts(entries: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per city: entries on time, late and dropped, and the distance lost to dropping."""
    cls = F.col("class")
    return (
        classify_arrivals(entries.select("city", "time", "distance", "arrival"), policy)
        .groupBy("city")
        .agg(
            F.count(F.when(cls == ON_TIME, 1)).alias("on_time"),
            F.count(F.when(cls == LATE, 1)).alias("late"),
            F.count(F.when(cls == DROPPED, 1)).alias("dropped"),
            F.coalesce(
                F.sum(F.when(cls == DROPPED, F.col("distance").cast("bigint"))),
                F.lit(0).cast("bigint"),
            ).alias("dropped_distance"),
        )
    )


def lateness_sweep(
    entries: DataFrame,
    lateness_values: Sequence[int] = (0, 60_000, 180_000, 600_000, 3_600_000),
    window_ms: int = 60_000,
) -> DataFrame:
    """Entries and distance admitted under each allowed lateness, in one pass.

    One global aggregate with a conditional count and sum per setting, then
    unpivoted to one row per setting; the scan is read once whatever the
    number of settings.
    """
    end = window_end("time", window_ms)
    dist = F.col("distance").cast("bigint")
    aggs = [F.count(F.lit(1)).alias("all_rows")]
    for i, lateness in enumerate(lateness_values):
        admitted = F.col("arrival") < F.col("end") + F.lit(lateness).cast("bigint")
        aggs.append(F.count(F.when(admitted, 1)).alias(f"n{i}"))
        aggs.append(F.coalesce(F.sum(F.when(admitted, dist)), F.lit(0).cast("bigint")).alias(f"d{i}"))
    totals = entries.select("time", "distance", "arrival").withColumn("end", end).agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(lateness).cast("bigint").alias("lateness_ms"),
            F.col(f"n{i}").alias("admitted_entries"),
            F.col(f"d{i}").alias("admitted_distance"),
        )
        for i, lateness in enumerate(lateness_values)
    ])
    return (
        totals.select(F.col("all_rows"), F.explode(rows).alias("r"))
        .select(
            "r.lateness_ms",
            "r.admitted_entries",
            "r.admitted_distance",
            F.when(F.col("all_rows") > 0, F.col("r.admitted_entries") / F.col("all_rows"))
            .alias("admitted_share"),
        )
    )


def late_arrival_profile(entries: DataFrame, policy: WindowPolicy = DEFAULT_POLICY, bucket_ms: int = 10_000) -> DataFrame:
    """Late entries per city by how long after their window's end they arrived.

    ``late_by_s`` is the start, in seconds, of a ``bucket_ms`` bucket of
    ``arrival - window_end``; the profile shows how long corrections keep
    coming after the on-time total, to tune the late-correction delay.
    """
    late_by = F.col("arrival") - F.col("window_end")
    bucket = F.lit(bucket_ms).cast("bigint")
    return (
        with_window(entries.select("city", "time", "distance", "arrival"), policy)
        .where((late_by >= 0) & (late_by < F.lit(policy.lateness_ms).cast("bigint")))
        .groupBy("city", ((late_by - F.pmod(late_by, bucket)) / 1000).cast("bigint").alias("late_by_s"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.sum(F.col("distance").cast("bigint")).alias("distance"),
        )
    )


def daily_city_totals(totals: DataFrame, day_ms: int = 86_400_000) -> DataFrame:
    """Per city and UTC day of the window label: windows with a total, and their summed distance."""
    day = F.col("time") - F.pmod(F.col("time"), F.lit(day_ms).cast("bigint"))
    return totals.groupBy("city", day.alias("day_start")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("distance").alias("distance"),
    )


# Reference SQL (DuckDB) over a table named arrived_entries.  DuckDB keeps the
# sign in %, so the floor to the window grid is written ((t % D) + D) % D.
WINDOW_TOTALS_SQL = """
SELECT city, time - ((time % 60000) + 60000) % 60000 + 59999 AS time,
       CAST(sum(distance) AS BIGINT) AS distance
FROM arrived_entries
WHERE arrival < time - ((time % 60000) + 60000) % 60000 + 60000 + 180000
GROUP BY ALL
"""

HOURLY_WINDOW_TOTALS_SQL = """
SELECT city, time - ((time % 3600000) + 3600000) % 3600000 + 3599999 AS time,
       CAST(sum(distance) AS BIGINT) AS distance
FROM arrived_entries
WHERE arrival < time - ((time % 3600000) + 3600000) % 3600000 + 3600000 + 10800000
GROUP BY ALL
"""

WINDOW_ASSIGNMENT_SQL = """
SELECT seq, city, time - ((time % 60000) + 60000) % 60000 AS window_start,
       time - ((time % 60000) + 60000) % 60000 + 60000 AS window_end,
       time - ((time % 60000) + 60000) % 60000 + 59999 AS label
FROM arrived_entries
"""

ARRIVAL_CLASSES_SQL = """
WITH w AS (SELECT *, time - ((time % 60000) + 60000) % 60000 + 60000 AS e FROM arrived_entries)
SELECT seq, city, e - 1 AS label,
       CASE WHEN arrival < e THEN 'on_time' WHEN arrival < e + 180000 THEN 'late' ELSE 'dropped' END AS class
FROM w
"""

DROPPED_ENTRIES_SQL = """
WITH w AS (SELECT *, time - ((time % 60000) + 60000) % 60000 + 60000 AS e FROM arrived_entries)
SELECT seq, city, time, distance, arrival, e - 1 AS label, arrival - (e + 180000) AS overdue_ms
FROM w WHERE arrival >= e + 180000
"""

GROUPED_ENTRIES_SQL = """
WITH w AS (SELECT *, time - ((time % 60000) + 60000) % 60000 + 60000 AS e FROM arrived_entries)
SELECT city, e - 1 AS time, list_sort(list(seq)) AS seqs, count(*) AS entries
FROM w WHERE arrival < e + 180000 GROUP BY ALL
"""

WINDOW_TOTALS_INT32_SQL = """
WITH t AS (""" + WINDOW_TOTALS_SQL + """)
SELECT city, time, distance,
       CAST(((distance + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS distance32
FROM t
"""

TOTALS_AS_OF_SQL = """
WITH w AS (SELECT *, time - ((time % 60000) + 60000) % 60000 + 60000 AS e FROM arrived_entries)
SELECT city, e - 1 AS time, CAST(sum(distance) AS BIGINT) AS distance,
       1718000000000 >= e + 180000 AS settled
FROM w WHERE arrival < 1718000000000 AND arrival < e + 180000 GROUP BY city, e
"""

LATE_ADJUSTMENT_SQL = """
WITH w AS (SELECT *, time - ((time % 60000) + 60000) % 60000 + 60000 AS e FROM arrived_entries)
SELECT city, e - 1 AS time,
       CAST(coalesce(sum(distance) FILTER (WHERE arrival < e), 0) AS BIGINT) AS on_time_distance,
       CAST(coalesce(sum(distance) FILTER (WHERE arrival >= e), 0) AS BIGINT) AS late_distance,
       CAST(sum(distance) AS BIGINT) AS final_distance,
       count(*) FILTER (WHERE arrival >= e) AS late_entries
FROM w WHERE arrival < e + 180000 GROUP BY city, e
"""

ON_TIME_TOTALS_SQL = """
WITH w AS (SELECT *, time - ((time % 60000) + 60000) % 60000 + 60000 AS e FROM arrived_entries)
SELECT city, e - 1 AS time, e AS fired_at, CAST(sum(distance) AS BIGINT) AS distance
FROM w WHERE arrival < e GROUP BY city, e
"""

ARRIVAL_CLASS_COUNTS_SQL = """
WITH w AS (SELECT *, time - ((time % 60000) + 60000) % 60000 + 60000 AS e FROM arrived_entries)
SELECT city,
       count(*) FILTER (WHERE arrival < e) AS on_time,
       count(*) FILTER (WHERE arrival >= e AND arrival < e + 180000) AS late,
       count(*) FILTER (WHERE arrival >= e + 180000) AS dropped,
       CAST(coalesce(sum(distance) FILTER (WHERE arrival >= e + 180000), 0) AS BIGINT) AS dropped_distance
FROM w GROUP BY city
"""

LATENESS_SWEEP_SQL = """
WITH w AS (SELECT *, time - ((time % 60000) + 60000) % 60000 + 60000 AS e FROM arrived_entries),
     l(lateness_ms) AS (VALUES (0), (60000), (180000), (600000), (3600000))
SELECT CAST(l.lateness_ms AS BIGINT) AS lateness_ms,
       count(*) FILTER (WHERE arrival < e + l.lateness_ms) AS admitted_entries,
       CAST(coalesce(sum(distance) FILTER (WHERE arrival < e + l.lateness_ms), 0) AS BIGINT) AS admitted_distance,
       (count(*) FILTER (WHERE arrival < e + l.lateness_ms)) / count(*) AS admitted_share
FROM w, l GROUP BY l.lateness_ms
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH w AS (SELECT *, arrival - (time - ((time % 60000) + 60000) % 60000 + 60000) AS late_by FROM arrived_entries)
SELECT city, (late_by - late_by % 10000) // 1000 AS late_by_s, count(*) AS entries,
       CAST(sum(distance) AS BIGINT) AS distance
FROM w WHERE late_by >= 0 AND late_by < 180000 GROUP BY ALL
"""

DAILY_CITY_TOTALS_SQL = """
WITH t AS (""" + WINDOW_TOTALS_SQL + """)
SELECT city, time - ((time % 86400000) + 86400000) % 86400000 AS day_start, count(*) AS windows,
       CAST(sum(distance) AS BIGINT) AS distance
FROM t GROUP BY ALL
"""
