"""Audits of stored entries: clocks, repeats, key spellings, hot spots and delay profiles.

These answer sizing and data-quality questions about the totals: which
entries are future-dated or repeated, which city keys differ only in
spelling, where per-key state concentrates, and how late entries arrive.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windtally.functions.timecols import millis_to_timestamp
from windtally.operators.windows import counted_entries
from windtally.policy import DEFAULT_POLICY, WindowPolicy


def event_time_assignment(entries: DataFrame) -> DataFrame:
    """Event and arrival instants as timestamps; times outside years 1-9999 give null."""
    return entries.select(
        "seq",
        "city",
        millis_to_timestamp("time").alias("event_ts"),
        millis_to_timestamp("arrival").alias("arrival_ts"),
    )


def future_dated_entries(entries: DataFrame) -> DataFrame:
    """Entries claiming an event time after their own arrival, and by how much."""
    return entries.where(F.col("time") > F.col("arrival")).select(
        "seq", "city", "time", "arrival", (F.col("time") - F.col("arrival")).alias("lead_ms")
    )


def repeated_entries(entries: DataFrame) -> DataFrame:
    """Entry contents ``(city, time, distance)`` that occur in two or more rows."""
    return (
        entries.groupBy("city", "time", "distance")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            (F.max("arrival") - F.min("arrival")).alias("arrival_span_ms"),
        )
        .where(F.col("copies") >= 2)
    )


def fold_city_text(city: str | None) -> str | None:
    """NFC form, surrounding white space removed, lower case."""
    if city is None:
        return None
    return unicodedata.normalize("NFC", city).strip().lower()


@F.pandas_udf(T.StringType())
def _fold_city(cities: pd.Series) -> pd.Series:
    return cities.map(fold_city_text)


def city_spelling_variants(entries: DataFrame) -> DataFrame:
    """City texts that group apart but fold to the same name.

    The Unicode fold runs once per distinct city text, after a partially
    aggregated count per text, so the Python step sees the key set, not rows.
    """
    per_text = (
        entries.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("folded", _fold_city("city"))
    )
    return (
        per_text.groupBy("folded")
        .agg(
            F.sort_array(F.collect_list("city")).alias("variants"),
            F.sum("n").alias("entries"),
        )
        .where(F.size("variants") >= 2)
    )


def _rank_top(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with their rank; a bounded top-k, not a global sort."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def busiest_windows(entries: DataFrame, policy: WindowPolicy = DEFAULT_POLICY, n: int = 20) -> DataFrame:
    """The ``n`` city windows with the most counted entries."""
    groups = (
        counted_entries(entries.select("city", "time", "distance", "arrival"), policy)
        .groupBy("city", F.col("label").alias("time"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.sum(F.col("distance").cast("bigint")).alias("distance"),
        )
    )
    order = [F.col("entries").desc(), F.col("time").asc(), F.col("city").asc_nulls_last()]
    return _rank_top(groups, order, n).select("rank", "city", "time", "entries", "distance")


def top_cities_by_distance(entries: DataFrame, policy: WindowPolicy = DEFAULT_POLICY, n: int = 10) -> DataFrame:
    """The ``n`` named cities with the largest counted distance over all windows."""
    totals = (
        counted_entries(
            entries.select("city", "time", "distance", "arrival").where(F.col("city").isNotNull()),
            policy,
        )
        .groupBy("city")
        .agg(F.sum(F.col("distance").cast("bigint")).alias("total"))
    )
    order = [F.col("total").desc(), F.col("city").asc()]
    return _rank_top(totals, order, n).select("rank", "city", "total")


def delay_quantiles(entries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per city the approximate 50th, 90th and 99th percentile of ``arrival - time``.

    ``percentile_approx`` merges per-partition sketches, so a city holding a
    large share of all rows costs no more than any other.  Its rank error is
    at most ``1 / accuracy`` of the city's row count.
    """
    delay = F.col("arrival") - F.col("time")
    return (
        entries.groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .select(
            "city",
            "entries",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def active_cities_per_hour(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per arrival hour: entries and an estimate of the distinct non-null city texts.

    A HyperLogLog++ sketch per hour with relative standard deviation ``rsd``.
    """
    hour = F.date_trunc("hour", F.timestamp_millis("arrival"))
    return entries.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.approx_count_distinct("city", rsd).alias("cities"),
    )


EVENT_TIME_ASSIGNMENT_SQL = """
SELECT seq, city,
       CASE WHEN time BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamp(time * 1000) END AS event_ts,
       CASE WHEN arrival BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamp(arrival * 1000) END AS arrival_ts
FROM arrived_entries
"""

FUTURE_DATED_ENTRIES_SQL = """
SELECT seq, city, time, arrival, time - arrival AS lead_ms FROM arrived_entries WHERE time > arrival
"""

REPEATED_ENTRIES_SQL = """
SELECT city, time, distance, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq,
       max(arrival) - min(arrival) AS arrival_span_ms
FROM arrived_entries GROUP BY ALL HAVING count(*) >= 2
"""

BUSIEST_WINDOWS_SQL = """
WITH w AS (SELECT *, time - ((time % 60000) + 60000) % 60000 + 60000 AS e FROM arrived_entries),
     g AS (SELECT city, e - 1 AS time, count(*) AS entries, CAST(sum(distance) AS BIGINT) AS distance
           FROM w WHERE arrival < e + 180000 GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY entries DESC, time, city NULLS LAST) AS INTEGER) AS rank,
       city, time, entries, distance
FROM g ORDER BY entries DESC, time, city NULLS LAST LIMIT 20
"""

TOP_CITIES_BY_DISTANCE_SQL = """
WITH w AS (SELECT *, time - ((time % 60000) + 60000) % 60000 + 60000 AS e FROM arrived_entries),
     g AS (SELECT city, CAST(sum(distance) AS BIGINT) AS total
           FROM w WHERE arrival < e + 180000 AND city IS NOT NULL GROUP BY city)
SELECT CAST(row_number() OVER (ORDER BY total DESC, city) AS INTEGER) AS rank, city, total
FROM g ORDER BY total DESC, city LIMIT 10
"""


NEW_CITY_KEYS_SQL = """
WITH days AS (SELECT city, CAST(make_timestamp(arrival * 1000) AS DATE) AS day FROM arrived_entries),
     firsts AS (SELECT city, min(day) AS day FROM days GROUP BY city)
SELECT f.day, f.city, (SELECT count(*) FROM days d WHERE d.city IS NOT DISTINCT FROM f.city AND d.day = f.day) AS entries,
       (SELECT count(*) FROM firsts g WHERE g.day <= f.day) AS known_keys
FROM firsts f
"""


def new_city_keys(entries: DataFrame) -> DataFrame:
    """Each city key with the UTC day of its first arrival, its entries on that day, and the keys known by then."""
    days = entries.groupBy("city", F.timestamp_millis("arrival").cast("date").alias("day")).agg(F.count("*").alias("entries"))
    first = days.groupBy("city").agg(F.min(F.struct("day", "entries")).alias("first")).select("first.day", "city", "first.entries")
    known = first.groupBy("day").agg(F.count("*").alias("keys")).select(
        "day", F.sum("keys").over(Window.orderBy("day")).alias("known_keys")  # one row a day
    )
    return first.join(known, "day").select("day", "city", "entries", "known_keys")
