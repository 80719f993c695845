"""Entry audits: exact ones against reference SQL, estimates against exact counts."""

from __future__ import annotations

import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql
from windtally.operators import audits
from windtally.plans import jobs


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.event_time_assignment, audits.EVENT_TIME_ASSIGNMENT_SQL),
        (jobs.future_dated_entries, audits.FUTURE_DATED_ENTRIES_SQL),
        (jobs.repeated_entries, audits.REPEATED_ENTRIES_SQL),
        (jobs.busiest_windows, audits.BUSIEST_WINDOWS_SQL),
        (jobs.top_cities_by_distance, audits.TOP_CITIES_BY_DISTANCE_SQL),
    ],
)
def test_audits_match_reference_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_event_time_outside_timestamp_range_is_null(spark):
    df = spark.createDataFrame(
        [(1, "a", 0, 1, 5), (2, "a", 253402300800000, 1, 5), (3, "a", -62135596800001, 1, 5)],
        "seq bigint, city string, time bigint, distance int, arrival bigint",
    )
    got = {r.seq: r.event_ts for r in audits.event_time_assignment(df).collect()}
    assert got[1] is not None and got[2] is None and got[3] is None


def test_spelling_variants_match_python_folding(spark, medium):
    rows = jobs._entries(spark, medium).where(F.col("city").isNotNull()).groupBy("city").count().collect()
    groups: dict[str, dict] = {}
    for r in rows:
        folded = unicodedata.normalize("NFC", r.city).strip().lower()
        g = groups.setdefault(folded, {"variants": set(), "entries": 0})
        g["variants"].add(r.city)
        g["entries"] += r["count"]
    expected = {
        k: (sorted(v["variants"], key=lambda s: s.encode("utf-8")), v["entries"])
        for k, v in groups.items()
        if len(v["variants"]) > 1
    }
    got = {r.folded: (list(r.variants), r.entries) for r in jobs.city_spelling_variants(spark, medium).collect()}
    assert got == expected and got


def test_delay_quantiles_are_within_one_percent_of_rank(spark, medium):
    got = {r.city: r for r in jobs.delay_quantiles_approx(spark, medium).collect()}
    delays: dict = {}
    for r in jobs._entries(spark, medium).select("city", (F.col("arrival") - F.col("time")).alias("d")).collect():
        delays.setdefault(r.city, []).append(r.d)
    for city, values in delays.items():
        values.sort()
        n = len(values)
        row = got[city]
        assert row.entries == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact = max(1, math.ceil(q * n))
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo - 0.01 * n <= exact <= hi + 0.01 * n, (city, q)


def test_active_cities_estimate_is_within_five_percent(spark, medium):
    got = {r.hour: r for r in jobs.active_cities_per_hour_approx(spark, medium).collect()}
    exact = (
        jobs._entries(spark, medium)
        .groupBy(F.date_trunc("hour", F.timestamp_millis("arrival")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("entries"), F.countDistinct("city").alias("cities"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        g = got[r.hour]
        assert g.entries == r.entries
        assert abs(g.cities - r.cities) <= 0.05 * r.cities
