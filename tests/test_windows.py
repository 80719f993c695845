"""Window assignment, arrival classes and totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.fixtures import ENTRY_CLASSES, entries_df, ms
from tests.helpers import assert_matches_sql
from windtally.operators import windows
from windtally.plans import jobs
from windtally.policy import DEFAULT_POLICY, HOURLY_POLICY, WindowPolicy


def test_window_labels_floor_negative_times(spark):
    df = spark.createDataFrame([(1, None, t) for t in (-1, 0, 59999, 60000)], "seq bigint, city string, time bigint")
    got = [r.label for r in windows.assign_windows(df).orderBy("seq", "label").collect()]
    assert sorted(got) == [-1, 59999, 59999, 119999]


def test_arrival_classes_follow_arrival_clock(spark):
    got = {r.seq: r["class"] for r in windows.classify_arrivals(entries_df(spark)).collect()}
    assert got == ENTRY_CLASSES


def test_window_totals_count_late_rows_and_drop_expired(spark):
    got = {(r.city, r.time): r.distance for r in windows.window_totals(entries_df(spark)).collect()}
    assert got == {
        ("Nelk", ms(59.999)): 93,
        ("Varnholt", ms(59.999)): 50,
        ("Poznel", ms(59.999)): 55,
        ("Nelk", ms(119.999)): 100,
        ("Kestra", ms(179.999)): 3,
        ("Varnholt", ms(299.999)): 8,
    }


def test_wide_sum_does_not_wrap_and_int32_view_does(spark):
    df = spark.createDataFrame(
        [(1, "A", 0, 2147483647, 0), (2, "A", 1, 1, 1)],
        "seq bigint, city string, time bigint, distance int, arrival bigint",
    )
    row = windows.window_totals_int32(df).first()
    assert row.distance == 2147483648
    assert row.distance32 == -2147483648


def test_null_and_empty_cities_are_separate_keys(spark):
    df = spark.createDataFrame(
        [(1, None, 5, 1, 5), (2, "", 5, 2, 5), (3, None, 6, 4, 6), (4, "a", 5, 8, 5), (5, "A", 5, 16, 5)],
        "seq bigint, city string, time bigint, distance int, arrival bigint",
    )
    got = {r.city: r.distance for r in windows.window_totals(df).collect()}
    assert got == {None: 5, "": 2, "a": 8, "A": 16}


def test_totals_do_not_depend_on_partitioning(spark):
    df = entries_df(spark)
    base = {tuple(r) for r in windows.window_totals(df).collect()}
    for n in (1, 3, 7):
        assert {tuple(r) for r in windows.window_totals(df.repartition(n)).collect()} == base


def test_policy_from_seconds_truncates_delays():
    p = WindowPolicy.from_seconds(4, 10)
    assert p.early_ms == 0 and p.late_ms == 3000
    assert HOURLY_POLICY == WindowPolicy(3_600_000, 10_800_000, 720_000, 3_240_000)
    assert DEFAULT_POLICY == WindowPolicy.from_seconds()


def test_lateness_sweep_grows_with_lateness(spark, small):
    rows = jobs.lateness_sweep(spark, small).orderBy("lateness_ms").collect()
    counts = [r.admitted_entries for r in rows]
    assert counts == sorted(counts)
    assert all(0 <= r.admitted_share <= 1 for r in rows)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.window_assignment, windows.WINDOW_ASSIGNMENT_SQL),
        (jobs.arrival_classes, windows.ARRIVAL_CLASSES_SQL),
        (jobs.dropped_entries, windows.DROPPED_ENTRIES_SQL),
        (jobs.backfill_window_totals, windows.WINDOW_TOTALS_SQL),
        (jobs.hourly_window_totals, windows.HOURLY_WINDOW_TOTALS_SQL),
        (jobs.grouped_entries, windows.GROUPED_ENTRIES_SQL),
        (jobs.window_totals_int32, windows.WINDOW_TOTALS_INT32_SQL),
        (jobs.totals_as_of, windows.TOTALS_AS_OF_SQL),
        (jobs.late_adjustment_by_window, windows.LATE_ADJUSTMENT_SQL),
        (jobs.on_time_totals, windows.ON_TIME_TOTALS_SQL),
        (jobs.arrival_class_counts, windows.ARRIVAL_CLASS_COUNTS_SQL),
        (jobs.lateness_sweep, windows.LATENESS_SWEEP_SQL),
        (jobs.late_arrival_profile, windows.LATE_ARRIVAL_PROFILE_SQL),
        (jobs.daily_city_totals, windows.DAILY_CITY_TOTALS_SQL),
    ],
)
def test_window_jobs_match_reference_sql(spark, small, job, sql):
    assert_matches_sql(job(spark, small), small, sql)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.backfill_window_totals, windows.WINDOW_TOTALS_SQL),
        (jobs.arrival_classes, windows.ARRIVAL_CLASSES_SQL),
        (jobs.grouped_entries, windows.GROUPED_ENTRIES_SQL),
    ],
)
def test_window_jobs_match_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_classes_partition_every_entry(spark, small):
    classes = jobs.arrival_classes(spark, small)
    assert classes.count() == classes.select("seq").distinct().count()
    counts = jobs.arrival_class_counts(spark, small)
    total = counts.agg(F.sum(F.col("on_time") + F.col("late") + F.col("dropped"))).first()[0]
    assert total == classes.count()


def test_late_profile_counts_every_late_entry(spark, odd):
    profile = jobs.late_arrival_profile(spark, odd)
    late = jobs.arrival_classes(spark, odd).where(F.col("class") == "late").count()
    assert profile.agg(F.sum("entries")).first()[0] == late
    assert profile.where((F.col("late_by_s") < 0) | (F.col("late_by_s") >= 180)).count() == 0
