"""Early, on-time and late revisions."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.fixtures import EXPECTED_REVISIONS, entries_df, ms
from tests.helpers import assert_matches_sql
from windtally.operators import revisions
from windtally.plans import jobs
from windtally.policy import WindowPolicy


def test_revisions_match_hand_derived_firings(spark):
    got = sorted(tuple(r) for r in revisions.window_revisions(entries_df(spark)).collect())
    want = sorted((c, ms(t), p, timing, ms(f), d) for c, t, p, timing, f, d in EXPECTED_REVISIONS)
    assert got == want


def test_last_revision_equals_window_total(spark, small):
    revs = jobs.backfill_revisions(spark, small)
    last = revisions.apply_revisions(revs).select("city", "time", "distance")
    totals = jobs.backfill_window_totals(spark, small)
    assert last.exceptAll(totals).count() == 0
    assert totals.exceptAll(last).count() == 0


def test_zero_delays_still_include_the_opening_entry(spark):
    policy = WindowPolicy(window_ms=4000, lateness_ms=10000, early_ms=0, late_ms=0)
    df = spark.createDataFrame([(1, "A", 1000, 5, 1000)], "seq bigint, city string, time bigint, distance int, arrival bigint")
    got = [(r.timing, r.fired_at, r.distance) for r in revisions.window_revisions(df, policy).orderBy("pane_index").collect()]
    assert got == [("EARLY", 1001, 5), ("ON_TIME", 4000, 5)]


def test_group_with_only_dropped_rows_emits_nothing(spark):
    df = spark.createDataFrame([(1, "A", 0, 5, 10_000_000)], "seq bigint, city string, time bigint, distance int, arrival bigint")
    assert revisions.window_revisions(df).count() == 0


rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.integers(min_value=0, max_value=300_000),
        st.integers(min_value=-50, max_value=400_000),
        st.integers(min_value=-100, max_value=100),
    ),
    min_size=1,
    max_size=40,
)


def _brute_force(data, policy):
    """Revisions by direct simulation of the firing rules, one group at a time."""
    groups = {}
    for city, t, delay, d in data:
        arrival = t + delay
        end = t - t % policy.window_ms + policy.window_ms
        if arrival < end + policy.lateness_ms:
            groups.setdefault((city, end), []).append((arrival, d))
    out = []
    for (city, end), items in groups.items():
        items.sort()
        fired, pending, i = [], None, 0
        arrivals = [a for a, _ in items]
        had_on_time = any(a < end for a in arrivals)
        while i < len(items) or pending is not None:
            if pending is not None and (i == len(items) or items[i][0] >= pending):
                fired.append(pending)
                pending = None
                continue
            a = items[i][0]
            if pending is None:
                if a < end:
                    pending = min(a + max(policy.early_ms, 1), end)
                else:
                    pending = min(a + max(policy.late_ms, 1), end + policy.lateness_ms)
            i += 1
        if had_on_time and end not in fired:
            fired.append(end)
        for k, f in enumerate(sorted(fired)):
            total = sum(d for a, d in items if a < f)
            timing = "EARLY" if f < end else "ON_TIME" if f == end else "LATE"
            out.append((city, end - 1, k, timing, f, total))
    return sorted(out, key=str)


@settings(max_examples=15, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_fold_matches_brute_force_simulation(spark, data):
    policy = WindowPolicy(window_ms=60_000, lateness_ms=180_000, early_ms=12_000, late_ms=54_000)
    df = spark.createDataFrame(
        [(i, c, t, d, t + delay) for i, (c, t, delay, d) in enumerate(data)],
        "seq bigint, city string, time bigint, distance int, arrival bigint",
    )
    got = sorted((tuple(r) for r in revisions.window_revisions(df, policy).collect()), key=str)
    assert got == _brute_force(data, policy)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.backfill_revisions, revisions.BACKFILL_REVISIONS_SQL),
        (jobs.hourly_revisions, revisions.HOURLY_REVISIONS_SQL),
        (jobs.early_totals, revisions.EARLY_TOTALS_SQL),
        (jobs.late_corrections, revisions.LATE_CORRECTIONS_SQL),
        (jobs.revision_firing_summary, revisions.REVISION_FIRING_SUMMARY_SQL),
        (jobs.revisions_replace_not_add, revisions.REVISIONS_REPLACE_NOT_ADD_SQL),
        (jobs.revision_latency_profile, revisions.REVISION_LATENCY_PROFILE_SQL),
    ],
)
def test_revision_jobs_match_reference_sql(spark, small, job, sql):
    assert_matches_sql(job(spark, small), small, sql)


def test_on_time_totals_equal_on_time_revisions(spark, small):
    on_time = jobs.on_time_totals(spark, small)
    revs = jobs.backfill_revisions(spark, small).where(F.col("timing") == "ON_TIME")
    revs = revs.select("city", "time", "fired_at", "distance")
    assert on_time.exceptAll(revs).count() == 0 and revs.exceptAll(on_time).count() == 0


def test_revisions_never_gather_a_window_in_one_row(spark, small):
    plan = jobs.hourly_revisions(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in plan and plan.count("Exchange hashpartitioning") == 2


def test_window_split_over_many_batches(spark):
    # Made up: one window with an arrival in every millisecond, read in batches of 100 rows.
    df = spark.range(60_000).selectExpr("'A' AS city", "id AS time", "1 AS distance", "id AS arrival")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        got = [(r.timing, r.fired_at, r.distance) for r in revisions.window_revisions(df).orderBy("pane_index").collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == [("EARLY", at, at) for at in range(12_000, 60_000, 12_000)] + [("ON_TIME", 60_000, 60_000)]


def test_latency_profile_of_hand_derived_firings(spark):
    got = {r.timing: (r.revisions, r.opened, r.min_latency_ms, r.avg_latency_ms, r.max_latency_ms)
           for r in revisions.latency_profile(entries_df(spark)).collect()}
    # Early panes fire 12 s after their first entry; the one on-time pane still pending at the end was
    # opened at 55 s and fires at 60 s; the four other on-time revisions only close their windows.
    # Late panes fire 54 s after their first entry, or at the lateness limit 1 ms after it.
    assert got == {
        "EARLY": (6, 6, 12000, 12000.0, 12000),
        "ON_TIME": (5, 1, 5000, 5000.0, 5000),
        "LATE": (3, 3, 1, (54000 + 1 + 54000) / 3, 54000),
    }


def test_opened_firings_never_fire_before_their_opening_entry(spark, small):
    from pyspark.sql import functions as F

    revs = revisions.fold_revisions_with_openers(revisions.instant_totals(jobs._entries(spark, small)))
    assert revs.where(F.col("opened_at").isNotNull() & (F.col("fired_at") <= F.col("opened_at"))).count() == 0
    assert revs.where(F.col("opened_at").isNull() & (F.col("timing") != "ON_TIME")).count() == 0
