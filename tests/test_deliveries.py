"""Audits of deliveries, new keys and policies against reference SQL and the single-policy jobs."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_same_rows
from windtally.operators import audits, deliveries
from windtally.plans import jobs
from windtally.policy import WindowPolicy


def test_outcomes_and_new_keys_match_sql(spark, small):
    assert_matches_sql(jobs.delivery_outcome_summary(spark, small), small, deliveries.OUTCOME_SUMMARY_SQL)
    assert_matches_sql(jobs.new_city_keys_per_day(spark, small), small, audits.NEW_CITY_KEYS_SQL)


def test_resend_queue_names_the_newest_revision_that_is_not_held(spark):
    # Made up for the test: window 1 failed its newest post, 2 is up to date, 3 got an older revision last, 4 got none.
    rows = [(1, 1, 0, 5, 200), (2, 1, 1, 7, 503), (3, 2, 0, 5, 200), (4, 3, 1, 9, 200), (5, 3, 0, 4, 204), (6, 4, 0, 2, None)]
    attempts = spark.createDataFrame(
        [(i, None, time, pane, distance, status, i) for i, time, pane, distance, status in rows],
        "attempt_id bigint, city string, time bigint, pane_index int, distance bigint, http_status int, attempted_at bigint",
    )
    got = [(r.time, r.pane_index, r.held_pane_index, r.body) for r in deliveries.resend_queue(attempts).orderBy("time").collect()]
    body = '{"city":null,"time":%d,"distance":%d}'
    assert got == [(1, 1, 0, body % (1, 7)), (3, 1, 0, body % (3, 9)), (4, 0, None, body % (4, 2))]


def test_unpublished_entries_match_sql(spark, small):
    got = jobs.unpublished_entries(spark, small).toPandas()
    accepted = jobs.normalize_entries(spark, small).join(jobs.tables.entry_bodies(spark, small), "body_id").toPandas()
    published = jobs.decode_entries(spark, small).toPandas()
    db = duckdb.connect()
    db.register("accepted", accepted), db.register("published", published)
    expected = db.sql(deliveries.UNPUBLISHED_ENTRIES_SQL).df()
    assert sorted(map(str, got.itertuples(index=False, name=None))) == sorted(map(str, expected.itertuples(index=False, name=None)))


def test_policy_comparison_adds_up(spark, small):
    rows = {r.window_s: r for r in jobs.window_policy_comparison(spark, small).collect()}
    total = spark.read.parquet(f"{small}/arrived_entries.parquet").count()
    assert sorted(rows) == [60, 300, 900]
    assert all(r.on_time_entries + r.late_entries + r.dropped_entries == total for r in rows.values())
    first = rows[60]
    assert first.early_firings + first.on_time_firings + first.late_firings == jobs.backfill_revisions(spark, small).count()


def test_jobs_take_a_window_policy(spark, small):
    policy = WindowPolicy.from_seconds(window_s=300)
    assert jobs.window_totals(spark, small, policy).where("pmod(time + 1, 300000) != 0").count() == 0
    fired = jobs.backfill_revisions(spark, small, policy)
    assert fired.where("pmod(time + 1, 300000) != 0 or fired_at > time + 1 + 180000").count() == 0
    last = fired.groupBy("city", "time").agg(F.max_by("distance", "fired_at").alias("distance"))
    assert_same_rows(last, jobs.window_totals(spark, small, policy))
