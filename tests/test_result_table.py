"""The keyed result table: a backfill replaces whole days and never deletes files."""

from __future__ import annotations

import os

from tests.helpers import assert_same_rows
from windtally.plans import jobs
from windtally.sources.result_table import DAY_MS, ResultTable

SCHEMA = "city string, time bigint, distance bigint"


def test_newer_write_replaces_only_the_days_it_covers(spark, scratch):
    # Made-up totals: two writes covering overlapping days.
    table = ResultTable(f"{scratch}/results")
    first = spark.createDataFrame(
        [("A", 59_999, 5), ("B", 59_999, 7), ("A", DAY_MS + 59_999, 9), (None, 2 * DAY_MS + 59_999, 1)], SCHEMA
    )
    table.replace_days(first, 0, 2, write_id=1)
    # Day 0 recomputed: B has no total any more and A changed; day 1 is covered but now empty.
    second = spark.createDataFrame([("A", 59_999, 6)], SCHEMA)
    table.replace_days(second, 0, 1, write_id=2)
    got = sorted((tuple(r) for r in table.read(spark).collect()), key=str)
    assert got == sorted([("A", 59_999, 6), (None, 2 * DAY_MS + 59_999, 1)], key=str)
    assert os.path.isdir(f"{scratch}/results/write_id=1") and os.path.isdir(f"{scratch}/results/write_id=2")


def test_backfill_job_stores_the_window_totals(spark, small, scratch):
    stored = jobs.backfill_into(spark, small, f"{scratch}/results")
    assert_same_rows(stored, jobs.window_totals(spark, small))
    again = jobs.backfill_into(spark, small, f"{scratch}/results")
    assert_same_rows(again, jobs.window_totals(spark, small))


def test_empty_backfill_leaves_the_table_readable(spark, scratch):
    table = ResultTable(f"{scratch}/results")
    assert table.read(spark).count() == 0
    table.replace_all(spark.createDataFrame([], SCHEMA))
    assert table.read(spark).count() == 0


def test_upserted_posts_replay_without_change(spark, small, scratch):
    from windtally.operators import results
    from windtally.sources import tables

    expected = results.latest_results(tables.result_posts(spark, small))
    first = jobs.upsert_posts_into(spark, small, f"{scratch}/posts", batch_id=0)
    assert_same_rows(first, expected)
    replayed = jobs.upsert_posts_into(spark, small, f"{scratch}/posts", batch_id=0)
    assert_same_rows(replayed, expected)
    again = jobs.upsert_posts_into(spark, small, f"{scratch}/posts", batch_id=1)
    assert_same_rows(again, expected)
