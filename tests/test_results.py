"""Latest results, the report time axis, pivot, dense grid and report page."""

from __future__ import annotations

import pytest

from tests.fixtures import EXPECTED_REPORT_PAGE, REPORT_CITIES, entries_df
from tests.helpers import assert_matches_sql
from windtally.operators import results, revisions
from windtally.plans import jobs

# post_id, city, time, distance: receipt order of made-up result posts.
POSTS = [
    (1, "Nelk", 59999, 10),
    (2, "Nelk", 59999, 17),
    (3, "Poznel", 179999, 4),
    (4, "Nelk", 59999, 13),
    (5, "Kestra", 239999, 9),
    (6, "Varnholt", 59999, 50),
    (7, None, 299999, 1),
]


def _posts(spark):
    return spark.createDataFrame(POSTS, "post_id bigint, city string, time bigint, distance bigint")


def test_last_write_wins_even_when_smaller(spark):
    latest = {(r.city, r.time): r.distance for r in results.latest_results(_posts(spark)).collect()}
    assert latest[("Nelk", 59999)] == 13


def test_pivot_keeps_times_of_unlisted_cities_as_zero_rows(spark):
    pivot = results.pivot_report(results.latest_results(_posts(spark)), REPORT_CITIES)
    got = sorted(tuple(r) for r in pivot.collect())
    assert got == [(59999, 13, 50, 0), (179999, 0, 0, 4), (239999, 0, 0, 0), (299999, 0, 0, 0)]


def test_upsert_is_replay_and_split_invariant(spark):
    posts = _posts(spark)
    base = sorted((tuple(r) for r in results.latest_results(posts).collect()), key=str)
    replayed = posts.unionByName(posts.where("post_id <= 4"))
    assert sorted((tuple(r) for r in results.latest_results(replayed).collect()), key=str) == base
    assert sorted((tuple(r) for r in results.latest_results(posts.repartition(5)).collect()), key=str) == base


@pytest.mark.parametrize(
    "ms, label",
    [
        (1704067259999, "2024-01-01T00:00:59.999Z"),
        (1704067260100, "2024-01-01T00:01:00.100Z"),
        (1704067261000, "2024-01-01T00:01:01Z"),
        (1704067260000, "2024-01-01T00:01Z"),
    ],
)
def test_iso_labels_use_short_forms(spark, ms, label):
    df = spark.createDataFrame([(ms,)], "time bigint")
    assert results.iso_time_labels(df).first().label == label


def test_report_page_from_revisions(spark):
    revs = revisions.window_revisions(entries_df(spark))
    latest = results.latest_results(revs.withColumnRenamed("fired_at", "order_at"), order="order_at")
    lines = results.report_lines(results.pivot_report(latest, REPORT_CITIES), REPORT_CITIES)
    got = [r.line for r in lines.orderBy("line_no").collect()]
    assert got == EXPECTED_REPORT_PAGE
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == list(range(len(EXPECTED_REPORT_PAGE)))


def test_report_with_no_results_is_header_only(spark):
    empty = spark.createDataFrame([], "city string, time bigint, distance bigint, post_id bigint")
    lines = results.report_lines(results.pivot_report(empty, REPORT_CITIES), REPORT_CITIES).collect()
    assert [r.line for r in lines] == [EXPECTED_REPORT_PAGE[0]]


def test_written_report_is_one_file_in_order(spark, scratch):
    lines = results.report_lines(results.pivot_report(results.latest_results(_posts(spark)), REPORT_CITIES), REPORT_CITIES)
    results.write_report(lines, f"{scratch}/page")
    import glob

    files = glob.glob(f"{scratch}/page/part-*")
    assert len(files) == 1
    text = open(files[0]).read().splitlines()
    assert text[0].startswith("Czas") and len(text) == 5
    assert text[1].startswith("1970-01-01T00:00:59.999Z")


def test_line_numbers_are_dense_across_buckets(spark):
    df = spark.createDataFrame([(t,) for t in (5, 1, 100, 250, 251, 7, 1000)], "time bigint")
    got = sorted((r.time, r.line_no) for r in results.number_in_order(df, "time", 100, start=1).collect())
    assert [n for _, n in got] == list(range(1, 8))


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.gateway_result_upsert, results.LATEST_RESULTS_SQL),
        (jobs.result_times, results.RESULT_TIMES_SQL),
        (jobs.pivot_report, results.PIVOT_REPORT_SQL),
        (jobs.dense_grid, results.DENSE_GRID_SQL),
        (jobs.iso_time_labels, results.ISO_TIME_LABELS_SQL),
        (jobs.gateway_report_page, results.REPORT_PAGE_SQL),
        (jobs.stale_overwrite_audit, results.STALE_OVERWRITE_AUDIT_SQL),
        (jobs.repeated_result_posts, results.REPEATED_RESULT_POSTS_SQL),
        (jobs.misaligned_result_times, results.MISALIGNED_RESULT_TIMES_SQL),
        (jobs.result_post_history, results.RESULT_POST_HISTORY_SQL),
        (jobs.result_reconciliation, results.RESULT_RECONCILIATION_SQL),
        (jobs.backfill_report, results.BACKFILL_REPORT_SQL),
    ],
)
def test_result_jobs_match_reference_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_pivot_report_is_in_time_order(spark, small):
    times = [r.time for r in jobs.pivot_report(spark, small).collect()]
    assert times == sorted(times)


def test_iso_label_of_an_instant_beyond_year_9999_is_null(spark):
    df = spark.createDataFrame([(253402300800000,), (59999,)], "time bigint")
    got = {r.time: r.label for r in results.iso_time_labels(df).collect()}
    assert got == {253402300800000: None, 59999: "1970-01-01T00:00:59.999Z"}
