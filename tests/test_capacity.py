"""Held state and late reads, against reference SQL and on entries made up for the test."""

from __future__ import annotations

import pytest

from tests.helpers import assert_matches_sql
from windtally.operators import capacity
from windtally.plans import jobs


@pytest.mark.parametrize("job, sql", [
    (jobs.held_state_peaks, capacity.HELD_STATE_PEAKS_SQL), (jobs.late_read_losses, capacity.LATE_READ_LOSSES_SQL),
])
def test_jobs_match_their_sql(spark, small, odd, job, sql):
    for folder in (small, odd):
        assert_matches_sql(job(spark, folder), folder, sql)


def test_an_hour_begins_with_what_the_last_one_left(spark):
    hour = 3_600_000
    # Both windows end at the full hour plus a minute; the second entry of the first arrives in the next hour.
    rows = [("A", hour + 5, 1, hour - 9), ("B", hour + 5, 1, hour - 8), ("A", hour + 5, 1, hour + 239_999), ("A", hour + 5, 1, hour + 240_000)]
    entries = spark.createDataFrame(rows, "city string, time bigint, distance int, arrival bigint")
    found = [(r.hour.minute, r.peak_windows, r.peak_entries) for r in capacity.held_state_peaks(entries).orderBy("hour").collect()]
    assert found == [(0, 2, 2), (0, 2, 3)]
