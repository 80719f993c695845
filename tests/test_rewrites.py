"""Corrections of told revisions, against a plain replay and on entries made up for the test."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tests.fixtures import ms
from windtally.operators.revisions import WindowFold
from windtally.operators.rewrites import revision_rewrites
from windtally.plans import jobs
from windtally.policy import DEFAULT_POLICY, WindowPolicy
from windtally.sources import tables


def folded(entries, end, policy):
    """Instant and total of each revision, by the fold that the streams use."""
    fold, firings = WindowFold(None, end), []
    for arrival, distance in sorted(entries):
        firings += fold.due(arrival)
        fold.add(arrival, distance, policy)
    return [(at, total) for _, _, _, at, total, _ in [*firings, *fold.due(math.inf)]]


def plain_rewrites(rows, policy):
    """Folds all entries read so far anew at every landing of each window."""
    windows = defaultdict(list)
    for r in rows:
        end = r.time - r.time % policy.window_ms + policy.window_ms
        if r.arrival < end + policy.lateness_ms:
            windows[r.city, end].append((r.landed, r.arrival, r.distance))
    found = {}
    for (city, end), entries in windows.items():
        corrections = 0
        for landing in {landed for landed, _, _ in entries}:
            before = folded([e[1:] for e in entries if e[0] < landing], end, policy)
            after = folded([e[1:] for e in entries if e[0] <= landing], end, policy)
            corrections += sum(old[0] < landing and old != new for old, new in zip(before, after, strict=False))
        found[city, end - 1] = (len(folded([e[1:] for e in entries], end, policy)), corrections)
    return found


def by_window(df):
    rows = df.collect()
    found = {(r.city, r.time): (r.revisions, r.corrections) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("policy", [DEFAULT_POLICY, WindowPolicy.from_seconds(600, 1800, 0.05, 0.0)])
def test_counts_equal_a_plain_replay(spark, small, odd, policy):
    for folder in (small, odd):
        expected = plain_rewrites(tables.read_table(spark, folder, "landed_entries").collect(), policy)
        assert any(corrections for _, corrections in expected.values())
        assert by_window(jobs.revision_rewrites(spark, folder, policy)) == expected


def test_only_told_revisions_are_corrected(spark):
    rows = [
        ("Nelk", 1, 10, 1, 10), ("Nelk", 2, 5, 2, 10),  # the early total at 13 s isn't told yet
        ("Nelk", 3, 1, 3, 13),  # nor is it now: it falls due in this very second
        ("Nelk", 4, 1, 4, 20),  # changes it
        ("Nelk", 5, 0, 5, 30),  # leaves its total as it is
        ("Nelk", 0, 2, 0.5, 70),  # changes it again, and the total at the window's end
        ("Nelk", 9, 9, 240, 300),  # arrives too late to count
        (None, 1, 1, 1, 1),
    ]
    rows = [(c, ms(t), d, ms(a), ms(landed)) for c, t, d, a, landed in rows]
    landed = spark.createDataFrame(rows, "city string, time bigint, distance int, arrival bigint, landed bigint")
    assert by_window(revision_rewrites(landed)) == {("Nelk", ms(59.999)): (2, 3), (None, ms(59.999)): (2, 0)}
    assert revision_rewrites(landed.limit(0)).count() == 0
