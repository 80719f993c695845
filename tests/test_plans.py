"""Plan shape: pushdown, pruning, one shuffle per aggregation, no Python on hot paths."""

from __future__ import annotations

from windtally.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_totals_is_one_shuffle_with_partial_aggregation(spark, small):
    df = jobs.window_totals(spark, small)
    text = _plan(df)
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in text
    assert "Python" not in _plan(df)


def test_scans_read_only_the_columns_they_need(spark, small):
    text = _plan(jobs.window_totals(spark, small))
    assert "ReadSchema: struct<city:string,time:bigint,distance:int,arrival:bigint>" in text


def test_filters_reach_the_scan(spark, small):
    text = _plan(jobs.future_dated_entries(spark, small))
    assert "PushedFilters" in text and "IsNotNull(time)" in text


def test_binding_runs_without_python(spark, small):
    for job in (jobs.normalize_entries, jobs.decode_entries, jobs.binding_disagreements):
        assert "Python" not in _plan(job(spark, small))
