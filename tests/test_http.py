"""HTTP result sink, with an in-process transport instead of a server."""

from __future__ import annotations

import time

from windtally.sources.http import IN_FLIGHT, post_results


def recording_transport(url):
    """A transport that accepts every body except those for the made-up city "Down"."""

    def post(body):
        if '"city":"Down"' in body:
            return 503, None
        return 200, None

    return post


def refusing_transport(url):
    def post(body):
        return None, "ConnectionRefusedError: [Errno 111] Connection refused"

    return post


def test_every_row_is_posted_once_with_its_outcome(spark):
    rows = spark.createDataFrame(
        [("Nelk", 59999, 10), ("Down", 59999, 3), (None, 119999, 2147483648)],
        "city string, time bigint, distance bigint",
    ).repartition(2)
    out = {r.city: r for r in post_results(rows, "http://example.invalid/result", recording_transport).collect()}
    assert out["Nelk"].delivered and out["Nelk"].status == 200 and out["Nelk"].error is None
    assert not out["Down"].delivered and out["Down"].error == "HTTP 503"
    assert out[None].body == '{"city":null,"time":119999,"distance":2147483648}'


def test_io_errors_become_rows_not_job_failures(spark):
    rows = spark.createDataFrame([("Nelk", 59999, 10)], "city string, time bigint, distance bigint")
    r = post_results(rows, "http://example.invalid/result", refusing_transport).first()
    assert not r.delivered and r.status is None and "refused" in r.error


def recovering_transport(url):
    """The first five posts of each task fail to connect, later ones get through."""
    posts = []

    def post(body):
        posts.append(body)
        return (None, "refused") if len(posts) <= 5 else (200, None)

    return post


def test_job_posts_every_revision_once(spark, small):
    from windtally.plans import jobs

    told = jobs.http_result_delivery(spark, small, transport=recovering_transport)
    counts = [told.count(), told.where("delivered or error = 'refused'").count()]
    assert counts == [counts[0]] * 2 and told.where("delivered").count() > 0
    assert told.inputFiles()  # stored outcomes: reading them again posts nothing


def test_a_host_that_refuses_is_looked_up_once_for_many_posts(monkeypatch):
    from windtally.sources import http

    lookups, look_up = [], http.socket.getaddrinfo

    def counted(*args, **kwargs):
        lookups.append(args)
        return look_up(*args, **kwargs)

    monkeypatch.setattr(http.socket, "getaddrinfo", counted)
    monkeypatch.setattr(http.time, "monotonic", lambda: 0.0)
    post = http.http_transport("http://127.0.0.1:1/result")
    outcomes = [post("{}") for _ in range(50)]
    assert all(status is None and "refused" in error for status, error in outcomes)
    assert len(lookups) == 1


_running: list[int] = []


def crowded_transport(pause_s):
    """Each post tells, as its error, how many posts of its task were under way."""

    def transport(url):
        def post(body):
            _running.append(1)
            time.sleep(pause_s)
            told = len(_running)
            _running.pop()
            return 200, str(told)

        return post

    return transport


def test_connections_take_turns_unless_answers_are_slow(spark):
    rows = spark.range(400).selectExpr("cast(id as string) city", "id time", "id distance").coalesce(1)

    def most_at_once(pause_s):
        told = post_results(rows, "http://example.invalid/result", crowded_transport(pause_s))
        return told.selectExpr("max(cast(error as int))").first()[0]

    assert most_at_once(0.02) == IN_FLIGHT
    assert most_at_once(0) == 1
