"""Lenient and strict JSON binding, quarantines and canonical encoding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql
from windtally.functions.jsoncols import bind_entries, entry_json
from windtally.operators import entries
from windtally.plans import jobs

REJECT = "reject"

# text, lenient binding, strict binding; tuples are (city, time, distance).
# The texts, broken and odd ones included, are made up for the test.
CASES = [
    ('{"city":"Nelk","time":1000,"distance":7}', ("Nelk", 1000, 7), ("Nelk", 1000, 7)),
    ('{"time":1000,"distance":7}', (None, 1000, 7), ("", 1000, 7)),
    ('{"city":null,"time":1000,"distance":7}', (None, 1000, 7), (None, 1000, 7)),
    ('{"city":"Nelk"}', ("Nelk", 0, 0), ("Nelk", 0, 0)),
    ("{}", (None, 0, 0), ("", 0, 0)),
    ('{"city":"Nelk","time":1000,"distance":null}', ("Nelk", 1000, 0), ("Nelk", 1000, 0)),
    ('{"city":"Nelk","time":1000,"distance":7,"x":1}', ("Nelk", 1000, 7), REJECT),
    ('{"city":"Nelk","time":"1000","distance":"7"}', ("Nelk", 1000, 7), ("Nelk", 1000, 7)),
    ('{"city":"Nelk","time":1000,"distance":7.9}', ("Nelk", 1000, 7), ("Nelk", 1000, 7)),
    ('{"city":"Nelk","time":1000,"distance":-7.9}', ("Nelk", 1000, -7), ("Nelk", 1000, -7)),
    ('{"city":"Nelk","time":1000,"distance":"abc"}', REJECT, REJECT),
    ('{"city":"Nelk","time":1000,"distance":true}', REJECT, REJECT),
    ('{"city":"Nelk","time":1000,"distance":3000000000}', REJECT, REJECT),
    ('{"city":"Nelk","time":99999999999999999999,"distance":1}', REJECT, REJECT),
    ('{"city":{"a":1},"time":1000,"distance":7}', REJECT, REJECT),
    ('{"city":5,"time":1000,"distance":7}', REJECT, REJECT),
    ('[{"city":"Nelk","time":1000,"distance":7}]', REJECT, REJECT),
    ('{"city":"Nelk",', REJECT, REJECT),
    ("", REJECT, REJECT),
    ("null", REJECT, REJECT),
    (None, REJECT, REJECT),
    ('{"city":"Nelk","time":1000,"distance":7} garbage', REJECT, REJECT),
    ('{"city":"Nelk","time":1000,"distance":7}{"city":"Nelk"}', REJECT, REJECT),
    ('{"city":"Nelk","time":1000,"distance":7},{"city":"Nelk"}', REJECT, REJECT),
    ('{"city":"Nelk","time":1000,"distance":7}]', REJECT, REJECT),
    ('{"city":"Nelk","time":1000,"distance":"7\\n"}', REJECT, REJECT),
    ('{"city":"A","city":"B","time":1000,"distance":7}', REJECT, REJECT),
    (' \t{"city":"Nelk","time":1e3,"distance":7}\n', ("Nelk", 1000, 7), ("Nelk", 1000, 7)),
    ('{"distance":2,"city":"\\u0141\\u00f3d\\u017a","time":"-5"}', ("Łódź", -5, 2), ("Łódź", -5, 2)),
]


def _bound(spark, strict):
    df = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(CASES)], "i int, text string")
    out = bind_entries(df, "text", "e", strict=strict)
    return {r.i: (REJECT if r.e.reason is not None else (r.e.city, r.e.time, r.e.distance)) for r in out.collect()}


@pytest.mark.parametrize("strict", [False, True])
def test_binding_cases(spark, strict):
    got = _bound(spark, strict)
    for i, (text, lenient, strict_result) in enumerate(CASES):
        assert got[i] == (strict_result if strict else lenient), text


def test_canonical_json_escapes_only_what_json_requires(spark):
    # Made-up city text with a tab, a quote, a backslash, a control character and non-ASCII letters.
    city = 'Ł\tx"q\\ \x01 é'
    df = spark.createDataFrame([(city, -5, -2), (None, 1, 2)], "city string, time bigint, distance int")
    got = [r.v for r in df.select(entry_json("city", "time", "distance").alias("v")).collect()]
    assert got == ['{"city":"Ł\\tx\\"q\\\\ \\u0001 é","time":-5,"distance":-2}', '{"city":null,"time":1,"distance":2}']


def test_encoded_entries_decode_back(spark, small):
    stored = jobs._entries(spark, small)
    encoded = entries.encode_entries(stored)
    decoded = bind_entries(encoded, "value", "d", strict=True).select("seq", "d.reason", "d.city", "d.time", "d.distance")
    assert decoded.where(F.col("reason").isNotNull()).count() == 0
    back = decoded.drop("reason")
    original = stored.select("seq", "city", "time", "distance")
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_accepted_and_rejected_bodies_partition_the_requests(spark, odd):
    accepted = jobs.normalize_entries(spark, odd).select("body_id")
    rejected = jobs.normalize_rejects(spark, odd)
    assert rejected.where(F.col("reason").isNull()).count() == 0
    ids = accepted.unionByName(rejected.select("body_id"))
    assert ids.count() == ids.distinct().count()
    from windtally.sources import tables

    assert ids.distinct().count() == tables.read_table(spark, odd, "entry_bodies").select("body_id").distinct().count()


def test_decoded_and_rejected_records_partition_the_topic(spark, odd):
    decoded = jobs.decode_entries(spark, odd).select("partition", "offset")
    rejected = jobs.decode_rejects(spark, odd).select("partition", "offset")
    both = decoded.unionByName(rejected)
    assert both.count() == both.distinct().count()
    assert both.count() == jobs.topic_record_arrivals(spark, odd).count()


def test_disagreements_match_two_separate_bindings(spark, small):
    from windtally.sources import tables

    rec = entries.record_arrivals(tables.topic_records(spark, small)).select("partition", "offset", "value")
    g = bind_entries(rec, "value", "g", strict=False).select("partition", "offset", "g.*")
    p = bind_entries(rec, "value", "p", strict=True).select("partition", "offset", "p.*")
    expected = set()
    for a, b in zip(sorted(g.collect()), sorted(p.collect())):
        ga, pa = a.reason is None, b.reason is None
        same = (a.city, a.time, a.distance) == (b.city, b.time, b.distance)
        if ga != pa or (ga and pa and not same):
            expected.add((a.partition, a.offset, ga, pa, a.city, b.city))
    got = {
        (r.partition, r.offset, r.gateway_accepts, r.processor_accepts, r.gateway_city, r.processor_city)
        for r in jobs.binding_disagreements(spark, small).collect()
    }
    assert got == expected and got


def test_topic_jobs_match_reference_sql(spark, odd):
    assert_matches_sql(jobs.topic_record_arrivals(spark, odd), odd, entries.TOPIC_RECORD_ARRIVALS_SQL)
    assert_matches_sql(jobs.topic_offset_gaps(spark, odd), odd, entries.TOPIC_OFFSET_GAPS_SQL)


def test_result_payloads_carry_full_totals(spark, small):
    payloads = jobs.result_payloads(spark, small).withColumn(
        "d", F.from_json("body", "city string, time bigint, distance bigint")
    )
    totals = jobs.backfill_window_totals(spark, small)
    parsed = payloads.select("d.city", "d.time", "d.distance")
    assert parsed.exceptAll(totals).count() == 0 and totals.exceptAll(parsed).count() == 0
    assert totals.where(F.col("distance") > 2147483647).count() > 0
