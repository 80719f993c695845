"""Entry binding against a direct Python reading of the same rules, over whole tables."""

from __future__ import annotations

import decimal
import json
import re

import pytest

from windtally.operators import entries
from windtally.plans import jobs
from windtally.sources import tables

WHOLE = re.compile(r"-?[0-9]+\Z")
LIMITS = {"time": 2**63, "distance": 2**31}


class _Rejected(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Rejected("repeated key")
    return dict(pairs)


def _reject_constant(name):
    raise _Rejected(name)


def _number(value, name):
    if value is None:
        return 0
    if isinstance(value, bool):
        raise _Rejected("boolean")
    if isinstance(value, int):
        n = value
    elif isinstance(value, decimal.Decimal):
        n = int(value)  # truncates toward zero
    elif isinstance(value, str) and WHOLE.match(value):
        n = int(value)
    else:
        raise _Rejected("not a number")
    if not -LIMITS[name] <= n < LIMITS[name]:
        raise _Rejected("out of range")
    return n


def bind(text, strict):
    """(city, time, distance) under the gateway's (lenient) or processor's (strict) rules, or None."""
    if text is None:
        return None
    try:
        obj = json.loads(text, object_pairs_hook=_pairs, parse_float=decimal.Decimal, parse_constant=_reject_constant)
        if not isinstance(obj, dict):
            return None
        if strict and set(obj) - {"city", "time", "distance"}:
            return None
        city = obj.get("city", "" if strict else None)
        if city is not None and not isinstance(city, str):
            return None
        return (city, _number(obj.get("time"), "time"), _number(obj.get("distance"), "distance"))
    except (_Rejected, ValueError):
        return None


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_normalized_bodies_match_the_rules(spark, folder):
    bodies = tables.entry_bodies(spark, folder).select("body_id", "body").collect()
    expected = {r.body_id: bind(r.body, strict=False) for r in bodies}
    expected = {k: v for k, v in expected.items() if v is not None}
    got = {r.body_id: (r.city, r.time, r.distance) for r in jobs.normalize_entries(spark, folder).collect()}
    assert got == expected


def test_decoded_records_match_the_rules(spark, folder):
    records = entries.record_arrivals(tables.topic_records(spark, folder)).collect()
    expected = {(r.partition, r.offset): bind(r.value, strict=True) for r in records}
    expected = {k: v for k, v in expected.items() if v is not None}
    got = {(r.partition, r.offset): (r.city, r.time, r.distance) for r in jobs.decode_entries(spark, folder).collect()}
    assert got == expected
