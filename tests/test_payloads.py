"""Payload validation, flattening, time parsing and the scan cutoff on hand-built payloads.

Every payload body here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from sapwood import schemas
from sapwood.functions import payload
from sapwood.operators import payloads as pl
from sapwood.plans.payloads import validate

RUN = dt.datetime(2026, 3, 4, 22, 0, tzinfo=dt.timezone.utc)


def good(plant_id, **extra):
    body = {"plant_id": plant_id, "name": "Test fern", "scientific_name": ["Filix exempli"],
            "soil_moisture": 41.5, "temperature": 18.25, "last_watered": "2026-03-04T06:00:00",
            "recording_taken": "2026-03-04T21:59:30",
            "botanist": {"name": "Ann Example", "email": "ann@example.org", "phone": "555-0100"},
            "origin_location": {"city": "Townville", "country": "Examplia",
                                "latitude": "10.25", "longitude": "12.5"}}
    body.update(extra)
    return json.dumps(body)


def payloads(spark, bodies, run=RUN):
    rows = [(run, i, run + dt.timedelta(seconds=i), b) for i, b in bodies]
    return spark.createDataFrame(rows, schemas.PAYLOADS)


@pytest.mark.parametrize("body,status", [
    ('{"error": "plant not found", "plant_id": 7}', "error"),
    ('{"error": null}', "error"),
    ('{"error": {"code": 1}}', "error"),
    ("", "empty"), ("   ", "empty"), ("null", "empty"), ("{}", "empty"), ("[]", "empty"),
    ("[1, 2]", "malformed"), ('"text"', "malformed"), ('{"plant_id": 3, "na', "malformed"),
    ("not json", "malformed"),
    ("[ ]", "empty"), ("[\n\t]", "empty"), ("{ }", "empty"), ("[[]]", "malformed"),
    ("[{}]", "malformed"), ("[", "malformed"),
    ('{"plant_id": 3}]', "malformed"), ('{"plant_id": 3},{"end":"1"}]', "malformed"),
    ('{"plant_id": 3}],[', "malformed"), ('{"plant_id": 3}, {"end": "1"}', "malformed"),
    ('{"plant_id": 3, "soil_moisture": NaN}', "ok"),
    (' {"plant_id": 3} ', "ok"), ('\n\t{"plant_id": 3}\r\n', "ok"), ("\n", "empty"), ("\n[]\n", "empty"),
    ('{"plant_id": 3} trailing', "malformed"), ('{"plant_id": 3}{"error": "x"}', "malformed"),
    ('{"plant_id": 3}, {"plant_id": 4}', "malformed"), ("{'plant_id': 3}", "malformed"),
    ('{"temperature": Infinity}', "malformed"), ('{"temperature": -INF}', "malformed"),
    ('{"name": "Infinity, or INF"}', "ok"),
])
def test_payload_status(spark, body, status):
    row = pl.payload_validation(payloads(spark, [(1, body)])).first()
    assert row.status == status
    if body.startswith('{"error": "plant'):
        assert row.reason == "plant not found"


def test_exact_repeats_count_once(spark):
    df = payloads(spark, [(1, good(1)), (1, good(1))])
    df = df.unionByName(df)
    assert pl.reject_error_payloads(df).count() == 1


def test_flatten_renames_and_types(spark):
    row = pl.flatten_payloads(payloads(spark, [(8, good(8))])).first()
    assert row.plant_id == 8 and row.common_name == "Test fern"
    assert row.scientific_name == ["Filix exempli"]
    assert (row.moisture, row.temperature) == (41.5, 18.25)
    assert (row.botanist_name, row.city, row.country) == ("Ann Example", "Townville", "Examplia")
    assert (row.lat, row.long) == (10.25, 12.5)
    assert row.recording_taken == "2026-03-04T21:59:30"


def test_flatten_without_nested_objects(spark):
    body = json.dumps({"plant_id": 5, "name": "X", "soil_moisture": 1.5, "temperature": 2.5})
    row = pl.flatten_payloads(payloads(spark, [(5, body)])).first()
    assert row.botanist_name is None and row.city is None
    assert row.scientific_name == []


@pytest.mark.parametrize("value,expected", [
    (["a", "b"], ["a", "b"]), ([], []), ("bare", ["bare"]), (None, None)])
def test_scientific_name_shapes(spark, value, expected):
    row = pl.flatten_payloads(payloads(spark, [(1, good(1, scientific_name=value))])).first()
    assert row.scientific_name == expected


def test_listed_botanist_name_and_odd_numbers(spark):
    body = good(1, soil_moisture="12.5", temperature=None,
                botanist={"name": ["First", "Second"], "email": "e", "phone": "1" * 30})
    row = pl.flatten_payloads(payloads(spark, [(1, body)])).first()
    assert row.moisture == 12.5 and row.temperature is None
    assert row.botanist_name == "First"
    assert row.phone == "1" * 30
    empty = pl.flatten_payloads(payloads(spark, [(2, good(2, botanist={"name": []}))])).first()
    assert empty.botanist_name == ""
    nan = pl.flatten_payloads(payloads(spark, [(3, '{"plant_id": 3, "soil_moisture": NaN}')])).first()
    assert nan.moisture is None


@pytest.mark.parametrize("text,expected", [
    ("2026-03-02T10:11:12", dt.datetime(2026, 3, 2, 10, 11, 12)),
    ("2026-03-02T10:11:12.999999", dt.datetime(2026, 3, 2, 10, 11, 12)),
    ("2026-03-02 10:11:12", dt.datetime(2026, 3, 2, 10, 11, 12)),
    ("2026-03-02", dt.datetime(2026, 3, 2)),
    ("unknown", None), ("2026-02-30T10:00:00", None), ("2026-03-02T10:11:12Z", None),
])
def test_times_parse_without_zone_and_cut_fractions(spark, text, expected):
    row = pl.normalize_timestamps(payloads(spark, [(1, good(1, recording_taken=text))])).first()
    assert row.recording_taken == expected


def _walk(ids_hit, start, k, top):
    """Brute force: walk ids upward, stop after k misses in a row."""
    kept, misses, i = [], 0, start
    while i <= top:
        if i in ids_hit:
            kept.append(i)
            misses = 0
        else:
            misses += 1
            if misses >= k:
                break
        i += 1
    return kept


@pytest.mark.parametrize("pattern,expected", [
    ([1, 2], [1, 2]),
    ([1, 3], [1, 3]),
    ([], []),
])
def test_scan_small_cases(spark, pattern, expected):
    bodies = [(i, good(i)) for i in pattern] + [(i, '{"error": "plant not found"}')
                                                for i in range(1, 12) if i not in pattern]
    got = sorted(r.requested_id for r in pl.scan_until_misses(payloads(spark, bodies), 1, 5).collect())
    assert got == expected


def test_scan_miss_limit_edges(spark):
    k = 5
    just_under = [1] + [1 + k]            # k - 1 misses between: kept
    exactly = [20] + [20 + k + 1]         # k misses between: second hit dropped
    df = payloads(spark, [(i, good(i)) for i in just_under], RUN).unionByName(
        payloads(spark, [(i - 19, good(i)) for i in exactly], RUN + dt.timedelta(minutes=1)))
    got = {(r.run_at.minute, r.requested_id) for r in pl.scan_until_misses(df, 1, k).collect()}
    assert got == {(0, 1), (0, 6), (1, 1)}


def test_scan_matches_a_sequential_walk(spark):
    rng = random.Random(7)
    rows, expected = [], set()
    for run in range(40):
        run_at = RUN + dt.timedelta(minutes=run)
        top = rng.randint(0, 120)
        hits = {i for i in range(0, top + 1) if rng.random() < rng.choice([0.05, 0.3, 0.9])}
        for i in range(0, top + 1):
            body = good(i) if i in hits else rng.choice(['{"error": "x"}', "", "[]", "{"])
            rows.append((run_at, i, run_at + dt.timedelta(seconds=i), body))
        expected |= {(run, i) for i in _walk(hits, 1, 4, top)}
    df = spark.createDataFrame(rows, schemas.PAYLOADS)
    got = {(int((r.run_at - RUN.replace(tzinfo=None)).total_seconds() // 60), r.requested_id)
           for r in pl.scan_until_misses(df, 1, 4).collect()}
    assert got == expected


@pytest.mark.parametrize("text,number", [
    ("12.5", 12.5), ("-3", -3.0), ("1e2", 100.0), ("Infinity", None), ("12.5d", None), ("0x1p3", None),
    ("NaN", None), ("1e999", None), ("warm", None), ("", None),
])
def test_only_finite_decimal_text_is_a_number(spark, text, number):
    row = spark.createDataFrame([(text,)], "t string").select(payload.json_number(F.col("t"))).first()
    assert row[0] == number


@pytest.mark.parametrize("text,time", [
    ("2026-03-02", dt.datetime(2026, 3, 2)), ("2026-03-02.5", None),
    ("2026-03-02T01:02:03.999", dt.datetime(2026, 3, 2, 1, 2, 3)), ("2026-03-02 01:02:03", dt.datetime(2026, 3, 2, 1, 2, 3)),
    ("2026-03-02T01:02:03.", None), ("2026-03-02T01:02", None), ("unknown", None),
])
def test_only_a_time_may_have_a_fraction(spark, text, time):
    row = spark.createDataFrame([(text,)], "t string").select(payload.naive_timestamp(F.col("t"))).first()
    assert row[0] == time


def test_rejected_payloads_are_written_with_body_and_reason(spark, workdir):
    given = payloads(spark, [(1, good(1)), (2, '{"error": "gone"}'), (3, "{")])
    classified = validate(given, f"{workdir}/quarantine")
    assert {r.requested_id: r.status for r in classified.collect()} == {1: "ok", 2: "error", 3: "malformed"}
    held = spark.read.parquet(f"{workdir}/quarantine").select("requested_id", "body", "status", "reason").collect()
    assert sorted(map(tuple, held)) == [(2, '{"error": "gone"}', "error", "gone"), (3, "{", "malformed", None)]
