"""Silences and dry spells of made-up sensors, worked out by hand."""

from __future__ import annotations

import datetime as dt

from sapwood import schemas
from sapwood.operators import sensors


def at(hour, minute=0, day=2):
    return dt.datetime(2026, 3, day, hour, minute)


def readings(spark, rows):
    return spark.createDataFrame([(i, plant, time, moisture, 20.0, None, 1) for i, (plant, time, moisture) in enumerate(rows)], schemas.READINGS)


def test_silences_across_hours_and_at_both_ends(spark):
    plants = spark.createDataFrame([(1, "", "Fern", None), (2, "", "Moss", None)], schemas.PLANTS)
    sent = readings(spark, [(1, at(0, 10), 30.0), (1, at(0, 10), None), (1, at(0, 21), 30.0), (1, at(1, 30), 30.0),
                            (1, at(1, 40), 30.0), (1, None, 30.0), (3, at(0, 30), 30.0)])
    found = {tuple(r) for r in sensors.sensor_silences(sent, plants, at(0), at(2)).collect()}
    assert found == {(1, at(0, 10), at(0, 21), 11.0, False), (1, at(0, 21), at(1, 30), 69.0, False),
                     (1, at(1, 40), at(2), 20.0, True), (2, at(0), at(2), 120.0, True)}


def test_spells_end_at_the_next_healthy_reading(spark):
    cleaned = readings(spark, [
        (1, at(1), 50.0), (1, at(2), 19.0), (1, at(3), 30.0), (1, at(3, 30), 12.0), (1, at(5, day=3), 40.0),
        (1, at(6, day=3), 39.0), (1, at(7, day=3), 45.0), (1, at(7, day=3), 5.0), (2, at(1), 20.0), (2, at(2), 40.0)])
    found = {tuple(r) for r in sensors.critical_spells(cleaned).collect()}
    assert found == {(1, at(2), at(5, day=3), 27.0, 12.0), (1, at(7, day=3), None, None, 5.0)}
