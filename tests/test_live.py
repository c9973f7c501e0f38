"""Latest readings, health labels and positions on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sapwood import schemas
from sapwood.functions.health import health_status
from sapwood.operators import live

T = dt.datetime(2026, 3, 4, 12, 0, 0)


def test_health_thresholds(spark):
    df = spark.createDataFrame([(19.99,), (20.0,), (39.99,), (40.0,), (None,)], "moisture double")
    labels = [r.s for r in df.select(health_status("moisture").alias("s")).collect()]
    assert labels == ["Critical", "Warning", "Warning", "Healthy", "Healthy"]
    unknown = df.select(health_status("moisture", unknown="Unknown").alias("s")).collect()[-1].s
    assert unknown == "Unknown"


def test_latest_keeps_ties_and_ignores_orphans_and_null_times(spark):
    readings = spark.createDataFrame([
        (1, 1, T, 10.0, 20.0, None, 1), (2, 1, T, 11.0, 20.0, None, 1),
        (3, 1, T - dt.timedelta(hours=1), 50.0, 20.0, None, 1), (4, 1, None, 5.0, 20.0, None, 1),
        (5, 9, T, 1.0, 1.0, None, 1),
    ], schemas.READINGS)
    plants = spark.createDataFrame([(1, "s", "Fern", None)], schemas.PLANTS)
    rows = live.latest_rows(readings, plants).collect()
    assert sorted(r.id for r in rows) == [1, 2]
    dist = {r.health_status: r["count"] for r in live.health_distribution(readings, plants).collect()}
    assert dist == {"Critical": 2}


@pytest.mark.parametrize("name,expected", [("Fern", [2, 4]), (None, [1, 2])])
def test_default_peers_skip_the_chosen_name(spark, name, expected):
    plants = spark.createDataFrame([(1, "s", "Fern", None), (2, "s", None, None),
                                    (3, "s", "Fern", None), (4, "s", "Lily", None)], schemas.PLANTS)
    got = [r.plant_id for r in live.default_peers(plants, name).orderBy("position").collect()]
    assert got == expected


def test_compare_plants_matches_null_names_when_listed(spark):
    plants = spark.createDataFrame([(1, "s", None, None), (2, "s", "Fern", None)], schemas.PLANTS)
    readings = spark.createDataFrame([(1, 1, T, 1.0, 1.0, None, 1), (2, 2, T, 1.0, 1.0, None, 1),
                                      (3, 2, T + dt.timedelta(days=1), 1.0, 1.0, None, 1)],
                                     schemas.READINGS)
    got = live.compare_plants_today(readings, plants, [None], T.date()).collect()
    assert [r.id for r in got] == [1]
    got = live.compare_plants_today(readings, plants, ["Fern"], T.date()).collect()
    assert [r.id for r in got] == [2]


def test_today_statistics_on_an_empty_day(spark):
    readings = spark.createDataFrame([(1, 1, T, 1.0, 1.0, None, 1)], schemas.READINGS)
    row = live.today_statistics(readings, dt.date(2020, 1, 1)).first()
    assert (row.total_plants, row.total_readings, row.avg_moisture) == (0, 0, None)


def test_plant_profile_breaks_time_ties_by_smallest_id(spark):
    readings = spark.createDataFrame([(7, 1, T, 10.0, 1.0, None, 1), (5, 1, T, 50.0, 1.0, None, 1)],
                                     schemas.READINGS)
    plants = spark.createDataFrame([(1, "s", "Fern", None), (2, "s", "Fern", None),
                                    (3, "s", "Lily", None)], schemas.PLANTS)
    empty_loc = spark.createDataFrame([], schemas.LOCATIONS)
    empty_c = spark.createDataFrame([], schemas.COUNTRIES)
    botanists = spark.createDataFrame([(1, "Ann", None, None)], schemas.BOTANISTS)
    rows = {r.common_name: r for r in live.plant_profile(readings, plants, empty_loc, empty_c,
                                                        botanists).collect()}
    assert rows["Fern"].plant_id == 1 and rows["Fern"].moisture == 50.0
    assert rows["Fern"].health_status == "Healthy" and rows["Fern"].botanist_name == "Ann"
    assert rows["Lily"].recording_taken is None and rows["Lily"].health_status is None
