"""Moisture forecasts: hand-built days, accuracy on held-back days, and the archive against SQL."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sapwood.operators.forecast import moisture_forecast
from sapwood.plans import history
from support import assert_same_rows, duckdb_rows


def day(n):
    return dt.date(2026, 2, n)


def test_forecast_uses_only_days_before(spark):
    nan = float("nan")
    rows = [(1, day(1), 30.0), (1, day(2), 50.0), (1, day(2), 50.0), (1, day(4), 10.0), (2, day(4), 15.0),
            (3, day(3), None), (3, day(4), nan), (None, day(4), 1.0)]
    days = spark.createDataFrame(rows, "plant_id long, day date, avg_moisture double")
    plants = spark.createDataFrame([(1,), (3,), (9,)], "plant_id long")
    found = {(r.plant_id, r.day): r[2:] for r in moisture_forecast(days, plants, day(2)).collect()}
    assert found == {(1, day(2)): (30.0, 50.0, "Warning"), (1, day(4)): (40.0, 10.0, "Healthy"),
                     (1, day(5)): (30.0, None, "Warning")}
    assert moisture_forecast(days.limit(0), plants, day(2)).collect() == []


def test_forecast_beats_repeating_the_last_value(spark, sf001):
    found = history.moisture_forecast(spark, sf001, dt.date(2026, 1, 1))
    last = F.lag("actual_moisture").over(Window.partitionBy("plant_id").orderBy("day"))
    errors = (found.withColumn("last", last).where("actual_moisture is not null and last is not null")
              .agg(F.avg(F.abs(F.col("actual_moisture") - F.col("predicted_moisture"))),
                   F.avg(F.abs(F.col("actual_moisture") - F.col("last")))).first())
    assert errors[0] < 0.9 * errors[1]


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_forecasts_match_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same_rows(history.moisture_forecast(spark, root), duckdb_rows(history.MOISTURE_FORECAST_SQL, root),
                     key=("plant_id", "day"))
