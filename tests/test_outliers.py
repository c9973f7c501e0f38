"""Outlier cleaning and the daily summary on small hand-built readings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sapwood import schemas
from sapwood.operators import outliers, summary

DAY = dt.datetime(2026, 3, 2, 8, 0, 0)


def readings(spark, rows):
    """rows: (plant_id, temperature, moisture[, minutes after 08:00 on 2026-03-02])."""
    data = []
    for i, row in enumerate(rows, start=1):
        plant, temp, moist = row[:3]
        minutes = row[3] if len(row) > 3 else i
        data.append((i, plant, DAY + dt.timedelta(minutes=minutes),
                     None if moist is None else float(moist), None if temp is None else float(temp),
                     DAY - dt.timedelta(hours=5), 1))
    return spark.createDataFrame(data, schemas.READINGS)


def plants(spark, rows):
    return spark.createDataFrame(rows, schemas.PLANTS)


def counts_of(df):
    return {(r.plant_id, r.temperature_outliers, r.moisture_outliers)
            for r in outliers.outlier_counts(df).collect()}


def test_one_far_temperature_is_removed(spark):
    df = readings(spark, [(1, 11, 30), (1, 13, 38), (1, 40, 35), (1, 12, 34), (1, 14, 42)])
    fences = outliers.iqr_fences(df).first()
    assert (fences.temperature_low, fences.temperature_high) == (9.0, 17.0)  # quartiles 12 and 14
    assert (fences.moisture_low, fences.moisture_high) == (24.0, 48.0)  # quartiles 33 and 39
    assert counts_of(df) == {(1, 1, 0)}
    row = summary.daily_summary(df, plants(spark, [(1, "S", "C", None)])).first()
    assert (row.avg_temperature, row.avg_moisture) == (12.5, 36.0)


def test_evenly_spaced_values_all_stay(spark):
    df = readings(spark, [(1, 15 + i, 45 + 2 * i) for i in range(5)])
    fences = outliers.iqr_fences(df).first()
    assert (fences.temperature_low, fences.temperature_high) == (13.0, 21.0)
    assert (fences.moisture_low, fences.moisture_high) == (41.0, 57.0)
    assert counts_of(df) == {(1, 0, 0)}


def test_moisture_fences_ignore_rows_that_fail_on_temperature(spark):
    df = readings(spark, [(1, 11, 40), (1, 12, 42), (1, 13, 44), (1, 14, -60), (1, 90, 99)])
    fences = outliers.iqr_fences(df).first()
    assert (fences.moisture_low, fences.moisture_high) == (-26.25, 83.75)  # quartiles 15 and 42.5
    assert counts_of(df) == {(1, 1, 1)}
    row = summary.daily_summary(df, plants(spark, [(1, "S", "C", None)])).first()
    assert (row.avg_temperature, row.avg_moisture) == (12.0, 42.0)


def test_nulls_fail_their_own_stage(spark):
    # Temperature quartiles 9 and 12; moisture of the other five: quartiles 32.5 and 36.5.
    df = readings(spark, [(4, None, 35), (4, 8, None), (4, 9, 33), (4, 10, 36), (4, 12, 38), (4, 13, 31)])
    assert counts_of(df) == {(4, 1, 1)}


def test_row_extreme_in_both_measures_counts_once(spark):
    # A frozen probe that also reads dry; temperature fences 3.25 and 8.25.
    df = readings(spark, [(7, 5.5, 72), (7, 6, 75), (7, 7, 71), (7, -30, 4), (7, 6.5, 74), (7, 5, 73)])
    assert counts_of(df) == {(7, 1, 0)}


def test_constant_series_keeps_values_on_the_fence(spark):
    df = readings(spark, [(2, 17.5, 41)] * 6 + [(2, 17.75, 41)])
    kept = outliers.clean_outliers(df)
    assert [r.temperature for r in kept.collect()] == [17.5] * 6


def test_group_without_temperatures_fails_entirely(spark):
    df = readings(spark, [(3, None, 27), (3, None, 52), (3, None, 48)])
    assert counts_of(df) == {(3, 3, 0)}
    fences = outliers.iqr_fences(df).first()
    assert fences.temperature_low is None and fences.moisture_low is None


def test_null_time_rows_are_ignored_and_days_split_groups(spark):
    two_days = 2 * 24 * 60
    df = readings(spark, [(5, 12, 28, 15), (5, 17, 31, 90), (5, 14, 33, two_days)])
    df = df.unionByName(spark.createDataFrame([(61, 5, None, 44.0, 16.5, None, 8)], schemas.READINGS))
    days = {(r.plant_id, r.day) for r in outliers.outlier_counts(df).collect()}
    assert days == {(5, dt.date(2026, 3, 2)), (5, dt.date(2026, 3, 4))}
    assert {r.id for r in outliers.clean_outliers(df).collect()} == {1, 2, 3}


def test_kept_plus_removed_equals_timed_rows(spark, sf001):
    from sapwood.sources.tables import read_table
    r = read_table(spark, sf001, "readings")
    kept = outliers.clean_outliers(r).count()
    removed = outliers.outlier_counts(r).agg(
        F.sum(F.col("temperature_outliers") + F.col("moisture_outliers"))).first()[0]
    assert kept + removed == r.filter(F.col("recording_taken").isNotNull()).count()


def test_summary_needs_both_names_but_keeps_empty_text(spark):
    df = readings(spark, [(11, 6, 81), (11, 9, 77), (12, 14, 66), (13, 25, 54), (14, 3, 48)])
    named = plants(spark, [(11, None, "Rush", None), (12, "", "Reed", None), (13, "Carex", None, None)])
    rows = summary.daily_summary(df, named).collect()
    assert [(r.plant_id, r.scientific_name, r.avg_moisture) for r in rows] == [(12, "", 66.0)]


@pytest.mark.parametrize("values,expected", [((0.54, 0.55), 0.55), ((1.01, 1.02), 1.01),
                                             ((1.0, 1.03), 1.01), ((2.0, 2.01, 2.02), 2.01)])
def test_means_round_half_even_on_the_scaled_value(spark, values, expected):
    df = readings(spark, [(1, 20.0, v) for v in values])
    row = summary.daily_summary(df, plants(spark, [(1, "S", "C", None)])).first()
    assert row.avg_moisture == expected


def test_salted_and_adaptive_joins_agree(spark, sf001):
    from sapwood.sources.tables import read_table
    r = read_table(spark, sf001, "readings")
    a = outliers.outlier_counts(r, skew_buckets=1).collect()
    b = outliers.outlier_counts(r, skew_buckets=8).collect()
    assert sorted(a) == sorted(b)


def test_approximate_quartiles_are_within_rank_error(spark, sf001):
    from sapwood.sources.tables import read_table
    r = read_table(spark, sf001, "readings")
    exact = {(x.plant_id, x.day): x for x in outliers.iqr_fences(r).collect()}
    approx = outliers.approx_iqr_fences(r).collect()
    assert len(approx) == len(exact)
    timed = outliers.readings_by_day(r).groupBy("plant_id", "day").agg(
        F.sort_array(F.collect_list("temperature")).alias("t"))
    values = {(x.plant_id, x.day): x.t for x in timed.collect()}
    for row in approx:
        temps = values[(row.plant_id, row.day)]
        n = len(temps)
        if n == 0 or row.tq1 is None:
            continue
        rank = sum(1 for v in temps if v < row.tq1)
        assert abs(rank - 0.25 * (n - 1)) <= 0.01 * n + 1
