"""Archive layouts and historical views on hand-built summary rows (names made up)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from sapwood import schemas
from sapwood.operators import history
from sapwood.sources.archive import archive_layout, read_archive, write_archive

ROWS = [
    (1, "Fern", "", 20.5, 30.25, 1, 0, "2026", "02", "03"),
    (2, 'Lily, "pink"', "Lilium", 21.0, 10.0, 0, 2, "2026", "02", "03"),
    (3, "Moss ", None, 19.0, 45.0, 0, 0, "2026", "02", "04"),
    (3, "Moss ", None, 19.0, 45.0, 0, 0, "2026", "02", "04"),
]


def archive_frame(spark):
    return spark.createDataFrame(ROWS, schemas.ARCHIVE)


def test_csv_round_trip_keeps_text_and_partitions(spark, workdir):
    root = f"{workdir}/archive"
    write_archive(archive_frame(spark), root)
    assert archive_layout(spark, root) == "csv"
    back = read_archive(spark, root)
    assert sorted(back.collect()) == sorted(archive_frame(spark).collect())


def test_rewriting_a_day_replaces_only_that_day(spark, workdir):
    root = f"{workdir}/archive"
    write_archive(archive_frame(spark), root)
    new_day = spark.createDataFrame([(9, "Palm", "P", 1.0, 2.0, 0, 0, "2026", "02", "03")],
                                    schemas.ARCHIVE)
    write_archive(new_day, root)
    back = read_archive(spark, root)
    assert {r.plant_id for r in back.filter(F.col("partition_2") == "03").collect()} == {9}
    assert back.filter(F.col("partition_2") == "04").count() == 2


def test_bare_day_folders_are_read_with_text_partitions(spark, workdir):
    folder = f"{workdir}/bare/2026/02/03"
    os.makedirs(folder)
    with open(f"{folder}/summary.csv", "w") as out:
        out.write("plant_id,common_name,scientific_name,avg_temperature,avg_moisture,"
                  "temperature_outliers,moisture_outliers\n1,Fern,Filix,20.5,30.25,1,0\n")
    back = read_archive(spark, f"{workdir}/bare").first()
    assert (back.partition_0, back.partition_1, back.partition_2) == ("2026", "02", "03")
    assert back.common_name == "Fern"


def test_trends_skip_missing_days_and_keep_the_newest(spark):
    rows = [(1, "A", "a", 20.0, float(d), 0, 0, "2026", "02", f"{d:02d}") for d in (1, 2, 4, 5)]
    df = spark.createDataFrame(rows, schemas.ARCHIVE)
    trend = history.measure_trend(df, "moisture", "2026-02-01", 3).collect()
    assert sorted(r.date for r in trend) == ["2026-02-02", "2026-02-04", "2026-02-05"]


def test_archive_day_limits_and_scan_dates(spark):
    df = archive_frame(spark)
    assert history.archive_day(df, dt.date(2026, 2, 4)).count() == 2
    assert history.archive_day(df, dt.date(2026, 2, 4), dt.date(2026, 2, 4)).count() == 0
    bad = spark.createDataFrame([(1, "A", "a", 1.0, 1.0, 0, 0, "2026", "02", "30")], schemas.ARCHIVE)
    assert history.archive_scan(bad).first().day is None


def test_leaderboard_orders_by_total_then_keys(spark):
    rows = [(2, "B", "b", 1.0, 1.0, 3, 0, "2026", "02", "01"),
            (1, "A", "a", 1.0, 1.0, 1, 2, "2026", "02", "01"),
            (3, "C", "c", 1.0, 1.0, 0, 0, "2026", "02", "01")]
    board = history.outlier_leaderboard(spark.createDataFrame(rows, schemas.ARCHIVE)).collect()
    assert [(r.position, r.plant_id) for r in board] == [(1, 1), (2, 2)]
