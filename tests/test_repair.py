"""Repair of stored readings: hand-built rows, and whole tables against SQL."""

import datetime as dt

import pytest

from sapwood.plans import repair
from support import assert_same_rows, duckdb_rows

READING = ("id long, plant_id long, recording_taken timestamp_ntz, moisture double, temperature double, "
           "last_watered timestamp_ntz, botanist_id long")


def test_repairs_by_hand(spark, workdir):
    t, nan = dt.datetime(2026, 3, 4, 9), float("nan")
    botanists = spark.createDataFrame(
        [(3, "Ada", "a@x"), (1, "Ada", "b@x"), (4, "ada", None), (6, None, None), (5, None, "c@x")],
        "botanist_id long, botanist_name string, email string")
    plants = spark.createDataFrame([(1,), (2,), (2,)], "plant_id long")
    readings = spark.createDataFrame([
        (10, 1, t, nan, None, t, 1),
        (11, 1, t, nan, None, t, 3),     # a copy once its botanist is merged
        (12, 1, t, nan, None, t, 4),     # another person: names are case-sensitive
        (14, 2, None, None, None, None, 6),
        (13, 2, None, None, None, None, 5),
        (15, 9, t, 1.0, 2.0, t, 99),     # neither plant nor botanist is stored
        (16, 2, t, 1.0, 2.0, t, 99),
        (17, None, t, 1.0, 2.0, t, 1),
    ], READING)
    report = repair.repair_store(readings, plants, botanists, f"{workdir}/once")
    assert report == {"readings_kept": 3, "readings_quarantined": 3, "copies_dropped": 2, "botanists_merged": 2}
    found = repair.checked_readings(spark, f"{workdir}/once")
    assert {(r.id, r.botanist_id, r.status) for r in found.collect()} == {
        (10, 1, "kept"), (12, 4, "kept"), (13, 5, "kept"), (15, 99, "unknown_plant"),
        (16, 99, "unknown_botanist"), (17, 1, "unknown_plant")}
    left = spark.read.parquet(f"{workdir}/once/botanists")
    assert {(r.botanist_id, r.email) for r in left.collect()} == {(1, "b@x"), (4, None), (5, "c@x")}

    kept = found.where("status = 'kept'").drop("status")
    again = repair.repair_store(kept, plants, left, f"{workdir}/twice")
    assert again == {"readings_kept": 3, "readings_quarantined": 0, "copies_dropped": 0, "botanists_merged": 0}


def test_empty_tables(spark, workdir):
    readings = spark.createDataFrame([], READING)
    botanists = spark.createDataFrame([], "botanist_id long, botanist_name string")
    report = repair.repair_store(readings, spark.createDataFrame([], "plant_id long"), botanists, f"{workdir}/none")
    assert set(report.values()) == {0}


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_whole_tables_match_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same_rows(repair.repair_readings(spark, root), duckdb_rows(repair.REPAIR_READINGS_SQL, root), key=("id",))
