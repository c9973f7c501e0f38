"""Readings stored more than once, grouped in tasks of bounded size."""

import datetime as dt

from pyspark.sql import functions as F

from sapwood.operators import quality, repair


def test_tasks_that_group_readings_follow_their_number(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 100)
    start = dt.datetime(2026, 3, 4)
    rows = [(i, 1, start + dt.timedelta(minutes=i % 2000), (0.0, -0.0)[i // 2000], None, None, 1) for i in range(4000)]
    readings = spark.createDataFrame(rows, "id long, plant_id long, recording_taken timestamp_ntz, moisture double, "
                                           "temperature double, last_watered timestamp_ntz, botanist_id long")
    found = quality.duplicate_readings(readings)
    assert {(r.first_id, r.copies) for r in found.collect()} == {(i, 2) for i in range(2000)}
    for groups in (found, repair.without_copies(readings)):
        sizes = [r["count"] for r in groups.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 2000 and max(sizes) <= 200
