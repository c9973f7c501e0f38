"""The job that repairs stored readings, and its result stated in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sapwood.operators import repair
from sapwood.session import new_run_dir
from sapwood.sources.store import conform
from sapwood.sources.tables import read_table

REPAIR_READINGS_SQL = """
WITH named AS (SELECT botanist_id, min(botanist_id) OVER (PARTITION BY botanist_name) AS kept FROM botanists),
moved AS (SELECT botanist_id, min(kept) AS kept FROM named GROUP BY botanist_id),
pointed AS (
    SELECT id, plant_id, recording_taken, moisture, temperature, last_watered,
           coalesce(m.kept, r.botanist_id) AS botanist_id
    FROM readings r LEFT JOIN moved m ON m.botanist_id = r.botanist_id
)
SELECT min(id) AS id, plant_id, recording_taken, moisture, temperature, last_watered, botanist_id
FROM pointed p
WHERE EXISTS (SELECT 1 FROM plants x WHERE x.plant_id = p.plant_id)
  AND EXISTS (SELECT 1 FROM named n WHERE n.kept = p.botanist_id)
GROUP BY plant_id, recording_taken, moisture, temperature, last_watered, botanist_id
"""


def repair_store(readings: DataFrame, plants: DataFrame, botanists: DataFrame, target: str) -> dict[str, int]:
    """Write repaired tables to the new folder ``target``; return counts of what was done.

    ``target`` gets ``botanists``, with one row per name, and ``readings``, in a folder for each
    ``status``: those kept, and those in quarantine because their plant or botanist isn't stored.
    The tables given are not changed.  Repairing the kept readings again changes nothing.
    """
    spark = readings.sparkSession
    repair.one_botanist_per_name(botanists).write.parquet(f"{target}/botanists")
    merged = spark.read.schema(botanists.schema).parquet(f"{target}/botanists")
    single = repair.without_copies(repair.with_merged_botanists(readings, botanists))
    repair.with_status(single, plants, merged).write.partitionBy("status").parquet(f"{target}/readings")
    written = checked_readings(spark, target)
    kept = written.where(F.col("status") == repair.KEPT).count()
    quarantined = written.count() - kept
    return {"readings_kept": kept, "readings_quarantined": quarantined,
            "copies_dropped": readings.count() - kept - quarantined,
            "botanists_merged": botanists.count() - merged.count()}


def checked_readings(spark: SparkSession, target: str) -> DataFrame:
    """Readings that :func:`repair_store` wrote, with their ``status``."""
    columns = ("id long, plant_id long, recording_taken timestamp_ntz, moisture double, temperature double, "
               "last_watered timestamp_ntz, botanist_id long, status string")
    return spark.read.schema(columns).parquet(f"{target}/readings")


def repair_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings without copies, botanists stored twice and lost references.

    The repaired tables, the quarantine and a report of the counts go to a new folder under the
    shared folder.
    """
    target = new_run_dir(spark, "repaired")
    report = repair_store(conform(read_table(spark, root, "readings"), "readings"),
                          read_table(spark, root, "plants"), read_table(spark, root, "botanists"), target)
    spark.range(1).select(*(F.lit(n).cast("long").alias(name) for name, n in report.items())).write.parquet(
        f"{target}/report")
    return checked_readings(spark, target).where(F.col("status") == repair.KEPT).drop("status")
