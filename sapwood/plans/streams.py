"""Named streaming queries: run each stream over the tables under ``root`` and read its result.

Each query treats a stored table as the stream's landing folder, runs the
stream until the data present at start is processed (``availableNow``), with
its checkpoint and outputs in a fresh folder on the shared folder, and returns
the stream's final result as a DataFrame.  In production the same ``start_*``
functions run on a one-minute trigger over folders where files keep landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sapwood import schemas
from sapwood.session import new_run_dir
from sapwood.sources import facts, store
from sapwood.sources.tables import read_table, table_path
from sapwood.streaming import ingest as stream_ingest_mod
from sapwood.streaming import status, summary


def read_stream(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """A table under ``root`` read as a file stream with its declared schema.

    A file stream watches a folder; a table stored as one file is read by
    watching its folder for that file name only.
    """
    path = table_path(spark, root, name)
    reader = spark.readStream.schema(schema)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hadoop_path.getName()).parquet(
        hadoop_path.getParent().toString())


def stream_latest_status(spark: SparkSession, root: str) -> DataFrame:
    """Each stored plant's latest reading and health status, kept by a stream."""
    run = new_run_dir(spark, "latest-status")
    readings = read_stream(spark, root, "readings", schemas.READINGS)
    status.start_latest_status(readings, read_table(spark, root, "plants"), f"{run}/state",
                               f"{run}/checkpoint")
    return status.latest_status(spark, f"{run}/state")


def stream_moisture_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Plants whose latest streamed moisture is critical or low."""
    run = new_run_dir(spark, "moisture-alerts")
    readings = read_stream(spark, root, "readings", schemas.READINGS)
    status.start_latest_status(readings, read_table(spark, root, "plants"), f"{run}/state",
                               f"{run}/checkpoint")
    return status.moisture_alerts(spark, f"{run}/state", read_table(spark, root, "botanists"))


def stream_today_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per-day statistics of the streamed raw readings, distinct plants approximate."""
    run = new_run_dir(spark, "day-statistics")
    readings = read_stream(spark, root, "readings", schemas.READINGS)
    status.start_day_statistics(readings, f"{run}/state", f"{run}/checkpoint")
    return status.day_statistics(spark, f"{run}/state")


def stream_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned daily summaries of the days the reading stream has closed."""
    run = new_run_dir(spark, "daily-summary")
    readings = read_stream(spark, root, "readings", schemas.READINGS)
    summary.start_daily_summary(readings, read_table(spark, root, "plants"), f"{run}/staging",
                                f"{run}/output", f"{run}/checkpoint")
    return summary.summaries(spark, f"{run}/output")


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed payloads under ``root`` into a store on top of its tables.

    Returns the readings the stream appended.
    """
    work = new_run_dir(spark, "store")
    store.create_store(spark, root, work, with_archive=False)
    run = new_run_dir(spark, "stream-ingest")
    payloads = read_stream(spark, root, "plant_payloads", schemas.PAYLOADS)
    stream_ingest_mod.start_stream_ingest(payloads, work, f"{run}/landed", f"{run}/checkpoint")
    return facts.frame(spark, [part for part in facts.current(spark, work).parts if part.batch != "initial"])


_LATEST_PER_PLANT_SQL = """
WITH ranked AS (
    SELECT r.*, p.common_name,
           row_number() OVER (PARTITION BY r.plant_id ORDER BY r.recording_taken DESC, r.id DESC) AS k
    FROM readings r JOIN plants p ON r.plant_id = p.plant_id
    WHERE r.recording_taken IS NOT NULL
),
latest AS (SELECT * FROM ranked WHERE k = 1)
"""

STREAM_LATEST_STATUS_SQL = _LATEST_PER_PLANT_SQL + """
SELECT plant_id, common_name, id, recording_taken, moisture, temperature, last_watered,
       CASE WHEN moisture < 20 THEN 'Critical' WHEN moisture < 40 THEN 'Warning'
            ELSE 'Healthy' END AS health_status
FROM latest
"""

STREAM_MOISTURE_ALERTS_SQL = _LATEST_PER_PLANT_SQL + """
SELECT l.plant_id, l.common_name, CASE WHEN l.moisture < 20 THEN 'critical' ELSE 'warning' END AS level,
       l.moisture, l.temperature, l.last_watered, b.botanist_name
FROM latest l LEFT JOIN botanists b ON l.botanist_id = b.botanist_id
WHERE l.moisture < 40
"""

STREAM_TODAY_STATISTICS_SQL = """
SELECT CAST(recording_taken AS DATE) AS day, CAST(count(DISTINCT plant_id) AS BIGINT) AS total_plants,
       CAST(count(*) AS BIGINT) AS total_readings, avg(moisture) AS avg_moisture,
       avg(temperature) AS avg_temperature, min(recording_taken) AS first_reading,
       max(recording_taken) AS latest_reading
FROM readings WHERE recording_taken IS NOT NULL GROUP BY 1
"""
