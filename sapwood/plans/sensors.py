"""Named queries on sensor health, watering and arrival.

``*_SQL`` constants state the same results in SQL (DuckDB dialect) over views named after the
tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sapwood.operators import outliers, sensors
from sapwood.plans.cleaning import CLEAN_OUTLIERS_SQL
from sapwood.sources.archive import read_archive
from sapwood.sources.tables import read_table

AS_OF = dt.datetime(2026, 3, 5)
UNWATERED_DAYS = 3

SENSOR_FAULTS_SQL = """
WITH f AS (SELECT plant_id, CAST(recording_taken AS DATE) AS day,
                  coalesce(temperature IN (85.0, -127.0), false) AS t,
                  coalesce((moisture < 0 OR moisture > 100) AND NOT isnan(moisture), false) AS m
           FROM readings WHERE recording_taken IS NOT NULL)
SELECT plant_id, day, count(*) AS readings, count(*) FILTER (t) AS temperature_faults,
       count(*) FILTER (m) AS moisture_faults, count(*) FILTER (t OR m) AS faulty_readings
FROM f GROUP BY plant_id, day HAVING count(*) FILTER (t OR m) > 0
"""

WATERING_GAPS_SQL = """
WITH latest AS (
    SELECT plant_id, recording_taken, last_watered FROM readings
    WHERE recording_taken <= TIMESTAMP '2026-03-05'
    QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY recording_taken DESC, id) = 1
)
SELECT p.plant_id, p.common_name, recording_taken, last_watered,
       (epoch(recording_taken) - epoch(last_watered)) / 3600 AS hours_since_watering,
       last_watered IS NULL OR last_watered < TIMESTAMP '2026-03-02' AS not_watered
FROM plants p LEFT JOIN latest USING (plant_id)
"""

ARRIVAL_DELAYS_SQL = """
WITH h AS (SELECT CAST(floor((epoch_us(arrived_at) - epoch_us(recording_taken)) / 3600000000) AS BIGINT) AS delay_hours
           FROM retained_readings WHERE recording_taken IS NOT NULL)
SELECT delay_hours, count(*) AS readings,
       sum(count(*)) OVER (ORDER BY delay_hours) / sum(count(*)) OVER () AS share_arrived
FROM h GROUP BY delay_hours
"""

PLANT_ANOMALIES_SQL = """
WITH days AS (SELECT DISTINCT * FROM daily_summaries),
v AS (SELECT plant_id, make_date(CAST(partition_0 AS INT), CAST(partition_1 AS INT), CAST(partition_2 AS INT)) AS day,
             unnest(['moisture', 'temperature']) AS measure, unnest([avg_moisture, avg_temperature]) AS value FROM days),
u AS (SELECT plant_id, measure, avg(value) AS usual, stddev_samp(value) AS spread FROM v GROUP BY ALL)
SELECT plant_id, day, measure, value, usual, (value - usual) / spread AS deviations
FROM v JOIN u USING (plant_id, measure) WHERE spread > 0 AND abs(value - usual) > 3 * spread
"""


def sensor_faults(spark: SparkSession, root: str) -> DataFrame:
    """Per plant and day, raw readings with a fault code or impossible moisture."""
    return sensors.sensor_faults(read_table(spark, root, "readings"))


def watering_gaps(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                  days: int = UNWATERED_DAYS) -> DataFrame:
    """Per plant, hours since its last watering and whether it has gone unwatered for days."""
    return sensors.watering_gaps(read_table(spark, root, "readings"), read_table(spark, root, "plants"), as_of, days)


def arrival_delays(spark: SparkSession, root: str) -> DataFrame:
    """How many hours readings take to reach the store."""
    return sensors.arrival_delays(read_table(spark, root, "retained_readings"))


def plant_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Archived days on which a plant was far outside its own usual range."""
    return sensors.plant_anomalies(read_archive(spark, f"{root}/daily_summaries"))


def sensor_silences(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2026, 3, 2),
                    as_of: dt.datetime = AS_OF, minutes: int = 10) -> DataFrame:
    """Stretches in which a stored plant's sensor sent nothing."""
    return sensors.sensor_silences(read_table(spark, root, "readings"), read_table(spark, root, "plants"), since, as_of, minutes)


def critical_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each time a plant's soil turned critically dry, and how long it took to recover."""
    return sensors.critical_spells(outliers.clean_outliers(read_table(spark, root, "readings")))


SENSOR_SILENCES_SQL = """
WITH times AS (
    SELECT plant_id, recording_taken AS t FROM readings
    WHERE recording_taken > TIMESTAMP '2026-03-02' AND recording_taken < TIMESTAMP '2026-03-05'
      AND plant_id IN (SELECT plant_id FROM plants)
    UNION SELECT plant_id, TIMESTAMP '2026-03-02' FROM plants
    UNION SELECT plant_id, TIMESTAMP '2026-03-05' FROM plants
),
pairs AS (SELECT plant_id, lag(t) OVER (PARTITION BY plant_id ORDER BY t) AS silent_from, t AS silent_until FROM times)
SELECT *, (epoch(silent_until) - epoch(silent_from)) / 60 AS minutes,
       silent_until = TIMESTAMP '2026-03-05' AS still_silent
FROM pairs WHERE silent_until - silent_from > INTERVAL 10 MINUTE
"""

CRITICAL_SPELLS_SQL = """
WITH cleaned AS (""" + CLEAN_OUTLIERS_SQL + """),
moments AS (SELECT plant_id, recording_taken AS t, min(moisture) AS m FROM cleaned GROUP BY ALL),
turns AS (  -- critical and healthy readings, each with the kind of the one before
    SELECT *, lag(m < 20) OVER (PARTITION BY plant_id ORDER BY t) AS was_critical FROM moments WHERE m < 20 OR m >= 40
),
spells AS (
    SELECT plant_id, t AS started, (SELECT min(t) FROM turns h WHERE h.plant_id = s.plant_id AND h.t > s.t AND h.m >= 40) AS recovered_at
    FROM turns s WHERE m < 20 AND was_critical IS DISTINCT FROM true
)
SELECT s.*, (epoch(recovered_at) - epoch(started)) / 3600 AS hours,
       (SELECT min(m) FROM moments x WHERE x.plant_id = s.plant_id AND x.t >= started AND (recovered_at IS NULL OR x.t < recovered_at)) AS lowest_moisture
FROM spells s
"""
