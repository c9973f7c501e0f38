"""Named live queries: catalog, wide readings, latest readings and today's views.

Each query reads the stored tables under ``root`` and returns a lazy
DataFrame.  Dates default to the last full day of the working data set and can
be passed explicitly; nothing reads the wall clock.  ``*_SQL`` constants state
the same results in SQL over views named after the tables (DuckDB dialect).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sapwood.operators import live
from sapwood.sources.tables import read_store, read_table

TODAY = dt.date(2026, 3, 4)

_LATEST_SQL = """
WITH timed AS (SELECT * FROM readings WHERE recording_taken IS NOT NULL),
newest AS (
    SELECT plant_id, max(recording_taken) AS ts FROM timed
    WHERE plant_id IN (SELECT plant_id FROM plants) GROUP BY plant_id
),
latest AS (
    SELECT t.* FROM timed t JOIN newest n ON t.plant_id = n.plant_id AND t.recording_taken = n.ts
)
"""

_STATUS_SQL = ("CASE WHEN l.moisture < 20 THEN 'Critical' WHEN l.moisture < 40 THEN 'Warning' "
               "ELSE 'Healthy' END")

PLANT_CATALOG_SQL = """
SELECT p.plant_id, p.common_name, p.scientific_name, l.city, c.country, l.lat, l.long
FROM plants p LEFT JOIN locations l ON p.location_id = l.location_id
LEFT JOIN countries c ON l.country_id = c.country_id
"""

WIDE_READINGS_SQL = """
SELECT r.*, p.common_name, p.scientific_name, p.location_id, l.city, l.lat, l.long,
       l.country_id, c.country, b.botanist_name, b.email, b.phone
FROM readings r LEFT JOIN plants p ON r.plant_id = p.plant_id
LEFT JOIN locations l ON p.location_id = l.location_id
LEFT JOIN countries c ON l.country_id = c.country_id
LEFT JOIN botanists b ON r.botanist_id = b.botanist_id
"""

LATEST_READINGS_SQL = _LATEST_SQL + """
SELECT l.plant_id, p.common_name, p.scientific_name, l.moisture, l.temperature,
       l.recording_taken, l.last_watered, b.botanist_name, lo.city, c.country
FROM latest l JOIN plants p ON l.plant_id = p.plant_id
LEFT JOIN botanists b ON l.botanist_id = b.botanist_id
LEFT JOIN locations lo ON p.location_id = lo.location_id
LEFT JOIN countries c ON lo.country_id = c.country_id
"""

RECENT_READINGS_SQL = _LATEST_SQL + f"""
SELECT l.plant_id, p.common_name, l.moisture, l.temperature, l.recording_taken,
       b.botanist_name, {_STATUS_SQL} AS health_status
FROM latest l JOIN plants p ON l.plant_id = p.plant_id
LEFT JOIN botanists b ON l.botanist_id = b.botanist_id
"""

HEALTH_DISTRIBUTION_SQL = _LATEST_SQL + f"""
SELECT {_STATUS_SQL} AS health_status, CAST(count(*) AS BIGINT) AS count
FROM latest l GROUP BY 1
"""

MOISTURE_ALERTS_SQL = _LATEST_SQL + """
SELECT CASE WHEN l.moisture < 20 THEN 'critical' ELSE 'warning' END AS level,
       l.plant_id, p.common_name, l.moisture, l.temperature, l.last_watered, b.botanist_name
FROM latest l JOIN plants p ON l.plant_id = p.plant_id
LEFT JOIN botanists b ON l.botanist_id = b.botanist_id
WHERE l.moisture < 40
"""

RANK_BY_MEASURE_SQL = _LATEST_SQL + """
SELECT l.plant_id, p.common_name, l.moisture AS value,
       CAST(rank() OVER (ORDER BY l.moisture ASC NULLS LAST, l.plant_id) AS BIGINT) AS position
FROM latest l JOIN plants p ON l.plant_id = p.plant_id
"""

TODAY_STATISTICS_SQL = """
SELECT CAST(count(DISTINCT plant_id) AS BIGINT) AS total_plants,
       CAST(count(*) AS BIGINT) AS total_readings,
       avg(moisture) AS avg_moisture, avg(temperature) AS avg_temperature,
       min(recording_taken) AS first_reading, max(recording_taken) AS latest_reading
FROM readings WHERE CAST(recording_taken AS DATE) = DATE '2026-03-04'
"""

DRIEST_READINGS_SQL = """
SELECT id, plant_id, moisture, temperature, recording_taken FROM readings
ORDER BY moisture ASC NULLS LAST, id LIMIT 5
"""

_CHOSEN_SQL = """
WITH chosen AS (SELECT common_name AS name FROM plants ORDER BY plant_id LIMIT 1),
peers AS (
    SELECT p.plant_id, p.common_name FROM plants p
    WHERE NOT coalesce(p.common_name = (SELECT name FROM chosen), false)
    ORDER BY p.plant_id LIMIT 2
)
"""

DEFAULT_PEERS_SQL = _CHOSEN_SQL + """
SELECT CAST(row_number() OVER (ORDER BY plant_id) AS BIGINT) AS position, plant_id, common_name
FROM peers
"""

COMPARE_PLANTS_TODAY_SQL = _CHOSEN_SQL + """,
names AS (SELECT name FROM chosen UNION SELECT common_name FROM peers)
SELECT r.id, r.plant_id, p.common_name, r.recording_taken, r.moisture, r.temperature
FROM readings r JOIN plants p ON r.plant_id = p.plant_id
WHERE (p.common_name IN (SELECT name FROM names WHERE name IS NOT NULL)
       OR (p.common_name IS NULL AND EXISTS (SELECT 1 FROM names WHERE name IS NULL)))
  AND CAST(r.recording_taken AS DATE) = DATE '2026-03-04'
"""

PLANT_PROFILE_SQL = """
WITH first AS (
    SELECT common_name, min(plant_id) AS plant_id FROM plants
    WHERE common_name IS NOT NULL GROUP BY common_name
),
ranked AS (
    SELECT r.*, row_number() OVER (PARTITION BY plant_id ORDER BY recording_taken DESC, id) AS k
    FROM readings r WHERE recording_taken IS NOT NULL
),
newest AS (SELECT * FROM ranked WHERE k = 1)
SELECT f.common_name, f.plant_id, p.scientific_name, lo.city, c.country, lo.lat, lo.long,
       n.recording_taken, n.moisture, n.temperature, n.last_watered, b.botanist_name,
       CASE WHEN n.recording_taken IS NULL THEN NULL
            WHEN n.moisture < 20 THEN 'Critical' WHEN n.moisture < 40 THEN 'Warning'
            ELSE 'Healthy' END AS health_status
FROM first f JOIN plants p ON f.plant_id = p.plant_id
LEFT JOIN locations lo ON p.location_id = lo.location_id
LEFT JOIN countries c ON lo.country_id = c.country_id
LEFT JOIN newest n ON n.plant_id = f.plant_id
LEFT JOIN botanists b ON n.botanist_id = b.botanist_id
"""


def plant_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every stored plant with names, origin city, country and coordinates."""
    s = read_store(spark, root)
    return live.plant_catalog(s.plants, s.locations, s.countries)


def wide_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its plant, location, country and botanist attributes."""
    s = read_store(spark, root)
    return live.wide_readings(s.readings, s.plants, s.locations, s.countries, s.botanists)


def latest_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each plant's most recent reading(s) with names, botanist, city and country."""
    s = read_store(spark, root)
    return live.latest_readings(s.readings, s.plants, s.botanists, s.locations, s.countries)


def recent_readings(spark: SparkSession, root: str) -> DataFrame:
    """Latest readings with a health status, for the overview table."""
    s = read_store(spark, root)
    return live.recent_readings(s.readings, s.plants, s.botanists)


def health_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Counts of latest readings per health status."""
    s = read_store(spark, root)
    return live.health_distribution(s.readings, s.plants)


def moisture_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Latest readings needing attention, split into critical and warning."""
    s = read_store(spark, root)
    return live.moisture_alerts(s.readings, s.plants, s.botanists)


def rank_by_measure(spark: SparkSession, root: str, measure: str = "moisture") -> DataFrame:
    """Latest readings ranked by a measure, lowest first."""
    s = read_store(spark, root)
    return live.rank_by_measure(s.readings, s.plants, measure)


def today_statistics(spark: SparkSession, root: str, as_of: dt.date = TODAY) -> DataFrame:
    """One-row summary of the raw readings of day ``as_of``."""
    return live.today_statistics(read_table(spark, root, "readings"), as_of)


def driest_readings(spark: SparkSession, root: str) -> DataFrame:
    """The five driest readings in the fact table."""
    return live.driest_readings(read_table(spark, root, "readings"))


def first_plant_name(plants: DataFrame) -> Column:
    """The common name of the lowest-id plant, the selection a user sees first."""
    return plants.orderBy("plant_id").limit(1).select("common_name").scalar()


def default_peers(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """The two plants offered for comparison with ``name`` (default: the first plant's name)."""
    plants = read_table(spark, root, "plants")
    chosen = first_plant_name(plants) if name is None else F.lit(name)
    return live.default_peers(plants, chosen)


def compare_plants_today(spark: SparkSession, root: str, names: Sequence[str | None] | None = None,
                         as_of: dt.date = TODAY) -> DataFrame:
    """Readings on ``as_of`` of every plant named in ``names``.

    By default the names are the first plant's name and its two default peers,
    the comparison a user sees before changing the selection.
    """
    s = read_store(spark, root)
    if names is None:
        chosen = first_plant_name(s.plants)
        peers = live.default_peers(s.plants, chosen).select("common_name")
        wanted = peers.unionByName(spark.range(1).select(chosen.alias("common_name")))
        return live.compare_plants_today(s.readings, s.plants, wanted, as_of)
    return live.compare_plants_today(s.readings, s.plants, names, as_of)


def plant_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per common name, the profile of its lowest-id plant with its latest reading."""
    s = read_store(spark, root)
    return live.plant_profile(s.readings, s.plants, s.locations, s.countries, s.botanists)
