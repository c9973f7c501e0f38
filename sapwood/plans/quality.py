"""Named data-quality queries over the stored tables and the archive.

``*_SQL`` constants state the same results in SQL (DuckDB dialect) over views
named after the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sapwood.operators import quality
from sapwood.sources.archive import read_archive
from sapwood.sources.tables import read_store, read_table, stored_schemas

AS_OF = dt.date(2026, 3, 5)


def _pk_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{key}' AS column_name,
       CASE WHEN {key} IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS kind,
       CAST({key} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""


def _fk_sql(child: str, column: str, parent: str, key: str) -> str:
    return f"""
SELECT '{child}', '{column}', 'missing_parent', CAST({column} AS VARCHAR), CAST(count(*) AS BIGINT)
FROM {child} WHERE {column} IS NOT NULL
  AND {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)
GROUP BY {column}"""


def _len_sql(table: str, column: str, limit: int) -> str:
    return f"""
SELECT '{table}', '{column}', 'too_long', {column}, CAST(count(*) AS BIGINT)
FROM {table} WHERE length({column}) > {limit} GROUP BY {column}"""


CONSTRAINT_AUDIT_SQL = "\nUNION ALL".join(
    [_pk_sql("countries", "country_id"), _pk_sql("locations", "location_id"),
     _pk_sql("plants", "plant_id"), _pk_sql("botanists", "botanist_id"), _pk_sql("readings", "id"),
     _fk_sql("locations", "country_id", "countries", "country_id"),
     _fk_sql("plants", "location_id", "locations", "location_id"),
     _fk_sql("readings", "plant_id", "plants", "plant_id"),
     _fk_sql("readings", "botanist_id", "botanists", "botanist_id"),
     _len_sql("countries", "country", 255), _len_sql("locations", "city", 255),
     _len_sql("plants", "scientific_name", 255), _len_sql("plants", "common_name", 255),
     _len_sql("botanists", "botanist_name", 255), _len_sql("botanists", "email", 255),
     _len_sql("botanists", "phone", 20)])

DIMENSIONS_READY_SQL = """
SELECT (SELECT count(*) FROM countries) > 0 AND (SELECT count(*) FROM locations) > 0
   AND (SELECT count(*) FROM plants) > 0 AND (SELECT count(*) FROM botanists) > 0 AS ready
"""

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS BIGINT) AS columns FROM {t}"
    for t in ("countries", "locations", "plants", "botanists", "readings"))

DUPLICATE_READINGS_SQL = """
SELECT min(id) AS first_id, plant_id, recording_taken, moisture, temperature, last_watered,
       botanist_id, CAST(count(*) AS BIGINT) AS copies
FROM readings
GROUP BY plant_id, recording_taken, moisture, temperature, last_watered, botanist_id
HAVING count(*) >= 2
"""

LATE_READINGS_SQL = """
WITH days AS (
    SELECT DISTINCT try_cast(strptime(partition_0 || '-' || partition_1 || '-' || partition_2,
                                      '%Y-%m-%d') AS DATE) AS day
    FROM daily_summaries
)
SELECT id, plant_id, recording_taken,
       CASE WHEN CAST(recording_taken AS DATE) IN (SELECT day FROM days WHERE day IS NOT NULL)
            THEN 'archived_day' ELSE 'future' END AS reason
FROM readings
WHERE recording_taken IS NOT NULL
  AND (CAST(recording_taken AS DATE) IN (SELECT day FROM days WHERE day IS NOT NULL)
       OR recording_taken >= TIMESTAMP '2026-03-06 00:00:00')
"""


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every breach of the store's keys, references and string lengths."""
    return quality.constraint_audit(read_store(spark, root).tables(), stored_schemas(spark, root))


def dimensions_ready(spark: SparkSession, root: str) -> DataFrame:
    """Whether all four dimension tables hold at least one row."""
    return quality.dimensions_ready(read_store(spark, root).tables())


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row and column count of each stored table."""
    return quality.table_profile(read_store(spark, root).tables(), stored_schemas(spark, root))


def duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings appended more than once by replayed ingests."""
    return quality.duplicate_readings(read_table(spark, root, "readings"))


def late_readings(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Readings no nightly archive will summarise."""
    return quality.late_readings(read_table(spark, root, "readings"),
                                 read_archive(spark, f"{root.rstrip('/')}/daily_summaries"), as_of)
