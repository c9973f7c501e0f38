"""Named historical queries over the archived daily summaries.

The archive is read from ``<root>/daily_summaries`` (see ``sources.archive``
for the CSV layout the archive job writes).  Dates are parameters with
defaults; nothing reads the wall clock.  ``*_SQL`` constants state the same
results in SQL (DuckDB dialect) over a view named ``daily_summaries``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sapwood.operators import forecast, history
from sapwood.plans.cleaning import DAILY_SUMMARY_SQL
from sapwood.sources.archive import read_archive
from sapwood.sources.tables import read_readings, read_table

AS_OF = dt.date(2026, 3, 2)

ARCHIVE_SCAN_SQL = """
SELECT *, try_cast(strptime(partition_0 || '-' || partition_1 || '-' || partition_2, '%Y-%m-%d') AS DATE) AS day
FROM daily_summaries
"""

ARCHIVE_DAY_SQL = """
SELECT plant_id, common_name, scientific_name, avg_temperature, avg_moisture,
       temperature_outliers, moisture_outliers
FROM daily_summaries WHERE partition_0 = '2026' AND partition_1 = '03' AND partition_2 = '01'
"""

CRITICAL_PLANTS_YESTERDAY_SQL = """
SELECT plant_id, common_name, scientific_name, avg_moisture, avg_temperature, moisture_outliers,
       CAST(rank() OVER (ORDER BY avg_moisture) AS BIGINT) AS position
FROM daily_summaries
WHERE partition_0 = '2026' AND partition_1 = '03' AND partition_2 = '01' AND avg_moisture < 20
"""


def _trend_sql(measure: str) -> str:
    return f"""
SELECT partition_0 || '-' || partition_1 || '-' || partition_2 AS date,
       avg(avg_{measure}) AS avg_{measure}, min(avg_{measure}) AS min_{measure},
       max(avg_{measure}) AS max_{measure}, CAST(count(DISTINCT plant_id) AS BIGINT) AS plants_monitored
FROM daily_summaries
WHERE partition_0 || '-' || partition_1 || '-' || partition_2 >= '2026-01-28'
GROUP BY 1 ORDER BY 1 DESC LIMIT 30
"""


MOISTURE_TRENDS_SQL = _trend_sql("moisture")
TEMPERATURE_TRENDS_SQL = _trend_sql("temperature")

TREND_SERIES_SQL = f"""
WITH m AS ({MOISTURE_TRENDS_SQL}), t AS ({TEMPERATURE_TRENDS_SQL}),
both_ AS (
    SELECT 'moisture' AS measure, try_cast(strptime(date, '%Y-%m-%d') AS DATE) AS day,
           avg_moisture AS avg_value, min_moisture AS min_value, max_moisture AS max_value,
           plants_monitored FROM m
    UNION ALL
    SELECT 'temperature', try_cast(strptime(date, '%Y-%m-%d') AS DATE), avg_temperature,
           min_temperature, max_temperature, plants_monitored FROM t
)
SELECT measure, day, strftime(day, '%Y-%m-%d') AS date_display, avg_value, min_value, max_value,
       plants_monitored,
       CAST(row_number() OVER (PARTITION BY measure ORDER BY day) AS BIGINT) AS position
FROM both_ WHERE day IS NOT NULL
"""

PERIOD_METRICS_SQL = f"""
WITH m AS ({MOISTURE_TRENDS_SQL}), t AS ({TEMPERATURE_TRENDS_SQL})
SELECT (SELECT avg(avg_moisture) FROM m) AS avg_moisture,
       (SELECT min(min_moisture) FROM m) AS min_moisture,
       (SELECT max(max_moisture) FROM m) AS max_moisture,
       (SELECT avg(avg_temperature) FROM t) AS avg_temperature,
       (SELECT min(min_temperature) FROM t) AS min_temperature,
       (SELECT max(max_temperature) FROM t) AS max_temperature
"""

OUTLIER_LEADERBOARD_SQL = """
WITH g AS (
    SELECT plant_id, common_name, scientific_name,
           CAST(sum(temperature_outliers) AS BIGINT) AS total_temp_outliers,
           CAST(sum(moisture_outliers) AS BIGINT) AS total_moisture_outliers,
           CAST(count(*) AS BIGINT) AS days_recorded
    FROM daily_summaries GROUP BY ALL
    HAVING sum(temperature_outliers) > 0 OR sum(moisture_outliers) > 0
)
SELECT CAST(row_number() OVER (ORDER BY total_temp_outliers + total_moisture_outliers DESC,
       plant_id, common_name NULLS FIRST, scientific_name NULLS FIRST) AS BIGINT) AS position, *
FROM g
ORDER BY position LIMIT 20
"""


def _archive(spark: SparkSession, root: str) -> DataFrame:
    return read_archive(spark, f"{root.rstrip('/')}/daily_summaries")


def archive_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every archived daily summary as one table, with its archive day as a date."""
    return history.archive_scan(_archive(spark, root))


def archive_day(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                day: dt.date | None = None) -> DataFrame:
    """The archived summary of ``day``, by default the day before ``as_of``."""
    return history.archive_day(_archive(spark, root), as_of, day)


def critical_plants_yesterday(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Plants whose archived average moisture the day before ``as_of`` was critical."""
    return history.critical_plants_yesterday(_archive(spark, root), as_of)


def moisture_trends(spark: SparkSession, root: str, floor: str = history.TREND_FLOOR,
                    days: int = history.DEFAULT_TREND_DAYS) -> DataFrame:
    """Per archive day, the spread of plant average moisture, newest ``days`` days."""
    return history.measure_trend(_archive(spark, root), "moisture", floor, days)


def temperature_trends(spark: SparkSession, root: str, floor: str = history.TREND_FLOOR,
                       days: int = history.DEFAULT_TREND_DAYS) -> DataFrame:
    """Per archive day, the spread of plant average temperature, newest ``days`` days."""
    return history.measure_trend(_archive(spark, root), "temperature", floor, days)


def trend_series(spark: SparkSession, root: str, floor: str = history.TREND_FLOOR,
                 days: int = history.DEFAULT_TREND_DAYS) -> DataFrame:
    """Both trend series, dated and ordered for plotting."""
    archive = _archive(spark, root)
    return history.trend_series(history.measure_trend(archive, "moisture", floor, days),
                                history.measure_trend(archive, "temperature", floor, days))


def period_metrics(spark: SparkSession, root: str, floor: str = history.TREND_FLOOR,
                   days: int = history.DEFAULT_TREND_DAYS) -> DataFrame:
    """Headline figures over the trend period for both measures."""
    archive = _archive(spark, root)
    return history.period_metrics(history.measure_trend(archive, "moisture", floor, days),
                                  history.measure_trend(archive, "temperature", floor, days))


def outlier_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The twenty plants with the most archived outliers."""
    return history.outlier_leaderboard(_archive(spark, root))


def plant_history(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 3, 4), days: int = 7) -> DataFrame:
    """Each plant's daily averages over the last days, archived or not, in one series."""
    return history.plant_history(_archive(spark, root), lambda live: read_readings(spark, root, live),
                                 read_table(spark, root, "plants"), as_of, days)


PLANT_HISTORY_SQL = """
WITH held AS (
    SELECT DISTINCT *, CAST(partition_0 || '-' || partition_1 || '-' || partition_2 AS DATE) AS day FROM daily_summaries
    WHERE partition_0 || '-' || partition_1 || '-' || partition_2 BETWEEN '2026-02-26' AND '2026-03-04'
),
summary AS (""" + DAILY_SUMMARY_SQL + """)
SELECT plant_id, day, common_name, avg_temperature, avg_moisture, 'archive' AS source FROM held
UNION ALL
SELECT plant_id, day, common_name, avg_temperature, avg_moisture, 'live' FROM summary
WHERE day BETWEEN DATE '2026-02-26' AND DATE '2026-03-04' AND day NOT IN (SELECT day FROM held)
"""


def moisture_forecast(spark: SparkSession, root: str, first_day: dt.date = dt.date(2026, 2, 16)) -> DataFrame:
    """Each plant's expected moisture for the coming day, beside the forecasts for archived days."""
    return forecast.moisture_forecast(history.archive_scan(_archive(spark, root)),
                                      read_table(spark, root, "plants"), first_day)


MOISTURE_FORECAST_SQL = """
WITH days AS (
    SELECT DISTINCT plant_id, CAST(partition_0 || '-' || partition_1 || '-' || partition_2 AS DATE) AS day, avg_moisture
    FROM daily_summaries WHERE plant_id IS NOT NULL
),
wanted AS (
    SELECT * FROM days
    UNION ALL
    SELECT DISTINCT plant_id, (SELECT max(day) + 1 FROM days), NULL FROM days
    WHERE plant_id IN (SELECT plant_id FROM plants)
),
f AS (
    SELECT plant_id, day, avg_moisture AS actual_moisture,
           median(avg_moisture) OVER (PARTITION BY plant_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
               AS predicted_moisture
    FROM wanted
)
SELECT plant_id, day, predicted_moisture, actual_moisture,
       CASE WHEN predicted_moisture < 20 THEN 'Critical' WHEN predicted_moisture < 40 THEN 'Warning'
            ELSE 'Healthy' END AS predicted_status
FROM f WHERE predicted_moisture IS NOT NULL AND day >= DATE '2026-02-16'
"""
