"""Named queries over the fact table: outlier fences, cleaning, counts, daily summary.

Each query reads the tables under a table folder ``root`` and returns a lazy
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
views named after the tables (DuckDB dialect); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sapwood.operators import outliers, summary
from sapwood.sources.tables import read_table

# Shared SQL prelude: readings with a day, NaN as null, both stages' flags.
_FLAGGED_SQL = """
WITH r AS (
    SELECT *, CAST(recording_taken AS DATE) AS day,
           CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t,
           CASE WHEN isnan(moisture) THEN NULL ELSE moisture END AS m
    FROM readings WHERE recording_taken IS NOT NULL
),
tq AS (
    SELECT plant_id, day, quantile_cont(t, 0.25) AS q1, quantile_cont(t, 0.75) AS q3
    FROM r GROUP BY plant_id, day
),
tf AS (SELECT plant_id, day, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM tq),
s1 AS (
    SELECT r.*, tf.lo AS t_lo, tf.hi AS t_hi, coalesce(r.t BETWEEN tf.lo AND tf.hi, false) AS t_ok
    FROM r JOIN tf USING (plant_id, day)
),
mq AS (
    SELECT plant_id, day, quantile_cont(m, 0.25) AS q1, quantile_cont(m, 0.75) AS q3
    FROM s1 WHERE t_ok GROUP BY plant_id, day
),
mf AS (SELECT plant_id, day, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM mq),
s2 AS (
    SELECT s1.*, mf.lo AS m_lo, mf.hi AS m_hi,
           s1.t_ok AND coalesce(s1.m BETWEEN mf.lo AND mf.hi, false) AS m_ok
    FROM s1 LEFT JOIN mf USING (plant_id, day)
)
"""

IQR_FENCES_SQL = _FLAGGED_SQL + """
SELECT tf.plant_id, tf.day, tf.lo AS temperature_low, tf.hi AS temperature_high,
       mf.lo AS moisture_low, mf.hi AS moisture_high
FROM tf LEFT JOIN mf USING (plant_id, day)
"""

CLEAN_OUTLIERS_SQL = _FLAGGED_SQL + """
SELECT id, plant_id, recording_taken, moisture, temperature, last_watered, botanist_id
FROM s2 WHERE m_ok
"""

OUTLIER_COUNTS_SQL = _FLAGGED_SQL + """
SELECT plant_id, day,
       CAST(count_if(NOT t_ok) AS BIGINT) AS temperature_outliers,
       CAST(count_if(t_ok AND NOT m_ok) AS BIGINT) AS moisture_outliers
FROM s2 GROUP BY plant_id, day
"""

DAILY_SUMMARY_SQL = _FLAGGED_SQL + """,
g AS (
    SELECT plant_id, day,
           CAST(sum(CAST(CASE WHEN m_ok THEN t END AS DECIMAL(18, 6))) AS DOUBLE)
               / count(CASE WHEN m_ok THEN t END) AS mean_t,
           CAST(sum(CAST(CASE WHEN m_ok THEN m END AS DECIMAL(18, 6))) AS DOUBLE)
               / count(CASE WHEN m_ok THEN m END) AS mean_m,
           count_if(m_ok) AS kept,
           count_if(NOT t_ok) AS t_out, count_if(t_ok AND NOT m_ok) AS m_out
    FROM s2 GROUP BY plant_id, day
)
SELECT g.day, g.plant_id, p.common_name, p.scientific_name,
       round_even(g.mean_t * 100, 0) / 100 AS avg_temperature,
       round_even(g.mean_m * 100, 0) / 100 AS avg_moisture,
       CAST(g.t_out AS BIGINT) AS temperature_outliers,
       CAST(g.m_out AS BIGINT) AS moisture_outliers
FROM g JOIN plants p USING (plant_id)
WHERE g.kept > 0 AND p.common_name IS NOT NULL AND p.scientific_name IS NOT NULL
"""


def iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    """Per plant and day, the temperature fences and the survivors' moisture fences."""
    return outliers.iqr_fences(read_table(spark, root, "readings"))


def clean_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Readings that pass the temperature fence and then the survivors' moisture fence."""
    return outliers.clean_outliers(read_table(spark, root, "readings"))


def outlier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per plant and day, the readings each cleaning stage removed."""
    return outliers.outlier_counts(read_table(spark, root, "readings"))


def approx_iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    """Per plant and day, both stages' quartiles from fixed-size quantile sketches."""
    return outliers.approx_iqr_fences(read_table(spark, root, "readings"))


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day and plant, rounded means of cleaned readings with both outlier counts."""
    return summary.daily_summary(read_table(spark, root, "readings"),
                                 read_table(spark, root, "plants"))
