"""Historical views over the archived daily summaries.

The archive holds one row per archived day and plant.  Its day is stored as
three zero-padded text columns ``partition_0`` (yyyy), ``partition_1`` (MM)
and ``partition_2`` (dd), which are also the folder names of the daily files,
so day filters prune whole partitions when the archive is read from files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sapwood.functions.health import CRITICAL_BELOW
from sapwood.operators.ranking import global_position
from sapwood.operators.summary import daily_summary
from sapwood.schemas import ARCHIVE_PARTITIONS, SUMMARY

# The first archived day; earlier days are never offered.
FIRST_ARCHIVE_DAY = dt.date(2026, 1, 28)
TREND_FLOOR = "2026-01-28"
DEFAULT_TREND_DAYS = 30
MAX_TREND_DAYS = 90
MAX_HISTORY_DAYS = 30

SUMMARY_COLUMNS = [f.name for f in SUMMARY.fields]


def day_text() -> Column:
    """The archive day as 'yyyy-MM-dd' text, joined from the three partition columns."""
    p0, p1, p2 = (F.col(c) for c in ARCHIVE_PARTITIONS)
    return F.concat(p0, F.lit("-"), p1, F.lit("-"), p2)


def partition_date() -> Column:
    """The archive day as a date; text that forms no valid date gives null."""
    p0, p1, p2 = (F.col(c) for c in ARCHIVE_PARTITIONS)
    digits = p0.rlike("^[0-9]{4}$") & p1.rlike("^[0-9]{2}$") & p2.rlike("^[0-9]{2}$")
    return F.when(digits, F.try_to_date(F.concat(p0, F.lit("-"), p1, F.lit("-"), p2), "yyyy-MM-dd"))


def on_day(archive: DataFrame, day: dt.date) -> DataFrame:
    """Summary rows of one archive day, matched on the zero-padded partition text."""
    p0, p1, p2 = (F.col(c) for c in ARCHIVE_PARTITIONS)
    return archive.filter((p0 == f"{day.year:04d}") & (p1 == f"{day.month:02d}")
                          & (p2 == f"{day.day:02d}"))


def archive_scan(archive: DataFrame) -> DataFrame:
    """Every archived row, unchanged, plus ``day`` as a date."""
    return archive.select(*SUMMARY_COLUMNS, *ARCHIVE_PARTITIONS, partition_date().alias("day"))


def archive_day(archive: DataFrame, as_of: dt.date, day: dt.date | None = None) -> DataFrame:
    """The archived summary of ``day`` (default: the day before ``as_of``).

    Only days from the first archive day to the day before ``as_of`` are offered;
    any other day gives no rows.
    """
    day = day or as_of - dt.timedelta(days=1)
    rows = on_day(archive, day).select(*SUMMARY_COLUMNS)
    if not FIRST_ARCHIVE_DAY <= day <= as_of - dt.timedelta(days=1):
        return rows.limit(0)
    return rows


def critical_plants_yesterday(archive: DataFrame, as_of: dt.date,
                              critical_below: float = CRITICAL_BELOW) -> DataFrame:
    """Yesterday's archived plants with critical average moisture, driest first."""
    rows = on_day(archive, as_of - dt.timedelta(days=1)).filter(F.col("avg_moisture") < critical_below)
    rows = rows.select("plant_id", "common_name", "scientific_name", "avg_moisture",
                       "avg_temperature", "moisture_outliers")
    return global_position(rows, "avg_moisture").orderBy("position", "plant_id")


def measure_trend(archive: DataFrame, measure: str, floor: str = TREND_FLOOR,
                  days: int = DEFAULT_TREND_DAYS) -> DataFrame:
    """Per archive day from ``floor``: mean, lowest and highest plant average of a measure.

    ``measure`` is 'moisture' or 'temperature'.  Means are unweighted over the
    rows.  Only the ``days`` newest days that have rows are kept (a distributed
    top-k, since the number of days is small next to the rows).
    """
    if measure not in ("moisture", "temperature"):
        raise ValueError(f"measure must be 'moisture' or 'temperature', not {measure!r}")
    if not 1 <= days <= MAX_TREND_DAYS:
        raise ValueError(f"days must be from 1 to {MAX_TREND_DAYS}, not {days}")
    value = F.col(f"avg_{measure}")
    per_day = (archive.withColumn("date", day_text())
               .filter(F.col("date") >= F.lit(floor))
               .groupBy("date")
               .agg(F.avg(value).alias(f"avg_{measure}"),
                    F.min(value).alias(f"min_{measure}"),
                    F.max(value).alias(f"max_{measure}"),
                    F.count_distinct("plant_id").cast("long").alias("plants_monitored")))
    return per_day.orderBy(F.col("date").desc()).limit(days)


def trend_series(moisture: DataFrame, temperature: DataFrame) -> DataFrame:
    """Both trend series in one long table for plotting, oldest day first per measure.

    Days whose text is not a calendar date are dropped.  The inputs hold at
    most ``MAX_TREND_DAYS`` rows each, so the per-measure window is small.
    """
    def long_form(df: DataFrame, measure: str) -> DataFrame:
        return df.select(
            F.lit(measure).alias("measure"),
            F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("day"),
            F.col(f"avg_{measure}").alias("avg_value"),
            F.col(f"min_{measure}").alias("min_value"),
            F.col(f"max_{measure}").alias("max_value"),
            "plants_monitored")

    both = long_form(moisture, "moisture").unionByName(long_form(temperature, "temperature"))
    both = both.filter(F.col("day").isNotNull())
    order = Window.partitionBy("measure").orderBy("day")
    return both.select("measure", "day", F.date_format("day", "yyyy-MM-dd").alias("date_display"),
                       "avg_value", "min_value", "max_value", "plants_monitored",
                       F.row_number().over(order).cast("long").alias("position"))


def period_metrics(moisture: DataFrame, temperature: DataFrame) -> DataFrame:
    """One row: mean of daily means, lowest minimum and highest maximum of each measure."""
    m = moisture.agg(F.avg("avg_moisture").alias("avg_moisture"),
                     F.min("min_moisture").alias("min_moisture"),
                     F.max("max_moisture").alias("max_moisture"))
    t = temperature.agg(F.avg("avg_temperature").alias("avg_temperature"),
                        F.min("min_temperature").alias("min_temperature"),
                        F.max("max_temperature").alias("max_temperature"))
    return m.select("*", *[t.select(c).scalar().alias(c) for c in t.columns])


def outlier_leaderboard(archive: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` (plant, names) groups with the most archived outliers over all history."""
    keys = ["plant_id", "common_name", "scientific_name"]
    totals = (archive.groupBy(*keys)
              .agg(F.sum("temperature_outliers").cast("long").alias("total_temp_outliers"),
                   F.sum("moisture_outliers").cast("long").alias("total_moisture_outliers"),
                   F.count(F.lit(1)).cast("long").alias("days_recorded"))
              .filter((F.col("total_temp_outliers") > 0) | (F.col("total_moisture_outliers") > 0)))
    total = F.col("total_temp_outliers") + F.col("total_moisture_outliers")
    order = [total.desc(), F.col("plant_id").asc_nulls_first(),
             F.col("common_name").asc_nulls_first(), F.col("scientific_name").asc_nulls_first()]
    leaders = totals.orderBy(*order).limit(top)
    return leaders.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
                          *keys, "total_temp_outliers", "total_moisture_outliers", "days_recorded")


def plant_history(archive: DataFrame, readings: Callable[[list[dt.date]], DataFrame], plants: DataFrame,
                  as_of: dt.date, days: int = 7) -> DataFrame:
    """Each plant's daily averages over the ``days`` days up to ``as_of``, from wherever each day is held.

    A day with any archived row comes from the archive, every other one from the readings that
    ``readings(days)`` gives for it.  The archive is read for the days asked for only, and readings
    only for those it lacks.  Days and plants without a summary give no row.
    """
    if not 1 <= days <= MAX_HISTORY_DAYS:
        raise ValueError(f"days must be from 1 to {MAX_HISTORY_DAYS}, not {days}")
    wanted = [as_of - dt.timedelta(days=n) for n in range(days)]
    p0, p1, p2 = (F.col(c) for c in ARCHIVE_PARTITIONS)
    months = {(f"{day.year:04d}", f"{day.month:02d}") for day in wanted}
    inside = F.lit(False)
    for year, month in sorted(months):
        in_month = [f"{day.day:02d}" for day in wanted if (f"{day.year:04d}", f"{day.month:02d}") == (year, month)]
        inside |= (p0 == year) & (p1 == month) & p2.isin(in_month)
    held = archive.where(inside).withColumn("day", partition_date())
    archived = {row["day"] for row in held.select("day").distinct().collect()}  # at most ``days`` values
    columns = ("plant_id", "day", "common_name", "avg_temperature", "avg_moisture")
    series = held.distinct().select(*columns, F.lit("archive").alias("source"))
    live = [day for day in wanted if day not in archived]
    if not live:
        return series
    return series.unionByName(daily_summary(readings(live), plants).select(*columns, F.lit("live").alias("source")))
