"""Forecast of each plant's average moisture for a day, from the archived days before it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sapwood.functions.health import health_status

HISTORY_DAYS = 28


def moisture_forecast(days: DataFrame, plants: DataFrame, first_day: dt.date) -> DataFrame:
    """Forecasts for the archived days since ``first_day``, to judge them by, and for the coming day.

    ``days`` holds ``plant_id``, ``day`` and ``avg_moisture`` of the archive.  The forecast is the
    median of the plant's last ``HISTORY_DAYS`` archived days before that day: soil returns to a
    plant's usual moisture after a single dry day, which repeating the last value or a mean would
    carry on.  Days without a value are passed over.  Plants without an earlier value have no row,
    nor do plants no longer in ``plants`` for the coming day, the one after the newest archived.
    """
    days = days.where("plant_id is not null and day is not null").select("plant_id", "day", "avg_moisture").distinct()
    newest = days.agg(F.max("day")).first()[0]
    coming = days.select("plant_id").distinct().join(plants.select("plant_id"), "plant_id", "left_semi").select(
        "plant_id", F.date_add(F.lit(newest).cast("date"), 1).alias("day"), F.lit(None).cast("double").alias("avg_moisture"))
    before = Window.partitionBy("plant_id").orderBy("day").rowsBetween(-HISTORY_DAYS, -1)
    known = F.when(~F.isnan("avg_moisture"), F.col("avg_moisture"))
    return (days.union(coming).withColumn("predicted_moisture", F.percentile(known, 0.5).over(before))
            .where(F.col("predicted_moisture").isNotNull() & (F.col("day") >= F.lit(first_day)))
            .select("plant_id", "day", "predicted_moisture", F.col("avg_moisture").alias("actual_moisture"),
                    health_status("predicted_moisture").alias("predicted_status")))
