"""Checks of the sensors and of how their readings arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sapwood.functions.health import CRITICAL_BELOW, WARNING_BELOW

# Temperatures that a failing probe reports instead of a measurement.
FAULT_TEMPERATURES = (85.0, -127.0)


def sensor_faults(readings: DataFrame) -> DataFrame:
    """Per plant and day with any fault: readings, and those with a faulty measure.

    A moisture outside 0 to 100 is impossible.  Null and NaN are no faults; readings without a
    time are left out.
    """
    temperature = F.coalesce(F.col("temperature").isin(*FAULT_TEMPERATURES), F.lit(False))
    moisture = F.coalesce(((F.col("moisture") < 0) | (F.col("moisture") > 100)) & ~F.isnan("moisture"), F.lit(False))
    return (readings.where("recording_taken is not null")
            .groupBy("plant_id", F.to_date("recording_taken").alias("day"))
            .agg(F.count("*").alias("readings"), F.count_if(temperature).alias("temperature_faults"),
                 F.count_if(moisture).alias("moisture_faults"),
                 F.count_if(temperature | moisture).alias("faulty_readings"))
            .where("faulty_readings > 0"))


def watering_gaps(readings: DataFrame, plants: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Per plant: hours from its last watering to its latest reading up to ``as_of``.

    ``not_watered`` says that the last known watering lies more than ``days`` days before
    ``as_of``, or that none is known.  The latest reading is an aggregate, so a plant with very many
    readings costs no more than others.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    order = F.struct(F.col("recording_taken"), -F.col("id"))
    latest = (readings.where(F.col("recording_taken") <= now).groupBy("plant_id")
              .agg(F.max_by(F.struct("recording_taken", "last_watered"), order).alias("latest"))
              .select("plant_id", "latest.*"))

    def seconds(time: str) -> Column:
        return F.unix_timestamp(F.col(time).cast("timestamp"))

    watered = F.col("last_watered") >= now - F.make_dt_interval(F.lit(days))
    return plants.select("plant_id", "common_name").join(latest, "plant_id", "left").select(
        "plant_id", "common_name", "recording_taken", "last_watered",
        ((seconds("recording_taken") - seconds("last_watered")) / 3600).alias("hours_since_watering"),
        (~F.coalesce(watered, F.lit(False))).alias("not_watered"))


def arrival_delays(readings: DataFrame) -> DataFrame:
    """Readings by whole hours between recording (read as UTC) and arrival, rounded down.

    ``share_arrived`` is the share of readings with that delay or less.  The running total goes over
    one row per hour of delay that occurs.
    """
    recorded = F.to_timestamp_ltz(F.concat(F.col("recording_taken").cast("string"), F.lit("Z")))
    micros = F.unix_micros("arrived_at") - F.unix_micros(recorded)
    hours = (readings.where("recording_taken is not null and arrived_at is not null")
             .groupBy(F.floor(micros / 3_600_000_000).alias("delay_hours")).agg(F.count("*").alias("readings")))
    so_far = F.sum("readings").over(Window.orderBy("delay_hours"))
    return hours.select("delay_hours", "readings", (so_far / F.sum("readings").over(Window.partitionBy())).alias("share_arrived"))


def plant_anomalies(archive: DataFrame, limit: float = 3.0) -> DataFrame:
    """Archived days on which a plant's average lay over ``limit`` deviations from its own mean."""
    day = F.make_date(*(F.col(f"partition_{i}").cast("int") for i in range(3)))
    measure = F.inline(F.array(
        F.struct(F.lit("moisture").alias("measure"), F.col("avg_moisture").alias("value")),
        F.struct(F.lit("temperature").alias("measure"), F.col("avg_temperature").alias("value"))))
    values = archive.distinct().select("plant_id", day.alias("day"), measure)
    usual = values.groupBy("plant_id", "measure").agg(
        F.mean("value").alias("usual"), F.stddev_samp("value").alias("spread")).where("spread > 0")
    return (values.join(usual, ["plant_id", "measure"])
            .withColumn("deviations", (F.col("value") - F.col("usual")) / F.col("spread"))
            .where(F.abs("deviations") > limit)
            .select("plant_id", "day", "measure", "value", "usual", "deviations"))


def _hours() -> tuple[Column, Column]:
    """Day and hour of a reading: windows over them split a sensor that sends very often."""
    return F.to_date("recording_taken").alias("day"), F.hour("recording_taken").alias("hour")


def sensor_silences(readings: DataFrame, plants: DataFrame, since: dt.datetime, as_of: dt.datetime,
                    minutes: int = 10) -> DataFrame:
    """Stretches of over ``minutes`` between ``since`` and ``as_of`` in which a stored plant's sensor sent nothing.

    Neighbouring times are compared inside each hour, and each hour's first and last time with the
    hours around it.  A plant without readings in the period has one silence that spans it.
    """
    begin, end = F.lit(since).cast("timestamp_ntz"), F.lit(as_of).cast("timestamp_ntz")
    stored = plants.select("plant_id").distinct()
    times = (readings.where((F.col("recording_taken") > begin) & (F.col("recording_taken") < end))
             .select("plant_id", "recording_taken", *_hours()).distinct().join(stored, "plant_id", "left_semi"))
    before = F.lag("recording_taken").over(Window.partitionBy("plant_id", "day", "hour").orderBy("recording_taken"))
    inside = times.select("plant_id", before.alias("silent_from"), F.col("recording_taken").alias("silent_until"))
    hours = times.groupBy("plant_id", "day", "hour").agg(F.min("recording_taken").alias("first"), F.max("recording_taken").alias("last"))
    ends = stored.select("plant_id", F.explode(F.array(begin, end)).alias("first")).select("plant_id", "first", F.col("first").alias("last"))
    earlier = F.lag("last").over(Window.partitionBy("plant_id").orderBy("first"))
    between = (hours.select("plant_id", "first", "last").union(ends)
               .select("plant_id", earlier.alias("silent_from"), F.col("first").alias("silent_until")))
    length = F.timestamp_diff("MICROSECOND", F.col("silent_from"), F.col("silent_until")) / 60e6
    return (inside.union(between).withColumn("minutes", length).where(F.col("minutes") > minutes)
            .withColumn("still_silent", F.col("silent_until") == end))


def critical_spells(cleaned: DataFrame) -> DataFrame:
    """Each time a plant's soil turned critically dry, and when it was healthy again.

    Takes cleaned readings; those of one plant and time count once, at their lowest moisture.  Every
    reading is numbered by the healthy readings up to it, counted within hours and summed over
    hours.  Critical readings with one number are one spell, which the next number's reading ends.
    """
    moments = (cleaned.groupBy("plant_id", "recording_taken").agg(F.min("moisture").alias("moisture"))
               .select("*", *_hours()))
    healthy = F.col("moisture") >= WARNING_BELOW
    hour = Window.partitionBy("plant_id", "day", "hour")
    hours = moments.groupBy("plant_id", "day", "hour").agg(F.count_if(healthy).alias("own"))
    until = F.sum("own").over(Window.partitionBy("plant_id").orderBy("day", "hour"))
    numbered = (moments.withColumn("within", F.count_if(healthy).over(hour.orderBy("recording_taken")))
                .join(hours.select("plant_id", "day", "hour", (until - F.col("own")).alias("earlier")), ["plant_id", "day", "hour"])
                .withColumn("number", F.col("earlier") + F.col("within")))
    spells = (numbered.where(F.col("moisture") < CRITICAL_BELOW).groupBy("plant_id", "number")
              .agg(F.min("recording_taken").alias("started"), F.min("moisture").alias("lowest_moisture")))
    ends = numbered.where(healthy).select("plant_id", (F.col("number") - 1).alias("number"), F.col("recording_taken").alias("recovered_at"))
    return spells.join(ends, ["plant_id", "number"], "left").select(
        "plant_id", "started", "recovered_at",
        (F.timestamp_diff("MICROSECOND", F.col("started"), F.col("recovered_at")) / 3600e6).alias("hours"), "lowest_moisture")
