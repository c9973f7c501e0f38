"""Live status streams: each plant's latest reading, moisture alerts, per-day statistics.

Readings arrive as a stream; the plant and botanist tables are static.  The
stateful aggregations keep one small row per key in the state store (per
plant, per day), checkpointed so a restart resumes without loss, and emit the
keys each micro-batch changed (update mode) to an idempotent sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from sapwood import schemas
from sapwood.functions.health import alert_level, health_status
from sapwood.streaming.sinks import current_view, keyed_state_writer, run_available

LATEST_STATE = StructType([
    StructField("plant_id", LongType()),
    StructField("common_name", schemas.PLANTS["common_name"].dataType),
    *[schemas.READINGS[c] for c in ("id", "recording_taken", "moisture", "temperature",
                                    "last_watered", "botanist_id")],
])

# Relative standard deviation of the distinct-plant estimate.
DISTINCT_RSD = 0.01


def latest_per_plant(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Streaming aggregate: per stored plant, the reading with the greatest time, then id.

    Readings without a time never count.  The plant table is joined as a
    static side before aggregating, so unknown plants never enter the state.
    """
    named = readings.filter(F.col("recording_taken").isNotNull()).join(
        plants.select("plant_id", "common_name"), "plant_id", "inner")
    newest = named.groupBy("plant_id").agg(F.max(F.struct(
        "recording_taken", "id", "common_name", "moisture", "temperature", "last_watered",
        "botanist_id")).alias("_r"))
    return newest.select("plant_id", "_r.common_name", "_r.id", "_r.recording_taken", "_r.moisture",
                         "_r.temperature", "_r.last_watered", "_r.botanist_id")


def start_latest_status(readings: DataFrame, plants: DataFrame, sink: str, checkpoint: str, *,
                        trigger_now: bool = True, every: str = "1 minute"):
    """Run the latest-status aggregation into ``sink`` (one partition per micro-batch)."""
    writer = (latest_per_plant(readings, plants).writeStream.outputMode("update")
              .foreachBatch(keyed_state_writer(sink, ["plant_id"], LATEST_STATE)))
    if not trigger_now:
        writer = writer.trigger(processingTime=every)
    return run_available(writer, checkpoint, trigger_now)


def latest_status(spark: SparkSession, sink: str) -> DataFrame:
    """Current latest reading per plant from the sink, with its health status."""
    state = current_view(spark, sink, LATEST_STATE)
    return state.select("plant_id", "common_name", "id", "recording_taken", "moisture",
                        "temperature", "last_watered", health_status("moisture").alias("health_status"))


def moisture_alerts(spark: SparkSession, sink: str, botanists: DataFrame) -> DataFrame:
    """Plants whose current latest moisture is critical or low, with the botanist to call."""
    state = current_view(spark, sink, LATEST_STATE)
    alerts = state.filter(alert_level("moisture").isNotNull())
    people = botanists.select("botanist_id", "botanist_name")
    return (alerts.join(people, "botanist_id", "left")
            .select("plant_id", "common_name", alert_level("moisture").alias("level"), "moisture",
                    "temperature", "last_watered", "botanist_name"))


DAY_STATS = StructType([
    StructField("day", DateType()),
    StructField("total_plants", LongType()),
    StructField("total_readings", LongType()),
    StructField("avg_moisture", schemas.READINGS["moisture"].dataType),
    StructField("avg_temperature", schemas.READINGS["temperature"].dataType),
    StructField("first_reading", schemas.READINGS["recording_taken"].dataType),
    StructField("latest_reading", schemas.READINGS["recording_taken"].dataType),
])


def statistics_per_day(readings: DataFrame, watermark: str | None = None) -> DataFrame:
    """Streaming aggregate: per calendar day of the raw readings, counts, means and times.

    Distinct plants are estimated with HyperLogLog++ (exact ``countDistinct``
    is not available on streams).  With ``watermark`` (e.g. '2 days'), days
    that far behind the newest reading are finalised and their state dropped.
    """
    timed = readings.filter(F.col("recording_taken").isNotNull())
    if watermark:
        timed = (timed.withColumn("_event", F.col("recording_taken").cast("timestamp"))
                 .withWatermark("_event", watermark))
    return timed.groupBy(F.to_date("recording_taken").alias("day")).agg(
        F.approx_count_distinct("plant_id", DISTINCT_RSD).cast("long").alias("total_plants"),
        F.count(F.lit(1)).cast("long").alias("total_readings"),
        F.avg(F.nanvl("moisture", F.lit(None).cast("double"))).alias("avg_moisture"),
        F.avg(F.nanvl("temperature", F.lit(None).cast("double"))).alias("avg_temperature"),
        F.min("recording_taken").alias("first_reading"),
        F.max("recording_taken").alias("latest_reading"),
    )


def start_day_statistics(readings: DataFrame, sink: str, checkpoint: str, *,
                         trigger_now: bool = True, every: str = "1 minute"):
    """Run the per-day statistics aggregation into ``sink``."""
    writer = (statistics_per_day(readings).writeStream.outputMode("update")
              .foreachBatch(keyed_state_writer(sink, ["day"], DAY_STATS)))
    if not trigger_now:
        writer = writer.trigger(processingTime=every)
    return run_available(writer, checkpoint, trigger_now)


def day_statistics(spark: SparkSession, sink: str) -> DataFrame:
    """Current statistics per day from the sink."""
    return current_view(spark, sink, DAY_STATS)
