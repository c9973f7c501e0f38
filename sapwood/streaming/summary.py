"""Daily summaries from the reading stream, emitted once each day closes.

Cleaning needs two dependent quartile passes over a whole plant-day, which a
streaming aggregation cannot express, and gathering a plant-day into one
state row would put a fast sensor's day in one task.  So each micro-batch
does two cheap steps and reuses the batch operator for the heavy one:

1. stage the batch's readings under ``staging/rows/day=<d>/batch_id=<n>``
   (replacing only that partition, so a replayed batch adds nothing);
2. update each plant's newest event time and a one-row progress record: the
   high-water event time and the open days (staged, not yet closed).  The
   watermark is the high-water mark minus ``delay``; an open day closes once
   the watermark passes its end.  Each closed day is summarised from its own
   staging folder with ``summary.daily_summary`` (distributed, skew-safe) and
   written to ``output/day=<d>``.

The high-water mark is the median of the newest time each plant has reported,
whatever the size of a batch.  Sensors with clocks years ahead move it only if
they are half of all sensors.  A plant counts until ``SILENT_DAYS`` days on which
readings arrived have passed without one of its own, so that retired plants do
not hold the mark back.  Days without any arrival, as in an outage, do not count.

No reading is lost: one that arrives for a closed day has the day summarised
again from everything staged for it, and the new summary replaces the old.  A
batch reads the records of the batch before it and the folders of the days it
closes, so its cost does not grow with the age of the stream.  A replayed
batch starts from the same records and overwrites the same partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from sapwood import schemas
from sapwood.operators.summary import daily_summary
from sapwood.streaming.sinks import BATCH_ID, batch_ids, path_exists, run_available, write_batch_partition

CLOCK_QUANTILE = 0.5
SILENT_DAYS = 7

CLOCKS_SCHEMA = "plant_id long, newest timestamp_ntz, heard_on date, silent_days int"

PROGRESS_SCHEMA = "high_water timestamp_ntz, open_days array<date>"


def _day_end(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time())


def _previous_progress(spark: SparkSession, staging: str,
                       batch_id: int) -> tuple[dt.datetime | None, list[dt.date]]:
    """High-water mark and open days as left by the last batch before ``batch_id``.

    Micro-batch ids are consecutive, so this is normally the record of
    ``batch_id - 1``, read by its path; other records are read only if it is
    missing.
    """
    root = f"{staging}/progress"
    previous = f"{root}/{BATCH_ID}={batch_id - 1}"
    if batch_id > 0 and path_exists(spark, previous):
        row = spark.read.schema(PROGRESS_SCHEMA).parquet(previous).first()
    elif path_exists(spark, root):
        row = (spark.read.parquet(root).filter(F.col(BATCH_ID) < batch_id)
               .orderBy(F.col(BATCH_ID).desc()).select("high_water", "open_days").first())
    else:
        row = None
    if row is None:
        return None, []
    return row["high_water"], list(row["open_days"] or [])


def advance(previous_high: dt.datetime | None, open_days: list[dt.date],
            batch_high: dt.datetime | None, batch_days: list[dt.date],
            delay: dt.timedelta) -> tuple[dt.datetime | None, list[dt.date], list[dt.date]]:
    """Move the watermark over one batch: (high-water mark, days still open, days closed now).

    A batch day whose end the watermark had already passed is closed again at once.
    """
    candidates = sorted(set(open_days) | set(batch_days))
    highs = [h for h in (previous_high, batch_high) if h is not None]
    high = max(highs) if highs else None
    now = high - delay if high is not None else None
    closed = [d for d in candidates if now is not None and _day_end(d) <= now]
    return high, [d for d in candidates if d not in closed], closed


def plant_clocks(timed: DataFrame, held: DataFrame | None, today: dt.date) -> DataFrame:
    """Newest time of each plant heard from lately, after readings that arrive ``today``.

    ``held`` is the result for the batch before.  ``silent_days`` counts the days of arrival
    since the plant's last reading.
    """
    heard = timed.groupBy("plant_id").agg(F.max("recording_taken").alias("newest")).select(
        "plant_id", "newest", F.lit(today).alias("heard_on"), F.lit(0).alias("silent_days"))
    if held is None:
        return heard
    last = held.agg(F.max("heard_on")).first()[0]
    passed = int(last is None or today > last)
    aged = held.withColumn("silent_days", F.coalesce("silent_days", F.lit(0)) + passed)
    return (heard.unionByName(aged).groupBy("plant_id")
            .agg(F.max("newest").alias("newest"), F.max("heard_on").alias("heard_on"),
                 F.min("silent_days").alias("silent_days"))
            .where(F.col("silent_days") < SILENT_DAYS))


def _stage(batch: DataFrame, staging: str, batch_id: int,
           today: dt.date) -> tuple[dt.datetime | None, list[dt.date]]:
    """Stage the batch's timed readings; return its high-water mark and its days."""
    timed = batch.filter(F.col("recording_taken").isNotNull())
    (timed.withColumn("day", F.to_date("recording_taken"))
          .withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("day", BATCH_ID).parquet(f"{staging}/rows"))
    # Distinct days are bounded by the calendar span of the batch, not by its rows.
    days = timed.agg(F.collect_set(F.to_date("recording_taken"))).first()[0]
    if not days:
        return None, []
    clocks, read = f"{staging}/clocks", batch.sparkSession.read.schema(CLOCKS_SCHEMA)
    earlier = [i for i in batch_ids(batch.sparkSession, clocks) if i < batch_id]
    held = read.parquet(f"{clocks}/{BATCH_ID}={earlier[-1]}") if earlier else None
    write_batch_partition(plant_clocks(timed, held, today), clocks, batch_id)
    high = (read.parquet(f"{clocks}/{BATCH_ID}={batch_id}")
            .agg(F.percentile_approx("newest", CLOCK_QUANTILE)).first()[0])
    return high, list(days)


def summarise_days(spark: SparkSession, plants: DataFrame, staging: str, output: str,
                   days: list[dt.date]) -> None:
    """Summarise the given days from their staging folders into ``output/day=<d>``."""
    if not days:
        return
    rows = f"{staging}/rows"
    staged = (spark.read.option("basePath", rows)
              .parquet(*[f"{rows}/day={d.isoformat()}" for d in days])
              .drop("day", BATCH_ID))
    (daily_summary(staged, plants)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("day").parquet(output))


def start_daily_summary(readings: DataFrame, plants: DataFrame, staging: str, output: str,
                        checkpoint: str, *, delay: dt.timedelta = dt.timedelta(hours=1),
                        trigger_now: bool = True, every: str = "1 minute"):
    """Run the closed-day summary stream; summaries land in ``output`` partitioned by day."""
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous_high, open_days = _previous_progress(spark, staging, batch_id)
        batch_high, batch_days = _stage(batch, staging, batch_id, dt.datetime.now(dt.UTC).date())
        high, still_open, closed = advance(previous_high, open_days, batch_high, batch_days, delay)
        summarise_days(spark, plants, staging, output, closed)
        record = spark.createDataFrame([(high, still_open)], PROGRESS_SCHEMA)
        write_batch_partition(record, f"{staging}/progress", batch_id)

    writer = readings.writeStream.foreachBatch(process)
    if not trigger_now:
        writer = writer.trigger(processingTime=every)
    return run_available(writer, checkpoint, trigger_now)


def summaries(spark: SparkSession, output: str) -> DataFrame:
    """The summaries emitted so far, in the daily summary's columns; empty before any day closes."""
    if not path_exists(spark, output):
        empty = StructType([StructField("day", DateType()), *schemas.SUMMARY.fields])
        return spark.createDataFrame([], empty)
    return spark.read.parquet(output).select(
        "day", "plant_id", "common_name", "scientific_name", "avg_temperature", "avg_moisture",
        "temperature_outliers", "moisture_outliers")
