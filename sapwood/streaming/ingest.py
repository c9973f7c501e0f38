"""The ingest as a stream over payload files as they land.

Each micro-batch of landed payload rows is staged under
``rows/run_day=<day>/batch_id=<n>`` (so a replay replaces, never repeats, it).
All rows landed so far for the runs in the micro-batch then go through
``plans.ingest.ingest``, which skips payload rows that an earlier batch handled.

A run may therefore land in any number of pieces, before or after later runs.
More rows can only carry a run's scan further, never cut it shorter, so what an
earlier piece has loaded stays right, and the last piece completes the run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sapwood import schemas
from sapwood.plans.ingest import ingest, within_runs
from sapwood.streaming.sinks import BATCH_ID, run_available

RUN_DAY = "run_day"


def _stage_rows(batch: DataFrame, rows: str, batch_id: int) -> list[str]:
    """Write a micro-batch's payload rows by day of their run; return these days' folders."""
    day = F.coalesce(F.date_format("run_at", "yyyy-MM-dd"), F.lit("none")).alias(RUN_DAY)
    (batch.select(*schemas.PAYLOADS.fieldNames(), day, F.lit(batch_id).cast("long").alias(BATCH_ID))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(RUN_DAY, BATCH_ID).parquet(rows))
    return [f"{rows}/{RUN_DAY}={r[0]}" for r in batch.select(day).distinct().collect()]


def _landed_runs(batch: DataFrame, rows: str, folders: list[str]) -> DataFrame:
    """Every row landed so far of the runs in a staged micro-batch."""
    landed = (batch.sparkSession.read.schema(schemas.PAYLOADS).option("basePath", rows).parquet(*folders)
              .select(*schemas.PAYLOADS.fieldNames()).filter(within_runs(batch)))
    runs = batch.select(F.col("run_at").alias("_run")).distinct()
    return landed.join(runs, landed["run_at"].eqNullSafe(runs["_run"]), "left_semi")


def start_stream_ingest(payloads: DataFrame, root: str, staging: str, checkpoint: str, *,
                        trigger_now: bool = True, every: str = "1 minute"):
    """Run the streaming ingest of landed payloads into the store at ``root``."""
    rows = f"{staging}/rows"
    stream = hashlib.sha1(checkpoint.encode()).hexdigest()[:8]  # batches of another stream are not this one's

    def process(batch: DataFrame, batch_id: int) -> None:
        folders = _stage_rows(batch, rows, batch_id)
        if folders:
            ingest(batch.sparkSession, root, _landed_runs(batch, rows, folders), batch=f"stream-{stream}-{batch_id}")

    writer = payloads.writeStream.foreachBatch(process)
    if not trigger_now:
        writer = writer.trigger(processingTime=every)
    return run_available(writer, checkpoint, trigger_now)
