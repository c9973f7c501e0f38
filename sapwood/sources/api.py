"""Poll the plant sensor API from the executors.

One poll run asks the API for every plant id of a range.  The ids are a
Spark range spread over ``partitions`` tasks; each task calls the API for its
ids through a ``transport`` (a function from plant id to response text, so
any HTTP client, or a recorded fixture, can be plugged in) and yields
landed-payload rows ``(run_at, requested_id, fetched_at, body)``.

A transport error is retried ``retries`` times; if it persists, the row
carries an ``error`` body, so the id counts as a miss for the scan and the
payload is quarantined instead of aborting the run.  The rows should be
written once (landed) before any further use, so a recomputation never calls
the API again.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from sapwood import schemas
from sapwood.operators.payloads import scan_until_misses
from sapwood.session import new_run_dir

Transport = Callable[[int], str]


def _call(transport: Transport, plant_id: int, retries: int, backoff: float) -> str:
    for attempt in range(retries + 1):
        try:
            return transport(plant_id)
        except Exception as error:  # any client failure becomes a miss after the retries
            if attempt == retries:
                return json.dumps({"error": f"transport failed: {type(error).__name__}"})
            time.sleep(backoff * (2 ** attempt))
    return json.dumps({"error": "transport failed"})


def poll(spark: SparkSession, transport: Transport, first_id: int, last_id: int,
         run_at: dt.datetime, *, partitions: int = 8, retries: int = 2,
         backoff: float = 0.5) -> DataFrame:
    """Landed-payload rows of one poll run over ids ``first_id..last_id``."""
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies, fetched = [], []
            for plant_id in batch["requested_id"].tolist():
                bodies.append(_call(transport, int(plant_id), retries, backoff))
                fetched.append(pd.Timestamp.now(tz="UTC"))
            yield pd.DataFrame({
                "run_at": batch["run_at"], "requested_id": batch["requested_id"],
                "fetched_at": pd.Series(fetched, index=batch.index, dtype="datetime64[us, UTC]"),
                "body": bodies,
            })

    ids = (spark.range(first_id, last_id + 1, numPartitions=partitions)
           .select(F.lit(run_at).cast("timestamp").alias("run_at"), F.col("id").alias("requested_id")))
    return ids.mapInPandas(fetch, schemas.PAYLOADS)


def poll_waves(spark: SparkSession, answers: Callable[[int, int], DataFrame], *,
               first_id: int = 1, misses: int = 50, wave: int = 200) -> DataFrame:
    """Landed-payload rows of one poll run whose highest plant id is not known.

    ``answers(first, last)`` gives the landed-payload rows of a range of ids, all with one
    ``run_at``; an id without a row counts as a miss.  Ids are asked upward, each once, in waves that
    double in size, and each wave is landed before it is looked at.  The run ends with the last of
    ``misses`` misses in a row, and answers beyond it are left out.
    """
    landed, begin = [], first_id
    while True:
        landed.append(new_run_dir(spark, "poll"))
        answers(begin, begin + wave - 1).write.parquet(landed[-1])
        begin, wave = begin + wave, 2 * wave
        asked = spark.read.schema(schemas.PAYLOADS).parquet(*landed)
        last_hit = scan_until_misses(asked, first_id, misses).agg(F.max("requested_id")).first()[0] or first_id - 1
        if begin - 1 - last_hit >= misses:
            return asked.where(F.col("requested_id") <= last_hit + misses)


def poll_until_misses(spark: SparkSession, transport: Transport, run_at: dt.datetime, *,
                      first_id: int = 1, misses: int = 50, wave: int = 200, **options) -> DataFrame:
    """:func:`poll_waves` over a transport; ``options`` are those of :func:`poll`."""
    return poll_waves(spark, lambda first, last: poll(spark, transport, first, last, run_at, **options),
                      first_id=first_id, misses=misses, wave=wave)


class PlantApi(DataSource):
    """Responses of a plant API as a table: ``spark.read.format("plant_api")``, once registered.

    Options: ``url`` with ``{id}`` in place of the plant id, ``run_at`` (ISO time with a zone),
    ``first_id`` and ``last_id`` (both asked), ``partitions`` (8) and ``timeout`` in seconds (10).
    """

    @classmethod
    def name(cls) -> str:
        return "plant_api"

    def schema(self):
        return schemas.PAYLOADS

    def reader(self, schema) -> PlantApiReader:
        return PlantApiReader(self.options)


class PlantApiReader(DataSourceReader):
    """Asks a range of ids, one slice of it in each task."""

    def __init__(self, options):
        self.url, self.run_at = options["url"], dt.datetime.fromisoformat(options["run_at"])
        self.ids = range(int(options["first_id"]), int(options["last_id"]) + 1)
        self.slices, self.timeout = int(options.get("partitions", 8)), float(options.get("timeout", 10))

    def partitions(self) -> list[InputPartition]:
        step = max(1, -(-len(self.ids) // self.slices))
        return [InputPartition(self.ids[i: i + step]) for i in range(0, len(self.ids), step)]

    def _get(self, plant_id: int) -> str:
        try:
            with urllib.request.urlopen(self.url.replace("{id}", str(plant_id)), timeout=self.timeout) as answer:
                return answer.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as answer:  # an error body is an answer too
            return answer.read().decode("utf-8", "replace")

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for plant_id in partition.value:
            body = _call(self._get, plant_id, retries=2, backoff=0.5)
            yield self.run_at, plant_id, dt.datetime.now(dt.timezone.utc), body
