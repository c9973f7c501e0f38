"""The ingest job: landed API payloads into new dimension members and fact rows.

One run of the job, for one batch of landed payloads:

1. quarantine the rejected payloads with their reason;
2. keep the hits of each poll run up to its scan cutoff, skipping payload rows
   an earlier batch already handled, flatten them and materialise the flat
   batch once (several outputs depend on it);
3. insert new countries, locations, plants and botanists, in that order,
   each step seeing the earlier inserts;
4. resolve botanist ids, parse times and add the batch's readings to the fact
   table with new ids; nothing that is stored already is read or written;
5. record the payload rows handled and report the rows added per table.  A
   batch with that record is complete, and running it again adds nothing.

The flat batch and the staged new members live under a fresh run folder on
the shared folder, so a lost executor only recomputes tasks, never changes ids.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sapwood import schemas
from sapwood.operators import dimensions as dims
from sapwood.operators import payloads as pl
from sapwood.plans.payloads import NEW_MEMBERS_SQL, count_rows, read_payloads
from sapwood.session import new_run_dir
from sapwood.sources import facts, store
from sapwood.sources.files import exists
from sapwood.sources.tables import read_table

LOADED_SCHEMA = StructType([schemas.PAYLOADS["run_at"], StructField("payload", LongType())])


@dataclass
class IngestReport:
    """What one ingest run added: rows per table, and the readings themselves."""

    batch: str
    readings: DataFrame
    rows_added: dict[str, int] = field(default_factory=dict)
    quarantined: int = 0


def _stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once under the run folder and read it back, fixing its values."""
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def batch_id_for(payloads: DataFrame) -> str:
    """A batch id that is the same every time the same payload rows are ingested."""
    digest = payloads.agg(
        F.coalesce(F.sum(F.pmod(F.xxhash64("run_at", "requested_id", "fetched_at", "body"),
                                F.lit(2_147_483_647))).cast("string"), F.lit("0")).alias("h"),
        F.count(F.lit(1)).alias("n")).first()
    return hashlib.sha1(f"{digest['h']}:{digest['n']}".encode()).hexdigest()[:16]


def within_runs(payloads: DataFrame) -> Column:
    """Whether ``run_at`` lies between the first and last run of ``payloads``, or is null.

    The bounds are constants, so a scan of stored rows can skip the files of other runs.
    """
    run_at, kind = F.col("run_at"), payloads.schema["run_at"].dataType
    first, last = payloads.agg(F.min(run_at).cast("string"), F.max(run_at).cast("string")).first()
    return run_at.isNull() | run_at.between(F.lit(first).cast(kind), F.lit(last).cast(kind))


def sync_new_members(flat: DataFrame, root: str, run_dir: str) -> dict[str, DataFrame]:
    """Stage and insert the batch's new dimension members; return the staged rows per table."""
    countries, locations, plants, botanists = (read_table(flat.sparkSession, root, name) for name in store.DIMENSIONS)
    added: dict[str, DataFrame] = {}
    added["countries"] = _stage(dims.new_countries(flat, countries), f"{run_dir}/new/countries")
    added["locations"] = _stage(dims.new_locations(flat, locations, countries, added["countries"]),
                                f"{run_dir}/new/locations")
    added["plants"] = _stage(dims.new_plants(flat, plants, locations, added["locations"]),
                             f"{run_dir}/new/plants")
    added["botanists"] = _stage(dims.new_botanists(flat, botanists), f"{run_dir}/new/botanists")
    for name in store.DIMENSIONS:
        store.append_rows(added[name], root, name)
    return added


def ingest(spark: SparkSession, root: str, payloads: DataFrame, *, batch: str | None = None,
           start_id: int = pl.START_ID, misses: int = pl.MISS_LIMIT) -> IngestReport:
    """Load one batch of landed payloads into the store at ``root``."""
    batch = batch or batch_id_for(payloads)
    if exists(spark, f"{store.table_dir(root, 'ingested_payloads')}/{store.BATCH}={batch}"):
        return IngestReport(batch, spark.createDataFrame([], schemas.READINGS),
                            dict.fromkeys((*store.DIMENSIONS, "readings"), 0))
    run_dir = new_run_dir(spark, f"ingest-{batch}")
    loaded = (store.read_batches(spark, root, "ingested_payloads", LOADED_SCHEMA)
              .filter(within_runs(payloads)).select("run_at", "payload"))

    def not_loaded(rows: DataFrame) -> DataFrame:
        named = rows.withColumn("payload", F.xxhash64("run_at", "requested_id", "fetched_at", "body"))
        return named.join(loaded, ["run_at", "payload"], "left_anti")

    rejected = _stage(not_loaded(pl.rejected_payloads(payloads)), f"{run_dir}/rejected")
    store.write_batch(rejected.drop("payload"), root, "quarantine", batch)
    hits = _stage(not_loaded(pl.scanned_hits(payloads, start_id, misses)), f"{run_dir}/hits")
    flat = _stage(pl.flatten_payloads(hits), f"{run_dir}/flat")

    added = sync_new_members(flat, root, run_dir)
    resolved = dims.resolve_botanists(pl.with_parsed_times(flat), read_table(spark, root, "botanists"))
    readings = facts.append(spark, root, resolved, batch)
    done = hits.select("run_at", "payload").union(rejected.select("run_at", "payload"))
    store.write_batch(done, root, "ingested_payloads", batch)

    report = IngestReport(batch, readings, {name: added[name].count() for name in store.DIMENSIONS}, rejected.count())
    report.rows_added["readings"] = readings.count()
    return report


def working_store(spark: SparkSession, source_root: str, with_readings: bool = True) -> str:
    """A new store on top of the tables under ``source_root``, without an archive."""
    root = new_run_dir(spark, "store")
    store.create_store(spark, source_root, root, with_archive=False, with_readings=with_readings)
    return root


def ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed payloads under ``root`` into a store on top of its tables.

    Returns the fact rows the run appended.
    """
    return ingest(spark, working_store(spark, root), read_payloads(spark, root)).readings


def sync_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Insert the scanned hits' new dimension members into a store on top of its tables.

    Returns one row per dimension with the number of rows it gained.
    """
    work = working_store(spark, root, with_readings=False)
    run_dir = new_run_dir(spark, "sync")
    flat = _stage(pl.flatten_payloads(pl.scanned_hits(read_payloads(spark, root))), f"{run_dir}/flat")
    added = sync_new_members(flat, work, run_dir)
    parts = [count_rows(added[name], name) for name in store.DIMENSIONS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


SYNC_DIMENSIONS_SQL = NEW_MEMBERS_SQL + """
SELECT 'countries' AS dimension, CAST(count(*) AS BIGINT) AS rows_added FROM nc
UNION ALL SELECT 'locations', CAST(count(*) AS BIGINT) FROM nl
UNION ALL SELECT 'plants', CAST(count(*) AS BIGINT) FROM np
UNION ALL SELECT 'botanists', CAST(count(*) AS BIGINT) FROM nb
"""

RESOLVED_SQL = NEW_MEMBERS_SQL + """,
every_botanist AS (
    SELECT botanist_id, botanist_name FROM botanists
    UNION ALL SELECT botanist_id, botanist_name FROM nb
),
names AS (SELECT botanist_name, min(botanist_id) AS botanist_id FROM every_botanist GROUP BY botanist_name),
resolved AS (
    SELECT s.*, n.botanist_id FROM scanned s
    JOIN names n ON s.botanist_name IS NOT DISTINCT FROM n.botanist_name
    WHERE s.plant_id IS NOT NULL
)
"""

# Any new and unused ids will do, so they are not part of the result.
INGEST_JOB_SQL = RESOLVED_SQL + """
SELECT plant_id, recording_ts AS recording_taken, moisture, temperature,
       watered_ts AS last_watered, botanist_id
FROM resolved
"""
