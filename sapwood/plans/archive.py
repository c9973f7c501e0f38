"""The nightly archive job: summarise closed days, write them, then purge them.

``archive`` works on the store that the ingest fills.  It summarises every day before ``as_of``
that has readings and is not archived yet (days already archived are never rebuilt), writes one
archive partition per day, and only after that write succeeds drops exactly those readings from
the fact table.  Readings with no time, on archived days or on or after ``as_of`` are neither
summarised nor purged, and one that lands while the job runs is kept.

The job notes what it is about to purge before it writes.  A run that finds such a note of a run
that broke off completes it first: it writes the same days again if their summaries had not all
been written, and purges them.  A rerun with the same ``as_of`` finds no open day and writes and
purges nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sapwood import schemas
from sapwood.operators.quality import archived_days
from sapwood.operators.summary import daily_summary
from sapwood.plans.cleaning import DAILY_SUMMARY_SQL
from sapwood.plans.ingest import RESOLVED_SQL, ingest, working_store
from sapwood.plans.payloads import read_payloads
from sapwood.session import new_run_dir
from sapwood.sources import facts, store
from sapwood.sources.archive import partition_location, read_archive, write_archive
from sapwood.sources.tables import read_table

AS_OF = dt.date(2026, 3, 5)

ARCHIVE_COLUMNS = [f.name for f in schemas.ARCHIVE.fields]


Rule = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass
class ArchiveReport:
    """Outcome of one archive run."""

    days: list[str] = field(default_factory=list)
    locations: list[str] = field(default_factory=list)
    readings_deleted: int = 0


def open_days(readings: DataFrame, archive: DataFrame, as_of: dt.date) -> dict[str, int]:
    """Readings of each day before ``as_of`` that has some and no archived rows.

    One entry per calendar day, whatever the size of the fact table.
    """
    days = (readings.where(F.col("recording_taken") < F.lit(as_of.isoformat()).cast("timestamp_ntz"))
            .groupBy(F.to_date("recording_taken").alias("day")).count())
    return {str(row["day"]): row["count"] for row in days.join(archived_days(archive), "day", "left_anti").collect()}


def with_partitions(summary: DataFrame) -> DataFrame:
    """Summary rows with the day as the three zero-padded archive partition columns."""
    return summary.select(
        *[c for c in schemas.SUMMARY.fieldNames()],
        F.date_format("day", "yyyy").alias("partition_0"),
        F.date_format("day", "MM").alias("partition_1"),
        F.date_format("day", "dd").alias("partition_2"),
    )


def _complete(spark: SparkSession, root: str, held: facts.Version, fmt: str, report: ArchiveReport) -> None:
    """Write the summaries of the planned days, unless that is done, and purge their readings."""
    purge, archive_root = held.purge, store.table_dir(root, "daily_summaries")
    if not purge.written:
        readings = facts.frame(spark, [p for p in held.parts if p.path in purge.paths], purge.days)
        write_archive(with_partitions(daily_summary(readings, read_table(spark, root, "plants"))), archive_root, fmt)
        facts.note_written(spark, root)
    facts.finish_purge(spark, root)
    report.days += purge.days
    report.locations += [partition_location(archive_root, d[0:4], d[5:7], d[8:10]) for d in purge.days]
    report.readings_deleted += purge.readings


def archive(spark: SparkSession, root: str, as_of: dt.date, *, fmt: str = "csv") -> ArchiveReport:
    """Run the archive for the store at ``root``; report the days written and the readings deleted."""
    report = ArchiveReport()
    held = facts.current(spark, root)
    if held.purge:
        _complete(spark, root, held, fmt, report)
        held = facts.current(spark, root)
    archived = read_archive(spark, store.table_dir(root, "daily_summaries"))
    days = open_days(facts.frame(spark, held.parts), archived, as_of)
    if days:
        _complete(spark, root, facts.plan_purge(spark, root, held, days, sum(days.values())), fmt, report)
    return report


def _run(spark: SparkSession, root: str, as_of: dt.date) -> tuple[str, ArchiveReport]:
    work = new_run_dir(spark, "store")
    store.create_store(spark, root, work)
    return work, archive(spark, work, as_of)


def archive_job(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Archive a store on top of the tables under ``root``; return the archive rows written."""
    work, report = _run(spark, root, as_of)
    keys = spark.createDataFrame([tuple(day.split("-")) for day in report.days], "partition_0 string, partition_1 string, partition_2 string")
    return (read_archive(spark, store.table_dir(work, "daily_summaries"))
            .join(keys, keys.columns, "left_semi").select(*ARCHIVE_COLUMNS))


def purge_archived(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Archive a store on top of the tables under ``root``; return the readings it keeps."""
    work, _ = _run(spark, root, as_of)
    return facts.read(spark, work)


def store_cycle(spark: SparkSession, root: str, midnight: dt.date = AS_OF) -> DataFrame:
    """Two days of a store without an archive: ingest, archive, ingest the next runs, archive again.

    The payload runs before ``midnight`` (UTC) come in first and the archive runs as of that day;
    the others follow, and it runs as of the next.  All four work on one store.  Returns the archive.
    """
    work = working_store(spark, root)
    payloads, starts = read_payloads(spark, root), F.lit(f"{midnight.isoformat()} 00:00:00+00:00").cast("timestamp")
    ingest(spark, work, payloads.where(F.col("run_at") < starts))
    archive(spark, work, midnight)
    ingest(spark, work, payloads.where(F.col("run_at") >= starts))
    archive(spark, work, midnight + dt.timedelta(days=1))
    return read_archive(spark, store.table_dir(work, "daily_summaries")).select(*ARCHIVE_COLUMNS)


@dataclass
class BackfillReport:
    """Days that a rebuild replaced in the archive, and those it added."""

    replaced: list[str]
    added: list[str]


def backfill(spark: SparkSession, readings: DataFrame, plants: DataFrame, archive_root: str,
             first_day: dt.date, last_day: dt.date, rule: Rule = daily_summary, fmt: str = "csv") -> BackfillReport:
    """Rebuild the archived days from ``first_day`` to ``last_day`` from ``readings``.

    ``rule`` makes daily summaries of readings and plants, for example ``daily_summary`` with
    another ``factor``.  A day that gets rows has its whole partition replaced; all others keep
    theirs.  The new rows are complete before the archive is touched, so a rebuild that fails leaves
    the old ones, and running it again changes nothing.
    """
    end = last_day + dt.timedelta(days=1)
    inside = readings.where((F.col("recording_taken") >= F.lit(first_day.isoformat()).cast("timestamp_ntz"))
                            & (F.col("recording_taken") < F.lit(end.isoformat()).cast("timestamp_ntz")))
    staged = new_run_dir(spark, "rebuilt")
    rule(inside, plants).write.parquet(staged)
    rebuilt = spark.read.parquet(staged)
    days = {row["day"] for row in rebuilt.select("day").distinct().collect()}  # at most the days asked for
    held = {row["day"] for row in archived_days(read_archive(spark, archive_root))
            .where(F.col("day").between(F.lit(first_day), F.lit(last_day))).collect()}
    if days:
        write_archive(with_partitions(rebuilt), archive_root, fmt)
    return BackfillReport(sorted(map(str, days & held)), sorted(map(str, days - held)))


def archive_backfill(spark: SparkSession, root: str, first_day: dt.date = dt.date(2026, 2, 20),
                     last_day: dt.date = dt.date(2026, 2, 28), rule: Rule = daily_summary) -> DataFrame:
    """Rebuild days in a copy of the archive under ``root`` from the retained readings; return all of it."""
    archive_root = f"{new_run_dir(spark, 'archive')}/daily_summaries"
    write_archive(read_archive(spark, f"{root.rstrip('/')}/daily_summaries"), archive_root)
    retained = read_table(spark, root, "retained_readings", schemas.READINGS)
    backfill(spark, retained, read_table(spark, root, "plants"), archive_root, first_day, last_day, rule)
    return read_archive(spark, archive_root).select(*ARCHIVE_COLUMNS).distinct()


_DAYS_SQL = """
WITH archived AS (
    SELECT DISTINCT try_cast(strptime(partition_0 || '-' || partition_1 || '-' || partition_2,
                                      '%Y-%m-%d') AS DATE) AS day FROM daily_summaries
),
open_days AS (
    SELECT DISTINCT CAST(recording_taken AS DATE) AS day FROM readings
    WHERE recording_taken IS NOT NULL AND CAST(recording_taken AS DATE) < DATE '2026-03-05'
      AND CAST(recording_taken AS DATE) NOT IN (SELECT day FROM archived WHERE day IS NOT NULL)
)
"""

PURGE_ARCHIVED_SQL = _DAYS_SQL + """
SELECT * FROM readings
WHERE recording_taken IS NULL OR CAST(recording_taken AS DATE) NOT IN (SELECT day FROM open_days)
"""

ARCHIVE_JOB_SQL = _DAYS_SQL + ", summary AS (" + DAILY_SUMMARY_SQL + """)
SELECT plant_id, common_name, scientific_name, avg_temperature, avg_moisture,
       temperature_outliers, moisture_outliers,
       strftime(day, '%Y') AS partition_0, strftime(day, '%m') AS partition_1,
       strftime(day, '%d') AS partition_2
FROM summary WHERE day IN (SELECT day FROM open_days)
"""

# The summary query reads the readings and plants that each archive run finds.
STORE_CYCLE_SQL = RESOLVED_SQL + """,
arrived AS (
    SELECT 1 AS phase, r.* FROM main.readings r
    UNION ALL
    SELECT CASE WHEN run_at < TIMESTAMPTZ '2026-03-05 00:00:00+00' THEN 1 ELSE 2 END, 0, plant_id,
           recording_ts, moisture, temperature, watered_ts, botanist_id FROM resolved
),
first_days AS (
    SELECT DISTINCT CAST(recording_taken AS DATE) AS day FROM arrived
    WHERE phase = 1 AND recording_taken < TIMESTAMP '2026-03-05'
),
readings AS (
    SELECT * EXCLUDE (phase) FROM arrived
    WHERE recording_taken < TIMESTAMP '2026-03-06'
      AND (phase = 1 OR CAST(recording_taken AS DATE) NOT IN (SELECT day FROM first_days))
),
plants AS (
    SELECT plant_id, scientific_name, common_name FROM main.plants
    UNION ALL SELECT plant_id, scientific_name, common_name FROM np
),
summary AS (""" + DAILY_SUMMARY_SQL + """)
SELECT plant_id, common_name, scientific_name, avg_temperature, avg_moisture,
       temperature_outliers, moisture_outliers,
       strftime(day, '%Y') AS partition_0, strftime(day, '%m') AS partition_1,
       strftime(day, '%d') AS partition_2
FROM summary
"""

ARCHIVE_BACKFILL_SQL = """
WITH readings AS (
    SELECT * FROM retained_readings
    WHERE recording_taken >= TIMESTAMP '2026-02-20' AND recording_taken < TIMESTAMP '2026-03-01'
),
summary AS (""" + DAILY_SUMMARY_SQL + """),
rebuilt AS (
    SELECT plant_id, common_name, scientific_name, avg_temperature, avg_moisture,
           temperature_outliers, moisture_outliers,
           strftime(day, '%Y') AS partition_0, strftime(day, '%m') AS partition_1,
           strftime(day, '%d') AS partition_2
    FROM summary
)
SELECT * FROM rebuilt
UNION
SELECT * FROM daily_summaries d
WHERE NOT EXISTS (SELECT 1 FROM rebuilt r WHERE (r.partition_0, r.partition_1, r.partition_2)
                                                = (d.partition_0, d.partition_1, d.partition_2))
"""
