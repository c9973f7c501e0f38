"""The ingest, dimension sync and archive jobs against a writable copy of the test store."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from sapwood import schemas
from sapwood.operators.summary import daily_summary
from sapwood.plans import archive as archive_plan
from sapwood.plans import ingest as ingest_plan
from sapwood.plans.payloads import read_payloads
from sapwood.session import new_run_dir
from sapwood.sources import facts, store
from sapwood.sources.files import child_names
from sapwood.sources.tables import read_table

AS_OF = dt.date(2026, 3, 5)


@pytest.fixture()
def work_store(spark, tiny):
    root = new_run_dir(spark, "test-store")
    store.create_store(spark, tiny, root)
    return root


def test_second_ingest_of_the_same_payloads_adds_nothing(spark, tiny, work_store):
    payloads = read_payloads(spark, tiny)
    first = ingest_plan.ingest(spark, work_store, payloads)
    assert first.rows_added["readings"] > 0
    before = {n: read_table(spark, work_store, n).count() for n in (*store.DIMENSIONS, "readings")}
    again = ingest_plan.ingest(spark, work_store, payloads)
    assert again.batch == first.batch
    after = {n: read_table(spark, work_store, n).count() for n in (*store.DIMENSIONS, "readings")}
    assert after == before
    assert sum(again.rows_added[n] for n in store.DIMENSIONS) == 0


def test_runs_already_loaded_by_another_batch_are_skipped(spark, tiny, work_store):
    payloads = read_payloads(spark, tiny)
    ingest_plan.ingest(spark, work_store, payloads, batch="first")
    readings = read_table(spark, work_store, "readings").count()
    report = ingest_plan.ingest(spark, work_store, payloads, batch="second")
    assert report.rows_added["readings"] == 0
    assert read_table(spark, work_store, "readings").count() == readings


def test_ingest_ids_are_unique_and_above_the_stored_maximum(spark, tiny, work_store):
    stored_max = read_table(spark, tiny, "readings").agg(F.max("id")).first()[0]
    report = ingest_plan.ingest(spark, work_store, read_payloads(spark, tiny))
    added = report.readings
    assert added.filter(F.col("id") <= stored_max).count() == 0
    assert added.select("id").distinct().count() == added.count()
    all_ids = read_table(spark, work_store, "readings")
    assert all_ids.select("id").distinct().count() == all_ids.count()


def test_rejected_payloads_are_quarantined_with_reason(spark, tiny, work_store):
    ingest_plan.ingest(spark, work_store, read_payloads(spark, tiny), batch="b1")
    quarantine = spark.read.parquet(store.table_dir(work_store, "quarantine"))
    assert quarantine.filter(F.col("status") == "ok").count() == 0
    errors = quarantine.filter(F.col("status") == "error")
    assert errors.count() > 0 and errors.filter(F.col("reason").isNull()).count() < errors.count()


def test_null_country_is_one_member_and_is_not_added_twice(spark, tiny, work_store):
    flat_root = new_run_dir(spark, "test-sync")
    from sapwood.operators import payloads as pl
    flat = pl.flatten_payloads(pl.scanned_hits(read_payloads(spark, tiny)))
    flat.write.parquet(f"{flat_root}/flat")
    flat = spark.read.parquet(f"{flat_root}/flat")
    ingest_plan.sync_new_members(flat, work_store, f"{flat_root}/one")
    counts = {n: read_table(spark, work_store, n).count() for n in store.DIMENSIONS}
    added = ingest_plan.sync_new_members(flat, work_store, f"{flat_root}/two")
    assert {n: added[n].count() for n in store.DIMENSIONS} == {n: 0 for n in store.DIMENSIONS}
    assert {n: read_table(spark, work_store, n).count() for n in store.DIMENSIONS} == counts
    countries = read_table(spark, work_store, "countries")
    assert countries.filter(F.col("country").isNull()).count() <= 1


def held(spark, root):
    return read_table(spark, root, "readings")


def test_archive_writes_open_days_then_purges_exactly_them(spark, tiny, work_store):
    before = read_table(spark, tiny, "readings")
    report = archive_plan.archive(spark, work_store, AS_OF)
    kept = held(spark, work_store)
    assert report.days and kept.count() + report.readings_deleted == before.count()
    days = {dt.date.fromisoformat(d) for d in report.days}
    assert kept.filter(F.to_date("recording_taken").isin(list(days))).count() == 0
    for rest in (F.col("recording_taken").isNull(), F.col("recording_taken") >= F.lit("2026-03-05").cast("timestamp_ntz")):
        assert kept.filter(rest).count() == before.filter(rest).count()
    for location in report.locations:
        assert spark.read.option("header", "true").csv(location).count() > 0

    again = archive_plan.archive(spark, work_store, AS_OF)
    assert again.days == [] and again.readings_deleted == 0
    assert held(spark, work_store).count() == kept.count()


def test_readings_that_land_during_the_archive_job_are_kept(spark, work_store, monkeypatch):
    late = held(spark, work_store).filter("recording_taken < '2026-03-05'").limit(3)
    write = archive_plan.write_archive

    def write_while_readings_land(*args, **kwargs):
        write(*args, **kwargs)
        facts.append(spark, work_store, late, "late")

    monkeypatch.setattr(archive_plan, "write_archive", write_while_readings_land)
    archive_plan.archive(spark, work_store, AS_OF)
    parts = [part for part in facts.current(spark, work_store).parts if part.batch == "late"]
    assert facts.frame(spark, parts).count() == 3


@pytest.mark.parametrize("after_write", [False, True])
def test_next_run_completes_a_purge_that_broke_off(spark, work_store, monkeypatch, after_write):
    before = held(spark, work_store).count()

    def broken(*args, **kwargs):
        raise OSError("storage unavailable")

    with monkeypatch.context() as broke:
        if after_write:
            broke.setattr(facts, "finish_purge", broken)
        else:
            broke.setattr(archive_plan, "write_archive", broken)
        with pytest.raises(OSError):
            archive_plan.archive(spark, work_store, AS_OF)
    assert held(spark, work_store).count() == before
    if after_write:  # the summaries are in the archive and must not be written again
        monkeypatch.setattr(archive_plan, "write_archive", broken)
    report = archive_plan.archive(spark, work_store, AS_OF)
    assert report.days and report.readings_deleted > 0
    assert held(spark, work_store).count() == before - report.readings_deleted


def test_no_id_is_given_twice_across_a_purge(spark, tiny, work_store):
    payloads = read_payloads(spark, tiny)
    middle = payloads.agg(F.expr("percentile_approx(run_at, 0.5)")).first()[0]
    given = [held(spark, work_store).select("id")]
    for part in (F.col("run_at") < middle, F.col("run_at") >= middle):
        given.append(ingest_plan.ingest(spark, work_store, payloads.where(part)).readings.select("id"))
        archive_plan.archive(spark, work_store, dt.date(2026, 3, 7))
    first, second, third = given
    everything = first.union(second).union(third)
    assert second.count() and third.count() and everything.distinct().count() == everything.count()
    assert second.agg(F.min("id")).first()[0] > first.agg(F.max("id")).first()[0]


def test_store_cycle_loses_no_reading(spark, tiny):
    work = ingest_plan.working_store(spark, tiny)
    start, payloads, added, purged = held(spark, work).count(), read_payloads(spark, tiny), 0, 0
    for part, as_of in (("run_at < '2026-03-05'", AS_OF), ("run_at >= '2026-03-05'", dt.date(2026, 3, 6))):
        added += ingest_plan.ingest(spark, work, payloads.where(part)).rows_added["readings"]
        purged += archive_plan.archive(spark, work, as_of).readings_deleted
    assert added and purged and start + added == purged + held(spark, work).count()
    assert archive_plan.archive(spark, work, dt.date(2026, 3, 6)).days == []


def test_ingest_and_purge_write_only_their_own_readings(spark, tiny, work_store):
    ingest_plan.ingest(spark, work_store, read_payloads(spark, tiny))
    archive_plan.archive(spark, work_store, dt.date(2026, 3, 6))
    folders = [name for name in child_names(spark, store.table_dir(work_store, "readings")) if name != "_versions"]
    assert len(folders) == 1  # the ingest's
    adopted, = (part for part in facts.current(spark, work_store).parts if part.batch == "initial")
    assert adopted.path.startswith(tiny) and adopted.dropped


def test_two_writers_of_one_version_both_take_effect(spark, work_store):
    calls = []

    def change(version):
        if not calls:  # another writer is faster than the first attempt
            calls.append(facts.commit(spark, work_store, lambda v: replace(v, next_id=v.next_id + 5)))
        return replace(version, next_id=version.next_id + 7)

    start = facts.current(spark, work_store)
    after = facts.commit(spark, work_store, change)
    assert (after.number, after.next_id) == (start.number + 2, start.next_id + 12)


def test_days_are_read_from_their_own_folders(spark, tiny, work_store):
    report = ingest_plan.ingest(spark, work_store, read_payloads(spark, tiny))
    parts = [part for part in facts.current(spark, work_store).parts if part.batch == report.batch]
    day = max(part.day for part in parts if part.day != facts.NO_DAY)
    rows = facts.frame(spark, parts, [day])
    assert rows.count() == report.readings.where(F.to_date("recording_taken") == day).count() > 0
    assert all(f"day={day}" in file for file in rows.inputFiles())


def test_backfill_replaces_whole_days_or_nothing(spark, tiny, workdir):
    """A made-up archive of three days; readings are retained for the first two."""
    rows = [(p, "Fern", "", 20.0, 40.0, 0, 0, "2026", "02", day) for p in (1, 2) for day in ("20", "21", "22")]
    archive_root, old = f"{workdir}/daily_summaries", spark.createDataFrame(rows, schemas.ARCHIVE)
    archive_plan.write_archive(old, archive_root)
    plants = spark.createDataFrame([(1, "", "Fern", None)], schemas.PLANTS)
    taken = [dt.datetime(2026, 2, day, hour) for day in (19, 20) for hour in range(5)]
    readings = spark.createDataFrame([(i, 1, at, 50.0 + i % 2, 90.0 if at.hour == 4 else 20.0 + at.hour, None, 1)
                                      for i, at in enumerate(taken)], schemas.READINGS)
    days = (dt.date(2026, 2, 19), dt.date(2026, 2, 21))

    def failing(kept, plants):
        return daily_summary(kept, plants).withColumn("avg_moisture", F.raise_error(F.lit("broken rule")).cast("double"))

    def stored():
        return sorted(tuple(r)[0:1] + tuple(r)[3:] for r in archive_plan.read_archive(spark, archive_root).collect())

    before = stored()
    with pytest.raises(Exception, match="broken rule"):
        archive_plan.backfill(spark, readings, plants, archive_root, *days, rule=failing)
    assert stored() == before
    for _ in range(2):
        report = archive_plan.backfill(spark, readings, plants, archive_root, *days)
        kept = [row for row in before if row[-1] != "20"]
        assert stored() == sorted([*kept, *[(1, 21.5, 50.5, 1, 0, "2026", "02", day) for day in ("19", "20")]])
    assert (report.replaced, report.added) == (["2026-02-19", "2026-02-20"], [])
    archive_plan.backfill(spark, readings, plants, archive_root, *days, rule=partial(daily_summary, factor=1e9))
    assert [row[1] for row in stored() if row[-1] in ("19", "20")] == [35.2, 35.2]
