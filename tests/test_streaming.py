"""Streams resume from their checkpoints, never repeat work, and agree with the batch forms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sapwood import schemas
from sapwood.operators import summary as batch_summary
from sapwood.operators.live import latest_rows
from sapwood.plans.payloads import read_payloads
from sapwood.plans.ingest import ingest
from sapwood.session import new_run_dir
from sapwood.sources import facts, store
from sapwood.sources.tables import read_table
from sapwood.streaming import ingest as stream_ingest
from sapwood.streaming import status, summary
from sapwood.streaming.sinks import current_view, keyed_state_writer


def test_latest_status_survives_a_restart(spark, tiny):
    run = new_run_dir(spark, "test-latest")
    readings = read_table(spark, tiny, "readings")
    plants = read_table(spark, tiny, "plants")
    first, second = readings.filter(F.col("id") % 2 == 0), readings.filter(F.col("id") % 2 == 1)
    first.write.parquet(f"{run}/landing/a")
    stream = spark.readStream.schema(schemas.READINGS).parquet(f"{run}/landing/*")
    status.start_latest_status(stream, plants, f"{run}/state", f"{run}/checkpoint")
    second.write.parquet(f"{run}/landing/b")
    stream = spark.readStream.schema(schemas.READINGS).parquet(f"{run}/landing/*")
    status.start_latest_status(stream, plants, f"{run}/state", f"{run}/checkpoint")
    status.start_latest_status(stream, plants, f"{run}/state", f"{run}/checkpoint")
    got = {(r.plant_id, r.id) for r in status.latest_status(spark, f"{run}/state").collect()}
    newest = latest_rows(readings, plants).groupBy("plant_id").agg(F.max("id").alias("id"))
    assert got == {(r.plant_id, r.id) for r in newest.collect()}


def test_day_statistics_are_exact_except_the_plant_estimate(spark, tiny):
    run = new_run_dir(spark, "test-stats")
    stream = spark.readStream.schema(schemas.READINGS).option("pathGlobFilter", "readings.parquet") \
        .parquet(tiny)
    status.start_day_statistics(stream, f"{run}/state", f"{run}/checkpoint")
    got = {r.day: r for r in status.day_statistics(spark, f"{run}/state").collect()}
    readings = read_table(spark, tiny, "readings").filter(F.col("recording_taken").isNotNull())
    exact = readings.groupBy(F.to_date("recording_taken").alias("day")).agg(
        F.count_distinct("plant_id").alias("plants"), F.count(F.lit(1)).alias("rows")).collect()
    assert len(got) == len(exact)
    for row in exact:
        assert got[row.day].total_readings == row.rows
        assert abs(got[row.day].total_plants - row.plants) <= max(1, 0.05 * row.plants)


def test_daily_summary_stream_matches_batch_on_closed_days(spark, tiny):
    run = new_run_dir(spark, "test-summary")
    readings = read_table(spark, tiny, "readings")
    plants = read_table(spark, tiny, "plants")
    stream = spark.readStream.schema(schemas.READINGS).option("pathGlobFilter", "readings.parquet") \
        .parquet(tiny)
    summary.start_daily_summary(stream, plants, f"{run}/staging", f"{run}/output",
                                f"{run}/checkpoint", delay=dt.timedelta(hours=1))
    streamed = summary.summaries(spark, f"{run}/output")
    days = [r.day for r in streamed.select("day").distinct().collect()]
    assert days
    batch = batch_summary.daily_summary(readings, plants).filter(F.col("day").isin(days))
    assert sorted(streamed.collect()) == sorted(batch.select(*streamed.columns).collect())
    newest = readings.agg(F.max(F.to_date("recording_taken"))).first()[0]
    assert newest not in days


def test_keyed_state_snapshots_replace_changed_keys_and_survive_a_replay(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    schema = StructType([StructField("k", LongType()), StructField("v", StringType())])
    sink = new_run_dir(spark, "test-keyed-sink")
    write = keyed_state_writer(sink, ["k"], schema)
    assert current_view(spark, sink, schema).count() == 0
    write(spark.createDataFrame([(1, "a"), (2, "b")], schema), 0)
    write(spark.createDataFrame([(2, "b2"), (3, "c"), (None, "n")], schema), 1)
    write(spark.createDataFrame([(None, "n2"), (1, "a2")], schema), 2)
    # A replay of the last batch writes the same snapshot again.
    write(spark.createDataFrame([(None, "n2"), (1, "a2")], schema), 2)
    got = sorted(current_view(spark, sink, schema).collect(), key=lambda r: (r.k is None, r.k))
    assert [(r.k, r.v) for r in got] == [(1, "a2"), (2, "b2"), (3, "c"), (None, "n2")]


def test_watermark_closes_days_in_order_and_late_days_again():
    hour = dt.timedelta(hours=1)
    d1, d2, d3 = dt.date(2026, 2, 1), dt.date(2026, 2, 2), dt.date(2026, 2, 3)
    # First batch: readings of d1 and d2 up to 00:30 on d2; nothing has closed.
    high, still_open, closed = summary.advance(None, [], dt.datetime(2026, 2, 2, 0, 30),
                                               [d1, d2], hour)
    assert (still_open, closed) == ([d1, d2], [])
    # Second batch reaches 01:30 on d2: d1 closes, d2 stays open.
    high, still_open, closed = summary.advance(high, still_open, dt.datetime(2026, 2, 2, 1, 30),
                                               [d2], hour)
    assert (high, still_open, closed) == (dt.datetime(2026, 2, 2, 1, 30), [d2], [d1])
    # A batch of late d1 rows has that day summarised again; the mark stays.
    high, still_open, closed = summary.advance(high, still_open, dt.datetime(2026, 2, 1, 9),
                                               [d1], hour)
    assert (high, still_open, closed) == (dt.datetime(2026, 2, 2, 1, 30), [d2], [d1])
    # A batch that jumps two days ahead closes d2 and the new d3 at once.
    high, still_open, closed = summary.advance(high, still_open, dt.datetime(2026, 2, 4, 2),
                                               [d3], hour)
    assert (still_open, closed) == ([], [d2, d3])
    # An empty batch changes nothing.
    assert summary.advance(high, still_open, None, [], hour) == (high, [], [])


def test_wrong_clocks_and_late_readings_lose_no_day(spark):
    """Small daily batches, one clock years ahead, and a first-day reading that lands last."""
    run, start = new_run_dir(spark, "test-clocks"), dt.datetime(2026, 3, 1, 9)
    plants = spark.createDataFrame([(p, "S", "C", None) for p in range(50)], schemas.PLANTS)
    rows = [[(100 * d + p, p, start + dt.timedelta(days=d), 40.0, 20.0 + p % 3, None, 1) for p in range(50)]
            for d in range(4)]
    rows[0][7] = (7, 7, dt.datetime(2030, 1, 1), 40.0, 20.0, None, 1)
    rows[3].append((999, 7, start, 41.0, 21.0, None, 1))
    for d, batch in enumerate(rows):
        spark.createDataFrame(batch, schemas.READINGS).write.parquet(f"{run}/landing/{d}")
        stream = spark.readStream.schema(schemas.READINGS).parquet(f"{run}/landing/*")
        summary.start_daily_summary(stream, plants, f"{run}/staging", f"{run}/output", f"{run}/checkpoint")
    streamed = summary.summaries(spark, f"{run}/output")
    closed = [dt.date(2026, 3, d) for d in (1, 2, 3)]
    every = spark.createDataFrame([r for batch in rows for r in batch], schemas.READINGS)
    batch = batch_summary.daily_summary(every, plants).filter(F.col("day").isin(closed))
    assert sorted(streamed.collect()) == sorted(batch.select(*streamed.columns).collect())


def test_retired_plants_do_not_hold_days_open(spark, monkeypatch):
    """Six of ten plants fall silent after the first day; later days still close."""
    run, start = new_run_dir(spark, "test-retired"), dt.datetime(2026, 3, 1, 9)
    monkeypatch.setattr(summary, "SILENT_DAYS", 2)
    highs = []
    for d in range(4):
        rows = [(10 * d + p, p, start + dt.timedelta(days=d), 40.0, 20.0, None, 1) for p in range(4 if d else 10)]
        # The second batch of a day does not count as another day of silence.
        for part in (0, 1):
            batch = spark.createDataFrame(rows[part::2], schemas.READINGS)
            highs.append(summary._stage(batch, f"{run}/staging", 2 * d + part, dt.date(2026, 3, 2 + d))[0])
    assert highs == [start] * 4 + [start + dt.timedelta(days=n) for n in (1, 2, 2, 3)]


def test_daily_summary_stream_resumes_from_its_progress(spark, tiny):
    run = new_run_dir(spark, "test-summary-restart")
    readings = read_table(spark, tiny, "readings")
    plants = read_table(spark, tiny, "plants")
    days = sorted(r.day for r in readings.select(F.to_date("recording_taken").alias("day"))
                  .dropna().distinct().collect())
    middle = days[len(days) // 2]
    readings.filter(F.to_date("recording_taken") < middle).write.parquet(f"{run}/landing/a")
    stream = spark.readStream.schema(schemas.READINGS).parquet(f"{run}/landing/*")
    summary.start_daily_summary(stream, plants, f"{run}/staging", f"{run}/output",
                                f"{run}/checkpoint")
    first = {r.day for r in summary.summaries(spark, f"{run}/output").select("day").distinct().collect()}
    readings.filter(~(F.to_date("recording_taken") < middle)).write.parquet(f"{run}/landing/b")
    stream = spark.readStream.schema(schemas.READINGS).parquet(f"{run}/landing/*")
    summary.start_daily_summary(stream, plants, f"{run}/staging", f"{run}/output",
                                f"{run}/checkpoint")
    streamed = summary.summaries(spark, f"{run}/output")
    both = {r.day for r in streamed.select("day").distinct().collect()}
    assert first and first < both and days[-1] not in both
    batch = batch_summary.daily_summary(readings, plants).filter(F.col("day").isin(sorted(both)))
    assert sorted(streamed.collect()) == sorted(batch.select(*streamed.columns).collect())


def test_stream_ingest_skips_replays_and_runs_landed_twice(spark, tiny):
    root = new_run_dir(spark, "test-stream-store")
    store.create_store(spark, tiny, root, with_archive=False)
    run = new_run_dir(spark, "test-stream-ingest")
    payloads = read_payloads(spark, tiny)
    runs = sorted(r.run_at for r in payloads.select("run_at").distinct().collect())
    half = runs[len(runs) // 2]
    payloads.filter(F.col("run_at") < half).write.parquet(f"{run}/landing/a")
    source = f"{run}/landing/*"
    stream = spark.readStream.schema(schemas.PAYLOADS).parquet(source)
    stream_ingest.start_stream_ingest(stream, root, f"{run}/landed", f"{run}/checkpoint")
    payloads.filter(F.col("run_at") >= half).write.parquet(f"{run}/landing/b")
    payloads.filter(F.col("run_at") < half).write.parquet(f"{run}/landing/c")
    stream = spark.readStream.schema(schemas.PAYLOADS).parquet(source)
    stream_ingest.start_stream_ingest(stream, root, f"{run}/landed", f"{run}/checkpoint")
    assert_streamed_like_one_batch(spark, tiny, root, payloads)


def test_stream_ingest_completes_a_run_that_lands_in_pieces_around_a_later_one(spark, tiny):
    root = new_run_dir(spark, "test-stream-store")
    store.create_store(spark, tiny, root, with_archive=False)
    run = new_run_dir(spark, "test-stream-ingest")
    payloads = read_payloads(spark, tiny)
    first = payloads.agg(F.min("run_at")).scalar()
    pieces = [(F.col("run_at") == first) & (F.col("requested_id") % 3 == 0), F.col("run_at") != first,
              (F.col("run_at") == first) & (F.col("requested_id") % 3 != 0)]
    for i, piece in enumerate(pieces):
        payloads.filter(piece).write.parquet(f"{run}/landing/{i}")
        stream = spark.readStream.schema(schemas.PAYLOADS).parquet(f"{run}/landing/*")
        stream_ingest.start_stream_ingest(stream, root, f"{run}/landed", f"{run}/checkpoint")
    assert_streamed_like_one_batch(spark, tiny, root, payloads)


def assert_streamed_like_one_batch(spark, tiny, root, payloads):
    """The streamed store gained the readings and quarantined rows of one ingest of all payloads."""
    batch_root = new_run_dir(spark, "test-batch-store")
    store.create_store(spark, tiny, batch_root, with_archive=False)
    report = ingest(spark, batch_root, payloads)
    botanists = {at: read_table(spark, at, "botanists").select("botanist_id", "botanist_name")
                 for at in (root, batch_root)}
    streamed = facts.frame(spark, [part for part in facts.current(spark, root).parts if part.batch != "initial"])
    got, expected = (rows.join(botanists[at], "botanist_id").drop("id", "botanist_id").collect()
                     for rows, at in ((streamed, root), (report.readings, batch_root)))
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    ids = read_table(spark, root, "readings").select("id")
    assert ids.distinct().count() == ids.count()
    assert spark.read.parquet(store.table_dir(root, "quarantine")).count() == report.quarantined
