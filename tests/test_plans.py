"""Plan shape: filters reach the Parquet scan, columns are pruned, no Python runs per row."""

from __future__ import annotations

import datetime as dt

import pytest

from sapwood.operators import live
from sapwood.plans import cleaning, history, live as live_plans, payloads, quality
from sapwood.sources.tables import read_table


def plan_text(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_day_filter_is_pushed_to_the_scan(spark, sf001):
    df = live.readings_on(read_table(spark, sf001, "readings"), dt.date(2026, 3, 4))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(recording_taken), GreaterThanOrEqual(recording_taken" in text


def test_summary_reads_only_the_columns_it_needs(spark, sf001):
    text = plan_text(cleaning.daily_summary(spark, sf001))
    assert "last_watered" not in text and "botanist_id" not in text


@pytest.mark.parametrize("query", [
    cleaning.daily_summary, cleaning.iqr_fences, live_plans.latest_readings, live_plans.rank_by_measure,
    history.moisture_trends, quality.constraint_audit, payloads.flatten_payloads,
    payloads.scan_until_misses, payloads.new_plants,
])
def test_no_python_in_the_plan(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_archive_day_prunes_by_partition_text(spark, sf001):
    text = plan_text(history.archive_day(spark, sf001))
    assert "EqualTo(partition_0,2026)" in text and "EqualTo(partition_2,01)" in text
