"""Every query that has a reference SQL statement matches it, on two table sets.

The SQL (DuckDB dialect) sits beside each query in the library.  Floats agree
within 1e-6: means are exact decimal sums divided once, in the query and in
its SQL alike, so even half-cent ties round the same way.
"""

from __future__ import annotations

import importlib

import pytest

from support import assert_same_rows, duckdb_rows

# (module, query)
CASES = [
    ("cleaning", "iqr_fences"),
    ("cleaning", "clean_outliers"),
    ("cleaning", "outlier_counts"),
    ("cleaning", "daily_summary"),
    ("live", "plant_catalog"),
    ("live", "wide_readings"),
    ("live", "latest_readings"),
    ("live", "recent_readings"),
    ("live", "health_distribution"),
    ("live", "moisture_alerts"),
    ("live", "rank_by_measure"),
    ("live", "today_statistics"),
    ("live", "driest_readings"),
    ("live", "default_peers"),
    ("live", "compare_plants_today"),
    ("live", "plant_profile"),
    ("history", "archive_scan"),
    ("history", "archive_day"),
    ("history", "critical_plants_yesterday"),
    ("history", "moisture_trends"),
    ("history", "temperature_trends"),
    ("history", "trend_series"),
    ("history", "period_metrics"),
    ("history", "outlier_leaderboard"),
    ("quality", "constraint_audit"),
    ("quality", "dimensions_ready"),
    ("quality", "table_profile"),
    ("quality", "duplicate_readings"),
    ("quality", "late_readings"),
    ("sensors", "sensor_faults"),
    ("sensors", "watering_gaps"),
    ("sensors", "arrival_delays"),
    ("sensors", "plant_anomalies"),
    ("sensors", "sensor_silences"),
    ("sensors", "critical_spells"),
    ("payloads", "payload_validation"),
    ("payloads", "reject_error_payloads"),
    ("payloads", "flatten_payloads"),
    ("payloads", "normalize_timestamps"),
    ("payloads", "scan_until_misses"),
    ("payloads", "dim_country"),
    ("payloads", "dim_botanist"),
    ("payloads", "dim_location"),
    ("payloads", "dim_plant"),
    ("payloads", "resolve_readings"),
    ("payloads", "new_countries"),
    ("payloads", "new_locations"),
    ("payloads", "new_plants"),
    ("payloads", "new_botanists"),
    ("ingest", "sync_dimensions"),
    ("ingest", "ingest_job"),
    ("archive", "archive_job"),
    ("archive", "purge_archived"),
    ("archive", "store_cycle"),
    ("archive", "archive_backfill"),
    ("history", "plant_history"),
    ("streams", "stream_latest_status"),
    ("streams", "stream_moisture_alerts"),
    ("streams", "stream_today_statistics"),
]


def _check(spark, root, module, name):
    mod = importlib.import_module(f"sapwood.plans.{module}")
    sql = getattr(mod, f"{name.upper()}_SQL")
    df = getattr(mod, name)(spark, root)
    if name == "ingest_job":  # its ids are free: tests/test_jobs.py checks them
        df = df.drop("id")
    assert_same_rows(df, duckdb_rows(sql, root), tol=1e-6)


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql_on_sf001(spark, sf001, module, name):
    _check(spark, sf001, module, name)


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, module, name):
    _check(spark, odd, module, name)
