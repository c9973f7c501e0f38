"""Stored schemas, and the archive's first day and awkward names."""

from __future__ import annotations

import pytest

from sapwood import schemas
from sapwood.operators import quality
from sapwood.sources.archive import read_archive, write_archive
from sapwood.sources.tables import read_store, stored_schemas


@pytest.fixture()
def stored(spark, workdir):
    for name, schema in schemas.STORED_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{workdir}/{name}.parquet")
    return workdir


def rewrite(spark, root, name, change):
    kept = spark.createDataFrame([], schemas.STORED_TABLES[name])
    change(kept).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


@pytest.mark.parametrize("change,message", [
    (lambda df: df.drop("location_id"), "no column location_id"),
    (lambda df: df.withColumn("location_id", df["location_id"].cast("string")), "location_id is"),
    (lambda df: df.withColumn("colour", df["common_name"]), "undeclared columns: colour"),
])
def test_audit_notices_a_drifted_schema(spark, stored, change, message):
    rewrite(spark, stored, "plants", change)
    with pytest.raises(ValueError, match=message):
        quality.constraint_audit(read_store(spark, stored).tables(), stored_schemas(spark, stored))


def test_profile_counts_stored_columns(spark, stored):
    rewrite(spark, stored, "plants", lambda df: df.withColumn("colour", df["common_name"]))
    rows = quality.table_profile(read_store(spark, stored).tables(), stored_schemas(spark, stored)).collect()
    assert {r["table_name"]: r["columns"] for r in rows}["plants"] == len(schemas.PLANTS) + 1


def test_archive_starts_empty_and_keeps_names_with_line_breaks(spark, workdir):
    root = f"{workdir}/daily_summaries"
    assert read_archive(spark, root).count() == 0
    rows = [(1, 'Two\nlines, "quoted"', "", 20.5, 40.0, 0, 1, "2026", "03", "02")]
    given = spark.createDataFrame(rows, schemas.ARCHIVE)
    write_archive(given, root)
    assert [tuple(r) for r in read_archive(spark, root).select(given.columns).collect()] == rows
