"""Data-quality checks over the stored tables.

The store declares primary keys, foreign keys and string lengths.  Plain
Parquet enforces none of them, so ``constraint_audit`` reports every breach as
data: each check is an aggregate or an anti-join, and the checks are combined
with ``unionByName`` into one report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sapwood.schemas import FOREIGN_KEYS, PRIMARY_KEYS, STORED_TABLES, STRING_LIMITS

REPORT_COLUMNS = ("table_name", "column_name", "kind", "value", "rows")


def _report(df: DataFrame, table: str, column: str, kind: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     F.lit(kind).alias("kind"), F.col("value").cast("string").alias("value"),
                     F.col("rows").cast("long").alias("rows"))


def check_schema(stored: Mapping[str, StructType]) -> None:
    """Raise if a stored table lacks a declared column, holds it with another type or has more."""
    for name, declared in STORED_TABLES.items():
        actual = {f.name: f.dataType for f in stored[name].fields}
        extra = set(actual) - set(declared.fieldNames())
        if extra:
            raise ValueError(f"{name} has undeclared columns: {', '.join(sorted(extra))}")
        for field in declared.fields:
            if field.name not in actual:
                raise ValueError(f"{name} has no column {field.name}")
            if actual[field.name] != field.dataType:
                raise ValueError(f"{name}.{field.name} is {actual[field.name]}, "
                                 f"declared {field.dataType}")


def constraint_audit(tables: Mapping[str, DataFrame], stored: Mapping[str, StructType]) -> DataFrame:
    """One row per breach value: duplicate or null keys, missing parents, over-long strings.

    ``stored`` holds the schemas found in storage; a drifted one raises.
    """
    check_schema(stored)
    parts = []
    for table, key in PRIMARY_KEYS.items():
        counts = (tables[table].groupBy(F.col(key).alias("value"))
                  .agg(F.count(F.lit(1)).alias("rows")))
        parts.append(_report(counts.filter(F.col("value").isNotNull() & (F.col("rows") > 1)),
                             table, key, "duplicate_key"))
        parts.append(_report(counts.filter(F.col("value").isNull()), table, key, "null_key"))
    for child, column, parent, parent_key in FOREIGN_KEYS:
        refs = (tables[child].filter(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")))
        parents = tables[parent].select(F.col(parent_key).alias("value")).filter(F.col("value").isNotNull())
        parts.append(_report(refs.join(parents, "value", "left_anti"), child, column, "missing_parent"))
    for table, column, limit in STRING_LIMITS:
        long_values = (tables[table].filter(F.char_length(F.col(column)) > limit)
                       .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")))
        parts.append(_report(long_values, table, column, "too_long"))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def dimensions_ready(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row: true when every dimension table holds at least one row.

    Each table is probed with ``limit(1)``, so no table is scanned in full.
    """
    probes = [tables[name].limit(1).select(F.lit(name).alias("table_name"))
              for name in ("countries", "locations", "plants", "botanists")]
    present = probes[0]
    for probe in probes[1:]:
        present = present.unionByName(probe)
    return present.agg((F.count_distinct("table_name") == 4).alias("ready"))


def table_profile(tables: Mapping[str, DataFrame], stored: Mapping[str, StructType]) -> DataFrame:
    """Row count of each stored table and the number of columns found in storage."""
    parts = [tables[name].agg(F.count(F.lit(1)).cast("long").alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows",
                     F.lit(len(stored[name])).cast("long").alias("columns"))
             for name in STORED_TABLES]
    profile = parts[0]
    for part in parts[1:]:
        profile = profile.unionByName(part)
    return profile


VALUE_COLUMNS = ("plant_id", "recording_taken", "moisture", "temperature", "last_watered",
                 "botanist_id")
ROWS_PER_TASK = 500_000


def grouped_by_values(readings: DataFrame) -> GroupedData:
    """Readings grouped by every column but the id (nulls equal), about ``ROWS_PER_TASK`` to a task.

    Nearly every reading is a group of its own, and a task holds all its groups in memory, so the
    number of tasks follows the number of readings.
    """
    tasks = max(readings.sparkSession.sparkContext.defaultParallelism,
                -(-readings.count() // ROWS_PER_TASK))
    return (readings.withColumn("_spread", F.hash(*VALUE_COLUMNS)).repartition(tasks, "_spread")
            .groupBy("_spread", *VALUE_COLUMNS))


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Sets of two or more readings equal in every column but the id (nulls equal).

    Grouping treats nulls as equal, which is the null-safe equality wanted.
    """
    return (grouped_by_values(readings)
            .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).cast("long").alias("copies"))
            .filter(F.col("copies") >= 2)
            .select("first_id", *VALUE_COLUMNS, "copies"))


def archived_days(archive: DataFrame) -> DataFrame:
    """The distinct days present in the archive, as dates (column ``day``)."""
    p0, p1, p2 = F.col("partition_0"), F.col("partition_1"), F.col("partition_2")
    day = F.try_to_date(F.concat(p0, F.lit("-"), p1, F.lit("-"), p2), "yyyy-MM-dd")
    return archive.select(day.alias("day")).filter(F.col("day").isNotNull()).distinct()


def late_readings(readings: DataFrame, archive: DataFrame, as_of: dt.date) -> DataFrame:
    """Readings no nightly archive will summarise: on archived days, or stamped in the future.

    ``as_of`` is today; a reading at or after the start of tomorrow is in the
    future.  The archived days are one row per day, a small table.
    """
    timed = readings.filter(F.col("recording_taken").isNotNull()).withColumn(
        "day", F.to_date("recording_taken"))
    on_archived = timed.join(archived_days(archive), "day", "left_semi")
    tomorrow = F.expr(f"TIMESTAMP_NTZ '{(as_of + dt.timedelta(days=1)).isoformat()} 00:00:00'")
    future = timed.filter(F.col("recording_taken") >= tomorrow).join(
        archived_days(archive), "day", "left_anti")
    return (on_archived.select("id", "plant_id", "recording_taken", F.lit("archived_day").alias("reason"))
            .unionByName(future.select("id", "plant_id", "recording_taken", F.lit("future").alias("reason"))))
