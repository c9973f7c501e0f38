"""Repair of stored readings after replayed ingests: copies, botanists stored twice, lost references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sapwood.operators.quality import VALUE_COLUMNS, grouped_by_values

KEPT = "kept"


def one_botanist_per_name(botanists: DataFrame) -> DataFrame:
    """The botanist of smallest id for each exact name; null counts as a name."""
    others = [c for c in botanists.columns if c not in ("botanist_id", "botanist_name")]
    return (botanists.groupBy("botanist_name").agg(F.min(F.struct("botanist_id", *others)).alias("first"))
            .select("botanist_name", "first.*").select(*botanists.columns))


def with_merged_botanists(readings: DataFrame, botanists: DataFrame) -> DataFrame:
    """Readings whose botanist is stored more than once, pointed at the one of smallest id."""
    smallest = botanists.groupBy("botanist_name").agg(F.min("botanist_id").alias("kept_id"))
    moved = (botanists.join(smallest, botanists["botanist_name"].eqNullSafe(smallest["botanist_name"]))
             .groupBy("botanist_id").agg(F.min("kept_id").alias("kept_id")).where("kept_id != botanist_id"))
    return (readings.join(moved, "botanist_id", "left")
            .withColumn("botanist_id", F.coalesce("kept_id", "botanist_id")).select(*readings.columns))


def without_copies(readings: DataFrame) -> DataFrame:
    """One reading, that of smallest id, for all that are equal in every other column."""
    return grouped_by_values(readings).agg(F.min("id").alias("id")).select("id", *VALUE_COLUMNS)


def with_status(readings: DataFrame, plants: DataFrame, botanists: DataFrame) -> DataFrame:
    """Add ``status``: 'unknown_plant' or 'unknown_botanist' for a lost reference, else 'kept'."""
    known_plants = plants.select("plant_id", F.lit(True).alias("_plant")).distinct()
    known_botanists = botanists.select("botanist_id", F.lit(True).alias("_botanist")).distinct()
    status = (F.when(F.col("_plant").isNull(), "unknown_plant")
              .when(F.col("_botanist").isNull(), "unknown_botanist").otherwise(KEPT))
    return (readings.join(known_plants, "plant_id", "left").join(known_botanists, "botanist_id", "left")
            .select("id", *VALUE_COLUMNS, status.alias("status")))
