"""Daily summary of cleaned readings, per day and plant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sapwood.functions.numbers import exact_mean, round_half_even
from sapwood.operators.groups import DEFAULT_BUCKETS
from sapwood.operators.outliers import GROUP_KEYS, IQR_FACTOR, count_outliers, flag_outliers

SUMMARY_COLUMNS = (
    "day", "plant_id", "common_name", "scientific_name", "avg_temperature", "avg_moisture",
    "temperature_outliers", "moisture_outliers",
)


def summarise_flagged(flagged: DataFrame, plants: DataFrame) -> DataFrame:
    """Summaries from readings already flagged by ``flag_outliers``.

    One row per (day, plant) that has a kept reading and whose plant is stored
    with both names present ('' counts as present).  Means are exact over the
    kept rows and rounded to two places, halves to even.  Plants without kept
    readings, and readings of unknown plants, give no row.
    """
    kept = F.col("moisture_ok")
    per_group = flagged.groupBy(*GROUP_KEYS).agg(
        exact_mean(F.when(kept, F.col("temperature"))).alias("_t"),
        exact_mean(F.when(kept, F.col("moisture"))).alias("_m"),
        F.count_if(kept).alias("_kept"),
        *count_outliers(),
    )
    named = plants.filter(F.col("common_name").isNotNull() & F.col("scientific_name").isNotNull())
    return (per_group.filter(F.col("_kept") > 0)
            .join(named.select("plant_id", "common_name", "scientific_name"), "plant_id", "inner")
            .select("day", "plant_id", "common_name", "scientific_name",
                    round_half_even(F.col("_t")).alias("avg_temperature"),
                    round_half_even(F.col("_m")).alias("avg_moisture"),
                    "temperature_outliers", "moisture_outliers"))


def daily_summary(readings: DataFrame, plants: DataFrame, *, factor: float = IQR_FACTOR,
                  skew_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per day and plant: rounded means of outlier-cleaned readings and both outlier counts."""
    flagged = flag_outliers(readings, factor=factor, skew_buckets=skew_buckets)
    return summarise_flagged(flagged, plants)
