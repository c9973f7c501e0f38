"""Interquartile outlier cleaning of readings, per plant and day.

Cleaning runs in two dependent stages over each group of readings (one plant
on one calendar day of ``recording_taken``):

1. Temperature: q1 and q3 are the exact, linearly interpolated 25th and 75th
   percentiles of the group's non-null temperatures.  A row passes when its
   temperature lies in ``[q1 - 1.5 IQR, q3 + 1.5 IQR]``, inclusive.  A null
   temperature fails.
2. Moisture: the same test, with quartiles taken over the stage-1 survivors
   only.  A null moisture fails.

A row extreme in both measures is therefore removed once, at stage 1.  Rows
with a null ``recording_taken`` belong to no day and are left out.  Rows that
repeat except for their id count separately.

Plan shape: each stage's quartiles are a ``groupBy().agg(percentile)``, which
pre-aggregates map-side into per-value counts, so memory per group is bounded
by its distinct values and no group's rows gather in one task.  The quartiles
are joined back to the rows with ``operators.groups.attach_group_stats``: a
broadcast when the per-group fences are small, a skew-split shuffle join when
they are not, or an explicitly salted join (``skew_buckets``) whose two joins
share one salt so the rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sapwood.operators.groups import DEFAULT_BUCKETS, SALT, attach_group_stats, with_salt

GROUP_KEYS = ("plant_id", "day")
IQR_FACTOR = 1.5

# Relative rank error of the approximate quartiles: 1 / ACCURACY of the group size.
APPROX_ACCURACY = 10_000


def readings_by_day(readings: DataFrame, time_col: str = "recording_taken") -> DataFrame:
    """Readings with a known time, with ``day`` = calendar date of that time."""
    return readings.filter(F.col(time_col).isNotNull()).withColumn("day", F.to_date(F.col(time_col)))


def _finite(c: str) -> Column:
    """The column with NaN turned into null, since NaN would sort above every number."""
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


def _quartiles(values: Column, approximate: bool, accuracy: int) -> Column:
    if approximate:
        return F.percentile_approx(values, [0.25, 0.75], accuracy)
    return F.percentile(values, F.array(F.lit(0.25), F.lit(0.75)))


def _stage_stats(rows: DataFrame, keys: Sequence[str], measure: str, prefix: str,
                 approximate: bool, accuracy: int, factor: float) -> DataFrame:
    q = rows.groupBy(*keys).agg(_quartiles(F.col(measure), approximate, accuracy).alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return q.select(
        *keys,
        q1.alias(f"{prefix}_q1"),
        q3.alias(f"{prefix}_q3"),
        (q1 - F.lit(factor) * (q3 - q1)).alias(f"{prefix}_low"),
        (q3 + F.lit(factor) * (q3 - q1)).alias(f"{prefix}_high"),
    )


def _passes(measure: str, prefix: str) -> Column:
    inside = F.col(measure).between(F.col(f"{prefix}_low"), F.col(f"{prefix}_high"))
    return F.coalesce(inside, F.lit(False))


def _stages(readings: DataFrame, keys: Sequence[str], factor: float, approximate: bool,
            accuracy: int, skew_buckets: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Flagged rows plus the per-group statistics of both stages."""
    keys = list(keys)
    rows = readings_by_day(readings)
    rows = (rows.withColumn("temperature", _finite("temperature"))
                .withColumn("moisture", _finite("moisture")))
    if skew_buckets > 1:
        # Salt from the values cleaning reads, so unread columns stay pruned.
        rows = with_salt(rows, skew_buckets, ["recording_taken", "temperature", "moisture"])

    t_stats = _stage_stats(rows, keys, "temperature", "temperature", approximate, accuracy, factor)
    stage1 = attach_group_stats(rows, t_stats, keys, buckets=skew_buckets)
    stage1 = stage1.withColumn("temperature_ok", _passes("temperature", "temperature"))

    survivors = stage1.filter(F.col("temperature_ok"))
    m_stats = _stage_stats(survivors, keys, "moisture", "moisture", approximate, accuracy, factor)
    stage2 = attach_group_stats(stage1, m_stats, keys, buckets=skew_buckets)
    flagged = stage2.withColumn("moisture_ok", F.col("temperature_ok") & _passes("moisture", "moisture"))
    if SALT in flagged.columns:
        flagged = flagged.drop(SALT)
    return flagged, t_stats, m_stats


def flag_outliers(readings: DataFrame, *, keys: Sequence[str] = GROUP_KEYS,
                  factor: float = IQR_FACTOR, approximate: bool = False,
                  accuracy: int = APPROX_ACCURACY,
                  skew_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Every reading with a known time, plus its group's fences and two flags.

    Adds ``day``, ``temperature_q1/q3/low/high``, ``moisture_q1/q3/low/high``,
    ``temperature_ok`` (passes stage 1) and ``moisture_ok`` (passes stage 2;
    false for stage-1 failures).  ``approximate`` swaps the exact quartiles for
    ``percentile_approx`` with rank error ``1/accuracy``.
    """
    return _stages(readings, keys, factor, approximate, accuracy, skew_buckets)[0]


def iqr_fences(readings: DataFrame, *, keys: Sequence[str] = GROUP_KEYS,
               factor: float = IQR_FACTOR, skew_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group: the stage-1 temperature fences and the stage-2 moisture fences.

    A fence is null when its stage has no non-null values.  The final join is
    between per-group statistics only (one row per group on each side).
    """
    keys = list(keys)
    _, t_stats, m_stats = _stages(readings, keys, factor, False, 0, skew_buckets)
    return (t_stats.join(m_stats, keys, "left")
            .select(*keys, "temperature_low", "temperature_high", "moisture_low", "moisture_high"))


def clean_outliers(readings: DataFrame, **options) -> DataFrame:
    """The readings that pass both stages, with their columns unchanged."""
    flagged = flag_outliers(readings, **options)
    return flagged.filter(F.col("moisture_ok")).select(*readings.columns)


def count_outliers() -> list[Column]:
    """Aggregate columns counting the rows each stage removed."""
    return [
        F.count_if(~F.col("temperature_ok")).cast("long").alias("temperature_outliers"),
        F.count_if(F.col("temperature_ok") & ~F.col("moisture_ok")).cast("long").alias("moisture_outliers"),
    ]


def outlier_counts(readings: DataFrame, *, keys: Sequence[str] = GROUP_KEYS, **options) -> DataFrame:
    """Per group, how many rows stage 1 and stage 2 removed; zeros included."""
    flagged = flag_outliers(readings, keys=keys, **options)
    return flagged.groupBy(*keys).agg(*count_outliers())


def approx_iqr_fences(readings: DataFrame, *, keys: Sequence[str] = GROUP_KEYS,
                      accuracy: int = APPROX_ACCURACY, factor: float = IQR_FACTOR,
                      skew_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group, approximate quartiles of both stages for groups too big for exact ones.

    ``percentile_approx`` keeps a fixed-size sketch per group, so memory does not
    grow with the group; each quartile's rank is within ``n / accuracy`` of exact.
    The moisture quartiles use the rows inside the fences of the reported
    temperature quartiles.
    """
    keys = list(keys)
    _, t_stats, m_stats = _stages(readings, keys, factor, True, accuracy, skew_buckets)
    return (t_stats.join(m_stats, keys, "left")
            .select(*keys, F.col("temperature_q1").alias("tq1"), F.col("temperature_q3").alias("tq3"),
                    F.col("moisture_q1").alias("mq1"), F.col("moisture_q3").alias("mq3")))
