"""Numeric helpers: half-even rounding and deterministic means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round a double by scaling and taking the nearest integer, halves to even.

    Scaling first (``rint(x * 10^p) / 10^p``) rounds the scaled binary value,
    so 0.545 gives 0.55 and 1.015 gives 1.01, as a float64 dataframe library does.
    """
    scale = float(10 ** places)
    return F.rint(x * scale) / scale


def exact_mean(x: Column, places: int = 6) -> Column:
    """Mean whose value does not depend on partitioning or summation order.

    Values are summed as decimals quantised to ``places`` decimals, so the sum is
    exact and the same on every plan; only the final division is floating point.
    """
    total = F.sum(x.cast(f"decimal(18,{places})"))
    return (total.cast("double") / F.count(x)).cast("double")
