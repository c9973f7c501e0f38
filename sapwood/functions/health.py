"""Health labels derived from soil moisture."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Moisture thresholds, in percent: below CRITICAL is critical, below WARNING a warning.
CRITICAL_BELOW = 20.0
WARNING_BELOW = 40.0


def health_status(moisture: Column | str = "moisture", *, critical_below: float = CRITICAL_BELOW,
                  warning_below: float = WARNING_BELOW, unknown: str | None = None) -> Column:
    """'Critical', 'Warning' or 'Healthy'.  Null moisture is 'Healthy' unless ``unknown`` names a label."""
    m = F.col(moisture) if isinstance(moisture, str) else moisture
    label = F.when(m < critical_below, "Critical").when(m < warning_below, "Warning")
    if unknown is not None:
        label = label.when(m.isNull(), unknown)
    return label.otherwise("Healthy")


def alert_level(moisture: Column | str = "moisture", *, critical_below: float = CRITICAL_BELOW,
                warning_below: float = WARNING_BELOW) -> Column:
    """'critical' or 'warning' for readings that need a botanist; null otherwise (null moisture too)."""
    m = F.col(moisture) if isinstance(moisture, str) else moisture
    return F.when(m < critical_below, "critical").when(m < warning_below, "warning")
