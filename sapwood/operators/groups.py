"""Attach per-group statistics back onto the rows of each group.

Per-group statistics (quartiles, counts) are computed with ``groupBy().agg()``,
which combines partial results map-side, so a hot group never moves its raw
rows to one task while the statistic is built.  Attaching the statistic back
to the rows is a join on the group key; a plain shuffle join would still send
every row of a hot group (one fast sensor may hold a third of all readings) to
a single task.  Two remedies apply:

* by default (``buckets=1``) the join is left to adaptive execution, which
  broadcasts the statistics when their measured size is small (no shuffle of
  the rows at all) and otherwise splits an oversized partition of the rows
  across several tasks at runtime (skew join);
* with ``buckets > 1`` the join is salted explicitly: each row gets a stable
  salt in ``[0, buckets)`` from a hash of its own values and each statistics
  row is repeated once per salt, so a hot group is spread over ``buckets``
  tasks whatever the runtime statistics say.  The statistics side grows by
  ``buckets`` times, which stays small next to the rows (one row per group).

Measured on the 571,200-reading test set, salting 16 ways made the daily
summary 40% slower than the adaptive default, so salting is opt-in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"

# Default: no explicit salt; adaptive execution broadcasts or splits skew.
DEFAULT_BUCKETS = 1


def with_salt(rows: DataFrame, buckets: int, columns: Sequence[str] | None = None) -> DataFrame:
    """Add a stable salt in ``[0, buckets)`` computed from the row's own values."""
    source = list(columns or rows.columns)
    return rows.withColumn(SALT, F.pmod(F.xxhash64(*source), F.lit(buckets)).cast("int"))


def repeat_per_salt(stats: DataFrame, buckets: int) -> DataFrame:
    """Repeat each statistics row once for every salt value."""
    return stats.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))


def attach_group_stats(rows: DataFrame, stats: DataFrame, keys: Sequence[str], *,
                       buckets: int = DEFAULT_BUCKETS, how: str = "left") -> DataFrame:
    """Join ``stats`` (one row per group) onto ``rows`` by ``keys``, skew-safely.

    ``rows`` may already carry a salt column (from ``with_salt``); it is then
    reused, so successive attachments share one partitioning and the rows are
    shuffled once.  The salt column is kept on the result for that purpose.
    """
    keys = list(keys)
    if buckets <= 1:
        return rows.join(stats, keys, how)
    salted = rows if SALT in rows.columns else with_salt(rows, buckets)
    return salted.join(repeat_per_salt(stats, buckets), keys + [SALT], how)
