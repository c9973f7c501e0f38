"""Idempotent micro-batch sinks for Structured Streaming queries.

``foreachBatch`` runs at least once per micro-batch: after a failure the last
batch is replayed with the same batch id.  Every sink here writes a batch's
rows into its own ``batch_id=<n>`` partition with dynamic partition overwrite,
so a replay replaces exactly what the failed attempt wrote and nothing else.

For keyed state emitted in update mode (each batch carries the new value of
every key it changed), ``keyed_state_writer`` keeps two folders: the changes
of each batch, and a snapshot of every key's current value per batch, built
from the previous batch's snapshot and this batch's changes.  ``current_view``
reads only the newest snapshot, so a reader's cost follows the number of keys,
not the age of the stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ID = "batch_id"


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``, replacing only that partition."""
    (df.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH_ID).parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """The committed ``batch_id=<n>`` partitions under ``path``, from its folder listing."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{BATCH_ID}="
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix))


def _snapshot_before(spark: SparkSession, path: str, batch_id: int, schema) -> DataFrame | None:
    """The snapshot of the last batch before ``batch_id`` (normally ``batch_id - 1``, by path)."""
    previous = f"{path}/{BATCH_ID}={batch_id - 1}"
    if batch_id > 0 and path_exists(spark, previous):
        return spark.read.schema(schema).parquet(previous)
    earlier = [i for i in batch_ids(spark, path) if i < batch_id]
    if not earlier:
        return None
    return spark.read.schema(schema).parquet(f"{path}/{BATCH_ID}={earlier[-1]}")


def keyed_state_writer(path: str, keys: Sequence[str], schema) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for keyed state in update mode.

    The batch's changed rows are written once to ``changes/batch_id=<n>``; the
    snapshot ``snapshot/batch_id=<n>`` is the previous snapshot with those keys
    replaced (null keys match null keys).  A replayed batch rewrites both from
    the same inputs.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch_partition(batch.select(*schema.fieldNames()), f"{path}/changes", batch_id)
        changed = spark.read.schema(schema).parquet(f"{path}/changes/{BATCH_ID}={batch_id}")
        current = changed
        previous = _snapshot_before(spark, f"{path}/snapshot", batch_id, schema)
        if previous is not None:
            touched = changed.select(*[F.col(k).alias(f"_{k}") for k in keys])
            same_key = [previous[k].eqNullSafe(touched[f"_{k}"]) for k in keys]
            condition = same_key[0]
            for extra in same_key[1:]:
                condition = condition & extra
            current = previous.join(touched, condition, "left_anti").unionByName(changed)
        write_batch_partition(current, f"{path}/snapshot", batch_id)
    return write


def current_view(spark: SparkSession, path: str, schema) -> DataFrame:
    """One row per key: the newest snapshot written by ``keyed_state_writer``.

    ``schema`` describes the rows (without the batch id).  An absent sink reads
    as an empty table.
    """
    ids = batch_ids(spark, f"{path}/snapshot")
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/snapshot/{BATCH_ID}={ids[-1]}")


def run_available(query_builder, checkpoint: str, trigger_now: bool = True, name: str | None = None):
    """Start a stream from a configured ``DataStreamWriter`` and process what is available.

    With ``trigger_now`` the query runs with ``availableNow`` and stops when the
    input present at start is processed (a backfill or a scheduled catch-up);
    otherwise it is left running on its configured trigger and returned.
    """
    writer = query_builder.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if trigger_now:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")
    return query
