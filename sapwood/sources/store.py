"""A writable telemetry store: one folder per table under a store root.

Layout under ``root``:

* ``countries``, ``locations``, ``plants``, ``botanists``: Parquet, insert-only;
* ``readings``: the fact table, in versions over folders by batch and day (see ``sources.facts``);
* ``ingested_payloads/ingest_batch=<id>``: run and hash of each payload row a batch handled;
* ``quarantine/ingest_batch=<id>``: rejected payloads with their reason;
* ``daily_summaries``: the archive (see ``sources.archive``).

All writes go through Spark's commit protocol; nothing here deletes data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sapwood import schemas
from sapwood.sources import facts
from sapwood.sources.archive import read_archive, write_archive
from sapwood.sources.tables import read_table, table_path

DIMENSIONS = ("countries", "locations", "plants", "botanists")
BATCH = "ingest_batch"


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Columns of ``df`` in the declared order and types of table ``name``."""
    declared = schemas.STORED_TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def append_rows(df: DataFrame, root: str, name: str) -> None:
    """Append rows to a stored dimension table, by column name."""
    conform(df, name).write.mode("append").parquet(table_dir(root, name))


def write_batch(df: DataFrame, root: str, name: str, batch: str) -> None:
    """Write one ingest batch's rows of a batch-partitioned table, replacing that batch only."""
    (df.withColumn(BATCH, F.lit(batch))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH).parquet(table_dir(root, name)))


def read_batches(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """A batch-partitioned table with its ``ingest_batch`` column; empty if it does not exist yet."""
    path = table_dir(root, name)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    full = StructType([*schema.fields, StructField(BATCH, StringType(), True)])
    if not fs.exists(hadoop_path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def create_store(spark: SparkSession, source_root: str, root: str,
                 with_archive: bool = True, with_readings: bool = True) -> None:
    """Start a new store at ``root`` on top of the tables under ``source_root``.

    Dimensions and archive are copied.  The fact table is adopted where it lies and never written
    to; without ``with_readings`` (for work that only touches the dimensions) it starts empty.
    """
    for name in DIMENSIONS:
        conform(read_table(spark, source_root, name), name).write.mode("errorifexists").parquet(
            table_dir(root, name))
    facts.adopt(spark, root, table_path(spark, source_root, "readings") if with_readings else None)
    if with_archive:
        archive = read_archive(spark, table_dir(source_root, "daily_summaries"))
        write_archive(archive, table_dir(root, "daily_summaries"))
