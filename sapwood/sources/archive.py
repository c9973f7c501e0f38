"""Read and write the archive of daily summaries.

The archive job writes one partition per archived day, as CSV with a header
(or Parquet, the lossless choice), in ``partition_0=yyyy/partition_1=MM/
partition_2=dd`` folders so that readers prune by day.  ``read_archive`` also
accepts an archive stored as one Parquet table with the partition columns as
data, and the older bare ``yyyy/MM/dd/summary.csv`` layout, where the three
folder names become the partition columns.  The partition columns are always
read as text, so '01' stays '01'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sapwood.schemas import ARCHIVE, ARCHIVE_PARTITIONS, SUMMARY

# CSV settings of the legacy bare layout: RFC 4180 quoting, no trimming; an
# empty field is null there (the writer wrote nulls and '' alike).
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Our own partitions also write null as \N, so '' and null stay distinct, and a
# name may hold line breaks.
WRITE_CSV_OPTIONS = {**CSV_OPTIONS, "nullValue": "\\N", "multiLine": "true"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _child_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def archive_layout(spark: SparkSession, path: str) -> str:
    """'parquet', 'csv' (``key=value`` folders), 'parquet-partitioned' or 'bare-csv'."""
    if _exists(spark, f"{path}.parquet"):
        return "parquet"
    names = _child_names(spark, path)
    if any(n.startswith(f"{ARCHIVE_PARTITIONS[0]}=") for n in names):
        inner = _first_leaf_files(spark, path)
        return "parquet-partitioned" if any(n.endswith(".parquet") for n in inner) else "csv"
    if any(n.isdigit() and len(n) == 4 for n in names):
        return "bare-csv"
    return "parquet"


def _first_leaf_files(spark: SparkSession, path: str) -> list[str]:
    current = path
    for _ in ARCHIVE_PARTITIONS:
        folders = [n for n in _child_names(spark, current) if "=" in n]
        if not folders:
            break
        current = f"{current}/{sorted(folders)[0]}"
    return _child_names(spark, current)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived summary rows, with the three partition columns as text.

    An archive that does not exist yet has no rows.
    """
    path = path.rstrip("/")
    layout = archive_layout(spark, path)
    if layout == "parquet":
        source = f"{path}.parquet" if _exists(spark, f"{path}.parquet") else path
        if not _child_names(spark, path) and source == path:  # nothing archived yet
            return spark.createDataFrame([], ARCHIVE)
        return spark.read.schema(ARCHIVE).parquet(source)
    if layout == "parquet-partitioned":
        return spark.read.schema(ARCHIVE).parquet(path).select(*ARCHIVE.fieldNames())
    if layout == "csv":
        return (spark.read.schema(ARCHIVE).options(**WRITE_CSV_OPTIONS).csv(path)
                .select(*ARCHIVE.fieldNames()))
    rows = (spark.read.schema(SUMMARY).options(**CSV_OPTIONS).csv(f"{path}/*/*/*/*.csv")
            .withColumn("_segments", F.split(F.col("_metadata.file_path"), "/")))
    n = F.size("_segments")
    return rows.select(
        *SUMMARY.fieldNames(),
        F.element_at("_segments", n - 3).alias(ARCHIVE_PARTITIONS[0]),
        F.element_at("_segments", n - 2).alias(ARCHIVE_PARTITIONS[1]),
        F.element_at("_segments", n - 1).alias(ARCHIVE_PARTITIONS[2]),
    )


def write_archive(summaries: DataFrame, root: str, fmt: str = "csv") -> None:
    """Write summaries (summary columns plus the three partition columns) under ``root``.

    Each day lands in its own ``key=value`` partition.  Only the partitions
    present in ``summaries`` are replaced; other archived days are untouched.
    The write commits through Spark's output committer, so a failed job leaves
    no partial partition behind.
    """
    if fmt not in ("csv", "parquet"):
        raise ValueError(f"fmt must be 'csv' or 'parquet', not {fmt!r}")
    writer = (summaries.select(*ARCHIVE.fieldNames())
              .repartition(*ARCHIVE_PARTITIONS)
              .write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic")
              .partitionBy(*ARCHIVE_PARTITIONS))
    if fmt == "csv":
        writer.options(**WRITE_CSV_OPTIONS).csv(root)
    else:
        writer.parquet(root)


def partition_location(root: str, p0: str, p1: str, p2: str) -> str:
    """Folder of one archived day under ``root``."""
    names = ARCHIVE_PARTITIONS
    return f"{root.rstrip('/')}/{names[0]}={p0}/{names[1]}={p1}/{names[2]}={p2}"
