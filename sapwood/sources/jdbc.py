"""The stored tables in a relational database, read and appended over JDBC.

Reads are split into ``num_partitions`` parallel range queries on a numeric
column (usually the primary key), so a large table is never pulled through
one connection.  Appends are batched inserts by column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sapwood import schemas


def read_jdbc_table(spark: SparkSession, url: str, table: str, *, name: str | None = None,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, num_partitions: int = 8,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table``; with ``partition_column`` and bounds, as parallel range queries.

    ``name`` (a stored table name such as 'readings') casts the result to the
    declared schema of that table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    declared = schemas.STORED_TABLES.get(name or "")
    if declared is None:
        return df
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                       for f in declared.fields])


def append_jdbc_rows(df: DataFrame, url: str, table: str, *, batch_size: int = 1000,
                     properties: dict[str, str] | None = None) -> None:
    """Append rows to ``table`` with batched inserts."""
    writer = (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
