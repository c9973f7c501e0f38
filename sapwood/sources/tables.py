"""Read and write the stored tables as Parquet under a table folder.

A table folder holds one entry per table, either ``<name>.parquet`` (a file or
a folder of part files) or a plain ``<name>`` folder.  In a store that jobs write
to, the readings are the newest version of its fact table (see ``sources.facts``).
Reads apply the declared schema, so a drifted file fails loudly instead of
changing types downstream.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sapwood import schemas
from sapwood.sources import facts


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<name>.parquet`` if present, else ``<name>``."""
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(candidate)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return candidate if fs.exists(hadoop_path) else f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one table with its declared schema (or ``schema`` when given)."""
    declared = schema or schemas.STORED_TABLES.get(name)
    if declared is None:
        return spark.read.parquet(table_path(spark, root, name))
    version = _fact_version(spark, root) if name == "readings" and schema is None else None
    if version:
        return facts.frame(spark, version.parts)
    return spark.read.schema(declared).parquet(table_path(spark, root, name)).select(*declared.fieldNames())


def _fact_version(spark: SparkSession, root: str) -> facts.Version | None:
    path = table_path(spark, root, "readings")
    return None if path.endswith(".parquet") else facts.current(spark, root)


def read_readings(spark: SparkSession, root: str, days: Iterable[dt.date]) -> DataFrame:
    """The readings of some days; other days' folders and row groups are skipped."""
    wanted = [day.isoformat() for day in days]
    version = _fact_version(spark, root)
    return facts.frame(spark, version.parts, wanted) if version else \
        read_table(spark, root, "readings").where(facts.on_days(wanted))


def stored_schemas(spark: SparkSession, root: str) -> dict[str, StructType]:
    """The schema each stored table really has, before the declared one is imposed on reads."""
    paths = {name: table_path(spark, root, name) for name in schemas.STORED_TABLES}
    version = _fact_version(spark, root)
    if version and version.parts:
        paths["readings"] = version.parts[-1].path
    return {name: schemas.READINGS if name == "readings" and version and not version.parts
            else spark.read.parquet(path).schema for name, path in paths.items()}


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as Parquet; the default refuses to replace existing data."""
    df.write.mode(mode).parquet(path)


@dataclass(frozen=True)
class Store:
    """The five stored tables of the telemetry store, as lazy DataFrames."""

    countries: DataFrame
    locations: DataFrame
    plants: DataFrame
    botanists: DataFrame
    readings: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in schemas.STORED_TABLES}


def read_store(spark: SparkSession, root: str) -> Store:
    """Read the five stored tables under ``root``."""
    return Store(**{name: read_table(spark, root, name) for name in schemas.STORED_TABLES})
