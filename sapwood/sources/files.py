"""Small files on whatever storage Spark can reach, through Hadoop's file systems."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), located


def exists(spark: SparkSession, path: str) -> bool:
    fs, located = _located(spark, path)
    return fs.exists(located)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds, in order; none if it does not exist."""
    fs, located = _located(spark, path)
    if not fs.exists(located):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(located))


def read_text(spark: SparkSession, path: str) -> str:
    fs, located = _located(spark, path)
    stream = fs.open(located)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a file that must not exist yet, whole or not at all; False if another writer was first."""
    fs, located = _located(spark, path)
    draft = located.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if not fs.exists(located) and fs.rename(draft, located):
        return True
    fs.delete(draft, False)  # this call made it
    return False
