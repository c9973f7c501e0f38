"""Steps that several operators share: staged tables, document filters, linked groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sapwood.session import new_run_dir

_BITMAP_BUCKET = 32768  # bits in one bitmap of Spark's bitmap_construct_agg
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a result under the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor.  The shuffle files behind the
    result are freed as soon as it is written; else they stay until the driver happens to collect
    its garbage, and those of all steps add up on disk.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def named(df: DataFrame) -> list[Column]:
    """All columns of a table, whatever characters their names hold."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]


def packed_rows(docs: DataFrame, *needed: str) -> DataFrame:
    """The needed columns beside a struct ``row`` of all columns, which no added name can clash with."""
    return docs.select(F.struct(*named(docs)).alias("row"), *needed)


class KeyFilter:
    """A broadcast bitmap of evenly spread long hashes: says no only for those not in the table.

    Its size is fixed by ``bits``, whatever the number of keys.  A false yes costs a row that a
    later join drops; a fuller bitmap says yes more often and never changes a result.
    """

    def __init__(self, keys: DataFrame, hashed: Column, bits: int = 26):
        self.bits = bits
        spot = F.shiftrightunsigned(hashed, 64 - bits)
        rows = (keys.select(F.shiftright(spot, 15).alias("part"),
                            spot.bitwiseAND(F.lit(_BITMAP_BUCKET - 1)).alias("bit"))
                .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bitmap")).collect())
        bitmap = np.zeros((1 << bits) // 8, dtype=np.uint8)
        width = _BITMAP_BUCKET // 8
        for row in rows:
            bitmap[row.part * width: (row.part + 1) * width] = np.frombuffer(row.bitmap, np.uint8)
        self._held = keys.sparkSession.sparkContext.broadcast(bitmap)

    def test(self, hashed: np.ndarray) -> np.ndarray:
        """For each hash, whether it may be in the table."""
        spot = hashed.view(np.uint64) >> np.uint64(64 - self.bits)
        bitmap = self._held.value
        return (bitmap[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an edge list ``(a, b)`` of long ids.

    Returns ``(id, component)`` for every id in an edge, the component named by its smallest
    id.  Self loops are allowed.  Each round merges every node into that of its neighbours (or
    itself) which comes first in a scattered order, and goes on with the edges left between
    merged nodes.  These shrink by about half a round even on long chains, so all rounds
    together cost little more than the first.
    """
    edges = stage(edges.select("a", "b").distinct(), "edges")
    moves = []
    while not moves or not edges.isEmpty():
        ends = edges.union(edges.select("b", "a"))
        near = F.min(F.struct(F.xxhash64("b").alias("place"), "b")).alias("near")
        moves.append(stage(ends.groupBy(F.col("a").alias("id")).agg(near).select(
            "id", F.when(F.col("near.place") < F.xxhash64("id"), F.col("near.b")).otherwise(F.col("id")).alias("to")),
            "moves"))
        a, b = (moves[-1].select(F.col("id").alias(end), F.col("to").alias(f"to_{end}")) for end in "ab")
        edges = stage(edges.where("a != b").join(a, "a").join(b, "b").where("to_a != to_b")
                      .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                      .distinct(), "edges")
    merged = moves.pop()
    while moves:
        further = merged.select(F.col("id").alias("to"), F.col("to").alias("end"))
        merged = moves.pop().join(further, "to", "left").select("id", F.coalesce("end", "to").alias("to"))
    merged = stage(merged, "merged")
    names = merged.groupBy("to").agg(F.min("id").alias("component"))
    return merged.join(names, "to").select("id", "component")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")
