"""Exact nearest vectors by inner product, skipping blocks that can't hold a match.

Components become whole numbers, so scores are exact.  Candidates lie in blocks of neighbouring
ids, each with the largest and smallest value of every component.  For a query, the sum of its
components times those extremes bounds every score in a block.  Blocks are scored in the order
of their bounds until the next bound falls below the query's k-th score.

Queries and candidates are both cut into slices of fixed size, and each pair of slices is one
task: nothing whole is broadcast or gathered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sapwood.llm.staging import stage, table

SCALE = 256
BLOCK_ROWS = 128
SLICE_ROWS = 8192


def _whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``(vec_id, width, vector)`` with components ``floor(scale * x)``; unusable rows go."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector = batch.column(1).cast(pa.list_(pa.float64()))
            values = np.floor(vector.flatten().to_numpy(zero_copy_only=False) * scale)
            yield pa.record_batch({
                "vec_id": batch.column(0), "width": np.diff(vector.offsets.to_numpy()).astype(np.int32),
                "vector": pa.ListArray.from_arrays(
                    pa.array(vector.offsets.to_numpy() - vector.offsets[0].as_py(), pa.int32()),
                    pa.array(values.astype(np.int64)))})

    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
                           & (F.size("embedding") > 0) & finite)
    return usable.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        convert, "vec_id long, width int, vector array<long>")


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's best ``k`` rows, itself left out; missing ones score ``-inf``.

    Equal scores go to the smaller id.  Rows must be sorted by id.
    """
    opens = np.arange(0, len(ids), BLOCK_ROWS)
    highest, lowest = np.maximum.reduceat(vectors, opens), np.minimum.reduceat(vectors, opens)
    bound = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    order = np.argsort(-bound, axis=1, kind="stable")
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(len(opens)):
        block = order[active, step]
        open_ = bound[active, block] >= best[active, -1]  # a tie may still bring a smaller id
        active, block = active[open_], block[open_]
        if not len(active):
            break
        for b in np.unique(block):
            asking = active[block == b]
            rows = slice(opens[b], opens[b] + BLOCK_ROWS)
            scores = queries[asking] @ vectors[rows].T
            scores[query_ids[asking][:, None] == ids[rows][None, :]] = -np.inf
            gains = scores.max(axis=1) >= best[asking, -1]
            asking, scores = asking[gains], scores[gains]
            both = np.hstack([best[asking], scores])
            both_ids = np.hstack([best_ids[asking], np.broadcast_to(ids[rows], scores.shape)])
            top = np.lexsort((both_ids, -both), axis=1)[:, :k]
            best[asking] = np.take_along_axis(both, top, axis=1)
            best_ids[asking] = np.take_along_axis(both_ids, top, axis=1)
    return best_ids, best


def _matrix(found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    found = found.combine_chunks().sort_by("vec_id")
    flat = found["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return found["vec_id"].to_numpy(), flat.reshape(len(found), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int, scale: int = SCALE) -> DataFrame:
    """For each query row, its ``k`` best other rows: ``(query_id, rank, vec_id, score)``.

    ``vectors`` has ``vec_id``, distinct, and ``embedding``.  The score is the inner product of the
    vectors scaled and floored to whole numbers.  Ranks start at 1; ties go to the smaller id;
    with fewer than ``k`` others, all are returned.  Vectors that are null, empty, or hold a null or
    non-finite component take no part, and only vectors of equal length meet.
    """
    whole = stage(_whole_vectors(vectors, scale), "vectors").withColumn("asks", is_query)
    asked, rows = whole.agg(F.count_if("asks"), F.count("*")).first()
    n_asked, n_rows = (max(1, math.ceil(n / SLICE_ROWS)) for n in (asked, rows))
    spot = F.xxhash64("vec_id")

    def dealt(side: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        slices = F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))
        return (side.withColumn(own, F.pmod(spot, F.lit(count))).withColumn(other, F.explode(slices))
                .select("width", "asked", "held", "vec_id", "vector"))

    def search(asking: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asking) or not len(held):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.int64())})
        query_ids, queries = _matrix(asking)
        found, scores = search_blocks(query_ids, queries, *_matrix(held), k)
        real = np.isfinite(scores)
        return pa.table({"query_id": np.repeat(query_ids, real.sum(axis=1)), "vec_id": found[real],
                         "score": scores[real].astype(np.int64)})

    keys = ("width", "asked", "held")
    found = (dealt(whole.where("asks"), "asked", n_asked, "held", n_rows).groupBy(*keys)
             .cogroup(dealt(whole, "held", n_rows, "asked", n_asked).groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth stored vector among all others."""
    return nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
