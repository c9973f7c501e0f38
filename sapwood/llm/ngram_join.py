"""Near-duplicate documents by exact Jaccard similarity of their word n-grams.

Documents with equal n-gram sets are one class from the start, so thousands of copies cost one
set.  Candidate groups of classes come from :mod:`similar_sets`.  Within a group, a blocked
sparse product of the document by n-gram incidence accumulates overlap counts: a block of
documents already in the cluster against all that are not yet in one.  Documents whose size
rules the threshold out are left out of a product, and a document that joined a cluster is
never counted against again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sapwood.llm.similar_sets import candidate_groups, prefix_sizes
from sapwood.llm.staging import KeyFilter, components, named, stage, table
from sapwood.llm.words import SpanHasher, Texts, mix, split_words

_EXTRA = 10
_PRODUCT_CELLS = 1 << 23


def ngram_sets(texts: Texts, length: int, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, end to end, and where each text's begin.

    A text with fewer words has its whole word sequence as its only n-gram; one without words
    has none.  With ``wanted``, a flag for each text, the others have none either.
    """
    n_words, owner = len(texts.starts), texts.owners
    room = texts.first[owner + 1] - np.arange(n_words)
    opens = np.arange(n_words) == texts.first[owner]
    whole = (room >= length) | opens
    at = np.flatnonzero(whole if wanted is None else whole & wanted[owner])
    grams = SpanHasher(texts.word_hashes()).spans(at, at + np.minimum(length, room[at]))
    own = owner[at]
    order = np.lexsort((grams, own))
    grams, own = grams[order], own[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (own[1:] != own[:-1])
    return grams[new], np.searchsorted(own[new], np.arange(len(texts) + 1))


def set_keys(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each set laid end to end, whatever its order."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
    return mix((total[first[1:]] - total[first[:-1]]) ^ np.diff(first).astype(np.uint64)).view(np.int64)


def lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.view(np.int64)))


def heads(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """The first ``sizes[i]`` values of each run."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(first[:-1] - ends[:-1], sizes) + np.arange(ends[-1])
    return lists(values[at], ends)


def signatures(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """``(id, size, key, prefix)`` of each document's n-gram set; equal sets have equal keys."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in split_words(batch.column(1), lower=True):
                grams, first = ngram_sets(texts, length)
                sizes = np.diff(first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.row, len(texts)), pa.array(sizes),
                     pa.array(set_keys(grams, first)), heads(grams, first, prefix_sizes(sizes, percent, _EXTRA))],
                    names=["id", "size", "key", "prefix"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "id long, size long, key long, prefix array<long>")


def _full_sets(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``(id, tokens)`` of the wanted documents, and possibly of a few others."""
    chosen = KeyFilter(wanted, F.xxhash64("id"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(chosen.test(batch.column(2).to_numpy())))
            for texts in split_words(batch.column(1), lower=True):
                grams, first = ngram_sets(texts, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.row, len(texts)), lists(grams, first)], names=["id", "tokens"])

    doc_id = F.col("doc_id").cast("long")
    return docs.select(doc_id, "text", F.xxhash64(doc_id)).mapInArrow(read, "id long, tokens array<long>")


def linked_clusters(tokens: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For sets laid end to end, the index of the first set in each set's linked cluster."""
    sizes = np.diff(first)
    _, column, seen = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    ends = np.concatenate([[0], np.cumsum(shared)])[first]
    column = np.unique(column[shared], return_inverse=True)[1]
    cluster = np.full(len(sizes), -1)
    free = np.arange(len(sizes))
    while len(free):
        seed, free = free[0], free[1:]
        cluster[seed] = seed
        frontier = np.array([seed])
        while len(frontier) and len(free):
            weight = int((ends[free + 1] - ends[free]).sum()) + 1
            rows, frontier = np.split(frontier, [max(1, min(64, _PRODUCT_CELLS // weight))])
            near = free[(100 * sizes[free] >= percent * sizes[rows].min())
                        & (percent * sizes[free] <= 100 * sizes[rows].max())
                        & (ends[free + 1] > ends[free])]
            if not len(near):
                continue
            lengths = ends[near + 1] - ends[near]
            starts = np.cumsum(lengths) - lengths
            cells = column[np.repeat(ends[near] - starts, lengths) + np.arange(lengths.sum())]
            block = np.zeros((column.max() + 1, len(rows)), dtype=np.int32)
            for i, row in enumerate(rows):
                block[column[ends[row]: ends[row + 1]], i] = 1
            overlap = np.add.reduceat(block[cells], starts, axis=0)
            union = sizes[near][:, None] + sizes[rows][None, :] - overlap
            joined = near[(100 * overlap >= percent * union).any(axis=1)]
            cluster[joined] = seed
            free = free[cluster[free] < 0]
            frontier = np.concatenate([frontier, joined])
    return cluster


def _cluster_block(found: pa.Table, percent: int) -> pa.Table:
    found = found.combine_chunks().sort_by("id")
    tokens = found["tokens"].combine_chunks()
    first = tokens.offsets.to_numpy() - tokens.offsets[0].as_py()
    ids = found["id"].to_numpy()
    return pa.table({"a": ids[linked_clusters(tokens.flatten().to_numpy(), first, percent)], "b": ids})


def first_documents(signed: DataFrame) -> DataFrame:
    """``(size, key, id)`` of the smallest id of each class of equal sets."""
    return signed.where("size > 0").groupBy("size", "key").agg(F.min("id").alias("id"))


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Class of every document under links of n-gram Jaccard similarity of ``percent`` or more.

    Words are runs without ASCII white space, A-Z in lower case.  Returns ``doc_id``,
    ``n_shingles`` (distinct n-grams; the whole sequence counts as one if shorter) and
    ``component_id``, the smallest ``doc_id`` reachable over links.  Null, empty and blank texts
    have no n-gram and form classes of their own.  Ids must be distinct.
    """
    signed = stage(signatures(docs, length, percent), "signatures")
    firsts = stage(first_documents(signed), "first-documents")
    members = stage(signed.select("id", "size", "key")
                    .join(firsts.select("size", "key", F.col("id").alias("first")), ["size", "key"], "left")
                    .select("id", "size", F.coalesce("first", "id").alias("first")), "classes")
    prefixes = signed.select("id", "size", "prefix").join(firsts.select("id"), "id", "left_semi")
    blocks = stage(candidate_groups(prefixes, percent, _EXTRA), "blocks")
    links = (_full_sets(docs, blocks.select("id").distinct(), length).join(blocks, "id")
             .groupBy("group", "left", "right")
             .applyInArrow(lambda found: _cluster_block(found, percent), "a long, b long"))
    joined = components(links.where("a != b")).withColumnRenamed("id", "first")
    return members.join(joined, "first", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.coalesce("component", "first").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Documents without near duplicates of a smaller id: one stays of each linked class.

    Rows without an id, and those that repeat another row's id, are first told apart by it alone.
    """
    dropped = near_duplicates(docs.where("doc_id is not null").dropDuplicates(["doc_id"])) \
        .where("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*named(docs))


def document_ngram_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes of all stored documents by four-word n-grams at 85 % similarity."""
    return near_duplicates(table(spark, root, "documents"), length=4, percent=85)
