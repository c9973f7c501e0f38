"""Removal of long passages that an earlier document already holds, word for word.

The repeated passages of a corpus are paths in its de Bruijn graph: every window of words is an
edge to the next.  Storing each edge of each document is far too much, so paths are compacted
before anything is shuffled.  A window is assigned to its *anchor*, the k-mer of words with the
smallest hash inside it.  Neighbouring windows mostly share their anchor; such a run is a
non-branching path and is stored as one edge with a hash of all its words.  Documents that share
a passage share its anchors, wherever the passage stands.

Spark joins then compact equal paths to their earliest source.  Only where different paths meet
in one anchor, at the ends of shared passages, are the windows themselves compared, once per
distinct path.  Source coordinates turn both kinds of match into spans of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sapwood.llm.staging import KeyFilter, stage, table
from sapwood.llm.words import SpanHasher, Texts, mix, split_words

WINDOW_WORDS = 50
ANCHOR_WORDS = 8


def _running_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, built from spans of doubling width."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class _Paths:
    """Non-branching runs of the windows of one slice of texts."""

    def __init__(self, texts: Texts, window: int):
        k = min(ANCHOR_WORDS, window)
        self.hasher = SpanHasher(texts.word_hashes())
        n = len(texts.starts) - window + 1
        empty = np.zeros(0, dtype=np.int64)
        self.start, self.count, self.owner = empty, empty, empty
        self.anchor, self.key = empty, empty
        if n <= 0:
            return
        kmers = np.arange(len(texts.starts) - k + 1)
        lowest = _running_min(self.hasher.spans(kmers, kmers + k), window - k + 1)
        owner = texts.owners
        at = np.flatnonzero(owner[:n] == owner[window - 1:])  # windows inside one text
        if not len(at):
            return
        new = np.ones(len(at), dtype=bool)
        new[1:] = (lowest[at[1:]] != lowest[at[:-1]]) | (at[1:] != at[:-1] + 1)
        opens = np.flatnonzero(new)
        self.start = at[opens]
        self.count = np.diff(np.append(opens, len(at)))
        self.owner = owner[self.start]
        self.anchor = lowest[self.start].view(np.int64)
        self.key = self.hasher.spans(self.start, self.start + self.count + window - 1).view(np.int64)


def _path_in_document(doc: np.ndarray, key: np.ndarray) -> np.ndarray:
    """One hash for all places of a path in one document."""
    return mix(mix(doc.view(np.uint64)) + key.view(np.uint64)).view(np.int64)


def _paths(docs: DataFrame, window: int) -> DataFrame:
    """Compacted paths of every document: ``(doc_id, start, count, anchor, key, within)``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            for texts in split_words(batch.column(1)):
                found = _Paths(texts, window)
                doc, start = doc_ids[texts.row + found.owner], found.start - texts.first[found.owner]
                yield pa.record_batch({
                    "doc_id": doc, "start": start, "count": found.count, "anchor": found.anchor,
                    "key": found.key, "within": _path_in_document(doc, found.key)})

    return docs.mapInArrow(read, "doc_id long, start long, count long, anchor long, key long, within long")


def _windows(docs: DataFrame, paths: DataFrame, window: int) -> DataFrame:
    """``(hash, doc_id, start)`` of each window on the given paths, and possibly on a few others."""
    chosen = KeyFilter(paths, F.col("within"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            for texts in split_words(batch.column(1)):
                found = _Paths(texts, window)
                doc, start = doc_ids[texts.row + found.owner], found.start - texts.first[found.owner]
                held = chosen.test(_path_in_document(doc, found.key))
                count, opens = found.count[held], found.start[held]
                at = np.repeat(opens - np.cumsum(count) + count, count) + np.arange(count.sum())
                yield pa.record_batch({
                    "hash": found.hasher.spans(at, at + window).view(np.int64),
                    "doc_id": np.repeat(doc[held], count),
                    "start": at - np.repeat((found.start - start)[held], count)})

    return docs.mapInArrow(read, "hash long, doc_id long, start long")


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, start, count)``: runs of windows that also start in a document of smaller id.

    Each run covers the words from ``start`` to ``start + count + window - 1``.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    paths = stage(_paths(docs, window), "paths")
    distinct = stage(paths.groupBy("key").agg(
        F.min(F.struct("doc_id", "start", "anchor", "within")).alias("source"),
        F.max("doc_id").alias("last")).select("key", "source.*", "last"), "distinct-paths")
    sources = distinct.where("last > doc_id").select("key", F.col("doc_id").alias("source"))
    copied = paths.join(sources, "key").where("doc_id > source").select("doc_id", "start", "count")

    meeting = distinct.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).where("a < z")
    contested = distinct.join(meeting.select("anchor"), "anchor", "left_semi")
    windows = stage(_windows(docs, contested, window), "windows")
    first = (windows.groupBy("hash").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
             .where("source < last").select("hash", "source"))
    partly = windows.join(first, "hash").where("doc_id > source").select(
        "doc_id", "start", F.lit(1).cast("long").alias("count"))
    return copied.union(partly)


def _kept_texts(texts: Texts, spans: pa.ListArray, window: int) -> tuple[np.ndarray, list[bytes]]:
    """Words removed from each text, and the kept words of each joined by single spaces."""
    n = len(texts.starts)
    found, ends = spans.flatten(), spans.offsets.to_numpy() - spans.offsets[0].as_py()
    opens = found.field("start").to_numpy() + np.repeat(texts.first[:-1], np.diff(ends))
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, opens, 1)
    np.add.at(steps, opens + found.field("count").to_numpy() + window - 1, -1)
    gone = np.cumsum(steps[:-1]) > 0
    removed = np.concatenate([[0], np.cumsum(gone)])[texts.first]
    starts, stops = texts.starts[~gone], texts.ends[~gone]
    keep = np.zeros(len(texts.data) + 1, dtype=np.int64)
    keep[starts] += 1
    keep[stops] -= 1
    inside = np.cumsum(keep) > 0
    inside[stops] = True  # one separator after each kept word
    data = np.where(texts.space, 32, texts.data).astype(np.uint8)
    data = np.append(data, np.uint8(32))
    first = texts.first[:-1] - removed[:-1], texts.first[1:] - removed[1:]
    out = []
    for a, b in zip(*first):
        if a == b:
            out.append(b"")
        else:
            span = slice(starts[a], stops[b - 1])
            out.append(data[span][inside[span]].tobytes())
    return np.diff(removed), out


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` with every word of a repeated window taken out.

    A window is ``window`` consecutive words of one document; it is repeated if its words also
    start somewhere in a document with a smaller id.  Windows are judged on the input.  ``text``
    holds the kept words joined by one space.  Null and blank texts give an empty text.  Rows
    without an id are kept whole; ids must be distinct.
    """
    spans = repeated_spans(docs, window).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "count")).alias("spans"))
    empty = F.expr("cast(array() as array<struct<start:bigint,count:bigint>>)")
    joined = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(spans, "doc_id", "left")
              .withColumn("spans", F.coalesce("spans", empty)))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in split_words(batch.column(1)):
                part = batch.slice(texts.row, len(texts))
                removed, kept = _kept_texts(texts, part.column(2), window)
                yield pa.record_batch({
                    "doc_id": part.column(0), "n_words": texts.counts, "n_removed": removed,
                    "text": pa.array(kept, pa.binary()).cast(pa.string())})

    return joined.mapInArrow(rebuild, "doc_id long, n_words long, n_removed long, text string")


def document_substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Words left in every stored document once repeated passages are gone, with their digest."""
    return without_repeated_passages(table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
