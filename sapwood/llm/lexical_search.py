"""Ranked lexical search of many items at once over all documents, pruned by two trees.

Terms are runs of letters, digits and non-ASCII characters; only A-Z are lower-cased.  A document
scores the summed weights of an item's terms, each times a factor that grows with the term's
occurrences and shrinks with the document's length.  All of it is integer arithmetic, so scores do
not depend on how the work was split.

The items' terms are the only coordinates that matter.  One pass over the texts keeps, for each
document, its length and how often it holds those terms; counts over all documents give the
weights.  Each task then searches its own documents for all items: documents and items each form a
tree whose nodes hold the largest value of every coordinate.  The product of two nodes bounds every
score between their members.  Where it lies below the weakest of the best scores that the node's
items already have, all pairs under the two nodes are skipped, and no result can be lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sapwood.llm.staging import stage, table
from sapwood.llm.words import NO_TERM, Texts, split_words

MAX_BATCH_TERMS = 1 << 20  # terms of the items that are searched in one pass
_GROUP_TERMS = 1 << 13  # coordinates of one group of items
_TREE_DOCUMENTS = 1 << 10
_NODE_DOCUMENTS = 1 << 7
_LEAF_DOCUMENTS = 1 << 4
_LEAF_ITEMS = 1 << 3
_LEAVES_AT_ONCE = 8
_FACTOR_LIMIT = 1_000_000  # no factor reaches it


def _counted(keys: np.ndarray, owners: np.ndarray, rows: int) -> tuple[pa.ListArray, pa.ListArray]:
    """Distinct keys of each row in ascending order, and how often each occurs in it."""
    order = np.lexsort((keys, owners))
    keys, owners = keys[order], owners[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    first = np.flatnonzero(new)
    ends = pa.array(np.searchsorted(owners[first], np.arange(rows + 1)).astype(np.int32))
    counts = np.diff(np.append(first, len(keys))).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(keys[first])), pa.ListArray.from_arrays(ends, pa.array(counts))


def _item_terms(items: DataFrame) -> DataFrame:
    """``(item_id, term, count)`` with terms as hashes; rows that share an id are one item."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in split_words(batch.column(1), lower=True, gaps=NO_TERM):
                terms, counts = _counted(texts.word_hashes().view(np.int64), texts.owners, len(texts))
                yield pa.record_batch({"item_id": batch.column(0).slice(texts.row, len(texts)),
                                       "terms": terms, "counts": counts})

    found = (items.where("item_id is not null").select(F.col("item_id").cast("long"), "text").distinct()
             .mapInArrow(read, "item_id long, terms array<long>, counts array<int>"))
    return (found.select("item_id", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
            .groupBy("item_id", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("count")))


def _held_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``(doc_id, n, terms, counts)``: length in terms, and the vocabulary's terms in each document.

    Terms are given by their place in ``vocabulary``, sorted hashes.  Documents without terms are left out.
    """
    def places(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        hashes = texts.word_hashes().view(np.int64)
        place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        held = vocabulary[place] == hashes
        return place[held].astype(np.int32), texts.owners[held]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in split_words(batch.column(1), lower=True, gaps=NO_TERM):
                terms, counts = _counted(*places(texts), len(texts))
                yield pa.record_batch({"doc_id": batch.column(0).slice(texts.row, len(texts)),
                                       "n": texts.counts, "terms": terms, "counts": counts}
                                      ).filter(pa.array(texts.counts > 0))

    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(read, "doc_id long, n long, terms array<int>, counts array<int>"))


@dataclass
class Postings:
    """Rows with counts of terms, laid end to end: ``first[i]:first[i + 1]`` are row i's terms."""

    ids: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    first: np.ndarray

    def take(self, rows: np.ndarray) -> Postings:
        lengths = self.first[rows + 1] - self.first[rows]
        total = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(self.first[rows] - total[:-1], lengths) + np.arange(total[-1])
        return Postings(self.ids[rows], self.terms[at], self.values[at], total)

    def dense(self, column: np.ndarray, width: int, kind: type) -> np.ndarray:
        """One line of coordinates for each row; ``column`` places each term, or is -1."""
        at = column[self.terms]
        held = at >= 0
        out = np.zeros((len(self.ids), width), dtype=kind)
        out[np.repeat(np.arange(len(self.ids)), np.diff(self.first))[held], at[held]] = self.values[held]
        return out

    def alike(self, rank: np.ndarray) -> np.ndarray:
        """An order of the rows that puts those with the same frequent terms together."""
        place = rank[self.terms]
        bits = np.where(place < 63, np.int64(1) << (62 - np.minimum(place, 62)), 0)
        total = np.concatenate([[0], np.cumsum(bits)])
        return np.argsort(total[self.first[1:]] - total[self.first[:-1]], kind="stable")


def _maxima(lines: np.ndarray, size: int) -> np.ndarray:
    """The largest value of each coordinate in every ``size`` lines."""
    return np.maximum.reduceat(lines, np.arange(0, len(lines), size), axis=0)


class ItemGroup:
    """A tree over items that share some thousand coordinates, with each item's best documents so far."""

    def __init__(self, items: Postings, n_terms: int, k: int):
        self.ids, self.k = items.ids, k
        used = np.unique(items.terms)
        self.column = np.full(n_terms, -1)
        self.column[used] = np.arange(len(used))
        totals = np.add.reduceat(items.values, items.first[:-1])
        # Sums below 2**53 are exact in doubles, which multiply much faster.
        self.kind = np.float64 if int(totals.max()) * _FACTOR_LIMIT < 2**53 else np.int64
        self.lines = items.dense(self.column, len(used), self.kind)
        self.leaves, self.top = _maxima(self.lines, _LEAF_ITEMS), self.lines.max(axis=0)
        self.scores = np.zeros((len(self.ids), k), dtype=np.int64)
        self.found = np.full((len(self.ids), k), np.iinfo(np.int64).max)

    def search(self, documents: Postings) -> None:
        """Look at a tree's worth of documents; keep the ``k`` best of each item."""
        lines = documents.dense(self.column, self.lines.shape[1], self.kind)
        leaves = _maxima(lines, _LEAF_DOCUMENTS)
        nodes = _maxima(leaves, _NODE_DOCUMENTS // _LEAF_DOCUMENTS)
        near = np.flatnonzero(nodes @ self.top >= max(1, self.scores[:, -1].min()))
        per_node = _NODE_DOCUMENTS // _LEAF_DOCUMENTS
        open_leaves = (near[:, None] * per_node + np.arange(per_node)).ravel()
        open_leaves = open_leaves[open_leaves < len(leaves)]
        if not len(open_leaves):
            return
        bounds = leaves[open_leaves] @ self.leaves.T
        for leaf in range(len(self.leaves)):
            self._search_leaf(leaf, bounds[:, leaf], open_leaves, lines, documents.ids)

    def _search_leaf(self, leaf: int, bounds: np.ndarray, leaves: np.ndarray, lines: np.ndarray, ids: np.ndarray) -> None:
        items = slice(leaf * _LEAF_ITEMS, (leaf + 1) * _LEAF_ITEMS)
        order = np.argsort(-bounds, kind="stable")
        for begin in range(0, len(order), _LEAVES_AT_ONCE):
            some = order[begin: begin + _LEAVES_AT_ONCE]
            some = some[bounds[some] >= max(1, self.scores[items, -1].min())]
            if not len(some):
                return
            rows = (leaves[some][:, None] * _LEAF_DOCUMENTS + np.arange(_LEAF_DOCUMENTS)).ravel()
            rows = rows[rows < len(lines)]
            scores = (self.lines[items] @ lines[rows].T).astype(np.int64)
            for item, line in enumerate(scores, items.start):
                better = np.flatnonzero(line >= max(1, self.scores[item, -1]))
                if len(better):
                    score = np.concatenate([self.scores[item], line[better]])
                    found = np.concatenate([self.found[item], ids[rows[better]]])
                    best = np.lexsort((found, -score))[: self.k]
                    self.scores[item], self.found[item] = score[best], found[best]


def _item_groups(items: Postings, rank: np.ndarray, k: int) -> list[ItemGroup]:
    """Items in groups of similar ones, each with a bounded number of terms."""
    items = items.take(items.alike(rank))
    groups, begin = [], 0
    while begin < len(items.ids):
        end = int(np.searchsorted(items.first, items.first[begin] + _GROUP_TERMS, side="right")) - 1
        end = max(end, begin + 1)
        groups.append(ItemGroup(items.take(np.arange(begin, end)), len(rank), k))
        begin = end
    return groups


def _searched(vectors: DataFrame, items: Postings, df: np.ndarray, n_docs: int, length: int, k: int) -> DataFrame:
    """The ``k`` best documents of each item among those that one task reads."""
    rank = np.empty(len(df), dtype=np.int64)
    rank[np.argsort(-df, kind="stable")] = np.arange(len(df))

    def factors(batch: pa.RecordBatch) -> Postings:
        ends = batch.column(2).offsets.to_numpy().astype(np.int64)
        tf = batch.column(3).flatten().to_numpy().astype(np.int64)
        share = 25 + 75 * batch.column(1).to_numpy() * n_docs // length
        values = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(share, np.diff(ends)))
        return Postings(batch.column(0).to_numpy(), batch.column(2).flatten().to_numpy(), values, ends - ends[0])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = _item_groups(items, rank, k)
        for batch in batches:
            documents = factors(batch)
            order = documents.alike(rank)
            for begin in range(0, len(order), _TREE_DOCUMENTS):
                some = documents.take(order[begin: begin + _TREE_DOCUMENTS])
                for group in groups:
                    group.search(some)
        for group in groups:
            real = group.scores > 0
            yield pa.record_batch({"item_id": np.broadcast_to(group.ids[:, None], real.shape)[real],
                                   "doc_id": group.found[real], "score": group.scores[real]})

    return vectors.mapInArrow(search, "item_id long, doc_id long, score long")


def _search_batch(docs: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """Search for a batch of items whose terms together are few enough to reach every task."""
    held = terms.orderBy("item_id", "term").toArrow()
    item, term, count = (held[name].to_numpy() for name in ("item_id", "term", "count"))
    vocabulary, place = np.unique(term, return_inverse=True)
    vectors = stage(_held_terms(docs, vocabulary), "held-terms")
    n_docs, length = vectors.agg(F.count(F.lit(1)), F.sum("n")).first()
    df = np.zeros(len(vocabulary), dtype=np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in df], dtype=np.int64)
    ids, first = np.unique(item, return_index=True)
    items = Postings(ids, place, count * weight[place], np.append(first, len(item)))
    return _searched(vectors, items, df, n_docs, length or 1, k)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, batch_terms: int = MAX_BATCH_TERMS) -> DataFrame:
    """The ``k`` documents with the highest scores for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  Ranks start at 1;
    equal scores rank by ``doc_id``.  Documents that hold no term of an item are never returned, so
    an item may have fewer rows or none.  Null and empty texts have no terms.  Rows without an id
    take no part.  Items are searched in batches of about ``batch_terms`` terms, each in one pass over the
    documents, so what reaches the tasks stays small however many items there are.
    """
    spark = docs.sparkSession
    terms = stage(_item_terms(items), "item-terms")
    batches = math.ceil(terms.count() / batch_terms)
    best = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for batch in range(batches):
        some = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(batches)) == batch)
        if not some.isEmpty():
            best = best.union(_search_batch(docs, some, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score").where(F.col("rank") <= k)


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to find what a corpus has of a benchmark."""
    return ranked_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
