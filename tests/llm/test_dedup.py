"""Duplicate detection against brute force over all pairs."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import time
from pathlib import Path

import numpy as np

from sapwood.llm import ngram_join, quality_rules, staging, substring_dedup
from sapwood.llm.similar_sets import BLOCK_TOKENS, candidate_groups


def words(text, lower=False):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found] if lower else found


def shingles(found, n):
    return {tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def similar(a, b, percent):
    return bool(a) and bool(b) and 100 * len(a & b) >= percent * len(a | b)


def test_classes_match_all_pairs(frame, odd_texts):
    sets = [shingles(words(t, True), 4) for t in odd_texts]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            root[i] = min([root[i], *(root[j] for j, b in enumerate(sets) if similar(a, b, 85))])
    rows = ngram_join.near_duplicates(frame(odd_texts), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_one_document_of_each_class_stays(frame, odd_texts):
    docs = frame(odd_texts).withColumnRenamed("lang", "id")
    kept = ngram_join.keep_one_of_each(docs)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and {0, 1, 2, 3, 5, 7} <= ids and not {4, 6} & ids


def test_large_groups_are_cut_into_blocks_that_hold_every_pair(spark):
    rows = [(i, 10, list(range(10))) for i in range(12)]
    prefixes = spark.createDataFrame(rows, "id long, size long, prefix array<long>")
    blocks = {}
    for r in candidate_groups(prefixes, 80, 5, block_tokens=40).collect():
        blocks.setdefault((r.group, r.left, r.right), set()).add(r.id)
    assert len(blocks) > 1 and BLOCK_TOKENS > 40
    assert all(any({i, j} <= b for b in blocks.values()) for i in range(12) for j in range(i))


def test_clusters_follow_chains():
    sets = [np.arange(i, i + 20) for i in (0, 2, 4, 100)]
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    assert ngram_join.linked_clusters(np.concatenate(sets), first, 80).tolist() == [0, 0, 0, 3]


def test_repeated_passages_match_every_window(frame, odd_texts):
    first, rows = {}, [words(t) for t in odd_texts]
    for i, found in enumerate(rows):
        for k in range(len(found) - 49):
            first.setdefault(tuple(found[k:k + 50]), i)
    result = {r.doc_id: r for r in substring_dedup.without_repeated_passages(frame(odd_texts)).collect()}
    for i, found in enumerate(rows):
        gone = {k + j for k in range(len(found) - 49) if first[tuple(found[k:k + 50])] < i for j in range(50)}
        kept = " ".join(w for k, w in enumerate(found) if k not in gone)
        assert (result[i].n_words, result[i].n_removed) == (len(found), len(gone))
        assert hashlib.sha256(result[i].text.encode()).digest() == hashlib.sha256(kept.encode()).digest()


def test_measures_of_repetition(frame):
    texts = [None, "a b c\na b c\n\nd #e", "é $x", "go on " * 60]
    rows = {r.doc_id: r for r in quality_rules.judge(frame(texts)).collect()}
    assert (rows[0].n_words, rows[0].word_chars, rows[0].base_failed, rows[0].kept) == (0, 0, True, False)
    assert (rows[1].n_words, rows[1].word_chars, rows[1].n_symbols, rows[1].n_dup_lines) == (8, 9, 1, 1)
    assert rows[1].n_repeat_words == 6 and rows[2].word_chars == 3
    assert rows[3].n_repeat_words == 120 and not rows[3].kept


def test_clean_prose_is_kept_with_its_columns(frame, odd_texts):
    docs = frame(odd_texts).withColumnRenamed("lang", "n_words")
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and {5, 6, 7, 8} <= {r.doc_id for r in kept.collect()}


def test_a_written_step_leaves_no_shuffle_files(spark):
    folder = Path(os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir()))

    def shuffled():
        return set(folder.glob("blockmgr-*/*/shuffle_*.data"))

    before = shuffled()
    rows = staging.stage(spark.range(1000).groupBy("id").count(), "counts")
    end = time.monotonic() + 10
    while (left := shuffled() - before) and time.monotonic() < end:
        time.sleep(0.1)
    assert rows.count() == 1000 and not left
