"""Search results equal a plain scoring of every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from sapwood.llm import lexical_search
from tests.llm.conftest import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(t.translate(LOWER) for t in TERM.findall(text or ""))


def plain_search(texts, items, k):
    docs = {i: terms(t) for i, t in enumerate(texts) if terms(t)}
    n_docs, length = len(docs), sum(sum(d.values()) for d in docs.values())
    df = Counter(t for d in docs.values() for t in d)
    out = set()
    for item, text in enumerate(items):
        scores = []
        for doc, held in docs.items():
            m = 25 + 75 * sum(held.values()) * n_docs // length
            score = sum(c * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1000000000 * held[t] // (1000 * held[t] + 8 * m)) for t, c in terms(text).items() if t in held)
            scores += [(-score, doc)] if score > 0 else []
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.fixture(scope="module")
def items():
    return [prose(2, 40), prose(3, 30), prose(3, 30), "É É changed", "nothing-here", "", None, "one ONE one", *[prose(i, 25) for i in range(100, 140)]]


@pytest.mark.parametrize("small", [False, True])
def test_equal_to_scoring_every_pair(spark, frame, odd_texts, items, monkeypatch, small):
    if small:  # trees of several levels, several groups and several passes
        for name, value in (("_GROUP_TERMS", 60), ("_TREE_DOCUMENTS", 32), ("_NODE_DOCUMENTS", 8), ("_LEAF_DOCUMENTS", 2), ("_LEAF_ITEMS", 2)):
            monkeypatch.setattr(lexical_search, name, value)
    texts = odd_texts + [prose(100 + i % 60, 20 + i) for i in range(200)]
    asked = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = lexical_search.ranked_documents(frame(texts), asked, 5, 400 if small else 1 << 20)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_search(texts, items, 5)


def test_empty_tables_give_no_rows(spark, frame, items):
    asked = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert lexical_search.ranked_documents(frame(["a"]).where("false"), asked).count() == 0
    assert lexical_search.ranked_documents(frame(["a"]), asked.where("false")).count() == 0
    assert lexical_search.ranked_documents(frame([None, ""]), asked).count() == 0
