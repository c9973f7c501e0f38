"""Mixing and packing: exact round trips and totals."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sapwood.llm import mixing, packing


def test_targets_are_shared_by_weight_below_the_limit(spark):
    sources = spark.createDataFrame([("a", 2000), ("b", 10), ("c", 900), (None, 400)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    # 4965 words by weights 3, 1, 2, 3: "b" and null are full at 20 and 800, then "c" at 1658 is not
    assert found["b"] == 20 and found[None] == 800
    assert found["a"] == pytest.approx(4145 * 3 / 5) and found["c"] == pytest.approx(4145 * 2 / 5)


def test_each_source_meets_its_target(frame, odd_texts):
    texts = odd_texts + [f"w{i} " * (5 + i % 90) for i in range(300)]
    sources = [[None, "a", "b", "c"][i % 4] for i in range(len(texts))]
    rows = mixing.document_copies(frame(texts, sources)).collect()
    assert len(rows) == len(texts) and {r.copies for r in rows} <= {0, 1, 2}
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.copies * r["size"] for r in own) == pytest.approx(own[0].target, rel=0.02)
    assert sorted(rows) == sorted(mixing.document_copies(frame(texts, sources)).collect())


def test_mix_repeats_whole_rows(frame, odd_texts):
    docs = frame(odd_texts)
    mix = mixing.mixed(docs)
    copies = {r.doc_id: r.copies for r in mixing.document_copies(docs).collect()}
    assert mix.columns == docs.columns and mix.count() == sum(copies.values())
    assert mixing.mixed(docs.where("false")).count() == 0


def test_packing_keeps_every_token_once(frame, odd_texts):
    odd_texts = [*odd_texts, "It's (so), é. \u201d, x\u0301. A.. a<|endoftext|> <|ENDOFTEXT|> <|endoftext|>. don't!' 3.5, \u00a0b. C-d--"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, want = Tokenizer.from_file(path), set()
    for i, text in enumerate(odd_texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[start:start + 4096], "<u4")
            want.add((i, piece, start, len(part), zlib.crc32(part.tobytes())))
    pieces = packing.tokenized_pieces(frame(odd_texts), path)
    for group_tokens in (packing.GROUP_TOKENS, 8192):
        rows = packing.pack(pieces, group_tokens=group_tokens).collect()
        assert len(rows) == len(want) and {tuple(r)[:5] for r in rows} == want
        ends = {}
        for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == ends.get(r.sequence_id, 0)
            ends[r.sequence_id] = r.offset + r.length
        assert max(ends.values()) <= 4096
    assert packing.pack(pieces.where("false")).count() == 0


def test_bounds_never_exceed_a_packing():
    random = np.random.default_rng(3)
    for _ in range(50):
        lengths = random.integers(1, random.integers(2, 101), random.integers(1, 60))
        place = packing.best_fit_decreasing(lengths, 100)
        assert np.bincount(place, weights=lengths).max() <= 100
        assert packing.lower_bound(lengths, 100) <= place.max() + 1
    assert packing.lower_bound(np.array([51] * 7), 100) == 7
    assert packing.lower_bound(np.array([34] * 9), 100) == 5
