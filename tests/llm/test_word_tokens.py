"""Ids of single words equal the tokenizer's own, whatever the cache holds."""

from __future__ import annotations

import os

import pyarrow as pa
from tokenizers import Tokenizer

from sapwood.llm import packing
from sapwood.llm.words import split_words
from tests.llm.conftest import prose

WORDS = ["Straße", "ÉTÉ", "été", "İstanbul", "ΣΟΦΟΣ", "ŉ", "ǅ", "中文字", "x y", "abc123", "don't", "сад", "ª", "ﬁx", "ǅa"]


def test_words_keep_their_ids_when_the_cache_overflows(monkeypatch):
    monkeypatch.setattr(packing, "_CACHED_WORDS", 60)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, held = Tokenizer.from_file(path), packing._WordTokens(path)
    assert held._letters.ids(["the", "été", "don't", "中"])[2:] == [None, None]
    for seed in range(30):
        texts = [prose(seed, 40), " ".join(WORDS), prose(7, 30), *WORDS]
        for run in split_words(pa.array(texts), lower=True):
            ids, ends = held.ids(run)
            for i, text in enumerate(texts):
                assert ids[ends[i]: ends[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
