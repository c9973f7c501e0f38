"""Ids and decoded texts equal those that the SentencePiece library gives whole texts."""

from __future__ import annotations

import os

import pytest
from sentencepiece import SentencePieceProcessor

from sapwood.llm import sentence_pieces


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


ODD = [" ", "  ", "a  ", "  a", "a▁b", "a▁ b", "▁", " ▁▁  x", "x ▁", "<s> </s><unk>", "\x00a\tb\r\nc",
       "\U0001d54f <0x0A>", " 　x", "é ﬁ", "word" * 5000, " " * 3001, "A a A a a"]


@pytest.mark.parametrize("block_bytes", [1 << 24, 100])
def test_ids_and_decoded_texts_equal_the_library(frame, odd_texts, model, monkeypatch, block_bytes):
    monkeypatch.setattr(sentence_pieces, "BLOCK_BYTES", block_bytes)
    texts, processor = odd_texts + ODD, SentencePieceProcessor(model_file=model)
    rows = sentence_pieces.decode_ids(sentence_pieces.encode_texts(frame(texts), model), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = processor.encode(texts[row.doc_id] or "")
        assert row.ids == want, texts[row.doc_id][:50]
        assert row.text == processor.decode(want)


def test_repeated_null_and_missing_rows(spark, frame, model):
    twice = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "b"), (2, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, len(r.ids)) for r in sentence_pieces.encode_texts(twice, model).collect())
    assert found == [(0, 1), (1, 2), (1, 2), (2, 0)]
    assert sentence_pieces.encode_texts(frame(["a"]).where("false"), model).count() == 0
