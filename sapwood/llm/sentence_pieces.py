"""SentencePiece ids of whole texts, with each distinct marked word segmented only once.

SentencePiece marks every space with a symbol of its own before it merges characters to pieces.
Where no piece of the model goes on from another character into a mark, text falls apart before
each run of marks into *marked words* that are segmented independently.  Tasks read their texts in
large blocks.  Each block has a table of its distinct marked words, which the model segments, and
every text looks the ids of its words up by their place in that table.

The tables stay inside the tasks.  One table for the whole corpus would save some segmenting, but
its join moves more bytes than the texts have.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sapwood.llm.staging import table
from sapwood.llm.words import text_slices

BLOCK_BYTES = 1 << 24
_BATCH_WORDS = 4096
_MARK = "▁"

_processors: dict = {}


def _processor(model: str):
    """The model at a path, loaded once in each Python process."""
    if model not in _processors:
        from sentencepiece import SentencePieceProcessor

        _processors[model] = SentencePieceProcessor(model_file=model)
    return _processors[model]


def check_model(model: str) -> None:
    """Raise unless the model marks the start of a text, keeps all spaces and never joins words."""
    processor = _processor(model)
    pieces = [processor.id_to_piece(i) for i in range(len(processor))]
    if any(_MARK in piece.lstrip(_MARK) for piece in pieces):
        raise ValueError(f"{model} has pieces that cross from one word into the next")
    if processor.decode(processor.encode(" a  b ")) != " a  b " or not processor.encode("a", out_type=str)[0].startswith(_MARK):
        raise ValueError(f"{model} drops white space or does not mark the start of a text")


def marked_words(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The marked words of texts laid end to end, and where each text's begin.

    A text that is not empty gets one space in front.  A word starts at a run of spaces and goes
    on to the next; a mark that stands in the text itself counts as a space of the run it opens.
    """
    filled = np.diff(bounds) > 0
    data = np.insert(data, bounds[:-1][filled], 32)
    bounds = bounds + np.concatenate([[0], np.cumsum(filled)])
    mark = data == 32
    after = np.ones(len(data) + 1, dtype=bool)  # whether a mark ends right before a place
    after[1:] = mark
    after[3:] |= (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
    opens = mark & ~after[:-1]
    opens[bounds[:-1][filled]] = True
    starts = np.flatnonzero(opens)
    offsets = np.append(starts, len(data)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))
    return words.dictionary_encode(), np.searchsorted(starts, bounds)


def _segmented(words: pa.Array, model: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the marked words in order, and where each word's begin."""
    processor = _processor(model)
    lone = [processor.piece_to_id(_MARK)]
    ids, lengths = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for start in range(0, len(words), _BATCH_WORDS):
        # The model itself puts one mark in front, and none before an empty text.
        texts = [word[1:] for word in words.slice(start, _BATCH_WORDS).to_pylist()]
        found = [own if text else lone for text, own in zip(texts, processor.encode(texts, num_threads=1))]
        lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids.append(np.fromiter(chain.from_iterable(found), np.int32))
    return np.concatenate(ids), np.cumsum(np.concatenate(lengths))


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``(doc_id, ids)``: the ids that the model at path ``model`` gives each row's whole ``text``.

    No begin or end id is added and nothing is sampled.  A null or empty text has no ids.  Rows
    are independent: ids may repeat or be null.  ``model`` is a file that all executors can read;
    :func:`check_model` says which models qualify.
    """
    check_model(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(1), BLOCK_BYTES):
                words, first = marked_words(data, bounds)
                ids, ends = _segmented(words.dictionary, model)
                word = words.indices.to_numpy()
                lengths = ends[word + 1] - ends[word]
                total = np.concatenate([[0], np.cumsum(lengths)])
                found = ids[np.repeat(ends[word] - total[:-1], lengths) + np.arange(total[-1])]
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(row, len(bounds) - 1),
                    "ids": pa.ListArray.from_arrays(pa.array(total[first].astype(np.int32)), pa.array(found))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """Adds ``text`` to rows with ``doc_id`` and ``ids``: what the model decodes all their ids to."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(model)
        for batch in batches:
            ends = batch.column(1).offsets.to_numpy()
            ids = batch.column(1).values.to_numpy()
            texts = [processor.decode(ids[a:b].tolist()) if b > a else "" for a, b in zip(ends[:-1], ends[1:])]
            yield pa.record_batch({"doc_id": batch.column(0), "ids": batch.column(1), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>"))).mapInArrow(
        decode, "doc_id long, ids array<int>, text string")


def document_piece_digests(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and a digest of the text they decode to.

    ``model`` is by default ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_ids(encode_texts(table(spark, root, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
