"""Best-fit packing of tokenized documents into training sequences, certified by lower bounds.

Documents are tokenized, cut only where they exceed a sequence, and packed whole.  Pieces are
dealt at random over groups of a fixed expected size; each group packs its pieces by best-fit
decreasing and computes a lower bound on its number of sequences from dual feasible functions.
A group that meets its bound is certified and keeps its full sequences.  What is loose, the
least filled sequence of every certified group and all unfilled ones of a group with a gap, is
exchanged: its documents are dealt anew over fewer groups and packed again, until one group
is left or a round changes nothing.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from dataclasses import replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sapwood.llm.staging import stage, table
from sapwood.llm.words import Texts, split_words

SEQUENCE_TOKENS = 4096
GROUP_TOKENS = 1 << 20  # expected tokens dealt to one group
_CACHED_WORDS = 1 << 18
_BATCH_WORDS = 4096

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_CLOSING = np.zeros(256, dtype=bool)
_CLOSING[list(b"!\"#$%&()*+,-./:;=?@[]")] = True

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_ITEM = f"struct<{', '.join(f.replace(' ', ':', 1) for f in _PIECES.split(', '))}>"


def _units(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words cut before closing punctuation: ``(starts, ends, first unit of each text)``.

    Only ASCII marks that end a word right after an ASCII letter are cut off; a tokenizer that
    keeps letters and marks apart gives the parts the tokens that they have in the word.
    """
    marks = _CLOSING[texts.data]
    opens = np.flatnonzero(marks[1:] & _LETTER[texts.data[:-1]]) + 1
    word = np.searchsorted(texts.starts, opens, side="right") - 1
    others = np.concatenate([[0], np.cumsum(~marks)])
    opens = opens[(opens > texts.starts[word]) & (others[texts.ends[word]] == others[opens])] if len(word) else opens
    starts, ends = (np.sort(np.concatenate([x, opens]), kind="stable") for x in (texts.starts, texts.ends))
    return starts, ends, np.searchsorted(starts, texts.bounds)


class _LetterTokens:
    """Token ids of words made of letters alone, straight from a tokenizer's merges.

    Such words skip the patterns that split text, which cost more than the merges.  Letters are
    Latin, Greek or Cyrillic ones; :meth:`ids` gives None for other words, and for all words if the
    tokenizer treats letters in another way.
    """

    def __init__(self, tokenizer):
        self._tokenizer, self._spelling = tokenizer, {}
        probe = ["the", "Straße", "ÉTÉ", "Niño", "сад", "ΣΟΦΟΣ", "unrepeatable"]
        try:
            self._plain = self.ids(probe) == [e.ids for e in tokenizer.encode_batch(probe, add_special_tokens=False)]
        except Exception:  # parts that a tokenizer may lack, or characters its merges don't know
            self._plain = False

    def _spelled(self, word: str) -> str:
        """The word in the characters that stand for its bytes."""
        for letter in word:
            if ord(letter) not in self._spelling:
                (shown, _), = self._tokenizer.pre_tokenizer.pre_tokenize_str(letter)
                self._spelling[ord(letter)] = shown
        return word.translate(self._spelling)

    def ids(self, words: list[str]) -> list[list[int] | None]:
        found: list[list[int] | None] = [None] * len(words)
        at = [i for i, word in enumerate(words) if word.isalpha() and max(word) < "\u0530"]
        if not at or not getattr(self, "_plain", True):
            return found
        tokenize = self._tokenizer.model.tokenize
        for i, word in zip(at, self._tokenizer.normalizer.normalize_str(" ".join(words[i] for i in at)).split(" ")):
            if word.isascii():
                found[i] = [token.id for token in tokenize(word)]
            elif word.isalpha():
                found[i] = [token.id for token in tokenize(self._spelled(word))]
        return found


class _WordTokens:
    """Token ids of words and marks, each distinct one tokenized once.

    Valid for tokenizers that ignore the case of A-Z and never merge across white space or from
    letters to marks.  A full cache drops the words met in one run of texts only.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self._tokenizer = Tokenizer.from_file(path)
        self._letters = _LetterTokens(self._tokenizer)
        self._known: dict[int, int] = {}
        self._ids = np.zeros(0, dtype=np.uint32)
        self._ends = np.zeros(1, dtype=np.int64)
        self._uses = np.zeros(0, dtype=np.int32)

    def _make_room(self) -> None:
        """Keep words used more than once, at most half of what the cache holds."""
        kept = np.flatnonzero(self._uses > 1)
        if len(kept) > _CACHED_WORDS // 2:
            kept = np.sort(kept[np.argsort(-self._uses[kept], kind="stable")[: _CACHED_WORDS // 2]])
        lengths = self._ends[kept + 1] - self._ends[kept]
        total = np.concatenate([[0], np.cumsum(lengths)])
        self._ids = self._ids[np.repeat(self._ends[kept] - total[:-1], lengths) + np.arange(total[-1])]
        self._ends, self._uses = total, self._uses[kept] // 2
        keys = np.fromiter(self._known, np.int64, len(self._known))
        self._known = dict(zip(keys[kept].tolist(), range(len(kept))))

    def _learn(self, keys: list[int], words: list[str]) -> None:
        ids, lengths = [self._ids], []
        for i in range(0, len(words), _BATCH_WORDS):
            some = words[i: i + _BATCH_WORDS]
            found = self._letters.ids(some)
            rest = [j for j, own in enumerate(found) if own is None]
            for j, e in zip(rest, self._tokenizer.encode_batch_fast([some[j] for j in rest], add_special_tokens=False)):
                found[j] = e.ids
            lengths += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        self._known.update(zip(keys, range(len(self._known), len(self._known) + len(keys))))
        self._ids = np.concatenate(ids)
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(lengths, dtype=np.int64)])
        self._uses = np.concatenate([self._uses, np.zeros(len(keys), np.int32)])

    def ids(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and where each text's begin."""
        if len(self._known) > _CACHED_WORDS:
            self._make_room()
        starts, ends, first = _units(texts)
        hashes = texts.byte_hasher().spans(starts, ends)
        special = np.flatnonzero((texts.data[:-1] == 60) & (texts.data[1:] == 124))  # <| may open a special token
        exact = np.unique(np.searchsorted(starts, special, side="right") - 1)
        hashes[exact] = replace(texts, lower=False).byte_hasher().spans(starts[exact], ends[exact]) if len(exact) else 0
        distinct, at, back = np.unique(hashes.view(np.int64), return_index=True, return_inverse=True)
        keys, known = distinct.tolist(), self._known
        new = [i for i, key in enumerate(keys) if key not in known]
        if new:
            data = texts.data.tobytes()
            self._learn([keys[i] for i in new], [data[starts[j]: ends[j]].decode("utf-8", "replace") for j in at[new]])
        entry = np.fromiter(map(known.__getitem__, keys), np.int64, len(keys))
        self._uses[entry] += 1
        entry = entry[back]
        lengths = self._ends[entry + 1] - self._ends[entry]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[np.repeat(self._ends[entry] - total[:-1], lengths) + np.arange(total[-1])]
        return ids, total[first]


_tokenizers: dict[str, _WordTokens] = {}


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                     end_id: int = 1) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each row's ``text``, in order.

    A text's tokens are those of the tokenizer file without special tokens, then ``end_id``; a
    null or empty text is ``end_id`` alone.  Rows: ``doc_id``, ``piece`` from 0, ``start`` (tokens
    before it), ``length`` and ``ids_crc32`` over the ids as little-endian 32-bit numbers.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizers.get(tokenizer) or _tokenizers.setdefault(tokenizer, _WordTokens(tokenizer))
        for batch in batches:
            doc_ids = batch.column(0)
            for texts in split_words(batch.column(1), lower=True):
                ids, ends = words.ids(texts)
                rows: list[tuple[int, int, int, int, int]] = []
                for i in range(len(texts)):
                    own = np.append(ids[ends[i]: ends[i + 1]], np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start: start + capacity]
                        rows.append((texts.row + i, piece, start, len(part), zlib.crc32(part.tobytes())))
                row, piece, start, length, crc = (pa.array(x) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(row), piece.cast(pa.int32()), start, length, crc],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, _PIECES)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Fewest sequences that can hold these pieces, as far as dual feasible functions show.

    Each function maps lengths so that any set that fits a sequence still sums to at most one;
    the sum over all pieces is then a lower bound.  Used are the identity, the functions that
    round lengths over half, drop those below a threshold and keep the rest, and those that
    round to multiples of ``1 / (k + 1)``.
    """
    held = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int((held * size).sum()) // capacity)
    count = np.concatenate([np.cumsum(held[::-1])[::-1], [0]])  # pieces of at least this length
    total = np.concatenate([np.cumsum((held * size)[::-1])[::-1], [0]])
    threshold = np.arange(1, capacity // 2 + 1)
    large = capacity - threshold + 1
    middle = total[threshold] - total[large]
    best = max(best, int((count[large] + -(-middle // capacity)).max(initial=0)))
    for k in range(2, 21):
        scaled = size * (k + 1)
        whole = scaled % capacity == 0
        worth = np.where(whole, size * k, scaled // capacity * capacity)  # in 1 / (k * capacity)
        best = max(best, -(-int((held * worth).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece: longest first, into the fullest open sequence with room.

    Open sequences are stacked by their free room; one integer's bits say which rooms occur.
    """
    place = np.empty(len(lengths), dtype=np.int64)
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            into = stacks[room].pop()
            if not stacks[room]:
                rooms ^= 1 << room
        else:
            room, into, opened = capacity, opened, opened + 1
        place[i] = into
        left = room - length
        if left:
            if not stacks[left]:
                rooms |= 1 << left
            stacks[left].append(into)
    return place


def _pack_groups(dealt: DataFrame, groups: int, last: bool, round_no: int, capacity: int) -> DataFrame:
    """Sequences of each group, ``(sequence_id, loose, items)``, from rows of ``items``."""
    first = F.col("items")[0]
    dealt = dealt.select("items", F.pmod(F.xxhash64(first["doc_id"], first["piece"], F.lit(round_no)),
                                         F.lit(groups)).alias("group"))

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        found = pa.Table.from_struct_array(rows["items"].combine_chunks().flatten())
        found = found.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = found["length"].to_numpy()
        place = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(place, weights=lengths).astype(np.int64)
        certified = len(filled) == lower_bound(lengths, capacity)
        loose = np.zeros(len(filled), dtype=bool)
        if not last:
            loose = np.arange(len(filled)) == filled.argmin() if certified else filled < capacity
        order = np.argsort(place, kind="stable")
        row = pa.StructArray.from_arrays(
            [found[name].combine_chunks().take(pa.array(order))
             for name in ("doc_id", "piece", "start", "length", "ids_crc32")],
            names=["doc_id", "piece", "start", "length", "ids_crc32"])
        ends = np.concatenate([[0], np.cumsum(np.bincount(place))]).astype(np.int32)
        ids = (round_no << 56) + (key[0].as_py() << 24) + np.arange(len(filled))
        return pa.table({"sequence_id": pa.array(ids, pa.int64()), "loose": pa.array(loose),
                         "items": pa.ListArray.from_arrays(pa.array(ends), row)})

    return dealt.groupBy("group").applyInArrow(
        pack, f"sequence_id long, loose boolean, items array<{_ITEM}>")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Place every piece in a sequence of at most ``capacity`` tokens; no piece is cut or lost.

    ``pieces`` as from :func:`tokenized_pieces`; rows may repeat.  Adds ``sequence_id`` and
    ``offset``, the tokens before the piece in its sequence.  An empty table gives an empty one.
    """
    item = F.struct("doc_id", "piece", "start", "length", "ids_crc32")
    dealt = stage(pieces.select(F.array(item).alias("items")), "pieces")
    sequences, round_no, before = [], 0, None
    while True:
        tokens = dealt.agg(F.sum(F.expr("aggregate(items.length, 0L, (sum, n) -> sum + n)"))).first()[0] or 0
        groups = max(1, math.ceil(tokens / group_tokens))
        last = groups == 1 or (before is not None and tokens >= before)
        packed = stage(_pack_groups(dealt, groups, last, round_no, capacity), "sequences")
        sequences.append(packed.where("not loose"))
        if last:
            break
        dealt = packed.where("loose").select("items")
        before, round_no = tokens, round_no + 1
    held = sequences[0]
    for more in sequences[1:]:
        held = held.union(more)
    earlier = "aggregate(slice(items, 1, at), 0L, (sum, item) -> sum + item.length)"
    return (held.select("sequence_id", "items", F.posexplode("items").alias("at", "item"))
            .select("item.*", "sequence_id", F.expr(earlier).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize and pack documents; ``tokenizer`` is a tokenizer file all executors can read.

    By default it is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tokenized_pieces(docs, path))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents packed into sequences of 4096 tokens."""
    return pack_documents(table(spark, root, "documents"))
