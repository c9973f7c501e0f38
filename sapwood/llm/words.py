"""Words of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than the six ASCII white-space characters (space, tab,
line feed, vertical tab, form feed, carriage return).  UTF-8 never uses those bytes inside a
longer character, so texts are split and hashed as bytes, without a Python object per word.

Hashes are 64-bit polynomial sums over the bytes (or over word hashes, for runs of words),
computed from one running total: the hash of any span costs two lookups and a product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

# Bytes outside terms: all ASCII but letters and digits.
NO_TERM = np.zeros(256, dtype=bool)
NO_TERM[:128] = True
NO_TERM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _base_powers(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of an odd base and of its inverse, modulo 2**64."""
    held = _powers.get(int(base))
    if held is None or len(held[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(base), -1, 2**64))
        tables = []
        for factor in (base, inverse):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        held = (tables[0], tables[1])
        if size <= 8 * SLICE_BYTES:
            _powers[int(base)] = held
    return held


class SpanHasher:
    """Hash of any span of a sequence of 64-bit codes; equal spans hash alike anywhere."""

    def __init__(self, codes: np.ndarray, base: np.uint64 = _WORD_BASE):
        powers, self._inverse = _base_powers(base, len(codes))
        self._total = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * powers[: len(codes)], out=self._total[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the spans ``[start, end)``, each at least one code long."""
        return mix((self._total[ends] - self._total[starts]) * self._inverse[starts]
                   + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """A run of consecutive rows: their bytes and the words in them.

    ``first[i]:first[i + 1]`` are row i's words; ``bounds`` likewise for its bytes.
    """

    row: int
    data: np.ndarray
    bounds: np.ndarray
    space: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    lower: bool

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        """The row, within this run, of each word."""
        return np.repeat(np.arange(len(self)), self.counts)

    def byte_hasher(self) -> SpanHasher:
        codes = _LOWER_CODES if self.lower else _BYTE_CODES
        return SpanHasher(codes[self.data], _BYTE_BASE)

    def word_hashes(self) -> np.ndarray:
        return self.byte_hasher().spans(self.starts, self.ends)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]: self.ends[i]].tobytes()


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of about ``slice_bytes``: ``(first row, bytes, bounds of the rows)``.

    A null text is empty.  A text longer than a slice makes a run of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offsets, values = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    everything = np.frombuffer(values, dtype=np.uint8) if values else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(at, at[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, everything[at[row]: at[end]], at[row: end + 1] - at[row]
        row = end


def split_words(column: pa.Array, lower: bool = False, slice_bytes: int = SLICE_BYTES,
                gaps: np.ndarray = _IS_SPACE) -> Iterator[Texts]:
    """Find the words of each slice of a string column; ``gaps`` flags the bytes between words.

    With ``lower``, hashes ignore the case of A-Z.
    """
    for row, data, bounds in text_slices(column, slice_bytes):
        yield _words(row, data, bounds, lower, gaps)


def _words(row: int, data: np.ndarray, bounds: np.ndarray, lower: bool, gaps: np.ndarray) -> Texts:
    space = gaps[data]
    begins = ~space
    stops = begins.copy()
    inner = np.ones(len(data) + 1, dtype=bool)
    inner[bounds] = False  # a word never runs on into the next row's text
    if len(data):
        begins[1:] &= space[:-1] | ~inner[1:-1]
        stops[:-1] &= space[1:] | ~inner[1:-1]
    starts = np.flatnonzero(begins)
    return Texts(row, data, bounds, space, starts, np.flatnonzero(stops) + 1,
                 np.searchsorted(starts, bounds), lower)
