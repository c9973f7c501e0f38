"""Quality rules from repetition: how much of a text lies inside repeated n-grams and lines.

Texts that repeat themselves teach a model to repeat.  For several n-gram lengths, every
n-gram of a text gets a rolling hash; the characters of words inside an n-gram that occurs
before in the same text are counted once and set against all characters in words.  Repeated
lines are measured likewise.  A text fails where one of these shares passes its limit.

Longer n-grams have lower limits, since long exact repeats are rarer in normal prose.  One short
line said twice is normal at any length, so every text may repeat a few words on top of the share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sapwood.llm.staging import packed_rows, table
from sapwood.llm.words import SpanHasher, Texts, mix, split_words

# Largest share of a text's word characters inside repeated n-grams, by n-gram length, and in
# repeated lines; and the words of usual length that may repeat besides.
NGRAM_LIMITS = {5: 0.06, 7: 0.05, 10: 0.04}
LINE_LIMIT = 0.05
FREE_WORDS = 12
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _later(keys: np.ndarray) -> np.ndarray:
    """Marks each key that is equal to an earlier one."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return again


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Marks each key that occurs twice or more."""
    ranked = np.sort(keys)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _covered(marks: np.ndarray, at: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Words inside a marked n-gram, given where each n-gram starts."""
    steps = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(steps, at[marks], 1)
    np.add.at(steps, at[marks] + length, -1)
    return np.cumsum(steps[:-1]) > 0


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def _line_measures(texts: Texts, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines with a word that equal an earlier line, and the characters of their words."""
    breaks = texts.data == 10
    cuts = np.unique(np.concatenate([texts.bounds, np.flatnonzero(breaks) + 1]))
    starts, ends = cuts[:-1], cuts[1:]
    ends = ends - breaks[ends - 1]
    first = np.searchsorted(texts.starts, starts)
    last = np.searchsorted(texts.starts, ends)
    worded = last > first
    starts, ends, first, last = (x[worded] for x in (starts, ends, first, last))
    owner = np.searchsorted(texts.bounds, starts, side="right") - 1
    keys = texts.byte_hasher().spans(starts, ends) ^ mix(owner.astype(np.uint64))
    again = _later(keys)
    total = np.concatenate([[0], np.cumsum(chars)])
    width = total[last] - total[first]
    n = len(texts)
    return (np.bincount(owner[again], minlength=n),
            np.bincount(owner[again], weights=width[again], minlength=n).astype(np.int64))


def _measure(texts: Texts, lengths: list[int]) -> dict[str, np.ndarray]:
    n_words = len(texts.starts)
    points = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    chars = points[texts.ends] - points[texts.starts]
    owner = texts.owners
    room = texts.first[owner + 1] - np.arange(n_words)  # words from here to the text's end
    hasher, salt = SpanHasher(texts.word_hashes()), mix(owner.astype(np.uint64))

    def ngrams(length: int) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(room >= length)
        return at, hasher.spans(at, at + length) ^ salt[at]

    at, keys = ngrams(3)
    dup_lines, dup_line_chars = _line_measures(texts, chars)
    out = {
        "n_words": texts.counts,
        "word_chars": _per_text(chars, texts.first),
        "n_symbols": _per_text(_SYMBOLS[texts.data], texts.bounds),
        "n_dup_lines": dup_lines,
        "n_repeat_words": _per_text(_covered(_repeated(keys), at, 3, n_words), texts.first),
        "dup_line_chars": dup_line_chars,
    }
    for length in lengths:
        at, keys = ngrams(length)
        inside = _covered(_later(keys), at, length, n_words)
        out[f"dup_{length}gram_chars"] = _per_text(np.where(inside, chars, 0), texts.first)
    return out


def repetition_measures(docs: DataFrame, lengths: list[int] | None = None) -> DataFrame:
    """Add the measures of each row's ``text`` as long columns; nothing else changes.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words in
    three-word windows that occur at least twice), ``dup_line_chars`` and one
    ``dup_<n>gram_chars`` for each length: characters of words inside an n-gram or line that
    occurred before.  A null or empty text measures zero throughout.  Columns of ``docs`` with
    one of these names are replaced.
    """
    lengths = list(NGRAM_LIMITS) if lengths is None else lengths
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "dup_line_chars", *(f"dup_{n}gram_chars" for n in lengths)]
    kept = docs.drop(*names)
    schema = StructType([*kept.schema.fields, *(StructField(name, LongType()) for name in names)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text"))
            for texts in split_words(text):
                part = batch.slice(texts.row, len(texts))
                measured = _measure(texts, lengths)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(measured[n].astype(np.int64)) for n in names)],
                    names=[*part.schema.names, *names])

    return kept.mapInArrow(measure, schema)


def within_limits(ngram_limits: dict[int, float] | None = None, line_limit: float = LINE_LIMIT,
                  free_words: int = FREE_WORDS) -> Column:
    """Condition over the measures: all that repeats is within its limit and the free words."""
    limits = NGRAM_LIMITS if ngram_limits is None else ngram_limits
    free = free_words / F.greatest("n_words", F.lit(1))
    held = F.col("dup_line_chars") <= (line_limit + free) * F.col("word_chars")
    for length, limit in limits.items():
        held &= F.col(f"dup_{length}gram_chars") <= (limit + free) * F.col("word_chars")
    return held


def judge(docs: DataFrame) -> DataFrame:
    """Measures of each document with ``base_failed`` and ``kept``.

    The base rule fails a text of fewer than 50 words, or one where over half of the words lie
    in repeated three-word windows.  Of the rest, a text is kept if its repeated shares are
    within the limits.  Null and empty texts fail the base rule.
    """
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return (repetition_measures(docs).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & within_limits()))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass ``judge``, with their own columns only."""
    return judge(packed_rows(docs, "text")).where("kept").select("row.*")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every stored document."""
    return judge(table(spark, root, "documents").select("doc_id", "text")).drop("text")
