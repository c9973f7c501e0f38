"""Quality scores from pairwise preferences, after Bradley and Terry.

A pair of a good and a bad text says that the first should rank higher.  The chance of that is a
logistic function of the difference of their scores, and a score is linear in features of form:
marks, capitals, repeated words and lines, word lengths.  Learning from differences leaves out
the share of good texts, which differs between corpora.  That share comes back in the threshold:
over all texts, the quantile of scores below which a text counts as bad equals the share of bad
labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sapwood.llm.quality_rules import _covered, _later, _line_measures, _per_text
from sapwood.llm.staging import stage, table
from sapwood.llm.toxicity import _sampled, held_out
from sapwood.llm.words import SpanHasher, Texts, mix, split_words

LABELLED_ROWS = 20_000  # most labelled texts that pairs are drawn from
PAIRS = 100_000
THRESHOLD = 0.7

_MARKS = [b"#", b"*", b"$", b"%", b"&", b"|", b"!", b"?", b",", b".", b":;", b"<>{}[]()=/\\_"]


def form_features(texts: Texts) -> np.ndarray:
    """One row of features per text; a text without words has zeros but for the last column."""
    words = np.maximum(texts.counts, 1)
    n_words, owner = len(texts.starts), texts.owners
    room = texts.first[owner + 1] - np.arange(n_words)
    hashes = texts.word_hashes()
    chars = texts.ends - texts.starts
    salt = mix(owner.astype(np.uint64))

    def share(marks: np.ndarray) -> np.ndarray:
        return _per_text(marks, texts.first) / words

    columns = [_per_text(np.isin(texts.data, np.frombuffer(m, np.uint8)), texts.bounds) / words for m in _MARKS]
    capital = (texts.data >= 65) & (texts.data <= 90)
    columns.append(_per_text(capital, texts.bounds) / np.maximum(_per_text(chars, texts.first), 1))
    columns.append(_per_text((texts.data >= 48) & (texts.data <= 57), texts.bounds) / words)
    same = np.zeros(n_words, dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    columns += [share(same), share(_later(hashes ^ salt))]
    at = np.flatnonzero(room >= 5)
    grams = SpanHasher(hashes).spans(at, at + 5) ^ salt[at]
    columns.append(share(_covered(_later(grams), at, 5, n_words)))
    columns.append(_line_measures(texts, chars)[1] / np.maximum(_per_text(chars, texts.first), 1))
    columns.append(_per_text(chars, texts.first) / words / 10)
    columns.append(np.log1p(texts.counts) / 10)
    columns.append(texts.counts == 0)
    plain = np.column_stack(columns).astype(np.float64)
    return np.hstack([plain, np.minimum(np.sqrt(plain), 3.0)])  # roots tell none from a few


def fit_preferences(features: np.ndarray, good: np.ndarray, pairs: int = PAIRS, steps: int = 400,
                    rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights under which good texts outrank bad ones; zeros if either kind is missing."""
    weights = np.zeros(features.shape[1])
    if not good.any() or good.all():
        return weights
    random = np.random.default_rng(7)
    apart = (features[random.choice(np.flatnonzero(good), pairs)]
             - features[random.choice(np.flatnonzero(~good), pairs)])
    scale = np.sqrt((apart**2).mean(axis=0)) + 1e-3
    apart /= scale
    moment, power = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        surprise = 1 / (1 + np.exp(np.clip(apart @ weights, -30, 30)))
        slope = decay * weights - surprise @ apart / pairs
        moment, power = 0.9 * moment + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        weights -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
    return weights / scale


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)``: higher for better texts, with 0.7 at the learned quantile.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad) for the rows to learn from.  Null and
    empty texts are scored as texts without words.  Without labels of both kinds all texts tie.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in split_words(batch.column(0)):
                found = form_features(texts)
                yield pa.record_batch({
                    "quality": batch.column(1).slice(texts.row, len(texts)),
                    "features": pa.FixedSizeListArray.from_arrays(found.ravel(), found.shape[1])
                    .cast(pa.list_(pa.float64()))})

    labelled = docs.select("doc_id", "text").join(
        labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality")), "doc_id")
    known = (_sampled(labelled, LABELLED_ROWS).select("text", "quality")
             .mapInArrow(features, "quality int, features array<double>").toArrow())
    good = known["quality"].to_numpy() == 1
    flat = known["features"].combine_chunks().flatten().to_numpy()
    weights = fit_preferences(flat.reshape(len(good), -1), good) if len(good) else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in split_words(batch.column(1)):
                found = form_features(texts)
                yield pa.record_batch({"doc_id": batch.column(0).slice(texts.row, len(texts)),
                                       "raw": found @ weights if weights is not None else np.zeros(len(texts))})

    raw = stage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, raw double"),
                "quality-scores")
    bad_share = float(1 - good.mean()) if len(good) else 0.0
    edge = raw.agg(F.percentile_approx("raw", bad_share, 10_000)).first()[0] or 0.0
    odds = F.col("raw") - F.lit(edge) + float(np.log(THRESHOLD / (1 - THRESHOLD)))
    return raw.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every stored document; a quarter of the labels is held out for evaluation."""
    labels = table(spark, root, "labels").where(~held_out(4, 2))
    scores = quality_scores(table(spark, root, "documents"), labels)
    return scores.select("doc_id", held_out(4, 2).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
