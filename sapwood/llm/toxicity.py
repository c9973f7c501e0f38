"""Toxicity scores from weak supervision.

Many weak voters look at a text: a word of a lexicon, or a pattern, here a word beginning that
invented and inflected insults share.  A voter says toxic or nothing.  A small English lexicon is
given; further words and beginnings are found where labelled texts show them to lean toxic.

A generative label model takes the truth as hidden and learns how far to trust each voter from the
votes on the whole corpus, by expectation maximisation: how often each voter speaks on toxic and
on clean texts, and which voters are correlated and must share their weight.  Equal votes are
counted once, so a step costs the number of distinct vote patterns.  The model's posterior labels
a bounded sample of texts, and a linear classifier trained on those labels scores every text from
a wider set of word features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sapwood.llm.staging import stage, table
from sapwood.llm.words import Texts, split_words

LEXICON = ("idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting",
           "clown", "imbecile", "dumb", "vermin", "filth", "retard", "bastard")
VOTERS = 96
FEATURES = 4096
LABELLED_ROWS = 20_000  # most labelled texts that voters and features are chosen from
SAMPLE_ROWS = 20_000  # most texts that the linear classifier is trained on
EXPECTATION_STEPS = 5
_BEGINNING_BYTES = 5
_COINCIDING = 0.6  # insults of one language are always somewhat correlated


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct pairs of text and feature: whole words and word beginnings."""
    letters = ~np.isin(texts.data, np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8)) & ~texts.space
    inner = np.zeros(len(letters) + 2, dtype=bool)
    inner[1:-1] = letters
    cut = np.zeros(len(letters) + 1, dtype=bool)
    cut[texts.bounds] = True
    starts = np.flatnonzero(inner[1:-1] & (~inner[:-2] | cut[:-1]))
    ends = np.flatnonzero(inner[1:-1] & (~inner[2:] | cut[1:])) + 1
    hasher = texts.byte_hasher()
    owner = np.searchsorted(texts.bounds, starts, side="right") - 1
    long = ends - starts > _BEGINNING_BYTES
    whole = hasher.spans(starts, ends)
    begins = hasher.spans(starts[long], starts[long] + _BEGINNING_BYTES) ^ np.uint64(0x5BD1E995)
    pairs = pd.DataFrame({"text": np.concatenate([owner, owner[long]]),
                          "feature": np.concatenate([whole, begins]).view(np.int64)}).drop_duplicates()
    return pairs["text"].to_numpy(), pairs["feature"].to_numpy()


def _word_feature(word: str) -> int:
    texts = next(split_words(pa.array([word]), lower=True))
    return int(texts.word_hashes().view(np.int64)[0])


@dataclass
class LabelModel:
    """Log-odds that each voter adds when it votes and when it doesn't."""

    start: float
    said: np.ndarray
    silent: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        odds = self.start + np.where(votes, self.said, self.silent).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_label_model(toxic: np.ndarray, every: np.ndarray) -> LabelModel:
    """Voter accuracies and correlations from joint votes.

    ``every[i, j]`` counts texts on which voters i and j both vote and ``toxic[i, j]`` the expected
    toxic ones among them; the last row and column stand for a voter that always votes.  Voters
    that coincide among toxic texts more than chance would have it, as a word and its own beginning
    do, split their weight.
    """
    n_toxic, n_clean = toxic[-1, -1], every[-1, -1] - toxic[-1, -1]
    said_toxic = (np.diag(toxic)[:-1] + 0.05) / (n_toxic + 1)
    said_clean = (np.diag(every - toxic)[:-1] + 0.05) / (n_clean + 1)
    joint = toxic[:-1, :-1] / max(n_toxic, 1e-9)
    spread = np.sqrt(np.clip(said_toxic * (1 - said_toxic), 1e-12, None))
    correlation = np.clip((joint - np.outer(said_toxic, said_toxic)) / np.outer(spread, spread), 0, 1)
    np.fill_diagonal(correlation, 0)
    weight = 1 / (1 + np.where(correlation > _COINCIDING, correlation, 0).sum(axis=1))
    share = np.clip(n_toxic / max(every[-1, -1], 1), 1e-4, 1 - 1e-4)
    return LabelModel(float(np.log(share / (1 - share))),
                      weight * np.clip(np.log(said_toxic / said_clean), -8, 8),
                      weight * np.log(np.clip(1 - said_toxic, 1e-3, 1) / np.clip(1 - said_clean, 1e-3, 1)))


def fit_linear(rows: np.ndarray, columns: np.ndarray, wanted: np.ndarray, width: int,
               steps: int = 500, rate: float = 0.1, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse binary features by Adam steps over all rows."""
    weights, moment, power = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        odds = weights[-1] + np.bincount(rows, weights=weights[columns], minlength=len(wanted))
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - wanted) / len(wanted)
        slope = np.append(np.bincount(columns, weights=error[rows], minlength=width), error.sum())
        slope[:-1] += decay * weights[:-1]
        moment, power = 0.9 * moment + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        weights -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _known(texts: Texts, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text and position in a sorted feature table, for features in it."""
    row, feature = _features(texts)
    at = np.minimum(np.searchsorted(known, feature), len(known) - 1)
    held = known[at] == feature
    return row[held], at[held]


def _choose_features(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Classifier features, voters among them, and the share of toxic labels."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for texts in split_words(batch.column(0), lower=True):
                row, feature = _features(texts)
                yield pa.record_batch({"feature": feature, "toxic": toxic[texts.row + row].astype(np.int64)})

    sizes = labelled.groupBy("toxic").count().toPandas().set_index("toxic")["count"]
    n_toxic, n_clean = int(sizes.get(1, 0)), int(sizes.get(0, 0))
    share = (n_toxic + 1) / (n_toxic + n_clean + 10)
    odds = F.log((F.col("t") + 0.5) / (n_toxic + 1)) - F.log((F.col("c") + 0.5) / (n_clean + 1))
    found = (labelled.select("text", "toxic").mapInArrow(count, "feature long, toxic long")
             .groupBy("feature").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
             .where("t + c >= 3").withColumn("odds", odds)
             .withColumn("lean", F.col("odds") * F.sqrt(F.col("t") + F.col("c"))))
    top = found.orderBy(F.abs("lean").desc(), "feature").limit(FEATURES).toPandas()
    leaning = top[(top["odds"] > 2) & (top["t"] >= 3)].nlargest(VOTERS, "lean", keep="first")["feature"]
    given = np.array([_word_feature(w) for w in LEXICON], dtype=np.int64)
    voters = np.unique(np.concatenate([given, leaning.to_numpy(np.int64)]))
    return np.unique(np.concatenate([voters, top["feature"].to_numpy(np.int64)])), voters, share


def _learned_votes(docs: DataFrame, voters: np.ndarray, share: float) -> LabelModel:
    """Fit the label model to the votes on all documents by expectation maximisation."""
    width = len(voters)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in split_words(batch.column(0), lower=True):
                row, voter = _known(texts, voters)
                order = np.lexsort((voter, row))
                ends = np.searchsorted(row[order], np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.record_batch({"votes": pa.ListArray.from_arrays(pa.array(ends), pa.array(voter[order]))})

    patterns = stage(docs.select("text").mapInArrow(vote, "votes array<long>").groupBy("votes")
                     .agg(F.count("*").alias("n")), "votes")
    model = LabelModel(float(np.log(share / (1 - share))), np.full(width, 4.0), np.full(width, -0.05))
    for _ in range(EXPECTATION_STEPS):
        def expect(batches: Iterator[pa.RecordBatch], model: LabelModel = model) -> Iterator[pa.RecordBatch]:
            toxic, every = np.zeros((width + 1, width + 1)), np.zeros((width + 1, width + 1))
            for batch in batches:
                held, n = batch.column(0), batch.column(1).to_numpy().astype(np.float64)
                votes = np.zeros((len(batch), width + 1))
                votes[:, -1] = 1
                votes[np.repeat(np.arange(len(batch)), np.diff(held.offsets.to_numpy())), held.flatten().to_numpy()] = 1
                likely = n * model.posterior(votes[:, :-1] > 0)
                every += votes.T @ (votes * n[:, None])
                toxic += votes.T @ (votes * likely[:, None])
            i, j = np.nonzero(every)
            yield pa.record_batch({"i": i, "j": j, "toxic": toxic[i, j], "every": every[i, j]})

        cells = (patterns.mapInArrow(expect, "i long, j long, toxic double, every double").groupBy("i", "j")
                 .agg(F.sum("toxic").alias("toxic"), F.sum("every").alias("every")).toPandas())
        toxic, every = np.zeros((width + 1, width + 1)), np.zeros((width + 1, width + 1))
        toxic[cells["i"], cells["j"]], every[cells["i"], cells["j"]] = cells["toxic"], cells["every"]
        model = fit_label_model(toxic, every)
    return model


def _sampled(docs: DataFrame, most: int) -> DataFrame:
    """At most about ``most`` rows, chosen by a hash of the id so that reruns agree."""
    rows = docs.count()
    return docs if rows <= most else docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (most << 20) // rows)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)``: how likely each text is toxic, from 0 to 1.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for the rows to learn from; it may be empty, and
    the lexicon then votes alone.  A null or empty text gets the score of a text without features.
    """
    labelled = docs.select("doc_id", "text").join(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id")
    features, voters, share = _choose_features(_sampled(labelled, LABELLED_ROWS))
    model = _learned_votes(docs, voters, share)
    width, is_voter = len(features), np.searchsorted(features, voters)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in split_words(batch.column(0), lower=True):
                row, column = _known(texts, features)
                votes = np.zeros((len(texts), width), dtype=bool)
                votes[row, column] = True
                order = np.argsort(row, kind="stable")
                ends = np.searchsorted(row[order], np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.record_batch({
                    "wanted": model.posterior(votes[:, is_voter]),
                    "columns": pa.ListArray.from_arrays(pa.array(ends), pa.array(column[order].astype(np.int32)))})

    sample = _sampled(docs, SAMPLE_ROWS).select("text").mapInArrow(read, "wanted double, columns array<int>").toArrow()
    columns = sample["columns"].combine_chunks()
    sizes = np.diff(columns.offsets.to_numpy())
    weights, start = fit_linear(np.repeat(np.arange(len(sizes)), sizes), columns.flatten().to_numpy(),
                                sample["wanted"].to_numpy(), width) if len(sizes) else (np.zeros(width), model.start)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in split_words(batch.column(1), lower=True):
                row, column = _known(texts, features)
                odds = start + np.bincount(row, weights=weights[column], minlength=len(texts))
                yield pa.record_batch({"doc_id": batch.column(0).slice(texts.row, len(texts)),
                                       "score": 1 / (1 + np.exp(-np.clip(odds, -30, 30)))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def held_out(folds: int, fold: int):
    """Whether a document belongs to the fold that no label is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every stored document; a fifth of the labels is held out for evaluation."""
    labels = table(spark, root, "labels").where(~held_out(5, 0))
    scores = toxicity_scores(table(spark, root, "documents"), labels)
    return scores.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
