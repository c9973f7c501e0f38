"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes the documents that the step before has kept, and
its result is written and read again before the next, so that a lost executor costs one step at
most.  ``run`` applies all of them to a stored table of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sapwood.llm.line_dedup import dedup_lines
from sapwood.llm.mixing import mixed
from sapwood.llm.ngram_join import keep_one_of_each
from sapwood.llm.packing import pack_documents
from sapwood.llm.quality_rules import keep_good
from sapwood.llm.staging import stage, table


def reject_repetitive(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts that are too short or repeat themselves."""
    return keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out lines that an earlier document or line already has."""
    shorter = dedup_lines(docs)
    return shorter.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else shorter


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents as often as their source's target asks for."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the mix and pack it into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", reject_repetitive),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of the kept documents with their place in the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
