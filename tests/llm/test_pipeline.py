"""Quality rules against a plain count, and all stages in a row on tables with awkward columns."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sapwood.llm import quality_rules
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CLASHES = ["_id", "_removed", "n_lines", "n_removed", "_copies", "copies", "kept", "row", "removed", "size", "a.b", "a`b"]


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)

    def inside(n, first_too):
        grams = [tuple(words[i: i + n]) for i in range(len(words) - n + 1)]
        count, seen, held = Counter(grams), set(), set()
        for i, gram in enumerate(grams):
            if count[gram] > 1 if first_too else gram in seen:
                held |= set(range(i, i + n))
            seen.add(gram)
        return held

    lines, seen = [line for line in text.split("\n") if WORD.search(line)], set()
    again = [line for line in lines if line in seen or seen.add(line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
            "n_dup_lines": len(again), "n_repeat_words": len(inside(3, True)),
            "dup_line_chars": sum(len(w) for line in again for w in WORD.findall(line)),
            **{f"dup_{n}gram_chars": sum(len(words[i]) for i in inside(n, False)) for n in quality_rules.NGRAM_LIMITS}}


def test_measures_equal_a_plain_count(frame, odd_texts):
    texts = [*odd_texts, "a # b\n\na # b\r\na # b", "x y z " * 30, f"{prose(1, 30)}\n{prose(1, 30)}\n{prose(1, 9)}"]
    for row in quality_rules.repetition_measures(frame(texts)).collect():
        want = plain_measures(texts[row.doc_id])
        assert {name: row[name] for name in want} == want, texts[row.doc_id]


def test_long_texts_may_repeat_less_than_short_ones(frame):
    line, passage = prose(9, 10), prose(8, 25)
    texts = [f"{prose(1, 50)}\n{line}\n{line}",  # one short line said twice
             f"{prose(2, 700)}\n{line}\n{line}",
             f"{prose(3, 250)} {passage} {prose(4, 250)} " + f"{passage} {prose(5, 100)} " * 3]
    kept = {r.doc_id: r.kept for r in quality_rules.judge(frame(texts)).collect()}
    assert kept == {0: True, 1: True, 2: False}


@pytest.fixture(scope="module")
def documents(spark, frame, odd_texts, tmp_path_factory):
    """Good texts, near copies and odd ones, with columns whose names the stages use themselves."""
    near = prose(300, 200).split(" ")
    texts = odd_texts + [prose(200 + i, 90) for i in range(60)] + [" ".join([*near[:i], "other", *near[i + 1:]]) for i in (3, 9)]
    docs = frame(texts, ["abc"[i % 3] for i in range(len(texts))])
    for name in CLASHES:
        docs = docs.withColumn(name, F.concat(F.lit(f"{name} "), F.col("doc_id").cast("string")))
    root = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{root}/documents.parquet")
    return root, spark.read.parquet(f"{root}/documents.parquet")


def test_every_stage_keeps_all_columns_and_their_values(spark, documents):
    root, docs = documents
    for name, apply in corpus_pipeline.STAGES[:-1]:
        after = apply(spark, docs, root)
        assert after.columns == docs.columns, name
        rows = after.collect()
        assert rows and all(row[c] == f"{c} {row.doc_id}" for row in rows for c in CLASHES), name


def test_the_whole_pipeline_packs_what_its_stages_keep(spark, documents):
    root, docs = documents
    pieces = corpus_pipeline.run(spark, root).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    packed = {piece.doc_id for piece in pieces}
    assert packed and all(len((texts[i] or "").split()) >= 50 for i in packed)
    assert len(packed & {len(texts) - 1, len(texts) - 2}) <= 1  # near copies of one another
    for sequence in {piece.sequence_id for piece in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and sum(own[-1]) <= 4096


def test_the_pipeline_of_an_empty_table_is_empty(spark, documents, tmp_path):
    documents[1].where("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
