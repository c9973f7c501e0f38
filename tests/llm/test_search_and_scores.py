"""Top-k search, page text and the learned scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sapwood.llm import page_text, quality_ranking, top_k, toxicity


def test_neighbours_match_all_products(spark):
    random = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in random.normal(size=8).astype("f4")]) for i in range(700)]
    vectors[20:40] = [(i, vectors[0][1]) for i in range(20, 40)]
    bad = [(900, None), (950, [1.0, None] * 4), (1000, [float("nan")] * 8), (1050, [])]
    frame = spark.createDataFrame(vectors + bad, "vec_id long, embedding array<float>")
    whole = np.floor(256 * np.array([v for _, v in vectors]))
    want = set()
    for q in range(0, 700, 50):
        order = sorted((-int(whole[q] @ whole[i]), i) for i in range(700) if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(order, 1)}
    found = top_k.nearest(frame, F.col("vec_id") % 50 == 0, 5)
    assert {tuple(r) for r in found.collect()} == want
    assert top_k.nearest(frame.limit(3), F.col("vec_id") == 0, 5).count() == 2
    assert top_k.nearest(frame.where("false"), F.col("vec_id") == 0, 5).count() == 0


def test_pages_are_laid_out_as_seen(spark):
    html = ("<head><title>no</title></head><p>One<p>Two <b>bold</b><br>next<ul><li>a<li>b<ol start=3><li>c</ol></ul>"
            "<table><tr><th>Name<th>N<tr><td>long name<td>1</table><div hidden>no</div><pre>x  y</pre>"
            "<span style='display: none'>no</span>end &amp; more</b></div><script>no")
    assert page_text.page_text(html) == (
        "One\n\nTwo bold\nnext\n\n- a\n- b\n  3. c\n\nName       N\nlong name  1\n\nx  y\n\nend & more")
    deep = "<div>" * 5000 + "x"
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, deep), (5, "<![odd[ a < b")], "page_id long, html string")
    rows = {r.page_id: r.text for r in page_text.with_page_text(pages).collect()}
    assert rows[2] is None and rows[3] == "" and rows[4] == "x" and len(rows) == 5


def test_a_head_left_open_ends_where_the_page_begins():
    assert page_text.page_text("<head><title>x</title><p>text") == "text"
    assert page_text.page_text("<html><head>\n<meta charset=utf-8><style>a</style>\n text <b>on</b>") == "text on"
    assert page_text.page_text("<head><script>a</script><noscript>b</noscript><title>c</title></head><body>d") == "d"


def test_formulas_and_labels_of_drawings_are_read():
    formula = ("<p>So <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow>"
               "<annotation encoding='application/x-tex'>x=2</annotation></semantics></math> holds.")
    assert page_text.page_text(formula) == "So x=2 holds."
    chart = ("<p>Sales<svg><title>no</title><desc>no</desc><defs><text>no</text></defs><path d='M0 0'/>"
             "<text x=1>May</text><text x=2>June <tspan>7</tspan></text></svg><p>End <desc>here</desc>")
    assert page_text.page_text(chart) == "Sales\nMay\nJune 7\n\nEnd here"


def test_insults_score_high_and_empty_texts_low(frame, odd_texts):
    """The insults are made up of lexicon words for the test."""
    texts = odd_texts + [f"{t} you stupid worthless idiot {i}" for i, t in enumerate(odd_texts[5:25])] * 3
    docs = frame(texts)
    labels = docs.select("doc_id", (F.col("doc_id") >= len(odd_texts)).cast("int").alias("toxic"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels.where("doc_id % 3 != 0")).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.5) == (i >= len(odd_texts)) for i in range(0, len(texts), 3)]
    assert np.mean(right) >= 0.9 and scores[0] < 0.5 and scores[1] < 0.5
    assert toxicity.toxicity_scores(docs, labels.where("false")).count() == len(texts)


def test_marked_up_texts_rank_below_prose(frame, odd_texts):
    plain = [t for t in odd_texts if t and len(t) > 200]
    docs = frame(plain + [t.replace(" ", "%% ") for t in plain])
    labels = docs.select("doc_id", (F.col("doc_id") < len(plain)).cast("int").alias("quality"))
    rows = quality_ranking.quality_scores(docs, labels.where("doc_id % 2 = 0")).collect()
    good, bad = ([r.score for r in rows if (r.doc_id < len(plain)) == side] for side in (True, False))
    assert min(good) > max(bad) and len({r.score for r in quality_ranking.quality_scores(docs, labels.where("false")).collect()}) == 1
