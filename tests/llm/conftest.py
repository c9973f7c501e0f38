"""Small documents that the tests build; all texts are made up."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "so", "ti") for b in ("da", "fe", "gu", "ho", "ji", "ve", "xo")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(("", "", "", "n", "s", ".")) for _ in range(n))


@pytest.fixture(scope="session")
def frame(spark):
    def build(texts, sources=None):
        rows = [(i, t, "en", sources[i] if sources else "s", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Copies, near copies, shared passages, blanks, nulls and one long text."""
    long, passage = prose(1, 6000), prose(2, 80)
    near = prose(3, 300).split(" ")
    texts = [None, "", " \t\n", "one", "One", prose(4, 60), prose(4, 60), long, passage]
    texts += [" ".join([*near[:i], "changed", *near[i + 1:]]) for i in range(0, 300, 25)]
    texts += [f"{prose(20 + i, 70)}\n{passage}\n{prose(40 + i, 70)}" for i in range(5)]
    texts += [f"{prose(60, 70)} {prose(60, 70)} {prose(61, 20)}", prose(60, 70), f"é\x0bß {prose(62, 55)}\r\nx"]
    return texts
