"""Connected components against a plain search."""

import random

import pytest

from sapwood.llm.staging import components


def searched(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


@pytest.mark.parametrize("edges", [
    [],
    [(7, 7)],
    [(i, i + 1) for i in range(-400, 400)],
    [(0, i) for i in range(1, 300)] + [(1000, 1000 - i) for i in range(1, 300)] + [(5, 5), (2000, 2001), (2001, 2000)] * 2,
    [(random.Random(i).randrange(900), random.Random(-i - 1).randrange(900)) for i in range(500)],
], ids=["none", "loop", "chain", "stars", "random"])
def test_components_match_a_search(spark, edges):
    rows = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(rows) == len({r.id for r in rows})
    assert {r.id: r.component for r in rows} == searched(edges)
