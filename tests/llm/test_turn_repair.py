"""Repairs of conversations against a search over all edits; every turn here is made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import numpy as np
import pytest

from sapwood.llm import turn_repair


def plain_repair(turns):
    """Best (cost, edits, result) of one conversation by a search from the cheapest edits up."""
    seen, kinds = set(), []
    for role, text in turns:
        fault = "gone" if not text.strip(" \t\n\x0b\x0c\r") or (role, text) in seen else \
            "cut" if text.rstrip(" \t\n\x0b\x0c\r")[-1] not in ".!?" else ""
        seen.add((role, text))
        kinds.append(fault)
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, at, last, out = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits, out
        for role in ("user", "assistant"):
            if role[0] in follows[last]:
                heapq.heappush(queue, (cost + 5, edits + "I", at, role[0], (*out, (role, ""))))
        if at == len(turns):
            continue
        heapq.heappush(queue, (cost + 2, edits + "D", at + 1, last, out))
        if kinds[at] != "gone":
            extra, (role, text) = 5 * (kinds[at] == "cut"), turns[at]
            if role[:1] and role[:1] in follows[last]:
                heapq.heappush(queue, (cost + extra, edits + "K", at + 1, role[0], (*out, (role, text))))
            for new in ("user", "assistant"):
                if new[0] in follows[last]:
                    heapq.heappush(queue, (cost + extra + 1, edits + "R", at + 1, new[0], (*out, (new, text))))


@pytest.fixture(scope="module")
def conversations():
    pick, out = random.Random(5), []
    for _ in range(400):
        out.append([(pick.choice(("system", "user", "user", "assistant", "assistant", "tool", "")),
                     pick.choice(("Yes.", "No!", "cut", "", " \n", "Well?", f"Turn {pick.random()}.", f"Turn {pick.random()}. ")))
                    for _ in range(pick.randint(1, 9))])
    out.append([("user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(0, 300)])
    out.append([(pick.choice(("user", "assistant")), pick.choice((f"Turn {i}.", f"Turn {i}"))) for i in range(120)])
    return out


@pytest.mark.parametrize("group", [1 << 14, 16])
def test_equal_to_a_search_over_all_edits(spark, conversations, monkeypatch, group):
    monkeypatch.setattr(turn_repair, "_GROUP_TURNS", group)
    rows = [(c, i, role, text) for c, turns in enumerate(conversations) for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    repairs = turn_repair.conversation_repairs(turns)
    found = {r.conv_id: r for r in repairs.collect()}
    digests = {r.conv_id: r.sha256 for r in turn_repair.conversation_digests(turn_repair.repaired_turns(turns, repairs)).collect()}
    assert len(found) == len(conversations)
    for conv_id, own in enumerate(conversations):
        cost, edits, result = plain_repair(own)
        assert (found[conv_id].cost, found[conv_id].audit) == (cost, edits), own
        text = "\n".join(f"{role}:{text}" for role, text in result)
        assert digests.get(conv_id) == (hashlib.sha256(text.encode()).hexdigest() if result else None)


def test_counts_of_one_conversation(spark):
    rows = [(7, None, "user", "Hi."), (7, 2, "user", "Hi."), (7, 2, None, None), (7, 5, "assistant", "so"), (None, 1, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row, = turn_repair.conversation_repairs(turns).collect()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (2, 1, 1, 1, 3)
    assert turn_repair.conversation_repairs(turns.where("false")).count() == 0


def test_shared_pairs_spell_the_strings():
    pick = np.random.default_rng(2)
    strings = [pick.integers(0, 3, pick.integers(1, 60)).astype(np.uint8) for _ in range(50)] + [np.zeros(33, np.uint8)]
    rules, short = turn_repair.shared_pairs(strings, 16)

    def spell(symbol):
        return [symbol] if symbol < 16 else [s for part in rules[symbol - 16] for s in spell(part)]

    assert [[s for symbol in line.tolist() for s in spell(symbol)] for line in short] == [s.tolist() for s in strings]
    assert sum(map(len, short)) < sum(map(len, strings)) / 2
