"""Repair of conversations whose turns are missing, repeated, blank, cut short or wrongly labelled.

A conversation should open with at most one system turn and then alternate between user and
assistant, ending with the assistant.  Every turn may be kept (free), given the other role (1) or
deleted (2), and an empty user or assistant turn may be inserted anywhere (5).  Blank turns and
copies of earlier ones must go; a turn that breaks off costs 5 unless it is deleted.  The cheapest
edits win, and of equally cheap ones those whose initials (K, R, D, I) sort first.

Only a turn's role and fault matter, so a conversation is a string over a small alphabet, and
conversations share most of their strings.  Re-Pair replaces the most frequent neighbours in all
strings by a new symbol until none repeats.  Each symbol has one table of cheapest edits between
the states of the grammar of roles; the table of a rule is the min-plus product of the two it
stands for, with its edits kept as a rope of theirs.  Conversations then multiply a few tables.

Texts take no part in this: tasks read one short row for each turn, sorted by conversation, and hold
no more than a few bytes of each turn of the conversation at hand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
_SPACE = " \t\n\x0b\x0c\r"
# A turn's code is 4 times its role's initial (s, u, a, other) plus its fault.
_FAULTS = ("none", "truncated", "duplicate", "blank")
_GROUP_TURNS = 1 << 14  # turns that share one grammar

# States by what the last turn was: nothing yet, system, user, assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}

Rope = str | tuple  # a string, or two ropes one after the other
Table = dict[tuple[int, int], tuple[int, Rope]]


def spelled(rope: Rope) -> str:
    parts, todo = [], [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            todo += (part[1], part[0])
    return "".join(parts)


def _cheaper(one: tuple[int, Rope], other: tuple[int, Rope] | None) -> bool:
    if other is None or one[0] != other[0]:
        return other is None or one[0] < other[0]
    return spelled(one[1]) < spelled(other[1])


def product(first: Table, second: Table) -> Table:
    """Cheapest edits through both tables.  Ties go to the edits that sort first.

    Equally cheap edits of the same turns are never the start of one another, so the first part
    of the best edits is always the best first part.
    """
    out: Table = {}
    for (i, k), (cost, edits) in first.items():
        for (middle, j), (more, rest) in second.items():
            if middle == k:
                found = (cost + more, (edits, rest))
                if _cheaper(found, out.get((i, j))):
                    out[i, j] = found
    return out


def _insertions() -> Table:
    out: Table = {(state, state): (0, "") for state in range(4)}
    for state in range(4):
        at = _NEXT[state]
        for n in (1, 2):
            out.setdefault((state, at), (n * INSERT, "I" * n))
            at = _NEXT[at]
    return out


_INSERTED = _insertions()


def turn_table(initial: int, fault: int) -> Table:
    """Cheapest edits of one turn and of what is inserted after it."""
    edits: Table = {(state, state): (DELETE, "D") for state in range(4)}
    if _FAULTS[fault] in ("none", "truncated"):
        extra = CUT_SHORT if _FAULTS[fault] == "truncated" else 0
        for state, after in _NEXT.items():
            keeps = after == initial + 1
            edits[state, after] = (extra, "K") if keeps else (extra + RELABEL, "R")
        if initial == 0:
            edits[_START, _SYSTEM] = (extra, "K")
    return product(edits, _INSERTED)


def shared_pairs(strings: Sequence[np.ndarray], first_rule: int) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Re-Pair over many strings: rules ``first_rule``, ``first_rule + 1`` ... and the shortened strings."""
    line = np.concatenate([part for string in strings for part in (string.astype(np.int64), [-1])])
    rules: list[tuple[int, int]] = []
    while True:
        inner = (line[:-1] >= 0) & (line[1:] >= 0)
        pairs = np.where(inner, (line[:-1] << 32) + line[1:], -1)
        values, counts = np.unique(pairs[inner], return_counts=True)
        if not len(values) or counts.max() < 2:
            break
        best = int(values[counts.argmax()])
        at = np.flatnonzero(pairs == best)
        opens = np.flatnonzero(np.diff(at, prepend=-2) != 1)  # in a run of one symbol every other pair counts
        at = at[(np.arange(len(at)) - np.repeat(opens, np.diff(np.append(opens, len(at))))) % 2 == 0]
        line[at] = first_rule + len(rules)
        line = np.delete(line, at + 1)
        rules.append((best >> 32, best & 0xFFFFFFFF))
    return rules, [part[part >= 0] for part in np.split(line, np.flatnonzero(line < 0))[:-1]]


def cheapest_edits(conversations: Sequence[np.ndarray]) -> list[tuple[int, str]]:
    """Cost and initials of the best edits of each conversation, given as ``4 * initial + fault`` for each turn."""
    strings: dict[bytes, int] = {}
    parts = [[strings.setdefault(turns[i: i + _GROUP_TURNS].tobytes(), len(strings))
              for i in range(0, len(turns), _GROUP_TURNS)] for turns in conversations]
    tables = {code: turn_table(*divmod(code, 4)) for code in range(16)}
    rules, short = shared_pairs([np.frombuffer(s, np.uint8) for s in strings], len(tables))
    for left, right in rules:
        tables[len(tables)] = product(tables[left], tables[right])
    done: dict[tuple[int, ...], tuple[int, str]] = {}
    for string in set(map(tuple, parts)):
        state: Table = {key: value for key, value in _INSERTED.items() if key[0] == _START}
        for part in string:
            for symbol in short[part].tolist():
                state = product(state, tables[symbol])
            state = {key: (cost, spelled(edits)) for key, (cost, edits) in state.items()}
        done[string] = min(state[_START, end] for end in (_START, _ASSISTANT) if (_START, end) in state)
    return [done[tuple(string)] for string in parts]


def edited_turns(initials: np.ndarray, edits: str) -> tuple[list[int], list[str | None]]:
    """For each turn after the edits, the old turn's place (or -1) and its new role, if it gets one."""
    places, roles, state, at = [], [], _START, 0
    for edit in edits:
        if edit != "D":
            state = _SYSTEM if edit == "K" and initials[at] == 0 else _NEXT[state]
            places.append(-1 if edit == "I" else at)
            roles.append(None if edit == "K" else _ROLES[state])
        at += edit != "I"
    return places, roles


def _key() -> Column:
    return F.xxhash64(F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" ")))


def _marked(turns: DataFrame, order: list[Column], ties: str | None) -> DataFrame:
    """One short row for each turn: place, key, and code of role and fault."""
    bare = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_SPACE))
    first = F.substring("role", 1, 1)
    initial = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
    again = F.row_number().over(Window.partitionBy("conv_id", "key").orderBy(*order)) > 1
    narrow = turns.select(
        "conv_id", "turn", *([ties] if ties else []), _key().alias("key"),
        initial.alias("initial"),
        (bare == "").alias("blank"), F.substring(bare, -1, 1).isin(".", "!", "?").alias("ends"))
    fault = F.when(F.col("blank"), 3).when(again, 2).when(~F.col("ends"), 1).otherwise(0)
    return narrow.withColumn("code", (4 * F.col("initial") + fault).cast("int"))


_REPAIR = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, turns array<struct<key:long,role:string>>")


def _report(finished: list[tuple[int, pa.Table]]) -> pa.RecordBatch:
    codes = [rows["code"].to_numpy().astype(np.uint8) for _, rows in finished]
    found: dict[str, list] = {name: [] for name in ("gaps", "blank", "duplicate", "truncated", "illegal")}
    keys, roles, ends = [], [], [0]
    best = cheapest_edits(codes)
    for (_, rows), code, (_, edits) in zip(finished, codes, best):
        turns, initials = rows["turn"].drop_null().to_numpy(), code // 4
        found["gaps"].append(int(turns[-1] - turns[0]) + 1 - len(np.unique(turns)) if len(turns) else 0)
        for fault in (1, 2, 3):
            found[_FAULTS[fault]].append(int((code % 4 == fault).sum()))
        legal = np.isin(initials[:-1] * 4 + initials[1:], (0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1))
        found["illegal"].append(int((~legal).sum()))
        places, new_roles = edited_turns(initials, edits)
        own = rows["key"].to_numpy()
        keys += [int(own[place]) if place >= 0 else None for place in places]
        roles += new_roles
        ends.append(len(keys))
    turns = pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(roles, pa.string())], names=["key", "role"])
    return pa.record_batch({
        "conv_id": pa.array([conv_id for conv_id, _ in finished], pa.int64()), **found,
        "cost": [cost for cost, _ in best], "audit": [edits for _, edits in best],
        "turns": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), turns)})


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair sorted conversations, a group at a time; one may go on from batch to batch."""
    finished: list[tuple[int, pa.Table]] = []
    held: list[pa.RecordBatch] = []
    current, waiting = None, 0
    for batch in batches:
        ids = batch.column(0).to_numpy()
        cuts = np.flatnonzero(np.diff(ids)) + 1
        for begin, end in zip([0, *cuts], [*cuts, len(ids)]):
            if begin == end:
                continue
            if held and ids[begin] != current:
                finished.append((current, pa.Table.from_batches(held)))
                waiting += len(finished[-1][1])
                held = []
                if waiting >= _GROUP_TURNS:
                    yield _report(finished)
                    finished, waiting = [], 0
            current = int(ids[begin])
            held.append(batch.slice(begin, end - begin))
    if held:
        yield _report([*finished, (current, pa.Table.from_batches(held))])


def conversation_repairs(turns: DataFrame, ties: str | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``turns`` (``conv_id, turn, role, text``).

    Turns are in the order of ``turn``, nulls first; ``ties`` names a column that orders equal ones.
    A null role or text counts as one space.  Rows without a ``conv_id`` take no part.  A turn has one
    fault at most: ``blank`` (nothing but white space), else ``duplicate`` (an earlier turn has its
    role and text), else ``truncated`` (the text does not end with ``.``, ``!`` or ``?``).  ``gaps``
    counts the turn numbers missing between the first and the last, ``illegal`` the neighbours whose
    roles may not follow each other.  ``audit`` holds the initials of the edits in order and ``turns``
    what they leave, for :func:`repaired_turns`.
    """
    order = [F.col("turn").asc_nulls_first(), F.col(ties or "key")]
    marked = _marked(turns.where("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("long")), order, ties)
    return (marked.repartition("conv_id").sortWithinPartitions("conv_id", *order)
            .select("conv_id", "turn", "key", "code").mapInArrow(_repair, _REPAIR))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)`` of every turn after the repairs; inserted ones have an empty text."""
    left = repairs.select("conv_id", F.posexplode("turns").alias("place", "left")).select(
        "conv_id", "place", F.col("left.key").alias("key"), F.col("left.role").alias("new_role"))
    held = turns.select(F.col("conv_id").cast("long").alias("conv_id"), _key().alias("key"), "role", "text").dropDuplicates(["conv_id", "key"])
    return left.join(held, ["conv_id", "key"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` over each conversation's ``role:text`` lines by ``place``, read as a stream."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done: list[tuple[int, str]] = []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if conv_id != current:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield pa.record_batch({"conv_id": pa.array([d[0] for d in done], pa.int64()),
                                   "sha256": pa.array([d[1] for d in done], pa.string())})
        if running:
            yield pa.record_batch({"conv_id": [current], "sha256": [running.hexdigest()]})

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .select("conv_id", F.concat("role", F.lit(":"), "text")).mapInArrow(digest, "conv_id long, sha256 string"))
