"""The prefix trie against plain Python; all turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from fxspark.llm.prefix_trie import conversation_trie

SCHEMA = "text string, conv_id long, role string, turn long, depth string"


def _expected(rows):
    """Every distinct prefix with its totals, from whole lists of turns."""
    turns = defaultdict(list)
    for text, conv, role, turn, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv in sorted(turns):
        turns[conv] = [t[2:] for t in sorted(turns[conv])]
        for depth in range(len(turns[conv]) + 1):
            members[tuple(turns[conv][:depth])].append(conv)
    children = defaultdict(int)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    result = []
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in ids if len(turns[c]) == len(prefix))
        parent = members[prefix[:-1]][0] if prefix else None
        result.append((ids[0], len(prefix), parent, len(ids), children[prefix], sum(not children[p] for p in below), saved, sha256(ends.encode()).hexdigest()))
    return result


def _check(spark, rows, partitions=5):
    found = [tuple(r) for r in conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(partitions)).collect()]
    assert sorted(found, key=str) == sorted(_expected(rows), key=str)


def test_shared_openings_and_odd_rows(spark):
    rng = random.Random(3)
    rows = []
    for conv in range(-3, 40):
        opening = rng.choice([["hi"], ["hi", "hello 🤖"], ["hi", "hello 🤖", "", "again"], []])
        for turn, text in enumerate([*opening, *rng.choices(["yes", "no"], k=rng.randint(0 if opening else 1, 4))]):
            rows.append((text, conv, ("user", "assistant")[turn % 2], turn, "x"))
    rows += [(None, 50, None, None, None), ("", 51, "", 7, None), ("lost", None, "user", 1, None), (None, 52, None, 1, None), (None, 52, None, 1, None)]
    _check(spark, rows)


def test_one_long_conversation(spark):
    turns = [(f"t{n}", conv, "user", n, None) for conv, length in ((1, 300), (2, 130), (3, 257)) for n in range(length)]
    _check(spark, turns)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    assert conversation_trie(spark.createDataFrame([("a", None, "user", 1, None)], SCHEMA)).collect() == []
