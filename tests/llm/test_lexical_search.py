"""Ranked search against scores of every document for every item; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fxspark.llm import lexical_search
from fxspark.llm.lexical_search import rank_documents

DOCS = "rank string, text string, doc_id long, score string"
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return _TERM.findall((text or "").translate(_LOWER))


def _expected(docs, items, k):
    counted = [(doc, Counter(_terms(text))) for doc, text in docs]
    held = Counter(t for _, c in counted for t in c)
    n_docs, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    rows = []
    for item, text in items:
        scores = []
        for doc, counts in counted:
            damping = 75 + (25 * sum(counts.values()) * n_docs) // max(1, total)
            score = 0
            for t in _terms(text):
                if counts[t]:
                    rarity = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                    score += rarity * (10**9 * counts[t] // (1000 * counts[t] + 12 * damping))
            if score:
                scores.append((-score, doc))
        rows += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(rows, key=str)


def _found(spark, docs, items, k):
    table = spark.createDataFrame([(None, text, doc, None) for doc, text in docs], DOCS).repartition(6)
    asked = spark.createDataFrame(items, "item_id string, text string")
    return sorted((tuple(r) for r in rank_documents(table, asked, k).collect()), key=str)


@pytest.fixture
def corpus():
    rng = random.Random(11)
    words = [f"{a}{b}" for a in "abcdefghij" for b in ("x", "É", "7", "漢")]
    weights = [1 / (n + 1) for n in range(len(words))]
    docs = [(n, " ".join(rng.choices(words, weights, k=rng.choice([1, 5, 30, 200])))) for n in range(900)]
    docs += [(n + 1000, docs[5][1]) for n in range(60)]
    docs += [(2000, None), (2001, ""), (2002, "-- !"), (2003, "AX ax,Ax_ax\x00é É " * 5000)]
    items = [(f"i{n}", " ".join(rng.choices(words, k=rng.randint(1, 12)))) for n in range(30)]
    return docs, [*items, ("copy", docs[5][1]), ("none", "unseen"), ("empty", ""), ("null", None), (None, "ax ax bx")]


def test_every_score_and_rank(spark, corpus):
    docs, items = corpus
    assert _found(spark, docs, items, 7) == _expected(docs, items, 7)


def test_small_shards_tables_and_passes(spark, corpus, monkeypatch):
    docs, items = corpus
    monkeypatch.setattr(lexical_search, "PASS_CHARS", 400)
    assert _found(spark, docs, items, 3) == _expected(docs, items, 3)


def test_blocks_are_skipped_without_loss():
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 12, 3000)
    terms = np.concatenate([np.sort(rng.choice(60, n, replace=False)) for n in sizes])
    weights = rng.integers(1, 10**7, len(terms)) * (1 + (np.repeat(np.arange(3000), sizes) % 50 == 0) * 20)
    items = lexical_search.Items([0], {}, [np.arange(0, 60, 7)], [np.ones(9, dtype=np.int64)])
    shard = lexical_search.Shard(np.append(0, np.cumsum(sizes)), terms, weights, 60)
    dense = np.zeros((3000, 60), dtype=np.int64)
    dense[np.repeat(np.arange(3000), sizes), terms] = weights
    scores = dense[:, ::7].sum(axis=1)
    needed = np.sort(scores)[-20]
    _, found, best = shard.search(items, np.array([needed]))
    assert dict(zip(found.tolist(), best.tolist(), strict=True)) == {d: s for d, s in enumerate(scores.tolist()) if s >= needed}
    assert len(shard.lists_needed(items.terms[0], items.repeats[0], shard.most[::7].sum())) == 1


def test_empty_tables(spark):
    assert _found(spark, [], [("a", "b")], 3) == []
    assert _found(spark, [(1, "b")], [], 3) == []
