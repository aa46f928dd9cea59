"""The corpus pipeline and the jobs over whole tables, on small tables made up for the tests."""

from __future__ import annotations

import os
import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fxspark.llm import queries

PLAIN = [f"word{i}" for i in range(300)]
HOSTILE = [f"insult{i}" for i in range(12)]  # stand-ins for abusive words


def _text(rng: random.Random, words: list[str], n: int = 40) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder of tables, and the ids of toxic documents and of groups of copies."""
    rng = random.Random(12)
    texts = {i: _text(rng, PLAIN) for i in range(120)}
    toxic = set(range(120, 180))
    texts |= {i: _text(rng, PLAIN, 20) + " " + _text(rng, HOSTILE, 20) for i in toxic}
    exact, near = {0, 200, 201}, {1, 210, 211}
    texts |= {200: texts[0].replace(" ", "\n"), 201: texts[0]}
    texts |= {210: texts[1] + " more", 211: "so " + texts[1]}
    texts |= {300: None, 301: "", 302: " \t", 303: "漢字 ünï 🤖"}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None if i % 7 == 0 else "en", "web", 5, "x") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, row string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i not in toxic and i % 3 > 0), int(i in toxic)) for i in range(180) if i % 5] + [(7, None, None), (9999, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, toxic, exact, near


def test_pipeline_keeps_one_clean_copy_of_each_text(spark, corpus):
    folder, texts, toxic, exact, near = corpus
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in rows}
    assert not kept & toxic
    assert len(kept & exact) == 1 and len(kept & near) == 1
    # With one source, the mix takes every document that has words at least once.
    assert kept >= set(texts) - toxic - exact - near - {300, 301, 302}
    assert all(r.n_pieces == len(r.piece_ids) > 0 for r in rows if r.doc_id < 300)


def test_quality_never_learns_from_held_out_labels(spark, corpus):
    folder, texts, *_ = corpus
    rows = queries.document_quality(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)


def test_token_files_hold_what_the_tokenizer_gives(spark, corpus, tokenizer_dir):
    folder, texts, *_ = corpus
    tokenizer, start = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json")), 0
    found = {r.doc_id: r for r in queries.document_tokens(spark, folder).collect()}
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        row = found.pop(doc_id)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert not found


def test_sources_weigh_three_one_and_two(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, _text(rng, PLAIN, 10), source) for i, source in enumerate(["a", "b", "c", None] * 50)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.source_mix(spark, str(tmp_path)).collect()
    assert {r.source_size for r in found} == {500}
    targets = sorted({(r.doc_id % 4, round(r.target, 6)) for r in found})
    # Of 3,000 words, the weights 3, 1, 2, 3 give "a" and the nameless source more than twice their 500; they stop at 1,000.
    assert targets == [(0, 1000.0), (1, round(1000 / 3, 6)), (2, round(2000 / 3, 6)), (3, 1000.0)]
