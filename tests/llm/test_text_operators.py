"""The text operators against plain Python on small rows that each test builds, odd rows included.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fxspark.llm.chat import render_views
from fxspark.llm.components import connected_components
from fxspark.llm.embedding_dedup import near_duplicate_vectors
from fxspark.llm.exact_dedup import exact_duplicates, grow_directory, keep_one_copy
from fxspark.llm.frames import frugal_steps, written
from fxspark.llm.linear import features, fit
from fxspark.llm.mixing import mix, mixed_documents
from fxspark.llm.ngram_join import _frequencies, _node_sets, keep_one_of_each_group, least_difference, near_duplicate_groups, parity_sketch, shingles, signatures, split_words
from fxspark.llm.pieces import PieceEncoder, checked_groups, decode_pieces, encode_and_check, encode_texts
from fxspark.llm.quality import quality_score, train_quality
from fxspark.llm.token_counts import TokenCounter, token_count
from fxspark.llm.token_files import open_block, read_tokens, write_token_files
from fxspark.llm.toxicity import Chain, toxicity_scores, train_toxicity, without_category
from fxspark.llm.unigram import Vocabulary, load_vocabulary
from fxspark.llm.wavelet import WaveletMatrix

DOCS = "doc_id long, text string, source string"
ODD_TEXTS = [None, "", " \t\n", "a", "Same text", "Same  text", "same text", "tab\there", "ünï ▁ 漢字 🤖\x00", "x" * 50_000]


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def _docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def _groups(links, nodes):
    """Smallest reachable node of each node."""
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(rng.randint(100, 400), rng.randint(100, 400)) for _ in range(150)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()}
    linked = {x for a, b in links for x in (a, b) if a != b}
    assert found == _groups(links, linked)


def _jobs(spark, run) -> int:
    """Number of Spark jobs that ``run`` starts when nothing merges its 60 shuffle partitions."""
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    group = f"jobs-{random.random()}"
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        spark.sparkContext.setJobGroup(group, "counted")
        run()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.set(key, value)


def test_few_links_are_settled_without_rounds(spark):
    path = [(i, i + 1) for i in range(300)]
    links, found = spark.createDataFrame(path, "a long, b long").repartition(50), []
    assert _jobs(spark, lambda: found.append(connected_components(links))) < 20
    assert {r.component for r in found[0].collect()} == {0}


def test_components_of_links_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr("fxspark.llm.components.HELD_LINKS", 40)
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(90)] + [(rng.randint(100, 300), rng.randint(100, 300)) for _ in range(120)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    assert found == _groups(links, {x for a, b in links for x in (a, b) if a != b})


def test_frequent_shingles_are_counted_in_few_jobs(spark):
    texts = spark.range(200).select(F.concat(F.lit("one two three four "), F.col("id").cast("string")).alias("text"))
    sets, found = _node_sets(texts, 4), []
    assert _jobs(spark, lambda: found.append(_frequencies(sets))) < 10
    frequent = shingles(split_words("one two three four"), 4)
    assert found[0].has(frequent).all() and not found[0].has(frequent, 1).any()


def test_exact_duplicates_match_brute_force(spark):
    rows = [(i, t, None) for i, t in enumerate(ODD_TEXTS * 3)] + [(4, "Same text", None), (None, "a", None), (None, None, None)]
    found = exact_duplicates(_docs(spark, rows).repartition(4)).collect()
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[norm(t)].append((-len(t or ""), i is None, i))
    expected = Counter()
    for i, t, _ in rows:
        best = min(groups[norm(t)], key=lambda x: (x[0], x[1], x[2] or 0))[2]
        expected[(i, best, len(groups[norm(t)]), sha256(norm(t).encode()).hexdigest())] += 1
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(dict.fromkeys({r.text_sha256 for r in found}, 1))
    named = _docs(spark, rows).withColumn("row", F.lit(1)).withColumn("sha", F.lit("x"))
    kept = keep_one_copy(named)
    assert kept.columns == named.columns
    assert kept.count() == len(groups)
    assert exact_duplicates(_docs(spark, [])).count() == 0


def test_directory_doubles_until_buckets_fit():
    sizes = np.zeros(16, dtype=np.int64)
    sizes[[0, 1, 2, 8]] = [10, 10, 10, 90]
    buckets = grow_directory(sizes, 20)
    loads = Counter()
    for cell, bucket in enumerate(buckets.tolist()):
        loads[bucket] += sizes[cell]
    assert sorted(buckets.tolist()) == buckets.tolist()
    assert all(load <= 20 or list(buckets).count(b) == 1 for b, load in loads.items())


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**63, 6000).astype(np.uint64)
    common = np.sort(pool[:3000])
    for size in [6, 7, 12, 30, 63, 64, 65, 200, 700, 2000] * 12:
        source = rng.choice(common if rng.random() < 0.6 else pool, size, replace=False)
        keep = source[rng.random(size) > 0.08]
        other = np.unique(np.concatenate([keep, rng.integers(0, 2**63, int(size * 0.07)).astype(np.uint64)]))
        source = np.unique(source)
        overlap = len(np.intersect1d(source, other))
        assert least_difference(parity_sketch(source), parity_sketch(other)) <= len(source) + len(other) - 2 * overlap
        if 100 * overlap >= 80 * (len(source) + len(other) - overlap) and not np.array_equal(source, other):
            a, b = (signatures(s, np.isin(s, common), 80) for s in (source, other))
            shared = np.intersect1d(a, b)
            assert len(shared)
            # Sets that share combinations only have no rare shingle in common.
            assert (shared % 2 == 0).any() or np.isin(np.intersect1d(source, other), common).all()
            lone = [np.isin(s, t, invert=True) & ~np.isin(s, common) for s, t in ((source, other), (other, source))]
            a, b = (signatures(s, np.isin(s, common), 80, alone) for s, alone in zip((source, other), lone, strict=True))
            assert len(np.intersect1d(a, b))
    for size in (1, 2, 3, 5, 6, 40):
        for percent in (80, 100):
            assert len(signatures(common[:size], np.ones(size, dtype=bool), percent))
    assert not len(signatures(common[:0], np.ones(0, dtype=bool), 80))


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(11)
    base = [_words(rng, n) for n in (3, 5, 8, 40, 120, 300)]
    passage = _words(rng, 25)
    texts = list(ODD_TEXTS)
    for words in base * 9:
        copy = list(words)
        for _ in range(rng.randint(0, max(1, len(copy) // 40))):
            copy[rng.randrange(len(copy))] = "new" + str(rng.random())[2:7]
        texts.append(" ".join(copy) if rng.random() < 0.7 else "\n".join(copy).upper())
    texts += [" ".join(_words(rng, 4) + passage) for _ in range(40)] + [" ".join(passage)]
    texts += ["buy now " * n for n in (10, 12, 30)] + ["la " * n for n in (7, 9)] + ["one two three four " * n for n in (5, 6)]
    rows = [(1000 - i, t, None) for i, t in enumerate(texts)]
    docs = _docs(spark, rows)
    sets = {i: set(shingles(split_words(t), 5).tolist()) for i, t, _ in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = _groups(linked, list(sets))
    found = {r.doc_id: (r.component_id, r.n_shingles) for r in near_duplicate_groups(docs).collect()}
    assert found == {i: (expected[i], len(sets[i])) for i in sets}
    kept = keep_one_of_each_group(docs.withColumn("node", F.lit(0)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if expected[i] == i)
    assert near_duplicate_groups(_docs(spark, [])).count() == 0


def test_near_duplicate_groups_among_many_half_alike_texts(spark):
    """Many copies just above and below the threshold, and texts put together from the same passages, equal all pairs of plain word tuples."""
    rng = random.Random(23)
    source, passages = _words(rng, 160), [_words(rng, 30) for _ in range(6)]
    texts = []
    for i in range(160):
        copy = list(source[: rng.randint(135, 160)])
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(len(copy))] = f"changed{i}x{rng.random()}"
        texts.append(" ".join(copy))
    texts += [" ".join(w for p in rng.sample(passages, rng.randint(2, 6)) for w in p) for _ in range(120)]
    words = [t.lower().split() for t in texts]
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for w in words]
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = _groups(linked, range(len(sets)))
    assert 3 < len(set(expected.values())) < len(sets) - 3
    found = near_duplicate_groups(_docs(spark, [(i, t, None) for i, t in enumerate(texts)]), words=4, percent=85).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in found} == {i: (expected[i], len(s)) for i, s in enumerate(sets)}


def test_word_sets_are_stored_in_small_batches_without_leftovers(spark):
    """Workers get a few MB of long texts at a time, and no shuffle files stay behind."""

    def shuffles() -> set[str]:
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return set(re.findall(r"shuffle_\d+", blocks.mkString(" ")))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    texts = spark.range(0, 4000, 1, 2).select(F.concat(F.lit("same words " * 400), (F.col("id") % 7).cast("string")).alias("text"))
    key, before = "spark.sql.execution.arrow.maxBytesPerBatch", shuffles()
    outside = spark.conf.get(key)
    with frugal_steps(spark):
        assert _node_sets(texts, 4).count() == 7
        largest = written(texts.mapInArrow(sizes, "size long"), "batch-sizes").agg(F.max("size")).first()[0]
        written(texts.distinct(), "different-texts")
        assert shuffles() <= before
    assert largest < 6_000_000
    assert spark.conf.get(key) == outside


def test_near_duplicate_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 16))
    vectors = [(centres[i % 6] + rng.standard_normal(16) * (0.12 if i % 2 else 0.3)).tolist() for i in range(240)]
    rows = [(i, v, i % 3) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] + [1.0] * 15, 1), (904, vectors[0], None), (905, [], 0), (906, [1.0], 0), (5, vectors[5], 2)]
    found = near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.arange(240) % 3
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(240, dtype=bool)
    groups = _groups(zip(*np.nonzero(close), strict=True), range(240))
    assert len(found) == 248
    assert {r.vec_id: (r.n_links, r.component_id) for r in found if r.vec_id < 900} == {i: (int(close[i].sum()), groups[i]) for i in range(240)}
    assert all(r.n_links == 0 and r.kept and r.component_id == r.vec_id for r in found if r.vec_id >= 900)


def test_near_duplicate_vectors_in_large_groups(spark):
    """A group larger than a block keeps all its links; the lengths of vectors, however great, don't matter."""
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3, 1, 8)) + 0.25 * rng.standard_normal((3, 200, 8))
    unit = vectors.reshape(600, 8) / np.linalg.norm(vectors.reshape(600, 8), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & ~np.eye(600, dtype=bool)
    groups = _groups(zip(*np.nonzero(close), strict=True), range(600))
    rows = spark.createDataFrame([(i, (v * 10.0 ** rng.integers(-200, 200)).tolist(), 7) for i, v in enumerate(unit)], "vec_id long, embedding array<double>, label int")
    found = near_duplicate_vectors(rows, block=8 * 50).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (int(close[i].sum()), groups[i]) for i in range(600)}
    assert near_duplicate_vectors(rows.limit(0)).count() == 0


def test_near_duplicate_vectors_in_a_crowded_label(spark):
    """Pairs are found among vectors that all point much the same way, also across blocks."""
    rng = np.random.default_rng(6)
    units = lambda n: (v := rng.standard_normal((n, 64))) / np.linalg.norm(v, axis=1, keepdims=True)
    vectors = 1.7 * units(1) + units(4000)
    vectors[:400] = vectors[400:800] + 0.7 * units(400)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & ~np.eye(4000, dtype=bool)
    groups = _groups(zip(*np.nonzero(close), strict=True), range(4000))
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label int")
    expected = {i: (int(close[i].sum()), groups[i]) for i in range(4000)}
    assert close.sum() > 400
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(rows).collect()} == expected
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(rows, block=64 * 1500).collect()} == expected


def test_mix_meets_its_budgets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(_words(rng, rng.randint(1, 60))), rng.choice(["a", "b", "b", "b", "é", None])) for i in range(800)] + [(1, None, "a"), (None, "x y", None), (7, "", "empty")]
    rows += rows[:3]
    weights = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("position") % 3 + 1).cast("int"))
    found = mix(_docs(spark, rows), weights).collect()
    size = Counter()
    for _, t, s in rows:
        size[s] += len((t or "").split())
    order = [*sorted(s for s in size if s is not None), None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:  # share again until no target is above its limit
        rest = 1.5 * sum(size.values()) - sum(2 * size[s] for s in full)
        level = rest / sum(weight[s] for s in order if s not in full)
        over = {s for s in order if s not in full and level * weight[s] > 2 * size[s]}
        if not over:
            break
        full |= over
    taken = Counter()
    for r in found:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
        assert r.target == pytest.approx(2 * size[r.source] if r.source in full else level * weight[r.source])
    assert len(found) == len(rows)
    assert all(abs(taken[s] - (2 * size[s] if s in full else level * weight[s])) <= 1 for s in order)
    assert sorted(map(str, found)) == sorted(map(str, mix(_docs(spark, rows).repartition(3), weights).collect()))
    assert mixed_documents(_docs(spark, rows).withColumn("copies", F.lit(1)), weights).columns == ["doc_id", "text", "source", "copies"]
    assert mix(_docs(spark, []), weights).count() == 0


def test_mixed_documents_shuffle_whole_rows_once(spark):
    """Equal rows and rows without an id are taken as often as the mix says, and texts move once."""
    rows = [(None, "no id here", "a"), (1, "one two", "a"), (1, "one two", "a"), (2, "three four five", "a")]
    docs, threshold = _docs(spark, rows), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mixed = mixed_documents(docs, F.lit(1))
        found = Counter(tuple(r) for r in mixed.collect())
        plan = mixed._jdf.queryExecution().sparkPlan().toString(), mixed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    taken = Counter()
    for r in mix(docs, F.lit(1)).collect():
        taken[r.doc_id] += int(r.taken / r.size + 0.5)
    assert {row[0]: n for row, n in found.items()} == {k: n for k, n in taken.items() if n}
    initial = plan[1].split("Initial Plan")[-1]
    assert len(re.findall(r"Exchange hashpartitioning\((key|taken_key)", initial)) == 2, initial
    assert "coalesce(id" not in initial


def _small_vocabulary() -> Vocabulary:
    pieces = ["▁", "a", "b", "c", "ab", "bc", "abc", "▁a", "▁ab", "é", "▁▁", "ca"]
    scores = np.array([-3, -2, -2, -2, -4, -4, -6, -5, -6, -1, -6, -3], dtype=np.float64)
    return Vocabulary(pieces, np.arange(300, 300 + len(pieces), dtype=np.int32), scores, np.arange(256, dtype=np.int32))


def test_segmentation_matches_plain_viterbi():
    words = _small_vocabulary()
    encoder, counter, rng = PieceEncoder(words), TokenCounter(words), random.Random(9)
    for text in ["", " ", "  a ", *("".join(rng.choices("abc é\nz", k=rng.randint(1, 25))) for _ in range(400))]:
        marked = "▁" + text.replace(" ", "▁") if text else ""
        best = [(0.0, [])] + [None] * len(marked)
        for start in range(len(marked)):
            options = [(len(p), words.scores[k], [300 + k]) for k, p in enumerate(words.pieces) if marked.startswith(p, start)]
            if not any(o[0] == 1 for o in options):
                options.append((1, words.unknown_score, list(marked[start].encode())))
            for length, score, ids in sorted(options):
                total = best[start][0] + score
                if best[start + length] is None or total > best[start + length][0]:
                    best[start + length] = (total, best[start][1] + ids)
        ids = next(encoder.encode([text])).tolist()
        assert ids == best[-1][1]
        assert next(counter.count([text])) == len(ids)
        assert encoder.decode(ids) == text


def test_checked_pieces_leave_in_groups(tokenizer_dir):
    """The ids of a large batch are never held all at once."""
    texts = pa.array(["some words " * 3000, None, "", "more words " * 6000, "end"])
    groups = list(checked_groups(PieceEncoder(load_vocabulary(f"{tokenizer_dir}/piece_bpe_32k.model")), pa.concat_arrays([texts, texts])))
    assert len(groups) == 2
    assert [x for g in groups for x in g.field("same_text").to_pylist()] == [True] * 10


def test_pieces_round_trip_in_spark(spark, tokenizer_dir):
    model = f"{tokenizer_dir}/piece_bpe_32k.model"
    docs = _docs(spark, [(i, t, None) for i, t in enumerate(ODD_TEXTS)])
    coded = encode_texts(docs, model, keep=["doc_id", "text"]).withColumnRenamed("piece_ids", "ids")
    rows = coded.select("text", "ids", token_count(F.col("text"), model).alias("n")).withColumn("back", decode_pieces(F.col("ids"), model)).collect()
    assert sorted(map(str, (r.text for r in rows))) == sorted(map(str, ODD_TEXTS))
    assert all(r.back == r.text and r.n == len(r.ids or []) for r in rows)
    checked = docs.select(encode_and_check(F.col("text"), model).alias("c")).select("c.*").collect()
    assert [r.piece_ids for r in checked] == [r.ids for r in rows] and all(r.same_text for r in checked)


def test_wavelet_matrix_answers_like_a_list():
    rng = np.random.default_rng(1)
    for size, top in ((0, 1), (1, 1), (700, 3), (1500, 90_000)):
        ids = rng.integers(0, top, size)
        matrix = WaveletMatrix.build(ids)
        matrix = WaveletMatrix.from_bytes(size, matrix.zeros, matrix.to_bytes())
        assert matrix.ids().tolist() == ids.tolist()
        for i in range(0, size, 61):
            before = int((ids[:i] == ids[i]).sum())
            assert (matrix.access(i), matrix.count(int(ids[i]), i), matrix.find(int(ids[i]), before)) == (ids[i], before, i)
        assert matrix.find(top + 9, 0) == -1


def test_token_files_hold_the_tokenizer_output(spark, tokenizer_dir, scratch):
    from tokenizers import Tokenizer

    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    texts = [*ODD_TEXTS, "it's  two   spaces ", " lead", "end ", "\n y\t z \t q", "a \t \t b\n \n c \n", "x \u00a0 \u00a0y\u00a0 z \x85 w", "a\x1c b <|endoftext|> c", "don't 12 a1b2"]
    rows = [(97 * i % 31, t, None) for i, t in enumerate(texts)]
    write_token_files(_docs(spark, rows), f"{scratch}/tokens", file, end_id=2)
    found = {r.doc_id: r for r in read_tokens(spark, f"{scratch}/tokens").collect()}
    plain, start = Tokenizer.from_file(file), 0
    for doc, text, _ in sorted(rows):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        r = found[doc]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    block = open_block(spark.read.parquet(f"{scratch}/tokens").orderBy("shard", "block").first())
    assert block.count(2) >= 1


def test_views_mask_the_own_turns(spark):
    turns = [(1, 0, "ann", "Hi <|end|>"), (1, 1, "bob", "Hello"), (1, 1, "bob", "Hello"), (1, 2, "ann", None), (1, None, None, "late"), (1, 70, "bob", "far"), (2, 0, None, "alone"), (None, 0, "cy", "x")]
    rows = render_views(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    own = defaultdict(list)
    for r in rows:
        for s in r.spans:
            own[(r.conversation, r.view)].append(r.text[s.start : s.end])
        assert r.text.count("<|assistant|>") == len(r.spans) == r.n_learned
    assert sorted(own[(1, "ann")]) == ["<|end|>\n", "Hi < |end|><|end|>\n"]
    assert sorted(own[(1, "bob")]) == ["Hello<|end|>\n", "far<|end|>\n"]
    assert own[(None, "cy")] == ["x<|end|>\n"]
    assert {r.conversation for r in rows} == {1, None}


def _labelled(spark):
    rng = random.Random(8)
    rows = []
    for i in range(700):
        words, toxic, junk = _words(rng, 60), int(i % 4 == 0), int(i % 5 == 0)
        if toxic:
            words[rng.randrange(60)] = rng.choice(["zzbad", "zzawful"])
        rows.append((i, " ".join(w.upper() + "!!" for w in words) if junk else " ".join(words), junk, toxic))
    return spark.createDataFrame([*rows, (9001, None, 0, None), (9002, "", None, 0)], "doc_id long, text string, junk int, toxic int")


def test_classifiers_on_held_out_rows(spark):
    rows = _labelled(spark)
    train, test = rows.filter("doc_id % 7 < 5"), rows.filter("doc_id % 7 >= 5 AND doc_id < 9000")
    model = train_quality(train, "text", "junk")
    scored = test.select("junk", quality_score(model, F.col("text")).alias("s")).collect()
    assert sum((r.s >= 0.5) == r.junk for r in scored) >= 0.97 * len(scored)
    chain = train_toxicity(train, "text", ["junk", "toxic"])
    kept = without_category(test.withColumn("scores", F.lit(0)), chain, "toxic")
    assert kept.columns == [*test.columns, "scores"]
    clean = test.filter("toxic = 0").count()
    assert kept.filter("toxic = 0").count() >= 0.98 * clean
    assert kept.filter("toxic = 1").count() <= 0.2 * (test.count() - clean)
    odd = _docs(spark, [(i, t, None) for i, t in enumerate(ODD_TEXTS)])
    assert all(len(r.s) == 2 for r in odd.select(toxicity_scores(chain, F.col("text")).alias("s")).collect())
    untrained = train_quality(train.limit(0), "text", "junk")
    assert untrained.score(features("x")) == 0.5
    assert fit([], []).score(features(None)) == 0.5
    assert train_toxicity(train.limit(0), "text", ["toxic"]).probabilities("x") == [0.5]


def test_nothing_is_toxic_without_labels_or_words(spark):
    rows = _labelled(spark)
    odd = _docs(spark, [(i, t, None) for i, t in enumerate(ODD_TEXTS)])
    unlabelled = [rows.limit(0), rows.withColumn("toxic", F.lit(None).cast("int")), rows.repartition(3).filter("length(text) < 0"), rows.filter("toxic = 1")]
    for labelled in unlabelled:
        assert without_category(odd, train_toxicity(labelled, "text", ["toxic"]), "toxic").count() == len(ODD_TEXTS)
    strict = Chain(["toxic"], [fit([], [])], [0.1])
    assert {r.text for r in without_category(odd, strict, "toxic").collect()} == {None, "", " \t\n"}


def test_copies_of_a_text_are_sampled_one_by_one(spark):
    rng = random.Random(12)
    texts = [" ".join(_words(rng, 8)) for _ in range(10)]
    rows = spark.createDataFrame([(i, texts[i % 10], i % 2) for i in range(3000)], "doc_id long, text string, label int")
    model = train_quality(rows, "text", "label", max_rows=400)
    assert [model.score(features(t)) > 0.5 for t in texts] == [False, True] * 5
