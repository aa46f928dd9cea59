"""Trie of conversations that start alike: shared openings, and what storing or encoding each of them once would save.

The trie is built by halving depths, as in a van Emde Boas layout.  The turns of every conversation are cut at half depth.
What lies above a cut is a prefix, and equal prefixes get equal names; what lies below belongs to the forest under that
name.  Both halves are then cut in the same way, all pieces of one size at once, so a conversation of a million turns takes
twenty steps and never has to fit into one task.  Sums over subtrees go the other way: at each cut, the total of the forest
below is grafted onto the prefix above it.

The name of a prefix is 128 bits, the exclusive or of one hash for each turn and its depth, so any cut gives a prefix the same
name and a partial aggregate can build it.

Rows without a conversation id belong to none and are left out; null roles and texts are empty; turns with equal numbers keep
a fixed order by their content, null numbers first; repeated rows are turns of their own.  Without conversations there is no
trie and the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.llm.frames import written

_NAME = "struct<a: bigint, b: bigint>"
_EARLIER = (Window.unboundedPreceding, -1)
#: Parents with more than this share of all nodes as children are looked up by broadcast; there are fewer than 1,000.
_BIG_FAMILY = 0.001


def number_turns(conversations: DataFrame) -> DataFrame:
    """One compact row per turn: ``conv_id, position`` (from 1), ``digest`` of role and text, and ``chars``, the text's length.

    Turns are ordered over the whole cluster, and each partition then counts on from the ones before it, so a long
    conversation is numbered by many tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    order = ["conv_id", "turn", "digest"]
    rows = conversations.dropna(subset=["conv_id"]).select("conv_id", "turn", digest.alias("digest"), F.length(text).cast("long").alias("chars"))
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    placed = written(placed.withColumn("part", F.shiftright("at", 33)).drop("turn"), "turns")
    pieces = placed.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("conv_id").orderBy("part").rowsBetween(*_EARLIER)), F.lit(0))
    pieces = pieces.select("conv_id", "part", (before - F.col("first") + 1).alias("shift"))
    return placed.join(pieces, ["conv_id", "part"]).select("conv_id", (F.col("at") + F.col("shift")).alias("position"), "digest", "chars")


def _name(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def _named_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every prefix of every conversation, the empty one included: its ``name`` and ``depth``, its ``parent``, and ``cuts``.

    ``cuts`` holds, from the first cut to the last, the name of the prefix right above the cut, or null where the node itself
    lies above it.
    """
    hashes = [F.xxhash64(F.lit(lane), "depth", "digest").alias(name) for lane, name in ((1, "a"), (2, "b"))]
    roots = conversations.select("conv_id").dropna().distinct()
    rows = turns.select("conv_id", F.col("position").alias("depth"), "digest", "chars").unionByName(
        roots.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(b"").alias("digest"), F.lit(0).cast("long").alias("chars"))
    )
    rows = written(rows.select("conv_id", "depth", "chars", *hashes), "trie-turns")
    levels = (rows.agg(F.max("depth")).first()[0] or 0).bit_length()

    # From single turns up to whole conversations: what the upper half of every piece holds, and whether there is a lower one.
    pieces, blocks = [], rows.select("conv_id", F.col("depth").alias("piece"), "a", "b")
    for _ in range(levels):
        upper = F.col("piece") % 2 == 0
        halves = [F.bit_xor(F.when(upper, F.col(c))).alias(f"upper_{c}") for c in "ab"]
        blocks = blocks.groupBy("conv_id", F.shiftright("piece", 1).alias("piece")).agg(
            F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), *halves, F.max(~upper).alias("is_cut")
        )
        pieces.append(blocks.drop("a", "b"))

    # From whole conversations down to single turns: name the prefix above each cut.
    above = rows.where("depth = 0").select("conv_id", F.col("depth").alias("piece"), F.lit(0).cast("long").alias("above_a"), F.lit(0).cast("long").alias("above_b"), F.array().cast(f"array<{_NAME}>").alias("cuts"))
    for halves in reversed(pieces):
        prefix = [F.col(f"above_{c}").bitwiseXOR(F.col(f"upper_{c}")) for c in "ab"]
        upper = F.struct((F.col("piece") * 2).alias("piece"), "above_a", "above_b", F.array_append("cuts", F.lit(None).cast(_NAME)).alias("cuts"))
        lower = F.struct((F.col("piece") * 2 + 1).alias("piece"), prefix[0].alias("above_a"), prefix[1].alias("above_b"), F.array_append("cuts", _name(*prefix)).alias("cuts"))
        both = F.when(F.col("is_cut"), F.array(upper, lower)).otherwise(F.array(upper))
        above = above.join(halves, ["conv_id", "piece"]).select("conv_id", F.inline(both))
    named = above.withColumnRenamed("piece", "depth").join(rows, ["conv_id", "depth"])
    name = _name(*[F.col(f"above_{c}").bitwiseXOR(F.col(c)) for c in "ab"])
    parent = F.when(F.col("depth") > 0, _name(F.col("above_a"), F.col("above_b")))
    return written(named.select("conv_id", "depth", "chars", name.alias("name"), parent.alias("parent"), "cuts"), "trie-prefixes")


def _send(nodes: DataFrame, target: Column, sums: dict[str, Column]) -> DataFrame:
    """Add each node's ``sums`` to the node named ``target``, if there is one; every other column stays as it is."""
    kept = [c for c in nodes.columns if c not in sums and c != "name"]
    own = F.struct("name", F.struct(*kept).alias("node"), *[F.col(c) if c in nodes.columns else F.lit(0).cast("long").alias(c) for c in sums])
    sent = F.struct(target.alias("name"), F.lit(None).cast(nodes.select(F.struct(*kept)).schema[0].dataType).alias("node"), *[v.cast("long").alias(c) for c, v in sums.items()])
    rows = nodes.select(F.inline(F.when(target.isNull(), F.array(own)).otherwise(F.array(own, sent))))
    totals = rows.groupBy("name").agg(F.first("node", ignorenulls=True).alias("node"), *[F.sum(c).alias(c) for c in sums])
    return totals.select("name", "node.*", *sums)


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """Per node at which conversations end, the SHA-256 of their ids, ascending and joined by commas.

    The ids are sorted and written out by many tasks; only the finished pieces of text pass through the task that digests them.
    """

    def write_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b, ids = (batch[c].to_numpy() for c in ("a", "b", "conv_id"))
            starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))) if len(ids) else np.empty(0, dtype=int)
            texts = [",".join(map(str, run.tolist())) for run in np.split(ids, starts[1:])] if len(ids) else []
            yield pd.DataFrame({"a": a[starts], "b": b[starts], "first": ids[starts], "ids": texts})

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, state = None, sha256()
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"], strict=True):
                if name == (a, b):
                    state.update(b",")
                else:
                    if name is not None:
                        done.append((*name, state.hexdigest()))
                    name, state = (a, b), sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "digest"])
        if name is not None:
            yield pd.DataFrame([(*name, state.hexdigest())], columns=["a", "b", "digest"])

    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "name")).alias("last")).select("last.name.*", "conv_id")
    runs = last.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id").mapInPandas(write_ids, "a long, b long, first long, ids string")
    digests = runs.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInPandas(digest, "a long, b long, digest string")
    return digests.select(_name(F.col("a"), F.col("b")).alias("name"), "digest")


def _with_parent_id(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``.  Children of a parent with very many of them don't meet in one task."""
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children").where("n_children > 0")
    big = F.col("n_children") > nodes.count() * _BIG_FAMILY
    few = F.broadcast(parents.where(big).select("parent", F.col("parent_conv_id").alias("big_id")))
    rest = parents.where(~big).select(F.col("parent").alias("key"), "parent_conv_id")
    found = nodes.join(few, "parent", "left").withColumn("key", F.when(F.col("big_id").isNull() & F.col("parent").isNotNull(), F.col("parent")).otherwise(F.col("name")))
    looked_up = F.when(F.col("parent").isNotNull(), F.coalesce("big_id", "parent_conv_id"))
    return found.join(rest, "key", "left").withColumn("parent_conv_id", looked_up).drop("key", "big_id")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix of the numbered ``turns``.

    ``conversations`` names all ids, also those without turns.  ``conv_id`` is the smallest member of the node, ``n_convs`` their
    number, ``n_leaves`` the childless nodes of its subtree.  ``saved_tokens`` sums over the subtree the characters of each last text
    times the members beyond the first.  ``ends_sha256`` identifies the conversations that end at the node.
    """
    prefixes = _named_prefixes(turns, conversations)
    cuts = prefixes.select(F.coalesce(F.max(F.size("cuts")), F.lit(0))).first()[0]
    same = [F.first(c).alias(c) for c in ("depth", "chars", "parent", "cuts")]
    nodes = prefixes.groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *same)
    nodes = _send(nodes, F.col("parent"), {"n_children": F.lit(1)})
    nodes = nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("chars"))
    for cut in range(cuts):
        nodes = _send(nodes, F.col("cuts")[cut], {"n_leaves": F.col("n_leaves"), "saved_tokens": F.col("saved_tokens")})
    nodes = _with_parent_id(written(nodes.drop("cuts", "chars"), "trie-nodes"))
    ends = F.coalesce("digest", F.lit(sha256().hexdigest())).alias("ends_sha256")
    return nodes.join(_end_digests(prefixes), "name", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ends
    )


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie of a table with ``conv_id, turn, role, text``."""
    return prefix_trie(number_turns(conversations), conversations)
