"""A trie of conversation prefixes: which opening turns conversations share.

Turns are hashed, and conversations are first grouped by whole blocks of turns.
Only where several different blocks follow the same prefix are their turns
compared one by one; elsewhere every turn of a block has the block's members.
Text never leaves the first stage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelens.llm.staging import stage

_KEY, _UP = ["a", "b"], ["up_a", "up_b"]


def _blocks(turns: DataFrame, size: int) -> DataFrame:
    """Per conversation and block of turns: the prefix keys before, at each turn and at the end.

    A prefix's key joins two 64-bit hashes of all its turns and their places.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.xxhash64(F.lit(seed), role, text).alias(f"h{k}") for seed, k in enumerate(_KEY)],
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "ha", "hb")
    placed = hashed.select("*", F.row_number().over(order).alias("depth"), F.lead("ha").over(order).isNull().alias("last"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = {k: F.xxhash64("depth", f"h{k}") for k in _KEY}
    keyed = (placed.select("*", *[h.alias(f"own_{k}") for k, h in own.items()])
             .select("*", *[F.bit_xor(f"own_{k}").over(so_far).alias(k) for k in _KEY])
             .select("*", *[F.col(k).bitwiseXOR(F.col(f"own_{k}")).alias(f"up_{k}") for k in _KEY]))
    steps = F.array_sort(F.collect_list(F.struct("depth", *_KEY, *_UP, "words")))
    return (keyed.groupBy("conv_id", F.floor((F.col("depth") - 1) / size).alias("block"))
            .agg(steps.alias("steps"), F.max("last").alias("last"))
            .select("conv_id", "last", "steps", *[F.col("steps")[0][k].alias(k) for k in _UP],
                    *[F.element_at("steps", -1)[k].alias(f"end_{k}") for k in _KEY]))


def _nodes(blocks: DataFrame) -> DataFrame:
    """One row per distinct prefix with turns: its place in the trie and its members' count and least id."""
    groups = (blocks.groupBy(*_UP, "end_a", "end_b")
              .agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("steps").alias("steps")))
    forks = groups.groupBy(*_UP).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*_UP)

    def turns_of(some: DataFrame) -> DataFrame:
        return some.select("n_convs", "conv_id", F.inline("steps"))

    alone = turns_of(groups.join(forks, _UP, "left_anti"))
    apart = (turns_of(groups.join(forks, _UP, "left_semi")).groupBy(*_KEY)
             .agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                  *[F.first(c).alias(c) for c in ("depth", *_UP, "words")]))
    return alone.unionByName(apart)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 over each node's pieces, which come in order and may span batches."""
    key, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
            if (a, b) == key:
                digest.update(b"," + ids.encode())
                continue
            if key is not None:
                done.append((*key, digest.hexdigest()))
            key, digest = (a, b), hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if key is not None:
        yield pd.DataFrame([(*key, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def _ends(ends: DataFrame) -> DataFrame:
    """Per node, the hash of the ids that end there, joined in runs of at most 65,536 ids."""
    runs = (ends.groupBy(*_KEY, F.shiftright("conv_id", 16).alias("run"))
            .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (runs.repartition(*_KEY).sortWithinPartitions(*_KEY, "run").select(*_KEY, "ids")
            .mapInPandas(_digests, "a long, b long, ends_sha256 string"))


def _subtree_sums(nodes: DataFrame, sums: list[str]) -> DataFrame:
    """Turn each node's own values into those of its whole subtree.

    Every pass adds the sums of descendants twice as far away as the last one,
    so the number of passes grows with the logarithm of the depth.
    """
    parts = [nodes.select(*_KEY, *sums)]
    far = nodes.where("depth > 0").select(*_KEY, *_UP, *sums)
    while far.take(1):
        gain = stage(far.groupBy(*_UP).agg(*[F.sum(c).alias(c) for c in sums])
                     .withColumnsRenamed(dict(zip(_UP, _KEY))), "subtree-sums")
        parts.append(gain)
        beyond = far.select(*[F.col(k).alias(f"up_{k}") for k in _KEY], *[F.col(u).alias(f"next_{u}") for u in _UP])
        more = gain.withColumnsRenamed({c: f"more_{c}" for c in sums})
        far = stage(far.join(beyond, _UP).join(more, _KEY, "left").select(
            *_KEY, *[F.col(f"next_{u}").alias(u) for u in _UP],
            *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in sums]), "ancestors")
    return reduce(DataFrame.unionByName, parts).groupBy(*_KEY).agg(*[F.sum(c).alias(c) for c in sums])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 4) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0) on.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; a
    turn's place is its rank by ``turn``, null first, ties in a fixed order of
    their content, and repeated rows are turns of their own. Null roles and texts
    are empty; rows without ``conv_id`` are left out. ``conversations`` names ids
    that may have no turns; they belong to the root alone. Without any
    conversation there are no rows.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null at
    the root), ``n_convs`` (conversations that start so), ``n_children``,
    ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (words that the
    subtree's members need not repeat), ``ends_sha256`` (of the comma-joined ids of
    conversations that end here). One conversation's turns are put in order by one
    task, which can spill; members of a prefix are only ever counted.
    """
    blocks = stage(_blocks(turns, block), "turn-blocks")
    ids = blocks.select("conv_id")
    if conversations is not None:
        ids = ids.unionAll(conversations.where("conv_id is not null").select("conv_id"))
    ids = ids.distinct()
    zero = [F.lit(0).cast("long").alias(k) for k in _KEY]
    root = (ids.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
            .select("n_convs", "conv_id", F.lit(0).alias("depth"), *zero,
                    *[F.lit(None).cast("long").alias(k) for k in _UP], F.lit(0).cast("long").alias("words")))
    ends = (blocks.where("last").select(F.col("end_a").alias("a"), F.col("end_b").alias("b"), "conv_id")
            .unionByName(ids.join(blocks.select("conv_id"), "conv_id", "left_anti").select(*zero, "conv_id")))
    nodes = stage(_nodes(blocks).unionByName(root), "trie-nodes")

    children = (nodes.where("depth > 0").groupBy(*_UP)
                .agg(F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("lone"))
                .withColumnsRenamed(dict(zip(_UP, _KEY))))
    tree = stage(nodes.join(children, _KEY, "left").join(_ends(ends), _KEY, "left"), "trie")

    # A prefix of one conversation has one leaf below it and saves nothing, so only shared ones are summed up.
    shared = tree.where("n_convs > 1").select(
        *_KEY, *_UP, "depth", "conv_id", F.coalesce("lone", F.lit(1)).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    sums = _subtree_sums(shared, ["n_leaves", "saved_tokens"])
    parents = shared.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent"))

    def count(name: str, otherwise: int) -> Column:
        return F.coalesce(name, F.lit(otherwise)).cast("long").alias(name)

    return tree.join(sums, _KEY, "left").join(parents, _UP, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id"), "n_convs",
        count("n_children", 0), count("n_leaves", 1), count("saved_tokens", 0),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
