"""The trie of conversation prefixes: how much training data shares its beginning.

Equal conversations become one sequence with a weight, and only sequences go on from there.
Those that are proper prefixes of others are told apart by an anti-join, so what is left are
the trie's leaves. The weighted prefixes of all sequences are then summed to nodes.

A prefix is named by 128 bits that every further turn changes, so names come from running
aggregates and no task holds a whole conversation or a whole group of equal ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from .corpus import Workspace

IDS_PER_CHUNK = 100_000
_NAME = ["a", "b"]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows with the same name, over their joined ``ids``."""
    name = digest = None
    for batch in batches:
        found = []
        for *this, ids in zip(*(batch[c].to_pylist() for c in (*_NAME, "ids"))):
            if this != name:
                if name:
                    found.append((*name, digest.hexdigest()))
                name, digest = this, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield _rows(found)
    yield _rows([(*name, digest.hexdigest())] if name else [])


def _rows(found: list[tuple]) -> pa.RecordBatch:
    kinds = {"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in found], t) for k, t in enumerate(kinds.values())], list(kinds))


def _steps(turns: DataFrame) -> DataFrame:
    """For each turn, the prefix that ends with it: its name, depth, parent's name, and the code points of the turn."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    onwards = order.rowsBetween(Window.unboundedPreceding, 0)
    said = F.sha2(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"), 256)
    placed = (turns.where("conv_id IS NOT NULL")
              .select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
              .select("conv_id", "turn", "role", "text", F.row_number().over(order).cast("long").alias("depth"), F.lead("conv_id").over(order).isNull().alias("last"))
              .withColumn("said", said).withColumn("x", F.xxhash64("depth", "said")).withColumn("y", F.xxhash64("said", "depth")))
    return placed.select(
        "conv_id", "depth", "last", F.length("text").cast("long").alias("size"), *[F.bit_xor(c).over(onwards).alias(n) for n, c in zip(_NAME, "xy")], "x", "y"
    ).select("conv_id", "depth", "last", "size", *_NAME, *[F.col(n).bitwiseXOR(F.col(c)).alias(f"parent_{n}") for n, c in zip(_NAME, "xy")])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered by ``turn``, null first, then by role and text; repeated rows are turns of
    their own. A null role or text counts as empty; rows without ``conv_id`` belong to no
    conversation and are left out. ``conversations`` may name more ``conv_id`` that have no turn;
    they end at the root, the empty prefix. Without any conversation there is no row.

    A node is known by its smallest member: ``conv_id``, ``depth`` in turns, ``parent_conv_id``
    (null for the root), ``n_convs`` members, ``n_children``, ``n_leaves`` below it or itself,
    ``saved_tokens`` (code points that would be stored once instead of once per member, in the
    whole subtree), and ``ends_sha256``, the digest of the comma-joined ``conv_id`` that end here.
    """
    space = Workspace(turns.sparkSession, "conversation-trie")
    steps = space.write(_steps(turns), "steps")
    ends = steps.where("last").select("conv_id", "depth", *_NAME)
    root = [F.lit(0).cast("long").alias(c) for c in ("depth", *_NAME)]
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        ends = ends.union(named.join(ends.select("conv_id"), "conv_id", "left_anti").select("conv_id", *root))
    ends = space.write(ends, "ends")

    # Equal conversations as one sequence, which its smallest member stands for.
    sequences = space.write(ends.groupBy(*_NAME).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"), F.max("depth").alias("length")), "sequences")
    shown = steps.join(sequences.select("conv_id", "n", "length"), "conv_id").select(
        "conv_id", "n", "length", "depth", "size", *_NAME, *[f"parent_{n}" for n in _NAME])
    tops = sequences.select("conv_id", "n", "length", *root[:1], F.lit(0).cast("long").alias("size"), *root[1:],
                            *[F.lit(None).cast("long").alias(f"parent_{n}") for n in _NAME])
    prefixes = space.write(shown.union(tops), "prefixes")
    longer = prefixes.where("depth < length").select(*_NAME).distinct()
    leaves = sequences.join(longer, _NAME, "left_anti").select("conv_id", F.lit(True).alias("leaf"))
    marked = space.write(prefixes.join(leaves, "conv_id", "left"), "marked")

    nodes = space.write(marked.groupBy(*_NAME).agg(
        F.min("conv_id").alias("conv_id"), *[F.max(c).alias(c) for c in ("depth", "size", "parent_a", "parent_b")], F.sum("n").alias("n_convs"),
        F.count_if("leaf").alias("n_leaves"), F.min(F.when(F.col("leaf"), F.col("conv_id"))).alias("owner")), "nodes")
    # Each node's saving counts on one path only, that of its smallest leaf. Sums from the end of
    # every path, added up at a node, then hold each node below it once.
    own = nodes.select(F.col("owner").alias("conv_id"), "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saving"))
    below = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    saved = (marked.where("leaf").join(own, ["conv_id", "depth"], "left")
             .select(*_NAME, F.sum(F.coalesce("saving", F.lit(0))).over(below).alias("saving"))
             .groupBy(*_NAME).agg(F.sum("saving").alias("saved_tokens")))
    children = (nodes.where("parent_a IS NOT NULL").groupBy("parent_a", "parent_b").agg(F.count(F.lit(1)).alias("n_children"))
                .withColumnsRenamed({f"parent_{n}": n for n in _NAME}))
    parents = nodes.select(*[F.col(n).alias(f"parent_{n}") for n in _NAME], F.col("conv_id").alias("parent_conv_id"))
    # Long lists of members are joined by ranges first, so that the task that digests a list reads few rows.
    chunks = (ends.groupBy(*_NAME, F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    digests = chunks.repartition(*_NAME).sortWithinPartitions(*_NAME, "chunk").select(*_NAME, "ids").mapInArrow(_digests, "a bigint, b bigint, ends_sha256 string")
    return (nodes.join(parents, ["parent_a", "parent_b"], "left").join(children, _NAME, "left").join(saved, _NAME).join(digests, _NAME, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
