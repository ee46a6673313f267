"""Near duplicates by MinHash: bands find candidates, signatures and then full sets confirm them.

Documents with equal shingle sets are one node from the start. Nodes that share a band meet in
the group of the band's least node, so a pair that shares several bands with the same least
node is looked at once, and no pair is ever a row. Within a group only links that join two
parts are kept. A large group is split into blocks; what is not linked to the group's least node
within its own block is then compared with the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .components import components
from .corpus import written
from .hashing import slices
from .minhash import Settings, set_name, shingle_sets, signatures

# What one comparison holds at most: nodes, and shingles of all its nodes unless a single one has more.
BLOCK, BLOCK_SHINGLES = 4096, 1 << 19


def _sets(text: Column, set_id: Column, s: Settings) -> Column:
    """The sorted distinct shingles of each text, 8 bytes each; null if they are not the set ``set_id``."""
    @F.arrow_udf("binary")
    def collect(column: pa.Array, wanted: pa.Array) -> pa.Array:
        found = (x for _, hashes, rows in slices(column, lower=True) for x in shingle_sets(hashes, rows, s.shingle))
        return pa.array([x.tobytes() if set_name(x) == own else None for x, own in zip(found, wanted.to_pylist())], pa.binary())

    return collect(text, set_id)


def _linked(node: np.ndarray, least: np.ndarray, shingles: list[np.ndarray], s: Settings) -> np.ndarray:
    """For each node of a group, the least node that it is linked to, directly or through others."""
    size = np.array([len(x) for x in shingles])
    owner = np.repeat(np.arange(len(node)), size)
    _, term = np.unique(np.concatenate(shingles), return_inverse=True)
    order = np.argsort(term, kind="stable")
    holders, starts = owner[order], np.append(0, np.cumsum(np.bincount(term)))
    ends = np.append(0, np.cumsum(size))
    part = np.arange(len(node))
    for k in range(len(node)):
        # Signatures first; members of the same part need no comparison.
        near = np.flatnonzero(part != part[k])
        near = near[(least[near] == least[k]).sum(axis=1) >= s.least_agree]
        if not len(near):
            continue
        mine = term[ends[k] : ends[k + 1]]
        count = starts[mine + 1] - starts[mine]
        place = np.arange(count.sum()) + np.repeat(starts[mine] - (np.cumsum(count) - count), count)
        common = np.bincount(holders[place], minlength=len(node))[near]
        linked = near[100 * common >= s.percent * (size[near] + size[k] - common)]
        if len(linked):
            parts = np.unique(np.append(part[linked], part[k]))
            part[np.isin(part, parts)] = parts[0]
    first = np.full(len(node), np.iinfo(np.int64).max)
    np.minimum.at(first, part, node)
    return first[part]


def _links(groups: DataFrame, keys: list[str], s: Settings) -> DataFrame:
    """``keys``, ``node`` and ``root`` for every row of ``groups``, which has ``minima`` and ``shingles``."""
    def link(key: tuple, rows: pa.Table) -> pa.Table:
        node = rows["node"].to_numpy()
        least = np.frombuffer(b"".join(rows["minima"].to_pylist()), np.uint32).reshape(len(node), -1)
        root = _linked(node, least, [np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()], s)
        return pa.table({**{k: pa.array([v.as_py()] * len(node), pa.int64()) for k, v in zip(keys, key)}, "node": node, "root": root})

    return groups.groupBy(*keys).applyInArrow(link, ", ".join(f"{k} bigint" for k in [*keys, "node", "root"]))


def near_duplicates(documents: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each document; the least ``doc_id`` of a component stays.

    Texts are split at ASCII white space, A-Z in lower case. Fewer words than a shingle has are
    one shingle. A document without words is linked with nothing. The result has one row per
    input row; rows that repeat the ``doc_id`` that stays are all ``kept``. A null ``doc_id``
    stays only if its component has no other.
    """
    s = settings
    signed = written(documents.select("doc_id", signatures(F.col("text"), s).alias("s")).select(
        "doc_id", "s.*", F.xxhash64("s.set_id").alias("node")), "near-dedup")
    nodes = (signed.where("n > 0").groupBy("node").agg(
        F.min("doc_id").alias("first_doc"), F.first("n").alias("n"), F.min("set_id").alias("set_id"), F.first("bands").alias("bands"), F.first("minima").alias("minima")))
    banded = written(nodes.select("node", F.explode("bands").alias("band")), "near-dedup")
    shared = banded.groupBy("band").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = written(banded.join(shared.select("band", "least"), "band").select(F.col("least").alias("pivot"), "node").distinct(), "near-dedup")

    # The full sets of the nodes that met any other, from one document of each.
    wanted = nodes.drop("bands", "n").join(met.select("node").distinct(), "node", "left_semi")
    texts = documents.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("first_doc")))
    sets = written(texts.select("node", "minima", _sets(F.col("text"), F.col("set_id"), s).alias("shingles"))
                   .where("shingles IS NOT NULL").dropDuplicates(["node"]), "near-dedup")

    # The hash deals out sizes unevenly, so blocks are planned half full.
    sizes = met.join(nodes.select("node", "n"), "node").groupBy("pivot").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK), F.floor(2 * F.sum("n") / BLOCK_SHINGLES), F.lit(1)).alias("blocks"))
    blocked = met.join(sizes, "pivot").withColumn("block", F.pmod(F.xxhash64("node", "pivot"), F.col("blocks")))
    # The least node is in every block of its group.
    everywhere = F.when(F.col("node") == F.col("pivot"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    spread = blocked.withColumn("block", F.explode(everywhere))
    inner = written(_links(spread.join(sets, "node").select("pivot", "block", "node", "minima", "shingles"), ["pivot", "block"], s), "near-dedup")

    # Groups of several blocks: nodes apart from the least one meet the other blocks.
    heads = inner.where("node = pivot").select("pivot", "block", F.col("root").alias("head"))
    apart = (inner.join(heads, ["pivot", "block"]).where("root != head").select("pivot", "block", "node")
             .join(sizes.where("blocks > 1"), "pivot")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("other != block")
             .select("pivot", "block", "other", "node"))
    pairs = apart.select("pivot", "block", "other").distinct()
    hosts = pairs.join(blocked.select("pivot", F.col("block").alias("other"), "node"), ["pivot", "other"]).select("pivot", "block", "other", "node")
    outer = _links(apart.union(hosts).join(sets, "node"), ["pivot", "block", "other"], s)

    found = components(inner.select("node", "root").union(outer.select("node", "root")))
    member = signed.select("doc_id", F.col("n").alias("n_shingles"), "node").join(found, "node", "left")
    member = written(member.withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))), "near-dedup")
    first = member.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("least_doc"))
    return (member.join(first, "component", "left")
            .withColumn("component_id", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("least_doc")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
