"""Near-duplicate embeddings by iterative quantisation.

Learned rotations turn each vector into a long code of balanced bits. The code is cut into
parts, and every part is the key of a table of its own: vectors that share a key in any table
meet there. Pairs whose codes are too far apart end there; for the others the original vectors
are compared. No pair is ever a row, and a large group that shares a key is compared in blocks.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .components import components
from .corpus import Workspace, fitted


@dataclass(frozen=True)
class Settings:
    """Vectors are linked from ``cosine`` on.

    Tables are added until this ``recall`` is reached for pairs just at ``cosine``, made from
    ``sample`` vectors; closer pairs are found more often. Keys are as long as to bring about
    ``together`` unrelated vectors together. ``block`` bounds the vectors of one comparison.
    """

    cosine: float = 0.9
    recall: float = 0.98
    sample: int = 10_000
    together: int = 32
    block: int = 1024
    steps: int = 20


FILTER_BITS = 128


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a column of equally long lists, each scaled to length 1."""
    x = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = x.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _rotation(v: np.ndarray, rng: np.random.Generator, steps: int) -> np.ndarray:
    """The rotation that brings ``v`` near to its own signs, from a random start."""
    turn, _ = np.linalg.qr(rng.standard_normal((v.shape[1],) * 2))
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.where(v @ turn > 0, 1.0, -1.0).T @ v)
        turn = (left @ right).T
    return turn


def _fit(rows: pa.Table, bits: int, s: Settings) -> bytes:
    x, rng = _matrix(rows["embedding"]), np.random.default_rng(3)
    # Each vector's partner has exactly the least cosine.
    aside = rng.standard_normal(x.shape)
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    partner = s.cosine * x + (1 - s.cosine**2) ** 0.5 * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    mean = x.mean(axis=0)
    _, _, axes = np.linalg.svd((x - mean).T @ (x - mean))
    axes, turns = axes.T, []
    same, found, tables = np.zeros((len(x), 0), dtype=bool), np.zeros(len(x), dtype=bool), 0
    while found.mean() < s.recall or same.shape[1] < FILTER_BITS:
        turns.append(axes @ _rotation((x - mean) @ axes, rng, s.steps))
        same = np.hstack([same, ((x - mean) @ turns[-1] > 0) == ((partner - mean) @ turns[-1] > 0)])
        while found.mean() < s.recall and (tables + 1) * bits <= same.shape[1]:
            found |= same[:, tables * bits : (tables + 1) * bits].all(axis=1)
            tables += 1
    apart = int(np.quantile((~same[:, :FILTER_BITS]).sum(axis=1), 0.9999)) + 2
    out = io.BytesIO()
    np.savez(out, mean=mean, turns=np.hstack(turns), tables=tables, bits=bits, apart=apart)
    return out.getvalue()


def _coded(model: bytes, kind: str):
    """Add each vector's code: its key in every table, and its first bits."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = np.load(io.BytesIO(model))
        mean, turns, tables, bits = m["mean"], m["turns"], int(m["tables"]), int(m["bits"])
        for batch in batches:
            on = (_matrix(batch["embedding"]) - mean) @ turns > 0 if len(batch) else np.zeros((0, turns.shape[1]), dtype=bool)
            keys = on[:, : tables * bits].reshape(-1, tables, bits) @ (1 << np.arange(bits))
            first = np.packbits(on[:, :FILTER_BITS], axis=1)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("node", "n", "embedding")), pa.array([k.tobytes() for k in keys.astype(np.int32)], pa.binary()),
                 pa.array([b.tobytes() for b in first], pa.binary())], ["node", "n", "embedding", "keys", "first"])

    return code, f"node bigint, n bigint, embedding {kind}, keys binary, first binary"


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each vector and table: the key with the table's number, and the vector's first bits."""
    for batch in batches:
        keys = np.frombuffer(b"".join(batch["keys"].to_pylist()), np.int32).reshape(len(batch), -1).astype(np.int64) if len(batch) else np.zeros((0, 1), np.int64)
        tables = keys.shape[1]
        place = np.repeat(np.arange(len(batch)), tables)
        yield pa.RecordBatch.from_arrays([pa.array((keys + (np.arange(tables) << 32)).ravel()), batch["node"].take(pa.array(place)),
                                          batch["first"].take(pa.array(place))], ["key", "node", "first"])


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each run of equal ``keys`` in sorted rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([batch[k].to_numpy() for k in keys])
        if held and any(held[-1][k][-1].as_py() != v for k, v in zip(keys, values[:, 0].tolist())):
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            held.append(batch.slice(start, end - start))
            if end < len(batch):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _met(apart: int, block: int):
    """Entries whose code is near that of another one with the same key; all of a group beyond ``block``."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, ["key"]):
            if len(run) == 1:
                continue
            if len(run) <= block:
                first = np.frombuffer(b"".join(run["first"].to_pylist()), np.uint64).reshape(len(run), -1)
                distance = np.bitwise_count(first[:, None] ^ first[None]).sum(axis=2, dtype=np.int64)
                run = run.filter(pa.array((distance <= apart).sum(axis=1) > 1))
            yield from run.select(["key", "node"]).to_batches()

    return meet


def _compared(s: Settings):
    """For each vector of a group, its links that no earlier table has found, and the least node of its part."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, ["key", "low", "high"]):
            x, node, n, own = _matrix(run["embedding"]), run["node"].to_numpy(), run["n"].to_numpy(), run["own"].to_numpy()
            keys = np.frombuffer(b"".join(run["keys"].to_pylist()), np.int32).reshape(len(run), -1)
            near = x @ x.T >= s.cosine
            np.fill_diagonal(near, False)
            if (low := run["low"][0].as_py()) != run["high"][0].as_py():
                # Pairs within a block belong to the block's own group.
                side = own == low
                near &= side[:, None] != side[None]
            root, before = node, None
            while before is None or (root != before).any():
                before, root = root, np.minimum(root, np.where(near, root[None], np.iinfo(np.int64).max).min(axis=1))
            for k in range(run["key"][0].as_py() >> 32):
                near &= keys[:, k][:, None] != keys[:, k][None]
            links = near @ n
            found = np.flatnonzero((links > 0) | (root != node))
            yield pa.RecordBatch.from_arrays([pa.array(node[found]), pa.array(links[found]), pa.array(root[found])], ["node", "links", "root"])

    return compare


def _usable(vector: Column, length: int) -> Column:
    """Whether a vector has a direction: as long as the others, without null or infinite components, and not all 0."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    return F.coalesce((F.size(vector) == length) & good, F.lit(False))


def near_duplicates(embeddings: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``embeddings`` (``vec_id, embedding``).

    ``n_links`` counts the other rows with a cosine of ``settings.cosine`` or more, and
    ``component_id`` is the least ``vec_id`` that links lead to. Vectors without a direction, and
    those of another length than most, are linked with nothing. Rows that repeat the ``vec_id``
    that stays are all ``kept``; a null one stays only if its component has no other.
    """
    s, space = settings, Workspace(embeddings.sparkSession, "embedding-dedup")
    sizes = embeddings.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("length")).count()
    length = sizes.orderBy(F.col("count").desc(), "length").first()
    named = embeddings.select("vec_id", F.when(_usable(F.col("embedding"), length.length if length else 0), F.xxhash64("embedding")).alias("node"), "embedding")
    # Equal vectors are one node.
    nodes = space.write(named.where("node IS NOT NULL").groupBy("node").agg(F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("n")), "nodes")
    count = nodes.count()
    alone = embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not count:
        return alone
    bits = int(np.clip(round(np.log2(count / s.together)), 4, 30))
    sample = nodes.where(F.col("node") / 2.0**64 + 0.5 < s.sample / count)
    model = fitted(sample if count > s.sample else nodes, lambda rows: _fit(rows, bits, s))
    apart = int(np.load(io.BytesIO(model))["apart"])
    coded = space.write(nodes.mapInArrow(*_coded(model, dict(embeddings.dtypes)["embedding"])), "coded")
    space.remove("nodes")

    entries = coded.select("node", "keys", "first").mapInArrow(_entries, "key bigint, node bigint, first binary")
    met = space.write(entries.repartition("key").sortWithinPartitions("key").mapInArrow(_met(apart, s.block), "key bigint, node bigint"), "met")
    large = met.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / s.block).alias("blocks")).where("blocks > 1")
    spread = (met.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
              .withColumn("own", F.pmod(F.xxhash64("node", "key"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("key", "node", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    groups = spread.join(coded.drop("first"), "node").repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    linked = space.write(groups.mapInArrow(_compared(s), "node bigint, links bigint, root bigint"), "linked")

    found = components(linked.select("node", "root").where("node != root"))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    about = coded.select("node", "n").join(links, "node", "left").join(found, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    member = space.write(named.select("vec_id", "node").join(about, "node", "left"), "members")
    first = member.where("component IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("least"))
    return (member.join(first, "component", "left")
            .withColumn("component_id", F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("least")))
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")))
