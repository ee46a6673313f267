"""Removal of passages that an earlier document holds already, by level-wise doubling.

A passage of ``window`` words can only repeat if every part of it does. So short runs of words
are counted first, and only passages whose run is found in another document are looked at with
runs of twice the length, until the runs are as long as the window. Of each passage, only the
run with the least hash is counted at a level; equal passages choose equal runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .corpus import Workspace
from .hashing import slices, text_buffers, windows

WINDOW = 13
SHORTEST = 7
LAST = 2**63 - 1


def lengths(window: int) -> list[int]:
    """Run lengths from the shortest level to the window: each is at most twice the one before."""
    found = [window]
    while found[0] > SHORTEST:
        found.insert(0, (found[0] + 1) // 2)
    return found


def chosen(hashes: np.ndarray, length: int, window: int) -> np.ndarray:
    """For each passage of ``window`` words, the least hash of its runs of ``length`` words."""
    runs, count = windows(hashes, length), max(0, len(hashes) - window + 1)
    least = runs[:count].copy()
    for k in range(1, window - length + 1):
        np.minimum(least, runs[k : k + count], out=least)
    return least


def _runs(rows: DataFrame, length: int, window: int, before: int | None) -> DataFrame:
    """``run, doc``: the distinct chosen runs of each text.

    With ``before``, only passages count whose chosen run of that length is in the row's ``found``.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch["doc"].to_numpy()
            found = batch["found"].to_pylist() if before else None
            for first, hashes, starts in slices(batch["text"], lower=False):
                out, owner = [], []
                for k in range(len(starts) - 1):
                    own = hashes[starts[k] : starts[k + 1]]
                    if len(own) < window or before and not found[first + k]:
                        continue
                    runs = chosen(own, length, window)
                    if before:
                        runs = runs[np.isin(chosen(own, before, window), np.array(found[first + k], np.int64).view(np.uint64))]
                    out.append(np.unique(runs))
                    owner.append(np.full(len(out[-1]), docs[first + k]))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out).view(np.int64)), pa.array(np.concatenate(owner))], ["run", "doc"])

    return rows.mapInArrow(emit, "run bigint, doc bigint")


def without_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for each document.

    A word goes if it lies in a run of ``window`` words that also starts in a document with a
    smaller ``doc_id``. Runs are judged on the input, not on what is left; the first document
    keeps its passage even if it repeats it. Words are split at ASCII white space, and the kept
    ones are joined by a space. Null counts as empty, and a null ``doc_id`` comes after all others.
    """
    texts = documents.select(F.coalesce("doc_id", F.lit(LAST)).alias("doc"), "text")
    # Dealt by document once in a job, for all joins with what was found about the documents.
    dealt = texts.repartition(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc")
    space = Workspace(documents.sparkSession, "substring-dedup")
    steps, found = lengths(window), None
    for k, length in enumerate(steps):
        rows = texts if found is None else dealt.join(found, "doc", "left")
        runs = _runs(rows, length, window, steps[k - 1] if k else None)
        if length < window:
            runs = space.write(runs, f"runs{length}")
        holders = runs.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").select("run", "first")
        alive = runs.join(holders, "run").where("first < doc" if length == window else "true")
        found = alive.groupBy("doc").agg(F.collect_list("run").alias("found"))
        if length < window:
            found = space.write(found, f"found{length}")
            space.remove(f"runs{length}")

    @F.arrow_udf("n_words bigint, n_removed bigint, kept_text string")
    def cut(text: pa.Array, repeated: pa.Array) -> pa.Array:
        data, offsets = text_buffers(text)
        gone, total, removed, kept = repeated.to_pylist(), [], [], []
        for first, hashes, starts in slices(text, lower=False):
            for k in range(len(starts) - 1):
                own, row = hashes[starts[k] : starts[k + 1]], data[offsets[first + k] : offsets[first + k + 1]]
                stay = np.ones(len(own), dtype=bool)
                if gone[first + k] and len(own) >= window:
                    edges = np.zeros(len(own) + 1, dtype=np.int64)
                    hit = np.flatnonzero(np.isin(windows(own, window), np.array(gone[first + k], np.int64).view(np.uint64)))
                    edges[hit] += 1
                    edges[hit + window] -= 1
                    stay = np.cumsum(edges[:-1]) == 0
                words = row.tobytes().split()
                total.append(len(own))
                removed.append(int(len(own) - stay.sum()))
                kept.append(b" ".join(w for w, s in zip(words, stay.tolist()) if s) if removed[-1] else b" ".join(words))
        return pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                          ["n_words", "n_removed", "kept_text"])

    return (dealt.join(found, "doc", "left").select("doc", cut("text", "found").alias("cut"))
            .select(F.nullif("doc", F.lit(LAST)).alias("doc_id"), "cut.*"))
