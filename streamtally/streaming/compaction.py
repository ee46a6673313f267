"""Counters kept up to date from stored word counts, each count added once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, functions as F

from ..functions import checked_add, long_to_bytes, utf8_bytes
from ..operators.cells import COLUMN_KEY, newest_cells
from ..operators.changes import counter_value
from ..operators.common import read_if_present
from ..operators.counters import COUNTER_FAMILY, COUNTER_QUALIFIER
from .store import EpochStore

_FOLDS = "fold bigint, epoch bigint, last_batch bigint, path string"


def compact_counters(cells: DataFrame, store: EpochStore, work: str) -> DataFrame:
    """Add the stored micro-batches that are new to the counter table and return the table.

    ``store`` holds ``batch_id, word, n`` per micro-batch. The first run starts from
    the newest cells of ``cells``, later ones from the table that the last run left
    in ``work``, and they read new micro-batches only. Returns ``row_key, family,
    qualifier, value`` of every column, and in ``last_batch`` the greatest batch added
    so far.

    Each run writes a new copy of the table and then one record that names it and
    the last micro-batch in it. A run that stops in between leaves a copy that no record
    names, so the next one adds the same counts to the copy before. One run at a
    time may use ``work``.
    """
    spark = cells.sparkSession
    folds = read_if_present(spark, f"{work}/folds", _FOLDS)
    last = folds.orderBy(F.col("fold").desc()).first() if folds is not None else None
    fresh = store.read().where(F.col("epoch") > F.lit(last.epoch if last else -1))
    new = fresh.agg(F.max("epoch").alias("epoch"), F.max("batch_id").alias("batch")).first()
    if last and new.epoch is None:
        return spark.read.parquet(last.path)
    epoch = -1 if new.epoch is None else new.epoch
    batch = max((b for b in (new.batch, last and last.last_batch) if b is not None), default=None)

    table = spark.read.parquet(last.path) if last else newest_cells(cells)
    deltas = (fresh.where(F.col("epoch") <= F.lit(epoch)).groupBy("word").agg(F.sum("n").alias("_n"))
              .select(utf8_bytes("word").alias("row_key"), F.lit(COUNTER_FAMILY).alias("family"),
                      F.lit(COUNTER_QUALIFIER).alias("qualifier"), "_n"))
    added = F.when(F.col("_n").isNull(), F.col("value")).otherwise(long_to_bytes(checked_add(counter_value("value"), "_n")))
    path = f"{work}/tables/{uuid.uuid4().hex}"
    (table.select(*COLUMN_KEY, "value").join(deltas, COLUMN_KEY, "full_outer")
     .select(*COLUMN_KEY, added.alias("value"), F.lit(batch).cast("long").alias("last_batch")).write.parquet(path))
    number = last.fold + 1 if last else 0
    record = spark.range(1).select(*[F.lit(v).cast(t).alias(n) for n, t, v in (
        ("fold", "long", number), ("epoch", "long", epoch), ("last_batch", "long", batch), ("path", "string", path))])
    record.write.mode("append").parquet(f"{work}/folds")
    return spark.read.parquet(path)
