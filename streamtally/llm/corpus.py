"""What the corpus operators share: folds, written intermediate tables, bounded examples."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..session import new_work_dir

WORD_GAP = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a folder, which may lie in any store that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold, from the checksum of its identifier; a null identifier is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in the shared folder, so that later jobs read it and never recompute it."""
    return Workspace(df.sparkSession, job).write(df, "table")


class Workspace:
    """Intermediate tables of one run, in a fresh folder of the shared folder."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.path = spark, new_work_dir(spark, job)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def remove(self, name: str) -> None:
        """Delete a table that this run wrote and nothing reads any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Within it, a setting of the session has another value."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def freed_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, each job's shuffle files go when the job ends, so that those of many jobs do not add up."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, Python functions get their rows in batches of few megabytes, which take less memory on both sides."""
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def examples(documents: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Texts of at most ``per_class`` labelled documents of each class: ``doc_id, text, label, weight``.

    ``labels`` has ``doc_id`` and ``label``. The documents with the lowest hashes of their
    identifiers are taken, so the choice depends neither on partitions nor on row order. The
    chosen identifiers are few by construction, which is why they can be broadcast. ``weight``
    is how many labelled documents each chosen one stands for.
    """
    order = Window.partitionBy("label").orderBy("at", "doc_id")
    known = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
             .groupBy("doc_id").agg(F.max("label").alias("label")).withColumn("at", F.xxhash64("doc_id")))
    sizes = known.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # Four times as many low hashes as needed go to the ranking, not the whole class.
    low = F.col("at") / 2.0**64 + 0.5 < 4.0 * per_class / F.col("n")
    chosen = (known.join(F.broadcast(sizes), "label").where(low)
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_class)
              .select("doc_id", "label", (F.greatest("n", F.lit(per_class)) / per_class).alias("weight")))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fitted(rows: DataFrame, fit: Callable[[pa.Table], bytes]) -> bytes:
    """Fit a model in one task on a bounded table of examples, and return it in serialised form."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([fit(pa.Table.from_batches(found))], pa.binary())], ["model"])

    models = rows.repartition(1).mapInArrow(run, "model binary").collect()
    return bytes(models[0][0]) if models else b""
