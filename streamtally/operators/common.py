"""Helpers shared by operators: catalogs and global positions."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType


def catalog(df: DataFrame) -> DataFrame:
    """A catalog table (topics, declared families) as a broadcast join side.

    The landing layout keeps one row per topic or family and these tables do
    not grow with the data, which bounds their size without a counting job.
    """
    return F.broadcast(df)


def with_global_position(df: DataFrame, order: list, work_path: str, name: str = "pos") -> DataFrame:
    """Add a 1-based position in ``order`` without moving all rows to one task.

    The rows are range-partitioned and sorted, written once to ``work_path`` so
    both passes see the same partitions, then each row's position is the number
    of rows in earlier partitions plus its index within its own partition.
    """
    spark = df.sparkSession
    (df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
       .write.mode("overwrite").parquet(work_path))
    sorted_rows = spark.read.parquet(work_path)
    part = F.shiftright(F.col("_mid"), 33)
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"))
    # One row per partition of the sort: a bounded side to broadcast.
    starts = F.broadcast(starts.fillna(0, ["_start"]))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return (sorted_rows.withColumn("_part", part).join(starts, "_part")
            .withColumn(name, (F.col("_start") + local + F.lit(1)).cast("long"))
            .drop("_mid", "_part", "_start"))


def with_next(df: DataFrame, keys: list[str], column: str, size: int, name: str) -> DataFrame:
    """Add the next higher value that ``column`` has in another row with the same ``keys``, null for the highest.

    The integer values of a key must be distinct. They are put in order in chunks of ``size``
    values, and the last of a chunk gets the first of the next chunk that has any, so no task
    orders all rows of one key.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(column) / F.lit(size)).cast("long"))
    firsts = chunked.groupBy(*keys, "_chunk").agg(F.min(column).alias("_first"))
    after = firsts.select(*keys, "_chunk", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_chunk")).alias("_after"))
    inside = F.lead(column).over(Window.partitionBy(*keys, "_chunk").orderBy(column))
    return (chunked.withColumn("_inside", inside).join(after, [*keys, "_chunk"])
            .withColumn(name, F.coalesce("_inside", "_after")).drop("_chunk", "_inside", "_after"))


def nearest_ranks(values: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """``keys`` and, for each name in ``percents``, the least value that so many % of the values do not exceed.

    Values are counted by ranges first, and only the range that holds a percentile is put in
    order. Null values are left out.
    """
    counted = (values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_range", F.shiftright(value, 16)))
    order = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p).alias("percent")) for name, p in percents.items()]))
    ranges = (counted.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in"))
              .select(*keys, "_range", "_in", F.sum("_in").over(order).alias("_upto"), F.sum("_in").over(Window.partitionBy(*keys)).alias("_all"))
              .withColumn("_p", wanted)
              .where((F.col("_upto") * 100 >= F.col("_all") * F.col("_p.percent")) & ((F.col("_upto") - F.col("_in")) * 100 < F.col("_all") * F.col("_p.percent"))))
    fine = Window.partitionBy(*keys, "_p").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    reached = (counted.join(ranges, [*keys, "_range"]).withColumn("_le", F.col("_upto") - F.col("_in") + F.sum("_n").over(fine))
               .where(F.col("_le") * 100 >= F.col("_all") * F.col("_p.percent")))
    return reached.groupBy(*keys).agg(*[F.min(F.when(F.col("_p.name") == name, F.col(value))).alias(name) for name in percents])


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """A DataFrame with ``schema`` and no rows, built without Python tasks."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """A written table, or None when nothing was written at ``path`` yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return None
        raise
