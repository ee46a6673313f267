"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .corpus import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the least node among itself and its neighbours."""
    both = edges.union(edges.select("v", "u"))
    # Only nodes with a smaller neighbour change anything. They are written first, so that the
    # join can split the many edges of one node over tasks.
    least = written(both.groupBy("u").agg(F.min("v").alias("least")).where("least < u"), "components")
    moved = both.where("v > u").join(least, "u", "left")
    return moved.select(F.col("v").alias("u"), F.coalesce("least", "u").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of each node, and itself, to the least of them."""
    least = written(edges.groupBy("u").agg(F.min("v").alias("least")), "components")
    near = edges.join(least, "u").where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return near.union(least)


def components(edges: DataFrame) -> DataFrame:
    """The least node of each linked node's component: ``node, component``.

    ``edges`` has two long columns, in any order and with any repetition; nodes without edges
    do not appear. Every step writes its edges, so lost executors cost one step at most. The
    number of steps grows with the logarithm of the longest chain.
    """
    left, right = edges.columns
    now = written(edges.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct(), "components")
    before = None
    while True:
        # Equal edges have equal sums; a step that changes any edge lowers its smaller end.
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        now = written(_small_star(_large_star(now).distinct()).distinct(), "components")
