"""Mixing sources to target weights by hierarchical budgeting.

The documents form a tree, such as domain, language and source. A budget of tokens is divided
down the tree by weight. A branch that has fewer tokens than its share leaves the rest to its
siblings, and only what all of them together cannot supply goes back up to their parent's
siblings. Each leaf then fills its budget from a seeded random order of its documents: as many
full passes as fit, then the documents at the head of the next pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from .corpus import written

SLOTS_PER_LEAF = 4096
NO_NAME = "(none)"


def token_count(text: Column) -> Column:
    """Words of a text, as its number of tokens; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    """The weight of a branch: as given, else the least given one above 0, else 1."""
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    return F.coalesce(F.element_at(table, F.col(level)), F.lit(float(min([w for w in weights.values() if w > 0], default=1))))


def _divided(branches: DataFrame, parents: list[str], level: str) -> DataFrame:
    """Divide each parent's ``budget`` among its branches by ``weight``, none above its ``supply``.

    In order of supply per weight, a branch is exhausted as long as the budget that is left
    would give it more than it has; the others divide the rest by weight.
    """
    order = Window.partitionBy(*parents).orderBy(F.col("supply") / F.col("weight"), level)
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    family = Window.partitionBy(*parents)
    left = F.col("budget") - F.coalesce(F.sum("supply").over(before), F.lit(0))
    return (branches.withColumn("price", left / F.sum("weight").over(onwards))
            .withColumn("full", F.col("supply") <= F.col("price") * F.col("weight"))
            .withColumn("rest_price", F.min(F.when(~F.col("full"), F.struct(F.col("supply") / F.col("weight"), F.col(level), F.col("price")))).over(family))
            .withColumn("budget", F.when(F.col("full"), F.col("supply")).otherwise(F.col("rest_price")["price"] * F.col("weight")))
            .drop("price", "full", "rest_price"))


def budgets(supplies: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], share: float, epochs: float) -> DataFrame:
    """The ``budget`` in tokens of each leaf. Leaves in a branch of weight 0 get none and are left out.

    ``supplies`` has one row of ``tokens`` per leaf. The whole budget is ``share`` of all
    tokens; a leaf can supply its tokens ``epochs`` times.
    """
    levels = list(levels)
    leaves = supplies.withColumn("supply", F.col("tokens") * F.lit(float(epochs)))
    for level in levels:
        leaves = leaves.where(_weight(level, weights.get(level, {})) > 0)
    divided = supplies.agg((F.sum("tokens") * F.lit(float(share))).alias("budget"))
    for depth, level in enumerate(levels):
        above, names = levels[:depth], levels[: depth + 1]
        branches = leaves.groupBy(*names).agg(F.sum("supply").alias("supply")).where("supply > 0")
        # The root is a single row; below it, branches meet their own parent only.
        joined = branches.join(divided.select(*above, "budget"), above) if above else branches.join(F.broadcast(divided))
        divided = _divided(joined.withColumn("weight", _weight(level, weights.get(level, {}))), above, level)
    return divided.select(*levels, F.least("budget", "supply").alias("budget"))


def mixed(documents: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
          share: float = 0.5, epochs: float = 1.0, seed: int = 1) -> DataFrame:
    """How often each document is taken: ``doc_id``, the levels, ``n_tokens``, ``budget``, ``repeats``.

    ``levels`` names the tree's levels from the top, each with the column that it comes from;
    null and empty names count as one branch. Documents without tokens cost nothing and are
    taken once. The document at which a leaf's budget ends is taken, so a leaf exceeds its
    budget by less than one document. Rows that repeat a ``doc_id`` are taken one by one.

    The order within a leaf is found in two steps, so that no task needs a whole leaf: tokens
    are summed in slots of the random order, and only the slot where the budget ends is sorted.
    """
    names = list(levels)
    random = F.xxhash64(F.lit(seed), F.col("doc_id"))
    counted = written(documents.select(
        "doc_id", *[F.coalesce(F.nullif(c.cast("string"), F.lit("")), F.lit(NO_NAME)).alias(n) for n, c in levels.items()],
        token_count(F.col("text")).alias("n_tokens"), random.alias("_at"))
        .withColumn("_slot", F.pmod(F.shiftright("_at", 20), F.lit(SLOTS_PER_LEAF))), "mixing")
    # Every level of the tree reads the slots, and the result reads their places twice: both are small and
    # written, so that no plan repeats the others.
    slots = written(counted.groupBy(*names, "_slot").agg(F.sum("n_tokens").alias("tokens")), "mixing")
    supplies = slots.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    target = budgets(supplies, names, weights, share, epochs)
    order = Window.partitionBy(*names).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = (slots.join(supplies.withColumnRenamed("tokens", "leaf_tokens"), names).join(target, names, "left")
              .withColumn("before", F.coalesce(F.sum("tokens").over(order), F.lit(0)))
              .withColumn("passes", F.floor(F.coalesce("budget", F.lit(0.0)) / F.greatest("leaf_tokens", F.lit(1))))
              .withColumn("open", F.coalesce("budget", F.lit(0.0)) - F.col("passes") * F.col("leaf_tokens")))
    placed = written(placed.select(*names, "_slot", "tokens", "before", "passes", "open", "budget"), "mixing")
    rows = counted.join(placed, [*names, "_slot"])
    inside = F.col("before") + F.col("tokens") <= F.col("open")
    ends_here = ~inside & (F.col("before") < F.col("open"))
    fine = Window.partitionBy(*names, "_slot").orderBy("_at", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    settled = rows.where(~ends_here).withColumn("again", inside)
    last = rows.where(ends_here).withColumn("again", F.col("before") + F.coalesce(F.sum("n_tokens").over(fine), F.lit(0)) < F.col("open"))
    return settled.unionByName(last).select(
        "doc_id", *names, "n_tokens", F.coalesce("budget", F.lit(0.0)).alias("budget"),
        F.when(F.col("n_tokens") == 0, 1).otherwise(F.col("passes") + F.col("again").cast("long")).cast("long").alias("repeats"))
