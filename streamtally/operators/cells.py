"""Reads of the versioned cell table.

A column is (row_key, family, qualifier). Its newest cell has the highest
version; at equal versions the greatest value in unsigned byte order wins.
Spark orders binary as unsigned bytes with a proper prefix first, so
``max(struct(version, value))`` picks exactly that cell. The aggregate runs
partially before the shuffle, so a hot column is combined in every task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions import decode_utf8, render_value
from .common import catalog, with_next

COLUMN_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "version", "value"]


def newest_cells(cells: DataFrame, key: list | None = None) -> DataFrame:
    """The newest cell of every column (or of every ``key`` group)."""
    key = key or COLUMN_KEY
    if "version" in key:
        return cells.groupBy(*key).agg(F.max("value").alias("value"))
    return (cells.groupBy(*key).agg(F.max(F.struct("version", "value")).alias("_c"))
            .select(*key, F.col("_c.version").alias("version"), F.col("_c.value").alias("value")))


def scan_table(cells: DataFrame) -> DataFrame:
    """Newest version of every column in every family present."""
    return newest_cells(cells)


def scan_family(cells: DataFrame, family: str) -> DataFrame:
    """Newest version of every column of one family (the filter prunes the scan)."""
    return newest_cells(cells.where(F.col("family") == F.lit(family)))


def parse_column(spec: str) -> tuple[str, bytes]:
    """``family:qualifier`` as (family, qualifier bytes)."""
    family, sep, qualifier = spec.partition(":")
    if not sep:
        raise ValueError(f"column must be family:qualifier, got {spec!r}")
    return family, qualifier.encode("utf-8")


def column_cells(cells: DataFrame, spec: str) -> DataFrame:
    """All cells of one column ``family:qualifier``; both filters reach Parquet."""
    family, qualifier = parse_column(spec)
    return cells.where((F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier)))


def scan_column(cells: DataFrame, spec: str) -> DataFrame:
    """Newest version of one column in every row."""
    return newest_cells(column_cells(cells, spec))


def scan_as_of(cells: DataFrame, at_millis: int) -> DataFrame:
    """The table as it stood at ``at_millis``: newest version written at or before it."""
    return newest_cells(cells.where(F.col("version") <= F.lit(at_millis)))


# Versions of one column that are put in order by one task: about three days in milliseconds.
VERSION_CHUNK = 1 << 28


def table_history(*exports: DataFrame) -> DataFrame:
    """Every version that any export has of a column, with the time until which it was the newest.

    Cells with a null in any field are left out. At one version the greatest value is kept.
    ``valid_to`` is the next higher version of the column, null for its newest.
    """
    cells = exports[0].select(*CELL_COLUMNS)
    for export in exports[1:]:
        cells = cells.unionByName(export.select(*CELL_COLUMNS))
    versions = newest_cells(cells.dropna(), key=CELL_COLUMNS[:4])
    return with_next(versions, COLUMN_KEY, "version", VERSION_CHUNK, "valid_to").select(*CELL_COLUMNS, "valid_to")


def history_as_of(history: DataFrame, at_millis: int) -> DataFrame:
    """The table as it stood at ``at_millis``: the rows of its history that were valid then."""
    valid = (F.col("version") <= at_millis) & (F.col("valid_to").isNull() | (F.col("valid_to") > at_millis))
    return history.where(valid).select(*CELL_COLUMNS)


def top_versions(cells: DataFrame, limit) -> DataFrame:
    """Each column's ``limit`` highest distinct versions, one value per version.

    At a version held by several cells the greatest value is kept. ``limit`` is
    an int or a column (per-family limits); with an int, Spark trims each task's
    rows to the limit before the shuffle.
    """
    per_version = newest_cells(cells, key=CELL_COLUMNS[:4]).select(*CELL_COLUMNS)
    w = Window.partitionBy(*COLUMN_KEY).orderBy(F.col("version").desc())
    ranked = per_version.withColumn("_rn", F.row_number().over(w))
    lim = F.lit(limit) if isinstance(limit, int) else limit
    return ranked.where(F.col("_rn") <= lim).drop("_rn")


def get_rows(cells: DataFrame, keys: DataFrame, max_versions: int) -> DataFrame:
    """Every column of the requested rows with up to ``max_versions`` newest versions.

    ``keys`` holds ``row_key``; the request's family and qualifier play no part.
    """
    wanted = cells.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    return top_versions(wanted, max_versions)


def row_first_value(cells: DataFrame) -> DataFrame:
    """Each row's first cell as text: the newest version of its lowest column."""
    newest = newest_cells(cells)
    first = newest.groupBy("row_key").agg(F.min(F.struct("family", "qualifier", "value")).alias("_c"))
    return first.select("row_key", decode_utf8("_c.value").alias("text"))


def distinct_cells(cells: DataFrame) -> DataFrame:
    return cells.select(*CELL_COLUMNS).distinct()


def sort_order() -> list:
    """The comparator's order: row, family, qualifier, value ascending; newest first."""
    return [F.col("row_key").asc(), F.col("family").asc(), F.col("qualifier").asc(),
            F.col("value").asc(), F.col("version").desc()]


def flatten_cells(snapshots: DataFrame) -> DataFrame:
    """One cell per row, family, qualifier and version of a nested row export."""
    fam = snapshots.select("row_key", F.explode("families").alias("_f"))
    col = fam.select("row_key", F.col("_f.family").alias("family"), F.explode("_f.columns").alias("_c"))
    ver = col.select("row_key", "family", F.col("_c.qualifier").alias("qualifier"),
                     F.explode("_c.versions").alias("_v"))
    return ver.select("row_key", "family", "qualifier",
                      F.col("_v.version").alias("version"), F.col("_v.value").alias("value"))


def nest_cells(cells: DataFrame) -> DataFrame:
    """One nested record per row, the layout of row snapshots: families by name, their columns
    by qualifier, and each column's versions newest first. ``flatten_cells`` undoes it."""
    columns = cells.groupBy(*COLUMN_KEY).agg(
        F.sort_array(F.collect_list(F.struct("version", "value")), asc=False).alias("versions"))
    families = columns.groupBy("row_key", "family").agg(
        F.sort_array(F.collect_list(F.struct("qualifier", "versions"))).alias("columns"))
    return families.groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct("family", "columns"))).alias("families"))


def diff_cells(left: DataFrame, right: DataFrame) -> DataFrame:
    """Columns on both sides whose newest values differ, with both rendered."""
    l = newest_cells(left).select(*COLUMN_KEY, F.col("value").alias("_l"))
    r = newest_cells(right).select(*COLUMN_KEY, F.col("value").alias("_r"))
    return (l.join(r, COLUMN_KEY).where(F.col("_l") != F.col("_r"))
            .select(*COLUMN_KEY, render_value("_l").alias("left_value"),
                    render_value("_r").alias("right_value")))


def snapshot_changes(snapshot_cells: DataFrame, cells: DataFrame) -> DataFrame:
    """Classify each column of the snapshot's rows as added, removed or changed."""
    rows = snapshot_cells.select("row_key").distinct()
    l = newest_cells(snapshot_cells).select(*COLUMN_KEY, F.col("version").alias("old_version"),
                                            F.col("value").alias("_l"))
    current = cells.join(rows, "row_key", "left_semi")
    r = newest_cells(current).select(*COLUMN_KEY, F.col("version").alias("new_version"),
                                     F.col("value").alias("_r"))
    change = (F.when(F.col("_l").isNull(), F.lit("added"))
              .when(F.col("_r").isNull(), F.lit("removed"))
              .when(F.col("_l") != F.col("_r"), F.lit("changed")))
    return (l.join(r, COLUMN_KEY, "full_outer").withColumn("change", change)
            .where(F.col("change").isNotNull())
            .select(*COLUMN_KEY, "change", "old_version", "new_version"))


def version_overflow_audit(cells: DataFrame, families: DataFrame) -> DataFrame:
    """Columns of declared families holding more distinct versions than kept.

    The version count is a partial aggregate; the least kept version comes from
    a ranking cut at the largest family limit, a constant Spark applies in
    every task before the shuffle, so a column with millions of versions never
    sorts them all in one task.
    """
    fam = catalog(families.select("family", "max_versions"))
    limit = int(families.agg(F.max("max_versions")).first()[0] or 0)
    versions = cells.select(*COLUMN_KEY, "version").distinct()
    counted = versions.groupBy(*COLUMN_KEY).agg(F.count(F.lit(1)).alias("versions")).join(fam, "family")
    w = Window.partitionBy(*COLUMN_KEY).orderBy(F.col("version").desc())
    top = (versions.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= F.lit(limit))
           .join(fam, "family").where(F.col("_rn") <= F.col("max_versions"))
           .groupBy(*COLUMN_KEY).agg(F.min("version").alias("oldest_kept")))
    return (counted.where(F.col("versions") > F.col("max_versions")).join(top, COLUMN_KEY)
            .select(*COLUMN_KEY, "versions", "max_versions", "oldest_kept"))


def family_stats(cells: DataFrame, families: DataFrame) -> DataFrame:
    """Rows, columns, cells and value bytes of each family, with its declared limit."""
    d = distinct_cells(cells)
    per_column = d.groupBy("family", "row_key", "qualifier").agg(
        F.count(F.lit(1)).alias("_cells"), F.sum(F.length("value")).alias("_bytes"))
    per_row = per_column.groupBy("family", "row_key").agg(
        F.count(F.lit(1)).alias("_columns"), F.sum("_cells").alias("_cells"), F.sum("_bytes").alias("_bytes"))
    per_family = per_row.groupBy("family").agg(
        F.count(F.lit(1)).alias("row_keys"), F.sum("_columns").alias("columns"),
        F.sum("_cells").alias("cells"), F.sum("_bytes").alias("value_bytes"))
    fam = catalog(families.select("family", "max_versions", F.lit(True).alias("declared")))
    out = per_family.join(fam, "family", "full_outer")
    return out.select(
        "family",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("row_keys", "columns", "cells", "value_bytes")],
        F.coalesce(F.col("declared"), F.lit(False)).alias("declared"), "max_versions")


def widest_rows(cells: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` row keys with the most columns (then most cells, then lowest key)."""
    per_column = distinct_cells(cells).groupBy("row_key", "family", "qualifier").agg(
        F.count(F.lit(1)).alias("_cells"))
    per_row = per_column.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("n_columns"), F.sum("_cells").alias("n_cells"))
    order = [F.col("n_columns").desc(), F.col("n_cells").desc(), F.col("row_key").asc()]
    top = per_row.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "row_key", "n_columns", F.col("n_cells").cast("long").alias("n_cells"))
