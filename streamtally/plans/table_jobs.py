"""Jobs over the versioned cell table: loading, scans, changes and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import cells as cl, changes as ch, reports, words
from ..operators.common import with_global_position
from ..operators.records import declared_records
from ..functions import decode_utf8
from ..schemas import CELLS, HISTORY, ROW_SNAPSHOTS
from ..session import new_work_dir
from ..sources import Tables

# Version (epoch ms, 2026-03-06T00:00:00Z) at which the bulk puts are written.
BULK_VERSION = 1772755200000

# Default moment of the point-in-time scan (epoch ms, 2026-03-02T00:00:00Z).
AS_OF_MILLIS = 1772409600000

# Default moment to which a table is restored (epoch ms, 2026-03-04T00:00:00Z).
RESTORE_MILLIS = 1772582400000

CELL_NAMES = CELLS.fieldNames()


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).cells


def load_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw export into a clean table partitioned by family.

    Opens or creates the table with the declared families, writes the valid
    cells and quarantines the others. Returns the written cells.
    """
    t = Tables(spark, folder)
    work = new_work_dir(spark, "load_cells")
    table = f"{work}/table"
    families = ch.ensure_table(spark, table, t.cell_families)
    ch.write_cells(ch.load_cells(t.cells, families), table, families)
    ch.cell_quarantine(t.cells, families).write.mode("overwrite").parquet(f"{work}/quarantine")
    return ch.read_cells(spark, table)


def cell_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw cells rejected when loading, with reason and copies."""
    t = Tables(spark, folder)
    return ch.cell_quarantine(t.cells, t.cell_families)


def apply_cell_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change log into the loaded table; write it as a new version.

    The loaded table is written first and the merge reads it, so the new
    version never overwrites the one being read. Rejected changes go to a
    quarantine. Returns the new table version.
    """
    t = Tables(spark, folder)
    work = new_work_dir(spark, "apply_cell_changes")
    families = ch.ensure_table(spark, f"{work}/loaded", t.cell_families)
    ch.write_cells(ch.load_cells(t.cells, families), f"{work}/loaded", families)
    merged, rejected = ch.merge_changes(ch.read_cells(spark, f"{work}/loaded"), t.cell_changes, families, work)
    ch.write_cells(merged, f"{work}/merged", families)
    rejected.write.mode("overwrite").parquet(f"{work}/quarantine")
    return ch.read_cells(spark, f"{work}/merged")


def change_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Changes the merge rejects, each with the first reason that applies."""
    t = Tables(spark, folder)
    return ch.rejected_changes(t.cells, t.cell_changes, t.cell_families)


def restore_table(spark: SparkSession, folder: str, at_millis: int = RESTORE_MILLIS, work: str | None = None) -> DataFrame:
    """Put the stored table back to what it was at a past moment.

    Starts from the earlier row snapshot and applies the changes made up to then. The table is the
    one in ``work`` (created when missing), all of whose cells are replaced in one step. Rejected
    changes go to a quarantine beside it. Returns the restored cells.
    """
    t = Tables(spark, folder)
    work = work or new_work_dir(spark, "restore_table")
    table, run = f"{work}/table", new_work_dir(spark, "restore_table")
    families = ch.ensure_table(spark, table, t.cell_families)
    ch.load_cells(cl.flatten_cells(t.row_snapshots).dropna(), families).write.parquet(f"{run}/start")
    start = spark.read.schema(CELLS).parquet(f"{run}/start")
    due = t.cell_changes.where(F.col("changed_at") <= F.timestamp_millis(F.lit(at_millis)))
    restored, rejected = ch.merge_changes(start, due, families, run)
    rejected.write.mode("overwrite").parquet(f"{work}/quarantine")
    ch.write_cells(restored, table, families)
    return ch.read_cells(spark, table)


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Delete every cell of every family and keep the table with its families.

    Returns per family: declared, cells before and after.
    """
    t = Tables(spark, folder)
    table = f"{new_work_dir(spark, 'clean_table')}/table"
    families = ch.ensure_table(spark, table, t.cell_families)
    summary = ch.clean_table_summary(t.cells, families)
    ch.write_cells(ch.clean_table(t.cells), table, families)
    return summary


def clean_families(spark: SparkSession, folder: str, only_families: tuple = ("f1",)) -> DataFrame:
    """Empty only the listed families; write the table back with them empty."""
    kept = ch.clean_families(_cells(spark, folder), list(only_families))
    out = f"{new_work_dir(spark, 'clean_families')}/cells"
    # The folders carry a name of their own: an empty family name cannot be one.
    kept.withColumn("part", F.concat(F.lit("family "), "family")).write.mode("overwrite").partitionBy("part").parquet(out)
    return spark.read.schema(CELLS).parquet(out).select(*CELL_NAMES)


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Newest version of every column in every family."""
    return cl.scan_table(_cells(spark, folder))


def scan_family(spark: SparkSession, folder: str, family: str = "f2") -> DataFrame:
    """Newest version of every column of one family."""
    return cl.scan_family(_cells(spark, folder), family)


def scan_column(spark: SparkSession, folder: str, column: str = "f2:c1") -> DataFrame:
    """Newest version of one column in every row."""
    return cl.scan_column(_cells(spark, folder), column)


def scan_as_of(spark: SparkSession, folder: str, at_millis: int = AS_OF_MILLIS) -> DataFrame:
    """The table as it stood at a past moment."""
    return cl.scan_as_of(_cells(spark, folder), at_millis)


def table_history(spark: SparkSession, folder: str) -> DataFrame:
    """One written history of the table from all its exports, from which any past state is a filter."""
    t, out = Tables(spark, folder), f"{new_work_dir(spark, 'table_history')}/history"
    cl.table_history(t.cells, t.counter_exports, cl.flatten_cells(t.row_snapshots)).write.parquet(out)
    return spark.read.schema(HISTORY).parquet(out)


def get_rows(spark: SparkSession, folder: str, max_versions: int = 2) -> DataFrame:
    """Every column of the rows named in the change log, up to N newest versions."""
    t = Tables(spark, folder)
    return cl.get_rows(t.cells, t.cell_changes.select("row_key"), max_versions)


def _puts(t: Tables) -> DataFrame:
    return t.cell_changes.where((F.col("op") == "put") & (F.length("row_key") > 0)
                                & F.col("value").isNotNull()).distinct()


def put_strings(spark: SparkSession, folder: str, family: str = "f2", version: int = BULK_VERSION) -> DataFrame:
    """Bulk upsert of the change log's text puts into one family at one version."""
    t = Tables(spark, folder)
    puts = _puts(t).where(F.col("family") == family).select("row_key", "family", "qualifier", "value")
    return ch.put_strings(t.cells, puts, version)


def put_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk upsert of the change log's puts at their own versions."""
    t = Tables(spark, folder)
    puts = _puts(t).where(F.col("version").isNotNull()).join(
        t.cell_families.select("family"), "family", "left_semi").select(*CELL_NAMES)
    return ch.put_cells(t.cells, puts, t.cell_families)


def _topic_counts(t: Tables, topic: str) -> DataFrame:
    records = declared_records(t.messages, t.topics, topic, columns=("value",))
    return words.word_count(records.select(decode_utf8("value").alias("value")), non_empty=True)


def put_counts(spark: SparkSession, folder: str, topic: str = "wordfeed", version: int = BULK_VERSION) -> DataFrame:
    """Overwrite each word's f1:c1 counter with its count from a topic."""
    t = Tables(spark, folder)
    return ch.put_counts(t.cells, _topic_counts(t, topic), version)


def increment_counts(spark: SparkSession, folder: str, topic: str = "wordfeed",
                     version: int = BULK_VERSION) -> DataFrame:
    """Add each word's count from a topic to its f1:c1 counter."""
    t = Tables(spark, folder)
    return ch.increment_counts(t.cells, _topic_counts(t, topic), version)


def delete_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every version of each column the change log deletes."""
    t = Tables(spark, folder)
    targets = t.cell_changes.where(F.col("op") == "delete")
    return ch.delete_columns(t.cells, targets)


def flatten_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The nested row snapshot as one cell per row, family, qualifier and version."""
    return cl.flatten_cells(Tables(spark, folder).row_snapshots)


def snapshot_table(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the loaded cell table as one nested record per row, the layout of row snapshots."""
    t = Tables(spark, folder)
    out = f"{new_work_dir(spark, 'snapshot_table')}/rows"
    cl.nest_cells(ch.load_cells(t.cells, t.cell_families)).write.parquet(out)
    return spark.read.schema(ROW_SNAPSHOTS).parquet(out)


def row_first_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's first cell as text."""
    return cl.row_first_value(_cells(spark, folder))


def dump_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Readable export of every distinct cell; the lines are also written as text."""
    work = new_work_dir(spark, "dump_cells")
    reports.dump_cells(_cells(spark, folder)).write.mode("overwrite").parquet(f"{work}/dump")
    dumped = spark.read.parquet(f"{work}/dump")
    dumped.select("line").write.mode("overwrite").text(f"{work}/lines")
    return dumped


def sort_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cells in the comparator's order with their 1-based position."""
    work = new_work_dir(spark, "sort_cells")
    ordered = with_global_position(cl.distinct_cells(_cells(spark, folder)), cl.sort_order(), f"{work}/sorted")
    return ordered.select("pos", *CELL_NAMES)


def diff_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose newest value differs between the row snapshot and the table."""
    t = Tables(spark, folder)
    return cl.diff_cells(cl.flatten_cells(t.row_snapshots), t.cells)


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the snapshot's rows added, removed or changed since the snapshot."""
    t = Tables(spark, folder)
    return cl.snapshot_changes(cl.flatten_cells(t.row_snapshots), t.cells)


def family_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, cells and value bytes of each family."""
    t = Tables(spark, folder)
    return cl.family_stats(t.cells, t.cell_families)


def widest_rows(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The 20 row keys with the most columns."""
    return cl.widest_rows(_cells(spark, folder), k)


def version_overflow_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Columns holding more versions than their family keeps."""
    t = Tables(spark, folder)
    return cl.version_overflow_audit(t.cells, t.cell_families)


def statistics_report(spark: SparkSession, folder: str, family: str = "f1", parts: int = 1) -> DataFrame:
    """One text report of every column of a family."""
    return reports.statistics_report(_cells(spark, folder), family, parts)
