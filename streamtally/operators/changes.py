"""Changes to the cell table: load, upserts, increments, deletes, cleaning, merge.

Parquet has no row-level update, so every change is a set operation that
returns the new cells: an anti-join removes replaced or deleted cells, a union
adds new ones, and a per-column ranking keeps each family's allowed versions.
A table is written as a new copy, and one small record makes it the current one. So a
table can be read and replaced in one job, and a stop leaves the old or the new cells.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from ..functions import bytes_to_long, checked_add, epoch_micros, epoch_millis, floor_div, is_long_bytes, long_to_bytes, utf8_bytes
from ..schemas import CELL_FAMILIES, CELLS
from .cells import CELL_COLUMNS, COLUMN_KEY, distinct_cells, newest_cells
from .common import catalog, empty_frame, read_if_present

VERSION_KEY = COLUMN_KEY + ["version"]

# One record for each written copy of a table; the highest number is the current one.
_COPIES = T.StructType([T.StructField("number", T.LongType()), T.StructField("folder", T.StringType()), T.StructField("epoch", T.LongType())])


# ---------------------------------------------------------------- table handling

def ensure_table(spark: SparkSession, path: str, families: DataFrame | None) -> DataFrame:
    """Open the table at ``path``, creating it with ``families`` when missing.

    Returns its declared families (``family, max_versions``). An empty path is
    rejected; an empty family list is rejected only when creating.
    """
    if not path:
        raise ValueError("a table needs a name")
    declared = read_if_present(spark, f"{path}/families", CELL_FAMILIES)
    if declared is not None:
        return declared
    if families is None or families.isEmpty():
        raise ValueError(f"cannot create table {path!r} without column families")
    # A table exists once its families are written, so they come last.
    empty_frame(spark, CELLS).write.mode("overwrite").partitionBy("family").parquet(f"{path}/cells")
    families.select("family", "max_versions").write.mode("overwrite").parquet(f"{path}/families")
    return spark.read.schema(CELL_FAMILIES).parquet(f"{path}/families")


def checked_for_families(cells: DataFrame, families: DataFrame) -> DataFrame:
    """Cells whose family must be declared; a write of any other family fails."""
    fam = catalog(families.select("family", F.lit(True).alias("_declared")))
    checked = cells.join(fam, "family", "left")
    family = F.when(F.col("_declared").isNull(),
                    F.raise_error(F.concat(F.lit("write to undeclared family "), F.col("family")))
                    ).otherwise(F.col("family"))
    return checked.select("row_key", family.cast("string").alias("family"), "qualifier", "version", "value")


def _copy(spark: SparkSession, path: str, before: int | None = None):
    """The record of the current copy of a table, or None while it has only the empty one."""
    copies = read_if_present(spark, f"{path}/copies", _COPIES)
    if copies is None:
        return None
    return (copies if before is None else copies.where(F.col("epoch") < before)).orderBy(F.col("number").desc()).first()


def has_epochs(spark: SparkSession, path: str) -> bool:
    """Whether a stream has written the table."""
    return _copy(spark, path, before=1 << 62) is not None


def write_cells(cells: DataFrame, path: str, families: DataFrame, epoch: int | None = None) -> str:
    """Replace all cells of a table, refusing undeclared families; returns the new copy's folder.

    ``cells`` may come from the same table. The copies before stay until somebody deletes them.
    ``epoch`` names the micro-batch that the copy includes, for ``read_cells``. One job at a
    time may write a table.
    """
    spark, folder = cells.sparkSession, f"{path}/cells-{uuid.uuid4().hex}"
    checked_for_families(cells, families).write.partitionBy("family").parquet(folder)
    last = _copy(spark, path)
    values = {"number": last.number + 1 if last else 0, "folder": folder.rsplit("/", 1)[1], "epoch": epoch}
    record = spark.range(1).select(*[F.lit(values[f.name]).cast(f.dataType).alias(f.name) for f in _COPIES.fields])
    record.write.mode("append").parquet(f"{path}/copies")
    return folder


def read_cells(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The cells of a table; with ``before``, as they were before that micro-batch was added."""
    copy = _copy(spark, path, before)
    return spark.read.schema(CELLS).parquet(f"{path}/{copy.folder if copy else 'cells'}").select(*CELL_COLUMNS)


def clean_stored_table(spark: SparkSession, path: str, only_families: list[str] | None = None) -> None:
    """Empty the table at ``path``, or only some of its families; it keeps its declared families."""
    families = ensure_table(spark, path, None)
    write_cells(clean_table(read_cells(spark, path), only_families), path, families)


def _max_limit(families: DataFrame) -> int:
    # The catalog holds one row per declared family.
    row = families.agg(F.max("max_versions")).first()
    return int(row[0] or 0)


def keep_versions(cells: DataFrame, families: DataFrame) -> DataFrame:
    """One value per version (the greatest), then each column keeps its family's
    ``max_versions`` highest versions; cells of undeclared families are dropped.

    The largest limit is also applied as a constant, which lets Spark trim every
    task's rows to that many per column before the shuffle.
    """
    fam = catalog(families.select("family", "max_versions"))
    per_version = newest_cells(cells.select(*CELL_COLUMNS), key=VERSION_KEY).join(fam, "family")
    w = Window.partitionBy(*COLUMN_KEY).orderBy(F.col("version").desc())
    return (per_version.withColumn("_rn", F.row_number().over(w))
            .where((F.col("_rn") <= F.lit(_max_limit(families))) & (F.col("_rn") <= F.col("max_versions")))
            .select(*CELL_COLUMNS))


# ---------------------------------------------------------------- loading

def _load_reason(cells: DataFrame, families: DataFrame) -> DataFrame:
    fam = catalog(families.select("family", F.lit(True).alias("_declared")))
    reason = (F.when(F.col("_declared").isNull(), F.lit("undeclared_family"))
              .when(F.length("row_key") == 0, F.lit("empty_row_key")))
    return cells.join(fam, "family", "left").withColumn("reason", reason).drop("_declared")


def load_cells(cells: DataFrame, families: DataFrame) -> DataFrame:
    """Clean table: declared families, non-empty row keys, one value per version
    (the greatest), and each family's allowed number of newest versions."""
    valid = _load_reason(cells, families).where(F.col("reason").isNull()).select(*CELL_COLUMNS)
    return keep_versions(valid, families)


def cell_quarantine(cells: DataFrame, families: DataFrame) -> DataFrame:
    """Rejected raw cells: one row per distinct cell with reason and copies."""
    return (_load_reason(cells, families).where(F.col("reason").isNotNull())
            .groupBy(*CELL_COLUMNS, "reason").agg(F.count(F.lit(1)).alias("copies")))


# ---------------------------------------------------------------- upserts

def upsert_newest(base: DataFrame, puts: DataFrame) -> DataFrame:
    """Base plus puts, a put replacing base cells at its column and version;
    then each column's newest cell."""
    kept = base.select(*CELL_COLUMNS).join(puts.select(*VERSION_KEY).distinct(), VERSION_KEY, "left_anti")
    return newest_cells(kept.unionByName(puts.select(*CELL_COLUMNS)))


def put_cells(base: DataFrame, puts: DataFrame, families: DataFrame) -> DataFrame:
    """Upsert cells at their own versions; each family keeps its newest versions.

    At one column and version the greatest value is kept, whichever was first.
    """
    fam = catalog(families.select("family"))
    declared_base = base.select(*CELL_COLUMNS).join(fam, "family", "left_semi")
    kept = declared_base.join(puts.select(*VERSION_KEY).distinct(), VERSION_KEY, "left_anti")
    return keep_versions(kept.unionByName(puts.select(*CELL_COLUMNS)), families)


def put_strings(base: DataFrame, puts: DataFrame, version: int) -> DataFrame:
    """Upsert text cells (``row_key, family, qualifier, text`` as bytes or string)
    at one version, leaving other columns alone; one row per column."""
    value = F.col("value")
    if dict(puts.dtypes).get("value") == "string":
        value = utf8_bytes("value")
    p = puts.select("row_key", "family", "qualifier", F.lit(version).cast("long").alias("version"),
                    value.alias("value"))
    return upsert_newest(base, p)


def counter_puts(counts: DataFrame, version: int, family: str = "f1", qualifier: str = "c1") -> DataFrame:
    """Word counts as puts of 8-byte longs at ``family:qualifier`` of each word's row."""
    return counts.select(
        utf8_bytes("word").alias("row_key"), F.lit(family).alias("family"),
        F.lit(qualifier.encode("utf-8")).alias("qualifier"), F.lit(version).cast("long").alias("version"),
        long_to_bytes("n").alias("value"))


def put_counts(base: DataFrame, counts: DataFrame, version: int) -> DataFrame:
    """Overwrite each word's ``f1:c1`` counter with its count at one version."""
    return upsert_newest(base, counter_puts(counts, version))


def counter_value(value) -> F.Column:
    """A counter cell's long; 0 when absent; the job fails on a non-counter value."""
    v = F.col(value) if isinstance(value, str) else value
    return (F.when(v.isNull(), F.lit(0).cast("long"))
            .when(~is_long_bytes(v), F.raise_error(F.lit("counter cell does not hold 8 bytes")).cast("long"))
            .otherwise(bytes_to_long(v)))


def increment_counts(base: DataFrame, counts: DataFrame, version: int,
                     family: str = "f1", qualifier: str = "c1") -> DataFrame:
    """Add each word's count to its counter, creating missing counters at zero.

    Returns one row per column: counters become ``base + n`` at ``version``;
    other columns keep their newest cell. Overflow fails the job (ANSI).
    """
    newest = newest_cells(base.select(*CELL_COLUMNS))
    deltas = counts.where(F.col("word") != F.lit("")).select(
        utf8_bytes("word").alias("row_key"), F.lit(family).alias("family"),
        F.lit(qualifier.encode("utf-8")).alias("qualifier"), F.col("n").alias("_delta"))
    joined = newest.join(deltas, COLUMN_KEY, "full_outer")
    touched = F.col("_delta").isNotNull()
    return joined.select(
        *COLUMN_KEY,
        F.when(touched, F.lit(version).cast("long")).otherwise(F.col("version")).alias("version"),
        F.when(touched, long_to_bytes(checked_add(counter_value("value"), F.col("_delta"))))
        .otherwise(F.col("value")).alias("value"))


# ---------------------------------------------------------------- deletes

def delete_columns(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Remove every version of each target column; distinct remaining cells."""
    return distinct_cells(cells).join(targets.select(*COLUMN_KEY).distinct(), COLUMN_KEY, "left_anti")


def clean_families(cells: DataFrame, only_families: list[str]) -> DataFrame:
    """Distinct cells of every family not listed."""
    return distinct_cells(cells).where(~F.col("family").isin(list(only_families)))


def clean_table(cells: DataFrame, only_families: list[str] | None = None) -> DataFrame:
    """The cells left by the cleaner: none by default, since every family,
    declared or not, is emptied; with ``only_families``, the distinct cells of
    the other families. The table itself and its declared families stay."""
    if only_families is None:
        return cells.select(*CELL_COLUMNS).where(F.lit(False))
    return clean_families(cells, only_families)


def clean_table_summary(cells: DataFrame, families: DataFrame) -> DataFrame:
    """Per family declared or present: declared, cells before, and 0 after."""
    before = cells.groupBy("family").agg(F.count(F.lit(1)).alias("cells_before"))
    fam = catalog(families.select("family", F.lit(True).alias("declared")))
    return (before.join(fam, "family", "full_outer")
            .select("family", F.coalesce("declared", F.lit(False)).alias("declared"),
                    F.coalesce("cells_before", F.lit(0)).cast("long").alias("cells_before"),
                    F.lit(0).cast("long").alias("cells_after")))


# ---------------------------------------------------------------- change log merge

CHANGE_OPS = ("put", "increment", "delete")


def change_reasons(changes: DataFrame, families: DataFrame) -> DataFrame:
    """One row per change_id with the first static reason to reject it, or null."""
    fam = catalog(families.select("family", F.lit(True).alias("_declared")))
    reason = (F.when(F.col("op").isNull() | ~F.col("op").isin(*CHANGE_OPS), F.lit("bad_op"))
              .when(F.col("_declared").isNull(), F.lit("undeclared_family"))
              .when(F.length("row_key") == 0, F.lit("empty_row_key"))
              .when((F.col("op") == "put") & F.col("value").isNull(), F.lit("missing_value"))
              .when((F.col("op") == "increment") & F.col("delta").isNull(), F.lit("missing_delta")))
    # Rows sharing a change_id are copies of one change.
    return changes.distinct().join(fam, "family", "left").withColumn("reason", reason).drop("_declared")


# Changes of one column within this many microseconds are shortened by one task.
LOG_SLICE_MICROS = 600_000_000


def shorter_log(steps: DataFrame, limit: int) -> DataFrame:
    """A shorter log with the same effect on each column's ``limit`` highest versions.

    ``steps`` has the loaded cells (``at`` null) and the changes of each column. A busy column's
    log is cut into slices of time, which different tasks shorten:

    - Of neighbouring puts, the last of each version stays, and only for the highest versions.
    - Neighbouring increments at or above every version before them are added up, since each
      reads what the one before has written. The highest versions keep a sum of their own.

    Every other change stays as it is. ``lowest`` and ``highest`` are the extremes that a sum went
    through, so that an overflow on the way is still found. ``ids`` has the added changes where a
    value before them might not be a counter, in case they are all rejected.
    """
    ordered = ["at", "change_id"]
    slices = steps.withColumn("_slice", F.coalesce(floor_div("at", LOG_SLICE_MICROS), F.lit(-1 << 62)))
    odd = F.col("kind").isin("cell", "put") & (F.length("value") != 8)
    # One row per column and slice, so a running maximum over them stays small.
    earlier = Window.partitionBy(*COLUMN_KEY).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    known = slices.groupBy(*COLUMN_KEY, "_slice").agg(F.max("version").alias("_top"), F.max(odd).alias("_odd")).select(
        *COLUMN_KEY, "_slice", F.max("_top").over(earlier).alias("_top"), F.coalesce(F.max("_odd").over(earlier), F.lit(False)).alias("_odd"))
    log = slices.where(F.col("at").isNotNull()).join(known, [*COLUMN_KEY, "_slice"])

    within = Window.partitionBy(*COLUMN_KEY, "_slice").orderBy(*ordered)
    before, onwards = within.rowsBetween(Window.unboundedPreceding, -1), within.rowsBetween(Window.unboundedPreceding, 0)
    top = F.greatest("_top", F.max("version").over(before))
    group = (F.when(F.col("kind") == "put", F.lit("put"))
             .when((F.col("kind") == "increment") & (F.col("version") >= F.coalesce(top, F.col("version"))), F.lit("sum")))
    log = log.withColumn("_odd", F.col("_odd") | F.coalesce(F.max(odd).over(before), F.lit(False))).withColumn("_group", group)
    starts = F.col("_group").isNull() | F.coalesce(F.lag("_group").over(within) != F.col("_group"), F.lit(True))
    log = log.withColumn("_starts", starts.cast("int")).withColumn("_run", F.sum("_starts").over(onwards))

    run = [*COLUMN_KEY, "_slice", "_run"]
    level = F.dense_rank().over(Window.partitionBy(*run).orderBy(F.col("version").desc_nulls_last()))
    sums = F.sum(F.col("delta").cast("decimal(38,0)")).over(Window.partitionBy(*run).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, 0))
    levels = (log.withColumn("_level", F.when(F.col("_group") == "sum", F.least(level, F.lit(limit))).otherwise(level))
              .withColumn("_sum", F.when(F.col("kind") == "increment", sums))
              .where(F.col("_group").isNull() | (F.col("_group") == "sum") | (F.col("_level") <= limit)))
    last = F.max_by(F.struct("kind", "value", "change_id", "at"), F.struct(*ordered))
    start = F.min_by(F.col("_sum") - F.col("delta"), F.struct(*ordered))
    short = levels.groupBy(*run, "_level").agg(
        last.alias("_last"), F.max("version").alias("version"), F.max_by("_sum", F.struct(*ordered)).alias("_end"), start.alias("_start"),
        F.min("_sum").alias("_least"), F.max("_sum").alias("_most"),
        F.collect_list(F.when((F.col("_group") == "sum") & F.col("_odd"), F.col("change_id"))).alias("ids"))
    moved = {"delta": "_end", "lowest": "_least", "highest": "_most"}
    return (slices.where(F.col("at").isNull()).drop("_slice").select(
        *COLUMN_KEY, "kind", "change_id", "at", "version", "value", *[F.lit(None).cast("decimal(38,0)").alias(c) for c in moved],
        F.lit(None).cast("array<bigint>").alias("ids"))
        .unionByName(short.select(*COLUMN_KEY, "_last.kind", "_last.change_id", "_last.at", "version", "_last.value",
                                  *[(F.col(c) - F.col("_start")).cast("decimal(38,0)").alias(n) for n, c in moved.items()], "ids")))


_FOLD_SCHEMA = T.StructType([
    T.StructField("row_key", T.BinaryType()), T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.BinaryType()), T.StructField("version", T.LongType()),
    T.StructField("value", T.BinaryType()), T.StructField("rejected", T.LongType()),
])

_LONG_MIN, _LONG_MAX = -(1 << 63), (1 << 63) - 1


def _fold_sorted(batches):
    """Apply changes to cells, column by column, over rows sorted by column and time.

    Rows of one column arrive together: its loaded cells first (``at`` null),
    then its changes by (changed_at, change_id). Only the current column's
    highest versions are held in memory, since no others can come back. At the
    end of a column they are emitted, and increments rejected because the newest
    value was not 8 bytes are emitted as ``rejected`` change ids.
    """
    import pandas as pd

    names = [f.name for f in _FOLD_SCHEMA.fields]
    key, state, rejected, limit = None, {}, [], 0

    def frame(out):
        # Objects, since columns of numbers and nulls would turn into doubles.
        return pd.DataFrame({name: pd.Series([row[k] for row in out], dtype=object) for k, name in enumerate(names)})

    def flush(out):
        if key is None:
            return
        for v in sorted(state, reverse=True)[:limit]:
            out.append((*key, v, state[v], None))
        out.extend((*key, None, None, c) for c in rejected)

    for pdf in batches:
        out = []
        cols = zip(*(pdf[c] for c in (*COLUMN_KEY, "kind", "change_id", "version", "value", "delta", "lowest", "highest", "ids", "max_versions")))
        for row_key, family, qualifier, kind, change_id, version, value, delta, lowest, highest, ids, max_versions in cols:
            this = (bytes(row_key), family, bytes(qualifier))
            if this != key:
                flush(out)
                key, state, rejected, limit = this, {}, [], int(max_versions)
            if kind == "delete":
                state.clear()
                continue
            if kind == "increment":
                top = state[max(state)] if state else bytes(8)
                if len(top) != 8:
                    rejected.extend(map(int, ids) if len(ids) else [int(change_id)])
                    continue
                current = int.from_bytes(top, "big", signed=True)
                if current + int(lowest) < _LONG_MIN or current + int(highest) > _LONG_MAX:
                    raise OverflowError(f"counter overflow at or before change {int(change_id)}")
                value = (current + int(delta)).to_bytes(8, "big", signed=True)
            state[int(version)] = bytes(value)
            if len(state) > max(limit, 1):
                del state[min(state)]
        yield frame(out)
    out = []
    flush(out)
    yield frame(out)


def _steps(reasoned: DataFrame) -> DataFrame:
    """The valid changes, with the version that each writes."""
    return reasoned.where(F.col("reason").isNull()).select(
        *COLUMN_KEY, F.col("op").alias("kind"), "change_id", epoch_micros("changed_at").alias("at"),
        F.when(F.col("op") == "put", F.coalesce("version", epoch_millis("changed_at")))
        .when(F.col("op") == "increment", epoch_millis("changed_at")).alias("version"),
        "value", "delta")


def _folded(cells: DataFrame, steps: DataFrame, families: DataFrame) -> DataFrame:
    """The cells that ``steps`` leave of their columns, and the increments that they reject."""
    start = cells.select(
        *COLUMN_KEY, F.lit("cell").alias("kind"), F.lit(None).cast("long").alias("change_id"),
        F.lit(None).cast("long").alias("at"), "version", "value", F.lit(None).cast("long").alias("delta"))
    log = shorter_log(start.unionByName(steps), max(1, _max_limit(families)))
    # By a hash of the key: Spark drops a repartition by columns that its input seems to be partitioned by
    # already, but a union of such inputs does not stay so when small partitions are put together.
    ordered = (log.join(catalog(families.select("family", "max_versions")), "family")
               .repartition(F.xxhash64(*COLUMN_KEY))
               .sortWithinPartitions(*COLUMN_KEY, F.col("at").asc_nulls_first(), F.col("change_id").asc_nulls_first()))
    # Which numbers mean something follows from ``kind``; without nulls they reach pandas as exact integers.
    return (ordered.withColumns({c: F.coalesce(c, F.lit(0).cast("long")) for c in ("change_id", "version")}).drop("at")
            .mapInPandas(_fold_sorted, _FOLD_SCHEMA))


def _rejected(reasoned: DataFrame, folded: DataFrame) -> DataFrame:
    return (reasoned.where(F.col("reason").isNotNull()).select("change_id", "reason")
            .unionByName(folded.where(F.col("rejected").isNotNull())
                         .select(F.col("rejected").alias("change_id"), F.lit("not_a_counter").alias("reason"))))


def merge_changes(loaded: DataFrame, changes: DataFrame, families: DataFrame,
                  work_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply the change log to loaded cells in (changed_at, change_id) order.

    Returns (new cells, rejected changes with reason). Only columns receiving a
    valid change are folded: ``shorter_log`` reduces busy columns in several
    tasks, then each column's cells and changes are sorted by time and streamed
    through ``_fold_sorted``. Untouched columns already satisfy the family limits
    and pass through unchanged, so the result is a plain union. With ``work_path``
    the fold's output is written there once and both results read it.
    """
    reasoned = change_reasons(changes, families)
    steps = _steps(reasoned)
    touched = steps.select(*COLUMN_KEY).distinct()
    base = loaded.select(*CELL_COLUMNS)
    folded = _folded(base.join(touched, COLUMN_KEY, "left_semi"), steps, families)
    if work_path is not None:
        folded.write.mode("overwrite").parquet(f"{work_path}/folded")
        folded = loaded.sparkSession.read.schema(_FOLD_SCHEMA).parquet(f"{work_path}/folded")
    new_cells = folded.where(F.col("rejected").isNull()).select(*CELL_COLUMNS)
    return base.join(touched, COLUMN_KEY, "left_anti").unionByName(new_cells), _rejected(reasoned, folded)


def rejected_changes(cells: DataFrame, changes: DataFrame, families: DataFrame) -> DataFrame:
    """``change_id, reason`` of the changes that a merge into the raw ``cells`` would reject.

    Only increments can be rejected for what a column holds, so no other column is loaded.
    """
    reasoned = change_reasons(changes, families)
    steps = _steps(reasoned)
    counted = steps.where(F.col("kind") == "increment").select(*COLUMN_KEY).distinct()
    loaded = load_cells(cells.join(counted, COLUMN_KEY, "left_semi"), families)
    return _rejected(reasoned, _folded(loaded, steps.join(counted, COLUMN_KEY, "left_semi"), families))
