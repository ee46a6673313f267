"""Physical plans: filters reach the scan, family filters prune partitions,
hot paths stay in the JVM, and nesting undoes flattening."""

from collections import Counter

from streamtally.operators import cells as cl, changes as ch
from streamtally.plans import table_jobs, word_jobs
from streamtally.sources import Tables

from .conftest import data_dir, rows_of


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_reaches_scan_and_no_python(spark):
    text = plan(word_jobs.word_count(spark, data_dir("sf0.01")))
    assert "EqualTo(topic,wordfeed)" in text
    assert "Python" not in text and "ArrowEval" not in text


def test_column_scan_pushes_family_and_qualifier(spark):
    text = plan(table_jobs.scan_column(spark, data_dir("sf0.01")))
    assert "EqualTo(family,f2)" in text and "EqualTo(qualifier" in text


def test_family_filter_prunes_written_table(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.01"))
    path = str(tmp_path / "table")
    families = ch.ensure_table(spark, path, t.cell_families)
    ch.write_cells(ch.load_cells(t.cells, families), path, families)
    scan = cl.scan_family(ch.read_cells(spark, path), "f1")
    text = plan(scan)
    assert "PartitionFilters: [isnotnull(family" in text and "(family" in text and "= f1)" in text
    assert scan.count() == cl.scan_family(ch.load_cells(t.cells, families), "f1").count()


def test_version_limits_trim_before_shuffle(spark):
    t = Tables(spark, data_dir("sf0.01"))
    text = plan(ch.load_cells(t.cells, t.cell_families))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_nesting_undoes_flattening(spark):
    flat = table_jobs.flatten_cells(spark, data_dir("sf0.01"))
    again = cl.flatten_cells(cl.nest_cells(flat))
    assert rows_of(again) == rows_of(flat)
    assert Counter(bytes(r.row_key) for r in cl.nest_cells(flat).collect()) == \
        Counter(bytes(r.row_key) for r in flat.select("row_key").distinct().collect())
