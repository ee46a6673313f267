"""Ingestion reruns, the cleaned table and the folder topic sink."""

import datetime as dt

from streamtally.operators import changes as ch, records as rec
from streamtally.schemas import RECORDS
from streamtally.sources import Tables

from .conftest import data_dir


def test_ingest_rerun_adds_nothing(spark, tmp_path):
    t = Tables(spark, data_dir("odd"))
    records, quarantine = str(tmp_path / "records"), str(tmp_path / "quarantine")
    rec.ingest_messages(t.messages, t.topics, records, quarantine)
    first = spark.read.schema(RECORDS).parquet(records).count()
    rec.ingest_messages(t.messages, t.topics, records, quarantine)
    again = spark.read.schema(RECORDS).parquet(records)
    assert again.count() == first
    assert again.select("topic", "partition", "offset").distinct().count() == first
    assert spark.read.parquet(quarantine).count() == rec.message_quarantine(t.messages, t.topics).count()


def test_cleaned_table_keeps_families(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    path = str(tmp_path / "table")
    families = ch.ensure_table(spark, path, t.cell_families)
    ch.write_cells(ch.load_cells(t.cells, families), path, families)
    assert ch.read_cells(spark, path).count() > 0
    cleaned = f"{path}-cleaned"
    ch.ensure_table(spark, cleaned, families)
    ch.write_cells(ch.clean_table(ch.read_cells(spark, path)), cleaned, families)
    path = cleaned
    assert ch.read_cells(spark, path).count() == 0
    reopened = ch.ensure_table(spark, path, None)
    assert sorted(r.family for r in reopened.collect()) == sorted(r.family for r in t.cell_families.collect())


def test_command_line_runs_a_job(spark, tmp_path):
    from streamtally.__main__ import find_job, main
    out = str(tmp_path / "out")
    main(["topic_offset_bounds", data_dir("sf0.001"), out])
    assert spark.read.parquet(out).count() == find_job("topic_offset_bounds")(spark, data_dir("sf0.001")).count()
