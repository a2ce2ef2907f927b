"""The folder-to-tables run, incremental ingest and streaming publish."""

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from formfold.plans import pipeline
from formfold.sources.tables import Tables
from formfold.streaming import ingest


def _write(files, root):
    for r in files:
        target = root + r.path
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(bytes(r.content))
        ts = r.modificationTime.timestamp()
        os.utime(target, (ts, ts))


@pytest.fixture(scope="module")
def doc_rows(spark, small):
    return sorted(Tables(spark, small).doc_files.collect(), key=lambda r: r.modificationTime)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_folder_run_opens_no_file_twice(spark, tmp_path, monkeypatch):
    folder, parse = tmp_path / "folder", pipeline.parsing.parse_documents
    folder.mkdir()
    (folder / "a b").write_text("text")
    (folder / "none+").touch()

    def parse_once(files):
        rows = parse(files).localCheckpoint()
        (folder / "a b").unlink(missing_ok=True)  # a second look would fail
        return rows

    monkeypatch.setattr(pipeline.parsing, "parse_documents", parse_once)
    tables = pipeline.run_pipeline(spark, str(folder), str(tmp_path / "out"), register=False)
    assert sorted((r.path, r.outcome) for r in tables.parsed.collect()) == [("/a b", "parsed"), ("/none+", "empty")]


def test_pipeline_rerun_is_identical(spark, doc_rows, tmp_path):
    root = str(tmp_path / "folder")
    _write(doc_rows, root)
    first = pipeline.run_pipeline(spark, root, str(tmp_path / "out"), register=False)
    snapshot = {name: getattr(first, name).collect()
                for name in ("parsed", "chunks", "extractions", "orders", "lines", "parts")}
    second = pipeline.run_pipeline(spark, root, str(tmp_path / "out"), register=False)
    for name, rows in snapshot.items():
        assert sorted(map(repr, getattr(second, name).collect())) == sorted(map(repr, rows))
    assert second.orders.count() > 0
    assert second.orders.join(second.extractions.where("extracted LIKE '%\"error_message\":%'")
                             .select(F.col("path").alias("source_file"), "ro_number"),
                             ["source_file", "ro_number"], "left_semi").count() == 0


def test_ingest_is_exactly_once(spark, doc_rows, tmp_path):
    root, parsed, ckpt = str(tmp_path / "folder"), str(tmp_path / "parsed"), str(tmp_path / "ck")
    half = len(doc_rows) // 2
    _write(doc_rows[:half], root)
    ingest.run_ingest(spark, root, parsed, ckpt)
    _write(doc_rows[half:], root)
    ingest.run_ingest(spark, root, parsed, ckpt, max_files_per_trigger=1)
    ingest.run_ingest(spark, root, parsed, ckpt)
    table = spark.read.parquet(parsed)
    visible = [r.path for r in doc_rows if r.path.rsplit("/", 1)[1][:1] not in "_."]
    assert sorted(r.path for r in table.select("path").collect()) == sorted(visible)
    summary = ingest.ingest_summary(table)
    assert summary.where("parsed_ok = (error_message IS NOT NULL)").count() == 0


def test_refresh_registers_described_tables(spark, doc_rows, tmp_path):
    root = str(tmp_path / "folder")
    _write(doc_rows, root)
    pipeline.run_pipeline(spark, root, str(tmp_path / "out"))
    tables = {t.name: t.description for t in spark.catalog.listTables(pipeline.DATABASE)}
    assert set(tables) == set(pipeline.TABLE_DESCRIPTIONS)
    assert all(tables[n] == pipeline.TABLE_DESCRIPTIONS[n] for n in tables)
    assert spark.table(f"{pipeline.DATABASE}.repair_orders").count() > 0
