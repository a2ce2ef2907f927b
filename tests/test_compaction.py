"""Compaction of tables that grow batch by batch."""

import os
import shutil

import pytest

from formfold.sources.tables import table_path
from formfold.streaming import compaction

TABLES = ("orders", "parts")


def _append(spark, out, batch, rows=3):
    for table in TABLES:
        df = spark.createDataFrame([(batch, i // 2) for i in range(rows)], "batch int, n int")
        df.repartition(2).write.mode("overwrite").parquet(f"{table_path(out, table)}/batch_id={batch}")


def _seen(spark, out):
    rows = [sorted(tuple(r) for r in compaction.read_batched(spark, out, t).collect()) for t in TABLES]
    assert rows[0] == rows[1]
    return rows[0]


def _want(*batches):
    return sorted((b, i // 2) for b in batches for i in range(3))


def _files(spark, out):
    return len(compaction.read_batched(spark, out, "orders").inputFiles())


def test_rows_stay_while_files_shrink(spark, scratch, monkeypatch):
    for batch in range(5):
        _append(spark, scratch, batch)
    before = _files(spark, scratch)
    record = compaction.versions.create_once

    def meanwhile(*args):  # everything is written, readers have not switched yet
        _append(spark, scratch, 5)
        assert _seen(spark, scratch) == _want(*range(6))
        record(*args)

    monkeypatch.setattr(compaction.versions, "create_once", meanwhile)
    assert compaction.compact(spark, scratch, TABLES) == 4
    monkeypatch.undo()
    assert _seen(spark, scratch) == _want(*range(6)) and _files(spark, scratch) < before
    _append(spark, scratch, 5)  # the stream restarts and writes its last batch again
    assert _seen(spark, scratch) == _want(*range(6))
    _append(spark, scratch, 6)
    assert compaction.compact(spark, scratch, TABLES) == 2
    assert _seen(spark, scratch) == _want(*range(7)) and _files(spark, scratch) == 3
    assert compaction.compact(spark, scratch, TABLES) == 0
    for folder in compaction.replaced_folders(spark, scratch):  # as the storage's own tools would
        shutil.rmtree(folder)
    assert _seen(spark, scratch) == _want(*range(7))
    assert os.listdir(table_path(scratch, "orders")) == ["batch_id=6"]


def test_large_compactions_are_not_copied_again(spark, scratch):
    for batch in range(4):
        _append(spark, scratch, batch)
    assert compaction.compact(spark, scratch, TABLES, file_bytes=1000) == 3
    first = set(compaction.read_batched(spark, scratch, "orders").inputFiles())
    for batch in range(4, 7):
        _append(spark, scratch, batch)
    assert compaction.compact(spark, scratch, TABLES, file_bytes=1000) == 3
    kept = first & set(compaction.read_batched(spark, scratch, "orders").inputFiles())
    assert any("_compacted" in f for f in kept) and _seen(spark, scratch) == _want(*range(7))


def test_a_broken_off_compaction_leaves_the_tables(spark, scratch, monkeypatch):
    for batch in range(3):
        _append(spark, scratch, batch)

    def breaks(*args):
        raise OSError("made up")

    monkeypatch.setattr(compaction.versions, "create_once", breaks)
    with pytest.raises(OSError, match="made up"):
        compaction.compact(spark, scratch, TABLES)
    monkeypatch.undo()
    assert _seen(spark, scratch) == _want(0, 1, 2)
    assert len(compaction.replaced_folders(spark, scratch)) == 1
    assert compaction.compact(spark, scratch, TABLES) == 2
    assert _seen(spark, scratch) == _want(0, 1, 2)
