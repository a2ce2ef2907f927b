"""Fewer, larger files for tables that streams append to batch by batch.

Every batch leaves a folder of small files in each table.  A compaction copies the rows of a
fixed list of finished batches into new folders and then records, in one small file that
appears at once, that these stand for those batches.  :func:`read_batched` follows the newest
record and reads all other batches directly.  Readers thus see each row once at any moment, a
batch that arrives meanwhile is simply not on the list, and a compaction that breaks off
leaves nothing but an unread folder.

Replaced folders stay for readers that still use them; :func:`replaced_folders` lists them.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from formfold.sources import versions
from formfold.sources.tables import table_path

BATCH_COLUMN = "batch_id"
#: Size that compacted files are to reach.
FILE_BYTES = 128 << 20
_RECORDS, _COMPACTED = "_compactions", "_compacted"


def _runs(spark: SparkSession, output_dir: str) -> tuple[int, list[dict]]:
    """Number of the newest record, and its compacted folders with the batches they stand for."""
    folder = f"{output_dir.rstrip('/')}/{_RECORDS}"
    newest = max(versions.numbered(spark, folder), default=0)
    return newest, json.loads(versions.read_text(spark, f"{folder}/{newest:010d}")) if newest else []


def _batches(spark: SparkSession, output_dir: str, table: str) -> set[int]:
    names = versions.names_in(spark, table_path(output_dir, table))
    return {int(n.partition("=")[2]) for n in names if n.startswith(f"{BATCH_COLUMN}=")}


def _batch(output_dir: str, table: str, batch: int) -> str:
    return f"{table_path(output_dir, table)}/{BATCH_COLUMN}={batch}"


def read_batched(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """All rows of a table that a stream appends to, without the batch column."""
    runs = [r for r in _runs(spark, output_dir)[1] if table in r["tables"]]
    if not runs:
        return spark.read.parquet(table_path(output_dir, table)).drop(BATCH_COLUMN)
    covered = {b for r in runs for b in r["batches"]}
    rest = sorted(_batches(spark, output_dir, table) - covered)
    return spark.read.parquet(*[table_path(f"{output_dir.rstrip('/')}/{r['folder']}", table) for r in runs],
                              *[_batch(output_dir, table, b) for b in rest])


def compact(spark: SparkSession, output_dir: str, tables: tuple[str, ...], file_bytes: int = FILE_BYTES) -> int:
    """Rewrite the finished batches of ``tables`` into larger files; returns how many.

    The newest batch may still be written again by a stream that restarts, so it is left for
    the next time.  Earlier compactions that stayed below ``file_bytes`` are taken in again,
    larger ones are not copied a second time.  A second compaction at the same time fails
    without an effect.  Streams must go on with the checkpoint that they began with.
    """
    root = output_dir.rstrip("/")
    number, runs = _runs(spark, root)
    found = {t: _batches(spark, root, t) for t in tables}
    every = set().union(*found.values())
    same = [r for r in runs if set(r["tables"]) == set(tables)]
    finished = {b for b in every if b < max(every)} - {b for r in same for b in r["batches"]}
    small = [r for r in same if r["bytes"] < file_bytes]
    if not finished or len(finished) + len(small) < 2:
        return 0
    folder = f"{_COMPACTED}/{uuid.uuid4().hex}"

    def rewrite(table: str) -> int:
        parts = [_batch(root, table, b) for b in sorted(finished & found[table])]
        parts += [table_path(f"{root}/{r['folder']}", table) for r in small]
        size = sum(versions.bytes_in(spark, p) for p in parts)
        spark.read.parquet(*parts).coalesce(-(-size // file_bytes) or 1) \
            .write.parquet(table_path(f"{root}/{folder}", table))
        return size

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        size = max(pool.map(rewrite, tables))
    batches = sorted(finished.union(*[r["batches"] for r in small]))
    made = {"folder": folder, "tables": sorted(tables), "batches": batches, "bytes": size}
    versions.create_once(spark, f"{root}/{_RECORDS}/{number + 1:010d}",
                         json.dumps([r for r in runs if r not in small] + [made]))
    return len(finished)


def replaced_folders(spark: SparkSession, output_dir: str) -> list[str]:
    """Folders that :func:`read_batched` no longer reads.

    Remove them with the tools of your storage once no reader that began before the last
    compaction is left, and while no compaction runs.
    """
    root = output_dir.rstrip("/")
    runs = _runs(spark, root)[1]
    named = {r["folder"] for r in runs}
    old = {_batch(root, t, b) for r in runs for t in r["tables"] for b in r["batches"]
           if b in _batches(spark, root, t)}
    left = {f"{root}/{_COMPACTED}/{n}" for n in versions.names_in(spark, f"{root}/{_COMPACTED}")
            if f"{_COMPACTED}/{n}" not in named}
    return sorted(old | left)
