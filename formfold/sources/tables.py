"""Stored tables: scan, replace and append.

Tables are Parquet folders.  A replaced table is overwritten whole; when a
name is given it is also registered in the session catalog with its
description, so ``DESCRIBE TABLE EXTENDED`` shows what the table holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

#: The tables a document run reads and publishes.
DOCUMENT_TABLES = ("doc_files", "parsed_docs", "ro_chunks", "ro_extractions",
                   "repair_orders", "service_lines", "parts_detail")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least the cluster's parallelism before heavy per-row work.

    A table stored as one large file with one row group scans as a single
    partition, which would leave every core but one idle while rows are parsed
    or extracted.  Only then are rows redistributed round-robin; a scan that
    already has enough partitions (any large table) is returned unchanged, so
    no shuffle is added at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored table.  Filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Tables:
    """Lazy access to the stored tables of one folder (``<dir>/<name>.parquet``)."""

    spark: SparkSession
    tables_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def spread(self, name: str) -> DataFrame:
        """A table whose rows carry heavy per-row work, spread over the cluster."""
        return spread(read_table(self.spark, self.tables_dir, name))


def refresh_table(df: DataFrame, path: str, name: str | None = None,
                  description: str | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return a scan of the stored rows.

    Reading the result back cuts the lineage, so later steps start from the
    stored table rather than recomputing it.  Rerunning after an interrupted
    write replaces the partial output.  A ``name`` may be qualified with a
    database (``db.table``), which is created when missing.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    if name:
        if "." in name:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.', 1)[0]}")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet",
                                  description=description or "")
    return spark.read.parquet(path)


def refresh_tables(jobs: list[tuple]) -> list[DataFrame]:
    """Run several independent :func:`refresh_table` calls as concurrent Spark jobs.

    ``jobs`` holds argument tuples for :func:`refresh_table`.  Tables fanned out
    of one stored input (orders, lines and parts of one envelope table) share no
    work, so writing them at once keeps every core busy instead of idling
    between three small jobs.  Results come back in the order given.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = [pool.submit(refresh_table, *job) for job in jobs]
        return [f.result() for f in futures]


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to the table at ``path``."""
    df.write.mode("append").parquet(path)
