"""Duplicate detection: files with identical bytes, chunks with identical text.

Large values (file bytes, chunk text) are never shuffled as grouping keys:
rows group on their length plus a SHA-256 digest, and only the small digest
and key columns cross the network.  Two values are treated as identical
when length and digest agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_file_content(files: DataFrame) -> DataFrame:
    """``path, first_path, n_copies`` for every non-empty file whose bytes are shared."""
    keyed = (files.where(F.col("length") > 0)
             .select("path", F.octet_length("content").alias("_len"),
                     F.sha2(F.col("content"), 256).alias("_digest")))
    groups = (keyed.groupBy("_len", "_digest")
              .agg(F.min("path").alias("first_path"),
                   F.count_distinct("path").alias("n_copies"))
              .where(F.col("n_copies") >= 2))
    return keyed.join(groups, ["_len", "_digest"]).select("path", "first_path", "n_copies")


def duplicate_chunks(chunks: DataFrame, number: str = "ro_number",
                     content: str = "ro_content") -> DataFrame:
    """``<number>, n_files, files``: the same record chunked identically from several files."""
    keyed = chunks.select(number, "path", F.length(content).alias("_len"),
                          F.sha2(F.col(content), 256).alias("_digest"))
    per_group = (keyed.select(number, "_len", "_digest", "path").distinct()
                 .groupBy(number, "_len", "_digest")
                 .agg(F.count(F.lit(1)).alias("n_files"),
                      F.array_sort(F.collect_list("path")).alias("files")))
    return per_group.where(F.col("n_files") >= 2).select(number, "n_files", "files")
