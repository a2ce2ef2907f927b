"""Incremental ingest: parse only the files a folder gained since the last run.

The file source records every file it has processed in the query's
checkpoint, so each run lists the folder, takes only new files (late files
with an old modification time included), parses them and appends one row per
file to the parsed table.  The Parquet sink's own log makes the append
exactly-once: a restart after a failure neither loses nor repeats a file, and
a run with no new files appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formfold.operators import parsing
from formfold.sources.files import read_documents, relative_to


def ingest_documents(spark: SparkSession, folder: str, parsed_path: str, checkpoint: str,
                     relative_paths: bool = True, max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it processes what is there and stops."""
    files = read_documents(spark, folder, streaming=True,
                           max_files_per_trigger=max_files_per_trigger)
    if relative_paths:
        files = files.withColumn("path", relative_to(F.col("path"), folder))
    parsed = parsing.parse_documents(files)
    writer = (parsed.writeStream.format("parquet")
              .option("path", parsed_path)
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_ingest(spark: SparkSession, folder: str, parsed_path: str, checkpoint: str,
               **options) -> None:
    """One triggered ingest run: process every new file, then stop."""
    query = ingest_documents(spark, folder, parsed_path, checkpoint, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_summary(parsed_table: DataFrame) -> DataFrame:
    """``path, parsed_ok, n_elements, error_message`` per ingested file."""
    ok = F.col("outcome") == "parsed"
    return parsed_table.select(
        "path", ok.alias("parsed_ok"),
        F.when(ok, F.size("parsed.document.elements")).cast("int").alias("n_elements"),
        F.col("parsed.error_message").alias("error_message"))
