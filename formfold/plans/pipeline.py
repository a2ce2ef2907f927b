"""The folder-to-tables job: parse, chunk, extract, publish.

One triggered run reads every file of a document folder and replaces six
stored tables: the parsed files (error rows kept), the record chunks, the
extraction envelopes (failures kept), and the three published tables.  Each
stage is stored before the next reads it, so extraction runs once even though
three tables fan out of it.  Rerunning replaces every table whole, which also
repairs a run that was interrupted half-way.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formfold.operators import chunking, envelopes, extraction, parsing
from formfold.presets import REPAIR_ORDERS, LayoutPreset
from formfold.sources import versions
from formfold.sources.files import empty_files, read_documents, relative_to
from formfold.sources.tables import append_table, read_table, refresh_table, refresh_tables, spread, table_path


def table_descriptions(preset: LayoutPreset) -> dict[str, str]:
    """Every table of a run with ``preset``, with what it holds."""
    return {
        "parsed_docs": "One row per document file: layout elements, or the parse error",
        f"{preset.table_prefix}_chunks": "One text chunk per record number per file",
        f"{preset.table_prefix}_extractions":
            "Extraction envelope per chunk; failed extractions kept with their error",
        **{t.name: t.description for t in preset.published},
    }


TABLE_DESCRIPTIONS = table_descriptions(REPAIR_ORDERS)


@dataclass
class RunTables:
    """Stored tables of one run; ``published`` holds the preset's own tables by name."""

    parsed: DataFrame
    chunks: DataFrame
    extractions: DataFrame
    published: dict[str, DataFrame]

    @property
    def orders(self) -> DataFrame:
        return self.published["repair_orders"]

    @property
    def lines(self) -> DataFrame:
        return self.published["service_lines"]

    @property
    def parts(self) -> DataFrame:
        return self.published["parts_detail"]


#: Catalog database the run's tables are registered in, apart from any views a
#: caller keeps under the same short names.
DATABASE = "formfold"


def publish(extracted: DataFrame, output_dir: str, preset: LayoutPreset = REPAIR_ORDERS,
            register: bool = False, database: str = DATABASE) -> dict[str, DataFrame]:
    """Replace the preset's published tables from a stored envelope table, concurrently."""
    notes = table_descriptions(preset)
    tables = envelopes.published_tables(extracted, preset)
    stored = refresh_tables([
        (df, table_path(output_dir, name), f"{database}.{name}" if register else None, notes[name])
        for name, df in tables.items()])
    return dict(zip(tables, stored))


def run_pipeline(spark: SparkSession, source_folder: str, output_dir: str,
                 preset: LayoutPreset = REPAIR_ORDERS, relative_paths: bool = True,
                 register: bool = True, database: str = DATABASE) -> RunTables:
    """One triggered run from ``source_folder`` to the preset's tables under ``output_dir``.

    Tables are stored as ``<output_dir>/<name>.parquet``, for repair orders with the names
    ``parsed_docs``, ``ro_chunks``, ``ro_extractions``, ``repair_orders``,
    ``service_lines`` and ``parts_detail``, so every report and document job
    runs on a run's output folder directly.

    With ``relative_paths`` the stored ``path`` is the file's path below the
    folder (beginning ``/``), so tables do not depend on where the folder is
    mounted.  With ``register`` the tables are also registered in the session
    catalog, in ``database``, with their descriptions.
    """
    notes = table_descriptions(preset)

    def store(df, table):
        return refresh_table(df, table_path(output_dir, table),
                             f"{database}.{table}" if register else None,
                             notes[table])

    files = read_documents(spark, source_folder, include_empty=False)
    path = relative_to(F.col("path"), source_folder) if relative_paths else F.col("path")
    parsed = store(parsing.parse_documents(spread(files.withColumn("path", path))), "parsed_docs")
    # Empty files are those that gave no row, so they are known once the others are stored.
    append_table(parsing.parse_documents(empty_files(files, parsed, path)), table_path(output_dir, "parsed_docs"))
    spark.catalog.refreshByPath(table_path(output_dir, "parsed_docs"))
    parsed = read_table(spark, output_dir, "parsed_docs")
    chunks = store(chunking.chunk_records(parsed.where(F.col("outcome") == "parsed"),
                                          preset.marker, preset.number_column,
                                          preset.content_column), f"{preset.table_prefix}_chunks")
    extracted = store(extraction.extract_envelopes(chunks, preset),
                      f"{preset.table_prefix}_extractions")
    return RunTables(parsed, chunks, extracted,
                     publish(extracted, output_dir, preset, register, database))


# --------------------------------------------------------------------------- merge by file

#: The column that names a row's file, and the stored table that is merged by it.
FILE_KEY, ORDERS = "source_file", "repair_orders"


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The orders of the latest commit below ``table_dir``, or None before the first one."""
    snapshot = versions.current(spark, table_dir)
    return snapshot.table(ORDERS) if snapshot.number else None


def commit_version(df: DataFrame, table_dir: str, base: int | None = None) -> DataFrame:
    """Replace the stored orders by ``df`` after commit number ``base`` (the latest by default).

    Readers keep the old rows until the new ones are complete.  A commit fails when another
    one has followed the same base in the meantime.
    """
    snapshot = versions.current(df.sparkSession, table_dir)
    if base is not None:
        snapshot = replace(snapshot, number=base)
    return versions.replace_tables(snapshot, {ORDERS: df}, FILE_KEY).table(ORDERS)


def merge_orders_by_file(spark: SparkSession, table_dir: str, extracted_batch: DataFrame
                         ) -> DataFrame:
    """Merge a batch of extraction envelopes into the stored orders by source file.

    Every file of the batch loses all its old rows and gets its newly flattened ones; other
    files keep theirs.  Only buckets that hold files of the batch are rewritten.  Applying a
    batch twice gives the same table.
    """
    rows = envelopes.flatten_orders(spread(extracted_batch))
    files = extracted_batch.select(F.col("path").alias(FILE_KEY))
    base = versions.current(spark, table_dir)
    return versions.merge_tables(base, {ORDERS: rows}, files, FILE_KEY).table(ORDERS)
