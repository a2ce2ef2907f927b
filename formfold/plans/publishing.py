"""Publishing runs whose tables change together, kept below one root folder.

All of them publish a preset's tables (for repair orders: orders, lines and parts), each with
the file that its rows come from, and switch readers to the new state in one step (see
:mod:`formfold.sources.versions`).  Read a published table with
``versions.current(spark, root).table(name)``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formfold.operators import chunking, envelopes, extraction, parsing
from formfold.operators.reporting import failed_rules, order_rules
from formfold.plans.pipeline import FILE_KEY
from formfold.presets import REPAIR_ORDERS, LayoutPreset
from formfold.session import Stored, new_run_dir
from formfold.sources import versions
from formfold.sources.files import empty_files, is_hidden, read_documents, relative_to
from formfold.sources.tables import read_table, spread

#: The table of a synchronised root that holds the digest of every file it was made from.
MANIFEST = "source_files"


def naming_files(preset: LayoutPreset) -> LayoutPreset:
    """The preset with the source file in every published table."""
    return replace(preset, published=tuple(replace(t, file_column=FILE_KEY) for t in preset.published))


def files_of(spark: SparkSession, folder: str) -> DataFrame:
    """The visible files of a folder, with paths below it."""
    files = read_documents(spark, folder)
    return files.withColumn("path", relative_to(F.col("path"), folder)).where(~is_hidden(F.col("path")))


def extract_files(files: DataFrame, preset: LayoutPreset = REPAIR_ORDERS) -> DataFrame:
    """The extraction envelope of every record in the readable files."""
    parsed = parsing.parse_documents(spread(files)).where(F.col("outcome") == "parsed")
    chunks = chunking.chunk_records(parsed, preset.marker, preset.number_column, preset.content_column)
    return extraction.extract_envelopes(chunks, preset)


def publish_envelopes(extracted: DataFrame, root: str, preset: LayoutPreset = REPAIR_ORDERS) -> versions.Snapshot:
    """Replace the preset's published tables together, as its layout names their columns."""
    base = versions.current(extracted.sparkSession, root)
    return versions.replace_tables(base, envelopes.published_tables(extracted, preset))


# --------------------------------------------------------------------------- follow a folder

def sync_with_folder(spark: SparkSession, folder: str, root: str,
                     preset: LayoutPreset = REPAIR_ORDERS) -> DataFrame:
    """Bring the tables below ``root`` in line with ``folder`` and return what changed.

    One row per file, ``path, change, orders_before, orders_after``, also for removed files.
    Files are read once and compared by the digest of their bytes.  Only added and changed ones
    are parsed and extracted, and only the buckets that hold rows of changed or removed files
    are rewritten.  A run on an unchanged folder leaves the tables as they are.
    """
    store = Stored(spark, "sync")
    base = versions.current(spark, root)
    known = base.table(MANIFEST) if MANIFEST in base.tables \
        else spark.range(0).select(*[F.lit("").alias(c) for c in (FILE_KEY, "sha256")])
    new, old = F.col("sha256"), F.col("old")

    def compare(files: DataFrame) -> DataFrame:
        """Each file with its digest and change, and with its content unless it is unchanged."""
        change = F.when(old.isNull(), "added").when(new != old, "changed").otherwise("unchanged")
        rows = files.select(F.col("path").alias(FILE_KEY), "content", F.sha2("content", 256).alias("sha256"))
        return rows.join(known.select(FILE_KEY, F.col("sha256").alias("old")), FILE_KEY, "left").select(
            FILE_KEY, "sha256", change.alias("change"), F.when(change != "unchanged", F.col("content")).alias("content"))

    files, path = read_documents(spark, folder, include_empty=False), relative_to(F.col("path"), folder)
    found = store(compare(files.withColumn("path", path).where(~is_hidden(F.col("path")))))
    found = found.unionByName(store(compare(empty_files(files, found.withColumnRenamed(FILE_KEY, "path"), path))))
    removed = known.join(found, FILE_KEY, "left_anti").select(
        FILE_KEY, F.lit(None).cast("string").alias("sha256"), F.lit("removed").alias("change"))
    compared = found.drop("content").unionByName(store(removed))
    differs = compared.where(F.col("change") != "unchanged")
    wanted = differs.where(F.col("sha256").isNotNull()).select(FILE_KEY, "sha256")
    changed = found.where(F.col("change") != "unchanged").select(F.col(FILE_KEY).alias("path"), "content")
    extracted = store(extract_files(changed, preset))
    tables = envelopes.published_tables(extracted, naming_files(preset)) | {MANIFEST: wanted}
    after = versions.merge_tables(base, tables, differs.select(FILE_KEY), FILE_KEY)

    def counts(snapshot: versions.Snapshot, name: str) -> DataFrame:
        top = preset.published[0].name
        rows = snapshot.table(top) if top in snapshot.tables else found.limit(0)
        return rows.groupBy(FILE_KEY).agg(F.count(F.lit(1)).alias(name))

    rows = compared.join(counts(base, "before"), FILE_KEY, "left").join(counts(after, "after"), FILE_KEY, "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(f"orders_{name}")
    return rows.select(F.col(FILE_KEY).alias("path"), "change", count("before"), count("after"))


# --------------------------------------------------------------------------- one version per order

def newest_versions(extracted: DataFrame, files: DataFrame, preset: LayoutPreset = REPAIR_ORDERS) -> DataFrame:
    """Successful envelopes, of each record number only the one from the newest file.

    ``files`` has ``path`` and ``modificationTime``; equal times go to the greatest path.
    """
    number = preset.number_column
    good = envelopes.successful(extracted, preset.schema_json).select(*extracted.columns)
    dated = good.select("path", number).join(files.select("path", "modificationTime"), "path")
    newest = dated.groupBy(number).agg(F.max(F.struct("modificationTime", "path"))["path"].alias("path"))
    return good.join(newest, ["path", number], "left_semi").select(*extracted.columns)


def publish_newest(files: DataFrame, root: str, preset: LayoutPreset = REPAIR_ORDERS) -> versions.Snapshot:
    """Publish every record of ``files`` once, from the newest file that holds a good copy of it.

    Orders, lines and parts all come from that file, so joins on the order number count each
    line once.  ``files`` are rows as :func:`files_of` reads them from a folder.
    """
    store = Stored(files.sparkSession, "newest")
    files = files.where(~is_hidden(F.col("path")))
    chosen = store(newest_versions(store(extract_files(files, preset)), files, preset))
    return publish_envelopes(chosen, root, naming_files(preset))


def publish_newest_versions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Service lines of every repair order in its newest version, from the stored files."""
    files = read_table(spark, tables_dir, "doc_files")
    lines = publish_newest(files, output_dir or new_run_dir(spark, "newest")).table("service_lines")
    return lines.select(FILE_KEY, *[c for c in lines.columns if c != FILE_KEY])


# --------------------------------------------------------------------------- quality gate

def gated_rules() -> dict:
    """Rules for orders that carry ``lines_total``, the sum of their lines' subtotals.

    Totals of 0 are usual for warranty and internal work and need not match.
    """
    gap = F.abs(F.round(F.col("total_charges") - F.col("lines_total"), 2))
    return order_rules() | {"totals_unreconciled": (F.col("total_charges") != 0) & (gap > 1)}


def quality_verdicts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per order: the rules it breaks, and how many lines and parts it has."""
    keys = [FILE_KEY, "ro_number"]
    lines = tables["service_lines"].groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_lines"), F.sum("line_subtotal").alias("lines_total"))
    parts = tables["parts_detail"].groupBy(*keys).agg(F.count(F.lit(1)).alias("num_parts"))
    whole = tables["repair_orders"].join(lines, keys, "left").join(parts, keys, "left")
    return whole.select(*keys, failed_rules(gated_rules()).alias("failed_rules"),
                        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("num_lines", "num_parts")]) \
        .withColumn("published", F.size("failed_rules") == 0)


def publish_gated(extracted: DataFrame, root: str) -> DataFrame:
    """Publish orders that break no rule; hold the others back with their lines and parts.

    Held rows stand in ``quarantined_<table>``, and ``rule_violations`` names every broken rule
    of every order.  All seven tables change together.  Returns the verdict on each order.
    """
    spark = extracted.sparkSession
    store = Stored(spark, "gate")
    keys = [FILE_KEY, "ro_number"]
    tables = {name: store(df) for name, df in
              envelopes.published_tables(extracted, naming_files(REPAIR_ORDERS)).items()}
    verdicts = store(quality_verdicts(tables))
    held = verdicts.where(~F.col("published")).select(*keys).distinct()
    out = {name: df.join(held, keys, "left_anti").select(*df.columns) for name, df in tables.items()}
    out |= {f"quarantined_{name}": df.join(held, keys, "left_semi").select(*df.columns)
            for name, df in tables.items()}
    out["rule_violations"] = verdicts.select(*keys, F.explode("failed_rules").alias("rule"))
    versions.replace_tables(versions.current(spark, root), out)
    return verdicts.select(*keys, "published", "failed_rules", "num_lines", "num_parts")


def publish_with_quality_gate(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the stored extractions through the quality gate."""
    extracted = spread(read_table(spark, tables_dir, "ro_extractions"))
    return publish_gated(extracted, output_dir or new_run_dir(spark, "gated"))

