"""Extraction runs that call a costly extractor no more often than they must."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formfold.operators import envelopes
from formfold.operators.extraction import extract_fields
from formfold.presets import REPAIR_ORDERS, LayoutPreset
from formfold.session import Stored
from formfold.sources import versions

# --------------------------------------------------------------------------- stored answers

#: Answers that are stored at a time, and the most steps that one run takes.  A run that breaks
#: off keeps the answers of its finished steps.
ANSWERS_PER_STEP, MOST_STEPS = 10_000, 32
_PART = "_part"


def _setup(preset: LayoutPreset, instructions: str | None) -> str:
    """What besides the text decides on an answer: the schema and the instructions."""
    return hashlib.sha256(json.dumps([preset.schema_json, instructions]).encode()).hexdigest()


def _stored_answers(spark: SparkSession, answers_dir: str, setup: str) -> DataFrame:
    """``request, extracted``: the first answer that was stored for each text."""
    folder = f"{answers_dir.rstrip('/')}/setup={setup}"
    schema = "request string, extracted string, stored_at timestamp"
    rows = spark.read.schema(schema).parquet(folder) if versions.names_in(spark, folder) \
        else spark.createDataFrame([], schema)
    return rows.groupBy("request").agg(F.min(F.struct("stored_at", "extracted"))["extracted"].alias("extracted"))


def extract_with_answers(chunks: DataFrame, answers_dir: str, preset: LayoutPreset = REPAIR_ORDERS,
                         backend=None, instructions: str | None = None) -> DataFrame:
    """``path, <number>, extracted, reused``: envelopes from stored answers, new ones where none is.

    An answer, failed ones included, belongs to a chunk's text, the preset's schema and the
    instructions.  The extractor (see :func:`extract_fields`) is called once for each text
    without an answer; chunks with equal texts share it.  ``reused`` tells whether the answer
    was there before.  Delete a setup's folder below ``answers_dir`` to ask again.
    """
    spark, number, content = chunks.sparkSession, preset.number_column, preset.content_column
    store, setup = Stored(spark, "answers"), _setup(preset, instructions)
    request = F.sha2(F.coalesce(content, F.lit("")), 256)
    asked = store(chunks.select("path", number, request.alias("request")))
    known = _stored_answers(spark, answers_dir, setup).select("request")
    texts = chunks.withColumn("request", request).join(known, "request", "left_anti")
    # One row for each text, under its digest instead of a path.  Texts are stored by part, so that
    # a step reads only its own.
    parts = max(1, min(MOST_STEPS, -(-asked.count() // ANSWERS_PER_STEP)))
    missing = store(texts.groupBy(F.col("request").alias("path"))
                    .agg(F.min(number).alias(number), F.any_value(content).alias(content))
                    .withColumn(_PART, F.pmod(F.xxhash64("path"), F.lit(parts)).cast("int")), by=_PART)
    count = missing.count()
    steps = min(parts, -(-count // ANSWERS_PER_STEP))
    for step in range(steps):
        part = missing.where(F.col(_PART) % steps == step).drop(_PART)
        extract_fields(part, preset, backend, instructions) \
            .select(F.col("path").alias("request"), "extracted", F.current_timestamp().alias("stored_at")) \
            .write.mode("append").parquet(f"{answers_dir.rstrip('/')}/setup={setup}")
    new = missing.select(F.col("path").alias("request"), F.lit(True).alias("new"))
    return asked.join(_stored_answers(spark, answers_dir, setup), "request").join(new, "request", "left") \
        .select("path", number, "extracted", F.col("new").isNull().alias("reused"))


# --------------------------------------------------------------------------- second attempts

#: The stored table of envelopes, with the number of attempts that each has taken.
EXTRACTIONS = "extractions"


def store_extractions(extracted: DataFrame, root: str) -> versions.Snapshot:
    """Store first attempts below ``root``, replacing what is there."""
    rows = extracted.withColumn("attempts", F.lit(1))
    return versions.replace_tables(versions.current(extracted.sparkSession, root), {EXTRACTIONS: rows}, "path")


def retry_failed(chunks: DataFrame, root: str, preset: LayoutPreset = REPAIR_ORDERS, backend=None,
                 instructions: str | None = None, attempts: int = 2) -> DataFrame:
    """Give failed extractions to another extractor, and return the stored table afterwards.

    Only chunks whose stored envelope failed, after fewer than ``attempts`` attempts, are
    extracted.  A success replaces the failed envelope; another failure only counts as an
    attempt.  The stored table changes in one step at the end, so a run that breaks off can be
    repeated, and a repeated run extracts nothing twice.
    """
    spark, keys = chunks.sparkSession, ["path", preset.number_column]
    store = Stored(spark, "retry")
    base = versions.current(spark, root)
    table = base.table(EXTRACTIONS)
    due = table.where(F.col("attempts") < attempts)
    kept = envelopes.successful(due, preset.schema_json).select(*keys)
    failed = store(due.join(kept, keys, "left_anti").select(*table.columns))
    again = extract_fields(chunks.join(failed.select(*keys), keys, "left_semi"), preset, backend, instructions)
    good = envelopes.successful(again, preset.schema_json).select(*keys, F.col("extracted").alias("better"))
    rows = store(failed.join(good, keys, "left").withColumn("extracted", F.coalesce("better", "extracted"))
                 .withColumn("attempts", F.col("attempts") + 1).select(*table.columns))
    return versions.merge_tables(base, {EXTRACTIONS: rows}, rows.select(*keys), "path").table(EXTRACTIONS)
