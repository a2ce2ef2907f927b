"""From raw documents to token ids, in five stages.

Each stage takes all documents that the one before kept and is stored before the next one
reads it.  The first four return documents with their columns unchanged in number and name;
the last one returns token ids.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formfold.llm import decontamination, language, pieces, repeats, simhash
from formfold.session import Stored
from formfold.sources.tables import read_table


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with the place of each row in its files, and the name of that column.

    Ids can be missing or repeat, so decisions on single rows go by place.  Documents that do
    not come straight from Parquet files are stored first.
    """
    name = "_row"
    while name in docs.columns:
        name += "_"
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.withColumn(name, place), name
    except AnalysisException:
        return Stored(spark, "rows")(docs).withColumn(name, place), name


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter."""
    return language.in_known_language(docs, language.fit_on_documents(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, whatever the ids."""
    rows, number = _numbered(spark, docs)
    groups = Stored(spark, "groups")(simhash.near_duplicate_groups(rows, id_col=number))
    others = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(number))
    return rows.join(others, number, "left_anti").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing left go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = repeats.remove_repeats(docs, with_text=True, carry=others)
    new = {"doc_id": F.col("doc_id"), "text": F.col("kept_text"), "n_chars": F.char_length("kept_text")}
    return cut.where(F.trim("kept_text") != "").select(
        *[new.get(c, F.col("rest").getField(c)).cast(docs.schema[c].dataType).alias(c)
          for c in docs.columns])


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    rows, number = _numbered(spark, docs)
    leaks = decontamination.contained_items(rows, read_table(spark, sf_dir, "benchmark"), doc_id=number)
    leaking = Stored(spark, "leaking")(leaks.select(F.col("doc_id").alias(number)).distinct())
    return rows.join(leaking, number, "left_anti").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return pieces.encode(docs, pieces.default_model()).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark", without_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    store = Stored(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
