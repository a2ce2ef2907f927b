"""Find test items of a benchmark inside training documents.

An item leaks when a document contains most of its five-word shingles.  A MinHash sketch
holds an item's smallest shingle hashes.  Plain MinHash compares sketches of both sides and
fails when a short item hides in a long document, so here the sketch of an item is looked up
among all shingles of the document.  Items are partitioned by size, and each partition's
sketch is just long enough: a document with the wanted share of an item's shingles cannot
miss all hashes of the sketch.  Candidates are then verified on the shingles themselves.

Everything is column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formfold.functions.columns import evaluate_once
from formfold.llm.words import plain_words, windows
from formfold.session import Stored
from formfold.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8


def _starts() -> Column:
    """Start of every shingle of the column ``words``; a shorter text is one shingle."""
    count = F.size("words")
    return F.when(count == 0, F.array().cast("array<int>")) \
        .otherwise(windows(F.greatest(count, F.lit(SHINGLE_WORDS)), SHINGLE_WORDS))


def _hashes() -> Column:
    return F.transform(_starts(), lambda i: F.xxhash64(
        *[F.get("words", i + k) for k in range(SHINGLE_WORDS)]))


def _shingles() -> Column:
    return F.array_distinct(F.transform(
        _starts(), lambda i: F.array_join(F.slice("words", i + 1, SHINGLE_WORDS), " ")))


def _with_words(rows: DataFrame, key: str, text: str) -> DataFrame:
    return evaluate_once(rows.select(F.col(key).alias(key), F.col(text).alias("_text")),
                         words=plain_words(F.coalesce("_text", F.lit("")))).drop("_text")


def sketches(items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``h, item_id``: the smallest shingle hashes of every item.

    Items of up to 2^p shingles form partition p.  Of such an item at most
    ``(1 - min_containment) * 2^p`` shingles may be missing, so one hash more suffices.
    """
    hashed = evaluate_once(items, h=F.array_sort(F.array_distinct(_hashes())))
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(F.size("h"), F.lit(1)))))
    length = F.floor((1 - min_containment) * largest + 1e-9).cast("int") + 1
    return hashed.where(F.size("h") > 0) \
        .select("item_id", F.explode(F.slice("h", F.lit(1), length)).alias("h"))


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id",
                    item_id: str = "item_id", text: str = "text",
                    min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``doc_id, item_id, containment``: the items that leak into each document.

    Case and punctuation do not matter.  ``containment`` is the share of the item's distinct
    shingles that the document has.  A text of fewer than five words is a single shingle, so
    it only matches a text of the same words; a null or wordless text matches nothing.
    Repeated rows count once.  Other columns are not read.
    """
    store = Stored(docs.sparkSession, "leaks")
    items = store(_with_words(items.withColumnRenamed(item_id, "item_id"), "item_id", text))
    texts = _with_words(docs, doc_id, text).withColumnRenamed(doc_id, "doc_id")
    lookup = store(sketches(items, min_containment))
    found = store(texts.select("doc_id", F.explode(_hashes()).alias("h"))
                  .join(lookup, "h").select("doc_id", "item_id").distinct())
    suspects = texts.join(found.select("doc_id"), "doc_id", "left_semi")
    suspects = evaluate_once(suspects, in_doc=_shingles()).drop("words")
    pairs = suspects.join(found, "doc_id")
    wanted = evaluate_once(items, in_item=_shingles()).drop("words")
    share = F.size(F.array_intersect("in_doc", "in_item")) / F.size("in_item")
    return (pairs.join(wanted, "item_id")
            .select("doc_id", "item_id", share.alias("containment"))
            .where(F.col("containment") >= min_containment)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item found."""
    return contained_items(read_table(spark, tables_dir, "documents"),
                           read_table(spark, tables_dir, "benchmark"))
