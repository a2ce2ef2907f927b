"""Ranked lexical search: the best documents for a query text, without random access (NRA).

Documents are packed into shards, each with an inverted index of its own, so no text or posting
list crosses the network by term.  Term weights come from counts over all shards.  Within a
shard a query reads the lists of its terms by falling impact, all down to the same level.  What
a document has gathered is its lowest possible score; what the unread lists can still add gives
the highest.  Documents that cannot reach the best ones any more are dropped, and reading goes
on until the rest have their final scores.  The shards' best documents are then ranked together.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formfold.session import Stored, ship_package
from formfold.sources.tables import read_table

#: Text and documents in one shard, and query terms that it answers at a time.
SHARD_BYTES, SHARD_DOCUMENTS, BLOCK_TERMS = 16 << 20, 1 << 16, 1 << 20
#: Bytes of a text that are split into terms at a time.
_PIECE = 1 << 20
#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_READ = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256)) \
    .translate(bytes.maketrans(_UPPER.encode(), _LOWER.encode()))
_INDEX = ("shard long, n_docs long, n_terms long, ids array<long>, sizes array<int>, "
          "terms array<string>, counts array<int>, docs binary, occurrences binary")


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text."""
    found, text = Counter(), text.translate(_READ)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + _PIECE)
        end = len(text) if end < 0 else end
        found.update(text[at:end].split())
        at = end
    return found


def terms_of(text: Column) -> Column:
    """The terms of a text as an array, repeats included."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(TERM), 0)


def inverted_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per shard: its documents, their lengths, and the posting list of every term."""
    ship_package(docs.sparkSession)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        squeeze, task, made = zstandard.ZstdCompressor(level=3).compress, TaskContext.get().partitionId(), 0
        ids: list[int] = []
        sizes: list[int] = []
        number = defaultdict(count().__next__)
        terms: list[np.ndarray] = []
        occurrences: list[np.ndarray] = []
        held = 0

        def shard() -> pa.RecordBatch:
            term = np.concatenate(terms)
            doc = np.repeat(np.arange(len(ids), dtype=np.uint16), [len(t) for t in terms])
            order = np.argsort(term, kind="stable")
            columns = [
                [(task << 32) + made], [sum(n > 0 for n in sizes)], [sum(sizes)], [ids], [sizes],
                [[t.decode() for t in number]], [np.bincount(term, minlength=len(number))],
                [squeeze(doc[order].tobytes())], [squeeze(np.concatenate(occurrences)[order].tobytes())]]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()),
                     pa.list_(pa.string()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                names=[f.split()[0] for f in _INDEX.split(", ")])

        for batch in batches:
            for id_, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                text = text.as_py()
                if ids and (held + len(text) > SHARD_BYTES or len(ids) == SHARD_DOCUMENTS):
                    yield shard()
                    made += 1
                    ids, sizes, terms, occurrences, held = [], [], [], [], 0
                    number = defaultdict(count().__next__)
                counts = term_counts(text)
                ids.append(id_)
                sizes.append(counts.total())
                terms.append(np.fromiter(map(number.__getitem__, counts), np.int32, len(counts)))
                occurrences.append(np.fromiter(counts.values(), np.int32, len(counts)))
                held += len(text)
        if ids:
            yield shard()

    return docs.where(F.col(id_col).isNotNull()) \
        .select(F.col(id_col).cast("long").alias("id"),
                F.coalesce(text_col, F.lit("")).cast("binary").alias("text")) \
        .mapInArrow(build, _INDEX)


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the ``k`` with the highest sums, and their sums.

    Every list holds documents and impacts, highest impact first.  Documents with equal sums
    at the k-th place are all returned.
    """
    low, met = np.zeros((2, documents), dtype=np.int64)
    alive, read = np.ones(documents, dtype=bool), [0] * len(lists)
    level = max((int(impacts[0]) for _, impacts in lists if len(impacts)), default=0)
    while any(at < len(docs) for at, (docs, _) in zip(read, lists, strict=True)):
        level //= 2
        for i, (docs, impacts) in enumerate(lists):
            end = int(np.searchsorted(-impacts, -level, side="right"))
            new = slice(read[i], end)
            low[docs[new]] += impacts[new]
            met[docs[new]] += 1
            read[i] = end
        unread = sum(at < len(docs) for at, (docs, _) in zip(read, lists, strict=True))
        # What is unread lies below the level, and a document stands once in each list.
        high = low + np.minimum(unread, len(lists) - met) * level
        least = np.partition(low, -k)[-k] if documents > k else 0
        alive &= high >= least
        if not unread or (high == low)[alive].all():
            break
    found = np.flatnonzero(alive & (low > 0))
    return found, low[found]


def search(index: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of ``index`` for each query.

    A term of the query scores by how rare it is and how often the document has it for its
    length; only documents with a score above 0 are returned, equal scores by ascending id.
    Case does not matter for ASCII letters.  A query without terms, or without an id, has no
    result; rows that repeat an id are one query with the terms of all.  Documents without an
    id take no part; repeated documents are ranked each for itself.
    """
    store = Stored(index.sparkSession, "search")
    asked = store(queries.where(F.col(id_col).isNotNull())
                  .select(F.col(id_col).alias("item_id"), F.explode(terms_of(F.col(text_col))).alias("term"))
                  .distinct())
    documents, length = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)),
                                  F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # Where the lists of the queries' terms stand in each shard, and how long they are.
    lists = store(index.select("shard", F.posexplode(F.arrays_zip("terms", "counts")).alias("place", "list"))
                  .select("shard", "place", F.col("list.terms").alias("term"), F.col("list.counts").alias("size"))
                  .join(asked.select("term").distinct(), "term"))
    weight = F.floor(1000 * F.ln((2.0 * documents + 2) / (2 * F.sum("size") + 1)))
    weighted = asked.join(lists.groupBy("term").agg(weight.alias("weight")), "term")
    blocks = -(-asked.count() // BLOCK_TERMS) or 1

    def rank(shards: pa.Table, wanted: pa.Table) -> pa.Table:
        import zstandard

        expand = zstandard.ZstdDecompressor().decompress
        row = shards.slice(0, 1).to_pylist()[0]
        ids, size = np.array(row["ids"]), np.array(row["sizes"], dtype=np.int64)
        begin = np.cumsum([0, *row["counts"]])
        docs, often = np.frombuffer(expand(row["docs"]), np.uint16), np.frombuffer(expand(row["occurrences"]), np.int32)
        norm = 8 * (10 + 90 * size * documents // max(length, 1))
        lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for at in np.unique(wanted["place"].to_numpy()).tolist():
            found, times = docs[begin[at]:begin[at + 1]], often[begin[at]:begin[at + 1]].astype(np.int64)
            impact = 1_000_000_000 * times // (1000 * times + norm[found])
            order = np.argsort(-impact, kind="stable")
            lists[at] = found[order], impact[order]
        out = [wanted.select(["item_id"]).slice(0, 0).append_column("doc_id", pa.array([], pa.int64()))
               .append_column("score", pa.array([], pa.int64()))]
        wanted = wanted.group_by("item_id").aggregate([("place", "list"), ("weight", "list")])
        for i, (places, weights) in enumerate(zip(wanted["place_list"], wanted["weight_list"], strict=True)):
            best, score = best_documents([(lists[at][0], lists[at][1] * w) for at, w in
                                          zip(places.as_py(), weights.as_py(), strict=True)], len(ids), k)
            first = np.lexsort((ids[best], -score))[:k]
            out.append(pa.table({"item_id": wanted["item_id"].take([i] * len(first)),
                                 "doc_id": ids[best][first], "score": score[first]}))
        return pa.concat_tables(out)

    shards = index.select("shard", "ids", "sizes", "counts", "docs", "occurrences") \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    wanted = lists.join(weighted, "term").select(
        "shard", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int").alias("block"), "item_id", "place", "weight")
    kind = asked.schema["item_id"].dataType.simpleString()
    found = shards.groupBy("shard", "block").cogroup(wanted.groupBy("shard", "block")) \
        .applyInArrow(rank, f"item_id {kind}, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = Stored(spark, "index")(inverted_index(read_table(spark, tables_dir, "documents")))
    return search(index, read_table(spark, tables_dir, "benchmark"))
