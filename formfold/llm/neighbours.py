"""Approximate nearest neighbours: probed lists, scanned adaptively by dimension.

Vectors are dealt to lists by their nearest centroid, and a query only looks into the lists
around it.  Within a list vectors are rotated at random and stored in blocks of columns.  After
a rotation every few dimensions are a fair sample of a distance, so a hypothesis test on the
partial distance abandons most candidates before their other columns are read.

Centroids, and the number of lists to probe, are fitted on a bounded sample.  All rows are
indexed.  Copies of one vector would fill a list without adding an answer, so of each group
only the smallest ids that can be among the nearest are kept, and equal queries are searched
once.  Lists that grow beyond one task are split, their queries going to every part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formfold.llm.vectors import finite, matrix
from formfold.session import Stored, ship_package
from formfold.sources.tables import read_table

#: Vector components in the sample that centroids are fitted on, and in one part of a list.
SAMPLE_VALUES, PART_VALUES = 1 << 21, 1 << 22
#: Sampled rows that are searched exactly, to learn how many lists hold this share of neighbours.
TRIALS, WANTED_RECALL = 256, 0.98
#: Columns of a block, and how sure the test must be (standard deviations) to abandon a candidate.
BLOCK_COLUMNS, CERTAINTY = 16, 2.1
_STEPS = 1_000_000


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and ``b``, up to rounding."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


@dataclass(frozen=True)
class ListIndex:
    """Centroids with the sampled rows that each has, and the number of lists to probe.

    ``parts`` and ``blocks`` tell into how many tasks a list's vectors and queries are dealt.
    """

    centroids: np.ndarray
    sampled: np.ndarray
    probes: int
    parts: np.ndarray
    blocks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rows: int, queries: int, k: int, rounds: int = 8) -> ListIndex:
        """Lists for ``rows`` vectors like ``sample``: k-means, then trial searches."""
        rng, width = np.random.default_rng(0), max(1, sample.shape[1])
        count = int(min(max(1, rows ** 0.5 / 4), max(1, len(sample) / 16)))
        centroids = sample[rng.choice(len(sample), count, replace=False)]
        for _ in range(rounds):
            own = _nearest_lists(sample, centroids, 1)[:, 0]
            sizes = np.bincount(own, minlength=count)
            sums = np.zeros_like(centroids)
            np.add.at(sums, own, sample)
            centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
        own = _nearest_lists(sample, centroids, 1)[:, 0]
        trial = rng.choice(len(sample), min(TRIALS, len(sample)), replace=False)
        near = np.argsort(_squares(sample[trial], sample), axis=1)[:, 1:k + 1]
        place = np.argsort(_nearest_lists(sample[trial], centroids, count), axis=1)
        needed = np.sort(np.take_along_axis(place, own[near], axis=1), axis=None)
        probes = int(needed[int(WANTED_RECALL * (len(needed) - 1))]) + 1 if len(needed) else count
        sampled = np.bincount(own, minlength=count)
        asked = np.bincount(_nearest_lists(sample[trial], centroids, probes).ravel(), minlength=count)
        size = max(1, PART_VALUES // width)
        return cls(centroids, sampled, probes,
                   np.ceil((sampled + 1) * rows / len(sample) / size).astype(np.int64),
                   np.ceil((asked + 1) * queries / len(trial) / size).astype(np.int64))

    def lists_of(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """The lists that each query probes: more than usual where they may hold under ``k`` rows."""
        order = _nearest_lists(queries, self.centroids, len(self.centroids))
        enough = np.argmax(np.cumsum(self.sampled[order], axis=1) >= min(k, self.sampled.sum()), axis=1) + 1
        return [row[:max(self.probes, n)] for row, n in zip(order, enough, strict=True)]


def _nearest_lists(vectors: np.ndarray, centroids: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest centroids of every vector, nearest first."""
    out = [np.empty((0, count), dtype=np.int64)]
    for at in range(0, len(vectors), 4096):
        far = _squares(vectors[at:at + 4096], centroids)
        out.append(np.argmin(far, axis=1)[:, None] if count == 1 else np.argsort(far, axis=1)[:, :count])
    return np.concatenate(out)


def rotation(width: int) -> np.ndarray:
    """A random rotation, the same for every task."""
    return np.linalg.qr(np.random.default_rng(1).standard_normal((width, width)))[0]


def column_blocks(rotated: np.ndarray) -> list[np.ndarray]:
    return [np.ascontiguousarray(rotated[:, at:at + BLOCK_COLUMNS])
            for at in range(0, rotated.shape[1], BLOCK_COLUMNS)]


def adaptive_scan(blocks: list[np.ndarray], query: list[np.ndarray], k: int) -> np.ndarray:
    """Places of the rows that can be among the ``k`` nearest to ``query``.

    A row is abandoned once its partial distance, scaled up to all dimensions, lies clearly
    beyond the k-th distance so far.
    """
    width, rows = sum(b.shape[1] for b in blocks), len(blocks[0])
    found, far, reach, at, size = np.empty(0, dtype=np.int64), np.empty(0), np.inf, 0, 64
    while at < rows:
        alive, total, seen = np.arange(at, min(at + size, rows)), 0.0, 0
        for block, part in zip(blocks, query, strict=True):
            apart = block[alive] - part
            total = total + np.einsum("ij,ij->i", apart, apart)
            seen += block.shape[1]
            slack = (1 + CERTAINTY / seen ** 0.5) ** 2 if seen < width else 1 + 1e-9
            near = total * (width / seen) <= reach * slack
            alive, total = alive[near], total[near]
        found, far = np.append(found, alive), np.append(far, total)
        if len(far) > k:
            reach = np.partition(far, k - 1)[k - 1]
            near = far <= reach * (1 + 1e-9)  # ties are settled by id later
            found, far = found[near], far[near]
        at, size = at + size, min(4 * size, 4096)
    return found


def distances(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Euclidean distances, summed in the order of the components."""
    total = np.zeros(len(rows))
    for column, x in zip(rows.T, query, strict=True):
        total += (column - x) ** 2
    return np.sqrt(total)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found rows of ``vectors`` for each
    row of ``queries``, by Euclidean distance, ties to the smaller id.

    A row with the query's own id is no answer.  Rows without an id and vectors that are null,
    zero or hold a null or non-finite component take no part.  Repeated rows count once; a
    query id that repeats is searched with the least of its vectors.  Shorter vectors are read
    as if they ended in zeros.  If there are fewer than ``k`` other rows, all are returned.
    Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    store = Stored(spark, "neighbours")

    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")) \
            .where(F.col("id").isNotNull() & finite(F.col("v")) & F.exists("v", lambda x: x != 0))

    copies = Window.partitionBy("v").orderBy("id")
    base = store(usable(vectors).withColumn("copy", F.dense_rank().over(copies))
                 .where(F.col("copy") <= k + 1).dropDuplicates(["v", "id"]).select("id", "v"))
    asked = store(usable(queries).groupBy("id").agg(F.min("v").alias("v"))
                  .withColumn("search", F.xxhash64("v")))
    searches = asked.groupBy("search").agg(F.min("v").alias("v"))
    rows, width = base.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    more, wide = asked.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    if not rows or not more:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = max(width, wide)
    share = min(_STEPS, -(-SAMPLE_VALUES * _STEPS // (width * rows)))
    sample = base.where(F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(_STEPS)) < share).select("v")
    index = ListIndex.fit(matrix(sample.toArrow()["v"], width), rows, more, k)

    def to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = matrix(batch["v"], width)
            own = _nearest_lists(v, index.centroids, 1)[:, 0]
            part = _scattered(batch["id"].to_numpy()) % index.parts[own]
            for row in _dealt(batch, np.arange(len(own)), own, part, index.blocks[own], 3):
                yield row

    def to_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = index.lists_of(matrix(batch["v"], width), k + 1)
            row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
            own = np.concatenate([np.empty(0, dtype=np.int64), *lists])
            block = _scattered(batch["search"].to_numpy()[row]) % index.blocks[own]
            for out in _dealt(batch, row, own, block, index.parts[own], 2):
                yield out

    def scan(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        out = {"search": [], "id": [], "score": []}
        if rows.num_rows and wanted.num_rows:
            ids, v, q = rows["id"].to_numpy(), matrix(rows["v"], width), matrix(wanted["v"], width)
            turn = rotation(width)
            blocks, turned = column_blocks(v @ turn), column_blocks(q @ turn)
            for i, search in enumerate(wanted["search"].to_pylist()):
                near = adaptive_scan(blocks, [b[i] for b in turned], k + 1)
                score = distances(v[near], q[i])
                best = np.lexsort((ids[near], score))[:k + 1]
                out["search"].append(np.full(len(best), search))
                out["id"].append(ids[near][best])
                out["score"].append(score[best])
        kinds = {"search": np.int64, "id": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate([np.empty(0, kinds[c]), *x]) for c, x in out.items()})

    cell = ["list", "part", "block"]
    where = StructType.fromDDL("list long, part long, block long").fields
    dealt = base.mapInArrow(to_lists, StructType([*base.schema, *where]))
    probes = searches.mapInArrow(to_probes, StructType([*searches.schema, *where]))
    found = dealt.groupBy(*cell).cogroup(probes.groupBy(*cell)) \
        .applyInArrow(scan, "search long, id long, score double")
    order = Window.partitionBy("search").orderBy("score", "id")
    found = found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return asked.select(F.col("id").alias("query_id"), "search").join(found, "search") \
        .where(F.col("query_id") != F.col("id")).withColumnRenamed("id", "vec_id") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def _scattered(keys: np.ndarray) -> np.ndarray:
    """Keys mixed so that their remainders are even, whatever steps the keys go in."""
    return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)


def _dealt(batch: pa.RecordBatch, row: np.ndarray, own: np.ndarray, fixed: np.ndarray,
           spread: np.ndarray, place: int) -> Iterator[pa.RecordBatch]:
    """Rows with the cells they go to: list, part and block.

    ``fixed`` is the number in their own dimension; in the other one, which stands at
    ``place`` of the three, a row goes to all ``spread`` numbers.
    """
    for at in range(0, len(row), 4096):
        here = slice(at, at + 4096)
        times = spread[here]
        copy = np.repeat(np.arange(len(times)), times)
        every = np.arange(len(copy)) - np.repeat(np.cumsum(times) - times, times)
        cells = [own[here][copy], fixed[here][copy]]
        cells.insert(place - 1, every)
        out = batch.take(pa.array(row[here][copy]))
        yield pa.RecordBatch.from_arrays([*out.columns, *map(pa.array, cells)],
                                         names=[*batch.schema.names, "list", "part", "block"])


def vector_neighbours(spark: SparkSession, tables_dir: str, every: int = 100) -> DataFrame:
    """The ten nearest neighbours of each vector whose id is divisible by ``every``."""
    rows = read_table(spark, tables_dir, "embeddings")
    return nearest(rows, rows.where(F.col("vec_id") % every == 0))
