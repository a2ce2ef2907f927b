"""Hard negatives: rows of another label that an anchor scores almost as high as a positive.

Every anchor has to be compared with all rows.  The anchors of a task form a minimum spanning
tree.  Once the scores of a parent are known, each score of its child lies within the edge's
length times the row's norm of the parent's.  Only rows whose interval overlaps the scores in
question are scored again, so results are exact.  Two passes over the rows find the positives
of each anchor and then, between the limits that these set, its negatives.

Rows and anchors are both dealt in blocks, and each pair of blocks is one group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formfold.llm.vectors import finite, matrix
from formfold.session import Stored, ship_package

#: Vector components of the rows in one block, and the most anchors in one.
BLOCK_VALUES, BLOCK_ANCHORS = 1 << 21, 1_024
#: Components become integers: the floor of this times their value.
SCALE = 256
#: Whole numbers up to here are exact as doubles.
_EXACT = 2.0 ** 53


def spanning_tree(anchors: np.ndarray) -> list[tuple[int, int, float]]:
    """``(anchor, parent, length)`` of a minimum spanning tree, every parent before its children.

    The first anchor is the root; its parent is -1.
    """
    apart = (anchors * anchors).sum(1)
    apart = np.sqrt(np.maximum(apart[:, None] + apart - 2 * anchors @ anchors.T, 0))
    length, parent = np.full(len(anchors), np.inf), np.full(len(anchors), -1)
    length[0], left, tree = 0, np.ones(len(anchors), dtype=bool), []
    for _ in range(len(anchors)):
        at = int(np.argmin(np.where(left, length, np.inf)))
        left[at] = False
        tree.append((at, int(parent[at]), float(np.linalg.norm(anchors[at] - anchors[parent[at]]))))
        closer = left & (apart[at] < length)
        length[closer], parent[closer] = apart[at][closer], at
    return tree


def bounded_scores(anchors: np.ndarray, rows: np.ndarray,
                   pick: Callable[[int, np.ndarray, np.ndarray, Callable], None]) -> None:
    """Call ``pick(anchor, low, high, score)`` for every anchor.

    The scores of ``rows`` lie between ``low`` and ``high``.  ``score(places)`` computes some of
    them and narrows their intervals, from which the anchor's children get theirs.
    """
    if max(np.abs(anchors).max(initial=0), 1) * np.abs(rows).max(initial=0) * rows.shape[1] >= _EXACT:
        anchors, rows = anchors.astype(np.int64), rows.astype(np.int64)
    norms = np.linalg.norm(rows.astype(np.float64), axis=1)
    tree = spanning_tree(anchors.astype(np.float64))
    children = np.bincount([parent for _, parent, _ in tree if parent >= 0], minlength=len(anchors))
    held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for at, parent, length in tree:
        if parent < 0:
            low = high = (rows @ anchors[at]).astype(np.float64)
            low, high = low.copy(), high.copy()
        else:
            reach = length * norms * (1 + 1e-9) + 1
            low, high = held[parent][0] - reach, held[parent][1] + reach
            children[parent] -= 1
            if not children[parent]:
                del held[parent]

        def score(places: np.ndarray, at=at, low=low, high=high) -> np.ndarray:
            found = rows[places] @ anchors[at]
            low[places] = high[places] = found
            return found.astype(np.int64)

        pick(at, low, high, score)
        if children[at]:
            held[at] = low, high


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:count]


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
         low_percent: int = 30, high_percent: int = 90, id_col: str = "vec_id",
         vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the integer inner product of two rows, whose components are scaled and floored.
    An anchor's positives are the other rows of its label with the highest scores.  Its
    negatives for a positive are the highest-scoring rows of other labels whose score lies from
    ``low_percent`` to ``high_percent`` of the positive's.  Ties go to the smaller id.

    Rows without an id or label, and vectors that are null or hold a null or non-finite
    component, take no part.  A repeated row counts as often as it occurs; an anchor id that
    repeats stands for the least of its rows.  Shorter vectors are read as if they ended in
    zeros.  Anchors without a positive or negative have no rows.  Other columns are not read.
    """
    spark = rows.sparkSession
    ship_package(spark)
    store = Stored(spark, "negatives")

    def usable(df: DataFrame) -> DataFrame:
        whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
        return df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite(F.col(vector_col))) \
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), whole.alias("v"))

    base = store(usable(rows))
    asked = store(usable(anchors).groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*"))
    count, width = base.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    more, wide = asked.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    width = max(width, wide, 1)
    row_blocks = max(-(-count * width // BLOCK_VALUES), spark.sparkContext.defaultParallelism)
    anchor_blocks = max(1, -(-more // BLOCK_ANCHORS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    of = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    dealt = base.withColumn("part", of(row_blocks)).withColumn("block", every(anchor_blocks))

    def scored(questions: DataFrame, scan, schema: str) -> DataFrame:
        questions = questions.withColumn("block", of(anchor_blocks)).withColumn("part", every(row_blocks))
        return dealt.groupBy("part", "block").cogroup(questions.groupBy("part", "block")) \
            .applyInArrow(scan, schema)

    def read(rows: pa.Table, wanted: pa.Table) -> tuple[np.ndarray, ...]:
        labels = pa.chunked_array([*rows["label"].chunks, *wanted["label"].chunks], rows["label"].type) \
            .combine_chunks().dictionary_encode().indices.to_numpy()
        return (rows["id"].to_numpy(), labels[:rows.num_rows], matrix(rows["v"], width),
                wanted["id"].to_numpy(), labels[rows.num_rows:], matrix(wanted["v"], width))

    def table(names: str, kept: Iterator[tuple]) -> pa.Table:
        columns = zip(*kept, strict=True) if kept else [[]] * len(names.split())
        return pa.table({c: np.concatenate([np.empty(0, dtype=np.int64), *x])
                         for c, x in zip(names.split(), columns, strict=True)})

    def same_label(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        kept: list[tuple] = []
        if rows.num_rows and wanted.num_rows:
            ids, labels, v, own_ids, own_labels, own = read(rows, wanted)

            def pick(at, low, high, score):
                mates = np.flatnonzero((labels == own_labels[at]) & (ids != own_ids[at]))
                if len(mates) > positives:  # no row can be a positive that stays below these
                    least = np.partition(low[mates], len(mates) - positives)[len(mates) - positives]
                    mates = mates[high[mates] >= least]
                found = score(mates)
                best = _best(found, ids[mates], positives)
                kept.append((np.full(len(best), own_ids[at]), ids[mates][best], found[best]))

            bounded_scores(own, v, pick)
        return table("id positive_id positive_score", kept)

    def other_labels(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        kept: list[tuple] = []
        if rows.num_rows and wanted.num_rows:
            ids, labels, v, own_ids, own_labels, own = read(rows, wanted)
            given = [sorted({x["positive_score"] for x in p}) for p in wanted["positives"].to_pylist()]

            def pick(at, low, high, score):
                limits = [(-(-low_percent * p // 100), high_percent * p // 100) for p in given[at]]
                inside = (high >= min(a for a, _ in limits)) & (low <= max(b for _, b in limits))
                others = np.flatnonzero(inside & (labels != own_labels[at]))
                found = score(others)
                for p, (least, most) in zip(given[at], limits, strict=True):
                    fit = np.flatnonzero((found >= least) & (found <= most))
                    best = fit[_best(found[fit], ids[others[fit]], negatives)]
                    kept.append((np.full(len(best), own_ids[at]), np.full(len(best), p),
                                 ids[others[best]], found[best]))

            bounded_scores(own, v, pick)
        return table("id positive_score negative_id negative_score", kept)

    order = Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    found = store(scored(asked, same_label, "id long, positive_id long, positive_score long")
                  .withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives))
    limits = found.groupBy("id").agg(F.collect_list(F.struct("positive_score")).alias("positives"))
    order = Window.partitionBy("id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    hard = scored(asked.join(limits, "id"), other_labels,
                  "id long, positive_score long, negative_id long, negative_score long") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return found.join(hard, ["id", "positive_score"]) \
        .select(F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id",
                "positive_score", "negative_score")
