"""Quality grades by ordinal regression on hashed text features.

Ratings on an ordered scale (0, 1, 2, ...) are modelled by cumulative links: the chance
that a text deserves at least grade k is a logistic function of one shared linear score
minus the k-th threshold, and thresholds rise with k.  So chances never contradict each
other, and every rating, whatever its grade, informs the same weights.  The result is an
expected grade for ranking and a tail probability for selection.

Features are shares of hashed character shapes (case, digits, punctuation) and of hashed
word stems, and the share of words that repeat the word before them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formfold.llm import grams
from formfold.llm.training import balanced_sample, fold
from formfold.session import ship_package
from formfold.sources.tables import read_table

#: Rated documents of each grade that the model is fitted on.
SAMPLE_PER_GRADE = 1_000
_SHAPES, _STEMS, _LENGTHS = 1024, 4096, (1, 2, 3)
_WIDTH = _SHAPES + _STEMS + 1
#: Bytes of a word that make its stem; words of one stem count as one word.
STEM_BYTES = 5
_WORD_BYTE = np.array([b > 64 and not 91 <= b <= 96 and not 123 <= b <= 127 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def stem_codes(text: np.ndarray) -> np.ndarray:
    """An unsigned 64-bit code for each word of UTF-8 bytes, by its first letters.

    Words are runs of ASCII letters and non-ASCII characters.
    """
    inside = np.concatenate([[False], _WORD_BYTE[text], np.zeros(STEM_BYTES, dtype=bool)])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    padded = np.concatenate([_LOWER[text], np.zeros(STEM_BYTES, dtype=np.uint8)])
    code, within = np.zeros(len(starts), dtype=np.uint64), np.ones(len(starts), dtype=bool)
    for k in range(STEM_BYTES):
        within &= inside[starts + k + 1]
        code = code << np.uint64(8) | np.where(within, padded[starts + k], 0).astype(np.uint64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):  # spread the letters over all bits
        code = (code ^ code >> np.uint64(29)) * np.uint64(factor)
    return code ^ code >> np.uint64(32)


def _stems(text: np.ndarray) -> tuple[np.ndarray, float]:
    """Buckets of a text's word stems, and the share of words equal to the one before."""
    codes = stem_codes(text)
    repeats = float((codes[1:] == codes[:-1]).mean()) if len(codes) > 1 else 0.0
    return (codes % np.uint64(_STEMS)).astype(np.int64), repeats


def text_features(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, dtype=np.uint8)
    stems, repeats = _stems(data)
    return np.concatenate([
        grams.features(data, grams.fold_table(True), _LENGTHS, _SHAPES),
        np.bincount(stems, minlength=_STEMS) / max(len(stems), 1), [repeats]]).astype(np.float32)


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass(frozen=True)
class GradeModel:
    """Shared weights and one rising threshold per grade above the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Chance of grade k or more, a column for each k from 1."""
        return _chance(scores[:, None] - self.thresholds[None, :])

    def scores(self, column: pa.Array) -> np.ndarray:
        data, ends = grams.flat(column)
        shapes, counts = grams.linear_sums(data, ends, grams.fold_table(True), _LENGTHS,
                                           self.weights[:_SHAPES, None])
        out = shapes[:, 0] / np.maximum(counts, 1)
        by_stem = self.weights[_SHAPES:-1]
        for k in range(len(out)):
            stems, repeats = _stems(data[ends[k]:ends[k + 1]])
            out[k] += by_stem[stems].mean() if len(stems) else 0.0
            out[k] += self.weights[-1] * repeats
        return out


def fit(x: np.ndarray, grades: np.ndarray, levels: int, rounds: int = 400,
        ridge: float = 1e-4) -> GradeModel:
    """Fit weights and ordered thresholds by accelerated gradient descent.

    Without rated texts all weights are 0 and every grade is as likely.
    """
    start = np.log(np.arange(1, levels) / np.arange(levels - 1, 0, -1))
    if not len(x):
        return GradeModel(np.zeros(_WIDTH, dtype=np.float32), start)
    scale = 1 / np.sqrt(x.mean(axis=0) + 1e-4)
    scaled = (x * scale).astype(np.float32)
    reached = grades[:, None] >= np.arange(1, levels)[None, :]
    # One row of parameters: weights, first threshold, logs of the gaps to the next ones.
    p = np.concatenate([np.zeros(_WIDTH), start[:1], np.log(np.diff(start))]).astype(np.float64)
    ahead, step = p.copy(), 1 / (0.25 * levels * (float((scaled ** 2).sum(1).mean()) + 1))
    for k in range(rounds):
        gaps = np.exp(ahead[_WIDTH + 1:])
        thresholds = ahead[_WIDTH] + np.concatenate([[0], np.cumsum(gaps)])
        error = _chance((scaled @ ahead[:_WIDTH].astype(np.float32))[:, None] - thresholds) - reached
        by_threshold = -error.mean(axis=0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.concatenate([error.sum(axis=1).astype(np.float32) @ scaled / len(x)
                                + ridge * ahead[:_WIDTH], later[:1], later[1:] * gaps])
        new = ahead - step * slope
        ahead, p = new + k / (k + 3) * (new - p), new
    thresholds = p[_WIDTH] + np.concatenate([[0], np.cumsum(np.exp(p[_WIDTH + 1:]))])
    return GradeModel((p[:_WIDTH] * scale).astype(np.float32), thresholds)


def fit_on_ratings(docs: DataFrame, ratings: DataFrame, levels: int,
                   per_grade: int = SAMPLE_PER_GRADE) -> GradeModel:
    """Fit on a bounded sample of ``ratings`` (``doc_id, grade``); null grades are left out."""
    ship_package(docs.sparkSession)
    chosen = balanced_sample(ratings, "grade", per_grade)
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", "text") \
        .join(F.broadcast(chosen), "doc_id") \
        .select("doc_id", F.col("grade").cast("int").alias("grade"), F.col("text").cast("binary"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [text_features(t.as_py()).astype(np.float16).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("grade"),
                                              pa.array(x, pa.binary())], names=["doc_id", "grade", "x"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(measured, f"doc_id {kind}, grade int, x binary") \
        .orderBy("doc_id").toArrow()
    x = np.frombuffer(b"".join(found["x"].to_pylist()), dtype=np.float16).reshape(-1, _WIDTH)
    return fit(x.astype(np.float32), found["grade"].to_numpy(), levels)


def grade(docs: DataFrame, model: GradeModel, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``doc_id, expected_grade, at_least`` for every row; ``at_least[k - 1]`` is the chance of
    grade k or more.  A null text is graded like an empty one."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = model.at_least(model.scores(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tails.sum(axis=1)),
                 pa.array(list(tails), pa.list_(pa.float64()))],
                names=["doc_id", "expected_grade", "at_least"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(graded, f"doc_id {kind}, expected_grade double, at_least array<double>")


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is worth keeping.

    Grades come from the review labels: 0 for poor text, 1 for good but toxic text, 2 for
    good text.  One fold in four is held out.  A document is kept when it deserves grade 1
    or more with a chance of at least one half.
    """
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    good, toxic = F.col("quality") == 1, F.coalesce(F.col("toxic") == 1, F.lit(False))
    ratings = labels.where(fold(F.col("doc_id")) != 2).where(F.col("quality").isNotNull()) \
        .select("doc_id", F.when(~good, 0).when(toxic, 1).otherwise(2).alias("grade"))
    model = fit_on_ratings(docs, ratings, levels=3)
    return grade(docs, model).select(
        "doc_id", (fold(F.col("doc_id")) == 2).alias("held_out"), "expected_grade",
        F.col("at_least")[0].alias("p_good"), F.col("at_least")[1].alias("p_good_and_civil"),
        (F.col("at_least")[0] >= 0.5).alias("kept"))
