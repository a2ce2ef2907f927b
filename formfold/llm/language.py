"""Language identification in two steps: the family first, then its members.

Languages of one family share much spelling, so one model for all of them spends its
weights on easy cases.  Here linear support vector machines first tell the families
apart, each against the rest; inside a family every pair of languages has a machine of
its own, and the language that wins most of its pairs is the answer.  All machines read
the same hashed letter n-grams of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formfold.llm import grams
from formfold.llm.training import balanced_sample, fold
from formfold.session import ship_package
from formfold.sources.tables import read_table

UNKNOWN = "und"

#: Families of common language codes.  A language not named here is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"),
    "uralic": ("fi", "et", "hu"),
    "indo-aryan": ("hi", "bn", "ur", "mr", "ne", "gu", "pa"),
    "turkic": ("tr", "az", "kk", "uz"),
}

#: Documents of each language that the machines are fitted on.
SAMPLE_PER_LANGUAGE = 600
_LENGTHS, _BUCKETS = (2, 3, 4), 4096


def support_vectors(x: np.ndarray, positive: np.ndarray, rounds: int = 300,
                    ridge: float = 1e-3) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss; the last one is the offset.

    Both sides weigh the same however many rows they have.
    """
    x = np.column_stack([x, np.ones(len(x), dtype=np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    step = 1 / (2 * float((share[:, None] * x * x).sum()) + ridge)
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    for k in range(rounds):  # accelerated gradient descent
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (ridge * ahead - 2 * ((share * y * slack) @ x))
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


@dataclass(frozen=True)
class LanguageModel:
    """Weights with a column per machine.  ``families`` maps each family to its languages;
    machines stand in its order: one per family, then one per pair of members."""

    families: dict[str, tuple[str, ...]]
    weights: np.ndarray
    offsets: np.ndarray

    def predict(self, data: np.ndarray, ends: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score between 0 and 1."""
        sums, counts = grams.linear_sums(data, ends, grams.fold_table(False), _LENGTHS, self.weights)
        margins = sums / np.maximum(counts, 1)[:, None] + self.offsets
        names = list(self.families)
        family = np.argmax(margins[:, :len(names)], axis=1)
        sure = margins[np.arange(len(margins)), family]
        answer, at = np.empty(len(margins), dtype=object), len(names)
        for k, name in enumerate(names):
            members, rows = self.families[name], family == k
            wins = np.zeros((int(rows.sum()), len(members)))
            strength = np.full(wins.shape, np.inf)
            for a, b in combinations(range(len(members)), 2):
                margin, at = margins[rows, at], at + 1
                wins[:, a] += margin >= 0
                wins[:, b] += margin < 0
                strength[:, a] = np.minimum(strength[:, a], margin)
                strength[:, b] = np.minimum(strength[:, b], -margin)
            best = np.argmax(wins, axis=1)
            answer[rows] = np.array(members, dtype=object)[best]
            sure[rows] = np.minimum(sure[rows], strength[np.arange(len(best)), best])
        return answer.tolist(), 1 / (1 + np.exp(-np.clip(3 * sure, -30, 30)))


def fit(x: np.ndarray, langs: list[str]) -> LanguageModel:
    """Fit all machines on n-gram shares ``x`` of texts in known languages."""
    langs = np.array(langs, dtype=object)
    known = sorted(set(langs.tolist()))
    home = {code: family for family, codes in FAMILIES.items() for code in codes}
    families: dict[str, list[str]] = {}
    for lang in known:
        families.setdefault(home.get(lang.lower(), lang), []).append(lang)
    scale = 1 / np.sqrt(x.mean(axis=0) + 1e-5) if len(x) else np.ones(_BUCKETS)
    scaled = (x * scale).astype(np.float32)
    family = np.array([next(f for f, m in families.items() if lang in m) for lang in langs],
                      dtype=object)
    tasks = [(np.ones(len(langs), dtype=bool), family == name) for name in families]
    for members in families.values():
        tasks += [((langs == a) | (langs == b), langs == a) for a, b in combinations(members, 2)]
    machines = []
    for rows, positive in tasks:
        one_sided = positive[rows].all()
        w = np.zeros(_BUCKETS + 1) if one_sided else support_vectors(scaled[rows], positive[rows])
        machines.append(w + np.eye(_BUCKETS + 1)[-1] * one_sided)
    stacked = np.array(machines).reshape(-1, _BUCKETS + 1)
    return LanguageModel({f: tuple(m) for f, m in families.items()},
                         np.ascontiguousarray((stacked[:, :-1] * scale).T, dtype=np.float32),
                         stacked[:, -1])


def fit_on_documents(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on a bounded sample of documents with text and ``lang``."""
    ship_package(docs.sparkSession)
    rows = balanced_sample(docs.where(F.col("text").isNotNull()).select("doc_id", "text", "lang"),
                           "lang", per_language)

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = grams.fold_table(False)
        for batch in batches:
            x = [grams.features(np.frombuffer(t.as_buffer(), dtype=np.uint8), read, _LENGTHS,
                                _BUCKETS).astype(np.float16).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array(x, pa.binary())],
                names=["doc_id", "lang", "x"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.withColumn("text", F.col("text").cast("binary")) \
        .mapInArrow(shares, f"doc_id {kind}, lang string, x binary").orderBy("doc_id").toArrow()
    x = np.frombuffer(b"".join(found["x"].to_pylist()), dtype=np.float16)
    return fit(x.reshape(-1, _BUCKETS).astype(np.float32), found["lang"].to_pylist())


def _found(model: LanguageModel, texts: pa.Array, letters: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Language and score of each text; ``letters`` tells which have a letter."""
    letters = letters.to_numpy(zero_copy_only=False)
    if model.families:
        langs, score = model.predict(*grams.flat(texts))
    else:
        langs, score, letters = [UNKNOWN] * len(letters), np.zeros(len(letters)), letters & False
    langs = [a if known else UNKNOWN for a, known in zip(langs, letters, strict=True)]
    return pa.array(langs, pa.string()), pa.array(np.where(letters, score, 0.0))


def _text_and_letters(text_col: str) -> tuple[Column, Column]:
    return (F.coalesce(text_col, F.lit("")).cast("binary"),
            F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, from the text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is every text
    when the model was fitted without examples.  Repeated rows get the same answer each; other
    columns are not read.
    """
    ship_package(docs.sparkSession)
    text, letters = _text_and_letters(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), letters.alias("letters"))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *_found(model, batch.column("text"), batch.column("letters"))],
                names=["doc_id", "lang_pred", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predicted, f"doc_id {kind}, lang_pred string, score double")


def in_known_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language :func:`identify` can tell, unchanged."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def language(text: pa.Array, letters: pa.Array) -> pa.Array:
        return _found(model, text, letters)[0]

    return docs.where(language(*_text_and_letters(text_col)) != UNKNOWN)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document.

    Documents of one fold in four are held out of the fit.
    """
    docs = read_table(spark, tables_dir, "documents")
    model = fit_on_documents(docs.where(fold(F.col("doc_id")) != 2))
    return identify(docs, model).select(
        "doc_id", (fold(F.col("doc_id")) == 2).alias("held_out"), "lang_pred", "score")
