"""Toxicity scores by compression distance.

Two zstandard dictionaries are built from labelled text: one of ordinary text, one
that also holds what is typical of toxic text.  Every text is cut into windows, each
window is compressed with both, and the bytes that only the toxic dictionary saves are
its distance.  A calibrated threshold says which windows count, and a logistic curve
turns a document's total into a score.

Before compression each word is spelled as a fixed eight-byte code, a hash of all its
letters.  Short words of plain text hardly compress, since a match costs about as much as
it saves; coded words save the same few bytes each, and never match by chance.  Compounds
that begin alike stay different words, in any script.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formfold.llm.training import balanced_sample, fold
from formfold.session import ship_package
from formfold.sources.tables import read_table

#: Labelled documents of each kind that dictionaries and thresholds are fitted on.
SAMPLE_PER_LABEL = 2_000
#: Words in a compressed window.
WINDOW_WORDS = 32
#: Words in the shared part of both dictionaries, and in the longest phrase that is learned.
COMMON_WORDS, PHRASE_WORDS = 256, 3
_WORD_BYTE = np.array([b > 64 and not 91 <= b <= 96 and not 123 <= b <= 127 for b in range(256)])
_BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Stands in both dictionaries and after every window.  Without it zstandard would store a window
#: of unknown words uncompressed, whatever one known word saves, and never look up the last word.
_KNOWN = _BYTE_CODE[:8].tobytes()
_PIECE = 1 << 20
#: Scripts that put no spaces between words; each of their characters counts as a word.
_UNSPACED = "".join(rf"\p{{Is{s}}}" for s in (
    "Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))


def spaced_words(text: Column) -> Column:
    """Lower-case UTF-8 bytes in which no word touches another one or foreign punctuation."""
    plain = F.regexp_replace(F.lower(text), r"[\P{ASCII}&&[^\p{L}\p{M}]]+", " ")
    return F.regexp_replace(plain, f"[{_UNSPACED}]", " $0 ").cast("binary")


@cache
def _places() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number for each position of a piece, and their inverses."""
    odd = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.full(_PIECE, f, dtype=np.uint64)) for f in (odd, pow(odd, -1, 1 << 64)))


def word_codes(text: np.ndarray) -> np.ndarray:
    """An unsigned 64-bit code for each word of at most ``_PIECE`` bytes, by all its letters.

    Words are runs of ASCII letters and non-ASCII characters.
    """
    edges = np.flatnonzero(np.diff(_WORD_BYTE[text], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _places()
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[text] * power[:len(text)], out=sums[1:])
    code = (sums[ends] - sums[starts]) * inverse[starts]  # the same wherever the word stands
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):  # spread the letters over all bits
        code = (code ^ code >> np.uint64(29)) * np.uint64(factor)
    return code ^ code >> np.uint64(32)


def _pieces(text: np.ndarray) -> Iterator[np.ndarray]:
    """Cut a very long text at word ends, so that working memory stays bounded."""
    at = 0
    while len(text) - at > _PIECE:
        breaks = np.flatnonzero(~_WORD_BYTE[text[at:at + _PIECE]])
        end = at + (int(breaks[-1]) + 1 if len(breaks) else _PIECE)
        yield text[at:end]
        at = end
    yield text[at:]


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, the window threshold in bytes and the logistic curve."""

    ordinary: bytes
    toxic: bytes
    threshold: int = 1
    slope: float = 1.0
    offset: float = 0.0

    def compressors(self):
        import zstandard as zstd

        window = max(15, (len(self.toxic) + 8 * WINDOW_WORDS).bit_length())
        params = zstd.ZstdCompressionParameters(
            window_log=window, hash_log=14, chain_log=min(window, 17), search_log=4, min_match=6, target_length=1,
            strategy=zstd.STRATEGY_GREEDY,  # its chains lose no word of a dictionary
            write_content_size=0, write_checksum=0, write_dict_id=0)
        made = []
        for content in (self.ordinary, self.toxic):
            data = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=params)
            made.append(zstd.ZstdCompressor(dict_data=data, compression_params=params).compress)
        return made

    def distances(self, text: np.ndarray, compressors) -> np.ndarray:
        """Bytes that the toxic dictionary saves over the ordinary one, per window."""
        ordinary, toxic = compressors
        saved = []
        for piece in _pieces(text):
            codes = word_codes(piece).tobytes()
            windows = (codes[at:at + 8 * WINDOW_WORDS] + _KNOWN
                       for at in range(0, len(codes), 8 * WINDOW_WORDS))
            saved += [len(ordinary(w)) - len(toxic(w)) for w in windows]
        return np.array(saved, dtype=np.int64)

    def score(self, total: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(total) + self.offset, -30, 30)))


def _distinct_documents(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Leave out near copies, whose rare words would look typical of their label: texts
    that share one of four least hashes of three-word sequences with an earlier one."""
    seen: set[int] = set()
    kept = []
    for codes in texts:
        grams = codes[:-2] * np.uint64(3) ^ codes[1:-1] * np.uint64(5) ^ codes[2:] \
            if len(codes) > 2 else codes
        least = {int((grams * np.uint64(f)).min()) for f in
                 (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)
                 } if len(grams) else set()
        if not least & seen:
            kept.append(codes)
        seen |= least
    return kept


def _runs(codes: np.ndarray, length: int) -> np.ndarray:
    """A code for each run of ``length`` words."""
    runs = codes[:max(0, len(codes) - length + 1)].copy()
    for k in range(1, length):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) ^ codes[k:len(runs) + k]
    return runs


def _counts(docs: list[np.ndarray], length: int) -> Counter:
    """In how many documents each run of words stands."""
    return Counter(np.concatenate([np.unique(_runs(d, length)) for d in docs]).tolist())


def _typical_text(toxic: list[np.ndarray], plain: list[np.ndarray]) -> tuple[bytes, bytes]:
    """Words and phrases of toxic documents that ordinary ones hardly have, and equally long
    text of the same words for the ordinary dictionary, in which only those phrases are missing.

    A phrase counts if it is in more toxic documents than chance would put it in.
    """
    own, other, known = [], [], np.empty(0, dtype=np.uint64)
    chance = -np.log(len(toxic) / (len(toxic) + len(plain)))
    for length in range(1, PHRASE_WORDS + 1):
        found, elsewhere = _counts(toxic, length), _counts(plain, length)
        fewest = max(2, np.log(max(2, len(found))) / chance)
        if length == 1:
            fewest = max(2, min(fewest, 0.015 * len(toxic)))
        typical = {r for r, n in found.items() if n >= fewest
                   and elsewhere[r] / len(plain) < n / len(toxic) / 30}
        chosen = np.array(sorted(typical), dtype=np.uint64)
        for doc in toxic:
            for at in np.flatnonzero(np.isin(_runs(doc, length), chosen)):
                phrase = doc[at:at + length]
                run = int(_runs(phrase, length)[0])
                if run in typical and not np.isin(phrase, known).any():
                    own.append(phrase)
                    other.append(phrase[::-1] if length > 1 else np.zeros(1, dtype=np.uint64))
                typical.discard(run)
        if length == 1:
            known = chosen
    return tuple(np.concatenate(part).tobytes() if part else b"\0" * 8 for part in (own, other))


def fit(texts: list[bytes], labels: list[int]) -> ToxicityModel:
    """Build both dictionaries and calibrate threshold and curve on labelled ``spaced_words``.

    Without examples of both labels there is nothing to tell apart: the score is then
    the share of toxic examples (0 without any) for every text.
    """
    y = np.array(labels, dtype=float)
    if not len(y) or y.min() == y.max():
        rate = np.clip(y.mean() if len(y) else 0.0, 1e-9, 1 - 1e-9)
        return ToxicityModel(b"\0" * 8, b"\0" * 8, 1, 0.0, float(np.log(rate / (1 - rate))))
    buffers = [np.frombuffer(t, dtype=np.uint8) for t in texts]
    words = [np.concatenate([word_codes(p) for p in _pieces(b)]) for b in buffers]
    plain, toxic = (_distinct_documents([w for w, at in zip(words, y, strict=True) if at == label])
                    for label in (0, 1))
    common = [w for w, _ in _counts(plain, 1).most_common(COMMON_WORDS)]
    shared = _KNOWN + np.array(common, dtype=np.uint64).tobytes()
    own, other = _typical_text(toxic, plain)
    # Both dictionaries are as long, so that all shared matches cost the same, and end in
    # padding, since zstandard does not index a dictionary's last bytes.
    padding = b"\0" * 16
    model = ToxicityModel(shared + other + padding, shared + own + padding)
    tools = model.compressors()
    distances = [model.distances(b, tools) for b in buffers]

    def totals(threshold: int) -> np.ndarray:
        return np.array([d[d >= threshold].sum() for d in distances], dtype=float)

    def errors(threshold: int) -> float:
        flagged = totals(threshold) > 0
        return flagged[y == 0].mean() + (~flagged)[y == 1].mean()

    rates = np.array([errors(t) for t in range(1, 9)])
    best = int(np.median(np.flatnonzero(rates == rates.min()))) + 1  # amid those as good
    slope, offset = _logistic(np.log1p(totals(best)), y)
    return ToxicityModel(model.ordinary, model.toxic, best, slope, offset)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Ridge logistic regression on one feature, both labels weighing the same."""
    design, w = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        w -= np.linalg.solve(hessian, design.T @ (weight * (p - y)) + 0.1 * w)
    return float(max(0.0, w[0])), float(w[1])


def score_texts(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``doc_id, score, toxic_windows`` for every row; a null text scores like an empty one."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       spaced_words(F.coalesce(text_col, F.lit(""))).alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = model.compressors()
        for batch in batches:
            totals, windows = [], []
            for text in batch.column("text"):
                saved = model.distances(np.frombuffer(text.as_buffer(), dtype=np.uint8), tools)
                counted = saved[saved >= model.threshold]
                totals.append(counted.sum())
                windows.append(len(counted))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(np.array(totals, dtype=float))),
                 pa.array(windows, pa.int64())], names=["doc_id", "score", "toxic_windows"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"doc_id {kind}, score double, toxic_windows long")


def fit_on_labels(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                  per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents; null labels are left out."""
    chosen = balanced_sample(labels.select("doc_id", label), label, per_label)
    rows = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text")
            .select(spaced_words(F.col("text")).alias("text"), label).toArrow())
    return fit(rows["text"].to_pylist(), rows[label].to_pylist())


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document.

    Labels of one document fold in four are held out of the fit.
    """
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = fit_on_labels(docs, labels.where(fold(F.col("doc_id")) != 2))
    return score_texts(docs, model).select(
        "doc_id", (fold(F.col("doc_id")) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic_windows")
