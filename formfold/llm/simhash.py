"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has a bit for each of the 64 positions that is set in over
half of its shingles' hashes.  Documents whose fingerprints differ in a few bits are
linked, and linked documents form groups.

Finding the links: fingerprints are points under the Hamming distance.  A
vantage-point tree built on a bounded sample cuts the space into shards: each inner
node splits at the median distance to its vantage point.  Every distinct fingerprint
lives in one shard and, by the triangle inequality, also visits those shards that can
hold a partner within the link distance.  Each shard splits further in the same way
until few residents are left, which are compared exactly.  So no pair is missed, and
copies cost nothing because only distinct fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formfold.operators.graph import connected_components
from formfold.session import Stored, ship_package
from formfold.sources.tables import read_table

#: Distinct fingerprints that build the tree over shards; an upper bound.
TREE_SAMPLE = 65_536
#: Residents that a shard aims for, and below which they are compared directly.
SHARD_SIZE = 4_096
_HASHES_AT_ONCE = 65_536


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text, unsigned; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle_words)),
                                      strict=False))
    hashes = map(xxh64_intdigest, shingles, repeat(42))
    set_bits, total = np.zeros(64, dtype=np.int64), 0
    while len(part := np.fromiter(islice(hashes, _HASHES_AT_ONCE), dtype=np.uint64)):
        bits = np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.uint32)
        total += len(part)
    return int.from_bytes(np.packbits(2 * set_bits > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp`` for every row of ``docs``; ``fp`` holds the 64 bits as a long."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_buffer().to_pybytes(), shingle_words)
                            for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps.view(np.int64))],
                                             names=["doc_id", "fp"])

    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fp long")


# --- vantage-point trees ------------------------------------------------------

def _split(points: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and the median distance to it, or None where no point tried
    separates the others."""
    for at in np.linspace(0, len(points) - 1, 8).astype(int):
        far = np.bitwise_count(points ^ points[at])
        # The cut that leaves the larger side smallest.
        below = np.cumsum(np.bincount(far, minlength=65))
        cut = int(np.argmin(np.maximum(below, len(points) - below)))
        if max(below[cut], len(points) - below[cut]) <= 0.9 * len(points):
            return points[at], cut
    return None


def _sides(vantage: np.uint64, cut: int, bits: int, residents: np.ndarray, visitors: np.ndarray):
    """Residents and visitors of the near and of the far side of a node.

    A near resident also visits the far side when a partner could live there; the
    other direction would find the same pairs again.
    """
    r, v = np.bitwise_count(residents ^ vantage), np.bitwise_count(visitors ^ vantage)
    near = residents[r <= cut], visitors[v <= cut + bits]
    far = residents[r > cut], np.concatenate([visitors[v + bits > cut],
                                              residents[(r <= cut) & (r + bits > cut)]])
    return near, far


def build_tree(sample: np.ndarray, leaves: int):
    """Nested ``(vantage, cut, near, far)`` tuples with about ``leaves`` leaves (None)."""
    if leaves < 2 or len(sample) < 16 or not (found := _split(sample)):
        return None
    vantage, cut = found
    near = np.bitwise_count(sample ^ vantage) <= cut
    return (int(vantage), cut, build_tree(sample[near], leaves // 2),
            build_tree(sample[~near], leaves - leaves // 2))


def route(tree, bits: int, residents: np.ndarray, visitors: np.ndarray, path: int = 1):
    """Yield ``(shard, residents, visitors)`` for every leaf that some point reaches."""
    if not len(residents) and not len(visitors):
        return
    if tree is None:
        yield path, residents, visitors
        return
    near, far = _sides(np.uint64(tree[0]), tree[1], bits, residents, visitors)
    yield from route(tree[2], bits, *near, path=2 * path)
    yield from route(tree[3], bits, *far, path=2 * path + 1)


def linked_points(residents: np.ndarray, visitors: np.ndarray, bits: int):
    """Yield arrays ``(a, b)`` of links that connect all points within ``bits`` of each
    other: residents among themselves and visitors with residents."""
    if not len(residents):
        return
    if len(residents) > SHARD_SIZE and (found := _split(residents)):
        near, far = _sides(*found, bits, residents, visitors)
        yield from linked_points(*near, bits)
        yield from linked_points(*far, bits)
        return
    for own in range(0, len(residents), 1024):
        block = residents[own:own + 1024]
        for others in (residents[own:], visitors):
            for at in range(0, len(others), 4096):
                other = others[at:at + 4096]
                i, j = np.nonzero(np.bitwise_count(block[:, None] ^ other[None, :]) <= bits)
                if len(i):
                    yield _star_links(block[i], other[j])


def _star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one star per group: as many links as points, not as pairs."""
    points, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j, label = ends[:len(a)], ends[len(a):], np.arange(len(points))
    while True:
        least, new = np.minimum(label[i], label[j]), label.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == label).all():
            linked = label != np.arange(len(points))
            return points[linked], points[label[linked]]
        label = new


def near_links(points: DataFrame, bits: int = 2) -> DataFrame:
    """``src, dst``: links that connect all distinct values of the long column ``fp``
    that differ in at most ``bits`` bits.

    The links span every group without listing all of its pairs.
    """
    ship_package(points.sparkSession)
    count = points.count()
    sample = points.orderBy(F.xxhash64("fp"), "fp").limit(TREE_SAMPLE if count > SHARD_SIZE else 0)
    tree = build_tree(np.array([r.fp for r in sample.collect()], dtype=np.int64).view(np.uint64),
                      min(TREE_SAMPLE // 16, -(-count // SHARD_SIZE)))

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, dtype=np.uint64)
        for batch in batches:
            own = batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)
            for shard, residents, visitors in route(tree, bits, own, none):
                both = np.concatenate([residents, visitors]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(both), shard)), pa.array(both),
                     pa.array(np.arange(len(both)) < len(residents))], names=["shard", "fp", "lives"])

    def linked(shard: pd.DataFrame) -> pd.DataFrame:
        fps, lives = shard["fp"].to_numpy().view(np.uint64), shard["lives"].to_numpy()
        found = list(linked_points(fps[lives], fps[~lives], bits))
        if not found:
            return pd.DataFrame({"src": [], "dst": []}, dtype=np.int64)
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        a, b = _star_links(a, b)
        return pd.DataFrame({"src": a.view(np.int64), "dst": b.view(np.int64)})

    return (points.mapInArrow(to_shards, "shard long, fp long, lives boolean")
            .groupBy("shard").applyInPandas(linked, "src long, dst long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, bits: int = 2) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints at most ``bits`` bits apart, the document's own included.  A null or
    wordless text has fingerprint 0 and is linked like any other.  Repeated rows get
    the same answer each; an empty table gives an empty result; other columns of
    ``docs`` are not read.
    """
    store = Stored(docs.sparkSession, "simhash")
    prints = store(fingerprints(docs, id_col, text_col, shingle_words))
    points = store(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(near_links(points.select("fp"), bits))
    grouped = points.join(groups, points["fp"] == groups["node"], "left") \
        .select("fp", "first_id", F.coalesce("component", "fp").alias("grp"))
    least = grouped.groupBy("grp").agg(F.min("first_id").alias("component_id"))
    ids = grouped.join(least, "grp").select("fp", "component_id")
    return prints.join(ids, "fp").select("doc_id", "fp", "component_id")


def hex64(bits: Column) -> Column:
    """A long's 64 bits as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents")) \
        .select("doc_id", hex64(F.col("fp")).alias("fingerprint"), "component_id")
