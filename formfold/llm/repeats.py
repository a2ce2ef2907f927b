"""Remove passages that an earlier document already has, by suffix arrays.

Every byte covered by a 50-byte string that also starts in a document with a smaller id is
removed.  Suffix arrays find such strings exactly, but one array over a corpus does not fit
anywhere, so strings are dealt to shards in a way that brings equal ones together:

* Each 50-byte window has a key, the least hash among its 16-byte substrings.  Equal windows
  have equal keys, and neighbouring windows mostly share one, so a run of windows with the
  same key travels as one short string.
* A first exchange sends only the keys, once per block of documents, and tells which occur in
  several documents.  Runs with other keys cannot repeat and stay where they are.
* A second exchange sends the remaining runs, equal ones once per block, to the shard of their
  key.  There :mod:`formfold.llm.suffixes` builds the shard's suffix array and finds for each
  window the least document that has it.
* The answers return to the blocks, where the covered bytes are cut out.

A passage that a third of all documents share is thus sent once per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formfold.llm.blocks import pack, unpack
from formfold.llm.suffixes import first_owner
from formfold.session import Stored
from formfold.sources.tables import read_table

#: Text whose keys go to one shard, and bytes that are sorted in one suffix array.
SHARD_BYTES, ARRAY_BYTES = 24 << 20, 1 << 20
_SEED = 16  # bytes of a hashed substring
_PIECE, _RUNS = 1 << 18, 1 << 16  # bytes and runs that are looked at together
#: Keys keep 48 bits, to move less; keys that agree by chance only cause some needless work.
_KEY_BITS = np.uint64(0xFFFFFFFFFFFF0000)
_NO_ID = np.iinfo(np.int64).max
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xBF58476D1CE4E5B9))


def _words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes at every position as an integer."""
    return np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _C
    return x ^ x >> np.uint64(29)


@dataclass(frozen=True)
class Runs:
    """Runs of windows with one key: first window, number of windows, document and key."""

    start: np.ndarray
    count: np.ndarray
    doc: np.ndarray
    key: np.ndarray

    def __getitem__(self, which: np.ndarray) -> Runs:
        return Runs(self.start[which], self.count[which], self.doc[which], self.key[which])


def window_runs(data: np.ndarray, ends: np.ndarray, window: int,
                wanted: Callable[[Runs], np.ndarray] | None = None) -> Runs:
    """The runs of the texts that end at ``ends`` in ``data``, or those that ``wanted`` marks.

    A run has at most as many windows as one substring can be part of.  ``wanted`` sees the runs
    of one piece of the data at a time, and no others are held.
    """
    most = window - _SEED + 1
    none = np.empty(0, dtype=np.int64)
    found = [Runs(none, none, none, none.view(np.uint64))]
    for at in range(0, int(ends[-1]) if len(ends) else 0, _PIECE):
        size = min(_PIECE, int(ends[-1]) - at)
        piece = data[at:at + size + window + 7]
        eight = _words_at(np.append(piece, np.zeros(size + window + 7 - len(piece), dtype=np.uint8))).copy()
        least = _mix(eight[:-8] * _A + eight[8:] * _B)
        reach = 1
        while reach < most:  # the least of 1, 2, 4, ... and at last ``most`` neighbours
            step = min(reach, most - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        least = least[:size]
        near = ends[np.searchsorted(ends, at, "right"):np.searchsorted(ends, at + size + window)]
        outside = (near[:, None] - np.arange(1, window) - at).ravel()
        valid = np.ones(size, dtype=bool)
        valid[outside[(outside >= 0) & (outside < size)]] = False
        new = np.concatenate([[True], (least[1:] != least[:-1]) | ~valid[:-1]])
        place = np.arange(size)
        since = place - np.maximum.accumulate(np.where(new, place, 0))
        first = np.flatnonzero((new | (since % most == 0)) & valid)
        stop = np.flatnonzero(np.append(new | (since % most == 0) | ~valid, True))
        start = first + at
        runs = Runs(start, stop[np.searchsorted(stop, first, "right")] - first,
                    np.searchsorted(ends, start, "right"), _mix(least[first]) & _KEY_BITS)
        found.append(runs[wanted(runs)] if wanted else runs)
    return Runs(*(np.concatenate([getattr(r, f.name) for r in found]) for f in fields(Runs)))


def run_digests(data: np.ndarray, runs: Runs, window: int) -> np.ndarray:
    """A hash of the bytes that each run spans, and of no others."""
    digests = runs.count.astype(np.uint64)
    words = _words_at(data) if len(digests) else digests
    for low in range(0, len(digests), _RUNS):
        start, digest = runs.start[low:low + _RUNS], digests[low:low + _RUNS]
        last = start + runs.count[low:low + _RUNS] + window - 1
        for k in range(0, window - 7, 8):  # from both ends, which together reach every byte
            digest = _mix(digest * _A + words[start + k])
            digest = _mix(digest * _B + words[last - 8 - k])
        digests[low:low + _RUNS] = digest
    return digests


def _place(values: np.ndarray, ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in the sorted array ``ranked``, and whether it does."""
    if not len(ranked):
        return np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(ranked, values), len(ranked) - 1)
    return at, ranked[at] == values


def _bytes(*arrays: np.ndarray) -> list[pa.Array]:
    return [pa.array([a.tobytes()], pa.binary()) for a in arrays]


def _joined(column: pa.ChunkedArray, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


def _pack_keys(keys: np.ndarray) -> np.ndarray:
    """Keys without their two low bytes, which are zero."""
    return keys.view(np.uint8).reshape(-1, 8)[:, 2:]


def _joined_keys(column: pa.ChunkedArray) -> np.ndarray:
    packed = _joined(column, np.uint8).reshape(-1, 6)
    out = np.zeros((len(packed), 8), dtype=np.uint8)
    out[:, 2:] = packed
    return out.view(np.uint64).ravel()


def _groups(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Equal neighbours of a sorted array."""
    cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield int(values[a]), slice(a, b)


def _read(block: pa.Table | pa.RecordBatch, row: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.array([_NO_ID if i is None else i for i in block["ids"][row].as_py()], dtype=np.int64)
    return unpack(block["data"][row]), np.array(block["ends"][row].as_py(), dtype=np.int64), ids


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 50, with_text: bool = False,
                   carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs``, and
    the remaining text as ``kept_text`` if asked for.  ``rest`` holds the columns that
    ``carry`` names, so that a document's other columns need no join.

    Strings are compared as UTF-8 bytes of the input, so removals do not depend on each
    other, and a cut can fall inside a character, whose other bytes ``kept_text`` leaves out.  A null text is empty.  Rows that repeat
    an id do not remove each other's text; a null id counts as larger than all others.
    """
    if window < 2 * _SEED or window > 64:
        raise ValueError("window must be from 32 to 64 bytes")
    store = Stored(docs.sparkSession, "repeats")
    blocks = store(pack(docs, id_col, text_col, carry=carry))
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    shard_bits = np.uint64(max(1, (total // SHARD_BYTES).bit_length()))
    spread = blocks.sparkSession.sparkContext.defaultParallelism
    shards = max(2 ** int(shard_bits), spread)

    def shard_of(key: np.ndarray) -> np.ndarray:
        return (key >> (np.uint64(64) - shard_bits)).astype(np.int64)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data, ends, ids = _read(batch, row)
                runs = window_runs(data, ends, window)
                order = np.argsort(runs.key, kind="stable")
                key, owner = runs.key[order], ids[runs.doc[order]]
                new = np.append(True, key[1:] != key[:-1])[:len(key)]
                differs = np.append(False, (key[1:] == key[:-1]) & (owner[1:] != owner[:-1]))[:len(key)]
                several = np.logical_or.reduceat(differs, np.flatnonzero(new)) if len(key) else differs
                key = key[new]
                for shard, part in _groups(shard_of(key)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([shard]), batch.column("block")[row:row + 1],
                         *_bytes(_pack_keys(key[part]), several[part])], names=["shard", "block", "keys", "several"])

    def shared(rows: pa.Table) -> pa.Table:
        key, several = _joined_keys(rows["keys"]), _joined(rows["several"], bool)
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        begin = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        size = np.diff(np.append(begin, len(ranked)))
        hit = np.empty(len(key), dtype=bool)
        hit[order] = np.repeat((size > 1) | np.logical_or.reduceat(several[order], begin), size)
        ends = np.cumsum([len(k) // 6 for k in rows["keys"].to_pylist()])
        found = [_pack_keys(key[a:b][hit[a:b]]).tobytes() for a, b in zip(np.append(0, ends), ends, strict=False)]
        return pa.table({"block": rows["block"], "keys": pa.array(found, pa.binary())})

    def candidates(block: pa.Table, found: pa.Table) -> pa.Table:
        import zstandard

        squeeze, out = zstandard.ZstdCompressor(level=3).compress, []
        if block.num_rows and found.num_rows:
            data, ends, ids = _read(block)
            known = np.sort(_joined_keys(found["keys"]))
            runs = window_runs(data, ends, window, lambda some: _place(some.key, known)[1])
            # Equal runs travel once, with the least document of this block that has them.
            digest = run_digests(data, runs, window)
            order = np.lexsort((ids[runs.doc], digest, runs.key))
            digest = digest[order]
            new = np.append(True, digest[1:] != digest[:-1])[:len(order)]
            pick, digest = order[new], digest[new]
            for shard, part in _groups(shard_of(runs.key[pick])):
                own = pick[part]
                length = runs.count[own] + window - 1
                offset = np.repeat(runs.start[own] - np.append(0, np.cumsum(length)[:-1]), length)
                text = data[offset + np.arange(len(offset))]
                out.append((shard, block["block"][0].as_py(), digest[part].tobytes(),
                            _pack_keys(runs.key[own]).tobytes(), ids[runs.doc[own]].tobytes(),
                            length.astype(np.uint8).tobytes(), squeeze(text.tobytes())))
        names = ["shard", "block", "digests", "keys", "owners", "lengths", "strings"]
        types = [pa.int64(), pa.int64()] + [pa.binary()] * 5
        return pa.table([pa.array([r[k] for r in out], t) for k, t in enumerate(types)], names=names)

    def firsts(rows: pa.Table) -> pa.Table:
        import zstandard

        squeeze = zstandard.ZstdCompressor(level=3).compress
        digest, key = _joined(rows["digests"], np.uint64), _joined_keys(rows["keys"])
        owner, length = _joined(rows["owners"], np.int64), _joined(rows["lengths"], np.uint8).astype(np.int64)
        begin = np.append(0, np.cumsum(length))
        data, filled = np.empty(begin[-1], dtype=np.uint8), 0
        for strings in map(unpack, rows["strings"]):
            data[filled:filled + len(strings)] = strings
            filled += len(strings)
        order = np.lexsort((owner, digest, key))
        new = np.append(True, digest[order][1:] != digest[order][:-1])
        chosen = order[new]  # one of each string, with its least owner
        which = np.empty(len(order), dtype=np.int64)
        which[order] = np.cumsum(new) - 1
        # Suffix arrays over as many strings as fit; strings of one key stay together.
        sizes, ranked = length[chosen], key[chosen]
        key_start = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        per_key = np.add.reduceat(sizes, key_start)
        batch = np.repeat((np.cumsum(per_key) - per_key) // ARRAY_BYTES,
                          np.diff(np.append(key_start, len(ranked))))
        windows = sizes - window + 1
        at = np.cumsum(windows) - windows
        found = np.empty(windows.sum(), dtype=np.int64)
        for _, part in _groups(batch):
            own = chosen[part]
            offset = np.repeat(begin[own] - np.append(0, np.cumsum(length[own])[:-1]), length[own])
            text = data[offset + np.arange(len(offset))]
            found[at[part.start]:at[part.stop - 1] + windows[part.stop - 1]] = \
                first_owner(text.tobytes(), length[own], owner[own], window)
        out, done = [], 0
        for sent in rows["lengths"].to_pylist():
            own = which[done:done + len(sent)]
            done += len(sent)
            offset = np.repeat(at[own] - np.append(0, np.cumsum(windows[own])[:-1]), windows[own])
            out.append(squeeze(found[offset + np.arange(len(offset))].tobytes()))
        return pa.table({"block": rows["block"], "digests": rows["digests"],
                         "lengths": rows["lengths"], "firsts": pa.array(out, pa.binary())})

    def repeated(data: np.ndarray, ends: np.ndarray, ids: np.ndarray, answers: pa.Table) -> np.ndarray:
        """Where windows start that an earlier document has."""
        hit = np.zeros(len(data) + 1, dtype=bool)
        if answers.num_rows:
            digest = _joined(answers["digests"], np.uint64)
            windows = _joined(answers["lengths"], np.uint8).astype(np.int64) - window + 1
            at, order = np.cumsum(windows) - windows, np.argsort(digest)
            digest = digest[order]
            runs = window_runs(data, ends, window,
                               lambda some: _place(run_digests(data, some, window), digest)[1])
            own = order[_place(run_digests(data, runs, window), digest)[0]]
            # One answer is unpacked at a time: together they take eight bytes for each byte of text.
            last = np.cumsum([len(sent) for sent in answers["lengths"].to_pylist()])
            answer = np.searchsorted(last, own, "right")
            every = np.argsort(answer, kind="stable")
            for number, part in _groups(answer[every]):
                first = unpack(answers["firsts"][number]).view(np.int64)
                begin = at[last[number - 1]] if number else 0
                for low in range(part.start, part.stop, _RUNS):
                    known = every[low:min(low + _RUNS, part.stop)]
                    count, found = runs.count[known], at[own[known]] - begin
                    inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    earlier = first[np.repeat(found, count) + inner] < np.repeat(ids[runs.doc[known]], count)
                    hit[(np.repeat(runs.start[known], count) + inner)[earlier]] = True
        return hit

    def cut(block: pa.Table, answers: pa.Table) -> pa.Table:
        data, ends, ids = _read(block)
        hit = repeated(data, ends, ids, answers)
        out = {"doc_id": [], "n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": [],
               "kept_text": []}
        for id_, begin, end in zip(ids.tolist(), np.append(0, ends), ends, strict=False):
            gone = _covered(hit[begin:end], window)
            kept = data[begin:end][~gone].tobytes()
            out["doc_id"].append(None if id_ == _NO_ID else id_)
            out["n_bytes"].append(end - begin)
            out["n_removed"].append(end - begin - len(kept))
            out["n_spans"].append(np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum()))
            out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            out["kept_text"].append(kept.decode(errors="ignore") if with_text else None)
        types = [pa.int64()] * 4 + [pa.string(), pa.string()]
        made = [pa.array(v, t) for v, t in zip(out.values(), types, strict=True)]
        return pa.table([*made, block["rest"].combine_chunks().flatten()], names=[*out, "rest"])

    def by_shard(rows: DataFrame):
        return rows.repartition(shards, "shard").groupBy("shard")

    marks = by_shard(blocks.mapInArrow(keys, "shard long, block long, keys binary, several binary")) \
        .applyInArrow(shared, "block long, keys binary").where(F.length("keys") > 0)
    sent = blocks.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(
        candidates, "shard long, block long, digests binary, keys binary, owners binary, "
                    "lengths binary, strings binary")
    answers = by_shard(sent).applyInArrow(
        firsts, "block long, digests binary, lengths binary, firsts binary")
    schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, "
                                "kept_sha256 string, kept_text string") \
        .add("rest", blocks.schema["rest"].dataType.elementType)
    done = blocks.groupBy("block").cogroup(answers.groupBy("block")) \
        .applyInArrow(cut, schema)
    return done.drop(*(["kept_text"] if not with_text else []), *(["rest"] if not carry else []))


def _covered(hit: np.ndarray, window: int) -> np.ndarray:
    """Positions that lie in a window whose start is marked."""
    out = np.zeros(len(hit), dtype=bool)
    for at in range(0, len(hit), _PIECE):
        low = max(0, at - window + 1)
        seen = np.cumsum(hit[low:at + _PIECE], dtype=np.int32)
        seen = np.concatenate([np.zeros(window, dtype=np.int32), seen])
        out[at:at + _PIECE] = (seen[window:] > seen[:-window])[at - low:]
    return out


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages of earlier documents."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))
