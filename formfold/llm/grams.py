"""Hashed byte n-grams of texts and linear scores over them, vectorised per Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time, whatever the length of a document.
_PIECE = 1 << 19


def fold_table(shape: bool) -> np.ndarray:
    """What each byte is read as.

    Plain: letters in lower case, all else that is ASCII as a space.  Shape: a letter
    only tells its case and a digit that it is one, while punctuation stays.
    """
    def read(b: int) -> int:
        upper, lower, digit = 65 <= b <= 90, 97 <= b <= 122, 48 <= b <= 57
        if shape:
            return 65 if upper else 97 if lower or b >= 128 else 48 if digit else b
        return b + 32 if upper else b if lower or b >= 128 else 32
    return np.array([read(b) for b in range(256)], dtype=np.uint8)


def buckets(data: np.ndarray, n: int, size: int) -> np.ndarray:
    """The bucket of the n-gram at each position; the last ``n - 1`` have none."""
    code = np.zeros(len(data) - n + 1, dtype=np.uint32)
    for k in range(n):
        code = code * np.uint32(0x01000193) ^ data[k:len(data) - n + 1 + k]
    code = (code ^ code >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    return code >> np.uint32(32 - size.bit_length() + 1)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column in one array, and where each value begins and ends."""
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, dtype=kind)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    return data[ends[0]:ends[-1]], (ends - ends[0]).astype(np.int64)


def _pieces(total: int, overlap: int) -> Iterator[tuple[int, int, int]]:
    for at in range(0, total, _PIECE):
        yield at, min(at + _PIECE, total), min(at + _PIECE + overlap, total)


def linear_sums(data: np.ndarray, ends: np.ndarray, read: np.ndarray, lengths: tuple[int, ...],
                weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text the sum of its n-grams' weights, and their number.

    ``weights`` has a row per bucket and a column per score.  No n-gram spans two texts.
    """
    texts, size = len(ends) - 1, len(weights)
    sums, counts = np.zeros((texts, weights.shape[1])), np.zeros(texts)
    for n in lengths:
        counts += np.maximum(np.diff(ends) - n + 1, 0)
    for start, stop, more in _pieces(len(data), max(lengths) - 1):
        part = read[data[start:more]]
        first, last = np.searchsorted(ends, start, "right") - 1, np.searchsorted(ends, stop, "left")
        owners = np.arange(first, last)
        owners = owners[ends[owners + 1] > ends[owners]]
        begins = np.maximum(ends[owners] - start, 0)
        for n in lengths:
            if len(part) < n:
                continue
            value = weights[buckets(part, n, size)][:stop - start]
            for k in range(1, n):  # n-grams that would run into the next text
                cut = ends[first + 1:last + 2] - k - start
                value[cut[(cut >= 0) & (cut < len(value))]] = 0
            at = begins < len(value)
            if at.any():
                sums[owners[at]] += np.add.reduceat(value, begins[at], axis=0)
    return sums, counts


def features(text: np.ndarray, read: np.ndarray, lengths: tuple[int, ...], size: int) -> np.ndarray:
    """The share of a text's n-grams that falls into each bucket."""
    found, total = np.zeros(size), 0
    for start, stop, more in _pieces(len(text), max(lengths) - 1):
        part = read[text[start:more]]
        for n in lengths:
            if len(part) >= n:
                own = buckets(part, n, size)[:stop - start]
                found += np.bincount(own, minlength=size)
                total += len(own)
    return (found / max(total, 1)).astype(np.float32)
