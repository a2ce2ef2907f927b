"""Suffix arrays of many short strings by induced sorting, vectorised.

1. Each suffix is classified: smaller (S) or larger (L) than the one after it.
2. Substrings between leftmost S suffixes are sorted and named; names are ranked
   recursively, doubling the length that a name stands for.
3. The order of all other suffixes is induced from these in two linear passes over the
   character buckets.
4. Equal windows are then neighbours, which one comparison for each window tells.

Positions take 32 bits wherever the text allows it, which halves the memory to move.
"""

from __future__ import annotations

import numpy as np

#: The text ends with END; every string ends with SEPARATOR; bytes follow above them.
END, SEPARATOR, SHIFT = 0, 1, 2


def _positions(text: np.ndarray) -> type:
    """The smallest integers that hold every position in ``text``."""
    return np.int32 if len(text) < 2 ** 31 - 1 else np.int64


def joined(strings: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all strings with their separators, and where each string starts."""
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    text = np.full(starts[-1] + 1, SEPARATOR, dtype=np.uint16)
    inside = np.ones(len(text), dtype=bool)
    inside[starts[1:] - 1] = inside[-1] = False
    text[inside] = np.frombuffer(strings, dtype=np.uint8).astype(np.uint16) + SHIFT
    text[-1] = END
    return text, starts[:-1]


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """True for S suffixes: the next differing symbol is larger."""
    kind = _positions(text)
    at = np.where(text[1:] != text[:-1], np.arange(len(text) - 1, dtype=kind), kind(len(text) - 1))
    following = np.minimum.accumulate(at[::-1])[::-1]
    return np.append(np.append(text[1:] > text[:-1], False)[following], True)


def _deal(lists: list[list], text: np.ndarray, found: np.ndarray) -> None:
    """Append suffixes to the buckets of their first symbols, keeping their order."""
    symbols = text[found]
    order = np.argsort(symbols, kind="stable")
    symbols, found = symbols[order], found[order]
    ends = [*(np.flatnonzero(symbols[1:] != symbols[:-1]) + 1).tolist(), len(found)]
    begin = 0
    for end in ends if len(found) else ():
        lists[symbols[begin]].append(found[begin:end])
        begin = end


def induce(text: np.ndarray, is_s: np.ndarray, sorted_s: np.ndarray) -> np.ndarray:
    """All suffixes in order, given leftmost S suffixes in order.

    Suffix i - 1 with the larger first symbol follows the place of suffix i, so each bucket
    settles the order of the ones before its members.
    """
    size = int(text.max()) + 1
    none = np.empty(0, dtype=sorted_s.dtype)

    def spread(order: range, wanted: bool, seeds: list[list], other: list[np.ndarray] | None):
        lists: list[list] = [[] for _ in range(size)]
        out = [none] * size
        for c in order:
            done = []
            while lists[c]:  # members of a bucket can bring in more of the same bucket
                part, lists[c] = np.concatenate(lists[c]), []
                done.append(part)
                before = part[part > 0] - 1
                before = before[is_s[before] == wanted]
                _deal(lists, text, before)
            out[c] = np.concatenate(done) if done else none
            rest = np.concatenate(seeds[c]) if other is None and seeds[c] else \
                other[c] if other is not None else none
            before = rest[rest > 0] - 1
            _deal(lists, text, before[is_s[before] == wanted])
        return out

    seeds: list[list] = [[] for _ in range(size)]
    _deal(seeds, text, sorted_s)
    larger = spread(range(size), False, seeds, None)
    smaller = spread(range(size - 1, -1, -1), True, seeds, [part[::-1] for part in larger])
    # The end suffix precedes all; nothing induces it.
    smaller[END] = np.array([len(text) - 1], dtype=sorted_s.dtype)
    return np.concatenate([x for c in range(size) for x in (larger[c], smaller[c][::-1])])


def _equal_neighbours(text: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """For substrings in order, whether each equals the one before it."""
    same = np.concatenate([[False], length[1:] == length[:-1]])
    active, offset = np.flatnonzero(same), 0
    while len(active):
        equal = text[begin[active] + offset] == text[begin[active - 1] + offset]
        same[active[~equal]] = False
        offset += 1
        active = active[equal]
        active = active[length[active] > offset]
    return same


def rank_names(ranks: np.ndarray, reach: int, length: int = 1) -> np.ndarray:
    """Rank the sequences of ``reach`` names that start at each place.

    A rank stands for ``length`` names; pairs of ranks are renamed to stand for twice as
    many, until all differ or are long enough.
    """
    if length >= reach or ranks.max(initial=0) + 1 == len(ranks):
        return ranks
    after = np.zeros_like(ranks)
    after[:-length] = ranks[length:]
    pairs = ranks.astype(np.uint64) << np.uint64(32) | after.astype(np.uint64)
    order = np.argsort(pairs)
    pairs = pairs[order]
    renamed = np.empty_like(ranks)
    renamed[order] = np.concatenate([[0], np.cumsum(pairs[1:] != pairs[:-1])])
    return rank_names(renamed, reach, 2 * length)


def suffix_array(text: np.ndarray, longest: int) -> np.ndarray:
    """Suffixes of ``text`` in order; ties beyond ``longest`` symbols may stand in any order."""
    is_s = smaller_than_next(text)
    leftmost = np.flatnonzero(is_s & ~np.concatenate([[True], is_s[:-1]])).astype(_positions(text))
    rough = induce(text, is_s, leftmost)
    place = np.full(len(text), -1, dtype=leftmost.dtype)
    place[leftmost] = np.arange(len(leftmost), dtype=leftmost.dtype)
    order = place[rough]
    order = order[order >= 0]
    length = np.append(np.diff(leftmost) + 1, 1)
    same = _equal_neighbours(text, leftmost[order], length[order])
    names = np.empty(len(leftmost), dtype=np.int64)
    names[order] = np.cumsum(~same) - 1
    ranks = rank_names(names, longest // 2 + 2)
    return induce(text, is_s, leftmost[np.argsort(ranks, kind="stable")])


def first_owner(strings: bytes, lengths: np.ndarray, owners: np.ndarray, window: int) -> np.ndarray:
    """For each window of each string, in order, the least owner of a string that has it."""
    text, starts = joined(strings, lengths)
    order = suffix_array(text, window)
    counts = np.maximum(lengths - window + 1, 0)
    string = np.repeat(np.arange(len(lengths), dtype=order.dtype), counts)
    number = np.full(len(text), -1, dtype=order.dtype)  # of the window that starts at a position
    begin = np.cumsum(counts) - counts
    number[np.arange(len(string)) + np.repeat(starts - begin, counts)] = np.arange(len(string), dtype=order.dtype)
    order = number[order]
    order = order[order >= 0]
    if not len(order):
        return np.empty(0, dtype=np.int64)
    own = string[order]
    at = order + (starts - np.arange(len(lengths)) - begin)[own]  # in ``strings``, without separators
    cut = np.ndarray((len(strings) - window + 1,), dtype=f"V{window}", buffer=strings, strides=(1,))[at]
    group = np.flatnonzero(np.append(True, cut[1:] != cut[:-1]))
    least = np.minimum.reduceat(owners[own], group)
    out = np.empty(len(order), dtype=np.int64)
    out[order] = np.repeat(least, np.diff(np.append(group, len(order))))
    return out
