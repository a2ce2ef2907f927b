import random
import tracemalloc

import numpy as np
import pytest

from formfold.llm import suffixes


def made_up(rng, alphabet, count, shortest, longest):
    return [bytes(rng.choice(alphabet) for _ in range(rng.randint(shortest, longest)))
            for _ in range(count)]


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"abc\x00\xff", bytes(range(256))])
def test_array_is_sorted(alphabet):
    strings = made_up(random.Random(5), alphabet, 60, 1, 40)
    lengths = np.array([len(s) for s in strings])
    text, _ = suffixes.joined(b"".join(strings), lengths)
    order = suffixes.suffix_array(text, int(lengths.max()) + 1)
    assert sorted(order.tolist()) == list(range(len(text)))
    cut = int(lengths.max()) + 1
    keys = [text[i:i + cut].tolist() for i in order]
    assert keys == sorted(keys)


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"abcdefgh"])
@pytest.mark.parametrize("seed", range(4))
def test_first_owner_matches_a_dictionary(alphabet, seed):
    rng, window = random.Random(seed), 6
    strings = made_up(rng, alphabet, 50, window, 20)
    strings += [s[2:] + b"a" for s in strings[:20]]
    owners = [rng.randrange(1000) for _ in strings]
    least = {}
    cut = [[s[i:i + window] for i in range(len(s) - window + 1)] for s in strings]
    for owner, parts in zip(owners, cut, strict=True):
        for part in parts:
            least[part] = min(owner, least.get(part, owner))
    got = suffixes.first_owner(b"".join(strings), np.array([len(s) for s in strings]),
                               np.array(owners), window)
    assert got.tolist() == [least[part] for parts in cut for part in parts]


def test_memory_stays_small():
    """Made-up strings: sorting takes a bounded number of bytes for each byte of text."""
    rng = np.random.default_rng(3)
    lengths = np.full(4000, 70)
    strings = rng.integers(97, 101, lengths.sum(), dtype=np.uint8).tobytes()
    tracemalloc.start()
    suffixes.first_owner(strings, lengths, np.arange(len(lengths)), 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 65 * len(strings)
