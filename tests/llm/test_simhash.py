import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from formfold.llm import simhash

SCHEMA = "doc_id long, text string, fp string, node string"


def plain_fingerprint(text):
    """The definition, one bit at a time."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxh64_intdigest(b" ".join(words[i:i + 3]), 42)
              for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable, by comparing all pairs."""
    label = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 2 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    base = [f"word{rng.randrange(400)}" for _ in range(900)]
    texts = [None, "", " \n\t", "One", "one", "two words", "TWO words", "É é a", "x " * 5000]
    for _ in range(40):  # near copies of one long text: chains of close fingerprints
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "edit"
        texts.append(" ".join(words))
    texts += [" ".join(rng.sample(base, 30)) for _ in range(20)]
    rows = [(i + 7, t, "clash", "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[:2], SCHEMA)
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(df).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t, *_ in rows]
    assert {i: r.fp % 2**64 for i, r in got.items()} == dict(prints)
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints)
    assert got[7].component_id == got[8].component_id == got[9].component_id == 7


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b c d", "", ""), (1, "a b c d", "", ""), (None, "a b c d", "", "")]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.component_id for r in got] == [1, 1, 1]
    assert simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("bits", [0, 2, 5])
def test_tree_misses_no_link(bits, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 32)
    rng = np.random.default_rng(bits)
    centres = rng.integers(0, 2**63, 60, dtype=np.uint64)
    points = {int(c) for c in centres}
    for c in centres[:30]:
        for _ in range(40):
            flips = rng.choice(64, rng.integers(1, 5), replace=False)
            points.add(int(c) ^ sum(1 << int(f) for f in flips))
    points = np.array(sorted(points), dtype=np.uint64)
    tree = simhash.build_tree(points[::3], 16)
    links = []
    for _, residents, visitors in simhash.route(tree, bits, points, points[:0]):
        for a, b in simhash.linked_points(residents, visitors, bits):
            links += zip(a.tolist(), b.tolist(), strict=True)

    def groups(pairs):
        root = {int(p): int(p) for p in points}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in pairs:
            root[max(find(a), find(b))] = min(find(a), find(b))
        return {p: find(p) for p in root}
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= bits
    wanted = groups([(int(points[i]), int(points[j])) for i, j in np.argwhere(near)])
    assert groups(links) == wanted
