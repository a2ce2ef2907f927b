"""Neighbour search, ranked search and hard negatives against brute force on small rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from formfold.llm import negatives, neighbours, ranking

VECTORS = "vec_id long, embedding array<float>, label int, id string, v int, part int, block int, score double"


def _vector_rows(vectors, labels=None, first=0):
    """Rows with columns whose names the operators use themselves."""
    return [(first + i, v, labels[i] if labels is not None else i % 3, "x", 7, 1, 1, 0.5)
            for i, v in enumerate(vectors)]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    middles = rng.standard_normal((6, 20))
    near = middles[rng.integers(0, 6, 600)] + 0.3 * rng.standard_normal((600, 20))
    near[100:160] = near[7]  # one group of copies
    return near.astype(np.float32)


def _plain_nearest(vectors, query, k):
    far = np.zeros(len(vectors))
    for i in range(vectors.shape[1]):
        far += (vectors[:, i].astype(float) - float(vectors[query, i])) ** 2
    far = np.sqrt(far)
    order = [i for i in np.lexsort((np.arange(len(vectors)), far)) if i != query][:k]
    return [(int(i), far[i]) for i in order]


def test_neighbours_reach_the_wanted_recall_with_exact_scores(spark, vectors):
    rows = spark.createDataFrame(_vector_rows(vectors.tolist()), VECTORS)
    found = {}
    for r in neighbours.nearest(rows, rows.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(found) == list(range(0, 600, 20))
    hits = 0
    for query, got in found.items():
        got.sort()
        assert [n for n, _, _ in got] == list(range(1, 11))
        want = dict(_plain_nearest(vectors, query, 10))
        hits += sum(want.get(i) == score for _, i, score in got)
    assert hits >= 0.95 * 300
    # Copies of a query are its neighbours, smallest ids first, without the query itself.
    assert [i for _, i, _ in found[120]] == [7, *range(100, 109)]


def test_adaptive_scan_keeps_the_nearest():
    rng = np.random.default_rng(5)
    rows, query = rng.standard_normal((20_000, 64)), rng.standard_normal(64)
    found = neighbours.adaptive_scan(neighbours.column_blocks(rows), [query[i:i + 16] for i in range(0, 64, 16)], 10)
    nearest = np.argsort(((rows - query) ** 2).sum(1))[:10]
    assert len(np.intersect1d(found, nearest)) >= 9
    assert len(found) < 100


def test_neighbours_of_odd_rows(spark):
    odd = [[1.0, 0.0], [0.0, 0.0], None, [], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0],
           [1.0], [0.0, 2.0], [0.0, 2.0]]
    rows = _vector_rows(odd) + _vector_rows([[0.0, 2.0]], first=9) + [(None, [1.0, 1.0], *[None] * 6)]
    table = spark.createDataFrame(rows, VECTORS)
    got = sorted(tuple(r) for r in neighbours.nearest(table, table).collect())
    far = math.sqrt(5)
    assert got == [(0, 1, 7, 0.0), (0, 2, 8, far), (0, 3, 9, far), (7, 1, 0, 0.0), (7, 2, 8, far), (7, 3, 9, far),
                   (8, 1, 9, 0.0), (8, 2, 0, far), (8, 3, 7, far), (9, 1, 8, 0.0), (9, 2, 0, far), (9, 3, 7, far)]
    assert neighbours.nearest(table.limit(0), table).collect() == []
    assert neighbours.nearest(table, table.limit(0)).collect() == []


def _plain_negatives(ids, vectors, labels, anchors, positives=5, count=10):
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    out = []
    for a in anchors:
        score = whole @ whole[a]
        order = np.lexsort((ids, -score))
        mates = [i for i in order if labels[i] == labels[a] and i != a][:positives]
        for p in mates:
            hard = [i for i in order if labels[i] != labels[a]
                    and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:count]
            out += [(ids[a], ids[p], n + 1, ids[i], score[p], score[i]) for n, i in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize("block_values", [1 << 21, 400])
def test_negatives_equal_brute_force(spark, vectors, monkeypatch, block_values):
    monkeypatch.setattr(negatives, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 8)
    labels = np.random.default_rng(1).integers(0, 4, len(vectors))
    rows = spark.createDataFrame(_vector_rows(vectors.tolist(), labels.tolist()), VECTORS)
    got = sorted(tuple(r) for r in negatives.mine(rows, rows.where("vec_id % 25 = 0")).collect())
    assert got == _plain_negatives(np.arange(600), vectors, labels, range(0, 600, 25))


def test_bounds_hold_the_scores_and_skip_rows():
    rng = np.random.default_rng(2)
    rows = np.floor(256 * rng.standard_normal((500, 16)))
    anchors = rows[:1] + np.floor(3 * rng.standard_normal((30, 16)))
    computed = []

    def pick(at, low, high, score):
        exact = rows @ anchors[at]
        assert (low <= exact).all() and (exact <= high).all()
        wanted = np.flatnonzero(high >= np.sort(low)[-5])
        assert set(np.argsort(-exact)[:5]) <= set(wanted)
        computed.append(len(wanted))
        assert (score(wanted) == exact[wanted]).all()

    negatives.bounded_scores(anchors, rows, pick)
    assert len(computed) == 30 and sum(computed) < 0.2 * 30 * 500


def test_negatives_of_odd_rows(spark):
    vectors = [[1.0, 0.0], [1.0], [0.5, 0.5], None, [float("nan"), 0.0], [0.5, -0.5], [0.0, 0.0]]
    rows = _vector_rows(vectors, [1, 1, 2, 1, 1, None, 2]) + [(None, [1.0, 0.0], 1, *[None] * 5)]
    table = spark.createDataFrame(rows, VECTORS)
    got = sorted(tuple(r) for r in negatives.mine(table, table).collect())
    assert got == [(0, 1, 1, 2, 65536, 32768), (1, 0, 1, 2, 65536, 32768),
                   (6, 2, 1, 0, 0, 0), (6, 2, 2, 1, 0, 0)]  # a zero vector scores 0 with all
    assert negatives.mine(table.limit(0), table.limit(0)).collect() == []


TERM = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


def _terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _plain_ranking(docs, items, k=10):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    n, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in set(_terms(text)) if df[t]}
        scored = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n // length
            score = sum(w * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if c[t])
            scored += [(-score, i)] if score else []
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k])]
    return sorted(out)


@pytest.mark.parametrize("shard_documents", [1 << 16, 37])
def test_ranking_equals_brute_force(spark, monkeypatch, shard_documents):
    monkeypatch.setattr(ranking, "SHARD_DOCUMENTS", shard_documents)
    monkeypatch.setattr(ranking, "BLOCK_TERMS", 50)
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(60)] + ["Straße", "日本", "X9"]
    text = lambda size: " ".join(words[int(i)] for i in np.minimum(rng.zipf(1.3, size), len(words)) - 1)
    docs = [(i, text(int(rng.integers(1, 60)))) for i in range(300)]
    docs += [(300 + i, docs[5][1]) for i in range(30)]  # ties
    docs += [(400, None), (401, ""), (402, " .,-\x00 "), (403, "W1,w1;W1 \n straße " * 40_000)]
    items = [(i, text(12)) for i in range(25)] + [(90, None), (91, "nowhere"), (92, "w1 STRASSE Straße 日本")]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, id string, shard int")
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, term int")
    got = sorted(tuple(r) for r in ranking.search(ranking.inverted_index(table), asked).collect())
    assert got == _plain_ranking(docs, items)


def test_ranking_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "b"), (None, "a")], "item_id long, text string")
    got = ranking.search(ranking.inverted_index(docs), items).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in got] == [(1, 1, 1)]
    assert ranking.search(ranking.inverted_index(docs.limit(0)), items).collect() == []
    assert ranking.search(ranking.inverted_index(docs), items.limit(0)).collect() == []
