"""Classifiers, passages and tokens on small made-up rows."""

import random
import tracemalloc

import numpy as np
import pytest

from formfold.llm import grading, language, pieces, repeats, toxicity

DOCS = "doc_id long, text string, lang string, ids string, block string"
STEMS = {"en": "the ing tion over", "de": "sch ung der keit", "fr": "eau oir que ment", "es": "cion ado ella por"}


def sentence(rng, lang, size=40):
    return " ".join("".join(rng.choices(STEMS[lang].split(), k=2)) for _ in range(size)) + "."


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(4)
    return [(i, sentence(rng, lang), lang, "x", "x") for i, lang in enumerate(list(STEMS) * 40)]


def test_languages(spark, made_up):
    df = spark.createDataFrame(made_up, DOCS)
    model = language.fit_on_documents(df.where("doc_id < 120"))
    odd = [(900, None, None, "", ""), (901, "12 !?", None, "", ""), (902, "", None, "", "")]
    got = {r.doc_id: r for r in language.identify(
        df.where("doc_id >= 120").unionByName(spark.createDataFrame(odd, DOCS)), model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, *_ in made_up[120:])
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got.values())
    empty = language.fit_on_documents(df.limit(0))
    assert {r.lang_pred for r in language.identify(df.limit(3), empty).collect()} == {"und"}


def test_toxicity():
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(200):
        words = sentence(rng, "en", 200).split()
        for _ in range(3 * (i % 4 == 0)):
            words.insert(rng.randrange(200), rng.choice(["blargh", "snarfle"]))  # made-up insults
        texts.append(" ".join(words).encode())
        labels.append(int(i % 4 == 0))
    model = toxicity.fit(texts[:120], labels[:120])
    tools = model.compressors()
    for text, label in zip(texts[120:], labels[120:], strict=True):
        saved = model.distances(np.frombuffer(text, np.uint8), tools)
        assert (model.score(saved[saved >= model.threshold].sum()) >= 0.3) == label
    assert toxicity.fit([], []).score(np.zeros(1))[0] < 0.01
    assert len(model.distances(np.empty(0, np.uint8), tools)) == 0


def test_toxic_words_that_begin_like_ordinary_ones(spark):
    rng = random.Random(5)
    insults = {"de": "Achlichwurm", "ru": "Прекрасногад"}  # made-up insults
    ends = {"de": ["keit", "ung", "heit", "bar"], "ru": ["ный", "ость", "ная", "ное"]}
    rows = []
    for i in range(320):
        lang = ("de", "ru")[i % 2]
        words = [("achlich" if lang == "de" else "прекрасно") + "".join(rng.choices(ends[lang], k=12))
                 for _ in range(60)]
        if i % 8 < 2:
            words[rng.randrange(60)] = f"“{insults[lang]}”"
        rows.append((i, " ".join(words), lang, "x", int(i % 8 < 2)))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, ids string, toxic int")
    model = toxicity.fit_on_labels(df.where("doc_id < 200"), df)
    got = {r.doc_id: r.score >= 0.3 for r in toxicity.score_texts(df, model).collect()}
    assert got == {r[0]: bool(r[4]) for r in rows}


def test_toxic_phrases_of_common_words():
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(200)]
    texts, labels = [], [int(i % 4 == 0) for i in range(600)]
    for label in labels:
        words = rng.choices(vocabulary, k=100)
        if label:
            at = rng.randrange(98)
            words[at:at + 3] = vocabulary[:3]  # a made-up insult
        texts.append(" ".join(words).encode())
    model = toxicity.fit(texts[:400], labels[:400])
    tools = model.compressors()
    saved = [model.distances(np.frombuffer(t, np.uint8), tools) for t in texts[400:]]
    flagged = [model.score(s[s >= model.threshold].sum()) >= 0.3 for s in saved]
    assert np.mean([f == bool(y) for f, y in zip(flagged, labels[400:], strict=True)]) > 0.9


def test_grades_are_ordered():
    rng = random.Random(3)
    texts = [sentence(rng, "en", 60).replace(" ", (" ", " | ", " || ## ")[i % 3]).encode() for i in range(150)]
    grades = np.array([2 - i % 3 for i in range(150)])
    model = grading.fit(np.array([grading.text_features(t) for t in texts[:90]]), grades[:90], 3)
    import pyarrow as pa
    tails = model.at_least(model.scores(pa.array(texts[90:] + [b""], pa.binary())))
    assert (tails[:, 0] >= tails[:, 1]).all() and np.isfinite(tails).all()
    assert ((tails[:-1] >= 0.5).sum(axis=1) == grades[90:]).mean() > 0.95


def test_passages(spark):
    rng = random.Random(6)
    shared = "".join(rng.choices("abcdefgh é", k=120))
    texts = [f"{rng.random()} {shared} {rng.random()}" for _ in range(5)] + ["", None, "a" * 5000, "a" * 49, "a" * 70]
    rows = [(i, t, "x", "x", "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[7:8], DOCS)
    seen, want = {}, {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = set()
        for p in range(len(data) - 49):
            if seen.setdefault(data[p:p + 50], i) < i:
                gone.update(range(p, p + 50))
        want[i] = (len(data), len(gone))
    got = repeats.remove_repeats(df, with_text=True).collect()
    assert len(got) == 11 and {r.doc_id: (r.n_bytes, r.n_removed) for r in got} == want
    assert repeats.remove_repeats(df.limit(0)).count() == 0


def test_runs_are_found_in_little_memory():
    data = np.random.default_rng(1).integers(0, 256, 16 << 20, dtype=np.uint8)
    tracemalloc.start()
    try:
        runs = repeats.window_runs(data, np.array([len(data)]), 50, lambda some: some.key == 0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert not len(runs.key) and peak < 2 * len(data)


def test_equal_runs_have_equal_digests():
    rng = random.Random(8)
    same = rng.randbytes(56)
    data = np.frombuffer(rng.randbytes(9) + same + rng.randbytes(9) + same, dtype=np.uint8)
    for count in range(1, 8):
        start = np.array([9, 74])
        runs = repeats.Runs(start, np.full(2, count), start, start)
        assert len(set(repeats.run_digests(data, runs, 50).tolist())) == 1


def test_tokens_match_the_library(spark):
    import os

    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [None, "", " ", "   a  b\n\n c\t", "Übergrößen 漢字 🙂 12345", "x" * 500, "naïve re-reading, isn't it?" * 3,
             " ".join(f"{i:070d} word{i} 漢{i}" for i in range(20_000)), "a" * 61 + " b " + "c" * 60 + "🙂"]
    model = pieces.PieceModel.load(path)
    df = spark.createDataFrame([(i, t, "x", "x", "x") for i, t in enumerate(texts)], DOCS)
    got = pieces.decode(pieces.encode(df, model), model).collect()
    assert {r.doc_id: r.ids for r in got} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert all(r.exact and r.decoded == (texts[r.doc_id] or "") for r in got)
