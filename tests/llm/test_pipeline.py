import os
import random

import pytest

import corpus_pipeline
from formfold.sources.tables import read_table


def test_stages_keep_columns(spark, small):
    docs = read_table(spark, small, "documents")
    columns, before = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[2:3]:
        kept = stage(spark, docs, small)
        assert kept.dtypes == columns, name
        assert 0.8 * before < kept.count() <= before
        assert kept.where("char_length(text) != n_chars").count() == 0


def test_odd_rows_pass_all_stages(spark, odd):
    assert os.path.isdir(odd)
    tokens = corpus_pipeline.run(spark, odd)
    assert tokens.count() > 800 and tokens.where("n_tokens < 1").count() == 0


DOCS = "doc_id long, text string, lang string, source string, n_chars long, _ string, _row int"


def _text(rng, size=80):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(size))


@pytest.fixture(scope="module")
def made_up():
    """Distinct texts under missing and repeated ids, with columns named like the stages' own."""
    rng = random.Random(6)
    ids = [None, None, None, 5, 5, 6, 7]
    return [(i, _text(rng), "en", "s", 1, "x", k) for k, i in enumerate(ids)]


def _kept(spark, stage, rows, tables):
    docs = spark.createDataFrame(rows, DOCS)
    kept = dict(corpus_pipeline.STAGES)[stage](spark, docs, tables)
    assert kept.dtypes == docs.dtypes
    return sorted((tuple(r) for r in kept.collect()), key=repr)


def test_language_drops_only_rows_without_one(spark, small, made_up):
    bad = [(None, None, "en", "s", 0, "x", 9), (5, "12 !", None, "s", 0, "x", 9), (6, "", None, "s", 0, "x", 9)]
    assert _kept(spark, "language", bad + made_up, small) == sorted(made_up, key=repr)


def test_one_copy_stays_and_others_are_untouched(spark, small, made_up):
    copies = [(i, made_up[at][1], "en", "t", 1, "y", 9) for i, at in ((None, 0), (5, 1), (8, 3), (6, 3), (5, 5))]
    kept = _kept(spark, "near duplicates", made_up + copies, small)
    assert sorted(r[1] for r in kept) == sorted(r[1] for r in made_up)


def test_passages_are_cut_from_later_documents(spark, small, made_up):
    shared = "a passage of more than fifty bytes that several documents share."
    rows = [(i, f"{r[1]} {shared}", *r[2:]) for i, r in enumerate(made_up)]
    kept = _kept(spark, "repeated passages", rows, small)
    assert [r[0] for r in kept if shared in r[1]] == [0] and len(kept) == len(rows)
    # The bytes before the passage may repeat with it.
    assert all(r[1].startswith(made_up[r[0]][1][:-4]) and r[4] == len(r[1]) and r[5:] == made_up[r[0]][5:] for r in kept)
    assert len(_kept(spark, "repeated passages", made_up, small)) == len(made_up)


def test_only_leaking_rows_go(spark, small, made_up):
    item = read_table(spark, small, "benchmark").first().text
    leaks = [(None, f"{made_up[0][1]} {item} {made_up[1][1]}", "en", "s", 1, "x", 9), (5, item, "en", "s", 1, "x", 9)]
    assert _kept(spark, "benchmark", leaks + made_up, small) == sorted(made_up, key=repr)


def test_every_document_gets_its_tokens(spark, small, made_up):
    import sentencepiece

    docs = spark.createDataFrame(made_up, DOCS)
    tokens = dict(corpus_pipeline.STAGES)["tokens"](spark, docs, small).collect()
    sp = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert sorted((repr(r.doc_id), r.ids) for r in tokens) == sorted((repr(r[0]), sp.encode(r[1])) for r in made_up)
