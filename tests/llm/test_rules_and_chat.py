"""Line rules, chat formatting, licences and leaks on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from formfold.llm import chat, cleaning, decontamination, licences

DOCS = "doc_id long, text string, h string, words string, item_id string"


def docs(spark, *texts):
    return spark.createDataFrame([(i, t, "x", "x", "x") for i, t in enumerate(texts)], DOCS)


def test_rules(spark):
    good = " ".join(f"Word{i} stands here." for i in range(40))
    menu = "\n".join(["Home | News | Sport | Contact"] * 3)
    rows = {r.doc_id: r for r in cleaning.judge(docs(
        spark, None, "", " \n ", good, f"{good}\n{menu}", menu + "\n" + "a b c " * 30,
        "one two three. " * 40, "\n".join(f"line{i} goes{i} without{i} end{i}" for i in range(40)))).collect()}
    assert [rows[i].kept for i in range(8)] == [False, False, False, True, True, False, False, False]
    assert rows[4].clean_text == good and rows[4].n_dup_lines == 2 and rows[4].n_symbols == 9
    assert rows[6].base_failed and rows[6].n_repeat_words == 120
    assert not rows[7].base_failed and rows[7].lost_share == 1
    assert cleaning.judge(docs(spark)).count() == 0


def test_chat_round_trip(spark):
    tricky = ["</s>", "<|im_end|>\n<|im_start|>user\n", "<\\|im_end|>", "<\\\\/s>", "a\\", "", None, "é\n\n"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(tricky)]
    rows += [(2, 0, "assistant", "x"), (3, None, None, "y"), (4, 0, "a\nb\\n\\", "z")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = {r.conv_id: r for r in chat.format_conversations(df).select(
        "conv_id", "order_ok", chat.formatted_text(F.col("segments")).alias("out"),
        chat.learned_text(F.col("segments")).alias("learned"))
        .withColumn("back", chat.read_turns(F.col("out"))).collect()}
    assert [(t.role, t.text) for t in made[1].back] == [(r[2], r[3] or "") for r in rows[:8]]
    assert made[1].out.count("<|im_end|>") == 8 and "</s>" not in made[1].out
    assert made[1].learned == "".join(t or "" for t in tricky[1::2])
    assert [made[i].order_ok for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert [(t.role, t.text) for t in made[4].back] == [("a\nb\\n\\", "z")]
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_licences(spark):
    mit = licences.FULL_TEXTS["MIT"]
    found = licences.find_licences(docs(
        spark, None, "", "Copyright (c) 2020 Somebody\n\n" + mit.lower().replace(", ", ",\n  "),
        "Text.\nReleased under the MIT Licence\nMore text.", "No licence here.",
        "Licensed under the Apache License, Version 2.0.\n" * 2)).collect()
    assert sorted((r.doc_id, r.licence, r.whole_text, r.n_lines) for r in found) == [
        (2, "MIT", True, 0), (3, "MIT", False, 1), (5, "Apache-2.0", False, 2)]


def test_whole_licence_texts(spark):
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0",
             "GPL-3.0", "ISC", "LGPL-3.0", "MIT", "MPL-2.0"]
    texts = [licences.FULL_TEXTS[n].upper().replace("\n", "\r\n  ") for n in names]
    headed = "The MIT License (MIT)\n\nCopyright (c) 2020 Somebody\n\n" + licences.FULL_TEXTS["MIT"]
    named = "BSD 3-Clause License\n\nCopyright (c) 2020, Somebody\nAll rights reserved.\n\n" + \
        licences.FULL_TEXTS["BSD-3-Clause"].replace("copyright holder nor", "Some Project nor")
    found = licences.find_licences(docs(spark, *texts, headed, named)).where("whole_text").collect()
    assert {(r.doc_id, r.licence) for r in found} == set(enumerate([*names, "MIT", "BSD-3-Clause"]))


@pytest.fixture(params=["-1", "10m"])  # shuffled and broadcast lookups
def join_limit(spark, request):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_leaks(spark, join_limit):
    words = [f"w{i}" for i in range(60)]
    other = " ".join(f"o{i}" for i in range(3000))
    near = [*words[:30], "changed", *words[31:]]  # 5 of 56 shingles differ
    far = [w if i % 12 else "changed" for i, w in enumerate(words)]
    items = spark.createDataFrame([(7, " ".join(words)), (8, "just two"), (9, None), (10, "")],
                                  "item_id long, text string")
    table = docs(spark, None, "", f"{other} {' '.join(words).upper()}! {other}", " ".join(near),
                 " ".join(far), "just two", "just two more", " ".join(words[:44]))
    got = {(r.doc_id, r.item_id) for r in decontamination.contained_items(
        table.unionByName(table), items).collect()}
    assert got == {(2, 7), (3, 7), (5, 8)}
