"""Redacted copies of documents against a plain search of every value in every file."""

import re

from formfold.operators.redaction import redact_files, remove_values
from formfold.plans.documents import PERSONAL_LABELS, redact_document_folder
from formfold.sources.tables import Tables

ALNUM = "[0-9A-Za-z]"


def plainly_redacted(files):
    """``(path, content, num_values)`` of every readable file, each value searched in each."""
    texts = []
    for path, content in files:
        if path.rsplit("/", 1)[-1][:1] in ("_", ".") or not content or content.startswith(b"%PDF"):
            continue
        try:
            texts.append((path, bytes(content).decode().removeprefix("﻿")))
        except UnicodeDecodeError:
            continue
    values = set()
    for _, text in texts:
        for line in re.split("[\f\n]", text):
            for cell in line.split(" | "):
                label, _, value = cell.partition(": ")
                if label in PERSONAL_LABELS and value.strip():
                    values.add(re.sub("[A-Z]", lambda m: m[0].lower(), value.strip()))
    patterns = [re.compile(f"(?<!{ALNUM})(?={re.escape(v)}(?!{ALNUM}))", re.I | re.A) for v in values]
    out = []
    for path, text in texts:
        gone, count = set(), 0
        for value, pattern in zip(values, patterns, strict=True):
            starts = [m.start() for m in pattern.finditer(text)]
            count += bool(starts)
            gone.update(i for s in starts for i in range(s, s + len(value)))
        out.append((path, "".join(c for i, c in enumerate(text) if i not in gone), count))
    return sorted(out)


def test_made_up_files(spark):
    files = [  # made-up vehicle numbers and plates
        ("/a/1.txt", "﻿RO 1\r\nVIN: 1abC9 | Plate: K-AB 12\r\nseen: 1ABC9, x1abc9, 1abc9é\f VIN: 77".encode()),
        ("/a/2.txt", b"RO 2\nPlate: AB 12 34 | VIN: \nk-ab 12 34 and AB 12 345 and K-AB 123"),
        ("/a/3.txt", b"Plate: -- | Plate: \xc3\x84\xc3\x96\n--- \xc3\x84\xc3\x96\xc3\x84\xc3\x96 a-- 1ABC9"),
        ("/a/4.txt", b"nothing to hide"), ("/a/_5.txt", b"VIN: hide"), ("/a/6.pdf", b"%PDF VIN: to"),
        ("/a/7.txt", b""), ("/a/8.txt", b"VIN: nothing\xff"), ("/a/9.txt", None)]
    df = spark.createDataFrame(files, "path string, content binary")
    got = sorted(map(tuple, redact_files(df, PERSONAL_LABELS).collect()))
    assert got == plainly_redacted(files)
    assert dict((p, n) for p, _, n in got) == {"/a/1.txt": 2, "/a/2.txt": 2, "/a/3.txt": 3, "/a/4.txt": 0}
    assert redact_files(df.limit(0), PERSONAL_LABELS).count() == 0


def test_a_file_without_a_path_is_redacted_too(spark):
    df = spark.createDataFrame([(None, b"VIN: 5"), (None, b"VIN: 5")], "path string, content binary")
    assert [tuple(r) for r in redact_files(df, PERSONAL_LABELS).collect()] == [(None, "VIN: ", 1)] * 2


def test_python_gets_few_files_at_a_time(spark):
    df = spark.createDataFrame([("/a", b"VIN: 5")], "path string, content binary")
    plan = redact_files(df, PERSONAL_LABELS)._jdf.queryExecution().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_overlapping_values():
    assert remove_values("x AB-12-cd y", ["ab-12", "12-cd", "b-12"]) == ("x  y", 2)


def test_tables(spark, small, odd):
    for tables in (small, odd):
        files = [(r.path, r.content) for r in Tables(spark, tables).doc_files.select("path", "content").collect()]
        got = redact_document_folder(spark, tables).collect()
        assert sorted(map(tuple, got)) == plainly_redacted(files)
