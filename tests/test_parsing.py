"""Parsing files into elements, quarantine, file duplicates and the recognizer backend."""

import datetime as dt

from pyspark.sql import functions as F

from formfold.operators import backends, duplicates, parsing
from formfold.sources.tables import Tables

from tests import plain

NOW = dt.datetime(2026, 1, 1)


def _files(spark, items):
    rows = [(p, NOW, len(c), bytearray(c)) for p, c in items]
    return spark.createDataFrame(
        rows, "path string, modificationTime timestamp, length bigint, content binary")


# Made-up file contents covering each parse outcome.
SAMPLES = [
    ("/d/a.pdf", "\ufeffHead\r\nRO 1\r\n   \r\nline\r\nPage 1 of 2\fRO 1 (continued)\n\n"
                 "x\nPage 2 of 2\n".encode("utf-8")),
    ("/d/empty.pdf", b""),
    ("/d/scan.PDF", b"%PDF-1.4\n\x00\xff binary"),
    ("/d/latin.pdf", "Réparation".encode("cp1252")),
    ("/d/_hidden.pdf", b"RO 5"),
    ("/d/.dot.pdf", b"RO 6"),
    ("/d/notes.txt", b"Shop notes\nPage 1 of 1 trailing"),
]


def test_parse_outcomes_and_elements(spark):
    parsed = parsing.parse_documents(_files(spark, SAMPLES))
    outcomes = {r.path: r.outcome for r in parsed.collect()}
    assert outcomes == {"/d/a.pdf": "parsed", "/d/empty.pdf": "empty", "/d/scan.PDF": "scan",
                        "/d/latin.pdf": "encoding", "/d/notes.txt": "parsed"}
    elems = [tuple(r) for r in parsing.parsed_elements(parsed).where("path = '/d/a.pdf'")
             .orderBy("element_id").collect()]
    assert elems == [("/d/a.pdf", 0, "text", "Head", 0), ("/d/a.pdf", 1, "text", "RO 1", 0),
                     ("/d/a.pdf", 2, "text", "line", 0),
                     ("/d/a.pdf", 3, "page_footer", "Page 1 of 2", 0),
                     ("/d/a.pdf", 4, "text", "RO 1 (continued)", 1),
                     ("/d/a.pdf", 5, "text", "x", 1),
                     ("/d/a.pdf", 6, "page_footer", "Page 2 of 2", 1)]
    notes = parsing.parsed_elements(parsed).where("path = '/d/notes.txt'").collect()
    assert [r.element_type for r in notes] == ["text", "text"]
    errors = {r.path: r.error_message for r in parsed.where("outcome != 'parsed'")
              .select("path", "parsed.error_message").collect()}
    assert all(errors.values()) and len(errors) == 3


def test_parse_matches_plain(spark, data_root):
    files = Tables(spark, f"{data_root}/sf0.1").doc_files
    rows = files.collect()
    parsed = parsing.parse_documents(files).cache()
    expect_outcome = {r.path: plain.outcome(bytes(r.content), r.length) for r in rows
                      if not plain.is_hidden(r.path)}
    assert {r.path: r.outcome for r in parsed.collect()} == expect_outcome
    expect = sorted((r.path, *e) for r in rows if expect_outcome.get(r.path) == "parsed"
                    for e in plain.parse_elements(bytes(r.content)))
    got = sorted(tuple(r) for r in parsing.parsed_elements(parsed).collect())
    assert got == expect
    quarantined = {r.path: r.reason for r in parsing.quarantined(parsed).collect()}
    assert quarantined == {p: o for p, o in expect_outcome.items() if o != "parsed"}


def test_duplicate_file_content(spark):
    df = _files(spark, [("/a", b"same"), ("/b", b"same"), ("/.c", b"same"), ("/d", b"other"),
                        ("/e", b""), ("/f", b"")])
    got = sorted(tuple(r) for r in duplicates.duplicate_file_content(df).collect())
    assert got == [("/.c", "/.c", 3), ("/a", "/.c", 3), ("/b", "/.c", 3)]


def test_recognizer_backend(spark):
    pdf_text = b"%PDF-1.4\nBT (RO 12) Tj ET\nBT (VIN: X) Tj ET"
    df = _files(spark, [("/p.pdf", pdf_text), ("/scan.pdf", b"%PDF-1.4 \x00\x01"),
                        ("/t.txt", b"RO 3\nPage 1 of 1")])
    out = {r.path: r for r in parsing.parse_with_backend(df, backends.TextLayerRecognizer)
           .select("path", "outcome", "parsed.error_message",
                   F.transform("parsed.document.elements", lambda e: e.content).alias("c"))
           .collect()}
    assert out["/p.pdf"].c == ["RO 12", "VIN: X"]
    assert out["/scan.pdf"].outcome == "failed" and "text layer" in out["/scan.pdf"].error_message
    assert out["/t.txt"].c == ["RO 3", "Page 1 of 1"]


def test_only_scans_are_recognized(spark):
    """A made-up recognizer that finds a line for each byte after the image's head."""
    def make():
        def recognize(path, content):
            if path.endswith("bad.pdf"):
                raise ValueError("unreadable image")
            return [{"type": "text", "content": f"line {b}", "page": i}
                    for i, b in enumerate(content.split(b"\xff\xd8")[1])]
        return recognize

    image = b"%PDF-1.4\n\xff\xd8"
    files = spark.createDataFrame(
        [("/a.pdf", image + b"\x01\x02"), ("/blank.pdf", image), ("/bad.pdf", image),
         ("/text.txt", b"RO 1\n"), ("/_hidden.pdf", image + b"\x01"), ("/empty.pdf", b"")],
        "path string, content binary")
    got = sorted(map(tuple, parsing.scanned_elements(files, make).collect()), key=repr)
    assert got == [("/a.pdf", 0, "text", "line 1", 0, None), ("/a.pdf", 1, "text", "line 2", 1, None),
                   ("/bad.pdf", None, None, None, None, "ValueError: unreadable image"),
                   ("/blank.pdf", None, None, None, None, None)]
