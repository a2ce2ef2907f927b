"""Record chunking, markers and element views against plain-Python oracles."""

import random

import pytest

from formfold.operators import chunking, elements
from formfold.operators.elements import PARSED_DDL
from formfold.sources.tables import Tables

from tests import plain


def _parsed(spark, files: dict[str, list | None]):
    """A parsed table from {path: [(id, type, content, page), ...] or None}."""
    rows = []
    for path, elems in files.items():
        if elems is None:
            rows.append((path, None))
            continue
        shuffled = list(elems)
        random.Random(7).shuffle(shuffled)
        arr = [{"id": i, "type": t, "content": c, "confidence": 0.9,
                "bbox": ([] if p is None else [{"page_id": p, "coord": [0, 0, 1, 1]}])}
               for i, t, c, p in shuffled]
        rows.append((path, {"document": {"elements": arr}, "error_message": None}))
    return spark.createDataFrame(rows, f"path string, parsed {PARSED_DDL}")


EDGE_FILES = {
    "a": [(0, "text", "cover", 0), (1, "text", "RO 007 open", 0), (2, "table", "RO 999", 0),
          (3, "text", "see\nRO 998", 0), (4, "page_footer", "Page 1", 0),
          (5, "page_header", "Shop", 1), (6, "text", "RO 8", 1), (7, "text", None, 1),
          (8, None, "untyped", 1), (9, "text", "ro 9", 1), (10, "text", "RO 007", 1)],
    "b": [(0, "text", "orphan", 0), (1, "text", "RO 8", 0)],
    "c": [(0, "text", "no marker", 0)],
    "d": [],
    "e": None,
    "f": [(0, "text", "RO 5", None), (1, "text", "", None), (2, "text", "tail", 2)],
}


def test_document_elements_law(spark, odd):
    tables = Tables(spark, odd)
    rows = [r.asDict(recursive=True) for r in tables.parsed_docs.collect()]
    expected = sum(len(plain.elements_of(r["parsed"]) or []) for r in rows)
    out = elements.explode_elements(tables.parsed_docs)
    assert out.count() == expected
    assert out.columns == ["path", "element_id", "element_type", "element_content",
                           "page_id", "confidence"]


def test_element_type_profile(spark, odd):
    tables = Tables(spark, odd)
    rows = [r.asDict(recursive=True) for r in tables.parsed_docs.collect()]
    expected = {}
    for r in rows:
        for e in plain.elements_of(r["parsed"]) or []:
            k = (r["path"], e["type"])
            n, nulls, pages = expected.get(k, (0, 0, set()))
            p = plain.first_page(e)
            expected[k] = (n + 1, nulls + (e["content"] is None),
                           pages | ({p} if p is not None else set()))
    expected = {k: (n, z, len(p)) for k, (n, z, p) in expected.items()}
    got = {(r.path, r.element_type): (r.n_elements, r.n_null_content, r.n_pages)
           for r in elements.element_type_profile(tables.parsed_docs).collect()}
    assert got == expected
