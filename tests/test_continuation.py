"""Blocks cut by page breaks, against a plain statement of the rules."""

import re

import pytest

from formfold.operators import continuation
from formfold.sources.tables import Tables

LABELS = ("Complaint: ", "Cause: ", "Correction: ")


def _plain_blocks(path, number, content):
    lines = [x for x in content.split("\n") if x.strip()]
    header = lambda x: x == "Service Department - Copy" or \
        (x.startswith(f"RO {number} ") and x.endswith("(continued)"))
    out, block = [], None
    for line in [*lines, "Labor Amount: end"]:
        opener = re.fullmatch("#([0-9]+)", line.split(" | ")[0])
        if block and (opener or line.startswith("Labor Amount: ")):
            out.append(block)
            block = None
        if opener:
            block = (opener[1], [])
        if block:
            block[1].append(line)
    rows = []
    for key, body in out:
        breaks = sum(header(a) and not header(b) for a, b in zip(body, body[1:]))
        if not breaks:
            continue
        text = [x for x in body if not header(x)]
        found = []
        for label in LABELS:
            at = next((i for i, x in enumerate(text) if x.startswith(label)), None)
            if at is None:
                found.append(None)
                continue
            parts = [text[at][len(label):]]
            for x in text[at + 1:]:
                if x.startswith((*LABELS, "Hours: ")):
                    break
                parts.append(x)
            found.append(" ".join(p.strip() for p in parts).strip())
        rows.append((path, number, int(key) if int(key) < 2 ** 31 else None, breaks, *found))
    return rows


@pytest.mark.parametrize("which", ["odd", "medium"])
def test_blocks_match_plain(spark, which, request):
    chunks = Tables(spark, request.getfixturevalue(which)).continued_chunks
    want = [row for r in chunks.collect() for row in _plain_blocks(r.path, r.ro_number, r.ro_content)]
    got = [tuple(r) for r in continuation.merge_continued_blocks(chunks).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and len(want) > 10


def test_made_up_breaks(spark):
    page = "Service Department - Copy"
    texts = {
        "7": f"RO 7\n#1 | Pay: X\nComplaint: loud\n{page}\nRO 7 (continued)\n  noise \n\nRO 7 OPEN (continued)\n"
             f"{page}\nCause:  \nHours: 1\n#2\nComplaint: a\n{page}\nLabor Amount: 1\n{page}\nTotal Due: 1",
        "8": f"{page}\n#1\nCause: RO 88 (continued)\nRO 88 (continued)\nComplaint: x\nRO 8 (continued)\n{page}",
        "9": f"#99999999999\n{page}\nsee #2 | x\n#3x\nCorrection: done", "10": "", "11": page}
    table = spark.createDataFrame([("p", n, t, 1) for n, t in texts.items()] + [("p", "12", None, 1)],
                                  "path string, ro_number string, ro_content string, line_number int")
    got = sorted(tuple(r)[1:] for r in continuation.merge_continued_blocks(table).collect())
    assert got == [("7", 1, 2, "loud noise", "", None), ("9", None, 1, None, None, "done")]
    assert got == sorted(r[1:] for n, t in texts.items() for r in _plain_blocks("p", n, t))
