"""Publishing runs: following a folder, newest versions and the quality gate."""

import datetime
import json
import os
from collections import Counter, defaultdict

import pytest

from formfold.plans import publishing
from formfold.sources import versions
from formfold.sources.tables import Tables

from tests import plain

TABLES = ("repair_orders", "service_lines", "parts_detail")


def _order(number, line="A", due="9.00", parts=1):
    """The made-up text of one order with one service line."""
    return "\n".join([f"RO {number}", "VIN: V1 | Miles In: 10 | Miles Out: 20",
                      f"#1 | Pay: CUST | Op: {line} | Subtotal: 9.00",
                      *[f"PART | No: P{i} | Qty: 1 | Sale: 2.00" for i in range(parts)],
                      "Labor Amount: 7.00 | Total Charges: 9.00", *([f"Total Due: {due}"] if due else [])])


def _write(folder, files):
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w") as out:
            out.write(text)
    for name in [f for _, _, names in os.walk(folder) for f in names]:
        if name not in files:
            os.unlink(f"{folder}/{name}")


def _rows(snapshot):
    return {n: Counter(tuple(r) for r in snapshot.table(n).collect()) for n in TABLES}


def test_tables_follow_a_folder(spark, scratch, monkeypatch):
    folder, root = f"{scratch}/folder", f"{scratch}/tables"
    parsed = []
    extract = publishing.extract_files
    monkeypatch.setattr(publishing, "extract_files", lambda files, preset: (
        parsed.append(sorted(r.path for r in files.select("path").collect())), extract(files, preset))[1])

    def run(files):
        _write(folder, files)
        changes = publishing.sync_with_folder(spark, folder, root).collect()
        fresh = f"{scratch}/fresh{len(parsed)}"
        publishing.sync_with_folder(spark, folder, fresh)
        assert _rows(versions.current(spark, root)) == _rows(versions.current(spark, fresh))
        return sorted(tuple(r) for r in changes), parsed[-2]

    both = _order(1) + "\n" + _order(2)
    changes, seen = run({"a": both, "b": _order(3), "c": "", "d": "no order", "_hidden": _order(9)})
    assert changes == [("/a", "added", 0, 2), ("/b", "added", 0, 1), ("/c", "added", 0, 0), ("/d", "added", 0, 0)]
    assert seen == ["/a", "/b", "/c", "/d"]
    changes, seen = run({"a": _order(2, "B", parts=3), "c": "", "d": "no order", "e": _order(3)})
    assert changes == [("/a", "changed", 2, 1), ("/b", "removed", 1, 0), ("/c", "unchanged", 0, 0),
                       ("/d", "unchanged", 0, 0), ("/e", "added", 0, 1)]
    assert seen == ["/a", "/e"]
    number = versions.current(spark, root).number
    os.utime(f"{folder}/a", (0, 0))  # dates do not matter
    changes = publishing.sync_with_folder(spark, folder, root).collect()
    assert {r.change for r in changes} == {"unchanged"} and parsed[-1] == []
    assert versions.current(spark, root).number == number


def test_a_folder_is_read_once(spark, scratch, monkeypatch):
    folder, root, extract = f"{scratch}/folder", f"{scratch}/root", publishing.extract_files
    os.makedirs(folder)

    def write(text):
        with open(f"{folder}/a", "w") as fh:
            fh.write(text)

    def overwritten_meanwhile(files, preset):
        write(_order(2))
        return extract(files, preset)

    def numbers():
        publishing.sync_with_folder(spark, folder, root)
        return [r.ro_number for r in versions.current(spark, root).table("repair_orders").collect()]

    write(_order(1))
    with monkeypatch.context() as patch:
        patch.setattr(publishing, "extract_files", overwritten_meanwhile)
        assert numbers() == ["1"]  # what the stored digest stands for
    assert numbers() == ["2"]


def test_only_the_newest_good_version_is_published(spark, scratch):
    day = datetime.datetime(2026, 1, 1)
    files = [("/old", 0, _order(1, "OLD") + "\n" + _order(2, "ONLY")), ("/new", 5, _order(1, "NEW")),
             ("/failed", 9, _order(1, "BAD", due=None)), ("/tie/a", 3, _order(3, "A")),
             ("/tie/é", 3, _order(3, "E")), ("/_hidden", 8, _order(1, "HIDDEN"))]
    rows = [(p, day + datetime.timedelta(days=d), len(t), t.encode()) for p, d, t in files]
    table = spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")
    for part in (table, table.orderBy("length")):
        snapshot = publishing.publish_newest(part, scratch)
        for name in TABLES:
            assert sorted({(r.ro_number, r.source_file) for r in snapshot.table(name).collect()}) == \
                [("1", "/new"), ("2", "/old"), ("3", "/tie/é")]
        assert sorted(r.op_code for r in snapshot.table("service_lines").collect()) == ["E", "NEW", "ONLY"]


def _plain_verdicts(rows):
    """{(file, number): (rules, lines, parts)} from single envelopes."""
    out = {}
    for row in rows:
        orders, lines, parts = plain.flatten([row])
        for o in orders:
            total = [x["line_subtotal"] for x in lines if x["line_subtotal"] is not None]
            rules = [name for name, broken in (
                ("odometer_backwards", None not in (o["miles_in"], o["miles_out"]) and o["miles_out"] < o["miles_in"]),
                ("total_charges_missing", o["total_charges"] is None),
                ("total_due_missing", o["total_due"] is None),
                ("totals_unreconciled", bool(o["total_charges"]) and bool(total)
                 and abs(round(o["total_charges"] - sum(total), 2)) > 1)) if broken]
            out[row["path"], row["ro_number"]] = rules, len(lines), len(parts)
    return out


@pytest.mark.parametrize("which", ["small", "medium"])
def test_gate_matches_plain(spark, which, request, scratch):
    extracted = Tables(spark, request.getfixturevalue(which)).ro_extractions
    got = publishing.publish_gated(extracted, scratch).collect()
    want = _plain_verdicts([r.asDict() for r in extracted.collect()])
    assert {(r.source_file, r.ro_number): (r.failed_rules, r.num_lines, r.num_parts) for r in got} == want
    assert len(got) == len(want) and all(r.published == (not r.failed_rules) for r in got)
    now = versions.current(spark, scratch)
    counts = defaultdict(Counter)
    for name in TABLES:
        for held in (False, True):
            for r in now.table(f"quarantined_{name}" if held else name).collect():
                counts[name][r.source_file, r.ro_number] += 1
                assert held == bool(want[r.source_file, r.ro_number][0])
    assert counts["service_lines"] == Counter({k: n for k, (_, n, _) in want.items() if n})
    assert counts["parts_detail"] == Counter({k: n for k, (_, _, n) in want.items() if n})
    broken = Counter(r.rule for r in now.table("rule_violations").collect())
    assert broken == Counter(rule for rules, _, _ in want.values() for rule in rules)


def test_gate_on_made_up_envelopes(spark, scratch):
    def envelope(**fields):
        subtotals = fields.pop("lines", [])
        wrap = {k: {"value": v} for k, v in fields.items()}
        wrap["service_lines"] = [{"line_subtotal": {"value": v}} for v in subtotals]
        return json.dumps({"response": wrap})

    rows = [("exact", envelope(total_due=1, total_charges=101, lines=[60, 40])),
            ("off", envelope(total_due=1, total_charges=101.01, lines=[60, 40])),
            ("no sums", envelope(total_due=1, total_charges=50, lines=[None])),
            ("warranty", envelope(total_due=0, total_charges=0, lines=[60])),
            ("empty", None), ("failed", '{"error_message": "x"}')]
    table = spark.createDataFrame([("f", n, e) for n, e in rows], "path string, ro_number string, extracted string")
    got = {r.ro_number: r.failed_rules for r in publishing.publish_gated(table, scratch).collect()}
    assert got == {"exact": [], "off": ["totals_unreconciled"], "no sums": [], "warranty": [],
                   "empty": ["total_charges_missing", "total_due_missing"]}
