"""Tables that change together: switches, broken-off writes and merges by bucket."""

import os

import pytest
from pyspark.sql import functions as F

from formfold.sources import versions


def _rows(spark, pairs):
    return spark.createDataFrame(pairs, "source_file string, n int")


def _seen(snapshot):
    return {name: sorted(tuple(r) for r in snapshot.table(name).collect()) for name in snapshot.tables}


def test_a_broken_off_write_changes_nothing(spark, scratch):
    first = {"orders": _rows(spark, [("a", 1), ("b", 2)]), "parts": _rows(spark, [("a", 7)])}
    versions.replace_tables(versions.current(spark, scratch), first)
    before = _seen(versions.current(spark, scratch))
    broken = {"orders": _rows(spark, [("c", 3)]),
              "parts": _rows(spark, [("c", 8)]).withColumn("n", F.raise_error(F.lit("made up")).cast("int"))}
    with pytest.raises(Exception, match="made up"):
        versions.replace_tables(versions.current(spark, scratch), broken)
    assert _seen(versions.current(spark, scratch)) == before
    left = versions.unused_folders(spark, scratch)
    assert len(left) == 1 and os.path.isdir(left[0])
    second = {"orders": _rows(spark, [("c", 3)]), "parts": _rows(spark, [])}
    versions.replace_tables(versions.current(spark, scratch), second)
    assert _seen(versions.current(spark, scratch)) == {"orders": [("c", 3)], "parts": []}
    assert len(versions.unused_folders(spark, scratch)) == 2
    assert len(versions.unused_folders(spark, scratch, keep=2)) == 1


def test_an_unfinished_pointer_is_not_read(spark, scratch):
    versions.replace_tables(versions.current(spark, scratch), {"t": _rows(spark, [("a", 1)])})
    with open(f"{scratch}/_pointers/_draft", "w") as out:  # as left by a writer that died
        out.write("{")
    os.mkdir(f"{scratch}/write=left")
    snapshot = versions.replace_tables(versions.current(spark, scratch), {"t": _rows(spark, [("a", 2)])})
    assert snapshot.number == 2 and _seen(versions.current(spark, scratch)) == {"t": [("a", 2)]}


def test_two_writers_on_one_base(spark, scratch):
    base = versions.current(spark, scratch)
    versions.replace_tables(base, {"t": _rows(spark, [("a", 1)])})
    with pytest.raises(Exception, match="FileAlreadyExists"):
        versions.replace_tables(base, {"t": _rows(spark, [("b", 1)])})
    assert _seen(versions.current(spark, scratch)) == {"t": [("a", 1)]}


def test_a_merge_rewrites_only_touched_buckets(spark, scratch):
    pairs = [(f"f{i}", k) for i in range(200) for k in range(3)]
    base = versions.replace_tables(versions.current(spark, scratch), {
        "orders": _rows(spark, pairs), "parts": _rows(spark, [*pairs, *pairs, (None, 5)])}, "source_file")
    gone, new = _rows(spark, [("f3", 0), ("f4", 0), ("new", 0)]).select("source_file"), [("f3", 9), ("new", 1)]
    merge = lambda snapshot: versions.merge_tables(
        snapshot, {"orders": _rows(spark, new), "parts": _rows(spark, [])}, gone, "source_file")
    after = merge(base)
    kept = [p for p in pairs if p[0] not in ("f3", "f4")]
    want = {"orders": sorted(kept + new), "parts": sorted(kept + kept) + [(None, 5)]}
    key = lambda rows: sorted(rows, key=repr)
    assert {n: key(r) for n, r in _rows_of(after).items()} == {n: key(r) for n, r in want.items()}
    old, fresh = base.tables["orders"]["folders"], after.tables["orders"]["folders"]
    assert 1 <= sum(old.get(b) != f for b, f in fresh.items()) <= 3
    assert {n: key(r) for n, r in _rows_of(merge(after)).items()} == {n: key(r) for n, r in want.items()}
    assert versions.merge_tables(after, {"orders": _rows(spark, [])}, gone.limit(0), "source_file") == after


def _rows_of(snapshot):
    return {name: [tuple(r) for r in snapshot.table(name).collect()] for name in snapshot.tables}
