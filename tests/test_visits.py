"""Returning vehicles and review corrections."""

import datetime

import duckdb
import pytest

from formfold.operators import corrections, visits
from formfold.plans import visits as jobs

SCHEMA = ("ro_number string, opened_on date, vin string, miles_in int, pay_type string, op_code string, "
          "technician string, labor_hours double, line_subtotal double")


@pytest.mark.parametrize("which", ["odd", "medium"])
@pytest.mark.parametrize("name", ["comeback_rate_by_technician", "vehicle_retention_by_month"])
def test_jobs_match_their_statement(spark, which, name, request):
    tables = request.getfixturevalue(which)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW visit_lines AS SELECT * FROM read_parquet('{tables}/visit_lines.parquet')")
    key = lambda rows: sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows), key=repr)
    got = getattr(jobs, name)(spark, tables)
    want = con.sql(getattr(jobs, f"{name.upper()}_SQL"))
    assert got.columns == want.columns
    rows = want.fetchall()
    assert rows and key(got.collect()) == key(rows)


def test_what_counts_as_a_comeback(spark):
    first = datetime.date(2026, 1, 1)
    day = lambda n: first + datetime.timedelta(days=n)
    lines = [("1", 0, "v", "A", "ann"), ("1", 0, "v", "A", "ann"), ("2", 30, "v", "A", None),  # both came back
             ("3", 0, "w", "A", "ben"), ("3", 9, "w", "A", "ben"), ("4", 0, "w", "A", "cy"),   # same order, same day
             ("5", 0, "x", "A", "dot"), ("6", 31, "x", "A", "dot"), ("7", 5, "x", "B", "dot"),
             ("8", 70, "v", "A", "eve"), ("9", 0, " ", "A", "eve"), ("9", 0, "v", None, "eve")]
    table = spark.createDataFrame([(r, day(d), v, None, None, o, t, None, None) for r, d, v, o, t in lines], SCHEMA)
    got = {r.technician: (r.num_operations, r.num_comebacks) for r in visits.comeback_rates(table).collect()}
    # The third line's vehicle is back on day 9 under another order than the sixth line's.
    assert got == {"ann": (2, 2), "ben": (2, 0), "cy": (1, 1), "dot": (3, 0)}
    assert visits.comeback_rates(table.limit(0)).collect() == []
    assert visits.retention_by_month(table.limit(0)).collect() == []


def test_corrections_follow_each_other(spark):
    rows = spark.createDataFrame([("1", "a", "X", 1), ("2", "a", None, 2), ("3", "b", "X", 3), ("4", "b", "Z", 4)],
                                 "ro_number string, source_file string, advisor string, applied_at int")
    made = [("1", "a", "advisor", 2, "Y", "Z"), ("1", "a", "advisor", 1, "X", "Y"), ("1", "a", "advisor", 3, "X", "Q"),
            ("2", "a", "advisor", 1, None, "N"), ("3", "b", "advisor", 1, "X", None), ("3", "b", "advisor", 10, None, "L"),
            ("3", "b", "other", 2, "L", "?"), ("9", "a", "advisor", 1, "X", "gone")]
    table = spark.createDataFrame(made, "ro_number string, source_file string, column_name string, number long, "
                                        "seen string, corrected string")
    keys = ("ro_number", "source_file")
    done = corrections.apply_corrections(rows, table, keys, "advisor")
    got = {r.ro_number: (r.advisor, r.applied_at, r.applied, r.conflicts) for r in done.collect()}
    assert got == {"1": ("Z", 1, [1, 2], [3]), "2": ("N", 2, [1], []), "3": ("L", 3, [1, 10], []), "4": ("Z", 4, [], [])}
    open_ = corrections.conflicts(done, table, keys, "advisor").collect()
    assert [(r.ro_number, r.number, r.seen, r.found) for r in open_] == [("1", 3, "X", "Z")]
