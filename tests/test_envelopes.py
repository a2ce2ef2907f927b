"""Envelope filtering, flattening, failures, coverage and merge by file."""

import json

import pytest

from formfold.operators import envelopes
from formfold.plans import pipeline
from formfold.sources.tables import Tables

from tests import plain


def _env(spark, rows):
    return spark.createDataFrame(rows, "path string, ro_number string, extracted string")


def _wrap(**kw):
    return {k: {"value": v} for k, v in kw.items()}


EDGE = [
    ("p", "1", json.dumps({"error_message": "timeout", "response": _wrap(vin="A")})),
    ("p", "2", json.dumps({"response": {**_wrap(vin="B", year=2019), "service_lines": None}})),
    ("p", "3", None),
    ("p", "4", json.dumps({"error_message": None, "response": {
        **_wrap(ro_number="999", year="", miles_in="1,200", miles_out=2.5,
                total_due="1,234.50", total_labor="12.5"),
        "make": "unwrapped",
        "service_lines": [{**_wrap(line_number="2.0", pay_type="CUST"), "parts": []},
                          {**_wrap(line_number="3", technician=7),
                           "parts": [_wrap(quantity="2019", part_sale=4)]}]}})),
    ("p", "5", "{not json"),
    ("p", "6", json.dumps({"error_message": {"code": 3}})),
    ("p", "7", json.dumps({"response": {"service_lines": "oops"}})),
]


def test_envelope_edge_cases(spark):
    df = _env(spark, EDGE)
    orders = {r.ro_number: r for r in envelopes.flatten_orders(df).collect()}
    assert sorted(orders) == ["2", "3", "4", "7"]
    assert orders["2"].vin == "B" and orders["2"].vehicle_year == 2019
    assert orders["3"].source_file == "p" and orders["3"].vin is None
    o4 = orders["4"]
    assert (o4.vehicle_year, o4.miles_in, o4.miles_out, o4.make) == (None, None, None, None)
    assert o4.total_due is None and o4.total_labor == 12.5
    lines = sorted(((r.ro_number, r.line_number, r.pay_type, r.technician)
                    for r in envelopes.flatten_lines(df).collect()), key=repr)
    assert lines == [("4", 3, None, "7"), ("4", None, "CUST", None)]
    parts = [(r.line_number, r.technician, r.quantity, r.part_sale)
             for r in envelopes.flatten_parts(df).collect()]
    assert parts == [(3, "7", 2019, 4.0)]
    fails = {r.ro_number: r.error_message for r in envelopes.failures(df).collect()}
    assert fails == {"1": "timeout", "5": None, "6": '{"code":3}'}


@pytest.mark.parametrize("which", ["odd", "medium"])
def test_flatten_matches_plain(spark, which, request):
    tables = Tables(spark, request.getfixturevalue(which))
    rows = [r.asDict() for r in tables.ro_extractions.collect()]
    exp_o, exp_l, exp_p = plain.flatten(rows)

    def same(df, expected):
        cols = df.columns
        got = sorted(repr(tuple(r)) for r in df.collect())
        want = sorted(repr(tuple(e[c] for c in cols)) for e in expected)
        assert got == want

    same(envelopes.flatten_orders(tables.ro_extractions), exp_o)
    same(envelopes.flatten_lines(tables.ro_extractions), exp_l)
    same(envelopes.flatten_parts(tables.ro_extractions), exp_p)
    fails = sorted((r["path"], r["ro_number"], plain.parse_envelope(r["extracted"])[1])
                   for r in rows if not plain.parse_envelope(r["extracted"])[0])
    assert sorted(tuple(r) for r in envelopes.failures(tables.ro_extractions).collect()) == fails
    assert len(fails) + len(exp_o) == len(rows)


def test_field_coverage_matches_plain(spark, odd):
    tables = Tables(spark, odd)
    rows = [r.asDict() for r in tables.ro_extractions.collect()]
    ok = [plain.parse_envelope(r["extracted"])[2] for r in rows
          if r["extracted"] is not None and plain.parse_envelope(r["extracted"])[0]]
    expected = {}
    for out, src, kind in plain.ORDER_JSON:
        usable = sum(1 for o in ok if plain.json_leaf(plain._response(o), src, kind) is not None)
        expected[src] = (usable, len(ok) - usable)
    got = {r.field: (r.n_usable, r.n_missing)
           for r in envelopes.field_coverage(tables.ro_extractions).collect()}
    assert got == expected


def test_merge_by_file_replaces_whole_files(spark, scratch):
    cols = "ro_number string, source_file string"
    old = spark.createDataFrame([("1", "a"), ("2", "a"), ("3", "b")], cols)
    table = f"{scratch}/orders"
    pipeline.commit_version(old.select("ro_number", "source_file"), table)
    batch = _env(spark, [("a", "1", json.dumps({"response": {}})),
                         ("c", "9", json.dumps({"error_message": "x"}))])

    def merged():
        cur = pipeline.merge_orders_by_file(spark, table, batch)
        return sorted((r.ro_number, r.source_file) for r in cur.select(*old.columns).collect())

    first = merged()
    assert first == [("1", "a"), ("3", "b")]
    assert merged() == first


def test_upsert_keeps_other_files(spark):
    existing = spark.createDataFrame([("1", "a"), ("2", "a"), ("3", "b")],
                                     "ro_number string, source_file string")
    new = spark.createDataFrame([("1", "a")], "ro_number string, source_file string")
    files = spark.createDataFrame([("a",), ("c",)], "path string")
    out = envelopes.upsert_by_file(existing, new, files)
    assert sorted(tuple(r) for r in out.collect()) == [("1", "a"), ("3", "b")]


def test_flatten_follows_a_new_schema(spark):
    from formfold.operators import envelopes as env
    # A made-up second document type: invoices with items.
    schema = {"invoice_number": {"type": "string"},
              "items": {"type": "array", "items": {"type": "object", "properties": {
                  "sku": {"type": "string"}, "qty": {"type": "integer"},
                  "amount": {"type": "number"}}}},
              "total": {"type": "number"}}
    df = spark.createDataFrame(
        [("f", "9", json.dumps({"response": {**_wrap(invoice_number="9", total="10.5"),
                                             "items": [_wrap(sku="A", qty="2", amount=4),
                                                       _wrap(sku="B", qty="x")]}}))],
        "path string, ro_number string, extracted string")
    heads = env.flatten_level(df, schema, exclude=("invoice_number",), file_column="file")
    assert [tuple(r) for r in heads.collect()] == [("9", 10.5, "f")]
    items = env.flatten_level(df, schema, ("items",), carry={"items": ()})
    assert sorted(tuple(r) for r in items.collect()) == [("9", "A", 2, 4.0), ("9", "B", None, None)]


def test_exact_values(spark):
    """Made-up envelope values: numbers keep their text, a fraction or a line end is no integer."""
    values = ['2', '"2020"', '2.0', '"2020\\n"', '"10.5\\n"', '"10.5"', '12.50', '1e3', '"1e3"',
              '{"z": 1.50, "a": ["7", 7.0]}', '"a \\" 1.50, \\\\"', 'true', 'null', '-0.10']
    df = _env(spark, [("p", f"{i:02d}", '{"response": {"vin": {"value": %s}, "year": {"value": %s},'
                       ' "total_due": {"value": %s}}}' % (v, v, v)) for i, v in enumerate(values)])
    got = envelopes.flatten_orders(df).orderBy("ro_number").collect()
    assert [r.vin for r in got] == [
        "2", "2020", "2.0", "2020\n", "10.5\n", "10.5", "12.50", "1e3", "1e3",
        '{"z":1.50,"a":["7",7.0]}', 'a " 1.50, \\', "true", None, "-0.10"]
    assert [r.vehicle_year for r in got] == [2, 2020] + [None] * 12
    assert [r.total_due for r in got] == [2.0, 2020.0, 2.0, None, None, 10.5, 12.5, 1000.0,
                                          None, None, None, None, None, -0.1]


def test_what_counts_as_json(spark):
    """Made-up envelopes: a repeated key is JSON, its last value counts; near-JSON is not."""
    texts = ['{"response": {"vin": {"value": "A"}, "vin": {"value": "B"}}}', '5', '[{"error_message": 1}]',
             '{"error_message": {"k": 1.50}}', '{"error_message": 1.50, "a": 1, "a": 2}',
             "{'a': 1}", '{"a": 01}', '{"a": NaN}', '{1: 2}', '{"a": 1', '', '{"a": "\x02"}']
    df = _env(spark, [("p", f"{i:02d}", t) for i, t in enumerate(texts)])
    kept = {r.ro_number: r.vin for r in envelopes.flatten_orders(df).collect()}
    assert kept == {"00": "B", "01": None, "02": None}
    failed = [r.error_message for r in envelopes.failures(df).orderBy("ro_number").collect()]
    assert failed == ['{"k":1.50}', "1.50"] + [None] * 7


def test_text_around_the_json_is_a_failure(spark):
    good = '{"response": {"vin": {"value": "A"}}}'
    bad = [good + " trailing", good + good, good + "}", good + "," + good, good + '],["end"', "",
           '{"error_message": "late"} and more']
    df = _env(spark, [("p", str(i), t) for i, t in enumerate([f"  {good}\n", *bad])])
    assert [r.ro_number for r in envelopes.flatten_orders(df).collect()] == ["0"]
    assert {r.ro_number: r.error_message for r in envelopes.failures(df).collect()} == \
        {str(i): None for i in range(1, len(bad) + 1)}


def test_control_characters_stay_in_strings(spark):
    texts = ["\x01", "\x015", "\x01\x01 x", "a\x01", "\\u0001"]
    rows = [("p", str(i), json.dumps({"response": _wrap(vin=t, year=t, total_due=t)}))
            for i, t in enumerate(texts)]
    got = {r.ro_number: r for r in envelopes.flatten_orders(_env(spark, rows)).collect()}
    assert [got[str(i)].vin for i in range(5)] == texts
    assert all(r.vehicle_year is None and r.total_due is None for r in got.values())
    nested = _env(spark, [("p", "1", json.dumps({"error_message": {"a": "\x015", "b": 1.5}}))])
    assert envelopes.failures(nested).first().error_message == '{"a":"\\u00015","b":1.5}'


def test_one_odd_item_leaves_the_others(spark):
    """A made-up list of lines that holds a number among its objects."""
    df = _env(spark, [("p", "1", '{"response": {"service_lines": [3, {"op_code": {"value": 7.0}}]}}')])
    assert sorted((r.op_code or "") for r in envelopes.flatten_lines(df).collect()) == ["", "7.0"]


def test_merge_refuses_a_changed_base_and_a_broken_log(spark, scratch):
    table = f"{scratch}/orders"
    rows = spark.createDataFrame([("1", "a")], "ro_number string, source_file string")
    pipeline.commit_version(rows, table)
    pipeline.commit_version(rows, table, base=1)
    with pytest.raises(Exception, match="FileAlreadyExists"):
        pipeline.commit_version(rows, table, base=1)
    assert pipeline.read_current(spark, table).count() == 1
    assert pipeline.read_current(spark, f"{scratch}/none") is None
