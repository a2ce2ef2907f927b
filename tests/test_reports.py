"""Reports over the published tables against their DuckDB statements, and edge cases."""

import random
import math

import duckdb
import pytest
from pyspark.sql import Observation

from formfold.operators import graph, reporting
from formfold.plans import published

TABLES = ("repair_orders", "service_lines", "parts_detail")

CHECKED = {
    "order_summary": published.ORDER_SUMMARY_SQL,
    "all_orders": published.ALL_ORDERS_SQL,
    "customer_pay_lines": published.CUSTOMER_PAY_LINES_SQL,
    "identified_parts": published.IDENTIFIED_PARTS_SQL,
    "top_orders_by_due": published.TOP_ORDERS_BY_DUE_SQL,
    "revenue_by_advisor": published.REVENUE_BY_ADVISOR_SQL,
    "revenue_by_make_model": published.REVENUE_BY_MAKE_MODEL_SQL,
    "warranty_share_by_make": published.WARRANTY_SHARE_BY_MAKE_SQL,
    "zero_total_orders": published.ZERO_TOTAL_ORDERS_SQL,
    "orders_without_lines": published.ORDERS_WITHOUT_LINES_SQL,
    "orphan_lines": published.ORPHAN_LINES_SQL,
    "reconcile_totals": published.RECONCILE_TOTALS_SQL,
    "reconcile_labor_totals": published.RECONCILE_LABOR_TOTALS_SQL,
    "reconcile_parts_totals": published.RECONCILE_PARTS_TOTALS_SQL,
    "reconcile_line_parts": published.RECONCILE_LINE_PARTS_SQL,
    "due_vs_charges_and_tax": published.DUE_VS_CHARGES_AND_TAX_SQL,
    "line_subtotal_check": published.LINE_SUBTOTAL_CHECK_SQL,
    "odometer_anomalies": published.ODOMETER_ANOMALIES_SQL,
    "pay_type_mix": published.PAY_TYPE_MIX_SQL,
    "pay_type_audit": published.PAY_TYPE_AUDIT_SQL,
    "technician_productivity": published.TECHNICIAN_PRODUCTIVITY_SQL,
    "technician_hours_by_pay_type": published.TECHNICIAN_HOURS_BY_PAY_TYPE_SQL,
    "op_code_stats": published.OP_CODE_STATS_SQL,
    "customer_revenue_by_op_code": published.CUSTOMER_REVENUE_BY_OP_CODE_SQL,
    "top_parts": published.TOP_PARTS_SQL,
    "parts_margin_by_part": published.PARTS_MARGIN_BY_PART_SQL,
    "parts_per_op_code": published.PARTS_PER_OP_CODE_SQL,
    "advisor_ticket_average": published.ADVISOR_TICKET_AVERAGE_SQL,
    "vehicle_year_mix": published.VEHICLE_YEAR_MIX_SQL,
    "vehicle_service_history": published.VEHICLE_SERVICE_HISTORY_SQL,
    "redacted_field_counts": published.REDACTED_FIELD_COUNTS_SQL,
    "duplicate_order_numbers": published.DUPLICATE_ORDER_NUMBERS_SQL,
    "duplicate_upload_groups": published.DUPLICATE_UPLOAD_GROUPS_SQL,
    "approx_heavy_parts": published.APPROX_HEAVY_PARTS_SQL,
    "quality_rule_counts": published.QUALITY_RULE_COUNTS_SQL,
    "quarantine_invalid_orders": published.QUARANTINE_INVALID_ORDERS_SQL,
    "comeback_candidates": published.COMEBACK_CANDIDATES_SQL,
}

ORDERED = {"order_summary", "all_orders", "revenue_by_advisor", "pay_type_mix",
           "technician_productivity", "customer_revenue_by_op_code", "top_parts",
           "top_orders_by_due", "revenue_by_make_model"}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck_odd(odd):
    return _duck(odd)


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_report_matches_sql(spark, odd, duck_odd, name):
    got = [tuple(_norm(x) for x in r) for r in getattr(published, name)(spark, odd).collect()]
    want = [tuple(_norm(x) for x in r) for r in duck_odd.sql(CHECKED[name]).fetchall()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _sort_key_ok(rows, key, desc=True):
    vals = [key(r) for r in rows]
    present = [v for v in vals if v is not None]
    if desc:
        assert present == sorted(present, reverse=True)
    else:
        assert present == sorted(present)
    assert vals[len(present):] == [None] * (len(vals) - len(present))


def test_report_orders(spark, odd):
    _sort_key_ok(published.revenue_by_advisor(spark, odd).collect(),
                 lambda r: r.customer_revenue)
    _sort_key_ok(published.pay_type_mix(spark, odd).collect(), lambda r: r.total_value)
    _sort_key_ok(published.reconcile_totals(spark, odd).collect(),
                 lambda r: None if r.delta is None else abs(r.delta))
    rows = published.order_summary(spark, odd).collect()
    assert [r.ro_number for r in rows] == sorted(r.ro_number for r in rows)


def test_reconcile_edge_cases(spark):
    orders = spark.createDataFrame(
        [("a", 11.0), ("b", 11.25), ("c", None), ("d", 5.0), ("e", 3.0), ("f", 12.0), ("f", 12.0)],
        "ro_number string, total_charges double")
    lines = spark.createDataFrame(
        [("a", 10.0), ("b", 10.0), ("c", 10.0), ("e", None), ("f", 5.0)],
        "ro_number string, line_subtotal double")
    got = {r.ro_number: (r.header_charges, r.sum_line_subtotal, r.delta)
           for r in reporting.reconcile_totals(orders, lines).collect()}
    # 'a' sits within one unit; 'd' has no lines; 'e' has only NULL subtotals;
    # the two headers of 'f' form one group and pair with its line twice.
    assert got == {"b": (11.25, 10.0, 1.25), "c": (None, 10.0, None), "f": (12.0, 10.0, 2.0)}


def test_top_parts_ties_break_by_part_number(spark):
    parts = spark.createDataFrame(
        [(f"P{i:02d}", "d", 5, 1.0) for i in range(25)] + [("Z", None, 9, 2.0), ("", "x", 9, 1.0)],
        "part_number string, part_description string, quantity int, part_sale double")
    got = [r.part_number for r in reporting.top_parts(parts).collect()]
    assert got == ["", "Z"] + [f"P{i:02d}" for i in range(18)]


def test_revenue_counts_lines_twice_for_order_in_two_files(spark):
    orders = spark.createDataFrame([("1", "A", "f1"), ("1", "A", "f2")],
                                   "ro_number string, service_advisor string, source_file string")
    lines = spark.createDataFrame([("1", "CUST", 10.0), ("1", "cust", 99.0)],
                                  "ro_number string, pay_type string, line_subtotal double")
    assert [tuple(r) for r in reporting.revenue_by_advisor(orders, lines).collect()] == \
        [("A", 1, 20.0)]


def test_quality_counts_are_run_metrics(spark, odd):
    obs = Observation("rules")
    rows = {r.rule: (r.violations, r.checked)
            for r in published.quality_rule_counts(spark, odd, obs).collect()}
    metrics = obs.get
    assert set(rows) == {"total_due_missing", "total_charges_missing", "odometer_backwards"}
    for rule, (violations, checked) in rows.items():
        assert metrics[rule] == violations and metrics["_checked"] == checked


def test_quarantine_partitions_input(spark, odd, scratch):
    orders = published.Tables(spark, odd).repair_orders
    valid, quarantine = published.split_by_rules(orders, reporting.order_rules(),
                                                 f"{scratch}/checked")
    back = valid.unionByName(quarantine.drop("failed_rules"))
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0
    assert quarantine.where("size(failed_rules) = 0").count() == 0


def test_approximations_within_bounds(spark, odd, duck_odd):
    exact = dict(duck_odd.sql(
        "SELECT make, COUNT(DISTINCT vin) FROM repair_orders "
        "WHERE vin IS NOT NULL AND NOT regexp_matches(vin, '^\\s*$') GROUP BY make").fetchall())
    est = {r.make: r.approx_vins for r in published.approx_distinct_vins_by_make(spark, odd)
           .collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    values = {}
    for op, h in duck_odd.sql("SELECT op_code, labor_hours FROM service_lines "
                              "WHERE labor_hours IS NOT NULL").fetchall():
        values.setdefault(op, []).append(h)
    for r in published.approx_labor_hours_quantiles(spark, odd).collect():
        vals = sorted(values[r.op_code])
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo = vals.index(got) + 1
            hi = n - vals[::-1].index(got)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sample_is_reproducible_and_sized(spark, data_root):
    orders = published.Tables(spark, f"{data_root}/sf0.1").repair_orders
    a = reporting.sample_orders_for_review(orders)
    b = reporting.sample_orders_for_review(orders.repartition(13))
    n = orders.count()
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(orders).count() == 0


def test_connected_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("g", "c"), ("x", "y"), ("y", "z")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    want = {n: find(n) for a, b in edges if a != b for n in (a, b)}
    assert got == want


def test_expect_modes(spark):
    df = spark.createDataFrame([(1, 2), (5, 3), (None, 4)], "miles_in int, miles_out int")
    rules = {"odometer_backwards": (df.miles_in.isNotNull() & (df.miles_out < df.miles_in))}
    obs = Observation("odometer")
    assert reporting.expect(df, rules, "count", obs).count() == 3
    assert obs.get["odometer_backwards"] == 1
    assert reporting.expect(df, rules, "drop").count() == 2
    with pytest.raises(Exception, match="odometer_backwards"):
        reporting.expect(df, rules, "fail").collect()
    assert reporting.expect(df.where("miles_in IS NULL OR miles_in < 5"), rules, "fail") \
        .count() == 2


def test_comeback_candidates_flag_repeated_work(spark):
    # Made-up orders: one vehicle back for the same brake job, one order in two files.
    orders = spark.createDataFrame(
        [("1", "V1", 1000, "a"), ("2", "V1", 5000, "b"), ("3", "V2", 10, "c"),
         ("3", "V2", 10, "d"), ("4", " ", 7, "e"), ("5", " ", 8, "e")],
        "ro_number string, vin string, miles_in int, source_file string")
    lines = spark.createDataFrame(
        [("1", "BRK"), ("1", "BRK"), ("2", "BRK"), ("2", "LOF"), ("3", "BRK"), ("4", "X"),
         ("5", "X")], "ro_number string, op_code string")
    got = [tuple(r) for r in reporting.comeback_candidates(orders, lines).collect()]
    assert got == [("V1", "BRK", 2, 1000, 5000)]


def test_components_of_a_long_chain(spark):
    order = list(range(5000))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    got = graph.connected_components(edges)
    assert got.count() == 5000
    assert [r.component for r in got.select("component").distinct().collect()] == [0]


def test_parts_used_together(spark):
    """Made-up orders: repeated rows count once, blank part numbers not at all."""
    rows = [("1", "A"), ("1", "A"), ("1", "B"), ("2", "A"), ("2", "B"), ("3", "A"), ("3", " "),
            ("4", None), ("5", "C")]
    parts = spark.createDataFrame(rows, "ro_number string, part_number string")
    got = [tuple(r) for r in reporting.parts_used_together(parts).collect()]
    assert got == [("A", "B", 2, 2 / 3, 1.0, 2 * 4 / (3 * 2))]
