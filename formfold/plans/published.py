"""Reports and checks over the published tables, as jobs of ``(spark, tables_dir)``.

``tables_dir`` holds ``repair_orders.parquet``, ``service_lines.parquet`` and
``parts_detail.parquet``.  Each job returns a DataFrame; jobs that store
tables write below ``output_dir`` (by default a fresh folder under the
session's checkpoint folder) and return a scan of what they stored.

Beside most jobs sits a DuckDB statement over the same tables (registered as
views under their names) that states the job's result independently of
Spark; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from formfold.operators import graph, reporting
from formfold.session import new_run_dir
from formfold.sources.tables import Tables, refresh_table


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# --------------------------------------------------------------------------- listings

def order_summary(spark, tables_dir):
    return reporting.order_summary(_t(spark, tables_dir).repair_orders)


ORDER_SUMMARY_SQL = """
SELECT ro_number, vehicle_year, make, model, service_advisor, total_charges, total_due
FROM repair_orders ORDER BY ro_number
"""


def all_orders(spark, tables_dir):
    return reporting.all_orders(_t(spark, tables_dir).repair_orders)


ALL_ORDERS_SQL = "SELECT * FROM repair_orders ORDER BY ro_number"


def customer_pay_lines(spark, tables_dir):
    return reporting.customer_pay_lines(_t(spark, tables_dir).service_lines)


CUSTOMER_PAY_LINES_SQL = "SELECT * FROM service_lines WHERE pay_type = 'CUST'"


def identified_parts(spark, tables_dir):
    return reporting.identified_parts(_t(spark, tables_dir).parts_detail)


IDENTIFIED_PARTS_SQL = "SELECT * FROM parts_detail WHERE part_number IS NOT NULL"


def top_orders_by_due(spark, tables_dir):
    return reporting.top_orders_by_due(_t(spark, tables_dir).repair_orders)


TOP_ORDERS_BY_DUE_SQL = """
SELECT ro_number, source_file, service_advisor, total_due FROM repair_orders
WHERE total_due IS NOT NULL ORDER BY total_due DESC, ro_number, source_file LIMIT 20
"""


# --------------------------------------------------------------------------- order/line joins

def revenue_by_advisor(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reporting.revenue_by_advisor(t.repair_orders, t.service_lines)


REVENUE_BY_ADVISOR_SQL = """
SELECT r.service_advisor, COUNT(DISTINCT r.ro_number) AS num_ros,
       ROUND(SUM(s.line_subtotal), 2) AS customer_revenue
FROM repair_orders r JOIN service_lines s ON r.ro_number = s.ro_number
WHERE s.pay_type = 'CUST'
GROUP BY r.service_advisor ORDER BY customer_revenue DESC NULLS LAST
"""


def revenue_by_make_model(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reporting.revenue_by_make_model(t.repair_orders, t.service_lines)


REVENUE_BY_MAKE_MODEL_SQL = """
SELECT r.make, r.model, COUNT(DISTINCT r.ro_number) AS num_ros,
       ROUND(SUM(s.line_subtotal), 2) AS total_value
FROM repair_orders r JOIN service_lines s ON r.ro_number = s.ro_number
GROUP BY r.make, r.model ORDER BY total_value DESC NULLS LAST
"""


def warranty_share_by_make(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reporting.warranty_share_by_make(t.repair_orders, t.service_lines)


WARRANTY_SHARE_BY_MAKE_SQL = """
WITH g AS (
  SELECT r.make, COALESCE(SUM(s.line_subtotal), 0) AS tv,
         COALESCE(SUM(CASE WHEN s.pay_type = 'WARR' THEN s.line_subtotal END), 0) AS wv
  FROM repair_orders r JOIN service_lines s ON r.ro_number = s.ro_number
  GROUP BY r.make)
SELECT make, ROUND(tv, 2) AS total_value, ROUND(wv, 2) AS warranty_value,
       CASE WHEN tv <> 0 THEN ROUND(wv / tv, 4) END AS share
FROM g
"""


def zero_total_orders(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reporting.zero_total_orders(t.repair_orders, t.service_lines)


ZERO_TOTAL_ORDERS_SQL = """
SELECT r.ro_number, r.source_file, ROUND(SUM(s.line_subtotal), 2) AS work_value,
       list_sort(list_distinct(list(s.pay_type))) AS pay_types
FROM repair_orders r JOIN service_lines s ON r.ro_number = s.ro_number
WHERE r.total_charges = 0
GROUP BY r.ro_number, r.source_file
HAVING SUM(s.line_subtotal) > 0
"""


def orders_without_lines(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reporting.orders_without_lines(t.repair_orders, t.service_lines)


ORDERS_WITHOUT_LINES_SQL = """
SELECT ro_number, source_file, total_charges FROM repair_orders r
WHERE NOT EXISTS (SELECT 1 FROM service_lines s WHERE s.ro_number = r.ro_number)
"""


def orphan_lines(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reporting.orphan_lines(t.repair_orders, t.service_lines)


ORPHAN_LINES_SQL = """
SELECT ro_number, COUNT(*) AS n_lines FROM service_lines s
WHERE NOT EXISTS (SELECT 1 FROM repair_orders r WHERE r.ro_number = s.ro_number)
GROUP BY ro_number
"""


# --------------------------------------------------------------------------- reconciliation

def reconcile_totals(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reporting.reconcile_totals(t.repair_orders, t.service_lines)


def _reconcile_sql(stated: str, amount: str, names=("stated", "summed", "delta")) -> str:
    s, m, d = names
    return f"""
SELECT r.ro_number, r.{stated} AS {s}, ROUND(SUM(l.{amount}), 2) AS {m},
       ROUND(r.{stated} - SUM(l.{amount}), 2) AS {d}
FROM repair_orders r JOIN service_lines l ON r.ro_number = l.ro_number
GROUP BY r.ro_number, r.{stated}
HAVING SUM(l.{amount}) IS NOT NULL AND ABS(COALESCE(r.{stated}, 0) - SUM(l.{amount})) > 1
ORDER BY ABS({d}) DESC NULLS LAST
"""


RECONCILE_TOTALS_SQL = _reconcile_sql("total_charges", "line_subtotal",
                                      ("header_charges", "sum_line_subtotal", "delta"))


def reconcile_labor_totals(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reporting.reconcile_labor_totals(t.repair_orders, t.service_lines)


RECONCILE_LABOR_TOTALS_SQL = _reconcile_sql("total_labor", "labor_subtotal")


def reconcile_parts_totals(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reporting.reconcile_parts_totals(t.repair_orders, t.service_lines)


RECONCILE_PARTS_TOTALS_SQL = _reconcile_sql("total_parts", "parts_total")


def reconcile_line_parts(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reporting.reconcile_line_parts(t.service_lines, t.parts_detail)


RECONCILE_LINE_PARTS_SQL = """
SELECT l.ro_number, l.line_number, l.parts_total AS stated, ROUND(SUM(p.part_sale), 2) AS summed,
       ROUND(l.parts_total - SUM(p.part_sale), 2) AS delta
FROM service_lines l JOIN parts_detail p
  ON l.ro_number = p.ro_number AND l.line_number = p.line_number
GROUP BY l.ro_number, l.line_number, l.parts_total
HAVING SUM(p.part_sale) IS NOT NULL AND ABS(COALESCE(l.parts_total, 0) - SUM(p.part_sale)) > 1
"""


def due_vs_charges_and_tax(spark, tables_dir):
    return reporting.due_vs_charges_and_tax(_t(spark, tables_dir).repair_orders)


DUE_VS_CHARGES_AND_TAX_SQL = """
SELECT ro_number, source_file, ROUND(total_due - (total_charges + sales_tax), 2) AS gap
FROM repair_orders
WHERE total_due IS NOT NULL AND total_charges IS NOT NULL AND sales_tax IS NOT NULL
  AND ABS(total_due - (total_charges + sales_tax)) > 0.01
"""


def line_subtotal_check(spark, tables_dir):
    return reporting.line_subtotal_check(_t(spark, tables_dir).service_lines)


LINE_SUBTOTAL_CHECK_SQL = """
SELECT ro_number, line_number,
       ROUND(line_subtotal - (labor_subtotal + parts_total + misc_charges - labor_discount), 2) AS gap
FROM service_lines
WHERE labor_subtotal IS NOT NULL AND parts_total IS NOT NULL AND misc_charges IS NOT NULL
  AND labor_discount IS NOT NULL AND line_subtotal IS NOT NULL
  AND ABS(line_subtotal - (labor_subtotal + parts_total + misc_charges - labor_discount)) > 0.01
"""


def odometer_anomalies(spark, tables_dir):
    return reporting.odometer_anomalies(_t(spark, tables_dir).repair_orders)


ODOMETER_ANOMALIES_SQL = """
SELECT ro_number, source_file, miles_in, miles_out, miles_in - miles_out AS gap
FROM repair_orders WHERE miles_in IS NOT NULL AND miles_out IS NOT NULL AND miles_out < miles_in
"""


# --------------------------------------------------------------------------- single-table aggregates

def pay_type_mix(spark, tables_dir):
    return reporting.pay_type_mix(_t(spark, tables_dir).service_lines)


PAY_TYPE_MIX_SQL = """
SELECT pay_type, COUNT(*) AS num_lines, COUNT(DISTINCT ro_number) AS num_ros,
       ROUND(SUM(line_subtotal), 2) AS total_value
FROM service_lines GROUP BY pay_type ORDER BY total_value DESC NULLS LAST
"""


def pay_type_audit(spark, tables_dir):
    return reporting.pay_type_audit(_t(spark, tables_dir).service_lines)


PAY_TYPE_AUDIT_SQL = """
SELECT pay_type, COUNT(*) AS num_lines FROM service_lines
WHERE pay_type IS NULL OR pay_type NOT IN ('CUST', 'INTR', 'WARR') GROUP BY pay_type
"""


def technician_productivity(spark, tables_dir):
    return reporting.technician_productivity(_t(spark, tables_dir).service_lines)


TECHNICIAN_PRODUCTIVITY_SQL = """
SELECT technician, COUNT(*) AS num_operations, ROUND(SUM(labor_hours), 1) AS total_hours
FROM service_lines WHERE technician IS NOT NULL
GROUP BY technician ORDER BY total_hours DESC NULLS LAST
"""


def technician_hours_by_pay_type(spark, tables_dir):
    return reporting.technician_hours_by_pay_type(_t(spark, tables_dir).service_lines)


TECHNICIAN_HOURS_BY_PAY_TYPE_SQL = """
SELECT technician, pay_type, COUNT(*) AS num_operations, ROUND(SUM(labor_hours), 1) AS total_hours
FROM service_lines WHERE technician IS NOT NULL GROUP BY technician, pay_type
"""


def op_code_stats(spark, tables_dir):
    return reporting.op_code_stats(_t(spark, tables_dir).service_lines)


OP_CODE_STATS_SQL = """
SELECT op_code, COUNT(*) AS num_lines, ROUND(SUM(labor_hours), 1) AS total_hours,
       ROUND(AVG(labor_hours), 2) AS avg_hours, ROUND(SUM(line_subtotal), 2) AS total_value
FROM service_lines GROUP BY op_code
"""


def customer_revenue_by_op_code(spark, tables_dir):
    return reporting.customer_revenue_by_op_code(_t(spark, tables_dir).service_lines)


CUSTOMER_REVENUE_BY_OP_CODE_SQL = """
SELECT op_code, COUNT(DISTINCT ro_number) AS num_ros, ROUND(SUM(line_subtotal), 2) AS revenue
FROM service_lines WHERE pay_type = 'CUST' GROUP BY op_code ORDER BY revenue DESC NULLS LAST
"""


def top_parts(spark, tables_dir):
    return reporting.top_parts(_t(spark, tables_dir).parts_detail)


TOP_PARTS_SQL = """
SELECT part_number, part_description, CAST(SUM(quantity) AS BIGINT) AS total_qty,
       ROUND(SUM(part_sale), 2) AS total_sale
FROM parts_detail WHERE part_number IS NOT NULL
GROUP BY part_number, part_description
ORDER BY total_qty DESC NULLS LAST, part_number ASC NULLS FIRST, part_description ASC NULLS FIRST
LIMIT 20
"""


def parts_margin_by_part(spark, tables_dir):
    return reporting.parts_margin_by_part(_t(spark, tables_dir).parts_detail)


PARTS_MARGIN_BY_PART_SQL = """
SELECT part_number, COUNT(*) AS num_rows, ROUND(SUM(part_sale), 2) AS total_sale,
       ROUND(SUM(part_cost), 2) AS total_cost, ROUND(SUM(part_sale) - SUM(part_cost), 2) AS margin
FROM parts_detail WHERE part_number IS NOT NULL GROUP BY part_number
"""


def parts_per_op_code(spark, tables_dir):
    return reporting.parts_per_op_code(_t(spark, tables_dir).parts_detail)


PARTS_PER_OP_CODE_SQL = """
SELECT op_code, COUNT(*) AS num_rows, CAST(SUM(quantity) AS BIGINT) AS total_qty,
       COUNT(DISTINCT part_number) AS distinct_parts
FROM parts_detail GROUP BY op_code
"""


def advisor_ticket_average(spark, tables_dir):
    return reporting.advisor_ticket_average(_t(spark, tables_dir).repair_orders)


ADVISOR_TICKET_AVERAGE_SQL = """
SELECT service_advisor, COUNT(*) AS num_orders, ROUND(AVG(total_due), 2) AS avg_total_due
FROM repair_orders GROUP BY service_advisor
"""


def vehicle_year_mix(spark, tables_dir):
    return reporting.vehicle_year_mix(_t(spark, tables_dir).repair_orders)


VEHICLE_YEAR_MIX_SQL = """
SELECT vehicle_year, COUNT(*) AS num_orders, ROUND(SUM(total_due), 2) AS total_due_sum
FROM repair_orders GROUP BY vehicle_year
"""


def vehicle_service_history(spark, tables_dir):
    return reporting.vehicle_service_history(_t(spark, tables_dir).repair_orders)


VEHICLE_SERVICE_HISTORY_SQL = """
SELECT vin, COUNT(DISTINCT ro_number) AS num_orders, MIN(miles_in) AS first_miles,
       MAX(miles_out) AS last_miles, ROUND(SUM(total_due), 2) AS total_due_sum
FROM repair_orders WHERE vin IS NOT NULL AND NOT regexp_matches(vin, '^\\s*$')
GROUP BY vin
"""


def redacted_field_counts(spark, tables_dir):
    return reporting.redacted_field_counts(_t(spark, tables_dir).repair_orders)


REDACTED_FIELD_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS field, COUNT(*) FILTER (WHERE {f} IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE {f} IS NOT NULL AND regexp_matches({f}, '^\\s*$')) AS n_blank,
       COUNT(*) FILTER (WHERE {f} IS NOT NULL AND NOT regexp_matches({f}, '^\\s*$')) AS n_filled
FROM repair_orders"""
    for f in ("vin", "make", "model", "color", "license_plate", "service_advisor"))


def duplicate_order_numbers(spark, tables_dir):
    return reporting.duplicate_order_numbers(_t(spark, tables_dir).repair_orders)


DUPLICATE_ORDER_NUMBERS_SQL = """
SELECT ro_number, COUNT(DISTINCT source_file) AS num_files,
       list_sort(list_distinct(list(source_file))) AS files
FROM repair_orders GROUP BY ro_number HAVING COUNT(DISTINCT source_file) >= 2
"""


def duplicate_upload_groups(spark, tables_dir):
    return graph.duplicate_upload_groups(_t(spark, tables_dir).repair_orders)


DUPLICATE_UPLOAD_GROUPS_SQL = """
WITH RECURSIVE pairs AS (
  SELECT DISTINCT a.source_file AS x, b.source_file AS y
  FROM repair_orders a JOIN repair_orders b ON a.ro_number = b.ro_number
  WHERE a.source_file <> b.source_file),
reach(x, y) AS (
  SELECT x, y FROM pairs
  UNION
  SELECT r.x, p.y FROM reach r JOIN pairs p ON r.y = p.x),
grp AS (SELECT x AS source_file, LEAST(x, MIN(y)) AS group_id FROM reach GROUP BY x)
SELECT source_file, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size FROM grp
"""


# --------------------------------------------------------------------------- estimates and samples

def approx_distinct_vins_by_make(spark, tables_dir):
    return reporting.approx_distinct_vins_by_make(_t(spark, tables_dir).repair_orders)


def approx_labor_hours_quantiles(spark, tables_dir):
    return reporting.approx_labor_hours_quantiles(_t(spark, tables_dir).service_lines)


def approx_heavy_parts(spark, tables_dir):
    return reporting.approx_heavy_parts(_t(spark, tables_dir).parts_detail)


APPROX_HEAVY_PARTS_SQL = """
SELECT part_number, CAST(COUNT(*) AS DOUBLE) AS est_rows FROM parts_detail
WHERE part_number IS NOT NULL GROUP BY part_number
HAVING COUNT(*) >= 0.02 * (SELECT COUNT(*) FROM parts_detail WHERE part_number IS NOT NULL)
"""


def sample_orders_for_review(spark, tables_dir):
    return reporting.sample_orders_for_review(_t(spark, tables_dir).repair_orders)


# --------------------------------------------------------------------------- quality rules

def quality_rule_counts(spark, tables_dir, observation: Observation | None = None):
    """Violations per order rule; the counts are also recorded as metrics of the run."""
    orders = _t(spark, tables_dir).repair_orders
    return reporting.rule_counts(orders, reporting.order_rules(),
                                 observation or Observation("order_quality"))


QUALITY_RULE_COUNTS_SQL = """
SELECT 'odometer_backwards' AS rule,
       COUNT(*) FILTER (WHERE miles_in IS NOT NULL AND miles_out IS NOT NULL AND miles_out < miles_in) AS violations,
       COUNT(*) AS checked FROM repair_orders
UNION ALL SELECT 'total_charges_missing', COUNT(*) FILTER (WHERE total_charges IS NULL), COUNT(*) FROM repair_orders
UNION ALL SELECT 'total_due_missing', COUNT(*) FILTER (WHERE total_due IS NULL), COUNT(*) FROM repair_orders
"""


def split_by_rules(df: DataFrame, rules: dict, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid rows and the quarantine (with ``failed_rules``) in one pass.

    Rows are written once, partitioned by status; each status folder is a table.
    Returns scans of the valid and quarantined tables.
    """
    flagged = (df.withColumn("failed_rules", reporting.failed_rules(rules))
               .withColumn("status", F.when(F.size("failed_rules") > 0, F.lit("quarantine"))
                           .otherwise(F.lit("valid"))))
    stored = refresh_table(flagged, output_dir, partition_by=["status"])
    # Filters on the partition column prune to one status folder.
    valid = stored.where(F.col("status") == "valid").drop("status", "failed_rules")
    quarantine = stored.where(F.col("status") == "quarantine").drop("status")
    return valid, quarantine


def quarantine_invalid_orders(spark, tables_dir, output_dir: str | None = None):
    out = output_dir or new_run_dir(spark, "order_quality")
    _, quarantine = split_by_rules(_t(spark, tables_dir).repair_orders,
                                   reporting.order_rules(), out)
    return quarantine.select(*reporting.ORDER_COLUMNS, "failed_rules")


QUARANTINE_INVALID_ORDERS_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN miles_in IS NOT NULL AND miles_out IS NOT NULL AND miles_out < miles_in
           THEN 'odometer_backwards' END,
      CASE WHEN total_charges IS NULL THEN 'total_charges_missing' END,
      CASE WHEN total_due IS NULL THEN 'total_due_missing' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM repair_orders)
WHERE len(failed_rules) > 0
"""


def comeback_candidates(spark, tables_dir):
    """Vehicles with the same operation code on two or more orders."""
    t = _t(spark, tables_dir)
    return reporting.comeback_candidates(t.repair_orders, t.service_lines)


COMEBACK_CANDIDATES_SQL = """
SELECT r.vin, s.op_code, COUNT(DISTINCT r.ro_number) AS n_orders,
       MIN(r.miles_in) AS first_miles, MAX(r.miles_in) AS last_miles
FROM repair_orders r JOIN (SELECT DISTINCT ro_number, op_code FROM service_lines
                           WHERE op_code IS NOT NULL) s ON r.ro_number = s.ro_number
WHERE r.vin IS NOT NULL AND NOT regexp_matches(r.vin, '^\\s*$')
GROUP BY r.vin, s.op_code HAVING COUNT(DISTINCT r.ro_number) >= 2
"""


def parts_used_together(spark, tables_dir):
    """Pairs of parts used on the same orders, to plan kits and stock."""
    return reporting.parts_used_together(_t(spark, tables_dir).parts_detail)


PARTS_USED_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT ro_number, part_number FROM parts_detail
              WHERE NOT regexp_matches(part_number, '^\\s*$')),
uses AS (SELECT part_number, COUNT(*) AS n FROM held GROUP BY part_number),
pairs AS (SELECT a.part_number AS part_a, b.part_number AS part_b, COUNT(*) AS num_orders
          FROM held a JOIN held b ON a.ro_number = b.ro_number AND a.part_number < b.part_number
          GROUP BY ALL)
SELECT part_a, part_b, num_orders, num_orders / a.n AS share_a, num_orders / b.n AS share_b,
       num_orders * (SELECT COUNT(DISTINCT ro_number) FROM held) / (a.n * b.n) AS lift
FROM pairs JOIN uses a ON a.part_number = part_a JOIN uses b ON b.part_number = part_b
"""
