"""Reports on returning vehicles, as jobs of ``(spark, tables_dir)`` over ``visit_lines.parquet``.

The DuckDB statement beside each job states its result independently of Spark.
"""

from __future__ import annotations

from formfold.operators import visits
from formfold.sources.tables import read_table


def comeback_rate_by_technician(spark, tables_dir):
    """Per technician, the share of operations that the vehicle needed again within 30 days."""
    return visits.comeback_rates(read_table(spark, tables_dir, "visit_lines"))


COMEBACK_RATE_BY_TECHNICIAN_SQL = """
WITH known AS (SELECT * FROM visit_lines WHERE opened_on IS NOT NULL AND op_code IS NOT NULL
               AND vin IS NOT NULL AND NOT regexp_matches(vin, '^\\s*$')),
judged AS (SELECT technician, EXISTS (
             SELECT 1 FROM known b WHERE b.vin = a.vin AND b.op_code = a.op_code AND b.ro_number <> a.ro_number
             AND b.opened_on - a.opened_on BETWEEN 1 AND 30) AS again
           FROM known a WHERE technician IS NOT NULL
           AND opened_on <= (SELECT max(opened_on) FROM visit_lines) - 30)
SELECT technician, COUNT(*) AS num_operations, COUNT(*) FILTER (WHERE again) AS num_comebacks,
       COUNT(*) FILTER (WHERE again) / COUNT(*) AS comeback_rate
FROM judged GROUP BY technician
"""


def vehicle_retention_by_month(spark, tables_dir):
    """Of the vehicles first seen in a month, how many are back in each later month."""
    return visits.retention_by_month(read_table(spark, tables_dir, "visit_lines"))


VEHICLE_RETENTION_BY_MONTH_SQL = """
WITH months AS (SELECT DISTINCT vin, date_trunc('month', opened_on) AS month FROM visit_lines
                WHERE opened_on IS NOT NULL AND vin IS NOT NULL AND NOT regexp_matches(vin, '^\\s*$')),
cohorts AS (SELECT vin, min(month) AS cohort_month FROM months GROUP BY vin),
sizes AS (SELECT cohort_month, COUNT(*) AS size FROM cohorts GROUP BY cohort_month)
SELECT CAST(cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       COUNT(*) AS num_vehicles, COUNT(*) / any_value(size) AS share
FROM months JOIN cohorts USING (vin) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month
"""
