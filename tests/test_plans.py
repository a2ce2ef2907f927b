"""Physical-plan properties that keep the jobs cheap on large inputs."""

import json

import pytest

from formfold.operators import  envelopes, parsing, reporting
from formfold.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def static_plans(spark):
    """Plans without run-time re-planning, so the shape under test is the one chosen."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_lines_are_reduced_before_the_join(spark, odd, static_plans):
    t = Tables(spark, odd)
    plan = _plan(reporting.revenue_by_advisor(t.repair_orders, t.service_lines))
    join_at = plan.index("Join")
    assert "partial_sum(line_subtotal" in plan[join_at:]
    assert "PushedFilters: [IsNotNull(pay_type), EqualTo(pay_type,CUST)" in plan


def test_scans_read_only_needed_columns(spark, odd, static_plans):
    plan = _plan(reporting.technician_productivity(Tables(spark, odd).service_lines))
    assert "ReadSchema: struct<technician:string,labor_hours:double>" in plan


def test_top_k_keeps_bounded_state(spark, odd, static_plans):
    plan = _plan(reporting.top_parts(Tables(spark, odd).parts_detail))
    assert "TakeOrderedAndProject" in plan


def test_envelopes_are_read_once(spark, odd):
    """An envelope is read twice at most, as a whole and to see its end, and each item once."""
    extracted = Tables(spark, odd).ro_extractions
    for df, reads in ((envelopes.flatten_orders(extracted), 2), (envelopes.flatten_parts(extracted), 4)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json") == reads
