"""Physical plans: native expressions only, filters and columns at the scan."""

from __future__ import annotations

import pytest

from recurring_analytics.operators import oracle_queries
from recurring_analytics.plans import jobs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan


@pytest.mark.parametrize(
    "name,pushed",
    [
        ("customer_monthly_revenue", "LessThanOrEqual(invoice_date,2024-06-15)"),
        ("churn_metrics", "LessThan(invoice_date,2024-06-01)"),
        ("unpaid_invoices", "LessThanOrEqual(invoice_date,2024-06-15)"),
    ],
)
def test_date_filters_reach_the_scan(spark, data_dir, name, pushed):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert pushed in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.monthly_usage(spark, f"{data_dir}/sf0.001"))
    assert "feature_name" not in plan


def test_bridge_sort_adds_no_exchange(spark, data_dir):
    bridge = jobs.mrr_bridge(spark, f"{data_dir}/sf0.001")
    bridge.collect()
    final = bridge._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in final.lower()


def _children(node):
    name = node.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return [node.executedPlan()]
    if name.endswith("QueryStageExec"):
        return [node.plan()]
    if name == "ReusedExchangeExec":
        return [node.child()]
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _raw_rows_shuffled(node, table: str, below_exchange: bool = False) -> bool:
    """True if some exchange receives rows of ``table``'s scan with no aggregate between."""
    name = node.getClass().getSimpleName()
    if name == "FileSourceScanExec" and table in node.toString():
        return below_exchange
    if "Aggregate" in name:
        below_exchange = False
    if name in ("ShuffleExchangeExec",):
        below_exchange = True
    return any(_raw_rows_shuffled(child, table, below_exchange) for child in _children(node))


@pytest.mark.parametrize(
    "name",
    [
        "monthly_usage",
        "monthly_active_customers",
        "customer_usage_totals",
        "usage_signals",
        "usage_signals_per_customer",
        "risk_segments",
        "risk_segments_distinct",
        "usage_histogram",
        "usage_density",
        "constraint_violations",
    ],
)
def test_usage_events_are_aggregated_before_any_shuffle(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.01")
    df.collect()
    assert not _raw_rows_shuffled(df._jdf.queryExecution().executedPlan(), "usage_events")


def test_raw_row_shuffle_is_detected(spark, data_dir):
    from recurring_analytics.sources.warehouse import read_table

    df = read_table(spark, f"{data_dir}/sf0.01", "usage_events").repartition(4, "customer_id")
    df.collect()
    assert _raw_rows_shuffled(df._jdf.queryExecution().executedPlan(), "usage_events")
