"""Results worked out by hand for the datasets that restate, count or reshape others."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from recurring_analytics.operators import churn, cohorts, forecast, profiling, reports, revenue, staging, usage
from recurring_analytics.plans import marts
from tests.fixtures import WorkedExample, d, frame, ts

TOTALS = [186, 157, 207, -20, -20]


@pytest.fixture(scope="module")
def ex(spark):
    return WorkedExample(spark)


@pytest.fixture(scope="module")
def bridge(ex):
    return revenue.mrr_bridge(ex.invoices, ex.subscriptions, ex.AS_OF)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_staged_subscriptions(spark):
    subs = frame(spark, "subscriptions", [("a", "A", 1, d(1, 1), None, "Active", "ÉTÉ Price "), ("b", None, None, None, d(2, 1), "active", None)])
    assert rows(staging.stg_subscriptions(subs)) == [
        ("a", "A", 1, d(1, 1), dt.date(2099, 12, 31), "Active", "été price ", True),
        ("b", None, None, None, d(2, 1), "active", None, False),
    ]


def test_subscriptions_as_seen_on_a_day(ex):
    seen = {r.subscription_id: (r.end_date, r.status, r.cancellation_reason) for r in staging.subscriptions_censored(ex.subscriptions, d(1, 31)).collect()}
    assert seen["sB"] == (None, "Active", None)
    assert seen["sC1"] == (d(1, 31), "Cancelled", "Support")
    assert seen["sE"] == (None, "Paused", None) and len(seen) == 9


def test_invoices_by_churn_type(ex):
    found = {(r.invoice_id, r.payment_status): r.churn_type for r in churn.invoice_churn_status(ex.subscriptions, ex.invoices, ex.payments).collect()}
    expected = dict.fromkeys(found, "Active") | {("iA3", "Failed"): "Involuntary", ("iC1", "Failed"): "Involuntary"}
    # B ends on the first of March, which still counts for February.
    expected |= {("iB2", "Paid"): "Voluntary", ("iB3", "Paid"): "Voluntary"}
    assert found == expected and len(found) == 13 and ("iD1", None) in found


def test_counts_per_customer(spark, ex):
    events = [("A", "x", ts(3, 1), 5), ("A", "y", ts(3, 31), None), ("A", "x", ts(4, 1), -2), (None, "x", None, None), ("B", "x", ts(3, 1), None)]
    events = frame(spark, "usage_events", events)
    assert rows(usage.monthly_usage(events)) == rows(
        spark.createDataFrame([("A", d(3, 1), 2, 5), ("A", d(4, 1), 1, -2), (None, None, 1, None), ("B", d(3, 1), 1, None)], "a string, b date, c long, d long")
    )
    assert rows(usage.customer_usage_totals(events)) == [("A", 3), ("B", 0)]
    assert rows(usage.monthly_tickets(ex.support_tickets)) == [("A", d(3, 1), 2), ("F", d(4, 1), 1)]
    assert dict(rows(cohorts.customer_cohorts(ex.subscriptions))) == {
        "A": d(1, 1), "B": d(1, 1), "C": d(1, 1), "D": d(3, 1), "E": d(2, 1), "F": d(1, 1), "G": d(2, 1), "H": d(2, 1),
    }
    assert rows(reports.status_counts(ex.subscriptions)) == [("Active", 6), ("Cancelled", 2), ("Paused", 1)]


def test_long_forms(ex, bridge):
    long = {(r.month_date, r.variable): r.value for r in reports.mrr_bridge_long(bridge).collect()}
    assert len(long) == 20 and sorted(v for (m, _), v in long.items() if m == d(4, 1)) == [-297, 0, 0, 70]
    metrics = churn.churn_metrics(ex.subscriptions, ex.invoices, ex.payments, ex.AS_OF)
    wide = {r.month_date: (r.voluntary_churn_count, r.involuntary_churn_count) for r in metrics.collect()}
    assert wide == {d(1, 1): (0, 1), d(2, 1): (1, 0), d(3, 1): (1, 1), d(4, 1): (0, 0)}
    long = {(r.month_date, r.variable): r.value for r in reports.churn_types_long(metrics).collect()}
    assert long == {(m, name): v for m, counts in wide.items() for name, v in zip(reports.CHURN_COUNTS, counts)}


def test_forecasts_as_reported(bridge):
    # Least squares on the positions 0 to 4: mean 102, slope (-2*186 - 157 - 20 - 2*20) / 10.
    by_index = forecast.mrr_forecast_by_index(bridge).orderBy("month_index").collect()
    assert [r.month_index for r in by_index] == [5, 6, 7, 8, 9, 10]
    assert [r.forecasted_mrr for r in by_index] == pytest.approx([102 - 58.9 * (i - 2) for i in range(5, 11)])
    future = forecast.mrr_forecast(bridge)
    assert [r.month for r in forecast.forecast_report(future).orderBy("month").collect()] == [f"2023-{m:02}" for m in range(6, 12)]
    series = forecast.actual_vs_forecast(bridge, future).orderBy("month_date").collect()
    assert [r.Type for r in series] == ["Actual"] * 5 + ["Forecast"] * 6
    assert [r.MRR for r in series[:5]] == TOTALS
    assert [r.MRR for r in series[5:]] == [r.forecasted_mrr for r in future.orderBy("month_date").collect()]


def test_density_of_two_customers(spark):
    totals = spark.createDataFrame([("A", 0), ("B", 10)], "customer_id string, usage_count long")
    curve = profiling.usage_density(totals).orderBy("point").collect()
    width = math.sqrt(50) * 2**-0.2
    at = lambda x: sum(math.exp(-(((x - v) / width) ** 2) / 2) for v in (0, 10)) / (2 * width * math.sqrt(2 * math.pi))
    assert (curve[0].x, curve[-1].x) == (0, 10)
    assert [r.density for r in curve] == pytest.approx([at(r.x) for r in curve])
    assert curve[0].scaled_count == pytest.approx(at(0) * 2 * 10 / 30)


def test_marts_are_published_and_stored_alike(spark, ex, tmp_path):
    for name in ("subscriptions", "invoices", "payments", "usage_events", "support_tickets"):
        getattr(ex, name).write.parquet(f"{tmp_path}/{name}")
    expected = {"stg_subscriptions": 9, "core_mrr_movements": 5, "core_churn_metrics": 4}
    views = dict(map(tuple, marts.published_views(spark, str(tmp_path), ex.AS_OF).collect()))
    assert views.items() >= expected.items() and len(views) == 5
    totals = spark.sql("SELECT total_mrr FROM core_mrr_movements ORDER BY month_date").collect()
    assert [r.total_mrr for r in totals] == [Decimal(v) for v in TOTALS]
    assert dict(map(tuple, marts.materialize_marts(spark, str(tmp_path), f"{tmp_path}/out", ex.AS_OF).collect())) == views
