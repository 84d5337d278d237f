"""Hand-derived results of the worked example (row order asserted where the
dataset is presented sorted)."""

from __future__ import annotations

from decimal import Decimal

import pytest

from recurring_analytics.operators import churn, cohorts, forecast, reports, revenue, risk, usage
from tests.fixtures import WorkedExample, d


@pytest.fixture(scope="module")
def ex(spark):
    return WorkedExample(spark)


@pytest.fixture(scope="module")
def bridge(ex):
    return revenue.mrr_bridge(ex.invoices, ex.subscriptions, ex.AS_OF)


def test_mrr_bridge(bridge):
    rows = [tuple(r) for r in bridge.orderBy("month_date").collect()]
    expected = [
        (d(1, 1), 186, 0, 0, 0, 186, 186),
        (d(2, 1), 0, 0, 0, -29, -29, 157),
        (d(3, 1), 79, 0, -29, 0, 50, 207),
        (d(4, 1), 0, 70, 0, -297, -227, -20),
        (d(5, 1), 0, 0, 0, 0, 0, -20),
    ]
    assert rows == [(m, *[Decimal(v) for v in vals]) for m, *vals in expected]


def test_bridge_equals_ledger_aggregate(ex, bridge):
    ledger = revenue.mrr_movements(ex.invoices, ex.subscriptions, ex.AS_OF)
    churn_rows = ledger.where("movement_type = 'Churn'").collect()
    # All three of B's invoices churn, plus C's one.
    assert sorted(float(r.mrr_change) for r in churn_rows) == [-99.0, -99.0, -99.0, -29.0]
    net = {r.month_date: r.net for r in ledger.groupBy("month_date").agg({"mrr_change": "sum"}).toDF("month_date", "net").collect()}
    assert {r.month_date: r.net_new_mrr for r in bridge.collect()} == net


def test_revenue_kpis(bridge):
    row = reports.revenue_kpis(bridge).first()
    assert row.month_date == d(5, 1)
    assert row.current_mrr == Decimal("-20.00")
    assert row.mrr_growth_pct == 0
    assert row.arr == Decimal("-240.00")
    assert row.net_new_mrr == Decimal("0.00")
    cards = reports.revenue_kpi_cards(reports.revenue_kpis(bridge)).first()
    assert (cards.current_mrr_label, cards.growth_label, cards.arr_label) == ("$-20.00", "0.0%", "$-240.00")


def test_mrr_forecast(bridge):
    trend = forecast.mrr_trend(bridge).first()
    assert trend.slope == pytest.approx(-17720 / 8942, rel=1e-12)
    rows = forecast.mrr_forecast(bridge).orderBy("month_date").collect()
    assert [r.month_date for r in rows] == [d(m, 1) for m in range(6, 12)]
    assert [r.forecasted_mrr for r in rows] == [-78.33, -137.78, -199.21, -260.64, -320.09, -381.52]


def test_churn_metrics(ex):
    rows = churn.churn_metrics(ex.subscriptions, ex.invoices, ex.payments, ex.AS_OF)
    got = [tuple(r) for r in rows.orderBy("month_date").collect()]
    assert got == [
        (d(1, 1), 3, 0, 1, Decimal("33.33"), Decimal("29.00")),
        (d(2, 1), 1, 1, 0, Decimal("100.00"), Decimal("99.00")),
        (d(3, 1), 3, 1, 1, Decimal("66.67"), Decimal("128.00")),
        (d(4, 1), 2, 0, 0, Decimal("0.00"), Decimal("0.00")),
    ]


def test_cohort_retention(ex):
    rows = cohorts.cohort_retention(ex.subscriptions, ex.invoices)
    got = [tuple(r) for r in rows.orderBy("cohort_month", "month_index").collect()]
    assert got == [
        (d(1, 1), 4, 0, 3, Decimal("75.00")),
        (d(1, 1), 4, 1, 1, Decimal("25.00")),
        (d(1, 1), 4, 2, 2, Decimal("50.00")),
        (d(1, 1), 4, 3, 2, Decimal("50.00")),
        (d(3, 1), 1, 0, 1, Decimal("100.00")),
        (d(3, 1), 1, 2, 1, Decimal("100.00")),
        (d(3, 1), 1, 3, 1, Decimal("100.00")),
    ]


def test_usage_signals(ex):
    rows = usage.usage_signals(ex.usage_events, ex.support_tickets, ex.subscriptions).collect()
    assert len(rows) == 13
    a_march = [r for r in rows if r.customer_id == "A" and r.month_date == d(3, 1)]
    assert [(r.total_login_events, r.total_feature_actions, r.support_tickets, r.usage_segment) for r in a_march] == [
        (2, 51, 2, "High (Power User)")
    ]
    churned = [(r.customer_id, r.month_date) for r in rows if r.is_churned_this_month == 1]
    assert churned == [("B", d(3, 1))]
    bands = {(r.customer_id, r.month_date): r.usage_segment for r in rows}
    assert bands[("B", d(3, 1))] == "Low Risk (Low Usage)"
    others = {k: v for k, v in bands.items() if k not in {("A", d(3, 1)), ("B", d(3, 1))}}
    assert set(others.values()) == {"Medium (Healthy)"}
    assert all(r.customer_id != "F" for r in rows)


def test_risk_segments(ex):
    rows = risk.risk_segments(ex.subscriptions, ex.usage_events, ex.support_tickets, ex.AS_OF).collect()
    got = sorted(
        (r.customer_id, r.tenure_days, r.current_usage, r.previous_usage, r.usage_drop, r.risk_level)
        for r in rows
    )
    assert got == sorted(
        [("A", 134, 35, 51, 16, "High Risk")]
        + [("C", 35, 10, 10, 0, "Low Risk")] * 4
        + [
            ("D", 71, 10, 16, 6, "High Risk"),
            ("F", 130, 0, 0, 0, "High Risk"),
            ("G", 90, 10, 16, 6, "Medium Risk"),
            ("H", 103, 35, 50, 15, "Medium Risk"),
        ]
    )
    dist = [tuple(r) for r in risk.risk_distribution(risk.risk_segments(ex.subscriptions, ex.usage_events, ex.support_tickets, ex.AS_OF)).collect()]
    assert dist == [("Low Risk", 4), ("High Risk", 3), ("Medium Risk", 2)]


def test_risk_segments_distinct(ex):
    rows = risk.risk_segments_distinct(ex.subscriptions, ex.usage_events, ex.support_tickets, ex.AS_OF)
    got = {r.subscription_id: r.risk_level for r in rows.collect()}
    assert got == {
        "sA": "High Risk",
        "sC2": "Low Risk",
        "sD": "High Risk",
        "sF": "High Risk",
        "sG": "Medium Risk",
        "sH": "Medium Risk",
    }
