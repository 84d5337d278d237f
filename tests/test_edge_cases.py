"""Edge cases: empty input, short series, NULLs and exact ties.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from recurring_analytics.functions.numeric import exact_percent
from recurring_analytics.operators import (
    churn,
    cohorts,
    forecast,
    profiling,
    reports,
    revenue,
    risk,
    staging,
    usage,
)
from tests.fixtures import d, frame, ts

M = Decimal


def test_empty_tables_give_empty_marts_with_schemas(spark):
    subs = frame(spark, "subscriptions", [])
    inv = frame(spark, "invoices", [])
    pay = frame(spark, "payments", [])
    events = frame(spark, "usage_events", [])
    tickets = frame(spark, "support_tickets", [])
    bridge = revenue.mrr_bridge(inv, subs)
    assert bridge.count() == 0
    assert bridge.columns[-1] == "total_mrr"
    assert forecast.mrr_forecast(bridge).count() == 0
    assert forecast.mrr_trend(bridge).count() == 0
    assert reports.revenue_kpis(bridge).count() == 0
    assert churn.churn_metrics(subs, inv, pay).count() == 0
    assert cohorts.cohort_retention(subs, inv).count() == 0
    assert usage.usage_signals(events, tickets, subs).count() == 0
    assert risk.risk_segments(subs, events, tickets).count() == 0
    totals = usage.customer_usage_totals(events)
    assert profiling.usage_histogram(totals).count() == 0
    assert profiling.usage_density(totals).count() == 0
    assert profiling.customer_usage_quantiles(totals).count() == 0


def test_one_month_gives_flat_forecast_and_null_growth(spark):
    subs = frame(spark, "subscriptions", [("s1", "c1", 1, d(1, 1), None, "Active", None)])
    inv = frame(spark, "invoices", [("i1", "s1", d(1, 5), M("50.00"), None)])
    bridge = revenue.mrr_bridge(inv, subs, d(12, 31))
    assert reports.revenue_kpis(bridge).first().mrr_growth_pct is None
    assert forecast.mrr_trend(bridge).first().slope == 0.0
    assert [r.forecasted_mrr for r in forecast.mrr_forecast(bridge).collect()] == [50.0] * 6
    assert [r.forecasted_mrr for r in forecast.mrr_forecast_by_index(bridge).collect()] == [50.0] * 6


def test_null_month_between_billed_months(spark):
    subs = frame(spark, "subscriptions", [("s1", "c1", 1, d(1, 1), None, "Active", None)])
    inv = frame(
        spark,
        "invoices",
        [("i1", "s1", d(1, 5), M("29.00"), None), ("i2", "s1", d(2, 5), None, None), ("i3", "s1", d(3, 5), M("29.00"), None)],
    )
    moves = revenue.mrr_movements(inv, subs, d(12, 31)).orderBy("month_date").collect()
    assert [(r.movement_type, r.mrr_change) for r in moves] == [
        ("New", M("29.00")),
        ("No Change", M("-29.00")),
        ("New", M("29.00")),
    ]


def test_null_status_is_inactive_and_not_scored(spark):
    subs = frame(spark, "subscriptions", [("s1", "c1", 1, d(1, 1), None, None, None)])
    assert staging.stg_subscriptions(subs).first().is_active is False
    assert risk.risk_segments(subs, frame(spark, "usage_events", []), frame(spark, "support_tickets", [])).count() == 0


def test_cancelled_without_end_date_never_churns(spark):
    subs = frame(spark, "subscriptions", [("s1", "c1", 1, d(1, 1), None, "Cancelled", "x")])
    inv = frame(spark, "invoices", [("i1", "s1", d(1, 5), M("29.00"), None)])
    pay = frame(spark, "payments", [("p1", "i1", "Paid", d(1, 5))])
    assert revenue.mrr_movements(inv, subs, d(12, 31)).where("movement_type = 'Churn'").count() == 0
    row = churn.churn_metrics(subs, inv, pay, d(12, 31)).first()
    assert (row.voluntary_churn_count, row.involuntary_churn_count) == (0, 0)


def test_two_failed_attempts_give_rate_of_200(spark):
    subs = frame(spark, "subscriptions", [("s1", "c1", 1, d(1, 1), None, "Active", None)])
    inv = frame(spark, "invoices", [("i1", "s1", d(1, 5), M("29.00"), None)])
    pay = frame(spark, "payments", [("p1", "i1", "Failed", d(1, 5)), ("p2", "i1", "Failed", d(1, 8))])
    row = churn.churn_metrics(subs, inv, pay, d(12, 31)).first()
    assert row.churn_rate_pct == M("200.00")
    assert row.lost_revenue == M("58.00")


def test_invoice_before_cohort_has_negative_index(spark):
    subs = frame(spark, "subscriptions", [("s1", "c1", 1, d(2, 1), None, "Active", None)])
    inv = frame(spark, "invoices", [("i1", "s1", d(1, 20), M("29.00"), None)])
    assert cohorts.cohort_activity(subs, inv).first().month_index == -1


@pytest.mark.parametrize(
    "part,whole,expected",
    [(23, 160, "14.38"), (1, 3, "33.33"), (2, 3, "66.67"), (1, 8, "12.50"), (1, 1600, "0.06"), (0, 5, "0.00")],
)
def test_exact_percent_rounds_ties_away_from_zero(spark, part, whole, expected):
    row = spark.range(1).select(exact_percent(F.lit(part), F.lit(whole)).alias("p")).first()
    assert row.p == M(expected)


def test_exact_percent_of_zero_is_null(spark):
    assert spark.range(1).select(exact_percent(F.lit(3), F.lit(0)).alias("p")).first().p is None


def test_drop_of_five_within_ninety_days_is_medium(spark):
    rows = spark.createDataFrame(
        [("c1", 1, 89, 10, 15), ("c2", 1, 89, 10, 16), ("c3", 1, None, 10, 16), ("c4", 1, 500, -3, -3)],
        "customer_id string, plan_id int, tenure_days int, current_usage long, previous_usage long",
    )
    got = {r.customer_id: r.risk_level for r in risk.score(rows).collect()}
    assert got == {"c1": "Medium Risk", "c2": "High Risk", "c3": "Medium Risk", "c4": "Low Risk"}


def test_equal_usage_fills_one_bin_and_has_no_density(spark):
    totals = spark.createDataFrame([("a", 7), ("b", 7), ("c", 7)], "customer_id string, usage_count long")
    hist = sorted(profiling.usage_histogram(totals).collect(), key=lambda r: r.bin)
    assert len(hist) == 30
    assert [r.customer_count for r in hist if r.customer_count] == [3]
    assert hist[0].lower_edge == 6.5 and hist[-1].upper_edge == 7.5
    assert profiling.usage_density(totals).count() == 0


def test_histogram_maximum_lands_in_last_bin(spark):
    totals = spark.createDataFrame([(str(i), i) for i in range(31)], "customer_id string, usage_count long")
    hist = {r.bin: r.customer_count for r in profiling.usage_histogram(totals).collect()}
    assert hist[30] == 2 and sum(hist.values()) == 31


def test_no_tickets_gives_zero_tickets(spark):
    subs = frame(spark, "subscriptions", [("s1", "c1", 1, d(1, 1), None, "Active", None)])
    events = frame(spark, "usage_events", [("c1", "export", ts(3, 1), 4), ("c1", "export", ts(4, 1), None)])
    rows = usage.usage_signals(events, frame(spark, "support_tickets", []), subs).collect()
    assert sorted((r.support_tickets, r.total_feature_actions) for r in rows) == [(0, 0), (0, 4)]


def test_schedule_skips_subscriptions_starting_after_cutoff(spark):
    from recurring_analytics.operators import billing

    plans = frame(spark, "subscription_plans", [(1, "Basic", "Monthly", M("29.00"), True)])
    subs = frame(
        spark,
        "subscriptions",
        [("s1", "c1", 1, d(7, 1), None, "Active", None), ("s2", "c2", 1, d(1, 1), d(2, 15), "Cancelled", None)],
    )
    rows = billing.billing_schedule(subs, plans, dt.date(2023, 6, 15)).collect()
    assert [(r.subscription_id, r.invoice_date, r.discount_amount) for r in rows] == [
        ("s2", d(1, 1), M("20.00")),
        ("s2", d(1, 31), M("20.00")),
    ]


def test_customer_dimension_reconciles_repeated_accounts(spark):
    customers = frame(
        spark,
        "customers",
        [
            ("c1", d(3, 1), "paid_social", "DE", "software"),
            ("c1", d(2, 1), "Paid  Social ", "FR", "Software"),
            ("c2", None, None, "Österreich", None),
            (None, d(1, 1), "ads", "DE", "x"),
        ],
    )
    rows = {r.customer_id: r for r in staging.stg_customers(customers).collect()}
    assert set(rows) == {"c1", "c2"}
    c1 = rows["c1"]
    assert (c1.signup_date, c1.acquisition_channel, c1.country, c1.industry, c1.source_rows) == (
        d(2, 1),
        "paid social",
        None,
        "software",
        2,
    )
    assert rows["c2"].country == "Österreich" and rows["c2"].acquisition_channel is None
