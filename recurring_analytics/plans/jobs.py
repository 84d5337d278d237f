"""One job per dataset, each ``(spark, tables_dir, ...) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from recurring_analytics import DEFAULT_AS_OF
from recurring_analytics.operators import (
    billing,
    churn,
    cohorts,
    forecast,
    identifiers,
    lifecycle,
    profiling,
    quality,
    reports,
    revenue,
    risk,
    staging,
    usage,
)
from recurring_analytics.sources.warehouse import Tables

AsOf = dt.date | str


# Staging and billing -------------------------------------------------------


def stg_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions with open ends set to 2099-12-31, lower-cased reasons and an exact active flag."""
    return staging.stg_subscriptions(Tables(spark, tables_dir).subscriptions)


def subscriptions_censored(spark: SparkSession, tables_dir: str, cutoff: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Subscriptions as known on the cutoff date."""
    return staging.subscriptions_censored(Tables(spark, tables_dir).subscriptions, cutoff)


def billing_schedule(spark: SparkSession, tables_dir: str, cutoff: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Invoices each subscription should have had, every 30 days up to the cutoff."""
    t = Tables(spark, tables_dir)
    return billing.billing_schedule(t.subscriptions, t.subscription_plans, cutoff)


def billing_reconciliation(spark: SparkSession, tables_dir: str, cutoff: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Expected against billed invoices per subscription and date."""
    t = Tables(spark, tables_dir)
    return billing.billing_reconciliation(t.subscriptions, t.subscription_plans, t.invoices, cutoff)


def stg_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reconciled row per CRM customer id."""
    return staging.stg_customers(Tables(spark, tables_dir).customers)


# Revenue ------------------------------------------------------------------


def customer_monthly_revenue(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Gross invoiced amount per customer month up to the as-of date."""
    t = Tables(spark, tables_dir)
    return revenue.customer_monthly_revenue(t.invoices, t.subscriptions, as_of)


def mrr_movements(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Ledger of new, expansion, contraction, no-change and churn movements."""
    t = Tables(spark, tables_dir)
    return revenue.mrr_movements(t.invoices, t.subscriptions, as_of)


def mrr_bridge(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Monthly MRR bridge with the running total."""
    t = Tables(spark, tables_dir)
    return revenue.mrr_bridge(t.invoices, t.subscriptions, as_of)


def mrr_bridge_last_invoice_churn(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """MRR bridge with churn valued at the last billed amount."""
    t = Tables(spark, tables_dir)
    return revenue.mrr_bridge_last_invoice_churn(t.invoices, t.subscriptions, as_of)


def revenue_by_country(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Monthly invoiced revenue per customer country."""
    t = Tables(spark, tables_dir)
    return revenue.revenue_by_country(t.invoices, t.subscriptions, t.customers, as_of)


def mrr_by_plan(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Monthly invoiced revenue, subscriptions and customers per plan."""
    t = Tables(spark, tables_dir)
    return revenue.mrr_by_plan(t.invoices, t.subscriptions, t.subscription_plans, as_of)


def net_revenue_retention(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Twelve-month net and gross revenue retention per base month."""
    t = Tables(spark, tables_dir)
    return revenue.net_revenue_retention(t.invoices, t.subscriptions, as_of)


def revenue_kpis(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Current MRR, growth, ARR and net new MRR of the latest bridge month."""
    return reports.revenue_kpis(mrr_bridge(spark, tables_dir, as_of))


def revenue_kpi_cards(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Display labels of the headline revenue figures."""
    return reports.revenue_kpi_cards(revenue_kpis(spark, tables_dir, as_of))


def mrr_bridge_long(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The four bridge components in long form."""
    return reports.mrr_bridge_long(mrr_bridge(spark, tables_dir, as_of))


# Forecast -----------------------------------------------------------------


def mrr_trend(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Least-squares line of total MRR on day ordinals."""
    return forecast.mrr_trend(mrr_bridge(spark, tables_dir, as_of))


def mrr_forecast(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Six-month MRR forecast from the trend."""
    return forecast.mrr_forecast(mrr_bridge(spark, tables_dir, as_of))


def mrr_forecast_by_index(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Six-step MRR forecast on series positions."""
    return forecast.mrr_forecast_by_index(mrr_bridge(spark, tables_dir, as_of))


def forecast_report(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The forecast with a yyyy-MM month label."""
    return forecast.forecast_report(mrr_forecast(spark, tables_dir, as_of))


def actual_vs_forecast(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """History and forecast of total MRR as one tagged series."""
    bridge = mrr_bridge(spark, tables_dir, as_of)
    return forecast.actual_vs_forecast(bridge, forecast.mrr_forecast(bridge))


# Churn and payments -------------------------------------------------------


def invoice_churn_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice and payment attempt with its churn type."""
    t = Tables(spark, tables_dir)
    return churn.invoice_churn_status(t.subscriptions, t.invoices, t.payments)


def churn_metrics(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Monthly customers, churn counts, churn rate and lost revenue."""
    t = Tables(spark, tables_dir)
    return churn.churn_metrics(t.subscriptions, t.invoices, t.payments, as_of)


def churn_types_long(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Monthly churn counts in long form."""
    return reports.churn_types_long(churn_metrics(spark, tables_dir, as_of))


def churn_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled subscriptions and customers per lower-cased reason."""
    return churn.churn_reason_counts(Tables(spark, tables_dir).subscriptions)


def failed_payment_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices with a failed attempt and how many were paid, per month."""
    t = Tables(spark, tables_dir)
    return churn.failed_payment_recovery(t.invoices, t.payments)


def unpaid_invoices(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Invoices due by the as-of date without a successful payment."""
    t = Tables(spark, tables_dir)
    return churn.unpaid_invoices(t.invoices, t.payments, as_of)


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions per status value."""
    return reports.status_counts(Tables(spark, tables_dir).subscriptions)


# Cohorts ------------------------------------------------------------------


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's signup cohort month."""
    return cohorts.customer_cohorts(Tables(spark, tables_dir).subscriptions)


def cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed months of each customer with their cohort offset."""
    t = Tables(spark, tables_dir)
    return cohorts.cohort_activity(t.subscriptions, t.invoices)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each cohort billed in each later month."""
    t = Tables(spark, tables_dir)
    return cohorts.cohort_retention(t.subscriptions, t.invoices)


def cohort_retention_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort retention from distinct-count sketches."""
    t = Tables(spark, tables_dir)
    return cohorts.cohort_retention_approx(t.subscriptions, t.invoices)


def cohort_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention rates pivoted to cohort by month index."""
    return cohorts.cohort_matrix(cohort_retention(spark, tables_dir))


# Usage --------------------------------------------------------------------


def monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and feature actions per customer month."""
    return usage.monthly_usage(Tables(spark, tables_dir).usage_events)


def monthly_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support tickets per customer month."""
    return usage.monthly_tickets(Tables(spark, tables_dir).support_tickets)


def monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers with usage per month."""
    return usage.monthly_active_customers(Tables(spark, tables_dir).usage_events)


def monthly_active_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly active customers from distinct-count sketches."""
    return usage.monthly_active_customers_approx(Tables(spark, tables_dir).usage_events)


def usage_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-month engagement features, one copy per subscription."""
    t = Tables(spark, tables_dir)
    return usage.usage_signals(t.usage_events, t.support_tickets, t.subscriptions)


def usage_signals_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-month engagement features, one row per customer month."""
    t = Tables(spark, tables_dir)
    return usage.usage_signals_per_customer(t.usage_events, t.support_tickets, t.subscriptions)


def customer_usage_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime feature actions per customer."""
    return usage.customer_usage_totals(Tables(spark, tables_dir).usage_events)


def usage_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-bin histogram of lifetime actions per customer."""
    return profiling.usage_histogram(customer_usage_totals(spark, tables_dir))


def usage_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of lifetime actions per customer."""
    return profiling.usage_density(customer_usage_totals(spark, tables_dir))


def customer_usage_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lifetime actions."""
    return profiling.customer_usage_quantiles(customer_usage_totals(spark, tables_dir))


def usage_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage events numbered 1 to n without gaps."""
    return identifiers.usage_event_ids(Tables(spark, tables_dir).usage_events)


# Risk ---------------------------------------------------------------------


def risk_features(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Tenure and latest two months of usage per active subscription."""
    t = Tables(spark, tables_dir)
    return risk.risk_features(t.subscriptions, t.usage_events, as_of=as_of)


def risk_segments(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Rule-based churn risk level per risk feature row."""
    t = Tables(spark, tables_dir)
    return risk.risk_segments(t.subscriptions, t.usage_events, as_of=as_of)


def risk_segments_distinct(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Churn risk level, one row per active subscription."""
    t = Tables(spark, tables_dir)
    return risk.risk_segments_distinct(t.subscriptions, t.usage_events, as_of=as_of)


def risk_distribution(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Risk rows per level, largest first."""
    t = Tables(spark, tables_dir)
    return risk.risk_level_counts(t.subscriptions, t.usage_events, as_of=as_of)


def risk_backtest(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Risk levels of every past month against the cancellations of the month after."""
    t = Tables(spark, tables_dir)
    return risk.risk_backtest(t.subscriptions, t.usage_events, as_of)


# Lifecycle ----------------------------------------------------------------


def subscription_survival(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Survival of subscriptions per plan and month of life."""
    return lifecycle.subscription_survival(Tables(spark, tables_dir).subscriptions, as_of)


def early_feature_churn(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Share of customers lost later, with and without early use of each feature."""
    t = Tables(spark, tables_dir)
    return lifecycle.early_feature_churn(t.subscriptions, t.usage_events, as_of)


def segment_report(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Customers, lost customers and revenue per channel, country and industry."""
    t = Tables(spark, tables_dir)
    return lifecycle.segment_report(t.customers, t.subscriptions, t.invoices, as_of)


def plan_moves(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Returns, switches and additional subscriptions per pair of plans."""
    t = Tables(spark, tables_dir)
    return lifecycle.plan_moves(t.subscriptions, t.subscription_plans, as_of)


def customer_overview(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Subscriptions, revenue, unpaid bills, use and open tickets per customer."""
    return reports.customer_overview(Tables(spark, tables_dir), as_of)


def payment_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success of the attempt after a failed payment, by its number and the days waited."""
    t = Tables(spark, tables_dir)
    return churn.payment_retries(t.payments, t.invoices)


def recognized_revenue(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Revenue billed, earned and still owed as service per month."""
    t = Tables(spark, tables_dir)
    return billing.recognized_revenue(t.invoices, t.subscriptions, t.subscription_plans, as_of)


def forecast_backtest(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Forecasts of past month-ends against the MRR that came."""
    t = Tables(spark, tables_dir)
    return forecast.forecast_backtest(t.invoices, t.subscriptions, as_of)


# Data quality -------------------------------------------------------------


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of key, reference and required-date violations."""
    return quality.constraint_violations(Tables(spark, tables_dir))


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failing (row, check) pair of the seven tables."""
    return quality.quarantined_rows(Tables(spark, tables_dir))


def value_length_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text values longer than the declared column limits."""
    return quality.value_length_violations(Tables(spark, tables_dir))


def status_domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the documented code lists."""
    return quality.status_domain_violations(Tables(spark, tables_dir))
