"""Signup cohorts and retention.

A customer's cohort is the month of their earliest subscription start. A
cohort cell (cohort month, month index) counts the cohort's customers billed
in the month ``month_index`` months after the cohort month; cells without a
billed customer have no row, so retention can rise again later.

Scale notes: billed months are reduced to distinct (customer, month) pairs
before meeting the cohorts, so the cohort join carries one row per customer
month. Cohort sizes have one row per calendar month, so adaptive execution
measures them small and broadcasts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurring_analytics.functions.dates import month_index, month_start
from recurring_analytics.functions.numeric import exact_percent
from recurring_analytics.sources.warehouse import checkpoint_base

# Register count of the approximate distinct sketches (2^14): relative
# standard error about 0.8%, so a 5% error is over six standard errors.
SKETCH_LG_K = 14


def customer_cohorts(subscriptions: DataFrame) -> DataFrame:
    """One row per customer_id (NULL included) with the month of the first start."""
    return subscriptions.groupBy("customer_id").agg(
        month_start(F.min("start_date")).alias("cohort_month")
    )


def _billed_months(subscriptions: DataFrame, invoices: DataFrame) -> DataFrame:
    inv = invoices.select("subscription_id", "invoice_date")
    subs = subscriptions.select("subscription_id", "customer_id")
    return inv.join(subs, "subscription_id").select(
        "customer_id", month_start("invoice_date").alias("active_month")
    )


def cohort_activity(subscriptions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each distinct billed (customer, month) with its offset from the cohort month.

    No date limit applies; a month before the cohort gives a negative index.
    """
    billed = _billed_months(subscriptions, invoices).distinct()
    cohorts = customer_cohorts(subscriptions).where(F.col("customer_id").isNotNull())
    return billed.join(cohorts, "customer_id").select(
        "customer_id",
        "cohort_month",
        "active_month",
        month_index(F.col("active_month"), F.col("cohort_month")).alias("month_index"),
    )


def _cohort_sizes(subscriptions: DataFrame) -> DataFrame:
    return (
        customer_cohorts(subscriptions)
        .where(F.col("customer_id").isNotNull() & F.col("cohort_month").isNotNull())
        .groupBy("cohort_month")
        .agg(F.count(F.lit(1)).alias("initial_customers"))
    )


def cohort_retention(subscriptions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Share of each cohort billed in each later month (sparse cells).

    ``cohort_activity`` is distinct per (customer, active month) and the month
    index is a function of the active month, so counting rows of a cell
    counts distinct customers.
    """
    cells = (
        cohort_activity(subscriptions, invoices)
        .where(F.col("cohort_month").isNotNull())
        .groupBy("cohort_month", "month_index")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return cells.join(_cohort_sizes(subscriptions), "cohort_month").select(
        "cohort_month",
        "initial_customers",
        "month_index",
        "active_customers",
        exact_percent(F.col("active_customers"), F.col("initial_customers")).alias(
            "retention_rate_pct"
        ),
    ).orderBy("cohort_month", "month_index")


def cohort_retention_approx(subscriptions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Cohort retention with mergeable distinct-count sketches.

    Subscriptions get their customer's cohort month first, so invoices are
    joined once and go straight into a per-cell sketch (partial sketches are
    merged map-side), skipping the exact distinct step. Sketches count
    small sets exactly and stay within about 5% beyond.
    """
    cohorts = customer_cohorts(subscriptions).where(
        F.col("customer_id").isNotNull() & F.col("cohort_month").isNotNull()
    )
    sizes = cohorts.groupBy("cohort_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_LG_K)).alias(
            "initial_customers"
        )
    )
    owners = subscriptions.select("subscription_id", "customer_id").join(cohorts, "customer_id")
    cells = (
        invoices.select("subscription_id", month_start("invoice_date").alias("active_month"))
        .join(owners, "subscription_id")
        .groupBy(
            "cohort_month",
            month_index(F.col("active_month"), F.col("cohort_month")).alias("month_index"),
        )
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_LG_K)).alias(
                "active_customers"
            )
        )
    )
    return cells.join(sizes, "cohort_month").select(
        "cohort_month",
        "initial_customers",
        "month_index",
        "active_customers",
        exact_percent(F.col("active_customers"), F.col("initial_customers")).alias("retention_rate_pct"),
    )


def cohort_matrix(retention: DataFrame) -> DataFrame:
    """Retention rates pivoted to one row per cohort (as ``yyyy-MM-dd`` text)
    and one column per month index; missing cells stay NULL.

    The pivot values are the month indexes present. The small retention table
    is checkpointed first, so finding them does not compute it twice.
    """
    checkpoint_base(retention.sparkSession)
    rows = retention.where(F.col("month_index").isNotNull()).select(
        F.col("cohort_month").cast("string").alias("cohort_month"),
        "month_index",
        "retention_rate_pct",
    ).checkpoint()
    pivoted = rows.groupBy("cohort_month").pivot("month_index").agg(F.max("retention_rate_pct"))
    return pivoted.orderBy("cohort_month")
