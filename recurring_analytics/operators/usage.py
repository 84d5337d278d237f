"""Product usage and support signals per customer month.

Customer ids are compared exactly (case and spaces count) and need not exist
in ``customers``. ``total_login_events`` counts every event, whatever its
feature.

Scale notes: usage events are the largest table and one customer can hold a
large share of them. Every aggregate here is a partial (map-side) aggregate
first, so a hot customer costs one row per task in the shuffle; the usage and
ticket aggregates are joined only after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurring_analytics.functions.dates import month_start
from recurring_analytics.functions.rules import usage_segment
from recurring_analytics.operators.cohorts import SKETCH_LG_K


def monthly_usage(usage_events: DataFrame) -> DataFrame:
    """Events and summed feature actions per (customer_id, month_date).

    NULL customers and NULL months are groups of their own; zero, negative
    and extreme counts are summed as they are, NULL counts skipped.
    """
    return usage_events.groupBy("customer_id", month_start("event_date").alias("month_date")).agg(
        F.count(F.lit(1)).alias("total_login_events"),
        F.sum("usage_count").cast("long").alias("total_feature_actions"),
    )


def monthly_tickets(support_tickets: DataFrame) -> DataFrame:
    """Tickets per (customer_id, month_date); NULL keys form their own groups."""
    return support_tickets.groupBy(
        "customer_id", month_start("ticket_date").alias("month_date")
    ).agg(F.count(F.lit(1)).alias("ticket_count"))


def monthly_active_customers(usage_events: DataFrame) -> DataFrame:
    """Distinct non-NULL customers with any event per month (NULL dates left out)."""
    return (
        usage_events.where(F.col("event_date").isNotNull())
        .groupBy(month_start("event_date").alias("month_date"))
        .agg(F.countDistinct("customer_id").alias("active_customers"))
    )


def monthly_active_customers_approx(usage_events: DataFrame) -> DataFrame:
    """Monthly active customers from mergeable distinct sketches.

    Each task keeps one small sketch per month, so the shuffle is a few
    kilobytes per month and task regardless of event volume.
    """
    return (
        usage_events.where(F.col("event_date").isNotNull())
        .groupBy(month_start("event_date").alias("month_date"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_LG_K)).alias(
                "active_customers"
            )
        )
    )


def customer_usage_totals(usage_events: DataFrame) -> DataFrame:
    """Lifetime summed feature actions per non-NULL customer (0 if all NULL)."""
    return (
        usage_events.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.coalesce(F.sum("usage_count"), F.lit(0)).cast("long").alias("usage_count"))
    )


def _usage_with_tickets(usage_events: DataFrame, support_tickets: DataFrame) -> DataFrame:
    usage = monthly_usage(usage_events)
    tickets = monthly_tickets(support_tickets)
    return usage.join(tickets, ["customer_id", "month_date"], "left").select(
        "customer_id",
        "month_date",
        F.coalesce("total_login_events", F.lit(0)).cast("long").alias("total_login_events"),
        F.coalesce("total_feature_actions", F.lit(0)).cast("long").alias("total_feature_actions"),
        F.coalesce("ticket_count", F.lit(0)).cast("long").alias("support_tickets"),
    )


def usage_signals_from_monthly(monthly: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Attach the subscriptions and bands to monthly usage-with-tickets rows.

    ``monthly`` has customer_id, month_date, total_login_events,
    total_feature_actions and support_tickets (NULLs already replaced by 0).
    """
    subs = subscriptions.select(
        "customer_id",
        F.when(
            F.coalesce(F.col("status") == F.lit("Cancelled"), F.lit(False)),
            month_start("end_date"),
        ).alias("churn_month"),
    )
    joined = monthly.join(subs, "customer_id")
    return joined.select(
        "customer_id",
        "month_date",
        "total_login_events",
        "total_feature_actions",
        "support_tickets",
        usage_segment(F.col("total_feature_actions")).alias("usage_segment"),
        F.when(F.coalesce(F.col("churn_month") == F.col("month_date"), F.lit(False)), F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("is_churned_this_month"),
    )


def usage_signals(
    usage_events: DataFrame, support_tickets: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Customer-month engagement features, one copy per subscription of the customer.

    Usage months are joined with that month's ticket count (0 when none) and
    then with every subscription of the customer, so a customer with k
    subscriptions gives k copies; customers without subscriptions and
    tickets in months without usage drop out. The churn label is 1 when that
    subscription is 'Cancelled' and ends in the month.
    """
    return usage_signals_from_monthly(
        _usage_with_tickets(usage_events, support_tickets), subscriptions
    )


def usage_signals_per_customer(
    usage_events: DataFrame, support_tickets: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Opt-in usage signals with exactly one row per customer month.

    The churn label is 1 if any of the customer's subscriptions is
    'Cancelled' with an end date in the month. Subscriptions are reduced to
    distinct customers and distinct churn months before the joins, so a
    customer with many subscriptions never multiplies rows.
    """
    monthly = _usage_with_tickets(usage_events, support_tickets).where(
        F.col("customer_id").isNotNull()
    )
    holders = subscriptions.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    churn_months = (
        subscriptions.where(
            (F.col("status") == F.lit("Cancelled")) & F.col("end_date").isNotNull()
        )
        .select("customer_id", month_start("end_date").alias("month_date"))
        .distinct()
        .withColumn("churned", F.lit(1))
    )
    return (
        monthly.join(holders, "customer_id", "left_semi")
        .join(churn_months, ["customer_id", "month_date"], "left")
        .select(
            "customer_id",
            "month_date",
            "total_login_events",
            "total_feature_actions",
            "support_tickets",
            usage_segment(F.col("total_feature_actions")).alias("usage_segment"),
            F.coalesce("churned", F.lit(0)).cast("int").alias("is_churned_this_month"),
        )
    )
