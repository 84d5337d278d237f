"""Rule-based churn risk for active subscriptions.

Features are the subscription's tenure on ``as_of`` and the customer's
feature actions in the latest usage month and the month before. The default
variant keeps the original fan-out: usage signals repeat a customer's months
once per subscription and both months are joined, so a customer with k
subscriptions gets up to k*k rows per active subscription. The distinct
variant gives one row per active subscription.

Scale notes: the fan-out is never produced by joining repeated rows. Usage
events are aggregated once to one value per customer and month, then to one
row per customer holding the latest and previous month's actions; the
multiplicity (number of repeated copies) comes from subscription counts and
the copies are generated by ``explode`` at the end, so every join carries at
most one row per customer. The latest month is a scalar subquery; it reads
only the customer and date columns of the events. Support tickets never
change which usage months exist, so they are not read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurring_analytics import DEFAULT_AS_OF
from recurring_analytics.functions.dates import first_of_month, month_start, to_date_value
from recurring_analytics.functions.numeric import exact_percent
from recurring_analytics.functions.rules import risk_level

def _active(subscriptions: DataFrame, as_of: dt.date) -> DataFrame:
    return subscriptions.where(F.col("status") == F.lit("Active")).select(
        "subscription_id",
        "customer_id",
        "plan_id",
        F.datediff(F.lit(as_of), F.col("start_date")).cast("int").alias("tenure_days"),
    )


def _monthly_actions(usage_events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Summed actions (NULL sums as 0) per month of customers holding a subscription."""
    holders = subscriptions.where(F.col("customer_id").isNotNull()).select("customer_id")
    return (
        usage_events.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("event_date").alias("month_date"))
        .agg(F.coalesce(F.sum("usage_count"), F.lit(0)).cast("long").alias("actions"))
        .join(holders, "customer_id", "left_semi")
    )


def _usage_around(monthly: DataFrame, latest: Column) -> DataFrame:
    """Per customer: actions in the ``latest`` month and in the month before,
    with flags telling whether the customer had usage in each.

    Conditional aggregates over the monthly table replace two filtered joins,
    which would each re-scan the events with a different filter.
    """
    month = F.col("month_date")
    # Bind the subquery once; every further use reads the column.
    bound = monthly.withColumn("_latest", latest)
    is_latest = F.coalesce(month == F.col("_latest"), F.lit(False))
    is_previous = F.coalesce(month == F.add_months(F.col("_latest"), -1), F.lit(False))
    return bound.groupBy("customer_id").agg(
        F.max(F.when(is_latest, F.col("actions"))).alias("current_usage"),
        F.max(F.when(is_previous, F.col("actions"))).alias("previous_usage"),
        F.max(is_latest).alias("has_current"),
        F.max(is_previous).alias("has_previous"),
    )


def _features_with_copies(
    subscriptions: DataFrame,
    usage_events: DataFrame,
    support_tickets: DataFrame | None = None,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """One row per 'Active' subscription; the product of its two numbers of
    copies says how often it stands in ``risk_features``."""
    as_of_d = to_date_value(as_of)
    holders = (
        subscriptions.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    monthly = _monthly_actions(usage_events, subscriptions)
    latest = monthly.agg(F.max("month_date")).scalar()
    around = _usage_around(monthly, latest)
    rows = (
        _active(subscriptions, as_of_d)
        .join(holders, "customer_id", "left")
        .join(around, "customer_id", "left")
    )
    # Each usage month appears once per subscription of the customer, and
    # joining both months multiplies the copies.
    copies_cur = F.when(F.coalesce("has_current", F.lit(False)), F.col("k")).otherwise(F.lit(1))
    copies_prev = F.when(F.coalesce("has_previous", F.lit(False)), F.col("k")).otherwise(F.lit(1))
    return rows.select(
        "customer_id",
        "plan_id",
        "tenure_days",
        F.coalesce("current_usage", F.lit(0)).cast("long").alias("current_usage"),
        F.coalesce("previous_usage", F.lit(0)).cast("long").alias("previous_usage"),
        copies_cur.alias("copies_current"),
        copies_prev.alias("copies_previous"),
    )


def risk_features(
    subscriptions: DataFrame,
    usage_events: DataFrame,
    support_tickets: DataFrame | None = None,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Tenure and latest two months of usage for every 'Active' subscription.

    ``latest`` is the greatest month in the usage signals over all customers
    (even a partial or future month); ``previous`` is one month earlier.
    Output multiplicity follows the repeated usage signals (see module notes).
    ``support_tickets`` is accepted for symmetry with the usage signals and
    not read.
    """
    rows = _features_with_copies(subscriptions, usage_events, support_tickets, as_of)
    # One step per month: no array is longer than a customer's subscriptions.
    for copies in ("copies_current", "copies_previous"):
        rows = rows.withColumn(copies, F.explode(F.array_repeat(F.lit(0), F.col(copies).cast("int"))))
    return rows.drop("copies_current", "copies_previous")


def risk_level_counts(
    subscriptions: DataFrame,
    usage_events: DataFrame,
    support_tickets: DataFrame | None = None,
    as_of: dt.date | str = DEFAULT_AS_OF,
    **thresholds,
) -> DataFrame:
    """``risk_distribution`` of the risk segments, counted without making their copies."""
    rows = score(_features_with_copies(subscriptions, usage_events, support_tickets, as_of), **thresholds)
    copies = F.col("copies_current") * F.col("copies_previous")
    return (
        rows.groupBy("risk_level")
        .agg(F.sum(copies).cast("long").alias("customer_count"))
        .orderBy(F.desc("customer_count"), F.asc("risk_level"))
    )


def score(features: DataFrame, **thresholds) -> DataFrame:
    """Add ``usage_drop`` (previous - current) and ``risk_level``."""
    drop = (F.col("previous_usage") - F.col("current_usage")).cast("long")
    return features.withColumn("usage_drop", drop).withColumn(
        "risk_level",
        risk_level(F.col("current_usage"), F.col("usage_drop"), F.col("tenure_days"), **thresholds),
    )


def risk_segments(
    subscriptions: DataFrame,
    usage_events: DataFrame,
    support_tickets: DataFrame | None = None,
    as_of: dt.date | str = DEFAULT_AS_OF,
    **thresholds,
) -> DataFrame:
    """Risk level of every ``risk_features`` row: 'High Risk' on zero current
    usage, a drop above 15, or a drop above 5 within 90 days of tenure;
    'Medium Risk' on any drop; else 'Low Risk'."""
    return score(risk_features(subscriptions, usage_events, support_tickets, as_of), **thresholds)


def risk_segments_distinct(
    subscriptions: DataFrame,
    usage_events: DataFrame,
    support_tickets: DataFrame | None = None,
    as_of: dt.date | str = DEFAULT_AS_OF,
    **thresholds,
) -> DataFrame:
    """Opt-in risk with one row per 'Active' subscription.

    The latest usage month is bounded by the month of ``as_of``, so events
    with clock-skewed future dates cannot move it.
    """
    as_of_d = to_date_value(as_of)
    bound = F.lit(first_of_month(as_of_d))
    monthly = _monthly_actions(usage_events, subscriptions)
    latest = monthly.where(F.col("month_date") <= bound).agg(F.max("month_date")).scalar()
    around = _usage_around(monthly, latest)
    rows = _active(subscriptions, as_of_d).join(around, "customer_id", "left")
    features = rows.select(
        "subscription_id",
        "customer_id",
        "plan_id",
        "tenure_days",
        F.coalesce("current_usage", F.lit(0)).cast("long").alias("current_usage"),
        F.coalesce("previous_usage", F.lit(0)).cast("long").alias("previous_usage"),
    )
    return score(features, **thresholds)


def risk_backtest(
    subscriptions: DataFrame, usage_events: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, **thresholds
) -> DataFrame:
    """Risk levels of every past month against the cancellations of the month after.

    For each month whose following month was over by ``as_of``, the
    subscriptions active on its last day get a risk level from what was known
    then: an end after that day still lay ahead, tenure runs up to it, and usage
    is that of the month and of the one before. All months are replayed in one
    pass, one row per subscription and month of its life. The rate is exact to
    two decimals.
    """
    day = dt.timedelta(days=1)
    last_over = first_of_month(first_of_month(to_date_value(as_of) + day) - day)
    last_judged = first_of_month(last_over - day)
    first = month_start("start_date")
    # Whatever its later status, a subscription was active in the months before the one it ended in.
    until = F.when(F.col("status") == "Active", F.lit(last_judged)).otherwise(
        F.least(F.add_months(month_start("end_date"), -1), F.when(F.col("end_date").isNotNull(), F.lit(last_judged)))
    )
    cancelled_in = F.when(F.col("status") == "Cancelled", month_start("end_date"))
    lives = subscriptions.select(
        "customer_id",
        "start_date",
        cancelled_in.alias("cancelled_in"),
        F.explode(F.when(first <= until, F.sequence(first, until, F.expr("interval 1 month")))).alias("month_date"),
    )
    actions = (
        usage_events.where(F.col("customer_id").isNotNull() & (F.col("event_date") < F.lit(last_over)))
        .groupBy("customer_id", month_start("event_date").alias("month"))
        .agg(F.sum("usage_count").cast("long").alias("actions"))
    )
    # A month's actions are the current ones of that month and the previous ones of the next.
    usage = (
        actions.select("customer_id", "actions", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"), "month")
        .groupBy("customer_id", F.add_months("month", F.col("later")).alias("month_date"))
        .agg(
            F.max(F.when(F.col("later") == 0, F.col("actions"))).alias("current_usage"),
            F.max(F.when(F.col("later") == 1, F.col("actions"))).alias("previous_usage"),
        )
    )
    features = lives.join(usage, ["customer_id", "month_date"], "left").select(
        "month_date",
        F.datediff(F.last_day("month_date"), "start_date").alias("tenure_days"),
        F.coalesce("current_usage", F.lit(0)).alias("current_usage"),
        F.coalesce("previous_usage", F.lit(0)).alias("previous_usage"),
        (F.col("cancelled_in") == F.add_months("month_date", 1)).alias("cancelled"),
    )
    return (
        score(features, **thresholds)
        .groupBy("month_date", "risk_level")
        .agg(F.count(F.lit(1)).alias("subscriptions"), F.count_if("cancelled").alias("cancelled_next_month"))
        .withColumn("cancel_rate_pct", exact_percent(F.col("cancelled_next_month"), F.col("subscriptions")))
    )


def risk_distribution(segments: DataFrame) -> DataFrame:
    """Rows per risk level, largest first (ties by level)."""
    return (
        segments.groupBy("risk_level")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy(F.desc("customer_count"), F.asc("risk_level"))
    )
