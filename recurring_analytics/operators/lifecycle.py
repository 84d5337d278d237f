"""How long subscriptions last, and which customers are lost.

A subscription's row counts as cancelled on a day when its status is exactly
'Cancelled' and it does not end later. A customer is lost on a day when they
have subscriptions started by then and all of those are cancelled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurring_analytics import DEFAULT_AS_OF
from recurring_analytics.functions.dates import to_date_value
from recurring_analytics.functions.numeric import exact_percent
from recurring_analytics.operators.revenue import customer_monthly_revenue
from recurring_analytics.operators.staging import subscriptions_censored

#: Length of a month of a subscription's life, in days.
LIFE_MONTH = 30

#: Days after a customer's first start in which early product use is observed.
OBSERVED_DAYS = 90

SEGMENT_DIMENSIONS = ("acquisition_channel", "country", "industry")


def subscription_survival(subscriptions: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Product-limit survival curve per plan, in months of 30 days.

    A cancelled subscription lives until its end date (without one it is left
    out), every other one is observed until ``as_of`` and counts as at risk up
    to then. Subscriptions that start after ``as_of`` or end before they start
    take no part. Each plan, the NULL plan included, has one row per month from
    0 to its longest life: ``at_risk``, ``ended`` and ``survival_pct``.
    """
    day = F.lit(to_date_value(as_of))
    cancelled = F.coalesce((F.col("status") == "Cancelled") & ~_ends_after(day), F.lit(False))
    life = F.datediff(F.when(cancelled, F.col("end_date")).otherwise(day), F.col("start_date"))
    last = (
        subscriptions.where(F.col("start_date") <= day)
        .select("plan_id", cancelled.alias("cancelled"), life.alias("life"))
        .where("life >= 0")
        .groupBy("plan_id", F.floor(F.col("life") / LIFE_MONTH).cast("int").alias("last_month"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("cancelled").alias("ended"))
    )
    # From here on a plan has one row per month in which a life ended or was last observed.
    by_month = Window.partitionBy("plan_id").orderBy("last_month")
    left = last.withColumn("at_risk", F.sum("n").over(by_month.rowsBetween(0, Window.unboundedFollowing)))
    kept = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_month)
    curve = left.withColumn("after", kept).select(
        "*",
        F.lag("after", 1, 1.0).over(by_month).alias("before"),
        (F.lag("last_month", 1, -1).over(by_month) + 1).alias("from_month"),
    )
    # The months since the row before have no ending, and the same subscriptions at risk as this one.
    curve = curve.withColumn("month_index", F.explode(F.sequence("from_month", "last_month")))
    here = F.col("month_index") == F.col("last_month")
    return curve.select(
        "plan_id",
        "month_index",
        "at_risk",
        F.when(here, F.col("ended")).otherwise(0).alias("ended"),
        (100 * F.when(here, F.col("after")).otherwise(F.col("before"))).alias("survival_pct"),
    )


def _ends_after(day: Column) -> Column:
    return F.coalesce(F.col("end_date") > day, F.lit(False))


def _is_lost(day: Column) -> Column:
    """Aggregate over a customer's subscriptions: lost on ``day``; NULL if none had started."""
    cancelled = F.coalesce((F.col("status") == "Cancelled") & ~_ends_after(day), F.lit(False))
    return F.min(F.when(F.col("start_date") <= day, cancelled))


def early_feature_churn(
    subscriptions: DataFrame, usage_events: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Share of customers lost by ``as_of`` among early users of each feature and among the others.

    Early means within the first 90 days from a customer's first start.
    Customers are compared if those days are over by ``as_of`` and they were
    not lost at their end, so that nobody who left early counts as someone who
    did not use a feature. A feature's name is lower-cased, trimmed and written
    with single underscores for spaces. Percentages are exact to two decimals
    and NULL for an empty group.
    """
    day = to_date_value(as_of)
    held = subscriptions.where("customer_id is not null").select("customer_id", "start_date", "end_date", "status")
    first = held.groupBy("customer_id").agg(F.min("start_date").alias("first_start"))
    observed_until = F.date_add("first_start", OBSERVED_DAYS)
    compared = (
        held.join(first.where(observed_until <= F.lit(day)), "customer_id")
        .groupBy("customer_id", "first_start")
        .agg(_is_lost(observed_until).alias("lost_early"), _is_lost(F.lit(day)).alias("lost"))
        .where("not lost_early")
        .select("customer_id", "first_start", "lost")
    )
    feature = F.regexp_replace(F.trim(F.lower("feature_name")), " +", "_")
    happened = F.to_date("event_date")
    users = (
        usage_events.where(F.col("feature_name").isNotNull() & (F.col("event_date") < F.lit(day)))
        # One row per customer, feature and day leaves a task, however many events a customer has.
        .select("customer_id", feature.alias("feature"), happened.alias("day"))
        .distinct()
        .join(compared, "customer_id")
        .where((F.col("day") >= F.col("first_start")) & (F.col("day") < observed_until))
        .select("feature", "customer_id", "lost")
        .distinct()
        .groupBy("feature")
        .agg(F.count(F.lit(1)).alias("users"), F.count_if("lost").alias("users_lost"))
    )
    total = compared.agg(F.struct(F.count(F.lit(1)).alias("n"), F.count_if("lost").alias("lost"))).scalar()
    counted = users.withColumn("total", total)
    others = F.col("total.n") - F.col("users")
    return counted.select(
        "feature",
        "users",
        others.alias("others"),
        exact_percent(F.col("users_lost"), F.col("users")).alias("users_lost_pct"),
        exact_percent(F.col("total.lost") - F.col("users_lost"), others).alias("others_lost_pct"),
    )


def plan_moves(subscriptions: DataFrame, plans: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """How customers move between plans, one row per pair of plans.

    Every subscription but a customer's first is a move, made from the earlier
    one that ended last (a running one ends last of all). It is a return if that
    one had ended before, a switch if it ended on the day of the new start, and
    an addition if it went on. Ends after ``as_of`` are not yet known.
    ``monthly_price_change`` compares list prices, annual ones by the month, and
    is NULL where a price is unknown.
    """
    day = to_date_value(as_of)
    started = subscriptions_censored(subscriptions, day).where(F.col("customer_id").isNotNull() & (F.col("start_date") <= F.lit(day)))
    in_order = Window.partitionBy("customer_id").orderBy("start_date", "subscription_id")
    ended = F.struct(F.col("end_date").isNull().alias("running"), "end_date", "start_date", "subscription_id", "plan_id")
    left = F.max(ended).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    moves = started.select("start_date", F.col("plan_id").alias("to_plan_id"), left.alias("left")).where("left is not null")
    pairs = moves.groupBy(F.col("left.plan_id").alias("from_plan_id"), "to_plan_id").agg(
        F.count_if(F.col("left.end_date") < F.col("start_date")).alias("returns"),
        F.count_if(F.col("left.end_date") == F.col("start_date")).alias("switches"),
        F.count_if(F.col("left.running") | (F.col("left.end_date") > F.col("start_date"))).alias("additions"),
    )
    # Prices of a year are whole cents, so that only the difference is rounded.
    yearly = F.when(F.col("billing_cycle") == "Annual", F.col("price")).otherwise(F.col("price") * 12)
    price = lambda side: plans.select(F.col("plan_id").alias(f"{side}_plan_id"), yearly.alias(f"{side}_price"))
    return (
        pairs.join(price("from"), "from_plan_id", "left")
        .join(price("to"), "to_plan_id", "left")
        .select(
            "from_plan_id",
            "to_plan_id",
            "returns",
            "switches",
            "additions",
            F.round((F.col("to_price") - F.col("from_price")) / 12, 2).cast("decimal(12,2)").alias("monthly_price_change"),
        )
    )


def _segment(c: str) -> Column:
    return F.regexp_replace(F.trim(F.lower(c)), "[ _-]+", "_")


def segment_report(
    customers: DataFrame, subscriptions: DataFrame, invoices: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Customers, lost customers and revenue per acquisition channel, country and industry.

    Every known customer counts once in each dimension, so the three have equal
    totals. Labels are lower-cased, with one underscore for each run of spaces,
    hyphens and underscores. Where the export repeats a customer with different
    labels, or has none, the segment is NULL. ``revenue`` is the gross amount
    invoiced up to ``as_of``.
    """
    one_label = lambda c: F.when(F.min(_segment(c)) == F.max(_segment(c)), F.min(_segment(c)))
    accounts = customers.where("customer_id is not null").groupBy("customer_id").agg(*(one_label(c).alias(c) for c in SEGMENT_DIMENSIONS))
    lost = subscriptions.groupBy("customer_id").agg(_is_lost(F.lit(to_date_value(as_of))).alias("lost"))
    revenue = customer_monthly_revenue(invoices, subscriptions, as_of).groupBy("customer_id").agg(F.sum("current_mrr").alias("revenue"))
    labels = F.array(*(F.struct(F.lit(c).alias("dimension"), F.col(c).alias("segment")) for c in SEGMENT_DIMENSIONS))
    return (
        accounts.join(lost, "customer_id", "left")
        .join(revenue, "customer_id", "left")
        .select(F.explode(labels).alias("label"), "lost", "revenue")
        .groupBy("label.dimension", "label.segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if("lost").alias("lost_customers"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(30,2)").alias("revenue"),
        )
    )
