"""Staging views over raw subscriptions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurring_analytics import DEFAULT_AS_OF
from recurring_analytics.functions.dates import to_date_value

OPEN_END_SENTINEL = dt.date(2099, 12, 31)


def stg_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Cleaned subscriptions.

    An open ``end_date`` becomes 2099-12-31 whatever the status, the
    cancellation reason is lower-cased (Unicode rules, spaces kept) and
    ``is_active`` is true only for the exact status ``'Active'`` (NULL gives
    false). No mart reads this view: its sentinel would defeat the NULL
    end-date tests the marts rely on.
    """
    return subscriptions.select(
        "subscription_id",
        "customer_id",
        "plan_id",
        "start_date",
        F.coalesce(F.col("end_date"), F.lit(OPEN_END_SENTINEL)).alias("end_date"),
        "status",
        F.lower("cancellation_reason").alias("cancellation_reason"),
        F.col("status").eqNullSafe(F.lit("Active")).alias("is_active"),
    )


def subscriptions_censored(subscriptions: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """Subscriptions as known on ``cutoff``: an end after it is not yet known,
    so the row becomes open, 'Active' and without a reason."""
    cut = F.lit(to_date_value(cutoff))
    ends_later = F.coalesce(F.col("end_date") > cut, F.lit(False))
    return subscriptions.select(
        "subscription_id",
        "customer_id",
        "plan_id",
        "start_date",
        F.when(ends_later, F.lit(None).cast("date")).otherwise(F.col("end_date")).alias("end_date"),
        F.when(ends_later, F.lit("Active")).otherwise(F.col("status")).alias("status"),
        F.when(ends_later, F.lit(None).cast("string"))
        .otherwise(F.col("cancellation_reason"))
        .alias("cancellation_reason"),
    )


def clean_usage_events(usage_events: DataFrame, customers: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Repaired usage events without copies, and the rejected rows with a ``reason``.

    A customer id is repaired to the known id that equals it, or to the only one
    that does so in lower case. Feature names are lower-cased and trimmed, with
    one underscore for each run of spaces. Rejected rows keep their values: those
    of unknown customers and those without a possible date, which are none,
    1970-01-01 and those after ``as_of``. Cleaning the result again changes nothing.
    """
    known = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy(F.lower("customer_id").alias("_folded"))
        .agg(F.collect_set("customer_id").alias("_ids"))
    )
    customer = F.when(F.array_contains("_ids", F.col("customer_id")), F.col("customer_id")).when(F.size("_ids") == 1, F.col("_ids")[0])
    happened = F.to_date("event_date")
    reason = (
        F.when(F.col("_customer").isNull(), "unknown customer")
        .when(happened.isNull(), "no date")
        .when(happened == F.lit(dt.date(1970, 1, 1)), "date not set")
        .when(happened > F.lit(to_date_value(as_of)), "future date")
    )
    marked = (
        usage_events.join(known, F.lower(usage_events["customer_id"]) == known["_folded"], "left")
        .withColumn("_customer", customer)
        .withColumn("reason", reason)
    )
    clean = marked.where("reason is null").select(
        F.col("_customer").alias("customer_id"),
        F.regexp_replace(F.trim(F.lower("feature_name")), " +", "_").alias("feature_name"),
        "event_date",
        "usage_count",
    )
    return clean.distinct(), marked.where("reason is not null").select(*usage_events.columns, "reason")


def normalized_label(c: F.Column) -> F.Column:
    """Case- and separator-insensitive form of a label: lower-cased, with
    underscores and hyphens as spaces, runs of spaces collapsed and the ends
    trimmed ('paid_social' and 'Paid Social' both give 'paid social')."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(c), "[_-]", " "), "\\s+", " "))


def _single(values: F.Column) -> F.Column:
    """The one distinct non-NULL value of a group, or NULL when there are several."""
    return F.when(F.min(values) == F.max(values), F.min(values))


def stg_customers(customers: DataFrame) -> DataFrame:
    """One row per customer id of the CRM export, reconciled.

    The export repeats accounts. ``signup_date`` is the earliest non-NULL
    date; ``country`` is the single non-NULL value (exact text) or NULL when
    the rows disagree; ``acquisition_channel`` and ``industry`` are the single
    normalized label (see ``normalized_label``) or NULL when they disagree;
    ``source_rows`` counts the export rows of the customer. Rows without a
    customer id are left out.
    """
    return (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("signup_date").alias("signup_date"),
            _single(normalized_label(F.col("acquisition_channel"))).alias("acquisition_channel"),
            _single(F.col("country")).alias("country"),
            _single(normalized_label(F.col("industry"))).alias("industry"),
            F.count(F.lit(1)).alias("source_rows"),
        )
    )
