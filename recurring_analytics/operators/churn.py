"""Churn: per-invoice classification, monthly churn metrics and payment health.

An invoice is *involuntary* churn on every payment attempt whose status is
exactly 'Failed' (even when a retry later succeeded), else *voluntary* when
its subscription is 'Cancelled' and ends by the first day of the month after
the billed month, else *active*. Counts are rows, not customers, so a churn
rate can exceed 100.

Scale notes: the monthly metrics never materialise the invoice x payment
product. Payments are first reduced to one row per invoice (failed attempts,
other attempts), so a hot invoice with many retries costs one row in the
join, and the churn counts are restored arithmetically.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurring_analytics import DEFAULT_AS_OF
from recurring_analytics.functions.dates import first_of_month, month_start, to_date_value
from recurring_analytics.functions.numeric import exact_percent
from recurring_analytics.functions.rules import churn_type


def invoice_churn_status(
    subscriptions: DataFrame, invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Every (subscription, invoice, payment attempt) with its churn type.

    Invoices without a payment stay once with NULL payment columns; repeated
    rows multiply; invoices without a subscription and orphan payments drop.
    """
    subs = subscriptions.select("subscription_id", "customer_id", "status", "end_date")
    inv = invoices.select("invoice_id", "subscription_id", "invoice_date", "amount")
    pay = payments.select("payment_id", "invoice_id", "payment_status")
    rows = subs.join(inv, "subscription_id").join(pay, "invoice_id", "left")
    month = month_start("invoice_date")
    return rows.select(
        "subscription_id",
        "customer_id",
        "invoice_id",
        "payment_id",
        month.alias("month_date"),
        "amount",
        "payment_status",
        "status",
        "end_date",
        churn_type(F.col("payment_status"), F.col("status"), F.col("end_date"), month).alias(
            "churn_type"
        ),
    )


def _attempts_per_invoice(payments: DataFrame) -> DataFrame:
    return payments.groupBy("invoice_id").agg(
        F.count_if(F.col("payment_status") == F.lit("Failed")).alias("failed"),
        F.count(F.lit(1)).alias("attempts"),
    )


def churn_metrics(
    subscriptions: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Monthly billed customers, churn counts, churn rate and lost revenue.

    Over the rows of ``invoice_churn_status`` in complete months before the
    month of ``as_of``. ``churn_rate_pct`` is exact to two decimals (ties away
    from zero) and NULL without customers; ``lost_revenue`` sums the amounts
    of churn rows (0 when none).
    """
    cutoff = first_of_month(to_date_value(as_of))
    inv = invoices.where(F.col("invoice_date") < F.lit(cutoff)).select(
        "invoice_id", "subscription_id", "invoice_date", "amount"
    )
    subs = subscriptions.select("subscription_id", "customer_id", "status", "end_date")
    rows = subs.join(inv, "subscription_id").join(
        _attempts_per_invoice(payments), "invoice_id", "left"
    )
    month = month_start("invoice_date")
    # An invoice stands for one row per payment attempt, or one row when it
    # has none. Failed attempts are involuntary churn; every other row is
    # voluntary churn when the subscription qualifies, else active.
    attempts = F.coalesce(F.col("attempts"), F.lit(0))
    failed = F.coalesce(F.col("failed"), F.lit(0))
    others = F.when(attempts == 0, F.lit(1)).otherwise(attempts - failed)
    qualifies = churn_type(F.lit(None).cast("string"), F.col("status"), F.col("end_date"), month) == "Voluntary"
    voluntary = F.when(qualifies, others).otherwise(F.lit(0))
    active = others - voluntary
    churn_rows = failed + voluntary
    # SUM(CASE WHEN churn THEN amount ELSE 0 END) over this invoice's rows.
    lost = (
        F.when(churn_rows == 0, F.lit(0).cast("decimal(10,2)"))
        .when(F.col("amount").isNull() & (active > 0), F.lit(0).cast("decimal(10,2)"))
        .otherwise(F.col("amount") * churn_rows)
    )
    per_invoice = rows.select(
        month.alias("month_date"),
        "customer_id",
        voluntary.alias("voluntary"),
        failed.alias("involuntary"),
        lost.alias("lost"),
    )
    monthly = per_invoice.groupBy("month_date").agg(
        F.countDistinct("customer_id").alias("total_customers"),
        F.sum("voluntary").cast("long").alias("voluntary_churn_count"),
        F.sum("involuntary").cast("long").alias("involuntary_churn_count"),
        F.sum("lost").cast("decimal(20,2)").alias("lost_revenue"),
    )
    return monthly.select(
        "month_date",
        "total_customers",
        "voluntary_churn_count",
        "involuntary_churn_count",
        exact_percent(
            F.col("voluntary_churn_count") + F.col("involuntary_churn_count"),
            F.col("total_customers"),
        ).alias("churn_rate_pct"),
        "lost_revenue",
    ).orderBy("month_date")


def churn_reason_counts(subscriptions: DataFrame) -> DataFrame:
    """Cancelled subscriptions and distinct customers per lower-cased reason."""
    return (
        subscriptions.where(F.col("status") == F.lit("Cancelled"))
        .groupBy(F.lower("cancellation_reason").alias("reason"))
        .agg(
            F.count(F.lit(1)).alias("subscriptions"),
            F.countDistinct("customer_id").alias("customers"),
        )
    )


def _distinct_invoices(invoices: DataFrame) -> DataFrame:
    """One row per invoice_id: repeated invoice rows are identical copies."""
    return invoices.dropDuplicates(["invoice_id"])


def failed_payment_recovery(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per invoice month: invoices with a failed attempt and how many were paid."""
    per_invoice = payments.groupBy("invoice_id").agg(
        F.max(F.col("payment_status") == F.lit("Failed")).alias("has_failed"),
        F.max(F.col("payment_status") == F.lit("Paid")).alias("has_paid"),
    )
    inv = (
        _distinct_invoices(invoices.select("invoice_id", "invoice_date"))
        .where(F.col("invoice_date").isNotNull())
    )
    failed = inv.join(per_invoice.where(F.col("has_failed")), "invoice_id")
    monthly = failed.groupBy(month_start("invoice_date").alias("month_date")).agg(
        F.count(F.lit(1)).alias("failed_invoices"),
        F.count_if(F.coalesce(F.col("has_paid"), F.lit(False))).alias("recovered_invoices"),
    )
    return monthly.select(
        "month_date",
        "failed_invoices",
        "recovered_invoices",
        exact_percent(F.col("recovered_invoices"), F.col("failed_invoices")).alias(
            "recovery_rate_pct"
        ),
    )


def unpaid_invoices(
    invoices: DataFrame, payments: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Invoices due by ``as_of`` without an attempt exactly 'Paid', with their
    failed attempts and days outstanding."""
    as_of_d = to_date_value(as_of)
    attempts = payments.groupBy("invoice_id").agg(
        F.count_if(F.col("payment_status") == F.lit("Paid")).alias("paid"),
        F.count_if(F.col("payment_status") == F.lit("Failed")).alias("failed"),
    )
    due = _distinct_invoices(
        invoices.where(F.col("invoice_date") <= F.lit(as_of_d)).select(
            "invoice_id", "subscription_id", "invoice_date", "amount"
        )
    )
    return (
        due.join(attempts, "invoice_id", "left")
        .where(F.coalesce(F.col("paid"), F.lit(0)) == 0)
        .select(
            "invoice_id",
            "subscription_id",
            "invoice_date",
            "amount",
            F.coalesce(F.col("failed"), F.lit(0)).cast("long").alias("failed_attempts"),
            F.datediff(F.lit(as_of_d), F.col("invoice_date")).cast("int").alias("days_outstanding"),
        )
    )


def payment_retries(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """How often the attempt after a failed payment succeeds, by the failed
    attempt's number and the days waited.

    An invoice's attempts are numbered by date, then id. ``days_waited`` is NULL
    where no attempt followed. ``recovered_amount`` adds the invoice's amount for
    each failure whose next attempt was exactly 'Paid'.
    """
    attempts = payments.where("invoice_id is not null and payment_date is not null").dropDuplicates(["payment_id"])
    in_order = Window.partitionBy("invoice_id").orderBy("payment_date", "payment_id")
    failures = attempts.select(
        "invoice_id",
        "payment_status",
        F.row_number().over(in_order).alias("failed_attempt"),
        F.datediff(F.lead("payment_date").over(in_order), "payment_date").alias("days_waited"),
        F.coalesce(F.lead("payment_status").over(in_order) == "Paid", F.lit(False)).alias("recovered"),
    ).where("payment_status = 'Failed'")
    amounts = _distinct_invoices(invoices.select("invoice_id", "amount"))
    counted = failures.join(amounts, "invoice_id", "left").groupBy("failed_attempt", "days_waited").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_if("recovered").alias("paid"),
        F.coalesce(F.sum(F.when(F.col("recovered"), F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("recovered_amount"),
    )
    return counted.select(
        "failed_attempt", "days_waited", "failures", "paid", exact_percent(F.col("paid"), F.col("failures")).alias("paid_pct"), "recovered_amount"
    )
