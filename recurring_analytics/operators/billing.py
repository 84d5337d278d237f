"""Expected billing and its reconciliation with actual invoices.

Scale notes: the plan catalog is a small dimension; adaptive execution
broadcasts it after measuring it.
The schedule is generated per subscription by ``explode(sequence(...))``;
its size per subscription is bounded by the cutoff window. Reconciliation is
one full outer join on (subscription_id, invoice_date) after invoices are
aggregated to that key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurring_analytics import DEFAULT_AS_OF
from recurring_analytics.functions.dates import month_start, to_date_value

BILLING_DAYS = 30
ANNUAL_DAYS = 365
PROMO_DISCOUNT = "20.00"


def billing_schedule(
    subscriptions: DataFrame,
    plans: DataFrame,
    cutoff: dt.date | str = DEFAULT_AS_OF,
    every_days: int = BILLING_DAYS,
) -> DataFrame:
    """Invoices each subscription should have had: every ``every_days`` days
    from its start through the earlier of its end and ``cutoff``, at the
    plan's list price (discount 20.00 on promotional plans, else 0.00).

    Unknown or NULL plans and NULL starts give no rows; status and billing
    cycle are ignored.
    """
    cut = F.lit(to_date_value(cutoff))
    stop = F.least(F.coalesce(F.col("end_date"), cut), cut)
    plan = plans.select(
        "plan_id",
        F.col("price").cast("decimal(10,2)").alias("amount"),
        F.when(F.coalesce(F.col("discount_flag"), F.lit(False)), F.lit(PROMO_DISCOUNT))
        .otherwise(F.lit("0.00"))
        .cast("decimal(10,2)")
        .alias("discount_amount"),
    )
    subs = subscriptions.where(F.col("start_date").isNotNull()).select(
        "subscription_id", "plan_id", "start_date", stop.alias("stop")
    ).where(F.col("start_date") <= F.col("stop"))
    step = F.expr(f"INTERVAL {int(every_days)} DAYS")
    return subs.join(plan, "plan_id").select(
        "subscription_id",
        F.explode(F.sequence(F.col("start_date"), F.col("stop"), step)).alias("invoice_date"),
        "amount",
        "discount_amount",
    )


def billing_reconciliation(
    subscriptions: DataFrame,
    plans: DataFrame,
    invoices: DataFrame,
    cutoff: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Expected schedule against billed invoices per (subscription, date).

    ``status`` is 'missing' (expected, not billed), 'unexpected' (billed, not
    expected), 'amount_mismatch' (billed total NULL or different) or 'match'.
    Discounts are not compared.
    """
    cut = to_date_value(cutoff)
    expected = billing_schedule(subscriptions, plans, cut).select(
        "subscription_id",
        "invoice_date",
        F.col("amount").alias("expected_amount"),
        F.lit(True).alias("_expected"),
    )
    billed = (
        invoices.where(F.col("subscription_id").isNotNull() & (F.col("invoice_date") <= F.lit(cut)))
        .groupBy("subscription_id", "invoice_date")
        .agg(
            F.sum("amount").cast("decimal(20,2)").alias("billed_amount"),
            F.count(F.lit(1)).alias("billed_count"),
        )
    )
    both = expected.join(billed, ["subscription_id", "invoice_date"], "full_outer")
    has_expected = F.col("_expected").isNotNull()
    has_billed = F.col("billed_count").isNotNull()
    status = (
        F.when(~has_billed, F.lit("missing"))
        .when(~has_expected, F.lit("unexpected"))
        .when(
            F.col("billed_amount").isNull() | (F.col("billed_amount") != F.col("expected_amount")),
            F.lit("amount_mismatch"),
        )
        .otherwise(F.lit("match"))
    )
    return both.select(
        "subscription_id",
        "invoice_date",
        "expected_amount",
        "billed_amount",
        F.coalesce("billed_count", F.lit(0)).cast("long").alias("billed_count"),
        status.alias("status"),
    )


def recognized_revenue(
    invoices: DataFrame, subscriptions: DataFrame, plans: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Revenue earned per month, and revenue still owed as service.

    An invoice pays for the days from its date on: 365 on an annual plan, else
    30. By the end of a day it has earned its amount in proportion to the days
    begun, rounded to cents. Months run without gaps from the first invoice to
    the last day paid for, where ``deferred`` (billed less earned, in all) is 0.
    """
    billed = (
        invoices.where((F.col("invoice_date") <= F.lit(to_date_value(as_of))) & F.col("amount").isNotNull())
        .select("invoice_id", "subscription_id", "invoice_date", "amount")
        .dropDuplicates(["invoice_id"])
    )
    cycles = subscriptions.select("subscription_id", "plan_id").join(plans.select("plan_id", "billing_cycle"), "plan_id")
    days = F.when(F.col("billing_cycle") == "Annual", F.lit(ANNUAL_DAYS)).otherwise(F.lit(BILLING_DAYS))
    # Equal bills of a day earn alike: they are counted before they are spread over months.
    alike = billed.join(cycles, "subscription_id", "left").groupBy("invoice_date", "amount", days.alias("days")).count()
    first, last = month_start("invoice_date"), month_start(F.date_add("invoice_date", F.col("days") - 1))
    spread = alike.withColumn("month_date", F.explode(F.sequence(first, last, F.expr("interval 1 month"))))
    earned = lambda begun: F.round(F.col("amount") * F.greatest(F.lit(0), F.least(begun, F.col("days"))) / F.col("days"), 2)
    until_end = F.datediff(F.last_day("month_date"), "invoice_date") + 1
    until_start = F.datediff("month_date", "invoice_date")
    is_first = F.col("month_date") == first
    monthly = spread.groupBy("month_date").agg(
        F.sum(F.when(is_first, F.col("amount") * F.col("count")).otherwise(0)).alias("billed"),
        F.sum((earned(until_end) - earned(until_start)) * F.col("count")).alias("recognized"),
    )
    # One row per month from here on. Months in which nothing was billed or earned follow the row before.
    in_order = Window.orderBy("month_date")
    following = F.coalesce(F.lead("month_date").over(in_order), F.add_months("month_date", 1))
    running = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = monthly.withColumn("deferred", F.sum(F.col("billed") - F.col("recognized")).over(running)).withColumn("following", following)
    months = F.sequence("month_date", F.add_months("following", -1), F.expr("interval 1 month"))
    filled = totals.select("*", F.posexplode(months).alias("gap", "month"))
    here = lambda c: F.when(F.col("gap") == 0, F.col(c)).otherwise(0).cast("decimal(30,2)").alias(c)
    return filled.select(
        F.col("month").alias("month_date"), here("billed"), here("recognized"), F.col("deferred").cast("decimal(30,2)").alias("deferred")
    )
