"""Monthly recurring revenue: customer months, movement ledger and bridge.

MRR is the gross invoiced ``amount`` per customer and calendar month;
discounts, payments and plan prices play no part. Revenue rows only count
invoices dated on or before ``as_of``; churn rows ignore ``as_of`` and land in
the month after the subscription's end date, so the bridge can end with a
future month that holds only churn.

Scale notes: invoices are joined to subscriptions on ``subscription_id``
(sort-merge or broadcast, chosen at run time by adaptive execution from the
actual sizes). The churn side of the bridge is aggregated per subscription
before it meets the subscriptions table, so its shuffle carries one row per
subscription instead of one per invoice. Windows are partitioned by customer
(one row per billed month) or run over the bridge's one row per month.

The customer-month aggregate and the per-customer window use two exchanges
on purpose: repartitioning invoices by customer first would save one, but
would drop the map-side partial aggregate, so a customer holding a large
share of invoices would land whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurring_analytics import DEFAULT_AS_OF
from recurring_analytics.functions.dates import month_start, next_month_start, to_date_value
from recurring_analytics.functions.numeric import exact_percent
from recurring_analytics.functions.rules import movement_type

MONEY = "decimal(20,2)"
CHANGE = "decimal(21,2)"
MOVEMENT_TYPES = ("New", "Expansion", "Contraction", "Churn")


def _billed_invoices(invoices: DataFrame, subscriptions: DataFrame, as_of: dt.date) -> DataFrame:
    """Invoices dated on or before ``as_of`` with their subscription's customer.

    The date filter is written on the raw column so it reaches the Parquet scan.
    """
    inv = invoices.where(F.col("invoice_date") <= F.lit(as_of)).select(
        "subscription_id", "invoice_date", "amount"
    )
    subs = subscriptions.select("subscription_id", "customer_id")
    return inv.join(subs, "subscription_id")


def customer_monthly_revenue(
    invoices: DataFrame, subscriptions: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Gross invoiced amount per (customer_id, month_date) up to ``as_of``.

    Repeated and negative invoices count, NULL amounts are skipped (a group of
    only NULL amounts is NULL) and subscriptions without a customer form one
    NULL-customer group. Month gaps are not filled.
    """
    billed = _billed_invoices(invoices, subscriptions, to_date_value(as_of))
    return billed.groupBy("customer_id", month_start("invoice_date").alias("month_date")).agg(
        F.sum("amount").cast(MONEY).alias("current_mrr")
    )


def _revenue_movements(monthly: DataFrame) -> DataFrame:
    """Classify each customer month against the customer's previous billed month."""
    by_customer = Window.partitionBy("customer_id").orderBy("month_date")
    prev = F.lag("current_mrr").over(by_customer)
    return monthly.select(
        "month_date",
        "customer_id",
        "current_mrr",
        prev.alias("previous_mrr"),
    ).select(
        "month_date",
        "customer_id",
        "current_mrr",
        "previous_mrr",
        movement_type(F.col("current_mrr"), F.col("previous_mrr")).alias("movement_type"),
        (
            F.coalesce("current_mrr", F.lit(0).cast(MONEY))
            - F.coalesce("previous_mrr", F.lit(0).cast(MONEY))
        )
        .cast(CHANGE)
        .alias("mrr_change"),
    )


def revenue_changes(
    invoices: DataFrame, subscriptions: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """The movement ledger's revenue rows, without churn."""
    return _revenue_movements(customer_monthly_revenue(invoices, subscriptions, as_of))


def cancelled(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions that were cancelled and have an end date."""
    return subscriptions.where(
        (F.col("status") == F.lit("Cancelled")) & F.col("end_date").isNotNull()
    ).select("subscription_id", "customer_id", "end_date")


def mrr_movements(
    invoices: DataFrame, subscriptions: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Ledger of revenue movements, repeats kept.

    Revenue rows: one per customer month, typed New / Expansion / Contraction /
    No Change against the customer's previous billed month (gaps skipped).
    Churn rows: one per invoice of every subscription cancelled with an end
    date, whatever the invoice date, in the month after the end date, with
    change equal to minus the invoice amount (lifetime billing is subtracted).
    """
    monthly = customer_monthly_revenue(invoices, subscriptions, as_of)
    revenue = _revenue_movements(monthly)
    churn = (
        cancelled(subscriptions)
        .join(invoices.select("subscription_id", "amount"), "subscription_id")
        .select(
            next_month_start("end_date").alias("month_date"),
            "customer_id",
            F.lit(0).cast(MONEY).alias("current_mrr"),
            F.col("amount").cast(MONEY).alias("previous_mrr"),
            F.lit("Churn").alias("movement_type"),
            (-F.col("amount")).cast(CHANGE).alias("mrr_change"),
        )
    )
    return revenue.unionByName(churn)


def _bridge_from_parts(parts: DataFrame) -> DataFrame:
    """Sum per-month partial rows into the bridge and add the running total.

    ``parts`` holds month_date and the five partial sums; a partial is NULL
    only when every change it covers is NULL, which keeps the SQL semantics of
    ``SUM(CASE WHEN type = X THEN change ELSE 0 END)``.
    """
    cols = ["new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "net_new_mrr"]
    monthly = parts.where(F.col("month_date").isNotNull()).groupBy("month_date").agg(
        *[F.sum(c).cast("decimal(31,2)").alias(c) for c in cols]
    )
    # One row per calendar month: a single ordered window is cheap here.
    running = Window.orderBy("month_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The running window already holds every month in one ordered partition,
    # so this sort adds no exchange.
    return monthly.select(
        "month_date",
        *cols,
        F.sum("net_new_mrr").over(running).cast("decimal(38,2)").alias("total_mrr"),
    ).orderBy("month_date")


def _revenue_parts(invoices: DataFrame, subscriptions: DataFrame, as_of) -> DataFrame:
    moves = _revenue_movements(customer_monthly_revenue(invoices, subscriptions, as_of))
    change = F.col("mrr_change")
    return moves.select(
        "month_date",
        *[
            F.when(F.col("movement_type") == t, change).otherwise(F.lit(0).cast(CHANGE)).alias(name)
            for t, name in zip(
                MOVEMENT_TYPES, ["new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr"]
            )
        ],
        change.alias("net_new_mrr"),
    )


def _churn_parts(churn_by_subscription: DataFrame) -> DataFrame:
    """Partial bridge rows of churn: ``churn`` is the (possibly NULL) change."""
    zero = F.lit(0).cast(CHANGE)
    return churn_by_subscription.select(
        "month_date",
        zero.alias("new_mrr"),
        zero.alias("expansion_mrr"),
        zero.alias("contraction_mrr"),
        F.col("churn").cast(CHANGE).alias("churned_mrr"),
        F.col("churn").cast(CHANGE).alias("net_new_mrr"),
    )


def mrr_bridge(
    invoices: DataFrame, subscriptions: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Monthly MRR bridge over the movement ledger.

    Per month: new, expansion, contraction and churned MRR (sums of changes of
    that type, 0 when none), net new MRR (all changes, 'No Change' included)
    and the running total. Equal to aggregating ``mrr_movements``, but the
    churn rows are pre-summed per cancelled subscription.
    """
    revenue = _revenue_parts(invoices, subscriptions, as_of)
    lifetime = invoices.groupBy("subscription_id").agg(
        F.sum("amount").alias("billed"), F.count(F.lit(1)).alias("n_invoices")
    )
    churn = (
        cancelled(subscriptions)
        .join(lifetime, "subscription_id")
        .select(next_month_start("end_date").alias("month_date"), (-F.col("billed")).alias("churn"))
    )
    return _bridge_from_parts(revenue.unionByName(_churn_parts(churn)))


def mrr_bridge_last_invoice_churn(
    invoices: DataFrame, subscriptions: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Opt-in bridge that values churn at the last billed amount.

    Each cancelled subscription with an end date gives one churn row: minus
    the summed amount of its invoices on its latest non-NULL invoice date (no
    row when those amounts are all NULL). Revenue rows follow ``mrr_bridge``.
    """
    revenue = _revenue_parts(invoices, subscriptions, as_of)
    per_day = (
        invoices.where(F.col("invoice_date").isNotNull())
        .groupBy("subscription_id", "invoice_date")
        .agg(F.sum("amount").alias("billed"))
    )
    last = per_day.groupBy("subscription_id").agg(
        F.max_by("billed", "invoice_date").alias("last_billed")
    )
    churn = (
        cancelled(subscriptions)
        .join(last, "subscription_id")
        .where(F.col("last_billed").isNotNull())
        .select(
            next_month_start("end_date").alias("month_date"), (-F.col("last_billed")).alias("churn")
        )
    )
    return _bridge_from_parts(revenue.unionByName(_churn_parts(churn)))


def revenue_by_country(
    invoices: DataFrame,
    subscriptions: DataFrame,
    customers: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Monthly invoiced revenue per customer country.

    A customer's country is its single non-NULL country value; it is NULL
    when there is none or the CRM rows disagree. Revenue sums
    ``customer_monthly_revenue``; customers counts distinct non-NULL ids.
    """
    country = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("country").alias("lo"), F.max("country").alias("hi"))
        .select("customer_id", F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("country"))
    )
    monthly = customer_monthly_revenue(invoices, subscriptions, as_of)
    return (
        monthly.join(country, "customer_id", "left")
        .groupBy("month_date", "country")
        .agg(
            F.sum("current_mrr").cast("decimal(30,2)").alias("revenue"),
            F.countDistinct("customer_id").alias("customers"),
        )
    )


def net_revenue_retention(
    invoices: DataFrame,
    subscriptions: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    lookback_months: int = 12,
) -> DataFrame:
    """Net and gross revenue retention of each month's customer base
    ``lookback_months`` later.

    For every base month B with billed customers: ``starting_mrr`` is their
    MRR in B, ``retained_mrr`` is the same customers' MRR in month
    B + lookback (expansion and contraction included, churned customers
    contributing 0, new customers excluded), ``gross_retained_mrr`` caps each
    customer at their starting MRR, and ``nrr_pct`` / ``grr_pct`` are
    100 * retained / starting (NULL when starting is not positive). Only base
    months whose target month is not after ``as_of``'s month are reported.
    Customers with NULL id or NULL monthly amount are not part of a base.
    """
    as_of_d = to_date_value(as_of)
    monthly = customer_monthly_revenue(invoices, subscriptions, as_of_d).where(
        F.col("customer_id").isNotNull() & F.col("current_mrr").isNotNull()
    )
    base = monthly.select(
        "customer_id",
        F.col("month_date").alias("base_month"),
        F.add_months("month_date", lookback_months).alias("month_date"),
        F.col("current_mrr").alias("starting"),
    ).where(F.col("month_date") <= F.lit(as_of_d.replace(day=1)))
    later = monthly.select("customer_id", "month_date", F.col("current_mrr").alias("retained"))
    joined = base.join(later, ["customer_id", "month_date"], "left")
    # Gross retention caps each customer at their starting MRR (no expansion).
    capped = F.least(F.coalesce(F.col("retained"), F.lit(0)), F.col("starting"))
    out = joined.groupBy("base_month", "month_date").agg(
        F.count(F.lit(1)).alias("base_customers"),
        F.sum("starting").cast("decimal(30,2)").alias("starting_mrr"),
        F.coalesce(F.sum("retained"), F.lit(0)).cast("decimal(30,2)").alias("retained_mrr"),
        F.sum(capped).cast("decimal(30,2)").alias("gross_retained_mrr"),
        F.count("retained").alias("retained_customers"),
    )

    def pct(column: str) -> F.Column:
        # Exact on cents: amounts have two decimals.
        cents = (F.col(column) * 100).cast("long")
        return exact_percent(cents, (F.col("starting_mrr") * 100).cast("long"))

    return out.select(
        "month_date",
        "base_month",
        "base_customers",
        "retained_customers",
        "starting_mrr",
        "retained_mrr",
        "gross_retained_mrr",
        pct("retained_mrr").alias("nrr_pct"),
        pct("gross_retained_mrr").alias("grr_pct"),
    ).orderBy("month_date")


def mrr_by_plan(
    invoices: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Monthly invoiced revenue per plan, for invoices dated on or before ``as_of``.

    One row per (month_date, plan_id) of billed invoices joined to their
    subscription; the plan name comes from the catalog (NULL for an unknown
    or NULL plan). ``revenue`` sums gross amounts (NULLs skipped);
    ``subscriptions`` and ``customers`` count distinct non-NULL ids billed.
    """
    as_of_d = to_date_value(as_of)
    inv = invoices.where(F.col("invoice_date") <= F.lit(as_of_d)).select(
        "subscription_id", "invoice_date", "amount"
    )
    subs = subscriptions.select("subscription_id", "customer_id", "plan_id")
    billed = inv.join(subs, "subscription_id")
    # One row per subscription month first (a subscription has one customer),
    # so subscriptions are counted plainly and only customers need a distinct
    # count: no row duplication for several distinct aggregates.
    per_subscription = billed.groupBy(
        month_start("invoice_date").alias("month_date"), "plan_id", "subscription_id", "customer_id"
    ).agg(F.sum("amount").alias("amount"))
    monthly = per_subscription.groupBy("month_date", "plan_id").agg(
        F.sum("amount").cast("decimal(20,2)").alias("revenue"),
        F.count("subscription_id").alias("subscriptions"),
        F.countDistinct("customer_id").alias("customers"),
    )
    names = plans.where(F.col("plan_id").isNotNull()).groupBy("plan_id").agg(
        F.min("plan_name").alias("plan_name")
    )
    return monthly.join(names, "plan_id", "left").select(
        "month_date", "plan_id", "plan_name", "revenue", "subscriptions", "customers"
    )
