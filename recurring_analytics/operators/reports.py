"""Dashboard tables derived from the marts: KPIs, labels and long forms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurring_analytics import DEFAULT_AS_OF
from recurring_analytics.functions.dates import to_date_value
from recurring_analytics.functions.numeric import money_label, percent_label
from recurring_analytics.operators.churn import unpaid_invoices
from recurring_analytics.operators.revenue import customer_monthly_revenue
from recurring_analytics.operators.staging import subscriptions_censored

#: Days of product use that count as recent.
RECENT_DAYS = 30

BRIDGE_COMPONENTS = ("new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr")
CHURN_COUNTS = ("voluntary_churn_count", "involuntary_churn_count")


def revenue_kpis(bridge: DataFrame) -> DataFrame:
    """Latest bridge month: current MRR, growth over the previous bridge row,
    ARR (12 x MRR) and net new MRR. Growth is NULL with a single row, a zero
    or NULL previous total."""
    # The bridge has one row per month; one ordered window is cheap.
    ordered = Window.orderBy("month_date")
    latest_first = bridge.select(
        "month_date",
        "total_mrr",
        "net_new_mrr",
        F.lag("total_mrr").over(ordered).alias("previous"),
    ).orderBy(F.desc("month_date")).limit(1)
    cur = F.col("total_mrr")
    prev = F.col("previous")
    growth = F.when(
        prev != 0, (cur - prev).cast("double") * F.lit(100.0) / prev.cast("double")
    )
    return latest_first.select(
        "month_date",
        cur.cast("decimal(38,2)").alias("current_mrr"),
        growth.alias("mrr_growth_pct"),
        (cur * 12).cast("decimal(38,2)").alias("arr"),
        F.col("net_new_mrr").cast("decimal(31,2)").alias("net_new_mrr"),
    )


def revenue_kpi_cards(kpis: DataFrame) -> DataFrame:
    """Display labels: ``$1,234,567.50`` money and ``3.4%`` growth."""
    return kpis.select(
        "month_date",
        money_label(F.col("current_mrr")).alias("current_mrr_label"),
        percent_label(F.col("mrr_growth_pct")).alias("growth_label"),
        money_label(F.col("arr")).alias("arr_label"),
        money_label(F.col("net_new_mrr")).alias("net_new_mrr_label"),
    )


def mrr_bridge_long(bridge: DataFrame) -> DataFrame:
    """The four bridge components unpivoted to (month_date, variable, value)."""
    return bridge.unpivot("month_date", list(BRIDGE_COMPONENTS), "variable", "value")


def churn_types_long(churn: DataFrame) -> DataFrame:
    """The two churn counts unpivoted to (month_date, variable, value)."""
    return churn.unpivot("month_date", list(CHURN_COUNTS), "variable", "value")


def status_counts(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions per status value, compared exactly (NULL is one value)."""
    return subscriptions.groupBy("status").agg(F.count(F.lit(1)).alias("subscription_count"))


def customer_overview(tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One row per known customer: subscriptions, revenue, unpaid bills, use and tickets.

    ``tables`` has the warehouse tables as attributes. Everything is as known at
    the end of ``as_of``; ``recent_actions`` covers the 30 days up to it. Each
    figure is summed per customer before the tables meet, so none depends on how
    many rows a customer has elsewhere.
    """
    day = to_date_value(as_of)
    after = F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
    recent = F.lit(day - dt.timedelta(days=RECENT_DAYS - 1)).cast("timestamp_ntz")
    owners = tables.subscriptions.select("subscription_id", "customer_id")
    running = subscriptions_censored(tables.subscriptions, day).where((F.col("start_date") <= F.lit(day)) & (F.col("status") == "Active"))
    unpaid = unpaid_invoices(tables.invoices, tables.payments, day).join(owners, "subscription_id")
    used = tables.usage_events.where(F.col("event_date") < after)
    tickets = tables.support_tickets.where((F.col("ticket_date") < after) & F.col("resolution_time_hours").isNull())
    figures = [
        running.groupBy("customer_id").agg(F.count(F.lit(1)).alias("running_subscriptions")),
        customer_monthly_revenue(tables.invoices, tables.subscriptions, day).groupBy("customer_id").agg(F.sum("current_mrr").alias("total_revenue")),
        unpaid.groupBy("customer_id").agg(F.sum("amount").alias("unpaid_amount")),
        used.groupBy("customer_id").agg(
            F.max("event_date").alias("last_used"), F.sum(F.when(F.col("event_date") >= recent, F.col("usage_count"))).alias("recent_actions")
        ),
        tickets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("open_tickets")),
    ]
    overview = tables.customers.where("customer_id is not null").select("customer_id").distinct()
    for figure in figures:
        overview = overview.join(figure, "customer_id", "left")
    or_none = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    return overview.select(
        "customer_id",
        or_none("running_subscriptions", "long"),
        or_none("total_revenue", "decimal(30,2)"),
        or_none("unpaid_amount", "decimal(20,2)"),
        "last_used",
        or_none("recent_actions", "long"),
        or_none("open_tickets", "long"),
    )
