"""Linear MRR trend and forecast over the bridge.

The fit is ordinary least squares with intercept, computed with Spark's
``regr_*`` aggregates inside the plan (no model object, nothing collected).
Predictions are made around the means, ``mean_y + slope * (x - mean_x)``,
which keeps precision with day ordinals near 740,000. A single point gives a
flat line (slope 0).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurring_analytics import DEFAULT_AS_OF
from recurring_analytics.functions.dates import day_ordinal, first_of_month, month_start, next_month_start, to_date_value
from recurring_analytics.functions.numeric import round_half_even
from recurring_analytics.operators.revenue import cancelled, mrr_bridge, revenue_changes

HORIZON = 6


def _points(bridge: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return bridge.where(F.col("total_mrr").isNotNull()).select(
        *by,
        "month_date",
        day_ordinal("month_date").cast("double").alias("x"),
        F.col("total_mrr").cast("double").alias("y"),
    )


def _fit(points: DataFrame, x: str = "x", by: tuple[str, ...] = ()) -> DataFrame:
    fit = points.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_months"),
        F.avg(x).alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.regr_slope("y", x).alias("raw_slope"),
        F.max("month_date").alias("last_month"),
    ).where(F.col("n_months") > 0)
    return fit.withColumn("slope", F.coalesce("raw_slope", F.lit(0.0))).drop("raw_slope")


def mrr_trend(bridge: DataFrame) -> DataFrame:
    """One row: points, mean ordinal, mean MRR, slope and intercept (none if empty)."""
    return _fit(_points(bridge)).select(
        "n_months",
        F.col("mean_x").alias("mean_ordinal"),
        F.col("mean_y").alias("mean_mrr"),
        "slope",
        (F.col("mean_y") - F.col("slope") * F.col("mean_x")).alias("intercept"),
    )


def mrr_forecast(bridge: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast for the ``horizon`` months after the last bridge month.

    Rounded to cents with ties to even; no floor at zero.
    """
    return _predicted(_fit(_points(bridge)), horizon)


def _predicted(fit: DataFrame, horizon: int, by: tuple[str, ...] = ()) -> DataFrame:
    steps = fit.where(F.lit(horizon > 0)).select("*", F.explode(F.sequence(F.lit(1), F.lit(max(horizon, 1)))).alias("step"))
    month = F.add_months("last_month", F.col("step"))
    return steps.select(
        *by,
        month.alias("month_date"),
        day_ordinal(month).alias("date_ordinal"),
        round_half_even(
            F.col("mean_y") + F.col("slope") * (day_ordinal(month).cast("double") - F.col("mean_x"))
        ).alias("forecasted_mrr"),
    )


def forecast_backtest(
    invoices: DataFrame, subscriptions: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, horizon: int = HORIZON
) -> DataFrame:
    """What ``mrr_forecast`` would have said at the end of each past month, and what came.

    A forecast made on a day knows the invoices dated up to it and the endings
    that had happened by then. It is compared with the bridge of ``as_of`` in
    months that were over by then. ``error_pct`` is relative to the size of the
    actual MRR, and NULL where that is 0.

    All bridges come from one table of changes per month, each with the month
    from whose end on it was known, so the work does not grow with the number of
    past forecasts but for this table, which has months for rows.
    """
    this_month = first_of_month(to_date_value(as_of))
    last_made = this_month - dt.timedelta(days=1)
    revenue = (
        revenue_changes(invoices, subscriptions, last_made)
        .groupBy("month_date")
        .agg(F.sum("mrr_change").alias("change"))
        .withColumn("known", F.col("month_date"))
    )
    billed = (
        invoices.where(F.col("invoice_date") <= F.lit(last_made))
        .groupBy("subscription_id", month_start("invoice_date").alias("billed_in"))
        .agg(F.sum("amount").alias("billed"))
    )
    churn = (
        cancelled(subscriptions)
        .join(billed, "subscription_id")
        .groupBy(next_month_start("end_date").alias("month_date"), F.greatest(month_start("end_date"), "billed_in").alias("known"))
        .agg((-F.sum("billed")).alias("change"))
    )
    changes = revenue.unionByName(churn)
    last_known = F.lit(last_made.replace(day=1))
    # A month without invoices or endings has a forecast too, so each change is repeated for every later month.
    bridges = (
        changes.where(F.col("known") <= last_known)
        .withColumn("made_on", F.explode(F.sequence("known", last_known, F.expr("interval 1 month"))))
        .groupBy(F.last_day("made_on").alias("made_on"), "month_date")
        .agg(F.sum("change").alias("change"))
    )
    running = Window.partitionBy("made_on").orderBy("month_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = bridges.select("made_on", "month_date", F.sum("change").over(running).alias("total_mrr"))
    by = ("made_on",)
    forecasts = _predicted(_fit(_points(totals, by), by=by), horizon, by).where(F.col("month_date") < F.lit(this_month))
    actual = mrr_bridge(invoices, subscriptions, as_of).select("month_date", F.col("total_mrr").alias("actual_mrr"))
    actual_value = F.col("actual_mrr").cast("double")
    return forecasts.join(actual, "month_date").select(
        "made_on",
        "month_date",
        "forecasted_mrr",
        "actual_mrr",
        F.when(actual_value != 0, 100 * (F.col("forecasted_mrr") - actual_value) / F.abs(actual_value)).alias("error_pct"),
    )


def mrr_forecast_by_index(bridge: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast on series positions 0..n-1, predicting positions n..n+horizon-1 unrounded."""
    # The bridge has one row per month, so one ordered window is cheap.
    position = F.row_number().over(Window.orderBy("month_date")) - 1
    points = _points(bridge).withColumn("pos", position.cast("double"))
    fit = _fit(points, "pos")
    steps = fit.where(F.lit(horizon > 0)).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(max(horizon, 1) - 1))).alias("step")
    )
    idx = F.col("n_months") + F.col("step")
    return steps.select(
        idx.cast("int").alias("month_index"),
        (F.col("mean_y") + F.col("slope") * (idx.cast("double") - F.col("mean_x"))).alias(
            "forecasted_mrr"
        ),
    )


def forecast_report(forecast: DataFrame) -> DataFrame:
    """Forecast with a ``yyyy-MM`` month label, as printed by the forecast job."""
    return forecast.select(
        F.date_format("month_date", "yyyy-MM").alias("month"),
        "month_date",
        "date_ordinal",
        "forecasted_mrr",
    )


def actual_vs_forecast(bridge: DataFrame, forecast: DataFrame) -> DataFrame:
    """History and forecast of total MRR as one series tagged by ``Type``."""
    actual = bridge.select(
        "month_date", F.col("total_mrr").cast("double").alias("MRR"), F.lit("Actual").alias("Type")
    )
    future = forecast.select(
        "month_date",
        F.col("forecasted_mrr").cast("double").alias("MRR"),
        F.lit("Forecast").alias("Type"),
    )
    return actual.unionByName(future)
