"""End-to-end refresh: load the raw export, run the risk job, forecast.

Steps run in order and the first failed step stops the run; later steps are
reported as skipped. A table that fails to load does not fail the load step.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from recurring_analytics import DEFAULT_AS_OF
from recurring_analytics.plans import jobs
from recurring_analytics.plans.marts import write_tables
from recurring_analytics.plans.risk_job import run_risk_segmentation
from recurring_analytics.sources.loader import load_tables
from recurring_analytics.sources.warehouse import create_if_absent

log = logging.getLogger(__name__)

STEP_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("step_order", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


ITEM_SCHEMA = "step string, item string, value double, reason string"


def end_to_end_refresh(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    export_dir: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Run load, risk and forecast; return each step's status and row count.

    The forecast report is stored as the table ``forecast_report`` of the
    warehouse. The log has the rows per risk level and the reason of a failure.
    """
    steps, _ = run_refresh(spark, raw_dir, warehouse_dir, export_dir, as_of)
    return steps


def refresh_report(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    export_dir: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the same steps and return what an operator wants to know of each.

    One row per ``step`` and ``item``: rows loaded per table, or the ``reason``
    why it was not loaded; rows per risk level; projected revenue per month. A
    table that was never loaded counts as empty. A step that fails has one row
    without an item, with the reason.
    """
    _, items = run_refresh(spark, raw_dir, warehouse_dir, export_dir, as_of, create_missing=True)
    return items


def run_refresh(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    export_dir: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    create_missing: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Run the steps; return their outcomes and the items they report.

    With ``create_missing``, tables that could not be loaded and have no earlier
    copy are created empty, so that the later steps can run.
    """
    items: list[tuple[str, str | None, float | None, str | None]] = []

    def load() -> int:
        outcomes = load_tables(spark, raw_dir, warehouse_dir)
        for name, outcome in outcomes.items():
            items.append(("load", name, None if outcome.rows is None else float(outcome.rows), outcome.reason))
            if create_missing and outcome.status != "loaded":
                create_if_absent(spark, warehouse_dir, name)
        return sum(outcome.rows or 0 for outcome in outcomes.values())

    def risk_step() -> int:
        _, counts = run_risk_segmentation(spark, warehouse_dir, export_dir, as_of)
        # At most one row per risk level.
        levels = counts.collect()
        for row in levels:
            log.info("risk level %s: %d rows", row.risk_level, row.customer_count)
            items.append(("risk", row.risk_level, float(row.customer_count), None))
        return sum(row.customer_count for row in levels)

    def forecast_step() -> int:
        write_tables(spark, {"forecast_report": jobs.forecast_report(spark, warehouse_dir, as_of)}, warehouse_dir)
        # One row per projected month.
        months = spark.read.parquet(f"{warehouse_dir.rstrip('/')}/forecast_report").collect()
        items.extend(("forecast", row.month, row.forecasted_mrr, None) for row in months)
        return len(months)

    results = []
    failed = False
    for order, (name, step) in enumerate(
        (("load", load), ("risk", risk_step), ("forecast", forecast_step)), start=1
    ):
        if failed:
            results.append((name, order, "skipped", None))
            items.append((name, None, None, "an earlier step failed"))
            continue
        try:
            results.append((name, order, "ok", step()))
        except Exception as error:
            log.exception("step %s failed", name)
            failed = True
            results.append((name, order, "failed", None))
            items.append((name, None, None, str(error) or type(error).__name__))
    return spark.createDataFrame(results, STEP_SCHEMA), spark.createDataFrame(items, ITEM_SCHEMA)
