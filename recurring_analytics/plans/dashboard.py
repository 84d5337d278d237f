"""The executive dashboard's datasets, computed and stored together.

The bridge feeds three datasets (KPIs, long form, forecast), so it is
checkpointed once to the session's reliable checkpoint folder and reused
rather than recomputed from the invoices three times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from recurring_analytics import DEFAULT_AS_OF
from recurring_analytics.operators import forecast, reports, risk
from recurring_analytics.plans import jobs
from recurring_analytics.plans.marts import write_tables
from recurring_analytics.plans.risk_job import read_risk_export, run_risk_segmentation
from recurring_analytics.sources.warehouse import checkpoint_base, work_area

DATASET_SCHEMA = T.StructType(
    [T.StructField("dataset", T.StringType()), T.StructField("row_count", T.LongType())]
)


def dashboard_datasets(
    spark: SparkSession, tables_dir: str, risk_export_dir: str, as_of: dt.date | str = DEFAULT_AS_OF
) -> dict[str, DataFrame]:
    """The six dashboard datasets; the risk one reads the risk export (empty
    when there is none)."""
    checkpoint_base(spark)
    bridge = jobs.mrr_bridge(spark, tables_dir, as_of).checkpoint(eager=True)
    return {
        "revenue_kpis": reports.revenue_kpis(bridge),
        "mrr_bridge_long": reports.mrr_bridge_long(bridge),
        "churn_types_long": jobs.churn_types_long(spark, tables_dir, as_of),
        "cohort_retention": jobs.cohort_retention(spark, tables_dir),
        "risk_distribution": risk.risk_distribution(read_risk_export(spark, risk_export_dir)),
        "actual_vs_forecast": forecast.actual_vs_forecast(bridge, forecast.mrr_forecast(bridge)),
    }


def dashboard_refresh(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    risk_export_dir: str | None = None,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the six datasets under ``out_dir``, replacing earlier output, and
    return their row counts. Without a risk export folder the risk job runs
    first into a new one."""
    if risk_export_dir is None:
        risk_export_dir = work_area(spark, "risk-export")
        run_risk_segmentation(spark, tables_dir, risk_export_dir, as_of)
    target = out_dir or work_area(spark, "dashboard")
    return write_tables(
        spark, dashboard_datasets(spark, tables_dir, risk_export_dir, as_of), target, DATASET_SCHEMA
    )
