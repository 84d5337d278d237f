"""The risk job: score active subscriptions, export them as headed CSV and
report counts per risk level; and the reader of that export for reports."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from recurring_analytics import DEFAULT_AS_OF
from recurring_analytics.operators import risk
from recurring_analytics.plans import jobs
from recurring_analytics.sources.csv import read_csv_typed, write_csv
from recurring_analytics.sources.warehouse import path_exists, work_area

log = logging.getLogger(__name__)

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("plan_id", T.IntegerType()),
        T.StructField("tenure_days", T.IntegerType()),
        T.StructField("current_usage", T.LongType()),
        T.StructField("previous_usage", T.LongType()),
        T.StructField("usage_drop", T.LongType()),
        T.StructField("risk_level", T.StringType()),
    ]
)


def read_risk_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rows of a risk export by header name, or an empty table with the same
    columns when no export exists."""
    if not path_exists(spark, export_dir):
        return spark.createDataFrame([], EXPORT_SCHEMA)
    typed, _rejects = read_csv_typed(spark, export_dir, EXPORT_SCHEMA, multi_line=True)
    return typed


def run_risk_segmentation(
    spark: SparkSession,
    tables_dir: str,
    export_dir: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> tuple[DataFrame, DataFrame]:
    """Write the risk segments to ``export_dir`` (replacing earlier output) and
    return ``(segments, counts per level)``, both read from the export so the
    scoring plan runs once."""
    segments = jobs.risk_segments(spark, tables_dir, as_of)
    write_csv(segments.select(*EXPORT_SCHEMA.fieldNames()), export_dir)
    exported = read_risk_export(spark, export_dir)
    return exported, risk.risk_distribution(exported)


def risk_segmentation_run(
    spark: SparkSession,
    tables_dir: str,
    export_dir: str | None = None,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the risk job, log the rows per risk level and return the exported
    segments."""
    target = export_dir or work_area(spark, "risk-export")
    segments, counts = run_risk_segmentation(spark, tables_dir, target, as_of)
    # At most one row per risk level.
    for row in counts.collect():
        log.info("risk level %s: %d rows", row.risk_level, row.customer_count)
    return segments


def risk_export_roundtrip(
    spark: SparkSession,
    tables_dir: str,
    export_dir: str | None = None,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Read a risk export back; without a folder, export first to a new one."""
    if export_dir is None:
        export_dir = work_area(spark, "risk-export")
        run_risk_segmentation(spark, tables_dir, export_dir, as_of)
    return read_risk_export(spark, export_dir)
