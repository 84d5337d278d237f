"""Data-quality job: split every table into clean rows and quarantined rows.

Writes ``<out_dir>/clean/<table>`` with the rows that pass every check and
``<out_dir>/quarantine/<table>`` with one row per failed
(row, check) pair, each replacing earlier output, and returns the stored
quarantine rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from recurring_analytics import DEFAULT_AS_OF
from recurring_analytics.operators import quality
from recurring_analytics.operators.staging import clean_usage_events
from recurring_analytics.sources.warehouse import Tables, work_area, write_and_swap


def quarantine_bad_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the clean tables and the quarantine; return the quarantine rows."""
    target = (out_dir or work_area(spark, "quality")).rstrip("/")
    marked = quality.mark_failed_checks(Tables(spark, tables_dir))
    for name, rows in marked.items():
        quality.clean_rows(rows).write.mode("overwrite").parquet(f"{target}/clean/{name}")
        quality.failed_checks(rows, name).write.mode("overwrite").parquet(f"{target}/quarantine/{name}")
    return (
        spark.read.option("recursiveFileLookup", "true")
        .schema("table_name string, check_name string, row_key string")
        .parquet(f"{target}/quarantine")
        .select("table_name", "check_name", "row_key")
    )


def stg_usage_events(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Clean the usage events; the rejected rows are stored as ``<out_dir>/rejected_usage_events``."""
    tables = Tables(spark, tables_dir)
    clean, rejected = clean_usage_events(tables.usage_events, tables.customers, as_of)
    target = (out_dir or work_area(spark, "staging")).rstrip("/")
    write_and_swap(rejected, f"{target}/rejected_usage_events")
    return clean
