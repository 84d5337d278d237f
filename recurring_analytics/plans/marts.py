"""The staging view and the four marts: published as SQL views or stored.

The published names are fixed: ``stg_subscriptions``, ``core_mrr_movements``
(the monthly bridge, not the movement ledger), ``core_churn_metrics``,
``core_cohort_retention`` and ``fct_usage_signals``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurring_analytics import DEFAULT_AS_OF
from recurring_analytics.plans import jobs
from recurring_analytics.sources.warehouse import work_area, write_and_swap


def marts(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The five lazily defined marts by published name."""
    return {
        "stg_subscriptions": jobs.stg_subscriptions(spark, tables_dir),
        "core_mrr_movements": jobs.mrr_bridge(spark, tables_dir, as_of),
        "core_churn_metrics": jobs.churn_metrics(spark, tables_dir, as_of),
        "core_cohort_retention": jobs.cohort_retention(spark, tables_dir),
        "fct_usage_signals": jobs.usage_signals(spark, tables_dir),
    }


def published_views(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Register the five views in the session; return each view's row count.

    The counts are read through the views themselves, as SQL users would.
    """
    names = []
    for name, df in marts(spark, tables_dir, as_of).items():
        df.createOrReplaceTempView(name)
        names.append(name)
    parts = [
        spark.sql(f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM {name}") for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


COUNT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, schema=COUNT_SCHEMA) -> DataFrame:
    """Write each frame to ``out_dir/<name>`` replacing earlier output; return
    the rows written per name, counted while writing."""
    counts = []
    for name, df in tables.items():
        obs = Observation(f"written_{name}")
        write_and_swap(df.observe(obs, F.count(F.lit(1)).alias("rows")), f"{out_dir.rstrip('/')}/{name}")
        counts.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(counts, schema)


def materialize_marts(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Store the five marts as Parquet tables under ``out_dir``.

    Each write replaces its table, so a rerun (also after an interrupted run)
    leaves the same five tables.
    """
    target = out_dir or work_area(spark, "marts")
    return write_tables(spark, marts(spark, tables_dir, as_of), target)
