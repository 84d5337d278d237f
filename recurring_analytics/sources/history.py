"""Every past state of a table, kept by merging dated exports of it.

The history is a log that only grows: merging an export adds one folder,
``merged=<date>``, with the rows that the export has new or changed, and a
mark for each row that it no longer has. What does not change costs nothing to
store. A version of a row is valid from the export that first shows it until the
next entry of the same key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurring_analytics.functions.dates import to_date_value
from recurring_analytics.sources.warehouse import child_names, write_and_swap

_MERGED = "merged="


def merge_export(export: DataFrame, export_date: dt.date | str, history_dir: str, key: str) -> None:
    """Merge the whole table as exported on ``export_date`` into the history.

    Columns are compared exactly, and NULL equals NULL. Merging the newest
    export again leaves the same history, and a corrected export of that date
    replaces the first one; an older date is an error. If an export repeats a
    key, the greatest of its rows counts.
    """
    spark, date = export.sparkSession, to_date_value(export_date)
    merged = [name for name in child_names(spark, history_dir) if name.startswith(_MERGED)]
    if merged and max(merged) > f"{_MERGED}{date}":
        raise ValueError(f"an export later than {date} has been merged into {history_dir}")
    values = F.struct(*(c for c in export.columns if c != key)).alias("row")
    now = export.select(key, F.lit(date).alias("merged"), values)
    known = _log(spark, history_dir, export.schema, key).where(F.col("merged") < F.lit(date))
    is_now = F.col("merged") == F.lit(date)
    # One shuffle on the key brings a row's latest entry and its exported state together.
    states = known.unionByName(now).groupBy(key).agg(
        F.max_by("row", F.when(~is_now, F.col("merged"))).alias("before"),
        F.max(F.when(is_now, F.col("row"))).alias("row"),
    )
    changed = states.where(~F.col("before").eqNullSafe(F.col("row"))).select(key, "row")
    write_and_swap(changed, f"{history_dir.rstrip('/')}/{_MERGED}{date}")


def read_history(spark: SparkSession, history_dir: str, schema: T.StructType, key: str) -> DataFrame:
    """All versions: the columns of ``schema``, ``valid_from``, and ``valid_to``, which is NULL for current ones.

    ``valid_to`` is the date of the first export that no longer shows the
    version, so the versions of a key never overlap. No history gives no rows.
    """
    by_key = Window.partitionBy(key).orderBy("merged")
    entries = _log(spark, history_dir, schema, key).withColumn("valid_to", F.lead("merged").over(by_key))
    columns = (F.col(c) if c == key else F.col(f"row.{c}").alias(c) for c in schema.fieldNames())
    return entries.where("row is not null").select(*columns, F.col("merged").alias("valid_from"), "valid_to")


def _log(spark: SparkSession, history_dir: str, schema: T.StructType, key: str) -> DataFrame:
    """Entries of the log: the key, the merge date, and the other columns as ``row``, NULL where a key was gone."""
    rest = T.StructType([f for f in schema.fields if f.name != key])
    entry = T.StructType([schema[key], T.StructField("merged", T.DateType()), T.StructField("row", rest)])
    if not any(name.startswith(_MERGED) for name in child_names(spark, history_dir)):
        return spark.createDataFrame([], entry)
    return spark.read.schema(entry).parquet(history_dir).select(*entry.fieldNames())
