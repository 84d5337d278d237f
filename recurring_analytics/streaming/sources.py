"""Stream sources over warehouse table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recurring_analytics import schemas
from recurring_analytics.sources.warehouse import is_folder


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` as a stream of its files.

    The table is a folder ``<name>.parquet`` or ``<name>`` of Parquet files (new
    files are picked up as they arrive) or a single file ``<name>.parquet`` in
    ``tables_dir``. The declared raw schema is applied.
    """
    schema = schemas.RAW_SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    for folder in (f"{tables_dir.rstrip('/')}/{name}.parquet", f"{tables_dir.rstrip('/')}/{name}"):
        if is_folder(spark, folder):
            return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
