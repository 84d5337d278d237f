"""CSV exports: typed loading by header name, inferred scans and headed writes.

Typed loading reads every column as text and converts it by header name, so
a file whose columns are in another order (for example ``price`` before
``billing_cycle``) still lands in the right columns; applying a schema by
position would silently misread it. A value that cannot be converted
becomes NULL and is counted in a reject report; ``load_csv`` also keeps its
text in the stored table, so that nothing is lost.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurring_analytics.sources.warehouse import write_and_swap

log = logging.getLogger(__name__)

# Reader options shared by every CSV read: RFC 4180 quoting (a quote inside a
# quoted field is doubled) and values kept exactly, spaces included.
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def convert(text: Column, dtype: T.DataType) -> Column:
    """Convert a text column to ``dtype``; unconvertible values give NULL.

    Integers go through a decimal so exports that print them as ``3.0`` load.
    Dates must be written yyyy-MM-dd.
    """
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        as_decimal = text.try_cast("decimal(38,10)")
        whole = F.when(as_decimal == F.floor(as_decimal), as_decimal)
        return whole.try_cast(dtype.simpleString())
    if isinstance(dtype, T.DateType):
        text = F.when(text.rlike(r"^\d{4}-\d\d-\d\d$"), text)
    return text.try_cast(dtype.simpleString())


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a headed CSV file or folder with every column as text."""
    return (
        spark.read.options(**READ_OPTIONS)
        .option("inferSchema", "false")
        .option("multiLine", str(multi_line).lower())
        .csv(path)
    )


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of the file may hold a line break.

    The line where such a record begins has an odd number of quotes. The search
    runs in parallel and stops at the first such line. A file without any can be
    read in parallel too, while one with line breaks takes one task per file.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def rejected(field: T.StructField) -> Column:
    """Number of non-NULL texts of a column that its type cannot hold."""
    text = F.col(field.name)
    return F.count_if(text.isNotNull() & convert(text, field.dataType).isNull())


def _require_columns(raw: DataFrame, schema: T.StructType) -> None:
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"columns missing from the header: {missing}")


def typed_from_text(raw: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Select and convert the declared columns by name.

    Returns ``(typed, rejects)`` where ``rejects`` has one row per column:
    ``column_name`` and ``rejected``, the number of non-NULL texts that could
    not be converted. Raises ``ValueError`` when a declared column is absent.
    """
    _require_columns(raw, schema)
    typed = raw.select([convert(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
    checks = [
        F.struct(F.lit(f.name).alias("column_name"), rejected(f).alias("rejected")) for f in schema.fields
    ]
    rejects = raw.agg(F.array(*checks).alias("r")).select(F.explode("r").alias("r")).select("r.*")
    return typed, rejects


def read_csv_typed(
    spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Load a headed CSV export into ``schema`` by header name: ``(typed, rejects)``."""
    return typed_from_text(read_csv_text(spark, path, multi_line), schema)


def load_csv(spark: SparkSession, path: str, schema: T.StructType, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store a headed CSV export as a typed table and return ``(table, rejects)``.

    The file is parsed once. Each stored row also has ``rejected_values``, the
    names and texts of the values that its columns could not take and that are
    NULL there; readers of the declared columns never see it. ``rejects`` lists
    them, one row per value: the table's first column, ``column_name`` and
    ``raw_value``, the text as it stands in the file. The number of rejected
    values is logged.
    """
    raw = read_csv_text(spark, path, spans_lines(spark, path))
    _require_columns(raw, schema)
    failed = [
        F.when(F.col(f.name).isNotNull() & convert(F.col(f.name), f.dataType).isNull(), F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("raw_value")))
        for f in schema.fields
        if not isinstance(f.dataType, T.StringType)
    ]
    rejects = F.array_compact(F.array(*failed)) if failed else F.array().cast("array<struct<column_name:string,raw_value:string>>")
    typed = (convert(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields)
    write_and_swap(raw.select(*typed, rejects.alias("rejected_values")), table_dir)
    stored = spark.read.parquet(table_dir)
    listed = stored.select(schema.fieldNames()[0], F.explode("rejected_values").alias("v")).select(schema.fieldNames()[0], "v.*")
    if count := listed.count():
        log.warning("%s: %d values could not be converted", path, count)
    return spark.read.schema(schema).parquet(table_dir), listed


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Exploratory read: header plus types inferred from the text.

    Inference reads every row, so it costs an extra pass over the data.
    """
    return (
        spark.read.options(**READ_OPTIONS)
        .option("inferSchema", "true")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV, replacing earlier output at ``path``.

    NULL is written as an empty unquoted field and an empty string as ``""``.
    """
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
