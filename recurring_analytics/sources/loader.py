"""Full refresh of the warehouse from a raw CSV export folder.

The folder holds one headed CSV per table, named ``<table>.csv`` (a file or
a folder of part files). Tables load parents first. Each table is read by
header name into its declared schema and swapped in after a complete write, so a
second load of the same folder leaves identical tables and never duplicates
rows. A table whose file is missing, or whose header does not name exactly the
declared columns, or whose data cannot be read, is reported with the reason and its
earlier copy is left untouched; later tables still load. Files without line
breaks inside fields are read in parallel. The log says how many values of each
column could not be converted. Usage events are numbered ``event_id`` from 1 on every refresh.
Row counts come from an ``Observation`` on the write itself, not an extra
pass over the data.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurring_analytics import schemas
from recurring_analytics.operators.identifiers import usage_event_ids
from recurring_analytics.sources.csv import read_csv_text, rejected, spans_lines, typed_from_text
from recurring_analytics.sources.warehouse import path_exists, write_and_swap

log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("load_order", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
    ]
)


class Outcome(NamedTuple):
    """What became of a table: its status, the rows written, and why it was not loaded."""

    status: str
    rows: int | None
    reason: str | None = None


def load_table(spark: SparkSession, raw_dir: str, warehouse_dir: str, name: str) -> Outcome:
    """Load one table from the raw folder into the warehouse."""
    source = f"{raw_dir.rstrip('/')}/{name}.csv"
    if not path_exists(spark, source):
        return Outcome("missing", None, f"there is no file {source}")
    schema = schemas.RAW_SCHEMAS[name]
    obs = Observation(f"rows_{name}")
    try:
        raw = read_csv_text(spark, source, spans_lines(spark, source))
        unknown = [c for c in raw.columns if c not in schema.fieldNames()]
        if unknown:
            raise ValueError(f"the header names columns that the table does not have: {unknown}")
        counted = raw.observe(
            obs,
            F.count(F.lit(1)).alias("rows"),
            *(rejected(f).alias(f"rejected_{f.name}") for f in schema.fields if f.name in raw.columns),
        )
        typed, _ = typed_from_text(counted, schema)
        if name == "usage_events":
            typed = usage_event_ids(typed)
        write_and_swap(typed, f"{warehouse_dir.rstrip('/')}/{name}")
    except Exception as error:
        log.exception("table %s was not loaded from %s", name, source)
        return Outcome("failed", None, str(error) or type(error).__name__)
    found = obs.get
    for field in schema.fields:
        if found[f"rejected_{field.name}"]:
            log.warning("%s.%s: %d values could not be converted", name, field.name, found[f"rejected_{field.name}"])
    return Outcome("loaded", int(found["rows"]))


def load_tables(spark: SparkSession, raw_dir: str, warehouse_dir: str) -> dict[str, Outcome]:
    """Load all seven tables in order and return each table's outcome."""
    return {name: load_table(spark, raw_dir, warehouse_dir, name) for name in schemas.LOAD_ORDER}


def full_refresh_load(spark: SparkSession, raw_dir: str, warehouse_dir: str) -> DataFrame:
    """Load all seven tables in order and report each table's outcome."""
    outcomes = load_tables(spark, raw_dir, warehouse_dir)
    report = [(name, order, o.status, o.rows) for order, (name, o) in enumerate(outcomes.items(), start=1)]
    return spark.createDataFrame(report, REPORT_SCHEMA)
