"""Exactly-once append of streamed usage events with gap-free ids.

Every micro-batch is numbered after the rows of all earlier batches and
written to its own folder ``batch=<id>`` of the target, replacing any
partial output of an earlier attempt of the same batch. A small ledger
(``_ids/batch_<id>``: batch, first id, rows) records each finished batch;
the next batch starts after the newest ledger entry below its own id, found
by listing the ledger folder and reading that one entry. A
batch replayed after a restart reads the same input, the same ledger
entries and therefore writes the same rows with the same ids: no row is
lost, duplicated or renumbered and ids stay gap-free. Numbering inside a
batch is distributed (see ``operators.identifiers``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from recurring_analytics import schemas
from recurring_analytics.operators.identifiers import number_rows
from recurring_analytics.sources.warehouse import child_names, path_exists, work_area
from recurring_analytics.streaming.sources import stream_table

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _next_id(spark: SparkSession, ledger_dir: str, batch_id: int) -> int:
    """First id of ``batch_id``: one past the newest finished batch before it.

    Ledger entries are named by zero-padded batch id, so a listing finds the
    newest earlier entry and only that one is read.
    """
    earlier = sorted(
        name
        for name in child_names(spark, ledger_dir)
        if name.startswith("batch_") and int(name[len("batch_"):]) < batch_id
    )
    if not earlier:
        return 1
    entry = spark.read.schema(LEDGER_SCHEMA).parquet(f"{ledger_dir}/{earlier[-1]}").first()
    return int(entry["first_id"] + entry["rows"])


def _append_batch(target_dir: str):
    ledger_dir = f"{target_dir.rstrip('/')}/_ids"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = _next_id(spark, ledger_dir, batch_id)
        obs = Observation(f"ingest_{batch_id}")
        numbered = number_rows(batch.select(*schemas.USAGE_EVENTS_RAW.fieldNames()), "event_id", first)
        numbered.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            f"{target_dir.rstrip('/')}/batch={batch_id}"
        )
        rows = int(obs.get["rows"])
        spark.createDataFrame([(int(batch_id), first, rows)], LEDGER_SCHEMA).write.mode(
            "overwrite"
        ).parquet(f"{ledger_dir}/batch_{batch_id:012d}")

    return write


def start_event_ingest(events: DataFrame, target_dir: str, checkpoint_dir: str, trigger=None) -> StreamingQuery:
    """Start appending ``events`` to ``target_dir`` with gap-free ``event_id``."""
    writer = (
        events.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_append_batch(target_dir))
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def read_ingested(spark: SparkSession, target_dir: str) -> DataFrame:
    """The ingested events table (empty with its schema before any batch)."""
    if not path_exists(spark, target_dir):
        return spark.createDataFrame([], schemas.USAGE_EVENTS)
    return spark.read.schema(schemas.USAGE_EVENTS).parquet(target_dir).select(*schemas.USAGE_EVENTS.fieldNames())


def usage_event_stream_ingest(
    spark: SparkSession,
    tables_dir: str,
    target_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append all available usage events to the target and return the target."""
    if target_dir is None or checkpoint_dir is None:
        base = work_area(spark, "event-ingest")
        target_dir = target_dir or f"{base}/usage_events"
        checkpoint_dir = checkpoint_dir or f"{base}/checkpoint"
    events = stream_table(spark, tables_dir, "usage_events", max_files_per_trigger)
    start_event_ingest(events, target_dir, checkpoint_dir).awaitTermination()
    return read_ingested(spark, target_dir)
