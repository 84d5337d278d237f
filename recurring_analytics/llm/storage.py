"""Intermediate tables in the cluster's shared folder, and even slices of Arrow batches."""

from __future__ import annotations

import contextlib
import ctypes
import functools
import inspect
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurring_analytics.sources.warehouse import work_area

#: Text handled at once inside a task. It bounds a Python worker's memory, and the arrays stay in the processor's cache.
SLICE_BYTES = 1 << 20
#: The same for steps that make many large arrays of each slice.
SMALL_SLICE_BYTES = 1 << 18
#: Bytes of an Arrow batch between the JVM and a Python worker while a table is stored.
BATCH_BYTES = 4 << 20


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame as Parquet under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs the tasks it was running, not
    the steps before.
    """
    path = work_area(frame.sparkSession, purpose)
    with _small_batches(frame.sparkSession):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextlib.contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Bound Arrow batches by bytes. Spark's own limits allow 64 MB of text at once, held on both sides of the pipe."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text; a longer text stands alone."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def releasing_memory(run: Callable) -> Callable:
    """Have a function of Arrow data give a Python worker's free memory back when it has finished.

    Spark keeps idle workers for later tasks, and what they hold adds up beside
    the workers of later steps.
    """
    if inspect.isgeneratorfunction(run):

        @functools.wraps(run)
        def mapped(batches):
            yield from run(batches)
            release_memory()

        return mapped

    @functools.wraps(run)
    def applied(table):
        result = run(table)
        release_memory()
        return result

    return applied


def release_memory() -> None:
    """Return memory that this process has freed but still holds to the system."""
    pa.default_memory_pool().release_unused()
    # Only the GNU C library has this function; others return memory by themselves.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def broadcast_if_small(frame: DataFrame, most: int = 32 << 20) -> DataFrame:
    """Mark a stored frame for broadcasting if its rows measure at most ``most`` bytes as JSON.

    A larger one is returned as it is, and Spark joins it by shuffling.
    """
    size = frame.select(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(frame) if size <= most else frame
