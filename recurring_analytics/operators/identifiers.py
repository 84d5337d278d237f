"""Gap-free numbering of rows without a global sort.

Spark has no distributed ``ROW_NUMBER()`` without an ordering window, and an
unpartitioned window moves every row into one task. Instead each row gets
its position inside its partition (``monotonically_increasing_id`` minus the
partition's base), and the partition's offset is the running total of the
row counts of the partitions before it. The offsets table has one row per
partition, so it is broadcast. The input must be deterministic in its
partitioning (a file scan is); pass ``stable=True`` to materialise the input
through a reliable checkpoint first when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurring_analytics import schemas

# monotonically_increasing_id is documented to hold the partition id in the
# upper 31 bits and the record number within the partition in the lower 33.
_PARTITION_SHIFT = 33


def number_rows(
    df: DataFrame, id_col: str = "row_id", start: int | F.Column = 1, stable: bool = False
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start``, ``start + 1``, ... without gaps."""
    tagged = df.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    if stable:
        tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a single ordered window is cheap.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, F.Column) else F.lit(int(start))
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (start_col + F.col("_offset") + position).cast("long")
    )
    return numbered.select(id_col, *df.columns)


def usage_event_ids(usage_events: DataFrame, start: int = 1) -> DataFrame:
    """Usage events numbered ``event_id`` from ``start``, one id per input row."""
    raw = usage_events.select(*[f.name for f in schemas.USAGE_EVENTS_RAW.fields])
    return number_rows(raw, "event_id", start)
