"""Relational databases over JDBC: bulk append and partitioned query reads.

Appends are batched per partition; reads split a query into parallel ranges
of a date or numeric column, one connection per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
    num_partitions: int | None = None,
    column_types: str | None = None,
) -> None:
    """Append every row of ``df`` to ``table``; repeated runs append again.

    ``num_partitions`` caps concurrent connections (the frame is coalesced
    to it); ``column_types`` sets ``createTableColumnTypes`` when the table
    is created by this write.
    """
    writer = df.coalesce(num_partitions) if num_partitions else df
    opts = dict(properties or {})
    opts["batchsize"] = str(batch_size)
    if column_types:
        opts["createTableColumnTypes"] = column_types
    writer.write.mode("append").jdbc(url, table, properties=opts)


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str,
    lower_bound: str,
    upper_bound: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read the rows of ``query`` in ``num_partitions`` parallel ranges of
    ``partition_column`` (a date, timestamp or numeric column of the query).

    The bounds only shape the ranges; rows outside them are still read by
    the first and last range, and NULLs by the first.
    """
    return spark.read.jdbc(
        url,
        f"({query}) q",
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=dict(properties or {}),
    )
