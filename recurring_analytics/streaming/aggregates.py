"""Streaming customer-month aggregates that survive restarts.

Each job is split in two: ``start_*`` starts the streaming query on a given
stream and returns the ``StreamingQuery``; the ``(spark, tables_dir)`` job
runs it over everything available (``availableNow``) and returns the result
table. Restarting from the same checkpoint continues where the last run
stopped, without losing or double counting rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from recurring_analytics import DEFAULT_AS_OF
from recurring_analytics.functions.dates import month_start, to_date_value
from recurring_analytics.operators.usage import usage_signals_from_monthly
from recurring_analytics.sources.warehouse import child_names, path_exists, read_table, work_area
from recurring_analytics.streaming.sources import stream_table


def _add_version(path: str, schema: T.StructType, keys: tuple[str, ...], finish=None):
    """foreachBatch function that stores a new version of every month a batch changed.

    The batch holds the changed keys only. Their months are written to
    ``batch=<id>``, with the unchanged rows of those months taken from the
    newest earlier version. A replayed batch reads the same earlier versions
    and replaces its own folder, so restarts and clock changes do not matter.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = f"{path.rstrip('/')}/_changed/batch_{batch_id}"
        batch.write.mode("overwrite").parquet(staged)
        changed = spark.read.schema(batch.schema).parquet(staged)
        same = lambda left, right, names: reduce(and_, (left[c].eqNullSafe(right[c]) for c in names))
        earlier = latest_versions(spark, path, schema, before=batch_id)
        months = changed.select("month_date").distinct()
        earlier = earlier.join(months, same(earlier, months, ["month_date"]), "left_semi")
        kept = earlier.join(changed, same(earlier, changed, keys), "left_anti")
        rows = (finish(changed) if finish else changed).select(*schema.fieldNames())
        out = rows.unionByName(kept).write.mode("overwrite").partitionBy("month_date")
        out.parquet(f"{path.rstrip('/')}/batch={batch_id}")

    return write


def _start(
    aggregated: DataFrame, output_dir: str, checkpoint_dir: str, schema: T.StructType, keys=("customer_id", "month_date"), finish=None, trigger=None
) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_add_version(output_dir, schema, keys, finish))
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def latest_versions(spark: SparkSession, output_dir: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """A stream's result: the newest complete version of each month, or that before a batch."""
    folders = [
        f"{output_dir.rstrip('/')}/{name}"
        for name in child_names(spark, output_dir)
        if name.startswith("batch=")
        and (before is None or int(name[len("batch=") :]) < before)
        and path_exists(spark, f"{output_dir.rstrip('/')}/{name}/_SUCCESS")
    ]
    if not folders:
        return spark.createDataFrame([], schema)
    versions = (
        spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
        .option("basePath", output_dir)
        .parquet(*folders)
    )
    newest = versions.groupBy(F.col("month_date").alias("month")).agg(F.max("batch").alias("newest"))
    current = versions["month_date"].eqNullSafe(newest["month"]) & (versions["batch"] == newest["newest"])
    return versions.join(F.broadcast(newest), current, "left_semi").select(*schema.fieldNames())


USAGE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("month_date", T.DateType()),
        T.StructField("total_login_events", T.LongType()),
        T.StructField("total_feature_actions", T.LongType()),
    ]
)
TICKETS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("month_date", T.DateType()),
        T.StructField("ticket_count", T.LongType()),
    ]
)
BILLED_SCHEMA = T.StructType(
    [
        T.StructField("subscription_id", T.StringType()),
        T.StructField("month_date", T.DateType()),
        T.StructField("amount", T.DecimalType(20, 2)),
    ]
)
SIGNALS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("month_date", T.DateType()),
        T.StructField("total_login_events", T.LongType()),
        T.StructField("total_feature_actions", T.LongType()),
        T.StructField("support_tickets", T.LongType()),
        T.StructField("usage_segment", T.StringType()),
        T.StructField("is_churned_this_month", T.IntegerType()),
    ]
)


def start_monthly_usage(events: DataFrame, output_dir: str, checkpoint_dir: str, trigger=None) -> StreamingQuery:
    """Events and summed actions per customer month, late events included."""
    agg = events.groupBy("customer_id", month_start("event_date").alias("month_date")).agg(
        F.count(F.lit(1)).alias("total_login_events"),
        F.sum("usage_count").cast("long").alias("total_feature_actions"),
    )
    return _start(agg, output_dir, checkpoint_dir, USAGE_SCHEMA, trigger=trigger)


def start_monthly_tickets(tickets: DataFrame, output_dir: str, checkpoint_dir: str, trigger=None) -> StreamingQuery:
    """Tickets per customer month, tickets of any age included."""
    agg = tickets.groupBy("customer_id", month_start("ticket_date").alias("month_date")).agg(
        F.count(F.lit(1)).alias("ticket_count")
    )
    return _start(agg, output_dir, checkpoint_dir, TICKETS_SCHEMA, trigger=trigger)


def start_monthly_revenue(
    invoices: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    trigger=None,
) -> StreamingQuery:
    """Gross invoiced amount per subscription and month up to ``as_of``.

    ``read_monthly_revenue`` attaches the customers, so that no raw invoice is
    joined within the stream.
    """
    billed = invoices.where(F.col("invoice_date") <= F.lit(to_date_value(as_of)))
    agg = billed.groupBy("subscription_id", month_start("invoice_date").alias("month_date")).agg(
        F.sum("amount").cast("decimal(20,2)").alias("amount")
    )
    return _start(agg, output_dir, checkpoint_dir, BILLED_SCHEMA, keys=("subscription_id", "month_date"), trigger=trigger)


def read_monthly_revenue(spark: SparkSession, output_dir: str, subscriptions: DataFrame) -> DataFrame:
    """Customer monthly revenue from the stored amounts per subscription."""
    billed = latest_versions(spark, output_dir, BILLED_SCHEMA)
    owners = subscriptions.select("subscription_id", "customer_id")
    return billed.join(owners, "subscription_id").groupBy("customer_id", "month_date").agg(
        F.sum("amount").cast("decimal(20,2)").alias("current_mrr")
    )


def start_usage_signals(
    events: DataFrame,
    tickets: DataFrame,
    subscriptions: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger=None,
) -> StreamingQuery:
    """Usage signals from two streams: events and tickets are unioned into one
    per-customer-month state (events, actions, tickets); each batch attaches
    the static subscriptions to the months that have usage."""
    usage_rows = events.select(
        "customer_id",
        month_start("event_date").alias("month_date"),
        F.lit(1).cast("long").alias("events"),
        F.col("usage_count").cast("long").alias("actions"),
        F.lit(0).cast("long").alias("tickets"),
    )
    # A ticket with a NULL customer or month matches no usage month.
    ticket_rows = tickets.where(
        F.col("customer_id").isNotNull() & F.col("ticket_date").isNotNull()
    ).select(
        "customer_id",
        month_start("ticket_date").alias("month_date"),
        F.lit(0).cast("long").alias("events"),
        F.lit(None).cast("long").alias("actions"),
        F.lit(1).cast("long").alias("tickets"),
    )
    state = usage_rows.unionByName(ticket_rows).groupBy("customer_id", "month_date").agg(
        F.sum("events").alias("events"),
        F.sum("actions").alias("actions"),
        F.sum("tickets").alias("tickets"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        monthly = batch.where(F.col("events") > 0).select(
            "customer_id",
            "month_date",
            F.col("events").alias("total_login_events"),
            F.coalesce("actions", F.lit(0)).cast("long").alias("total_feature_actions"),
            F.col("tickets").alias("support_tickets"),
        )
        return usage_signals_from_monthly(monthly, subscriptions)

    return _start(state, output_dir, checkpoint_dir, SIGNALS_SCHEMA, finish=finish, trigger=trigger)


def _locations(spark: SparkSession, purpose: str, output_dir, checkpoint_dir):
    if output_dir is None or checkpoint_dir is None:
        base = work_area(spark, purpose)
        output_dir = output_dir or f"{base}/output"
        checkpoint_dir = checkpoint_dir or f"{base}/checkpoint"
    return output_dir, checkpoint_dir


def monthly_usage_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume all available usage events and return the customer-month totals."""
    output_dir, checkpoint_dir = _locations(spark, "usage-stream", output_dir, checkpoint_dir)
    events = stream_table(spark, tables_dir, "usage_events", max_files_per_trigger)
    start_monthly_usage(events, output_dir, checkpoint_dir).awaitTermination()
    return latest_versions(spark, output_dir, USAGE_SCHEMA)


def monthly_tickets_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume all available tickets and return the customer-month counts."""
    output_dir, checkpoint_dir = _locations(spark, "tickets-stream", output_dir, checkpoint_dir)
    tickets = stream_table(spark, tables_dir, "support_tickets", max_files_per_trigger)
    start_monthly_tickets(tickets, output_dir, checkpoint_dir).awaitTermination()
    return latest_versions(spark, output_dir, TICKETS_SCHEMA)


def monthly_revenue_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    as_of: dt.date | str = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume all available invoices and return customer monthly revenue."""
    output_dir, checkpoint_dir = _locations(spark, "revenue-stream", output_dir, checkpoint_dir)
    invoices = stream_table(spark, tables_dir, "invoices", max_files_per_trigger)
    subscriptions = read_table(spark, tables_dir, "subscriptions")
    start_monthly_revenue(invoices, output_dir, checkpoint_dir, as_of).awaitTermination()
    return read_monthly_revenue(spark, output_dir, subscriptions)


def usage_signals_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume all available usage events and tickets; return the usage signals."""
    output_dir, checkpoint_dir = _locations(spark, "signals-stream", output_dir, checkpoint_dir)
    events = stream_table(spark, tables_dir, "usage_events", max_files_per_trigger)
    tickets = stream_table(spark, tables_dir, "support_tickets", max_files_per_trigger)
    subscriptions = read_table(spark, tables_dir, "subscriptions")
    start_usage_signals(events, tickets, subscriptions, output_dir, checkpoint_dir).awaitTermination()
    return latest_versions(spark, output_dir, SIGNALS_SCHEMA)
