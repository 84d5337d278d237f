"""Results stay exact when one key holds a large share of the rows.

A copy of the odd sample gets one customer with about 40% of all usage events
and one subscription with about 40% of all invoices (generated rows, made up
for the test). Adaptive execution is tuned to split skewed partitions at this
small size, and the datasets are compared with their SQL statements.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from recurring_analytics.operators import oracle_queries
from recurring_analytics.plans import jobs
from recurring_analytics.sources.warehouse import read_table
from tests.compare import assert_same_rows, duckdb_rows

DATASETS = (
    "customer_usage_totals",
    "constraint_violations",
    "quarantine_bad_rows",
    "unpaid_invoices",
)


@pytest.fixture(scope="module")
def skewed_dir(spark, data_dir, tmp_path_factory):
    source = f"{data_dir}/odd"
    target = str(tmp_path_factory.mktemp("skewed"))
    for name in ("subscription_plans", "customers", "subscriptions", "payments", "support_tickets"):
        read_table(spark, source, name).write.parquet(f"{target}/{name}.parquet")
    events = read_table(spark, source, "usage_events")
    hot_customer = read_table(spark, source, "subscriptions").where("customer_id IS NOT NULL").first().customer_id
    n_events = int(events.count() * 0.7)
    hot_events = spark.range(n_events).select(
        F.lit(hot_customer).alias("customer_id"),
        F.lit("export").alias("feature_name"),
        (F.lit("2024-01-01").cast("timestamp_ntz") + F.make_interval(days=(F.col("id") % 150).cast("int"))).alias(
            "event_date"
        ),
        (F.col("id") % 7).cast("int").alias("usage_count"),
    )
    events.unionByName(hot_events).write.parquet(f"{target}/usage_events.parquet")
    invoices = read_table(spark, source, "invoices")
    hot_sub = read_table(spark, source, "subscriptions").first().subscription_id
    n_inv = int(invoices.count() * 0.7)
    hot_invoices = spark.range(n_inv).select(
        F.concat(F.lit("hot-"), F.col("id").cast("string")).alias("invoice_id"),
        F.lit(hot_sub).alias("subscription_id"),
        F.date_add(F.lit("2022-01-01").cast("date"), (F.col("id") % 900).cast("int")).alias("invoice_date"),
        F.lit("19.00").cast("decimal(10,2)").alias("amount"),
        F.lit("0.00").cast("decimal(10,2)").alias("discount_amount"),
    )
    invoices.unionByName(hot_invoices).write.parquet(f"{target}/invoices.parquet")
    return target


@pytest.fixture()
def split_skew(spark):
    settings = {
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", DATASETS)
def test_exact_under_skew(spark, skewed_dir, split_skew, name):
    df = getattr(jobs, name)(spark, skewed_dir)
    columns, expected = duckdb_rows(skewed_dir, oracle_queries()[name])
    assert_same_rows([tuple(r) for r in df.collect()], expected, columns=columns)


def test_monthly_usage_under_skew(spark, skewed_dir, split_skew):
    events, actions = Counter(), {}
    for r in read_table(spark, skewed_dir, "usage_events").collect():
        key = r.customer_id, r.event_date and r.event_date.date().replace(day=1)
        events[key] += 1
        actions.setdefault(key, None)
        if r.usage_count is not None:
            actions[key] = (actions[key] or 0) + r.usage_count
    found = [tuple(r) for r in jobs.monthly_usage(spark, skewed_dir).collect()]
    assert_same_rows(found, [(*key, n, actions[key]) for key, n in events.items()])
