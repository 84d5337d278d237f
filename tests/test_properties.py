"""Invariants over the sample tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recurring_analytics.operators import identifiers, profiling, revenue, usage
from recurring_analytics.plans import jobs
from recurring_analytics.sources.warehouse import Tables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, f"{data_dir}/sf0.01")


def test_total_is_running_sum_of_net_new(tables):
    rows = revenue.mrr_bridge(tables.invoices, tables.subscriptions).orderBy("month_date").collect()
    running = 0
    for r in rows:
        running += r.net_new_mrr or 0
        assert r.total_mrr == running


def test_components_add_up_without_null_amounts(tables):
    inv = tables.invoices.where(F.col("amount").isNotNull())
    for r in revenue.mrr_bridge(inv, tables.subscriptions).collect():
        no_change = r.net_new_mrr - (r.new_mrr + r.expansion_mrr + r.contraction_mrr + r.churned_mrr)
        assert no_change == 0


def test_retention_never_exceeds_100(spark, data_dir):
    df = jobs.cohort_retention(spark, f"{data_dir}/sf0.01")
    assert df.where(F.col("retention_rate_pct") > 100).count() == 0


def test_histogram_counts_add_up(tables):
    totals = usage.customer_usage_totals(tables.usage_events)
    hist = profiling.usage_histogram(totals)
    assert hist.agg(F.sum("customer_count")).first()[0] == totals.count()


def test_approximate_counts_within_five_percent(spark, data_dir):
    exact = {r.month_date: r.active_customers for r in jobs.monthly_active_customers(spark, f"{data_dir}/sf0.1").collect()}
    approx = {r.month_date: r.active_customers for r in jobs.monthly_active_customers_approx(spark, f"{data_dir}/sf0.1").collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_approximate_retention_within_five_percent(spark, data_dir):
    key = ["cohort_month", "month_index"]
    exact = {(r.cohort_month, r.month_index): r for r in jobs.cohort_retention(spark, f"{data_dir}/sf0.01").collect()}
    approx = {(r.cohort_month, r.month_index): r for r in jobs.cohort_retention_approx(spark, f"{data_dir}/sf0.01").collect()}
    assert exact.keys() == approx.keys(), key
    for k, r in exact.items():
        assert abs(approx[k].active_customers - r.active_customers) <= 0.05 * r.active_customers
        assert abs(approx[k].initial_customers - r.initial_customers) <= 0.05 * r.initial_customers


def test_quantile_rank_error_within_one_percent(spark, data_dir):
    totals = sorted(r.usage_count for r in jobs.customer_usage_totals(spark, f"{data_dir}/sf0.1").collect())
    n = len(totals)
    for r in jobs.customer_usage_quantiles(spark, f"{data_dir}/sf0.1").collect():
        target = -(-int(r.percentile * n * 1000) // 1000)
        ranks = [i + 1 for i, v in enumerate(totals) if v == r.value]
        assert ranks, "quantile is not a sample value"
        assert min(abs(rank - target) for rank in ranks) <= 0.01 * n


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    before = sorted(map(tuple, jobs.mrr_bridge(spark, tables_dir).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = sorted(map(tuple, jobs.mrr_bridge(spark, tables_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_row_numbers_are_gap_free_across_partitions(spark):
    df = spark.range(0, 1003, numPartitions=7).withColumnRenamed("id", "v")
    rows = identifiers.number_rows(df, "row_id", start=5).collect()
    assert sorted(r.row_id for r in rows) == list(range(5, 1008))
    assert sorted(r.v for r in rows) == list(range(1003))


def test_usage_event_ids_keep_every_row(spark, data_dir):
    tables_dir = f"{data_dir}/odd"
    numbered = jobs.usage_event_ids(spark, tables_dir)
    source = Tables(spark, tables_dir).usage_events
    n = source.count()
    assert numbered.agg(F.min("event_id"), F.max("event_id"), F.countDistinct("event_id")).first() == (1, n, n)
    assert numbered.drop("event_id").exceptAll(source).count() == 0
    assert source.exceptAll(numbered.drop("event_id")).count() == 0


@pytest.mark.parametrize("name", ["monthly_usage", "monthly_tickets", "usage_signals", "risk_segments"])
def test_results_do_not_depend_on_session_time_zone(spark, data_dir, name):
    from tests.compare import assert_same_rows

    tables_dir = f"{data_dir}/odd"
    before = [tuple(r) for r in getattr(jobs, name)(spark, tables_dir).collect()]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        after = [tuple(r) for r in getattr(jobs, name)(spark, tables_dir).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert_same_rows(after, before, rel=0.0)
