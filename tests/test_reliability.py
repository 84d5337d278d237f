"""Loading, streaming and reports when something is odd: broken input, large sums, one huge customer."""

from __future__ import annotations

import datetime as dt
import glob
import logging

import pytest
from pyspark.sql import functions as F

from recurring_analytics import schemas
from recurring_analytics.functions.numeric import exact_percent
from recurring_analytics.operators import forecast, risk
from recurring_analytics.plans import jobs
from recurring_analytics.sources.loader import load_table
from recurring_analytics.sources.warehouse import read_table
from recurring_analytics.streaming import aggregates, ingest
from tests.compare import assert_same_rows

HEADER = "plan_id,plan_name,billing_cycle,price,discount_flag\n"


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_line_breaks_load_and_bad_numbers_are_logged(spark, tmp_path, caplog):
    # Made-up plans: one name with a line break, one price that is no number.
    (tmp_path / "subscription_plans.csv").write_text(HEADER + '1,"Two\nlines",Monthly,9.00,false\n2,Pro,Monthly,abc,true\n')
    with caplog.at_level(logging.WARNING):
        assert load_table(spark, str(tmp_path), f"{tmp_path}/out", "subscription_plans") == ("loaded", 2, None)
    plans = {r.plan_id: r for r in read_table(spark, f"{tmp_path}/out", "subscription_plans").collect()}
    assert plans[1].plan_name == "Two\nlines" and plans[2].price is None
    assert "subscription_plans.price: 1 values" in caplog.text


def test_a_failed_load_keeps_the_earlier_table(spark, tmp_path):
    source = tmp_path / "subscription_plans.csv"
    source.write_text(HEADER + "1,Basic,Monthly,9.00,false\n")
    assert load_table(spark, str(tmp_path), f"{tmp_path}/out", "subscription_plans")[0] == "loaded"
    parts = tmp_path / "raw" / "subscription_plans.csv"
    parts.mkdir(parents=True)
    (parts / "part-0.csv").write_text(HEADER + "2,Pro,Monthly,9.00,false\n")
    # Deliberately damaged: not a gzip file.
    (parts / "part-1.csv.gz").write_bytes(b"not compressed")
    outcome = load_table(spark, f"{tmp_path}/raw", f"{tmp_path}/out", "subscription_plans")
    assert outcome[:2] == ("failed", None) and outcome.reason
    assert [r.plan_id for r in read_table(spark, f"{tmp_path}/out", "subscription_plans").collect()] == [1]


def test_percentages_of_large_sums(spark):
    big = 9 * 10**17
    row = spark.range(1).select(exact_percent(F.lit(big), F.lit(2 * big)).alias("p")).first()
    assert float(row.p) == 50.0


def test_no_horizon_gives_no_forecast(spark):
    bridge = spark.createDataFrame([(dt.date(2024, m, 1), float(m)) for m in (1, 2, 3)], "month_date date, total_mrr double")
    assert forecast.mrr_forecast(bridge, 0).count() == 0
    assert forecast.mrr_forecast_by_index(bridge, 0).count() == 0


def test_risk_counts_of_a_customer_with_many_subscriptions(spark):
    number = 5000
    subscriptions = spark.range(number).select(
        F.concat(F.lit("s"), "id").alias("subscription_id"), F.lit("c").alias("customer_id"), F.lit(1).alias("plan_id"),
        F.lit(dt.date(2023, 1, 1)).alias("start_date"), F.lit(None).cast("date").alias("end_date"),
        F.lit("Active").alias("status"), F.lit(None).cast("string").alias("cancellation_reason"),
    )
    events = spark.createDataFrame(
        [("c", "search", dt.datetime(2024, m, 1), 5) for m in (4, 5)], schemas.USAGE_EVENTS_RAW
    )
    counts = risk.risk_level_counts(subscriptions, events).collect()
    assert [r.customer_count for r in counts] == [number**3]


@pytest.mark.parametrize("layout", ["{}.parquet", "{}"])
def test_streams_read_table_folders(spark, data_dir, tmp_path, layout):
    events = read_table(spark, f"{data_dir}/sf0.001", "usage_events")
    events.repartition(3).write.parquet(f"{tmp_path}/{layout.format('usage_events')}")
    result = aggregates.monthly_usage_stream(spark, str(tmp_path), f"{tmp_path}/result", f"{tmp_path}/state", 1)
    assert len(glob.glob(f"{tmp_path}/result/batch=*")) == 3
    assert_same_rows(_rows(result), _rows(jobs.monthly_usage(spark, str(tmp_path))))


def test_ingested_events_read_as_a_table(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    ingest.usage_event_stream_ingest(spark, source, f"{tmp_path}/usage_events", f"{tmp_path}/state")
    read_table(spark, source, "subscriptions").write.parquet(f"{tmp_path}/subscriptions")
    assert_same_rows(_rows(jobs.monthly_usage(spark, str(tmp_path))), _rows(jobs.monthly_usage(spark, source)))
