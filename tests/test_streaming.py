"""Streaming jobs: results after restarts equal the batch datasets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recurring_analytics.plans import jobs
from recurring_analytics.sources.warehouse import read_table
from recurring_analytics.streaming import aggregates, ingest
from tests.compare import assert_same_rows


def _split(df, parts: int = 2):
    """Split rows into ``parts`` disjoint arrival waves (all copies of a row together)."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    return [df.where(bucket == i) for i in range(parts)]


@pytest.fixture()
def arriving(spark, data_dir, tmp_path):
    """A tables folder whose usage events, tickets and invoices arrive in two waves."""
    source = f"{data_dir}/odd"
    tables = str(tmp_path / "tables")
    waves = {}
    for name in ("usage_events", "support_tickets", "invoices"):
        waves[name] = _split(read_table(spark, source, name))
    for name in ("subscriptions", "customers", "subscription_plans", "payments"):
        read_table(spark, source, name).write.parquet(f"{tables}/{name}")

    def deliver(i: int) -> None:
        for name, parts in waves.items():
            parts[i].repartition(3).write.mode("append").parquet(f"{tables}/{name}")

    return source, tables, deliver


def _collect(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize(
    "stream_job,batch_job",
    [
        (aggregates.monthly_usage_stream, jobs.monthly_usage),
        (aggregates.monthly_tickets_stream, jobs.monthly_tickets),
        (aggregates.monthly_revenue_stream, jobs.customer_monthly_revenue),
        (aggregates.usage_signals_stream, jobs.usage_signals),
    ],
)
def test_restart_gives_batch_result(spark, arriving, tmp_path, stream_job, batch_job):
    source, tables, deliver = arriving
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    deliver(0)
    stream_job(spark, tables, out, ckpt, max_files_per_trigger=2)
    deliver(1)
    result = stream_job(spark, tables, out, ckpt, max_files_per_trigger=2)
    assert_same_rows(_collect(result), _collect(batch_job(spark, source)))


def test_ingest_is_gap_free_across_restarts(spark, arriving, tmp_path):
    source, tables, deliver = arriving
    target, ckpt = str(tmp_path / "target"), str(tmp_path / "ckpt")
    deliver(0)
    first = ingest.usage_event_stream_ingest(spark, tables, target, ckpt, max_files_per_trigger=1)
    first_max = first.agg(F.max("event_id")).first()[0]
    deliver(1)
    result = ingest.usage_event_stream_ingest(spark, tables, target, ckpt, max_files_per_trigger=1)
    n = read_table(spark, source, "usage_events").count()
    assert result.agg(F.min("event_id"), F.max("event_id"), F.countDistinct("event_id"), F.count("*")).first() == (
        1,
        n,
        n,
        n,
    )
    raw = read_table(spark, source, "usage_events")
    assert result.drop("event_id").exceptAll(raw).count() == 0
    assert raw.exceptAll(result.drop("event_id")).count() == 0
    # Rows of the second run come after every row of the first.
    assert first_max is not None and first_max < n


def test_replayed_batch_rewrites_the_same_ids(spark, data_dir, tmp_path):
    target = str(tmp_path / "target")
    events = read_table(spark, f"{data_dir}/sf0.001", "usage_events")
    a, b = _split(events)
    write = ingest._append_batch(target)
    write(a, 0)
    write(a, 0)  # the same batch again, as after a restart
    write(b, 1)
    result = ingest.read_ingested(spark, target)
    n = events.count()
    assert result.agg(F.min("event_id"), F.max("event_id"), F.countDistinct("event_id"), F.count("*")).first() == (1, n, n, n)


def test_late_event_rewrites_only_its_month(spark, tmp_path):
    import datetime as dt
    import os

    from tests.fixtures import frame

    tables = str(tmp_path / "tables")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Made-up events: two months first, then one late event for the older month.
    first = [("c1", "export", dt.datetime(2024, 1, 5, 9), 3), ("c2", "export", dt.datetime(2024, 2, 7, 9), 4)]
    frame(spark, "usage_events", first).write.parquet(f"{tables}/usage_events")
    aggregates.monthly_usage_stream(spark, tables, out, ckpt)

    late = [("c1", "export", dt.datetime(2024, 1, 20, 9), 5)]
    frame(spark, "usage_events", late).write.mode("append").parquet(f"{tables}/usage_events")
    result = aggregates.monthly_usage_stream(spark, tables, out, ckpt)
    versions = {name: set(os.listdir(os.path.join(out, name))) for name in os.listdir(out) if name.startswith("batch=")}
    months = {name: {m for m in found if m.startswith("month_date=")} for name, found in versions.items()}
    assert months == {
        "batch=0": {"month_date=2024-01-01", "month_date=2024-02-01"},
        "batch=1": {"month_date=2024-01-01"},
    }
    assert sorted((r.customer_id, r.total_login_events, r.total_feature_actions) for r in result.collect()) == [
        ("c1", 2, 8),
        ("c2", 1, 4),
    ]
