"""CSV loading by header, the full-refresh loader and the risk export.

CSV lines written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from recurring_analytics import schemas
from recurring_analytics.plans import risk_job
from recurring_analytics.sources import csv, loader
from recurring_analytics.sources.warehouse import read_table


def _write_text(spark, path: str, lines: list[str]) -> None:
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)


def test_plan_export_with_price_first_loads_by_name(spark, tmp_path):
    path = str(tmp_path / "plans.csv")
    _write_text(
        spark,
        path,
        [
            "plan_id,plan_name,price,billing_cycle,discount_flag",
            '1,"Basic",29.00,"Monthly",false',
            '4,"Pro, ""Discount""",79.00,,true',
            '2.0,"  spaced  ",x,"Annual",',
        ],
    )
    typed, rejects = csv.read_csv_typed(spark, path, schemas.SUBSCRIPTION_PLANS)
    rows = sorted(typed.collect(), key=lambda r: r.plan_id)
    assert [tuple(r) for r in rows] == [
        (1, "Basic", "Monthly", Decimal("29.00"), False),
        (2, "  spaced  ", "Annual", None, None),
        (4, 'Pro, "Discount"', None, Decimal("79.00"), True),
    ]
    assert {r.column_name: r.rejected for r in rejects.collect()}["price"] == 1


def test_missing_column_is_an_error(spark, tmp_path):
    path = str(tmp_path / "bad.csv")
    _write_text(spark, path, ["plan_id,plan_name", "1,x"])
    try:
        csv.read_csv_typed(spark, path, schemas.SUBSCRIPTION_PLANS)
    except ValueError as err:
        assert "billing_cycle" in str(err)
    else:
        raise AssertionError("expected a missing-column error")


def test_loader_reports_missing_and_failed_and_keeps_earlier_copies(spark, data_dir, tmp_path):
    raw, warehouse = str(tmp_path / "raw"), str(tmp_path / "warehouse")
    plans = read_table(spark, f"{data_dir}/sf0.001", "subscription_plans")
    plans.write.options(**csv.WRITE_OPTIONS).csv(f"{raw}/subscription_plans.csv")
    first = {r.table_name: (r.status, r.rows_loaded) for r in loader.full_refresh_load(spark, raw, warehouse).collect()}
    assert first["subscription_plans"] == ("loaded", 9)
    assert first["customers"] == ("missing", None)
    # A second export whose plan file lacks columns fails and leaves the table as it was.
    broken = str(tmp_path / "raw2")
    _write_text(spark, f"{broken}/subscription_plans.csv", ["plan_id,plan_name", "1,x"])
    second = {r.table_name: r.status for r in loader.full_refresh_load(spark, broken, warehouse).collect()}
    assert second["subscription_plans"] == "failed"
    assert spark.read.parquet(f"{warehouse}/subscription_plans").count() == 9
    # Loading the same folder again replaces rather than appends.
    loader.full_refresh_load(spark, raw, warehouse)
    assert spark.read.parquet(f"{warehouse}/subscription_plans").count() == 9


def test_risk_export_missing_gives_empty_typed_table(spark, tmp_path):
    df = risk_job.read_risk_export(spark, str(tmp_path / "nothing-here"))
    assert df.count() == 0
    assert df.schema == risk_job.EXPORT_SCHEMA


def test_risk_export_round_trip_keeps_nulls(spark, data_dir, tmp_path):
    tables_dir = f"{data_dir}/odd"
    export = str(tmp_path / "risk")
    segments, counts = risk_job.run_risk_segmentation(spark, tables_dir, export, dt.date(2024, 6, 15))
    from recurring_analytics.plans import jobs

    expected = jobs.risk_segments(spark, tables_dir)
    assert segments.exceptAll(expected).count() == 0 and expected.exceptAll(segments).count() == 0
    assert sum(r.customer_count for r in counts.collect()) == expected.count()
    assert segments.where(F.col("customer_id").isNull()).count() == expected.where(F.col("customer_id").isNull()).count()
    # Running again replaces the export instead of adding to it.
    risk_job.run_risk_segmentation(spark, tables_dir, export, dt.date(2024, 6, 15))
    assert risk_job.read_risk_export(spark, export).count() == expected.count()


def test_quarantine_clean_tables_hold_rows_passing_every_check(spark, data_dir, tmp_path):
    from recurring_analytics.plans import quality_job
    from tests.compare import duckdb_rows

    tables_dir = f"{data_dir}/odd"
    out = str(tmp_path / "quality")
    quarantine = quality_job.quarantine_bad_rows(spark, tables_dir, out)
    assert quarantine.count() > 0
    _, expected = duckdb_rows(
        tables_dir,
        """
        SELECT COUNT(*) FROM subscriptions s
        WHERE s.subscription_id IS NOT NULL
          AND s.subscription_id NOT IN (
              SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL
              GROUP BY subscription_id HAVING COUNT(*) > 1)
          AND (s.customer_id IS NULL OR s.customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
          AND (s.plan_id IS NULL OR s.plan_id IN (SELECT plan_id FROM subscription_plans WHERE plan_id IS NOT NULL))
          AND s.start_date IS NOT NULL
        """,
    )
    assert spark.read.parquet(f"{out}/clean/subscriptions").count() == expected[0][0]
    _, events = duckdb_rows(
        tables_dir,
        "SELECT COUNT(*) FROM usage_events WHERE customer_id IS NULL "
        "OR customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)",
    )
    assert spark.read.parquet(f"{out}/clean/usage_events").count() == events[0][0]


def _raw_export(spark, source: str, raw: str, skip: tuple[str, ...] = ()) -> None:
    for name in schemas.LOAD_ORDER:
        if name not in skip:
            csv.write_csv(read_table(spark, source, name), f"{raw}/{name}.csv")


def test_end_to_end_refresh_stops_at_the_first_failed_step(spark, data_dir, tmp_path):
    from recurring_analytics.plans.refresh import end_to_end_refresh

    source = f"{data_dir}/sf0.001"
    raw = str(tmp_path / "raw")
    _raw_export(spark, source, raw, skip=("support_tickets",))
    steps = end_to_end_refresh(spark, raw, str(tmp_path / "wh"), str(tmp_path / "export")).collect()
    assert [(r.step, r.status) for r in steps] == [("load", "ok"), ("risk", "ok"), ("forecast", "ok")]

    raw2 = str(tmp_path / "raw2")
    _raw_export(spark, source, raw2, skip=("usage_events",))
    steps = end_to_end_refresh(spark, raw2, str(tmp_path / "wh2"), str(tmp_path / "export2")).collect()
    assert [(r.step, r.status, r.row_count) for r in steps][1:] == [("risk", "failed", None), ("forecast", "skipped", None)]
    assert steps[0].status == "ok"
