"""Data-quality checks on small made-up tables with one planted fault each."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from recurring_analytics.functions.numeric import exact_percent
from recurring_analytics.operators import quality
from tests.fixtures import d, frame, ts


class PlantedFaults:
    """One duplicate key, one orphan key, one missing date, one 51-character id."""

    def __init__(self, spark):
        long_id = "c" * 51
        self.customers = frame(
            spark,
            "customers",
            [("c1", d(1, 1), "ads", "X", "Y"), ("c1", d(1, 2), "ads", "X", "Y"), (long_id, None, "ads", "X", "Y")],
        )
        self.subscription_plans = frame(spark, "subscription_plans", [(1, "Basic", "Monthly", Decimal("9.00"), False)])
        self.subscriptions = frame(
            spark,
            "subscriptions",
            [("s1", "c1", 1, d(1, 1), None, "Active", None), ("s2", None, None, d(1, 1), None, "Active", None)],
        )
        self.invoices = frame(spark, "invoices", [("i1", "s1", d(1, 5), Decimal("9.00"), None)])
        self.payments = frame(spark, "payments", [("p1", "i1", "Paid", d(1, 5)), ("p2", "i9", "Paid", d(1, 5))])
        self.usage_events = frame(spark, "usage_events", [("c1", "export", ts(1, 2), 1), (None, "export", ts(1, 2), 1)])
        self.support_tickets = frame(spark, "support_tickets", [("t1", "c1", ts(1, 3), "Billing", None)])


def test_constraint_violations_count_each_planted_fault(spark):
    report = {(r.table_name, r.check_name): r.violations for r in quality.constraint_violations(PlantedFaults(spark)).collect()}
    assert len(report) == 21
    nonzero = {k: v for k, v in report.items() if v}
    assert nonzero == {
        ("customers", "pk_duplicate:customer_id"): 1,
        ("customers", "not_null:signup_date"): 1,
        ("payments", "fk_orphan:invoice_id"): 1,
    }


def test_value_length_violation_for_the_long_id(spark):
    rows = [tuple(r) for r in quality.value_length_violations(PlantedFaults(spark)).collect()]
    assert rows == [("customers", "customer_id", 1, 51)]


def test_quarantine_lists_every_copy_of_a_repeated_key(spark):
    splits = quality.quarantine_bad_rows(PlantedFaults(spark))
    clean, bad = splits["customers"]
    assert sorted((r.check_name, r.row_key) for r in bad.collect()) == [
        ("not_null:signup_date", "c" * 51),
        ("pk_duplicate:customer_id", "c1"),
        ("pk_duplicate:customer_id", "c1"),
    ]
    assert clean.count() == 0
    subs_clean, subs_bad = splits["subscriptions"]
    assert subs_bad.count() == 0 and subs_clean.count() == 2


def test_exact_percent_matches_rational_rounding(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(-5000, 5000), rng.randrange(1, 5000)) for _ in range(2000)]
    pairs += [(23, 160), (1, 8), (3, 8), (5, 16), (10**9, 3 * 10**9), (-1, 8), (-23, 160)]
    df = spark.createDataFrame(pairs, "part long, whole long")
    got = df.select("part", "whole", exact_percent(F.col("part"), F.col("whole")).alias("p")).collect()
    for r in got:
        exact = Decimal(Fraction(100 * r.part, r.whole).numerator) / Decimal(Fraction(100 * r.part, r.whole).denominator)
        # ROUND_HALF_UP rounds ties away from zero for negative values too.
        assert r.p == exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), (r.part, r.whole)
