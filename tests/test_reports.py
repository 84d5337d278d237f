"""Datasets without a SQL statement, checked against brute-force versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from recurring_analytics.operators import cohorts, revenue
from recurring_analytics.sources.warehouse import Tables


def test_cohort_matrix_holds_every_retention_cell(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    retention = cohorts.cohort_retention(t.subscriptions, t.invoices)
    matrix = cohorts.cohort_matrix(retention).collect()
    cells = {}
    for r in retention.collect():
        if r.month_index is not None:
            cells[(r.cohort_month.isoformat(), r.month_index)] = r.retention_rate_pct
    seen = {}
    for row in matrix:
        values = row.asDict()
        cohort = values.pop("cohort_month")
        for index, rate in values.items():
            if rate is not None:
                seen[(cohort, int(index))] = rate
    assert seen == cells
    assert [r.cohort_month for r in matrix] == sorted(r.cohort_month for r in matrix)


def test_net_revenue_retention_matches_brute_force(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    monthly = revenue.customer_monthly_revenue(t.invoices, t.subscriptions).collect()
    mrr = {(r.customer_id, r.month_date): r.current_mrr for r in monthly if r.customer_id is not None and r.current_mrr is not None}
    last_target = dt.date(2024, 6, 1)
    expected = defaultdict(lambda: [0, 0, 0, 0, 0])
    for (customer, month), amount in mrr.items():
        target = month.replace(year=month.year + 1)
        if target > last_target:
            continue
        cell = expected[(target, month)]
        cell[0] += 1
        cell[1] += amount
        later = mrr.get((customer, target))
        if later is not None:
            cell[2] += later
            cell[3] += 1
        cell[4] += min(later or 0, amount)
    rows = revenue.net_revenue_retention(t.invoices, t.subscriptions).collect()
    got = {
        (r.month_date, r.base_month): [
            r.base_customers,
            r.starting_mrr,
            r.retained_mrr,
            r.retained_customers,
            r.gross_retained_mrr,
        ]
        for r in rows
    }
    assert got == {k: v for k, v in expected.items()}

    def pct(part, whole):
        if whole <= 0:
            return None
        return (Decimal(100) * part / whole).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    for r in rows:
        assert r.nrr_pct == pct(r.retained_mrr, r.starting_mrr)
        assert r.grr_pct == pct(r.gross_retained_mrr, r.starting_mrr)
