"""Every dataset with a SQL statement matches it on seeded random tables.

The tables are made up for the test: few keys so that repeats, collisions
and dangling references are common, NULLs in every nullable column, status
values in odd cases, month-end and leap-day dates, negative and zero amounts.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from recurring_analytics.operators import oracle_queries
from recurring_analytics.plans import jobs
from tests.compare import assert_same_rows, duckdb_rows
from tests.fixtures import frame

SEEDS = (11, 29)


def _maybe(rng, value, p=0.1):
    return None if rng.random() < p else value


def _date(rng):
    base = dt.date(2023, 1, 1) + dt.timedelta(days=rng.randrange(0, 600))
    return rng.choice([base, dt.date(2024, 2, 29), dt.date(2023, 1, 31), dt.date(2024, 6, 15), dt.date(2024, 7, 1)])


def _tables(spark, seed):
    rng = random.Random(seed)
    customers = [f"c{i}" for i in range(12)] + ["C1", "c1 "]
    statuses = ["Active", "Cancelled", "Paused", "active", "Cancelled ", None]
    pay_status = ["Paid", "Failed", "Refunded", "paid", None]
    plans = [(i, f"p{i}", rng.choice(["Monthly", "Annual", None]), Decimal(rng.choice(["9.00", "29.50", "0.00"])), rng.choice([True, False, None])) for i in range(1, 5)]
    subs = []
    for i in range(25):
        start = _maybe(rng, _date(rng))
        end = _maybe(rng, _date(rng), 0.5)
        subs.append((f"s{i}", _maybe(rng, rng.choice(customers)), _maybe(rng, rng.choice([1, 2, 3, 4, 99])), start, end, rng.choice(statuses), _maybe(rng, rng.choice(["Price", "price ", "Support", "Ünsupported"]), 0.3)))
    invoices = []
    for i in range(120):
        row = (f"i{i}", _maybe(rng, rng.choice([s[0] for s in subs] + ["s-missing"]), 0.05), _maybe(rng, _date(rng), 0.05), _maybe(rng, Decimal(rng.choice(["19.00", "49.00", "-10.00", "0.00", "59.50"]))), _maybe(rng, Decimal("20.00")))
        invoices.append(row)
        if rng.random() < 0.1:
            invoices.append(row)
    payments = []
    for i in range(150):
        row = (f"p{i}", rng.choice([inv[0] for inv in invoices] + ["i-missing"]), rng.choice(pay_status), _maybe(rng, _date(rng)))
        payments.append(row)
        if rng.random() < 0.1:
            payments.append(row)
    events = []
    for _ in range(400):
        when = dt.datetime.combine(_date(rng), dt.time(rng.randrange(24), rng.randrange(60)))
        events.append((_maybe(rng, rng.choice(customers), 0.05), rng.choice(["export", "Export ", None]), _maybe(rng, when, 0.05), _maybe(rng, rng.choice([1, 5, 12, 0, -1, 40000]), 0.05)))
    tickets = [(f"t{i}", _maybe(rng, rng.choice(customers)), _maybe(rng, dt.datetime.combine(_date(rng), dt.time(9))), rng.choice(["Billing", "billing", None]), None) for i in range(30)]
    cust_rows = [(c, _maybe(rng, _date(rng)), "ads", _maybe(rng, rng.choice(["DE", "Österreich", "FR"])), "x") for c in customers[:10]]
    cust_rows.append(cust_rows[0][:3] + ("FR", "y"))
    return {
        "subscription_plans": frame(spark, "subscription_plans", plans),
        "customers": frame(spark, "customers", cust_rows),
        "subscriptions": frame(spark, "subscriptions", subs),
        "invoices": frame(spark, "invoices", invoices),
        "payments": frame(spark, "payments", payments),
        "usage_events": frame(spark, "usage_events", events),
        "support_tickets": frame(spark, "support_tickets", tickets),
    }


@pytest.fixture(scope="module", params=SEEDS)
def random_dir(request, spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp(f"random{request.param}"))
    for name, df in _tables(spark, request.param).items():
        df.coalesce(1).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_oracle_on_random_tables(spark, random_dir, name):
    df = getattr(jobs, name)(spark, random_dir)
    columns, expected = duckdb_rows(random_dir, oracle_queries()[name])
    assert_same_rows([tuple(r) for r in df.collect()], expected, columns=columns)
