"""Plan moves, retries, recognised revenue, overview, cleaning and forecast backtest against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recurring_analytics.operators import billing, forecast, lifecycle, revenue, staging
from recurring_analytics.plans import jobs, quality_job
from recurring_analytics.sources.warehouse import Tables
from tests.fixtures import d, frame

AS_OF = dt.date(2024, 6, 15)
DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def tables(data_dir):
    return lambda name: pq.read_table(f"{data_dir}/odd/{name}.parquet").to_pylist()


def cents(value) -> Decimal:
    return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


def once(rows: list[dict], key: str) -> list[dict]:
    return list({r[key]: r for r in rows}.values())


def censored(sub: dict, day: dt.date) -> dict:
    later = sub["end_date"] is not None and sub["end_date"] > day
    return sub | {"end_date": None, "status": "Active"} if later else sub


def next_month(day: dt.date) -> dt.date:
    return (day.replace(day=1) + 32 * DAY).replace(day=1)


def test_plan_moves_equal_plain_python(spark, data_dir, tables):
    held = defaultdict(list)
    for s in (censored(s, AS_OF) for s in tables("subscriptions")):
        if s["customer_id"] is not None and s["start_date"] and s["start_date"] <= AS_OF:
            held[s["customer_id"]].append(s)
    moves = defaultdict(Counter)
    for subs in held.values():
        subs.sort(key=lambda s: (s["start_date"], s["subscription_id"]))
        for n, new in enumerate(subs[1:], 1):
            _, _, old = max((s["end_date"] or dt.date.max, k, s) for k, s in enumerate(subs[:n]))
            end, start = old["end_date"] or dt.date.max, new["start_date"]
            moves[old["plan_id"], new["plan_id"]]["return" if end < start else "switch" if end == start else "addition"] += 1
    price = {p["plan_id"]: p["price"] / (12 if p["billing_cycle"] == "Annual" else 1) for p in tables("subscription_plans") if p["price"] is not None}
    expected = {
        (a, b, n["return"], n["switch"], n["addition"], cents(price[b] - price[a]) if a in price and b in price else None)
        for (a, b), n in moves.items()
    }
    found = [tuple(r) for r in jobs.plan_moves(spark, f"{data_dir}/odd").collect()]
    assert set(found) == expected and len(found) == len(expected) > 5


def test_moves_of_one_customer(spark):
    plans = frame(spark, "subscription_plans", [(1, "A", "Monthly", Decimal("10.00"), False), (2, "B", "Annual", Decimal("100.00"), False)])
    subs = [
        ("a", "C", 1, d(1, 1), d(2, 1), "Cancelled", None),
        ("b", "C", 2, d(2, 1), None, "Active", None),
        ("c", "C", 1, d(3, 1), d(3, 5), "Cancelled", None),
        ("e", "C", None, d(4, 1), None, "Active", None),
    ]
    found = {tuple(r) for r in lifecycle.plan_moves(frame(spark, "subscriptions", subs), plans, d(5, 1)).collect()}
    assert found == {(1, 2, 0, 1, 0, Decimal("-1.67")), (2, 1, 0, 0, 1, Decimal("1.67")), (2, None, 0, 0, 1, None)}


def test_payment_retries_equal_plain_python(spark, data_dir, tables):
    attempts = defaultdict(list)
    for p in once(tables("payments"), "payment_id"):
        if p["invoice_id"] is not None and p["payment_date"]:
            attempts[p["invoice_id"]].append(p)
    amount = {i["invoice_id"]: i["amount"] or 0 for i in tables("invoices")}
    rows = defaultdict(lambda: [0, 0, Decimal(0)])
    for invoice, tries in attempts.items():
        tries.sort(key=lambda p: (p["payment_date"], p["payment_id"]))
        for n, (this, after) in enumerate(zip(tries, [*tries[1:], None]), 1):
            if this["payment_status"] == "Failed":
                row = rows[n, (after["payment_date"] - this["payment_date"]).days if after else None]
                row[0] += 1
                if after and after["payment_status"] == "Paid":
                    row[1] += 1
                    row[2] += amount.get(invoice, 0)
    expected = {(*key, n, paid, cents(Decimal(100 * paid) / n), total) for key, (n, paid, total) in rows.items()}
    found = [tuple(r) for r in jobs.payment_retries(spark, f"{data_dir}/odd").collect()]
    assert set(found) == expected and len(found) == len(expected) > 2


def test_recognized_revenue_equals_plain_python(spark, data_dir, tables):
    cycle = {p["plan_id"]: p["billing_cycle"] for p in tables("subscription_plans")}
    plan = {s["subscription_id"]: s["plan_id"] for s in tables("subscriptions")}
    bills = []
    for i in once(tables("invoices"), "invoice_id"):
        if i["invoice_date"] and i["invoice_date"] <= AS_OF and i["amount"] is not None:
            bills.append((i["invoice_date"], i["amount"], 365 if cycle.get(plan.get(i["subscription_id"])) == "Annual" else 30))
    month, last = min(b[0] for b in bills).replace(day=1), max(b[0] + (b[2] - 1) * DAY for b in bills)
    expected, earned_before, billed_so_far = [], Decimal(0), Decimal(0)
    while month <= last:
        end = next_month(month) - DAY
        earned = sum(cents(a * min(n, (end - day).days + 1) / n) for day, a, n in bills if day <= end)
        billed = sum((a for day, a, _ in bills if month <= day <= end), Decimal(0))
        billed_so_far += billed
        expected.append((month, billed, earned - earned_before, billed_so_far - earned))
        month, earned_before = next_month(month), earned
    found = [tuple(r) for r in jobs.recognized_revenue(spark, f"{data_dir}/odd").orderBy("month_date").collect()]
    assert found == expected and found[-1][-1] == 0


def test_recognized_revenue_skips_no_month(spark):
    bill = lambda i, day: (i, "none", day, Decimal("10.00"), None)
    invoices = frame(spark, "invoices", [bill("a", d(1, 1)), bill("a", d(1, 1)), bill("b", d(4, 10))])
    empty = frame(spark, "subscriptions", []), frame(spark, "subscription_plans", [])
    rows = billing.recognized_revenue(invoices, *empty, d(12, 1)).orderBy("month_date").collect()
    assert [(r.month_date.month, *map(float, r[1:])) for r in rows] == [(1, 10, 10, 0), (2, 0, 0, 0), (3, 0, 0, 0), (4, 10, 7, 3), (5, 0, 3, 0)]
    assert billing.recognized_revenue(invoices.limit(0), *empty).count() == 0


def test_customer_overview_equals_plain_python(spark, data_dir, tables):
    subs, owner = tables("subscriptions"), {s["subscription_id"]: s["customer_id"] for s in tables("subscriptions")}
    paid = {p["invoice_id"] for p in tables("payments") if p["payment_status"] == "Paid"}
    due = [i for i in tables("invoices") if i["invoice_date"] and i["invoice_date"] <= AS_OF]
    new = lambda: [0, Decimal(0), Decimal(0), None, 0, 0]
    rows = defaultdict(new)
    for s in (censored(s, AS_OF) for s in subs):
        rows[s["customer_id"]][0] += bool(s["status"] == "Active" and s["start_date"] and s["start_date"] <= AS_OF)
    for i in due:
        rows[owner.get(i["subscription_id"])][1] += i["amount"] or 0
    for i in once(due, "invoice_id"):
        if i["invoice_id"] not in paid:
            rows[owner.get(i["subscription_id"])][2] += i["amount"] or 0
    for e in tables("usage_events"):
        if e["event_date"] and e["event_date"].date() <= AS_OF:
            row = rows[e["customer_id"]]
            row[3] = max(row[3] or e["event_date"], e["event_date"])
            row[4] += (e["usage_count"] or 0) * (e["event_date"].date() > AS_OF - 30 * DAY)
    for t in tables("support_tickets"):
        rows[t["customer_id"]][5] += bool(t["ticket_date"] and t["ticket_date"].date() <= AS_OF and t["resolution_time_hours"] is None)
    expected = {c["customer_id"]: rows[c["customer_id"]] for c in tables("customers")}
    found = jobs.customer_overview(spark, f"{data_dir}/odd").collect()
    assert {r.customer_id: list(r)[1:] for r in found} == expected and len(found) == len(expected)


def test_clean_events_equal_plain_python(spark, data_dir, tables, tmp_path):
    ids, folded = {c["customer_id"] for c in tables("customers")}, defaultdict(set)
    for c in ids:
        folded[c.lower()].add(c)
    clean, rejected = set(), 0
    for e in tables("usage_events"):
        known = folded.get((e["customer_id"] or "").lower(), set())
        customer = e["customer_id"] if e["customer_id"] in ids else min(known) if len(known) == 1 else None
        day = e["event_date"] and e["event_date"].date()
        if customer is None or day is None or day == dt.date(1970, 1, 1) or day > AS_OF:
            rejected += 1
            continue
        name = e["feature_name"]
        clean.add((customer, name if name is None else re.sub(" +", "_", name.lower().strip(" ")), e["event_date"], e["usage_count"]))
    rows = quality_job.stg_usage_events(spark, f"{data_dir}/odd", str(tmp_path))
    found = [tuple(r) for r in rows.collect()]
    assert set(found) == clean and len(found) == len(clean)
    assert spark.read.parquet(f"{tmp_path}/rejected_usage_events").where("reason is not null").count() == rejected > 0
    again, none = staging.clean_usage_events(rows.union(rows), Tables(spark, f"{data_dir}/odd").customers)
    assert {tuple(r) for r in again.collect()} == clean and again.count() == len(clean) and none.count() == 0


def test_backtest_repeats_the_forecasts_of_past_month_ends(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    found = jobs.forecast_backtest(spark, f"{data_dir}/odd").collect()
    actual = {r.month_date: r.total_mrr for r in revenue.mrr_bridge(t.invoices, t.subscriptions, AS_OF).collect()}
    made = sorted({r.made_on for r in found})
    assert all(next_month(a) == b.replace(day=1) for a, b in zip(made, made[1:])) and len(found) == len({r[:2] for r in found})
    for day in (made[0], made[len(made) // 2], made[-1]):
        known = t.invoices.where(F.col("invoice_date") <= F.lit(day)), staging.subscriptions_censored(t.subscriptions, day)
        then = forecast.mrr_forecast(revenue.mrr_bridge(*known, day)).collect()
        expected = {r.month_date: r.forecasted_mrr for r in then if r.month_date < AS_OF.replace(day=1) and r.month_date in actual}
        rows = {r.month_date: r for r in found if r.made_on == day}
        assert rows.keys() == expected.keys()
        for month, row in rows.items():
            assert row.forecasted_mrr == pytest.approx(expected[month], abs=0.011) and row.actual_mrr == actual[month]
            assert row.error_pct == pytest.approx(100 * (row.forecasted_mrr - float(actual[month])) / abs(float(actual[month])))
