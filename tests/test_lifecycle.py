"""Customer and subscription lifecycles against plain Python over the tables with odd rows."""

from __future__ import annotations

import calendar
import datetime as dt
import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recurring_analytics.operators import lifecycle, risk
from recurring_analytics.plans import churn_model, jobs
from tests.fixtures import d, frame

AS_OF = dt.date(2024, 6, 15)
DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def tables(data_dir):
    return lambda name: pq.read_table(f"{data_dir}/odd/{name}.parquet").to_pylist()


def percent(part: int, whole: int):
    return (Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP) if whole else None


def censored(sub: dict, day: dt.date) -> dict:
    later = sub["end_date"] is not None and sub["end_date"] > day
    return sub | {"end_date": None, "status": "Active"} if later else sub


def lost(subs: list[dict], day: dt.date) -> bool | None:
    states = [censored(s, day)["status"] == "Cancelled" for s in subs if s["start_date"] and s["start_date"] <= day]
    return all(states) if states else None


def by_customer(subs: list[dict]) -> dict[str, list[dict]]:
    held = defaultdict(list)
    for s in subs:
        held[s["customer_id"]].append(s)
    return held


def test_survival_equals_plain_python(spark, data_dir, tables):
    lives = defaultdict(list)
    for s in (censored(s, AS_OF) for s in tables("subscriptions")):
        ended = s["status"] == "Cancelled"
        end = s["end_date"] if ended else AS_OF
        if s["start_date"] and s["start_date"] <= AS_OF and end and end >= s["start_date"]:
            lives[s["plan_id"]].append(((end - s["start_date"]).days // 30, ended))
    expected = {}
    for plan, rows in lives.items():
        left = 1.0
        for month in range(max(m for m, _ in rows) + 1):
            at_risk = sum(m >= month for m, _ in rows)
            ended = sum(m == month and e for m, e in rows)
            left *= 1 - ended / at_risk
            expected[plan, month] = (at_risk, ended, pytest.approx(100 * left, abs=1e-9))
    found = {(r.plan_id, r.month_index): tuple(r)[2:] for r in jobs.subscription_survival(spark, f"{data_dir}/odd").collect()}
    assert found == expected and None in lives


def test_survival_of_three_subscriptions(spark):
    rows = [
        ("a", "A", 1, d(1, 1), d(1, 1), "Cancelled", None),
        ("b", "B", 1, d(1, 1), d(4, 15), "Cancelled", None),
        ("c", "C", 1, d(1, 1), None, "Paused", None),
        # Left out: starts later, ends before it starts, has no end.
        ("e", "E", 1, d(12, 1), None, "Active", None),
        ("f", "F", 1, d(3, 1), d(2, 1), "Cancelled", None),
        ("g", "G", 1, d(3, 1), None, "Cancelled", None),
    ]
    curve = lifecycle.subscription_survival(frame(spark, "subscriptions", rows), d(5, 5)).orderBy("month_index").collect()
    assert [(r.month_index, r.at_risk, r.ended, round(r.survival_pct, 6)) for r in curve] == [
        (0, 3, 1, 66.666667), (1, 2, 0, 66.666667), (2, 2, 0, 66.666667), (3, 2, 1, 33.333333), (4, 1, 0, 33.333333),
    ]
    assert lifecycle.subscription_survival(frame(spark, "subscriptions", [])).count() == 0


def test_early_features_equal_plain_python(spark, data_dir, tables):
    compared = {}
    for customer, subs in by_customer(tables("subscriptions")).items():
        starts = [s["start_date"] for s in subs if s["start_date"]]
        if customer is not None and starts:
            end = min(starts) + 90 * DAY
            if end <= AS_OF and not lost(subs, end):
                compared[customer] = (min(starts), end, lost(subs, AS_OF))
    users = defaultdict(set)
    for e in tables("usage_events"):
        if e["feature_name"] is not None and e["event_date"] and e["customer_id"] in compared:
            start, end, _ = compared[e["customer_id"]]
            if start <= e["event_date"].date() < end:
                users[re.sub(" +", "_", e["feature_name"].lower().strip(" "))].add(e["customer_id"])
    share = lambda ids: (len(ids), percent(sum(compared[c][2] for c in ids), len(ids)))
    expected = set()
    for feature, ids in users.items():
        (n, gone), (others, others_gone) = share(ids), share(compared.keys() - ids)
        expected.add((feature, n, others, gone, others_gone))
    found = jobs.early_feature_churn(spark, f"{data_dir}/odd").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 3


def test_segments_equal_plain_python(spark, data_dir, tables):
    label = lambda text: None if text is None else re.sub("[ _-]+", "_", text.lower().strip(" "))
    held, revenue = by_customer(tables("subscriptions")), defaultdict(Decimal)
    owners = defaultdict(list)
    for s in tables("subscriptions"):
        owners[s["subscription_id"]].append(s["customer_id"])
    for i in tables("invoices"):
        if i["invoice_date"] and i["invoice_date"] <= AS_OF and i["amount"] is not None:
            for owner in owners.get(i["subscription_id"], []):
                revenue[owner] += i["amount"]
    accounts = defaultdict(list)
    for c in tables("customers"):
        accounts[c["customer_id"]].append(c)
    expected = defaultdict(lambda: [0, 0, Decimal(0)])
    for customer, rows in accounts.items():
        for dimension in lifecycle.SEGMENT_DIMENSIONS:
            labels = {label(r[dimension]) for r in rows} - {None}
            total = expected[dimension, labels.pop() if len(labels) == 1 else None]
            total[0] += 1
            total[1] += bool(lost(held.get(customer, []), AS_OF))
            total[2] += revenue[customer]
    found = {(r.dimension, r.segment): [r.customers, r.lost_customers, r.revenue] for r in jobs.segment_report(spark, f"{data_dir}/odd").collect()}
    assert found == expected
    totals = {tuple(map(sum, zip(*(v for (dim, _), v in found.items() if dim == c)))) for c in lifecycle.SEGMENT_DIMENSIONS}
    assert len(totals) == 1


def shifted(month: dt.date, by: int) -> dt.date:
    years, months = divmod(month.year * 12 + month.month - 1 + by, 12)
    return dt.date(years, months + 1, 1)


@pytest.mark.parametrize("as_of", [AS_OF, dt.date(2024, 6, 30)])
def test_risk_backtest_equals_plain_python(spark, data_dir, tables, as_of):
    actions = Counter()
    for e in tables("usage_events"):
        if e["customer_id"] is not None and e["event_date"]:
            actions[e["customer_id"], e["event_date"].date().replace(day=1)] += e["usage_count"] or 0
    subs = tables("subscriptions")
    month, found = min(s["start_date"] for s in subs if s["start_date"]).replace(day=1), Counter()
    while shifted(month, 2) - DAY <= as_of:
        end = month.replace(day=calendar.monthrange(month.year, month.month)[1])
        for s in subs:
            if censored(s, end)["status"] == "Active" and s["start_date"] and s["start_date"] <= end:
                now, before = (actions[s["customer_id"], shifted(month, -k)] for k in (0, 1))
                drop, tenure = before - now, (end - s["start_date"]).days
                high = now == 0 or drop > 15 or (drop > 5 and tenure < 90)
                level = "High Risk" if high else "Medium Risk" if drop > 0 else "Low Risk"
                gone = s["status"] == "Cancelled" and s["end_date"] and s["end_date"].replace(day=1) == shifted(month, 1)
                found[month, level, bool(gone)] += 1
        month = shifted(month, 1)
    expected = set()
    for month, level in {key[:2] for key in found}:
        gone, kept = found[month, level, True], found[month, level, False]
        expected.add((month, level, gone + kept, gone, percent(gone, gone + kept)))
    rows = jobs.risk_backtest(spark, f"{data_dir}/odd", as_of).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def test_backtest_without_rows(spark):
    assert risk.risk_backtest(frame(spark, "subscriptions", []), frame(spark, "usage_events", [])).count() == 0


def optimum(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and intercept that minimise the penalised log loss, by Newton's method."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    penalty = np.diag([0.01] * (len(w) - 1) + [0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + penalty, x.T @ (p - y) / len(x) + penalty @ w)
    return w


def test_churn_model_reaches_the_optimum(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = jobs.usage_signals_per_customer(spark, folder).where("month_date is not null").toPandas()
    x = np.log1p(np.maximum(rows[list(churn_model.FEATURES)].to_numpy(dtype=float), 0))
    train = (rows.month_date < dt.date(2024, 6, 1)).to_numpy()
    x = (x - x[train].mean(axis=0)) / x[train].std(axis=0, ddof=1)
    w = optimum(x[train], rows.is_churned_this_month.to_numpy()[train])
    expected = dict(zip(zip(rows.customer_id, rows.month_date), 1 / (1 + np.exp(-x @ w[:-1] - w[-1]))))
    found = {(r.customer_id, r.month_date): r.churn_probability for r in churn_model.churn_model(spark, folder).collect()}
    assert found.keys() == expected.keys() and (~train).any()
    assert max(abs(found[k] / expected[k] - 1) for k in found) < 1e-6


def test_churn_model_without_anything_to_learn(spark):
    def probabilities(rows, training=F.lit(True)):
        examples = spark.createDataFrame(rows, "x double, same double, label int")
        return {r.churn_probability for r in churn_model.fit_and_score(examples, training, "label", ("x", "same")).collect()}

    assert probabilities([(1.0, 2.0, 1), (3.0, 2.0, 1)]) == {1.0}
    assert probabilities([(1.0, 2.0, 0)], F.lit(False)) == set()
    # Only constant features: everyone gets the share of label 1.
    (share,) = probabilities([(1.0, 2.0, 0), (1.0, 2.0, 0), (1.0, 2.0, 1)])
    assert math.isclose(share, 1 / 3)
