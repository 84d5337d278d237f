"""Small hand-made tables for unit tests.

``worked_example`` is a made-up business of eight customers in 2023 whose
marts were derived by hand; the tests assert those results.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from recurring_analytics import schemas


def d(month: int, day: int, year: int = 2023) -> dt.date:
    return dt.date(year, month, day)


def ts(month: int, day: int, hour: int = 10) -> dt.datetime:
    return dt.datetime(2023, month, day, hour)


def frame(spark, name: str, rows):
    schema = schemas.USAGE_EVENTS_RAW if name == "usage_events" else schemas.RAW_SCHEMAS[name]
    return spark.createDataFrame(rows, schema)


class WorkedExample:
    """Tables of the worked example, as attributes like ``Tables``."""

    AS_OF = dt.date(2023, 5, 15)

    def __init__(self, spark):
        m = Decimal
        self.subscription_plans = frame(
            spark,
            "subscription_plans",
            [
                (1, "Basic", "Monthly", m("29.00"), False),
                (2, "Pro", "Monthly", m("99.00"), False),
                (3, "Enterprise", "Monthly", m("299.00"), False),
                (4, "Pro Discount", "Monthly", m("79.00"), True),
            ],
        )
        self.customers = frame(
            spark, "customers", [(c, d(1, 1), "ads", "X", "Y") for c in "ABCDEFGH"]
        )
        self.subscriptions = frame(
            spark,
            "subscriptions",
            [
                ("sA", "A", 1, d(1, 1), None, "Active", None),
                ("sB", "B", 2, d(1, 15), d(3, 1), "Cancelled", "Price"),
                ("sC1", "C", 1, d(1, 20), d(1, 31), "Cancelled", "Support"),
                ("sC2", "C", 2, d(4, 10), None, "Active", None),
                ("sD", "D", 4, d(3, 5), None, "Active", None),
                ("sE", "E", 3, d(2, 10), None, "Paused", None),
                ("sF", "F", 1, d(1, 5), None, "Active", None),
                ("sG", "G", 1, d(2, 14), None, "Active", None),
                ("sH", "H", 1, d(2, 1), None, "Active", None),
            ],
        )
        zero, twenty = m("0.00"), m("20.00")
        invoices = [
            ("iA1", "sA", d(1, 1), m("29.00"), zero),
            ("iA2", "sA", d(1, 31), m("29.00"), zero),
            ("iA3", "sA", d(3, 2), m("29.00"), zero),
            ("iA4", "sA", d(4, 1), m("29.00"), zero),
            ("iB1", "sB", d(1, 15), m("99.00"), zero),
            ("iB2", "sB", d(2, 14), m("99.00"), zero),
            ("iB3", "sB", d(3, 1), m("99.00"), zero),
            ("iC1", "sC1", d(1, 20), m("29.00"), zero),
            ("iC2", "sC2", d(4, 10), m("99.00"), zero),
            ("iD1", "sD", d(3, 5), m("79.00"), twenty),
            ("iD2", "sD", d(5, 4), m("79.00"), twenty),
            ("iD3", "sD", d(6, 3), m("79.00"), twenty),
        ]
        self.invoices = frame(spark, "invoices", invoices)
        special = {
            "iA3": [("Failed", d(3, 2)), ("Paid", d(3, 5))],
            "iA4": [("Refunded", d(4, 3))],
            "iC1": [("Failed", d(1, 21))],
            "iD1": [],
        }
        payments = []
        for inv in invoices:
            for k, (status, when) in enumerate(special.get(inv[0], [("Paid", inv[2])])):
                payments.append((f"p{inv[0]}{k}", inv[0], status, when))
        self.payments = frame(spark, "payments", payments)
        usage = {
            ("A", 3): [30, 21], ("B", 3): [9], ("C", 3): [10], ("D", 3): [16], ("G", 3): [16],
            ("H", 3): [50], ("A", 4): [35], ("C", 4): [10], ("D", 4): [10], ("G", 4): [10],
            ("H", 4): [35],
        }
        events = []
        for (cust, month), counts in usage.items():
            for i, n in enumerate(counts):
                events.append((cust, "dashboard", ts(month, 3 + i), n))
        self.usage_events = frame(spark, "usage_events", events)
        self.support_tickets = frame(
            spark,
            "support_tickets",
            [
                ("t1", "A", ts(3, 4), "Billing", None),
                ("t2", "A", ts(3, 9), "Technical", m("2.50")),
                ("t3", "F", ts(4, 2), "Technical", None),
            ],
        )
