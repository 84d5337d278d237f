"""Declared schemas of the seven warehouse tables.

Strings have no length in Spark; the declared limits are kept in
``STRING_LIMITS`` and checked by ``operators.quality``. ``usage_events`` has
no identifier in the raw export; the loader numbers it (``event_id``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SUBSCRIPTION_PLANS = _s(
    ("plan_id", IntegerType()),
    ("plan_name", StringType()),
    ("billing_cycle", StringType()),
    ("price", DecimalType(10, 2)),
    ("discount_flag", BooleanType()),
)

CUSTOMERS = _s(
    ("customer_id", StringType()),
    ("signup_date", DateType()),
    ("acquisition_channel", StringType()),
    ("country", StringType()),
    ("industry", StringType()),
)

SUBSCRIPTIONS = _s(
    ("subscription_id", StringType()),
    ("customer_id", StringType()),
    ("plan_id", IntegerType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("status", StringType()),
    ("cancellation_reason", StringType()),
)

INVOICES = _s(
    ("invoice_id", StringType()),
    ("subscription_id", StringType()),
    ("invoice_date", DateType()),
    ("amount", DecimalType(10, 2)),
    ("discount_amount", DecimalType(10, 2)),
)

PAYMENTS = _s(
    ("payment_id", StringType()),
    ("invoice_id", StringType()),
    ("payment_status", StringType()),
    ("payment_date", DateType()),
)

USAGE_EVENTS_RAW = _s(
    ("customer_id", StringType()),
    ("feature_name", StringType()),
    ("event_date", TimestampNTZType()),
    ("usage_count", IntegerType()),
)

USAGE_EVENTS = StructType([StructField("event_id", LongType(), True)] + USAGE_EVENTS_RAW.fields)

SUPPORT_TICKETS = _s(
    ("ticket_id", StringType()),
    ("customer_id", StringType()),
    ("ticket_date", TimestampNTZType()),
    ("issue_type", StringType()),
    ("resolution_time_hours", DecimalType(5, 2)),
)

# Raw export schemas, in load order (parents before children).
RAW_SCHEMAS: dict[str, StructType] = {
    "subscription_plans": SUBSCRIPTION_PLANS,
    "customers": CUSTOMERS,
    "subscriptions": SUBSCRIPTIONS,
    "invoices": INVOICES,
    "payments": PAYMENTS,
    "usage_events": USAGE_EVENTS_RAW,
    "support_tickets": SUPPORT_TICKETS,
}

LOAD_ORDER: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Primary key (first column) of every table that has one.
PRIMARY_KEYS: dict[str, str] = {
    "customers": "customer_id",
    "subscription_plans": "plan_id",
    "subscriptions": "subscription_id",
    "invoices": "invoice_id",
    "payments": "payment_id",
    "support_tickets": "ticket_id",
}

# (child table, column, parent table, parent key)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("subscriptions", "customer_id", "customers", "customer_id"),
    ("subscriptions", "plan_id", "subscription_plans", "plan_id"),
    ("invoices", "subscription_id", "subscriptions", "subscription_id"),
    ("payments", "invoice_id", "invoices", "invoice_id"),
    ("usage_events", "customer_id", "customers", "customer_id"),
    ("support_tickets", "customer_id", "customers", "customer_id"),
)

# (table, column) that must not be NULL besides the primary keys.
REQUIRED_DATES: tuple[tuple[str, str], ...] = (
    ("customers", "signup_date"),
    ("subscriptions", "start_date"),
    ("invoices", "invoice_date"),
)

# Declared character limits; every other string column holds at most 50.
STRING_LIMITS: dict[tuple[str, str], int] = {
    ("subscription_plans", "billing_cycle"): 20,
    ("subscriptions", "status"): 20,
    ("payments", "payment_status"): 20,
    ("subscriptions", "cancellation_reason"): 100,
}
DEFAULT_STRING_LIMIT = 50

# Documented code lists, compared exactly.
CODE_LISTS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("subscriptions", "status", ("Active", "Cancelled", "Paused")),
    ("payments", "payment_status", ("Paid", "Failed", "Refunded")),
    ("support_tickets", "issue_type", ("Billing", "Technical", "Feature Request")),
    ("subscription_plans", "billing_cycle", ("Monthly", "Annual")),
)
