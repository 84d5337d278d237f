"""Classification rules, written as native ``when`` chains.

In every chain the first matching rule wins. String comparisons are exact:
case and surrounding spaces count, and a comparison with NULL is false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def movement_type(current: Column, previous: Column) -> Column:
    """'New' without a previous value, then 'Expansion', 'Contraction', 'No Change'."""
    return (
        F.when(previous.isNull(), F.lit("New"))
        .when(current > previous, F.lit("Expansion"))
        .when(current < previous, F.lit("Contraction"))
        .otherwise(F.lit("No Change"))
    )


def churn_type(
    payment_status: Column, status: Column, end_date: Column, month_date: Column
) -> Column:
    """'Involuntary' on a failed attempt; 'Voluntary' when cancelled by the end
    of the billed month (the first of the next month included); else 'Active'."""
    voluntary = (status == F.lit("Cancelled")) & (end_date <= F.add_months(month_date, 1))
    return (
        F.when(F.coalesce(payment_status == F.lit("Failed"), F.lit(False)), F.lit("Involuntary"))
        .when(F.coalesce(voluntary, F.lit(False)), F.lit("Voluntary"))
        .otherwise(F.lit("Active"))
    )


def usage_segment(actions: Column, low: int = 10, high: int = 50) -> Column:
    """Usage band of monthly feature actions (NULL counts as 0)."""
    a = F.coalesce(actions, F.lit(0))
    return (
        F.when(a < low, F.lit("Low Risk (Low Usage)"))
        .when(a.between(low, high), F.lit("Medium (Healthy)"))
        .otherwise(F.lit("High (Power User)"))
    )


def risk_level(
    current_usage: Column,
    usage_drop: Column,
    tenure_days: Column,
    *,
    sharp_drop: int = 15,
    early_drop: int = 5,
    early_tenure_days: int = 90,
) -> Column:
    """Churn risk: 'High Risk' on zero usage, a sharp drop, or a moderate drop
    early in the tenure; 'Medium Risk' on any drop; else 'Low Risk'."""
    high = (
        F.coalesce(current_usage == 0, F.lit(False))
        | F.coalesce(usage_drop > sharp_drop, F.lit(False))
        | F.coalesce((usage_drop > early_drop) & (tenure_days < early_tenure_days), F.lit(False))
    )
    return (
        F.when(high, F.lit("High Risk"))
        .when(F.coalesce(usage_drop > 0, F.lit(False)), F.lit("Medium Risk"))
        .otherwise(F.lit("Low Risk"))
    )
