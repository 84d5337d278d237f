"""Column expressions shared by the operators."""

from recurring_analytics.functions.dates import (
    day_ordinal,
    month_index,
    month_start,
    next_month_start,
    to_date_value,
)
from recurring_analytics.functions.numeric import (
    exact_percent,
    money_label,
    percent_label,
    round_half_even,
)
from recurring_analytics.functions.rules import (
    churn_type,
    movement_type,
    risk_level,
    usage_segment,
)

__all__ = [
    "churn_type",
    "day_ordinal",
    "exact_percent",
    "money_label",
    "month_index",
    "month_start",
    "movement_type",
    "next_month_start",
    "percent_label",
    "risk_level",
    "round_half_even",
    "to_date_value",
    "usage_segment",
]
