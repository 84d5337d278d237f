"""Analytic operators: pure functions from DataFrames to a DataFrame.

Operators never trigger actions, cache or configure the session; they only
declare a plan. Thresholds and dates are keyword arguments.

Beside the modules, each ``<dataset>.sql`` file states one dataset in plain
SQL (DuckDB dialect) over the seven tables registered as views under their
names, with the default as-of date 2024-06-15. They are independent test
oracles; the operators never use them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of dataset name to the SQL text stating it."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
