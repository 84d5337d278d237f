"""Subscription revenue, retention and churn analytics on Apache Spark.

Every analytic operator is a pure function from DataFrames to a DataFrame built
from Spark's own expressions, so Catalyst can prune columns, push filters into
the Parquet scan and plan partial aggregates. The packages are:

* ``functions`` - column expressions shared by the operators (dates, exact
  percentages, classification rules, display labels).
* ``operators`` - the marts and reports: revenue, churn, cohorts, usage, risk,
  forecast, billing, profiling and data quality.
* ``sources`` - reading and writing tables: Parquet warehouse, CSV exports,
  JDBC, and the full-refresh loader.
* ``plans`` - runnable jobs that load tables from a folder and produce one
  dataset, plus the multi-step refresh jobs (views, stored marts, dashboard).
* ``streaming`` - Structured Streaming versions of the incremental marts.
"""

import datetime as _dt

DEFAULT_AS_OF = _dt.date(2024, 6, 15)

__all__ = ["DEFAULT_AS_OF"]
