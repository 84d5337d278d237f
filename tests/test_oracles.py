"""Every dataset with an oracle equals its independent DuckDB statement."""

from __future__ import annotations

import pytest

from recurring_analytics.operators import oracle_queries
from recurring_analytics.plans import jobs
from tests.compare import assert_same_rows, duckdb_rows

ORACLES = oracle_queries()
FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_oracle(spark, data_dir, name, folder):
    tables_dir = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, tables_dir)
    columns, expected = duckdb_rows(tables_dir, ORACLES[name])
    assert df.columns == columns
    assert_same_rows([tuple(r) for r in df.collect()], expected, columns=df.columns)
