"""Merging dated exports into a history, and loading a damaged CSV export.

All rows and files here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from recurring_analytics import schemas
from recurring_analytics.sources.csv import load_csv
from recurring_analytics.sources.history import merge_export, read_history
from recurring_analytics.sources.warehouse import read_table
from tests.fixtures import d, frame


def subscription(key, status="Active", end=None):
    return (key, "C", None, d(1, 1), end, status, None)


def versions(spark, path):
    rows = read_history(spark, path, schemas.SUBSCRIPTIONS, "subscription_id").collect()
    return sorted((r.subscription_id, r.valid_from, r.valid_to, r.status) for r in rows)


def test_changes_open_and_close_versions(spark, tmp_path):
    path = str(tmp_path / "history")
    merge = lambda day, *rows: merge_export(frame(spark, "subscriptions", list(rows)), day, path, "subscription_id")
    assert versions(spark, path) == []
    merge(d(1, 31), subscription("a"), subscription("b"), subscription("b"))
    merge(d(2, 28), subscription("a"), subscription("b", None))
    merge(d(3, 31), subscription("a", "Paused"), subscription("c"))
    merge(d(4, 30), subscription("a"), subscription("b", None), subscription("c"))
    expected = [
        ("a", d(1, 31), d(3, 31), "Active"),
        ("a", d(3, 31), d(4, 30), "Paused"),
        ("a", d(4, 30), None, "Active"),
        ("b", d(1, 31), d(2, 28), "Active"),
        ("b", d(2, 28), d(3, 31), None),
        ("b", d(4, 30), None, None),
        ("c", d(3, 31), None, "Active"),
    ]
    assert versions(spark, path) == expected
    merge(d(4, 30), subscription("a"), subscription("b", None), subscription("c"))
    assert versions(spark, path) == expected
    # A corrected export of the newest date takes the place of the first one.
    merge(d(4, 30), subscription("a", "Paused"), subscription("c"))
    assert versions(spark, path) == [expected[0], ("a", d(3, 31), None, "Paused"), *expected[3:5], expected[6]]
    with pytest.raises(ValueError):
        merge(dt.date(2023, 4, 29), subscription("a"))


HEADER = "status,subscription_id,plan_id,start_date,end_date,cancellation_reason,customer_id\n"


@pytest.mark.parametrize("reason", ["one line", "two\nlines"])
def test_damaged_values_are_listed_and_records_stay_whole(spark, tmp_path, reason):
    source, target = tmp_path / "subscriptions.csv", str(tmp_path / "subscriptions")
    source.write_text(f'{HEADER}Active,s1,3.0,2024-1-5,open,"{reason}","c ""1"""\n"Paused",s2,x,2024-02-30,2024-03-01,,\n')
    table, rejects = load_csv(spark, str(source), schemas.SUBSCRIPTIONS, target)
    assert sorted(map(tuple, rejects.collect())) == [
        ("s1", "end_date", "open"), ("s1", "start_date", "2024-1-5"), ("s2", "plan_id", "x"), ("s2", "start_date", "2024-02-30"),
    ]
    expected = [("s1", 'c "1"', 3, None, None, "Active", reason), ("s2", None, None, None, dt.date(2024, 3, 1), "Paused", None)]
    assert sorted(map(tuple, table.collect())) == expected
    assert sorted(map(tuple, read_table(spark, str(tmp_path), "subscriptions").collect())) == expected
