"""The unified transaction table on rows made up here, and its balance on the test tables."""

from __future__ import annotations

from datetime import datetime

import pytest
from shopflow.plans import unified

SIX = "transaction_id string, user_id string, product_id string, category string, amount double, timestamp string"


def test_equal_rows_merge_and_unusable_ones_are_set_aside(spark, tmp_path):
    at = datetime(2026, 1, 1, 0, 30)
    file = [("A", None, "P", "Books", 1.5, "2026-01-01T00:30:00"), ("A", None, "P", "Books", 1.5, "2026-01-01 00:30:00"), ("A", "u", "P", "Books", 1.5, "2026-01-01T00:30:00"), ("B", "u", "P", "Books", 1.0, "n/a")]
    stream = [("A", None, "P", "Books", 1.5, "2026-01-01T00:30:00+00:00"), (None, None, None, None, None, None), ("A", "u ", "P", "Books", 1.5, "2026-01-01T00:30:00")]
    lines = [
        ("a", 1, "timestamp,amount,transaction_id,user_id,category,product_id"),
        ("a", 2, "2026-01-01T00:30:00,1.5,A,\\N,Books,P\r"),
        ("a", 3, ""),
        ("b", 1, "A,,P,Books,1.5,2026-01-01T00:30:00,more"),
        ("b", 2, "transaction_id,user_id,product_id,category,amount,timestamp"),
        ("b", 3, "C,u,P,Books,12d,2026-01-01T00:30:00"),
        ("b", 4, " "),
    ]
    landing = unified.landing_transactions(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    merged, unusable = unified.merge_sources(spark.createDataFrame(file, SIX), spark.createDataFrame(stream, SIX), landing)
    for _ in range(2):
        written = unified.write_unified(spark, merged, unusable, str(tmp_path / "out"))
    assert {tuple(r) for r in written.transactions.collect()} == {("A", None, "P", "Books", 1.5, at, 2, 1, 2), ("A", "u", "P", "Books", 1.5, at, 1, 0, 0), ("A", "u ", "P", "Books", 1.5, at, 0, 1, 0)}
    assert sorted((r.source, r.transaction_id) for r in written.quarantine.collect() if r.transaction_id) == [("file", "B"), ("landing", " "), ("landing", "C"), ("landing", "transaction_id")]
    assert (tmp_path / "out" / "transactions" / "event_day=2026-01-01").exists()
