"""Dashboard views and the feature encoding on small hand-made inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopflow import schemas
from shopflow.operators import reports, similarity
from shopflow.sources.csv import type_export_rows

# A five-transaction export in the dashboard's shape; amounts are made up.
EXPORT = [
    ("tx001", "cust001", "prod001", "100.00", "2025-03-01 10:00:00", "credit_card", "US", "normal"),
    ("tx002", "cust002", "prod002", "1500.00", "2025-03-02 11:00:00", "paypal", "CN", "fraudulent"),
    ("tx003", "cust003", "prod003", "75.00", "2025-03-03 12:00:00", "debit_card", "UK", "normal"),
    ("tx004", "cust004", "prod004", "2000.00", "2025-03-04 13:00:00", "paypal", "RU", "fraudulent"),
    ("tx005", "cust005", "prod005", "250.00", "2025-03-05 14:00:00", "credit_card", "US", "normal"),
]


def export(spark):
    rows = [r + ("\\N",) * 9 for r in EXPORT]
    return type_export_rows(spark.createDataFrame(rows, schemas.EXPORT_TEXT))


def test_each_view_has_one_row_per_transaction(spark):
    views = reports.dashboard_views(export(spark))
    for name in ("status_counts_by_year", "payment_breakdown", "transaction_detail"):
        rows = views[name].collect()
        assert len(rows) == 5 and {r["row_count"] for r in rows} == {1}, name
    long = views["payment_measures_long"].collect()
    assert len(long) == 10
    assert [r["measure_name"] for r in long[:2]] == ["row_count", "total_amount"]
    assert [r["payment_method"] for r in long][::2] == ["credit_card", "credit_card", "debit_card", "paypal", "paypal"]


def test_year_boundary_and_null_years(spark):
    rows = [
        ("a", "c", "p", "1", "2025-12-31 23:59:59", "paypal", "US", "normal"),
        ("b", "c", "p", "1", "2026-01-01 00:00:00", "paypal", "US", "normal"),
        ("c", "c", "p", "1", "not a time", "paypal", "US", "normal"),
    ]
    df = type_export_rows(spark.createDataFrame([r + (None,) * 9 for r in rows], schemas.EXPORT_TEXT))
    years = sorted((str(r["year"]), r["row_count"]) for r in reports.status_counts_by_year(df).collect())
    assert years == [("2025-01-01 00:00:00", 1), ("2026-01-01 00:00:00", 1), ("None", 1)]


def test_single_value_amount(spark):
    rows = [("c1", 5.0), ("c1", 5.0), ("c1", None), ("c2", 1.0), ("c2", 2.0), ("c3", None), (None, 7.0)]
    df = spark.createDataFrame(rows, "customer_id string, amount double")
    got = {r["customer_id"]: (r["amount"], r["is_multiple"]) for r in reports.single_value_amount(df).collect()}
    assert got == {"c1": (5.0, False), "c2": (None, True), "c3": (None, False), None: (7.0, False)}


def test_feature_codes(spark):
    rows = [(1, "A", 20.0, "paypal", "RU"), (2, "B", 20.0, "cash", "Boston"), (3, "C", 1.0, "Credit_Card", " UK")]
    df = spark.createDataFrame(rows, "line_no long, transaction_id string, amount double, payment_method string, location string")
    got = {r["line_no"]: r["features"] for r in similarity.feature_vector(df).collect()}
    assert got == {1: [20.0, 2.0, 8.0], 2: [20.0, -1.0, -1.0], 3: [1.0, -1.0, -1.0]}


def test_sales_total_does_not_depend_on_partitions(spark):
    amounts = [0.1] * 10 + [0.2] * 10 + [1e6, -1e6]
    df = spark.createDataFrame([("Books", a) for a in amounts], "category string, amount double")
    totals = [reports.sales_by_category(df.repartition(n)).first()["total_sales"] for n in (1, 3, 7)]
    assert totals == pytest.approx([3.0] * 3, abs=1e-8)
    assert reports.sales_by_category(df.where(F.lit(False))).count() == 0


def test_fewer_rows_than_neighbours(spark):
    rows = [(1, "A", 10.0, "paypal", "RU"), (2, "B", 12.0, "paypal", "RU"), (3, "C", 500.0, "cash", None)]
    df = spark.createDataFrame(rows, "line_no long, transaction_id string, amount double, payment_method string, location string")
    got = similarity.knn_self_join(similarity.feature_vector(df)).collect()
    by_line = {}
    for r in got:
        by_line.setdefault(r["line_no"], []).append((r["rank"], r["neighbor_line_no"]))
    assert {k: [n for _, n in sorted(v)] for k, v in by_line.items()} == {1: [1, 2, 3], 2: [2, 1, 3], 3: [3, 2, 1]}
