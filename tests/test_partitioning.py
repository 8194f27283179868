"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from shopflow import jobs
from shopflow.operators import anonymity, reports, similarity
from shopflow.sources.jsonl import parse_payment_lines
from tests.compare import spark_rows

QI = ["location", "payment_method"]


def same(a, b) -> bool:
    return sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


@pytest.mark.parametrize("parts", [1, 7])
def test_privacy_operators(spark, medium_dir, parts):
    records = jobs.table(spark, medium_dir, "privacy_records")
    moved = records.repartition(parts)
    assert same(anonymity.suppress_classes(records, QI, 10, 2, "is_fraud"),
                anonymity.suppress_classes(moved, QI, 10, 2, "is_fraud"))
    assert same(anonymity.mask_then_suppress(records, QI, 10), anonymity.mask_then_suppress(moved, QI, 10))
    assert same(anonymity.range_small_classes(records, ["location", "customer_id"], 10),
                anonymity.range_small_classes(moved, ["location", "customer_id"], 10))


@pytest.mark.parametrize("parts", [1, 7])
def test_reports(spark, medium_dir, parts):
    purchases = jobs.table(spark, medium_dir, "purchases")
    export = jobs.typed_export(spark, medium_dir)
    assert same(reports.sales_by_category(purchases), reports.sales_by_category(purchases.repartition(parts)))
    assert same(reports.repeated_transaction_ids(purchases),
                reports.repeated_transaction_ids(purchases.repartition(parts)))
    assert same(reports.payment_breakdown(export), reports.payment_breakdown(export.repartition(parts)))


def test_neighbours(spark, small_dir):
    rows, _ = parse_payment_lines(jobs.table(spark, small_dir, "payment_lines"))
    features = similarity.feature_vector(rows)
    assert same(similarity.knn_self_join(features), similarity.knn_self_join(features.repartition(5)))
