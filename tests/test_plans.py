"""Physical plans: pruned scans, pushed filters, no Python in batch jobs and no products of inputs."""

from __future__ import annotations

import contextlib
import io

import pytest

from pyspark.sql import functions as F

from shopflow import jobs
from shopflow.operators import similarity

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PRODUCT_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

BATCH_JOBS = [
    "sales_by_category", "repeated_transaction_ids", "status_counts_by_year", "payment_breakdown",
    "payment_measures_long", "transaction_detail", "single_value_amount", "jsonl_scan", "stream_json_decode",
    "k_anonymity_filter", "l_diversity_filter", "mask_small_classes", "range_small_classes", "mask_then_suppress",
    "equivalence_class_profile", "generalize_identifiers", "noise_low_diversity", "laplace_fixed",
    "laplace_range_scaled", "randomized_response_category", "privatize_columns", "release_generalize",
    "release_rowwise", "privacy_stage_counts", "feature_vector", "standard_scale", "knn_self_join",
    "bloom_probe", "bloom_duplicate_flags",
]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_sales_by_category_reads_two_columns(spark, small_dir):
    text = plan(jobs.sales_by_category(spark, small_dir))
    assert "ReadSchema: struct<amount:double,category:string>" in text
    assert "HashAggregate" in text and "partial_sum" in text


def test_class_filters_push_null_checks_to_the_scan(spark, small_dir):
    text = plan(jobs.k_anonymity_filter(spark, small_dir))
    assert "PushedFilters: [IsNotNull(location), IsNotNull(payment_method)]" in text


def test_top_k_per_point_is_limited_before_the_shuffle(spark, small_dir):
    features = similarity.feature_vector(jobs.jsonl_scan(spark, small_dir))
    rows = features.select("line_no", "transaction_id", F.col("features")[1].alias("pk"),
                           F.col("features")[2].alias("lk"), F.col("features")[0].alias("a"))
    text = plan(similarity.first_members(rows, 5))
    assert "row_number(), 5, Partial" in text and "row_number(), 5, Final" in text


def test_json_is_parsed_once_per_line(spark, small_dir):
    text = plan(jobs.jsonl_scan(spark, small_dir))
    assert text.count("from_json(") == 1


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_stay_in_the_jvm_and_never_pair_inputs(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES), name
    assert not any(node in text for node in PRODUCT_NODES), name
