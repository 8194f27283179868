"""A key holding a third of all rows: results stay exact and whole."""

from __future__ import annotations

import random
import tempfile
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from shopflow.operators import anonymity, bloom, similarity
from shopflow.reference_sql import load
from tests.compare import norm


def skewed_payments(n: int = 3000):
    # Made-up payments: a third share one amount, method and location; a few repeat one id.
    rng = random.Random(11)
    methods = ["credit_card", "debit_card", "paypal", "gift_card", None]
    places = ["US", "UK", "CA", "JP", " UK", None]
    rows = []
    for i in range(1, n + 1):
        if i % 3 == 0:
            rows.append((i, "TXHOT" if i % 9 == 0 else f"TX{i}", 19.99, "credit_card", "US"))
        else:
            rows.append((i, f"TX{i}", round(rng.uniform(1, 2000), 2), rng.choice(methods), rng.choice(places)))
    return rows


def assert_neighbours_equal_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "line_no long, transaction_id string, amount double, payment_method string, location string")
    got = similarity.knn_self_join(similarity.feature_vector(df))
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    lines = spark.createDataFrame(
        [(r[0], '{"transaction_id": "%s", "amount": %s, "payment_method": %s, "location": %s}' % (
            r[1], r[2], "null" if r[3] is None else f'"{r[3]}"', "null" if r[4] is None else f'"{r[4]}"'))
         for r in rows], "line_no long, line string")
    lines.toPandas().to_parquet(folder / "payment_lines.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW payment_lines AS SELECT * FROM read_parquet('{folder / 'payment_lines.parquet'}')")
    want = sorted(tuple(norm(v) for v in r) for r in con.execute(load("operators", "knn_self_join")).fetchall())
    have = sorted(tuple(norm(v) for v in r) for r in got.collect())
    assert have == want


def test_neighbours_with_a_hot_point_equal_brute_force(spark):
    assert_neighbours_equal_brute_force(spark, skewed_payments())


def test_neighbours_in_dense_amounts_and_across_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_ROWS", 50)
    # Made-up payments: one crowded cell of amounts a thousandth apart, in random order; lone rows in other cells tie with many of them.
    rng = random.Random(5)
    steps = rng.sample(range(1500), 1500)
    rows = [(i, f"TX{i}", 100 + s / 1000, "credit_card", "US") for i, s in enumerate(steps, 1)]
    lone = [(100.7, "debit_card", "US"), (100.2, "credit_card", "UK"), (9000.0, "paypal", "RU"), (0.01, None, None)]
    rows += [(1501 + i, f"TX{1501 + i}", *r) for i, r in enumerate(lone)]
    assert_neighbours_equal_brute_force(spark, rows)


def test_neighbours_of_fewer_rows_than_asked_for(spark):
    assert_neighbours_equal_brute_force(spark, [(1, "A", 5.0, "paypal", "US"), (2, "B", 5.0, "paypal", "US"), (3, "C", 7.0, None, "UK")])


def test_duplicate_flags_with_a_hot_key(spark):
    keyed = spark.range(1, 30001).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("K"), F.col("id").cast("string"))).alias("key"),
    )
    flagged = bloom.duplicate_flags(keyed, "key", "seq")
    hot = flagged.where("key = 'HOT'").count()
    assert hot == 9999
    assert flagged.where("key <> 'HOT'").count() <= 0.02 * 20001


def test_class_filters_with_a_hot_class(spark):
    records = spark.range(30000).select(
        F.col("id").alias("transaction_id"),
        F.when(F.col("id") % 3 == 0, F.lit("Capital")).otherwise(F.concat(F.lit("Town"), (F.col("id") % 2000).cast("string"))).alias("location"),
        F.lit("paypal").alias("payment_method"),
        (F.col("id") % 2).alias("is_fraud"),
    )
    kept = anonymity.k_anonymity_filter(records, 10, ["location", "payment_method"])
    assert kept.count() == 30000
    masked = anonymity.mask_small_classes(records, ["location", "payment_method"], 15)
    assert masked.where("location = 'Capital'").count() == 10000
    assert masked.where(F.col("location").endswith("***")).count() == 20000
