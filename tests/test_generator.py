"""The synthetic transaction source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopflow.sources.generator import CATEGORIES, generate_transactions


def test_domains_and_repeatability(spark):
    as_of = dt.datetime(2026, 1, 31, 12, 0, 0)
    df = generate_transactions(spark, 20000, seed=3, as_of=as_of, partitions=4)
    assert df.columns == ["transaction_id", "user_id", "timestamp", "amount", "product_id", "category"]
    stats = df.select(
        F.regexp_extract("transaction_id", r"^TX(\d+)$", 1).cast("int").alias("tx"),
        F.regexp_extract("user_id", r"^USER(\d+)$", 1).cast("int").alias("user"),
        F.regexp_extract("product_id", r"^PROD(\d+)$", 1).cast("int").alias("prod"),
        F.to_timestamp_ntz("timestamp").alias("ts"), "amount", "category",
    ).agg(
        F.min("tx"), F.max("tx"), F.min("user"), F.max("user"), F.min("prod"), F.max("prod"),
        F.min("ts"), F.max("ts"), F.min("amount"), F.max("amount"), F.count_distinct("category"),
    ).first()
    assert 10000 <= stats[0] and stats[1] <= 99999 and stats[2] >= 1 and stats[3] <= 1000
    assert stats[4] >= 1 and stats[5] <= 100
    assert stats[6] >= as_of - dt.timedelta(days=30) and stats[7] <= as_of
    assert 10 <= stats[8] and stats[9] <= 1000 and stats[10] == len(CATEGORIES)
    again = generate_transactions(spark, 20000, seed=3, as_of=as_of, partitions=4)
    assert df.exceptAll(again).count() == 0
    assert df.select("transaction_id").distinct().count() < 20000
