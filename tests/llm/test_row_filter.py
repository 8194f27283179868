"""Leaving out rows before they are sent on, with texts made up here."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopflow.llm import near_duplicates as module
from shopflow.llm.row_filter import filter_of, possible_rows
from shopflow.storage import stored


def test_every_wanted_row_passes_and_few_others(spark):
    rows = spark.range(2000).select((F.col("id") - 1000).alias("id"), F.lit("text").alias("text"))
    key = F.xxhash64("id")
    left = possible_rows(rows, key, filter_of(rows.where("id % 7 = 0").select(key.alias("hash"))))
    found = {row.id for row in left.collect()}
    assert found >= {i for i in range(-1000, 1000) if i % 7 == 0} and len(found) < 300
    assert left.columns == rows.columns
    assert possible_rows(rows, key, filter_of(rows.limit(0).select(key.alias("hash")))).isEmpty()


def test_only_texts_to_compare_are_sent_on(spark, monkeypatch):
    """Documents that share a passage with some and another with others, but are similar to none, are not compared in full."""
    passages = [[" ".join(f"{name}{i}x{k}" for k in range(45)) for i in range(5)] for name in "pq"]
    rows = [(i, f"{passages[0][i % 5]} {passages[1][i // 5]} " + " ".join(f"w{i}x{k}" for k in range(15))) for i in range(25)]
    rows += [(100, " ".join(f"t{k}" for k in range(100))), (101, " ".join(f"t{k}" for k in range(99)))]
    written = {}

    def keep(df, name):
        return written.setdefault(name, []).append(stored(df, name)) or written[name][-1]

    monkeypatch.setattr(module, "stored", keep)
    found = {r.doc_id for r in module.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("not kept").collect()}
    assert found == {101}
    sent = {r.doc_id for table in written["texts"] for r in table.collect()}
    assert {100, 101} <= sent and len(sent) < 12
