"""Readers and writers: round trips, malformed input and the positional text table."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from shopflow import schemas
from shopflow.sources import csv, jsonl, text_table
from tests.compare import norm


def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_csv_round_trip_keeps_text(spark):
    # Made-up rows with quotes, commas, line breaks, leading spaces, no-break spaces and Unicode.
    rows = [
        ("TX1", " USER1", "2025-10-01T00:00:00", 1.5, 'PROD"1"', "Home, Garden"),
        ("TX2", None, "n/a", None, "PROD2", "Books "),
        ("TX3", "user3", "2025-10-01 00:00:00+00:00", -0.0, "PROD3", "line\nbreak"),
        ("TX4", "USER4", None, 250000.0, "PROD4", "Bücher "),
    ]
    df = spark.createDataFrame(rows, "transaction_id string, user_id string, timestamp string, amount double, "
                                     "product_id string, category string")
    path = str(scratch() / "csv")
    csv.write_csv(df, path)
    csv.write_csv(df, path)
    back = csv.read_csv_inferred(spark, path)
    assert back.schema == df.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_inferred_timestamps_stay_text(spark):
    df = spark.createDataFrame([("a", "2025-10-01T00:00:00"), ("b", "2025-10-02T00:00:00")], "id string, timestamp string")
    path = str(scratch() / "csv")
    csv.write_csv(df.withColumn("other_time", F.col("timestamp")), path)
    back = csv.read_csv_inferred(spark, path)
    assert back.schema["timestamp"].dataType.typeName() == "string"
    assert back.schema["other_time"].dataType.typeName() == "string"


def test_export_typing_rules(spark):
    # Made-up export rows: null marker, padded and empty amounts, a bad time, a short row.
    values = [
        ["tx1", "c1", "p1", " 12.50 ", "2025-12-31 23:59:59", "paypal", "US", "Normal"] + ["\\N"] * 9,
        ["tx2", "c2", "p2", "\\N", "2026-01-01T00:00:00", "paypal", "US", "normal"] + ["x"] * 9,
        ["tx3", "c3", "p3", "", "2026-01-01 00:00:00", "\\N", "US", "normal"] + [None] * 9,
        ["tx4", "c4", "p4", "abc", "bad", "debit_card", None, None] + [None] * 9,
    ]
    typed = csv.type_export_rows(spark.createDataFrame(values, schemas.EXPORT_TEXT))
    got = {r["transaction_id"]: r for r in typed.collect()}
    assert got["tx1"]["amount"] == 12.5 and got["tx1"]["extra_6"] is None and got["tx1"]["status"] == "Normal"
    assert str(got["tx1"]["transaction_time"]) == "2025-12-31 23:59:59"
    assert got["tx2"]["amount"] is None and got["tx2"]["transaction_time"] is None
    assert got["tx3"]["amount"] is None and got["tx3"]["payment_method"] is None
    assert got["tx4"]["amount"] is None and got["tx4"]["transaction_time"] is None
    assert typed.schema["transaction_time"].dataType.typeName() == "timestamp_ntz"


def test_payment_lines_parse_and_set_aside(spark):
    lines = [
        (1, '{"transaction_id": "A", "amount": 7.79, "payment_method": "paypal", "location": "US"}'),
        (2, '{"location": " UK", "amount": "12.50", "transaction_id": "B", "currency": "EUR"}'),
        (3, '{"transaction_id": "C", "amount": "n/a"}'),
        (4, '[{"transaction_id": "D", "amount": 1}]'),
        (5, '{"transaction_id": "E", "amount": 3'),
        (6, ""),
        (7, '{"transaction_id": null, "amount": null, "payment_method": "PAYPAL"}'),
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    rows, rejects = jsonl.parse_payment_lines(df)
    got = {r["line_no"]: r for r in rows.collect()}
    assert sorted(got) == [1, 2, 3, 7]
    assert got[2]["amount"] == 12.5 and got[2]["location"] == " UK"
    assert got[3]["amount"] is None and got[7]["transaction_id"] is None
    assert sorted(r["line_no"] for r in rejects.collect()) == [4, 5, 6]


def test_text_table_reads_by_position(spark):
    root = scratch() / "landing"
    (root / "dt=2025-12-31").mkdir(parents=True)
    # Made-up landing file: a header line, a 7-field line, a null marker, a short line and a CRLF ending.
    (root / "dt=2025-12-31" / "part-1.csv").write_bytes(
        b"transaction_id,user_id,timestamp,amount,product_id,category\n"
        b"TX1,USER1,PROD1,Home, Garden,12.5,2025-12-31T00:00:00\r\n"
        b"TX2,,PROD2,\"Books\",\\N,ts\n"
        b"\n"
        b"TX3,USER3,PROD3,Food\n"
    )
    name = "landing_test_table"
    table = text_table.register_text_table(spark, name, str(root))
    again = text_table.register_text_table(spark, name, str(scratch()))
    got = sorted((tuple(norm(v) for v in r) for r in table.collect()), key=repr)
    assert got == sorted([
        ("transaction_id", "user_id", "timestamp", "amount", None, "category"),
        ("TX1", "USER1", "PROD1", "Home", None, "12.5"),
        ("TX2", None, "PROD2", '"Books"', None, "ts"),
        ("TX3", "USER3", "PROD3", "Food", None, None),
    ], key=repr)
    assert again.count() == 4
    audit = text_table.audit_landing_lines(text_table.read_landing_files(spark, str(root))).first()
    assert audit["file_name"] == "dt=2025-12-31/part-1.csv"
    assert (audit["lines"], audit["header_lines"], audit["wrong_width"], audit["bad_amount"]) == (5, 1, 2, 1)


# Made-up lines around one JSON object: only the whole line may be the object.
LINES = {
    '{"transaction_id": "a", "amount": 1}': True,
    '\t{"transaction_id": "a"}\r': True,
    "{}": True,
    '{"transaction_id": "a"}{"transaction_id": "b"}': False,
    '{"transaction_id": "a"} x}': False,
    '[{"transaction_id": "a"}]': False,
    '{"transaction_id": "a"},{"transaction_id": "b"}': False,
    "": False,
    "5": False,
}


def test_a_line_is_exactly_one_object(spark):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_no long, line string")
    rows, rejects = jsonl.parse_payment_lines(lines)
    assert [r.line_no for r in rows.orderBy("line_no").collect()] == [i for i, ok in enumerate(LINES.values()) if ok]
    assert rejects.count() == list(LINES.values()).count(False)


def test_empty_text_is_not_null_after_a_round_trip(spark):
    path = str(scratch() / "empty")
    df = spark.createDataFrame([("", "a"), (None, "b")], "t string, k string")
    csv.write_csv(df.limit(1), path)
    csv.write_csv(df, path)
    assert {tuple(r) for r in csv.read_csv_typed(spark, path, df.schema).collect()} == {("", "a"), (None, "b")}


def test_csv_files_are_bounded(spark, tmp_path):
    path = str(tmp_path / "bounded")
    df = spark.range(25).selectExpr("id", "concat('line\n', id) AS text").coalesce(1)
    csv.write_csv(df, path, file_rows=10)
    back = csv.read_csv_typed(spark, path, df.schema)
    assert len(back.inputFiles()) == 3
    assert sorted(back.collect()) == sorted(df.collect())


def test_large_csv_file_without_quoted_breaks_is_split_over_tasks(spark, tmp_path):
    path = str(tmp_path / "large")
    df = spark.range(20000).selectExpr("id", "concat('text, ', id) AS text").coalesce(1)
    csv.write_csv(df, path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        typed = csv.read_csv_typed(spark, path, df.schema, multi_line=False)
        assert typed.rdd.getNumPartitions() > csv.read_csv_typed(spark, path, df.schema).rdd.getNumPartitions() == 1
        want = sorted(df.collect())
        assert sorted(typed.collect()) == want
        assert sorted(csv.read_csv_inferred(spark, path, multi_line=False).collect()) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_no_text_can_close_the_brackets_around_it(spark):
    # Made-up values: one whole object, and texts that hold more or less than one.
    whole = '{"transaction_id": "A", "amount": 2.5, "text_hash": "x"}'
    others = ["]", "] x", ", 1", ', {"text_hash": "1"}', "}", " [", ",", '{"a": 1}']
    texts = [whole, f" {whole}\n", *[whole + end for end in others], f"[{whole}]", "", " ", "null", '"text"', "[]", whole[:-1]]
    rows, rejects = jsonl.parse_payment_lines(spark.createDataFrame(list(enumerate(texts)), "line_no long, line string"))
    assert sorted((r.line_no, r.transaction_id, r.amount) for r in rows.collect()) == [(0, "A", 2.5), (1, "A", 2.5)]
    assert rejects.count() == len(texts) - 2


def test_text_table_keeps_every_line_and_only_numbers(spark):
    root = scratch() / "odd-landing"
    root.mkdir(parents=True)
    # Made-up lines: spaces only, a carriage return inside, and amounts that Java would read as numbers.
    lines = [" ", "A,u\rv,P,Books,12d,t", "B,u,P,Books,NaN,t", "C,u,P,Books,0x1p3,t", "D,u,P,Books, 1.5e1 ,t\r", "", "\r", "E,,\\N,\"B,2,t"]
    (root / "part.txt").write_bytes("\n".join(lines).encode())
    table = text_table.register_text_table(spark, "odd_landing_table", str(root))
    assert sorted(tuple(r) for r in table.fillna("-").fillna(-1.0).collect()) == [
        (" ", "-", "-", "-", -1.0, "-"),
        ("A", "u\rv", "P", "Books", -1.0, "t"),
        ("B", "u", "P", "Books", -1.0, "t"),
        ("C", "u", "P", "Books", -1.0, "t"),
        ("D", "u", "P", "Books", 15.0, "t"),
        ("E", "-", "-", '"B', 2.0, "t"),
    ]
