"""One typed transaction table from the batch file, the message stream and the landing files."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.times import event_time
from shopflow.schemas import TRANSACTION_COLUMNS
from shopflow.sources.text_table import HEADER_NAMES, field_number, field_text, split_line

SOURCES = ("file", "stream", "landing")
_VALUES = ["transaction_id", "user_id", "product_id", "category", "amount", "event_time"]


class Unified(NamedTuple):
    """The merged table and the rows that could not be used, as read back from where they were written."""

    transactions: DataFrame
    quarantine: DataFrame


def landing_transactions(lines: DataFrame) -> DataFrame:
    """Transactions from landing lines (file_name, line_no, line), in the order of columns that each file states.

    A file whose first line holds the six column names takes its fields in that
    order, and the line is no row.  Other files are read by position.
    """
    split = lines.select("file_name", "line_no", split_line(F.col("line")).alias("fields")).where(F.col("fields") != F.array(F.lit("")))
    first = (F.col("line_no") == 1) & (F.array_sort("fields") == F.array(*[F.lit(name) for name in HEADER_NAMES]))
    headers = split.where(first).select("file_name", F.col("fields").alias("names"))
    rows = split.where(~first).join(headers, "file_name", "left")
    names = F.coalesce("names", F.array(*[F.lit(name) for name in TRANSACTION_COLUMNS]))

    def value(name: str):
        field = F.get("fields", F.array_position(names, name).cast("int") - 1)
        return (field_number(field) if name == "amount" else field_text(field)).alias(name)

    return rows.select(*[value(name) for name in TRANSACTION_COLUMNS])


def merge_sources(file: DataFrame, stream: DataFrame, landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct transactions with the number of rows behind each per source, and the rows that are unusable.

    Each input has the six transaction columns with timestamp as text.  A row is
    usable if it has a transaction_id, an amount and a valid event time.  Equal
    nulls are equal.  Per source, its counts and its unusable rows add up to its rows.
    """
    named = [df.select(*TRANSACTION_COLUMNS, F.lit(source).alias("source")) for source, df in zip(SOURCES, (file, stream, landing), strict=True)]
    rows = reduce(DataFrame.unionByName, named).withColumn("event_time", event_time(F.col("timestamp")))
    usable = F.col("transaction_id").isNotNull() & F.col("amount").isNotNull() & F.col("event_time").isNotNull()
    counts = [F.count_if(F.col("source") == source).alias(f"{source}_rows") for source in SOURCES]
    return rows.where(usable).groupBy(*_VALUES).agg(*counts), rows.where(~usable).select("source", *TRANSACTION_COLUMNS)


def write_unified(spark: SparkSession, transactions: DataFrame, quarantine: DataFrame, path: str) -> Unified:
    """Overwrite ``path``/transactions, in one folder per event day, and ``path``/quarantine, in one per source."""
    by_day = transactions.withColumn("event_day", F.to_date("event_time"))
    # Rows of a day go to one file, or to several if the day is large.
    by_day.hint("rebalance", "event_day").write.mode("overwrite").partitionBy("event_day").parquet(f"{path}/transactions")
    quarantine.write.mode("overwrite").partitionBy("source").parquet(f"{path}/quarantine")
    day = "event_day date"
    written = spark.read.schema(f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in transactions.schema)}, {day}").parquet(f"{path}/transactions")
    return Unified(written.drop("event_day"), spark.read.schema(quarantine.schema).parquet(f"{path}/quarantine"))
