"""The batch job: read the generated transaction CSV, report sales per category,
and keep a Parquet copy of the raw input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators.reports import sales_by_category
from shopflow.sources.csv import read_csv_inferred
from shopflow.sources.parquet import write_parquet


def batch_category_report(spark: SparkSession, csv_path: str, parquet_path: str, show: bool = False) -> DataFrame:
    """Read ``csv_path`` (header, inferred types), overwrite ``parquet_path`` with the raw rows,
    and return the per-category totals read from that copy.

    The copy is written first and the report reads it back, so the CSV is
    scanned once for the copy (inference aside) and the report scans only
    the two columns it needs from Parquet.
    """
    raw = read_csv_inferred(spark, csv_path)
    write_parquet(raw, parquet_path)
    totals = sales_by_category(spark.read.parquet(parquet_path))
    if show:
        totals.show(truncate=False)
    return totals
