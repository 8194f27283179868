"""The dashboard refresh: read the export once and compute its four views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.reports import dashboard_views
from shopflow.sources.csv import read_export_csv


def dashboard_refresh(spark: SparkSession, export_path: str, output_path: str) -> dict[str, DataFrame]:
    """Compute the four views over the export at ``export_path`` and write each as Parquet.

    The export is typed once into Parquet, so the four aggregations scan a
    columnar copy (each only its own columns) instead of the CSV four times.
    """
    typed_path = f"{output_path.rstrip('/')}/typed_export"
    read_export_csv(spark, export_path).write.mode("overwrite").parquet(typed_path)
    typed = spark.read.parquet(typed_path)
    views = {}
    for name, view in dashboard_views(typed).items():
        path = f"{output_path.rstrip('/')}/{name}"
        view.write.mode("overwrite").parquet(path)
        views[name] = spark.read.parquet(path)
    return views


def dashboard_summary(views: dict[str, DataFrame]) -> DataFrame:
    """One row per view with its row count."""
    parts = [v.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("view"), "rows") for n, v in views.items()]
    return reduce(DataFrame.unionByName, parts)
