"""Parquet sink."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite the Parquet folder ``path`` with the rows of ``df``, unchanged.

    Writing again replaces the previous content, so reruns leave one copy.
    """
    df.write.mode("overwrite").parquet(path)
