"""Reading tables with long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Rows per Arrow batch; Spark's default suits short rows, and texts of many kilobytes would fill a worker's memory.
TEXT_BATCH_ROWS = 1000


def text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of ``folder``; the session's Arrow batches are sized for rows with long texts."""
    set_text_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def set_text_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_BATCH_ROWS))
