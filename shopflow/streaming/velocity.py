"""Alerts for users who buy unusually often, from the stream of transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.times import event_instant
from shopflow.schemas import TRANSACTION_COLUMNS
from shopflow.sources.messages import decode_transactions
from shopflow.streaming.sinks import batch_folders, latest_per_key

#: How far a message may lie behind the newest event time and still count.
LATENESS = "30 days"
ALERTS = "user_id string, window_start timestamp, purchases long, total_amount double"


def velocity(messages: DataFrame, least: int = 3, window: str = "1 hour", slide: str = "10 minutes", lateness: str = LATENESS) -> DataFrame:
    """Purchases per user and sliding window of event time, where there are at least ``least``.

    Redelivered messages, equal in all six fields, count once.  Messages without
    user, id or valid event time are left out.  Works on streams and tables.
    """
    decoded = decode_transactions(messages).withColumn("event_time", event_instant(F.col("timestamp")))
    usable = decoded.where("user_id IS NOT NULL AND transaction_id IS NOT NULL AND event_time IS NOT NULL")
    # With the event time among the columns, state of old messages goes with the watermark.
    once = usable.withWatermark("event_time", lateness).dropDuplicates([*TRANSACTION_COLUMNS, "event_time"])
    counted = once.groupBy("user_id", F.window("event_time", window, slide).alias("w")).agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("total_amount"))
    return counted.where(F.col("purchases") >= least).select("user_id", F.col("w.start").alias("window_start"), "purchases", "total_amount")


def start_velocity_alerts(messages: DataFrame, path: str, checkpoint: str, trigger_once: bool = False, **settings) -> StreamingQuery:
    """Write an alert as soon as a window has enough purchases, and again when late messages change it."""
    return batch_folders(velocity(messages, **settings), path, checkpoint, lambda batch: batch, "update", trigger_once)


def read_velocity_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The latest state of every alert written by :func:`start_velocity_alerts`."""
    return latest_per_key(spark, path, ["user_id", "window_start"], spark.createDataFrame([], ALERTS).schema)
