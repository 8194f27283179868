"""Message ingestion: raw messages and decoded transactions to Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopflow.sources.messages import decode_transactions
from shopflow.streaming.sinks import append_parquet


def start_raw_capture(messages: DataFrame, path: str, checkpoint: str, trigger_once: bool = False) -> StreamingQuery:
    """Append the raw messages, with all seven source columns, to Parquet."""
    return append_parquet(messages, path, checkpoint, trigger_once)


def start_ingest(messages: DataFrame, path: str, checkpoint: str, trigger_once: bool = False) -> StreamingQuery:
    """Decode each message into six transaction fields and append them to Parquet.

    Nothing is de-duplicated: redelivered and late messages are appended like
    all others.  The file sink's log and the checkpoint make a restart lose
    no message and write none twice.
    """
    return append_parquet(decode_transactions(messages), path, checkpoint, trigger_once)
