"""Streams processed per micro-batch with the batch operators (``foreachBatch``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators import bloom, similarity
from shopflow.plans import releases
from shopflow.sources.jsonl import parse_payment_lines
from shopflow.sources.messages import decode_transactions
from shopflow.streaming.sinks import append_parquet, batch_folders


def probe_messages(messages: DataFrame, filter_blocks: DataFrame, spec: bloom.BlockSpec) -> DataFrame:
    """``partition, offset, transaction_id, possibly_present`` for messages with a decoded id."""
    decoded = decode_transactions(messages, keep=("partition", "offset"))
    keyed = decoded.select("partition", "offset", "transaction_id").where(F.col("transaction_id").isNotNull())
    return bloom.bloom_probe(keyed, "transaction_id", filter_blocks, spec, ["partition", "offset"])


def start_bloom_probe(messages: DataFrame, filter_blocks: DataFrame, spec: bloom.BlockSpec, path: str,
                      checkpoint: str, trigger_once: bool = False) -> StreamingQuery:
    """Probe every micro-batch against a fixed filter and write the answers.

    The filter is read once from storage and never changes while the query
    runs; each batch joins with it like the batch probe does.
    """
    return batch_folders(messages, path, checkpoint, lambda b: probe_messages(b, filter_blocks, spec),
                         trigger_once=trigger_once)


def similar_groups_of_batch(lines: DataFrame, k: int = similarity.N_NEIGHBORS,
                            radius: float = similarity.RADIUS) -> DataFrame:
    """The similarity search over one micro-batch of ``(line_no, line)`` payments, refitted on it."""
    rows, _ = parse_payment_lines(lines)
    features = similarity.feature_vector(rows)
    return similarity.similar_groups(features, k, radius)


def start_similar_groups(lines: DataFrame, path: str, checkpoint: str, k: int = similarity.N_NEIGHBORS,
                         radius: float = similarity.RADIUS, trigger_once: bool = False) -> StreamingQuery:
    """Run the similarity search on each micro-batch and append its groups (tagged by batch)."""
    return batch_folders(lines, path, checkpoint, lambda b: similar_groups_of_batch(b, k, radius),
                         trigger_once=trigger_once)


def start_rowwise_release(records: DataFrame, path: str, checkpoint: str, qi, sensitive, epsilon: float,
                          seed: int | None = None, trigger_once: bool = False) -> StreamingQuery:
    """Release each arriving record alone and append the released rows."""
    released = releases.release_rowwise(records, qi, sensitive, epsilon, seed)
    return append_parquet(released, path, checkpoint, trigger_once)
