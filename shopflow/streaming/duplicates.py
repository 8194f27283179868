"""Possible duplicates in a message stream, with the Bloom filter kept in state.

Keys are dealt by hash to small blocks of the filter, each kept as one state of
``applyInPandasWithState``.  A micro-batch reads and writes only the blocks of
its own keys, so its work does not grow with the filter.  Within a
micro-batch the block's messages are taken in stream order (broker time,
partition, offset), and the same rule as the batch job applies: a message is
flagged when each of its bits is already set, either in the state or by an
earlier message of the batch.  Evaluating that rule needs no Python loop
over rows: numpy finds, per bit, the first message that sets it.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopflow.operators.bloom import BloomSpec, bit_positions
from shopflow.sources.messages import decode_transactions
from shopflow.streaming.sinks import append_parquet

#: Keys in one block of the filter, about 5 KB of state.
BLOCK_KEYS = 4096

FLAG_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
    ]
)
STATE_SCHEMA = T.StructType([T.StructField("bits", T.BinaryType())])

# The state function runs in Python workers; ship this module's code with it
# so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def flag_in_order(positions: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags for rows of bit ``positions`` (rows in stream order) and the updated bit array.

    A row is flagged when each of its bits is set in ``state`` or first set by
    an earlier row.  Setting every row's bits afterwards equals the
    sequential check-then-add, because a flagged row's bits are all set.
    """
    n, s = positions.shape
    if n == 0:
        return np.zeros(0, dtype=bool), state
    flat = positions.ravel()
    row_of = np.repeat(np.arange(n), s)
    first_row = np.full(state.shape[0], n, dtype=np.int64)
    np.minimum.at(first_row, flat, row_of)
    earlier = (first_row[flat] < row_of).reshape(n, s)
    already = state[flat].reshape(n, s)
    flags = np.all(already | earlier, axis=1)
    updated = state.copy()
    updated[flat] = True
    return flags, updated


def _make_flagger(total_bits: int):
    def flagger(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(batches), ignore_index=True)
        if state.exists:
            packed = np.frombuffer(state.get[0], dtype=np.uint8)
            bits = np.unpackbits(packed)[:total_bits].astype(bool)
        else:
            bits = np.zeros(total_bits, dtype=bool)
        frame = frame.sort_values(["broker_time", "partition", "offset"], kind="stable")
        positions = np.array(frame["positions"].tolist(), dtype=np.int64).reshape(len(frame), -1)
        flags, bits = flag_in_order(positions, bits)
        state.update((np.packbits(bits).tobytes(),))
        out = frame.loc[flags, ["partition", "offset", "transaction_id"]]
        yield out.astype({"partition": "int32", "offset": "int64"})

    return flagger


def block_layout(expected_keys: int, block_keys: int = BLOCK_KEYS) -> tuple[int, int]:
    """The number of blocks and the keys that each must hold.

    Hashes deal keys unevenly, so a block has room for four standard deviations
    more than its share; a block over its size would flag too many messages.
    """
    blocks = max(1, -(-expected_keys // block_keys))
    share = expected_keys / blocks
    return blocks, math.ceil(share + (4 * math.sqrt(share) if blocks > 1 else 0))


def duplicate_flags_stream(messages: DataFrame, expected_keys: int, error_rate: float = 0.01,
                           block_keys: int = BLOCK_KEYS) -> DataFrame:
    """Messages whose decoded id was possibly seen earlier in the stream.

    The filter is sized once for ``expected_keys`` at ``error_rate``, in blocks
    of ``block_keys``; all three are fixed for the life of a checkpoint.
    """
    blocks, capacity = block_layout(expected_keys, block_keys)
    spec = BloomSpec.for_capacity(capacity, error_rate)
    broker = messages.withColumnRenamed("timestamp", "broker_time")
    decoded = decode_transactions(broker, keep=("partition", "offset", "broker_time"))
    keyed = decoded.select("partition", "offset", "broker_time", "transaction_id").where(
        F.col("transaction_id").isNotNull()
    )
    keyed = keyed.select(
        "*",
        F.pmod(F.xxhash64(F.lit("block"), F.col("transaction_id")), F.lit(blocks)).alias("block"),
        bit_positions(spec, F.col("transaction_id")).alias("positions"),
    )
    return keyed.groupBy("block").applyInPandasWithState(
        _make_flagger(spec.bits), FLAG_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_duplicate_flags(messages: DataFrame, path: str, checkpoint: str, expected_keys: int,
                          error_rate: float = 0.01, block_keys: int = BLOCK_KEYS, trigger_once: bool = False) -> StreamingQuery:
    """Append flagged messages to Parquet; the filter lives in the query's checkpointed state."""
    flagged = duplicate_flags_stream(messages, expected_keys, error_rate, block_keys)
    return append_parquet(flagged, path, checkpoint, trigger_once)


def read_flags(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FLAG_SCHEMA).parquet(path)
