"""A filter that leaves out large rows where they are read, before any join sends them on.

Its size is fixed.  It lets every wanted row through, and a few others: the more
rows are wanted, the more.  So an exact join on what is left has to follow.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 1 << 26


def filter_of(hashes: DataFrame) -> np.ndarray:
    """The filter that lets the hashes in the column ``hash`` through."""
    at = F.col("hash").bitwiseAND(F.lit(SIZE - 1))
    bit = F.expr("shiftleft(1L, cast(hash & 63 as int))")
    words = hashes.select(F.shiftright(at, 6).alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(SIZE >> 6, np.int64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bits


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & (SIZE - 1)
    return (bits[at >> 6] >> (at & 63)) & 1 == 1


def possible_rows(rows: DataFrame, key: Column, bits: np.ndarray) -> DataFrame:
    """``rows`` without those whose ``key``, a hash, the filter stops."""

    def held(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = passes(bits, batch.column(batch.num_columns - 1).to_numpy())
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(passed))

    return rows.withColumn("_hash", key).mapInArrow(held, rows.schema)
