"""Packing token pieces into sequences of fixed capacity, shortest pack first.

Only the histogram of piece lengths decides the packing, and it has one entry
per length whatever the number of documents.  Lengths are placed from the
longest on, each into the open packs with the fewest tokens; equal packs are
one pattern with a count.  The patterns then meet the pieces by rank: the n-th
piece of a length takes the n-th place that the patterns hold for that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.text_arrays import pieces
from shopflow.llm.token_ids import encoder
from shopflow.storage import stored

_PIECES = "doc_id long, doc_tokens long, start long, length long, ids_crc32 long"


def _cut(batches: Iterable[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in pieces(batch.column(1), 4 << 20):
            ids, first = encoder(tokenizer).encode(data, offsets, end_id)
            counts = np.diff(first)
            parts = -(-counts // capacity)
            doc = np.repeat(np.arange(len(counts)), parts)
            start = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * capacity
            length = np.minimum(capacity, counts[doc] - start)
            low = first[doc] + start
            crcs = [zlib.crc32(ids[a : a + n].astype("<u4").tobytes()) for a, n in zip(low, length, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[rows].take(pa.array(doc)), *map(pa.array, (counts[doc], start, length, np.array(crcs, np.int64)))],
                ["doc_id", "doc_tokens", "start", "length", "ids_crc32"],
            )


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Tokenize whole texts and cut each document into pieces of at most ``capacity`` ids.

    ``tokenizer`` is a tokenizers JSON file present on every worker.  Every
    document ends with ``end_id``, so an empty or null text is that one id.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _cut(batches, tokenizer, capacity, end_id), _PIECES
    )


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns (number of sequences, piece lengths in each) that place every piece once."""
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            space = max((s for s, packs in open_packs.items() if s >= length and packs), default=None)
            have, lengths = (left, ()) if space is None else open_packs[space].pop()
            taken = min(have, left)
            if have > taken:
                open_packs[space].append((have - taken, lengths))
            rest = (capacity if space is None else space) - length
            open_packs.setdefault(rest, []).append((taken, (*lengths, length)))
            left -= taken
    return [pack for packs in open_packs.values() for pack in packs]


def _places(patterns: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset): where the pieces of each length go, by rank."""
    rows, used, sequence = [], {}, 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rank = used.get(length, 0)
            rows.append((length, rank, sequence, offset))
            used[length] = rank + count
            offset += length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(parts: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add sequence_id and offset to pieces that have doc_id, start and length (1 to ``capacity``).

    Sequences hold no gaps; free space is left only at their ends.  Ranks
    within a length come from counts per hash bucket, so even if every piece
    has the same length no task ranks more than a bucket.
    """
    buckets = 4 * int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = parts.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    counts = stored(parts.groupBy("length", "_bucket").agg(F.count("*").alias("n")), "length-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(pack_histogram(histogram, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = length.to_numpy() << 44 | rank.to_numpy()
        at = np.searchsorted(places[:, 0] << 44 | places[:, 1], key, "right") - 1
        return pd.DataFrame({"sequence_id": places[at, 2] + rank.to_numpy() - places[at, 1], "offset": places[at, 3]})

    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_base"))
    within = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("doc_id", "start"))
    ranked = parts.withColumn("_rank", within).join(bases, ["length", "_bucket"])
    placed = ranked.withColumn("_place", place("length", F.col("_rank") + F.col("_base") - 1))
    return placed.select(*[c for c in parts.columns if c != "_bucket"], "_place.sequence_id", "_place.offset")
