"""Token ids in compact files: frequency-ranked, byte-aligned, with separate control bytes.

An id is replaced by its rank among all ids of the corpus by frequency, so
common tokens are small numbers.  A number takes one to four bytes; the
byte counts of four numbers share one control byte, kept apart from the data,
so numpy decodes a whole block by table lookup, without a loop over numbers.

A token folder holds two Parquet tables, so any store that Spark reaches can
keep it: ``ranks`` (id by rank) and ``blocks``, each row a run of whole
documents in ascending doc_id with ``controls`` and ``data``.  Blocks are
ordered by (part, block).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.text_arrays import pieces
from shopflow.llm.token_ids import encoder
from shopflow.storage import stored

BLOCK_BYTES = 4 << 20
_BLOCKS = "part int, block int, doc_ids array<long>, lengths array<long>, "
#: Bytes of each of the four numbers of a control byte, two bits a number, the lowest first.
_WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[: len(numbers)] = extra
    controls = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return controls.tobytes(), numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]].tobytes()


def decode_numbers(controls: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that ``encode_numbers`` wrote."""
    widths = _WIDTHS[np.frombuffer(controls, np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < widths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def _tokenized(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, block = TaskContext.get().partitionId(), 0
    for batch in batches:
        for rows, data, offsets in pieces(batch.column(1), BLOCK_BYTES):
            ids, first = encoder(tokenizer).encode(data, offsets, end_id)
            narrow = ids.astype("<u2") if ids.max() < 1 << 16 else ids.astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([batch.column(0)[rows].to_pylist()], pa.list_(pa.int64())), pa.array([np.diff(first)]), pa.array([narrow.tobytes()])],
                ["part", "block", "doc_ids", "lengths", "ids"],
            )
            block += 1


def _raw_ids(row: dict) -> np.ndarray:
    return np.frombuffer(row["ids"], "<u2" if len(row["ids"]) == 2 * sum(row["lengths"]) else "<u4").astype(np.int64)


def _id_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.bincount(_raw_ids(row), minlength=len(total))
            counts[: len(total)] += total
            total = counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Tokenize whole texts (null: empty), close each with ``end_id``, and write them to ``folder``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    raw = stored(
        texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(lambda batches: _tokenized(batches, tokenizer, end_id), _BLOCKS + "ids binary"),
        "raw-ids",
    )
    # At most one row per id of the tokenizer's vocabulary comes to the driver.
    counts = raw.select("lengths", "ids").mapInArrow(_id_counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id").collect()
    ranked = np.array([r["id"] for r in counts], np.int64)
    rank_of = np.zeros(ranked.max(initial=0) + 1, np.uint32)
    rank_of[ranked] = np.arange(len(ranked))

    def ranked_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [encode_numbers(rank_of[_raw_ids(row)]) for row in batch.select(["lengths", "ids"]).to_pylist()]
            columns = [*batch.columns[:4], pa.array([c for c, _ in coded], pa.binary()), pa.array([d for _, d in coded], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "block", "doc_ids", "lengths", "controls", "data"])

    spark = docs.sparkSession
    spark.createDataFrame([(ranked.tolist(),)], "id_by_rank array<long>").write.parquet(f"{folder}/ranks")
    raw.mapInArrow(ranked_blocks, _BLOCKS + "controls binary, data binary").write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Documents of a token folder: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and ids.

    ids_crc32 is the checksum of the ids as little-endian unsigned 32-bit numbers.
    """
    id_by_rank = np.array(spark.read.parquet(f"{folder}/ranks").first()["id_by_rank"], "<u4")
    blocks = spark.read.parquet(f"{folder}/blocks")

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["lengths"])
                ids = id_by_rank[decode_numbers(row["controls"], row["data"], ends[-1])]
                texts = [ids[a:b] for a, b in zip(ends - row["lengths"], ends, strict=True)]
                columns = [
                    pa.array([row["part"]] * len(texts), pa.int32()),
                    pa.array([row["block"]] * len(texts), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(ends - row["lengths"]),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array([zlib.crc32(t.tobytes()) for t in texts], pa.int64()),
                ]
                if with_ids:
                    columns.append(pa.array([t.astype(np.int64) for t in texts], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["part", "block", "doc_id", "before", "n_tokens", "ids_crc32", *["ids"] * with_ids]
    schema = "part int, block int, doc_id long, before long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    sizes = blocks.select("part", "block", F.expr("aggregate(lengths, 0L, (a, b) -> a + b)").alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("parts_before"))
    within = F.sum("n").over(Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("part", "block", within.alias("blocks_before")).join(parts, "part")
    start = F.col("before") + F.coalesce("blocks_before", F.lit(0)) + F.coalesce("parts_before", F.lit(0))
    return blocks.mapInArrow(decoded, schema).join(bases, ["part", "block"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
