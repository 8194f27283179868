"""What each quality filter removes, and how much of it depends on the order of filters.

Every document gets a mask with one bit per filter that it fails.  Documents
with the same mask behave alike in every order, so after one pass over the texts
only the numbers of documents per mask remain.  A recursive query then extends
each prefix of filters by every unused one.  It carries the bits applied so far,
and each level says what its step does to each mask.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.text_arrays import byte_mask, byte_values, find_words, pieces, span_hashes
from shopflow.storage import stored

#: The filters by their letters: a document fails if the condition holds.  Bits of the mask are in this order.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer than half of the words are distinct",
    "C": "more than one character in fifty is a capital A to Z",
    "D": "holds one of # $ % & * |",
    "E": "a document with a smaller id has the same text",
}
_SAME_TEXT = 1 << list(FILTERS).index("E")
_EXACT = byte_values(lower=False)
_SIGNS = np.isin(np.arange(256), list(b"#$%&*|"))
_CAPITALS = byte_mask((0x41, 0x5A))
_CHARACTERS = ~byte_mask((0x80, 0xBF))

#: One row per prefix of filters and mask: what the last filter of the prefix does to documents with that mask.
STEPS = """
WITH RECURSIVE steps(prefix, step, applied, bit, mask) AS (
    SELECT '', 0, 0, 0, mask FROM {masks}
    UNION ALL
    SELECT concat(s.prefix, f.letter), s.step + 1, s.applied | s.bit, f.bit, s.mask
    FROM steps s LATERAL VIEW explode(filter(:filters, any -> (s.applied | s.bit) & any.bit = 0)) unused AS f
)
SELECT prefix, step, mask,
       mask & (applied | bit) = 0 AS kept,
       mask & bit <> 0 AND mask & applied = 0 AS removed,
       mask & bit <> 0 AND mask & applied <> 0 AS redundant,
       mask = bit AS unique_fails
FROM steps WHERE step > 0
"""


def _row_sums(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])


def text_masks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bits of the filters that look at one text only."""
    words = find_words(data, offsets)
    hashes, row = span_hashes(data, words.starts, words.ends, _EXACT), words.rows()
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    counts, distinct = np.diff(words.first), np.bincount(row[new], minlength=len(offsets) - 1)
    capitals, characters = _row_sums(_CAPITALS[data], offsets), _row_sums(_CHARACTERS[data], offsets)
    fails = [counts < 200, 100 * distinct < 50 * counts, 100 * capitals > 2 * characters, _row_sums(_SIGNS[data], offsets) > 0]
    return sum(failed.astype(np.int32) << bit for bit, failed in enumerate(fails))


def _masked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks = [text_masks(data, offsets) for _, data, offsets in pieces(batch.column("text"))]
        masks = pa.array(np.concatenate([np.zeros(0, np.int32), *masks]).astype(np.int32))
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("doc_id", "part", "digest")), masks], ["doc_id", "part", "digest", "mask"])


def count_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and mask: all, good ones and toxic ones (part, mask, n, good, toxic)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    narrow = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.unhex(F.md5(text)).alias("digest"), text.alias("text")
    )
    masked = stored(narrow.mapInArrow(_masked, "doc_id long, part string, digest binary, mask int"), "filter-masks")
    copies = masked.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    marks = marks.agg(*[F.max(F.coalesce((F.col(c) == 1).cast("int"), F.lit(0))).alias(to) for c, to in (("quality", "good"), ("toxic", "toxic"))])
    known = masked.join(copies, "digest", "left").join(marks, "doc_id", "left")
    mask = F.col("mask") + F.when(F.col("doc_id") > F.col("first_id"), _SAME_TEXT).otherwise(0)
    return known.groupBy("part", mask.alias("mask")).agg(F.count("*").alias("n"), *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order of all filters and step: what the step's filter does there.

    Columns: part (source, null as empty text), filter_order, step (from 1), and
    numbers of documents: kept after the step, removed by it, redundant (it
    fails them, but an earlier filter removed them), unique_fails (no other filter
    fails them), good_lost and toxic_lost among the removed, and shapley, what
    the filter removes summed over all orders.

    Null texts count as empty.  Documents without doc_id never fail for their
    text's copies, and of repeated rows none does for another with its id.  If
    a document has several labels, one mark is enough.  Without documents the
    result is empty.
    """
    spark = docs.sparkSession
    cells = stored(count_masks(docs, labels), "mask-counts")
    letters = list(FILTERS)
    masks = spark.range(1 << len(letters)).select(F.col("id").cast("int").alias("mask"))
    filters = F.array(*[F.struct(F.lit(letter).alias("letter"), F.lit(1 << bit).alias("bit")) for bit, letter in enumerate(letters)])
    steps = stored(spark.sql(STEPS, {"filters": filters}, masks=masks), "filter-steps")

    def total(number: str, where: str):
        return F.sum(F.when(F.col(where), F.col(number)).otherwise(0))

    counts = [total("n", name).alias(name) for name in ("kept", "removed", "redundant", "unique_fails")]
    lost = [total(name, "removed").alias(f"{name}_lost") for name in ("good", "toxic")]
    prefixes = cells.join(steps, "mask").groupBy("part", "prefix").agg(*counts, *lost)
    orders = steps.where(F.col("step") == len(letters)).select(F.col("prefix").alias("filter_order")).distinct()
    orders = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    found = prefixes.join(orders.withColumn("prefix", F.expr("left(filter_order, step)")), "prefix")
    # One row per order and part, whatever the number of documents.
    everywhere = Window.partitionBy("part", F.expr("substr(filter_order, step, 1)"))
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    return found.select("part", "filter_order", "step", *names, F.sum("removed").over(everywhere).alias("shapley"))
