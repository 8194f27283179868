"""Finding benchmark passages in training texts with a positional inverted index.

A passage is searched as its windows of consecutive words.  One pass over the
texts counts how often each word occurs; a window with a word that
never occurs is out.  A second pass stores postings (document, position) for
the rarest words of the remaining windows only.  Their lists are shifted by the word's
offset in the window and intersected; each posting also keeps the hashes of
the words around it, which decides the remaining words of the window exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.text_arrays import byte_mask, find_words, pieces, span_hashes
from shopflow.storage import stored

#: Bytes of words after A-Z are in lower case: digits, letters, and every character beyond ASCII.
WORD_BYTES = ~byte_mask((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: Lists that are intersected for each window.
RAREST = 2
#: Distinct words that a pass over the texts searches (8 bytes each); more take more passes.
TERMS_PER_PASS = 4_000_000


_ROW_TYPE = pa.struct([("doc_id", pa.int64()), ("text_key", pa.int64())])
_ROW = "row struct<doc_id:long,text_key:long>"


def row_key() -> Column:
    """What tells the rows of a table apart: doc_id, which may be null, and a hash of the text."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_key")).cast("struct<doc_id:long,text_key:long>")


def _hashed(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    for rows, data, offsets in pieces(column):
        words = find_words(data, offsets, WORD_BYTES)
        yield rows, span_hashes(data, words.starts, words.ends).view(np.int64), words.first


def _windows(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, terms = [], []
        for rows, hashes, first in _hashed(batch.column(1)):
            for row, a, b in zip(range(rows.start, rows.stop), first[:-1], first[1:], strict=True):
                found = [hashes[i : min(i + size, b)].tolist() for i in range(a, max(a + 1, b - size + 1))] if b > a else []
                items += [batch.column(0)[row].as_py()] * len(found)
                terms += found
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(terms, pa.list_(pa.int64()))], ["item_id", "terms"])


def _find(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are among the sorted terms."""
    if not len(terms):
        return np.zeros(len(hashes), bool)
    return terms[np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)] == hashes


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words of each row, and how often each word occurs, added up over some million words at a time."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        terms, total = np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_counts=True)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.nulls(len(terms), _ROW_TYPE), pa.array(total), pa.array(terms)], ["row", "n", "term"])

    for batch in batches:
        for rows, hashes, first in _hashed(batch.column(1)):
            n = np.diff(first)
            yield pa.RecordBatch.from_arrays([batch.column(0)[rows], pa.array(n), pa.nulls(len(n), pa.int64())], ["row", "n", "term"])
            held.append(hashes)
            size += len(hashes)
            if size > 2_000_000:
                yield counted()
                size = 0
    yield counted()


def _postings(batches: Iterable[pa.RecordBatch], terms: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, hashes, first in _hashed(batch.column(1)):
            at = np.flatnonzero(_find(terms, hashes))
            if not len(at):
                continue
            row = np.searchsorted(first, at, "right") - 1
            low, high = np.maximum(first[row], at - size + 1), np.minimum(first[row + 1], at + size)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[at]),
                    batch.column(0)[rows].take(pa.array(row)),
                    pa.array(at - first[row]),
                    pa.array(at - low),
                    pa.array([hashes[a:b] for a, b in zip(low, high, strict=True)], pa.list_(pa.int64())),
                ],
                ["term", "row", "position", "held_before", "around"],
            )


def build_index(docs: DataFrame, terms: np.ndarray, size: int) -> DataFrame:
    """Postings of the given word hashes: term, row, position, and the words up to ``size`` - 1 places around."""
    return docs.mapInArrow(lambda batches: _postings(batches, terms, size), f"term long, {_ROW}, position long, held_before long, around array<long>")


def phrase_matches(docs: DataFrame, items: DataFrame, size: int = 13) -> tuple[DataFrame, DataFrame]:
    """Every occurrence of every item window: (matches, words).

    matches has row (see ``row_key``), start (word position), length and
    item_id; words has row and n_words for each row of ``docs``.  Repeated rows
    share their matches.  Null texts have no words.
    """
    docs = docs.select(row_key().alias("row"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    windows = stored(items.mapInArrow(lambda batches: _windows(batches, size), "item_id string, terms array<long>"), "windows")
    counted = stored(docs.mapInArrow(_counts, f"{_ROW}, n long, term long"), "word-counts")
    frequency = counted.where("term is not null").groupBy("term").agg(F.sum("n").alias("n"))
    lists = stored(_rarest_words(windows.select("terms").distinct(), frequency), "window-lists")
    passes = max(1, -(-lists.select("term").distinct().count() // TERMS_PER_PASS))
    # Each word is in one pass only; the lists of a window meet afterwards.
    found = [_occurrences(docs, lists.where(F.pmod("term", F.lit(passes)) == one), size) for one in range(passes)]
    aligned = (
        reduce(DataFrame.union, found)
        .groupBy("row", "start", "terms")
        .agg(F.count_distinct("offset").alias("lists"))
        .where(F.col("lists") == F.least(F.lit(RAREST), F.size("terms")))
    )
    matches = aligned.join(windows.distinct(), "terms").select("row", "start", F.size("terms").alias("length"), "item_id")
    return matches, counted.where("term is null").select("row", F.col("n").alias("n_words"))


def _rarest_words(windows: DataFrame, frequency: DataFrame) -> DataFrame:
    """terms, offset and term of the words to search for each window; none if one of its words never occurs."""
    order = Window.partitionBy("terms").orderBy("n", "offset")
    return (
        windows.select("terms", F.posexplode("terms").alias("offset", "term"))
        .join(frequency, "term", "left")
        .withColumn("missing", F.max(F.col("n").isNull()).over(Window.partitionBy("terms")))
        .where("not missing")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= RAREST)
        .select("terms", "offset", "term")
    )


def _occurrences(docs: DataFrame, lists: DataFrame, size: int) -> DataFrame:
    """Where the words of ``lists`` stand in their whole windows: row, start, terms and offset."""
    searched = np.sort(lists.select("term").distinct().toArrow().column("term").to_numpy())
    found = (
        build_index(docs, searched, size)
        .join(lists, "term")
        .where("position >= offset and held_before >= offset")
        .where("slice(around, cast(held_before - offset as int) + 1, size(terms)) = terms")
        .select("row", (F.col("position") - F.col("offset")).alias("start"), "terms", "offset")
    )
    return stored(found, "window-places")


def contamination(docs: DataFrame, items: DataFrame, size: int = 13, share: float = 0.05) -> DataFrame:
    """Per document: doc_id, row (see ``row_key``), n_words, n_hit, n_items, item_ids and contaminated.

    A word is hit if it lies in an occurrence of an item window (``size``
    consecutive words, or a whole shorter item).  A document is contaminated
    if at least ``share`` of its words, and at least one, are hit.
    """
    matches, words = phrase_matches(docs, items, size)
    matches = stored(matches, "phrase-matches")
    end = F.col("start") + F.col("length")
    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    spans = matches.select("row", "start", "length").distinct().withColumn("covered", F.coalesce(F.max(end).over(before), F.lit(0)))
    hits = spans.groupBy("row").agg(F.sum(F.greatest(F.lit(0), end - F.greatest("start", "covered"))).alias("n_hit"))
    named = matches.select("row", "item_id").distinct().groupBy("row").agg(F.array_sort(F.collect_list("item_id")).alias("item_ids"))
    n_hit, least = F.coalesce("n_hit", F.lit(0)), Fraction(share).limit_denominator(10_000)
    return words.join(hits.join(named, "row"), "row", "left").select(
        "row.doc_id",
        "row",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit * least.denominator >= F.col("n_words") * least.numerator)).alias("contaminated"),
    )
