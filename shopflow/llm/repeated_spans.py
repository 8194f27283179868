"""Removing every passage that stands more than once, found by sorting suffixes.

A passage of ``length`` bytes repeats if two suffixes agree in their first
``length`` bytes.  Sorted suffixes have their best match next to them, so one
look at each neighbour finds all repeats.  Sorting a suffix for every byte of a
corpus would take many times its size, so most are decided before:

* Every window of ``length`` bytes picks an anchor: the string of ``length -
  SPREAD`` bytes in it with the smallest hash (the first of equal ones).  Equal
  windows pick equal anchors, so a window whose anchor stands nowhere else is
  unique.  Neighbouring windows mostly share an anchor and form a segment.
* If a whole segment, from its first byte to the last of its last window,
  stands elsewhere with the anchor at the same place, all its windows repeat.
* What is left are the edges of repeated passages.  Their suffixes, and one
  copy of each different segment with the same anchor, are sorted.

A suffix is a pair of tokens: hashes of the two halves of its first ``length``
bytes.  Sampled splitters deal the suffixes into ranges of leading tokens and,
among equal ones, places, so a passage that stands in every document fills many
buckets, not one.  Each bucket is sorted by itself with a multikey quicksort,
and the last suffix of a bucket is compared with the first of the next.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.text_arrays import SpanHashes, byte_values, mix, pieces, ranges
from shopflow.storage import stored

#: Suffixes that a bucket holds about (41 bytes each); more suffixes make more buckets.
BUCKET = 2_000_000
#: Bytes by which an anchor is shorter than a passage.  More: fewer anchors, but more suffixes at the edges.
SPREAD = 100
_KEY, _KEY_TYPE = ("row_id", "text_key"), "row_id long, text_key long"
_TOKENS = ("token_1", "token_2")
_SUFFIX = f"token_1 long, token_2 long, {_KEY_TYPE}, start int, single boolean"
_BYTES = byte_values(lower=False)
_HIGH = np.uint64(0xFFFFFFFF00000000)


class Segments(NamedTuple):
    """Runs of windows with one anchor: first and last window start, anchor hash, hash of all their bytes."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each run of ``width`` values, from the minima of blocks up to and from each place."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def find_segments(data: np.ndarray, offsets: np.ndarray, length: int, spread: int) -> Segments:
    """Segments of all windows of ``length`` bytes that lie within one row."""
    sizes = np.diff(offsets)
    held = np.zeros(len(data) + 1, np.int8)
    fits = sizes >= length
    np.add.at(held, offsets[:-1][fits], 1)
    np.add.at(held, offsets[1:][fits] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(held[:-1], dtype=np.int8))
    if not len(starts):
        none = np.empty(0, np.int64)
        return Segments(none, none, none.astype(np.uint64), none.astype(np.uint64))
    hashes, core = SpanHashes(data, _BYTES), length - spread
    anchors = hashes(slice(0, len(data) - core + 1), slice(core, len(data) + 1))
    # The low half is the place, so that the first of equal anchors wins.
    ranked = (anchors & _HIGH) | np.arange(len(anchors), dtype=np.uint64)
    chosen = (_smallest_ahead(ranked, spread + 1)[starts] & ~_HIGH).astype(np.int64)
    new = np.ones(len(starts) + 1, bool)
    new[1:-1] = (np.diff(chosen) != 0) | (np.diff(starts) != 1)
    edges = np.flatnonzero(new)
    first, last, at = starts[edges[:-1]], starts[edges[1:] - 1], chosen[edges[:-1]]
    whole = mix(hashes(first, last + length) + (at - first).astype(np.uint64) * np.uint64(length + 1) + (last - first).astype(np.uint64))
    return Segments(first, last, anchors[at], whole)


def _segments(batches: Iterable[pa.RecordBatch], length: int, spread: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in pieces(batch.column("text")):
            found = find_segments(data, offsets, length, spread)
            row = np.searchsorted(offsets, found.first, "right") - 1
            keys = [batch.column(name)[rows].take(pa.array(row)) for name in _KEY]
            places = [pa.array((at - offsets[row]).astype(np.int32)) for at in (found.first, found.last)]
            yield pa.RecordBatch.from_arrays([*keys, *places, pa.array(found.anchor.view(np.int64)), pa.array(found.whole.view(np.int64))], [*_KEY, "first", "last", "anchor", "whole"])


def _flat(lists: pa.Array, *fields: str) -> tuple[np.ndarray, ...]:
    """The row of each entry of a column of struct lists (null: none), and the entries' fields."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    entries = lists.flatten()
    return np.repeat(np.arange(len(lists)), sizes), *(entries.field(name).to_numpy(zero_copy_only=False) for name in fields)


def _suffixes(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    half = length // 2
    for batch in batches:
        for rows, data, offsets in pieces(batch.column("text")):
            row, first, last, single = _flat(batch.column("places")[rows], "first", "last", "single")
            starts, source = ranges(first.astype(np.int64), last)
            at, hashes = starts + offsets[row[source]], SpanHashes(data, _BYTES)
            keys = [batch.column(name)[rows].take(pa.array(row[source])) for name in _KEY]
            tokens = [pa.array(token.view(np.int64)) for token in (hashes(at, at + half), hashes(at + half, at + length))]
            yield pa.RecordBatch.from_arrays([*tokens, *keys, pa.array(starts.astype(np.int32)), pa.array(single[source])], [*_TOKENS, *_KEY, "start", "single"])


def multikey_order(tokens: list[np.ndarray], small: int = 4096) -> np.ndarray:
    """The order that sorts sequences of tokens (one array per position) by three-way partitions, one position at a time."""
    order = np.arange(len(tokens[0]))
    open_ranges = [(0, len(order), 0)]
    while open_ranges:
        a, b, depth = open_ranges.pop()
        if b - a < 2 or depth == len(tokens):
            continue
        part = order[a:b]
        if b - a <= small:
            order[a:b] = part[np.lexsort([token[part] for token in reversed(tokens[depth:])])]
            continue
        values = tokens[depth][part]
        sample = np.sort(values[:: len(values) // 64 + 1])
        pivot = sample[len(sample) // 2]
        less, more = values < pivot, values > pivot
        order[a:b] = np.concatenate([part[less], part[~(less | more)], part[more]])
        low, high = a + int(less.sum()), b - int(more.sum())
        open_ranges += [(a, low, depth), (low, high, depth + 1), (high, b, depth)]
    return order


def _repeats_in_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes equal to a neighbour in their bucket, and with edge set, the bucket's first and last suffix."""
    held = list(batches)
    if not sum(batch.num_rows for batch in held):
        return
    bucket = pa.Table.from_batches(held)
    first, second = (bucket.column(name).to_numpy() for name in _TOKENS)
    order = multikey_order([first, second])
    same = (np.diff(first[order]) == 0) & (np.diff(second[order]) == 0)
    repeats = np.zeros(len(order), bool)
    repeats[1:] |= same
    repeats[:-1] |= same
    wanted = order[repeats & bucket.column("single").to_numpy()[order]]
    edges = np.unique(order[[0, -1]])
    for rows, edge in ((wanted, False), (edges, True)):
        yield from bucket.take(pa.array(rows)).append_column("edge", pa.array(np.full(len(rows), edge))).to_batches()


def _repeated_suffixes(suffixes: DataFrame) -> DataFrame:
    """Key and start of the single suffixes that equal another one."""
    buckets = suffixes.count() // BUCKET + 1
    ranges = suffixes.repartitionByRange(max(buckets, suffixes.sparkSession.sparkContext.defaultParallelism), *_TOKENS, *_KEY, "start")
    found = stored(ranges.mapInArrow(_repeats_in_bucket, f"{_SUFFIX}, edge boolean"), "repeated-suffixes")
    edges = found.where("edge")
    across = edges.join(edges.groupBy(*_TOKENS).count().where("count > 1"), list(_TOKENS), "left_semi").where("single")
    return found.where("not edge").select(*_KEY, "start").union(across.select(*_KEY, "start"))


def _cut(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, sizes, removed, spans = [], [], [], []
        for rows, data, offsets in pieces(batch.column("text")):
            row, first, last = _flat(batch.column("repeats")[rows], "first", "last")
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, offsets[row] + first, 1)
            np.add.at(change, offsets[row] + last + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            # A run ends with its row, even if the next row starts with one.
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edge = offsets[:-1][offsets[:-1] < len(data)]
            begins[edge] = gone[edge]
            before = [np.concatenate([[0], np.cumsum(marks)])[offsets] for marks in (gone, begins)]
            kept = data[~gone]
            ends = offsets - before[0]
            texts += [kept[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            sizes.append(np.diff(offsets))
            removed.append(np.diff(before[0]))
            spans.append(np.diff(before[1]))
        counts = [pa.array(np.concatenate([np.zeros(0, np.int64), *column])) for column in (sizes, removed, spans)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array(texts, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_spans(docs: DataFrame, length: int = 400, spread: int = SPREAD) -> DataFrame:
    """Every text without the bytes that lie in a string of ``length`` bytes standing more than once.

    Returns doc_id, n_bytes, n_removed, n_spans (unbroken runs of removed
    bytes) and kept, the remaining bytes, which may begin or end inside a
    character.  Every occurrence goes, the first one too.  Strings never cross
    texts but may overlap in one.  One row per row of ``docs``: a null text is
    an empty one, rows without doc_id are compared like others, and repeated
    rows remove each other.  Other columns are ignored.
    """
    spread = min(spread, length // 2)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Equal texts lose the same bytes, so rows without doc_id may share the key of an equal text.
    keyed = texts.select(F.coalesce("doc_id", F.lit(0)).alias("row_id"), F.xxhash64("text").alias("text_key"), "*")
    long = keyed.where(F.octet_length("text") >= length)
    place = f"{_KEY_TYPE}, first int, last int"
    segments = stored(long.drop("doc_id").mapInArrow(lambda batches: _segments(batches, length, spread), f"{place}, anchor long, whole long"), "segments")

    classes = segments.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("whole") < F.max("whole")).alias("varied")).where("n > 1").drop("n")
    # Written first, so that a join sees two plain tables and may split an anchor that many texts share.
    shared = stored(segments.join(stored(classes, "shared-anchors"), "anchor"), "shared-segments")
    varied = shared.where("varied").groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct(*_KEY, "first", "last")).alias("place"))
    varied = stored(varied.select("anchor", "whole", (F.col("n") == 1).alias("single"), "place.*"), "varied-segments")
    singles = varied.where("single")
    settled = shared.join(singles.select("anchor", "whole"), ["anchor", "whole"], "left_anti").select(*_KEY, "first", "last")

    compared = varied.join(singles.select("anchor").distinct(), "anchor", "left_semi")
    places = compared.groupBy(*_KEY).agg(F.collect_list(F.struct("first", "last", "single")).alias("places"))
    suffixes = long.drop("doc_id").join(places, list(_KEY))
    suffixes = stored(suffixes.mapInArrow(lambda batches: _suffixes(batches, length), _SUFFIX), "suffixes")
    edges = _repeated_suffixes(suffixes).select(*_KEY, F.col("start").alias("first"), F.col("start").alias("last"))

    repeats = stored(settled.union(edges).groupBy(*_KEY).agg(F.collect_set(F.struct("first", "last")).alias("repeats")), "repeats")
    joined = keyed.join(repeats, list(_KEY), "left").select("doc_id", "text", "repeats")
    return joined.mapInArrow(lambda batches: _cut(batches, length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
