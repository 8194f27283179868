"""Compressing vectors to a few bytes, with every step in whole numbers.

Vectors are cut into parts, and each part is replaced by the number of its
nearest codebook entry.  Components are scaled to integers and all sums and
distances are exact, so codes and codebooks do not depend on how rows are
spread over tasks, on the number of executors or on the BLAS library.

Dot products still run as float64 matrix products: integers are split into
limbs so short that no product can reach 2^53, where float64 stops being exact,
and the products of the limbs are put together in 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.storage import stored

#: Largest size of a scaled component: squared distances of up to 512 of them stay below 2^63.
LARGEST = 1 << 26
_ROWS = 4096


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Parts of ``bits`` bits, lowest first; the last one carries the sign."""
    limbs = []
    while values.size and np.abs(values).max() >= 1 << bits:
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_products(left: np.ndarray, right: np.ndarray, mantissa: int = 53) -> np.ndarray:
    """Dot products of all rows of two integer matrices as exact 64-bit integers."""
    bits = (mantissa - max(1, left.shape[1]).bit_length()) // 2
    total = np.zeros((len(left), len(right)), np.int64)
    for i, a in enumerate(_limbs(left, bits)):
        for j, b in enumerate(_limbs(right, bits)):
            total += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the first of its nearest entries, and the squared distance."""
    distance = (entries * entries).sum(axis=1) - 2 * exact_products(vectors, entries)
    code = distance.argmin(axis=1)
    return code, distance[np.arange(len(code)), code] + (vectors * vectors).sum(axis=1)


def _scaled(batches: Iterable[pa.RecordBatch], scale: int, width: int, padded: int) -> Iterator[pa.RecordBatch]:
    """Usable vectors as integers, filled up with zeros to ``padded`` components."""
    for batch in batches:
        vectors = batch.column("vector")
        batch = batch.filter(pa.array(vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == width))
        values = batch.column("vector").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
        with np.errstate(invalid="ignore", over="ignore"):
            values = np.floor(values * scale)
            usable = (np.abs(values) <= LARGEST).all(axis=1)
        whole = np.zeros((int(usable.sum()), padded), np.int32)
        whole[:, :width] = values[usable]
        kept = batch.filter(pa.array(usable))
        lists = pa.ListArray.from_arrays(np.arange(0, whole.size + 1, padded, dtype=np.int32), whole.reshape(-1))
        yield pa.RecordBatch.from_arrays([kept.column("vec_id"), kept.column("label"), lists], ["vec_id", "label", "vector"])


def _coded(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of a batch: rows, vectors (row, part, position), codes and squared distances (row, part)."""
    for first in range(0, batch.num_rows, _ROWS):
        rows = batch.slice(first, _ROWS)
        vectors = rows.column("vector").flatten().to_numpy().astype(np.int64).reshape(rows.num_rows, len(books), -1)
        found = [nearest_entries(vectors[:, part], book) for part, book in enumerate(books)]
        yield rows, vectors, np.stack([code for code, _ in found], axis=1), np.stack([error for _, error in found], axis=1)


def _sums(batches: Iterable[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per component of each used codebook entry: the sum over its vectors, and their number."""
    parts, entries, size = books.shape
    sums, counts = np.zeros((parts * entries, size), np.int64), np.zeros(parts * entries, np.int64)
    for batch in batches:
        for _, vectors, codes, _ in _coded(batch, books):
            at = (codes + np.arange(parts) * entries).reshape(-1)
            order = np.argsort(at, kind="stable")
            used, first, n = np.unique(at[order], return_index=True, return_counts=True)
            sums[used] += np.add.reduceat(vectors.reshape(-1, size)[order], first, axis=0)
            counts[used] += n
    used = np.flatnonzero(counts)
    places = (used[:, None] * size + np.arange(size)).reshape(-1)
    yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums[used].reshape(-1)), pa.array(np.repeat(counts[used], size))], ["place", "total", "n"])


def _codes(batches: Iterable[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, _, codes, errors in _coded(batch, books):
            text = [code.tobytes().hex() for code in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("label"), pa.array(text, pa.string()), pa.array(errors.sum(axis=1))], ["vec_id", "label", "code", "error"])


def _with_books(step: Callable, books: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    return lambda batches: step(batches, books)


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, position) after ``rounds`` of exact k-means over all of the integer ``vectors``."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow().column(0)
    if not len(first):
        return np.empty((parts, 0, 0), np.int64)
    start = np.array(first.to_pylist(), np.int64).reshape(len(first), parts, -1)
    books = np.ascontiguousarray(start.transpose(1, 0, 2))
    for _ in range(rounds):
        sums = vectors.mapInArrow(_with_books(_sums, books), "place long, total long, n long")
        means = sums.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
        place, total, n = (column.to_numpy() for column in means.columns)
        books = books.copy()
        books.reshape(-1)[place] = total // n
    return books


def compress_vectors(vectors: DataFrame, column: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors (vec_id, label, code, error, label_error), and the codebooks.

    code holds two hex digits per part, error the squared distance between the
    scaled vector and what its code stands for, label_error the sum of error
    over all vectors with that label (nulls count as one label).  Codebooks start
    with the vectors of the smallest vec_id; null ids come last, equal ids by value.

    Left out are null vectors, vectors with null, NaN or infinite components or
    ones beyond ``LARGEST / scale``, and those of another length than most.  A
    length that ``parts`` does not divide is filled up with zeros.  Repeated
    rows count each time.  Without usable vectors, codes and codebooks are empty.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte per part: choose 1 to 256 entries")
    narrow = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col(column).cast("array<double>").alias("vector"))
    common = narrow.where("size(vector) > 0").groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = common["width"] if common else parts
    padded = -(-width // parts) * parts
    whole = stored(narrow.mapInArrow(lambda batches: _scaled(batches, scale, width, padded), "vec_id long, label string, vector array<int>"), "whole-vectors")
    books = fit_codebooks(whole, parts, entries, rounds)
    if not books.size:
        return whole.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error")), books
    codes = stored(whole.mapInArrow(_with_books(_codes, books), "vec_id long, label string, code string, error long"), "vector-codes")
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
