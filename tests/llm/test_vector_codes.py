"""Vector codes against plain integer arithmetic, on vectors made up here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from shopflow.llm.vector_codes import compress_vectors, exact_products, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def test_products_of_large_integers_are_exact():
    rng = np.random.default_rng(1)
    for size in (1, 3, 16, 512):
        left, right = (rng.integers(-(2**26), 2**26 + 1, (n, size)) for n in (20, 7))
        expected = [[sum(int(x) * int(y) for x, y in zip(a, b, strict=True)) for b in right] for a in left]
        assert exact_products(left, right).tolist() == expected


def test_first_of_equally_near_entries_wins():
    code, error = nearest_entries(np.array([[0, 0], [5, 5]]), np.array([[1, 0], [0, 1], [-1, 0], [5, 6], [5, 4]]))
    assert code.tolist() == [0, 3] and error.tolist() == [1, 1]


def brute_force(rows, parts, entries, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    size = len(kept[0][1]) // parts
    cut = [[v[p * size : (p + 1) * size] for p in range(parts)] for _, v, _ in kept]
    books = [[vector[p] for vector in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for vector in cut:
                members.setdefault(nearest(vector[p], book)[1], []).append(vector[p])
            books[p] = [[sum(column) // len(members[k]) for column in zip(*members[k], strict=True)] if k in members else entry for k, entry in enumerate(book)]
    coded = [[nearest(vector[p], books[p]) for p in range(parts)] for vector in cut]
    errors = [sum(d for d, _ in found) for found in coded]
    totals = {}
    for (_, _, label), error in zip(kept, errors, strict=True):
        totals[label] = totals.get(label, 0) + error
    return [(i, "".join(f"{k:02x}" for _, k in found), e, totals[label]) for (i, _, label), found, e in zip(kept, coded, errors, strict=True)], books


@pytest.mark.parametrize("n, entries, scale", [(300, 16, 1.0), (5, 16, 1.0), (200, 256, 3.0), (120, 8, 60_000.0)])
def test_codes_equal_brute_force(spark, n, entries, scale):
    rng = random.Random(n)
    rows = [(i, [float(np.float32(rng.gauss(0, 0.3) * scale)) for _ in range(8)], rng.choice([None, 0, 1])) for i in range(n)]
    odd = [(None, rows[0][1], None), (n, None, 0), (n + 1, [None, *rows[0][1][1:]], 0), (n + 2, [math.nan, *rows[0][1][1:]], 1), (n + 3, [-math.inf, *rows[0][1][1:]], 1)]
    rows = rows + odd + rows[:3]
    if scale > 1000:
        rows = [(i, v and [x if x is None or not math.isfinite(x) else max(-60_000.0, min(60_000.0, x)) for x in v], label) for i, v, label in rows]
    frame = spark.createDataFrame([(i, v, label, "own", 1) for i, v, label in rows], SCHEMA).repartition(3)
    codes, books = compress_vectors(frame, parts=4, entries=entries, rounds=4)
    expected, expected_books = brute_force(rows, 4, entries, 4)
    assert books.tolist() == expected_books
    found = [(r.vec_id, r.code, r.error, r.label_error) for r in codes.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_no_usable_vectors_and_uneven_lengths(spark):
    codes, books = compress_vectors(spark.createDataFrame([(1, None, 1, "", 1), (2, [], 1, "", 1)], SCHEMA))
    assert codes.collect() == [] and books.size == 0
    codes, books = compress_vectors(spark.createDataFrame([(1, [0.5] * 3, 1, "", 1), (2, [0.25] * 3, 1, "", 1), (3, [0.5], 1, "", 1)], SCHEMA), parts=2)
    assert {(r.vec_id, r.code, r.error) for r in codes.collect()} == {(1, "0000", 0), (2, "0101", 0)} and books.shape == (2, 2, 2)
