"""Repeated passages against a count of every string, on texts made up here."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shopflow.llm import repeated_spans
from shopflow.llm.repeated_spans import multikey_order, remove_repeated_spans

SCHEMA = "doc_id long, text string, kept string, places int"


def brute_force(texts: list[str | None], length: int) -> list[tuple[int, int, int, bytes]]:
    data = [(text or "").encode() for text in texts]
    seen = Counter(text[i : i + length] for text in data for i in range(len(text) - length + 1))
    found = []
    for text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(byte for byte, mark in zip(text, gone, strict=True) if not mark)
        found.append((len(text), sum(gone), sum(1 for run in bytes(gone).split(b"\0") if run), kept))
    return found


def made_up_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)

    def prose(n: int) -> str:
        return "".join(rng.choice("abcdefgh é日") for _ in range(n))

    shared, long = prose(90), prose(4000)
    texts = [None, "", "a", "a" * 300, "ab" * 100, "x" * 39, "x" * 40, long, long, long[:1500] + "!" + long[1500:], long[700:1900]]
    for _ in range(60):
        a, b = sorted(rng.sample(range(91), 2))
        texts.append(prose(rng.randrange(60)) + shared[a:b] + prose(rng.randrange(60)) + shared)
    return texts + texts[-3:]


@pytest.mark.parametrize("length, spread", [(40, 10), (40, 100), (41, 7), (1, 0)])
def test_removal_equals_brute_force(spark, monkeypatch, length, spread):
    monkeypatch.setattr(repeated_spans, "BUCKET", 500)
    texts = made_up_texts(length + spread)
    docs = spark.createDataFrame([(None if i % 7 == 3 else i, text, "own", 1) for i, text in enumerate(texts)], SCHEMA).repartition(5)
    found = remove_repeated_spans(docs, length, spread).collect()
    expected = [(None if i % 7 == 3 else i, *row) for i, row in enumerate(brute_force(texts, length))]
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == Counter(expected)


def test_no_documents(spark):
    assert remove_repeated_spans(spark.createDataFrame([], SCHEMA)).collect() == []


def test_multikey_order_sorts_by_all_tokens():
    rng = np.random.default_rng(5)
    tokens = [rng.integers(-3, 3, 20_000), rng.integers(-50, 50, 20_000), rng.integers(-3, 3, 20_000)]
    order = multikey_order(tokens, small=16)
    assert sorted(order.tolist()) == list(range(20_000))
    rows = np.stack(tokens, axis=1)
    assert rows[order].tolist() == sorted(rows.tolist())
