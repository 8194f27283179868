"""The filter audit against a simulation of every order, on documents made up here."""

from __future__ import annotations

import random
import re
from itertools import permutations

from shopflow.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, source string, part int, mask string"
LABELS = "doc_id long, quality int, toxic int"


def made_up_rows():
    rng = random.Random(3)
    texts = [None, "", " \t\n", "A" * 10, "a#b", "é" * 30 + "A", "Ab " * 250, " ".join(f"w{i}" for i in range(200)), " ".join(f"W{i}" for i in range(199)), " ".join(f"w{i % 100}" for i in range(200)), " ".join(f"w{i % 99}" for i in range(200)) + " *"]
    rows = [(i, rng.choice(texts), rng.choice([None, "", "web", "books"])) for i in range(150)]
    return rows + rows[:4] + [(None, "a#b", "web"), (None, "a#b", "web")]


def expected(rows, labels):
    def fails(doc_id, text):
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        copies = [i for i, other, _ in rows if i is not None and (other or "") == text]
        return {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and any(i < doc_id for i in copies),
        }

    docs = [(source or "", {c for c, failed in fails(i, text).items() if failed}, labels.get(i, (0, 0))) for i, text, source in rows]
    found, shapley = {}, {}
    for part in {source for source, _, _ in docs}:
        own = [(failed, label) for source, failed, label in docs if source == part]
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order, 1):
                before = set(order[: step - 1])
                removed = [label for failed, label in own if letter in failed and not failed & before]
                found[part, "".join(order), step] = [
                    sum(not failed & (before | {letter}) for failed, _ in own),
                    len(removed),
                    sum(letter in failed and bool(failed & before) for failed, _ in own),
                    sum(failed == {letter} for failed, _ in own),
                    sum(quality == 1 for quality, _ in removed),
                    sum(toxic == 1 for _, toxic in removed),
                ]
                shapley[part, letter] = shapley.get((part, letter), 0) + len(removed)
    return {(part, order, step): (*row, shapley[part, order[step - 1]]) for (part, order, step), row in found.items()}


def test_audit_equals_simulation(spark):
    rows, rng = made_up_rows(), random.Random(4)
    labels = {i: (rng.choice([None, 0, 1]), rng.choice([None, 0, 1])) for i in range(0, 150, 2)}
    docs = spark.createDataFrame([(*row, 1, "own") for row in rows], DOCS).repartition(3)
    marks = [(i, *label) for i, label in labels.items()]
    found = audit_filters(docs, spark.createDataFrame([*marks, *marks[:5], (None, 1, 1)], LABELS)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected(rows, labels)
    assert len(found) == 3 * 120 * 5


def test_no_documents(spark):
    assert audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).collect() == []
