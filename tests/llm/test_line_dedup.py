"""Repeated lines against a comparison of all pairs, on lines made up here."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shopflow.llm import line_dedup
from shopflow.llm.line_dedup import remove_repeated_lines, repeated_lines

SCHEMA = "doc_id long, text string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def tokens(line: str) -> frozenset[str]:
    line = re.sub("[A-Z]", lambda letter: letter[0].lower(), line)
    words = WORD.findall(line)
    if len(words) >= 5 or not words:
        return frozenset(words)
    line = line[line.index(words[0]) : line.rindex(words[-1]) + len(words[-1])]
    return frozenset("." + line[i : i + 5] for i in range(max(1, len(line) - 4)))


def brute_force(rows: list[tuple[int | None, str | None]]) -> dict[int | None, list[int]]:
    sets, gone = [], {}
    for doc, text in sorted(((doc, text) for doc, text in rows if text is not None), key=lambda row: (row[0] is None, row[0] or 0)):
        for at, line in enumerate(text.split("\n")):
            own = tokens(line)
            if own and any(5 * len(own & other) >= 4 * len(own | other) for other in sets):
                gone.setdefault(doc, []).append(at)
            sets.append(own)
    return gone


def made_up_lines(rng: random.Random, groups: int, copies: int) -> list[str]:
    """Groups of near copies whose members differ from the first by more and more words, and short lines."""
    lines = []
    for _ in range(groups):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 2, 4, 5, 6, 9, 20, 40]))]
        lines += [" ".join([f"n{rng.randrange(30)}" if rng.random() < edits / 4 / copies else w for w in base]) for edits in range(copies)]
    script = "".join(chr(0x4E00 + rng.randrange(500)) for _ in range(60))
    lines += [script[:i] + "新" + script[i:] for i in range(0, 60, 7)] + [script[i:] for i in range(0, 60, 9)]
    lines += ["", " ", "Contents", "contents ", "x", "é", "ab", "ab cd", "ab  cd", "a b c d", "a b c d e", "e d c b a a"] * 2
    rng.shuffle(lines)
    return lines


@pytest.mark.parametrize("crowded", [7, 2])
def test_every_line_like_an_earlier_one_goes(spark, monkeypatch, crowded):
    monkeypatch.setattr(line_dedup, "CROWDED", crowded)
    lines = made_up_lines(random.Random(crowded), 40, 12)
    rows = [(-i, "\n".join(lines[i * 4 : i * 4 + 4])) for i in range(len(lines) // 4)] + [(None, "\n".join(lines[:9])), (7, None), (8, "")]
    expected = brute_force(rows)
    found = {r.doc_id: r.lines for r in repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert found == expected and len(found) > 50


def test_texts_lose_their_repeated_lines_only(spark):
    shared = "free to use for everyone under this licence"
    rows = [(1, f"{shared}\nred rose"), (2, f"{shared}\nblue sky\nred rose"), (3, f"{shared}\nred rose\n \n Blue Sky"), (4, f"{shared}\n春の海"), (5, shared), (6, None), (7, ""), (7, "own words\nred rose")]
    docs = spark.createDataFrame([(i, text, "mine") for i, text in rows], "doc_id int, text string, n_removed string")
    with pytest.raises(ValueError, match="n_removed"):
        remove_repeated_lines(docs)
    found = {(r.doc_id, r.text, r.gone, r.emptied) for r in remove_repeated_lines(docs, removed="gone").collect() if r.n_removed == "mine"}
    assert found == {
        (1, rows[0][1], 0, False),
        (2, "blue sky\nred rose".split("\n")[0], 2, False),
        (3, " ", 3, True),
        (4, "春の海", 1, False),
        (5, "", 1, True),
        (6, None, 0, False),
        (7, "", 0, False),
        (7, "own words", 1, False),
    }


def test_repeated_rows_count_as_one_text(spark):
    docs = spark.createDataFrame([(1, "one line here\none line here"), (1, "one line here\none line here"), (2, "one line here")], SCHEMA)
    assert sorted((r.doc_id, r.text) for r in remove_repeated_lines(docs).collect()) == [(1, "one line here"), (1, "one line here"), (2, "")]


def test_no_documents(spark):
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_common_words_bring_few_lines_together():
    """Lines made up of a few hundred words that each stand in many lines: every list of lines to compare stays short."""
    rng, words = random.Random(5), [f"w{i}" for i in range(400)]
    text = "\n".join(" ".join(rng.sample(words, 20)) for _ in range(6000))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text_key": [1], "text": [text]})
    (counts,) = line_dedup._slot_counts([batch])
    levels = np.zeros(line_dedup.SLOTS, np.uint8)
    levels[counts.column("slot").to_numpy()] = np.log2(counts.column("n").to_numpy())
    (entries,) = line_dedup._entries([batch], levels, 4, 5, line_dedup.CROWDED)
    keys = entries.column("keys").flatten().to_numpy()
    assert len(keys) >= 6000 and np.unique(keys, return_counts=True)[1].max() < 1 << line_dedup.CROWDED


def test_texts_are_not_sent_on_to_confirm_lines(spark, monkeypatch):
    """Of many texts, only the lines to compare leave the task that reads them."""
    rows = [(i, f"own{i} " * 3 + " ".join(f"w{i}x{k}" for k in range(40))) for i in range(300)]
    rows += [(400, "one two three four five six seven eight nine ten"), (401, "one two three four five six seven eight nine zen")]
    sent = {}

    def keep(df, name):
        sent[name] = df.persist()
        return sent[name]

    monkeypatch.setattr(line_dedup, "stored", keep)
    monkeypatch.setattr(line_dedup, "discard", lambda *tables: None)
    assert [(r.doc_id, r.lines) for r in repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()] == [(401, [0])]
    assert sent["line-tokens"].count() == 2
    assert sent["shared-keys"].select("place").distinct().count() <= 2
