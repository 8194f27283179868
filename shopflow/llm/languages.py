"""Language of texts, word by word, with a linear-chain conditional random field.

Each word gets a label from features of itself (hashed form, affixes, a letter
n-gram, and the lexicons of the languages) and learned transitions between
neighbours, by forward-backward over chains of ``CHAIN`` words.  So texts that
switch between languages are labelled in parts; a document's language is the
one with most of its words.

Training runs in numpy on the driver with a bounded sample: about ``SAMPLE``
documents per language, of ``LONGEST`` bytes or less, cut into runs that are
mixed to chains with switches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.word_features import LETTER_BYTES, features

SAMPLE = 300
LONGEST = 50_000
CHAIN = 64
UNKNOWN = "und"
_SLOTS = 1 << 14
_AFFIXES = (2, 3, -2, -3, -4)
_CHAINS, _EPOCHS, _BATCH = 4000, 3, 50


class Field(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # (slots + lexicon features + padding, languages)
    moves: np.ndarray  # (languages, languages), from and to
    lexicon: np.ndarray  # sorted word hashes
    owner: np.ndarray  # language number of each lexicon word


def _with_lexicon(hashes: np.ndarray, slots: np.ndarray, lexicon: np.ndarray, owner: np.ndarray, languages: int) -> np.ndarray:
    """Add the slot of the language whose lexicon has the word; the last one if none has."""
    base = _SLOTS * (1 + len(_AFFIXES))
    at = np.minimum(np.searchsorted(lexicon, hashes), max(0, len(lexicon) - 1))
    which = np.where(lexicon[at] == hashes, owner[at], languages) if len(lexicon) else np.full(len(hashes), languages)
    return np.column_stack([slots, (base + which).astype(np.int32)])


def _marginals(scores: np.ndarray, moves: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains (chains x words x languages): word marginals and expected moves."""
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    emit[~used] = 1
    jump = np.exp(moves - moves.max())
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, emit.shape[1]):
        state = (forward[:, t - 1] @ jump) * emit[:, t]
        forward[:, t] = state / state.sum(axis=1, keepdims=True)
    for t in range(emit.shape[1] - 2, -1, -1):
        state = (backward[:, t + 1] * emit[:, t + 1]) @ jump.T
        backward[:, t] = state / state.sum(axis=1, keepdims=True)
    marginals = forward * backward
    marginals /= marginals.sum(axis=2, keepdims=True)
    pairs = forward[:, :-1, :, None] * jump * (backward[:, 1:] * emit[:, 1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return marginals, (pairs * used[:, 1:, None, None]).sum(axis=(0, 1))


def train(labelled: DataFrame, seed: int = 1) -> Field:
    """Fit on documents with text and lang; rows without either are left out."""
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    none = np.zeros(0, np.uint64)
    if not languages:
        return Field([], np.zeros((_SLOTS * (1 + len(_AFFIXES)) + 1, 0)), np.zeros((0, 0)), none, none)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    rows = labelled.where((F.octet_length("text") <= LONGEST) & (draw <= share[F.col("lang")])).select("text", "lang").toArrow().combine_chunks()
    names = rows.column("lang").to_pylist()
    runs: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in languages]
    for piece, first, hashes, slots in features(rows.column("text").combine_chunks(), _AFFIXES, _SLOTS, LETTER_BYTES):
        for row, a, b in zip(range(piece.start, piece.stop), first[:-1], first[1:], strict=True):
            if b > a:
                runs[languages.index(names[row])].append((hashes[a:b], slots[a:b]))
    # A lexicon word occurs in three documents or more, nine tenths of them in its language.
    seen = [np.unique(h) for held in runs for h, _ in held]
    owners = np.repeat(np.concatenate([np.full(len(held), k) for k, held in enumerate(runs)]).astype(int), [len(h) for h in seen]) if seen else np.zeros(0, int)
    words, where = np.unique(np.concatenate(seen), return_inverse=True) if seen else (none, np.zeros(0, int))
    counts = np.zeros((len(words), len(languages)))
    np.add.at(counts, (where, owners), 1)
    known = (counts.sum(axis=1) >= 3) & (counts.max(axis=1, initial=0) >= 0.9 * counts.sum(axis=1))
    lexicon, owner = words[known], counts[known].argmax(axis=1)

    rng = np.random.default_rng(seed)
    usable = [k for k, held in enumerate(runs) if held]
    weights = np.zeros((_SLOTS * (1 + len(_AFFIXES)) + len(languages) + 1, len(languages)), np.float32)
    moves = np.zeros((len(languages), len(languages)), np.float32)
    squares = np.full_like(weights, 1e-2), np.full_like(moves, 1e-2)

    def chain() -> tuple[np.ndarray, np.ndarray]:
        parts, labels, left = [], [], CHAIN
        while left:
            k = usable[rng.integers(len(usable))]
            hashes, slots = runs[k][rng.integers(len(runs[k]))]
            size = min(left, len(hashes), int(rng.integers(8, CHAIN + 1)))
            at = int(rng.integers(len(hashes) - size + 1))
            parts.append(_with_lexicon(hashes[at : at + size], slots[at : at + size], lexicon, owner, len(languages)))
            labels += [k] * size
            left -= size
        return np.concatenate(parts), np.array(labels)

    chains = [chain() for _ in range(_CHAINS)] if usable else []
    for _ in range(_EPOCHS):
        for at in range(0, len(chains), _BATCH):
            slots = np.stack([c for c, _ in chains[at : at + _BATCH]])
            truth = np.eye(len(languages), dtype=np.float32)[np.stack([y for _, y in chains[at : at + _BATCH]])]
            expected, jumps = _marginals(weights[slots].sum(axis=2), moves, np.ones(slots.shape[:2], bool))
            error = (expected - truth).reshape(-1, len(languages)) / len(slots)
            ids, place = np.unique(slots.reshape(-1), return_inverse=True)
            gradient = np.zeros((len(ids), len(languages)), np.float32)
            np.add.at(gradient, place, np.repeat(error, slots.shape[2], axis=0))
            squares[0][ids] += gradient**2
            weights[ids] -= 0.1 * gradient / np.sqrt(squares[0][ids])
            gradient = (jumps - np.einsum("cti,ctj->ij", truth[:, :-1], truth[:, 1:])) / len(slots)
            squares[1][:] += gradient**2
            moves -= 0.1 * gradient / np.sqrt(squares[1])
    return Field(languages, weights, moves, lexicon, owner)


def word_marginals(field: Field, hashes: np.ndarray, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability of each language for every word (words x languages); chains never span two texts."""
    if not len(hashes) or not field.languages:
        return np.zeros((len(hashes), len(field.languages)))
    scores = field.weights[_with_lexicon(hashes, slots, field.lexicon, field.owner, len(field.languages))].sum(axis=1)
    counts = np.diff(first)
    chains = -(-counts // CHAIN)
    within = np.arange(len(hashes)) - np.repeat(first[:-1], counts)
    row = np.repeat(np.cumsum(chains) - chains, counts) + within // CHAIN
    padded = np.zeros((chains.sum(), CHAIN, len(field.languages)), np.float32)
    used = np.zeros(padded.shape[:2], bool)
    padded[row, within % CHAIN], used[row, within % CHAIN] = scores, True
    return _marginals(padded, field.moves, used)[0][row, within % CHAIN]


def _labelled(batches: Iterable[pa.RecordBatch], field: Field) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, first, hashes, slots in features(batch.column(1), _AFFIXES, _SLOTS, LETTER_BYTES):
            sums = np.concatenate([np.zeros((1, len(field.languages))), np.cumsum(word_marginals(field, hashes, slots, first), axis=0, dtype=np.float64)])
            shares = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(1, np.diff(first))[:, None]
            found = np.diff(first) > 0 if field.languages else np.zeros(len(first) - 1, bool)
            names = [field.languages[k] if ok else UNKNOWN for k, ok in zip(shares.argmax(axis=1) if field.languages else found, found, strict=True)]
            scores = np.where(found, np.clip(shares.max(axis=1, initial=0), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0)[rows], pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])


def predict(docs: DataFrame, field: Field) -> DataFrame:
    """doc_id, lang_pred and score (share of the text's words in that language) for each row.

    A text that is null or has no letter is ``und`` with score 0.
    """
    text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    return docs.mapInArrow(lambda batches: _labelled(batches, field), "doc_id long, lang_pred string, score double")
