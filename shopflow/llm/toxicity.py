"""Toxicity scores by a small convolutional network over hashed word vectors.

A word's vector is the sum of the vectors of its hashed form, beginning and
end, so unseen forms of a known stem still count.  Filters over one, two and
three words slide over the whole text; the strongest answer of each filter
feeds a logistic layer.  The cut between toxic and clean is set for each
language apart, on scores of documents by networks that did not learn from them; the language is guessed
from function words of the text itself.

Training covers every labelled document and its whole text.  Documents are
dealt into groups of about ``GROUP_BYTES``; each group trains a network from
the same start, and what training changed is averaged over the groups.  A
third of the groups is left out in turn for the scores that set the cuts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.text_arrays import find_words, span_hashes, text_buffer
from shopflow.llm.word_features import features

GROUP_BYTES = 24_000_000
_SLOTS, _SIZE, _FILTERS, _WIDTHS = 1 << 14, 8, 12, (1, 2, 3)
_AFFIXES = (4, 5, -4)
_PAD = _SLOTS * (1 + len(_AFFIXES))
_EPOCHS, _BATCH, _FOLDS = 4, 32, 3
#: Networks are added up in so many blocks; scores are counted in steps of 1 / ``_STEPS`` for the cuts.
_BLOCKS, _STEPS = 256, 100
#: Frequent function words by language.
_FUNCTION_WORDS = {
    "en": "the of and to in is that for with was",
    "fr": "le les des et du une est que dans pour",
    "de": "der die und das ist nicht ein von mit den",
    "es": "el los las que en y una por con del",
}


def _word_hashes(words: str) -> np.ndarray:
    data, offsets = text_buffer(pa.array([words]))
    found = find_words(data, offsets)
    return np.sort(span_hashes(data, found.starts, found.ends))


_LANGUAGES = [_word_hashes(words) for words in _FUNCTION_WORDS.values()]


def _guess(hashes: np.ndarray) -> int:
    """Number of the language with most function words; one more than the last if there are none."""
    hits = [int((known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes).sum()) for known in _LANGUAGES]
    return int(np.argmax(hits)) if max(hits) else len(hits)


class Network(NamedTuple):
    vectors: np.ndarray  # (slots + pad, size)
    filters: list[np.ndarray]  # per width: (width * size, filters)
    biases: list[np.ndarray]
    weights: np.ndarray  # (all filters,)
    offset: np.ndarray  # (1,)


class Model(NamedTuple):
    network: Network | None
    cuts: np.ndarray  # per guessed language
    constant: float  # the score without a network


def _padded(slots: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature rows with gaps of empty words after each text; and the texts' starts and ends.

    A text without words has one empty word.  Filters that start within a text
    reach into its gap at most, never into the next text.
    """
    gap = max(_WIDTHS)
    counts = np.diff(first)
    starts = first[:-1] - first[0] + gap * np.arange(len(counts))
    out = np.full((first[-1] - first[0] + gap * len(counts), slots.shape[1]), _PAD, np.int32)
    out[np.arange(first[-1] - first[0]) + np.repeat(gap * np.arange(len(counts)), counts)] = slots[first[0] : first[-1]]
    return out, starts, starts + np.maximum(counts, 1)


def _answers(net: Network, slots: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Word vectors, and every filter's answer at every word."""
    words = net.vectors[slots].sum(axis=1)
    found = []
    for width, filters, bias in zip(_WIDTHS, net.filters, net.biases, strict=True):
        answer = np.repeat(bias[None], len(words), axis=0)
        for step in range(width):
            answer[: len(words) - step] += words[step:] @ filters[step * _SIZE : (step + 1) * _SIZE]
        found.append(answer)
    return words, found


def logits(net: Network, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number per text, higher for likelier toxic."""
    padded, starts, ends = _padded(slots, first)
    _, found = _answers(net, padded)
    # Every other range is the gap between two texts.
    ranges = np.stack([starts, ends], axis=1).reshape(-1)
    pooled = np.concatenate([np.maximum(np.maximum.reduceat(a, ranges)[::2], 0) for a in found], axis=1)
    return pooled @ net.weights + net.offset[0]


def _seen(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Clean and toxic texts (rows) with each feature slot; the last column counts all texts."""
    seen = np.zeros((2, _PAD + 2), np.float32)
    for slots, label in zip(texts, labels, strict=True):
        seen[int(label)][np.unique(slots)] += 1
        seen[int(label), -1] += 1
    return seen


def _leaning(seen: np.ndarray) -> np.ndarray:
    """How much likelier each feature slot is in toxic texts, as log odds, shrunk where it is rare."""
    clean, toxic = np.log((seen[:, :-1] + 0.5) / (seen[:, -1:] + 1))
    total = seen[:, :-1].sum(axis=0)
    return np.where(total > 0, (toxic - clean) * total / (total + 2), 0)


def _start(seen: np.ndarray, seed: int) -> Network:
    """The network before training.

    The first number of each word vector is the word's leaning to toxic texts
    and each width's first filters add it up, which needs few examples.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.02, (_PAD + 1, _SIZE)).astype(np.float32)
    vectors[:, 0] = _leaning(seen) / (1 + len(_AFFIXES))
    vectors[_PAD] = 0
    filters = [rng.normal(0, 0.1, (w * _SIZE, _FILTERS)).astype(np.float32) for w in _WIDTHS]
    for width, own in zip(_WIDTHS, filters, strict=True):
        own[::_SIZE, : _FILTERS // 2] += 1 / width
    return Network(vectors, filters, [np.zeros(_FILTERS, np.float32) for _ in _WIDTHS], rng.normal(0, 0.3, _FILTERS * len(_WIDTHS)).astype(np.float32), np.zeros(1, np.float32))


def _arrays(net: Network) -> list[np.ndarray]:
    return [net.vectors, *net.filters, *net.biases, net.weights, net.offset]


def _train(net: Network, texts: list[np.ndarray], labels: np.ndarray, seed: int) -> None:
    """Adagrad over mini-batches; only the words that won a filter's maximum get gradients.

    Both classes weigh the same, however rare one is.
    """
    rng = np.random.default_rng(seed)
    share = len(labels) / 2 / np.array([(1 - labels).sum(), labels.sum()])
    importance = share[labels.astype(int)].astype(np.float32)
    squares = [np.full_like(a, 1e-3) for a in _arrays(net)]

    def step(array: np.ndarray, square: np.ndarray, gradient: np.ndarray, rate: float = 0.05) -> None:
        square += gradient**2
        array -= rate * gradient / np.sqrt(square)

    for _ in range(_EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), _BATCH):
            chosen = order[at : at + _BATCH]
            first = np.concatenate([[0], np.cumsum([len(texts[i]) for i in chosen])])
            slots, starts, ends = _padded(np.concatenate([texts[i] for i in chosen]), first)
            words, found = _answers(net, slots)
            best = [np.stack([s + a[s:e].argmax(axis=0) for s, e in zip(starts, ends, strict=True)]) for a in found]
            pooled = np.concatenate([np.take_along_axis(a, b, axis=0) for a, b in zip(found, best, strict=True)], axis=1)
            active = np.maximum(pooled, 0)
            error = (1 / (1 + np.exp(-(active @ net.weights + net.offset[0]))) - labels[chosen]) * importance[chosen] / len(chosen)
            back = error[:, None] * net.weights * (pooled > 0)
            touched, moved = [], []
            gradients = []
            for k, (width, filters_k, winner) in enumerate(zip(_WIDTHS, net.filters, best, strict=True)):
                part = back[:, k * _FILTERS : (k + 1) * _FILTERS]
                gradient = np.zeros_like(filters_k)
                for shift in range(width):
                    place = np.minimum(winner + shift, len(slots) - 1)
                    rows = slice(shift * _SIZE, (shift + 1) * _SIZE)
                    gradient[rows] = np.einsum("df,dfs->sf", part, words[place])
                    touched.append(slots[place].reshape(-1, slots.shape[1]))
                    moved.append((part[:, :, None] * filters_k[rows].T[None]).reshape(-1, _SIZE))
                gradients.append((gradient, part.sum(axis=0)))
            ids, where = np.unique(np.concatenate(touched).reshape(-1), return_inverse=True)
            total = np.zeros((len(ids), _SIZE), np.float32)
            np.add.at(total, where, np.repeat(np.concatenate(moved), slots.shape[1], axis=0))
            total[ids == _PAD] = 0
            squares[0][ids] += total**2
            net.vectors[ids] -= 0.05 * total / np.sqrt(squares[0][ids])
            for k, (gradient, bias) in enumerate(gradients):
                step(net.filters[k], squares[1 + k], gradient)
                step(net.biases[k], squares[1 + len(_WIDTHS) + k], bias)
            step(net.weights, squares[-2], active.T @ error)
            step(net.offset, squares[-1], error.sum(keepdims=True))


def _learn(docs: pa.Table, labels: pa.Table, seed: int) -> pa.Table:
    """Train on one group; its counts, and what training changed times the texts learned from, in blocks to add up."""
    rows = docs.join(labels.select(["_id", "toxic"]), "_id", join_type="inner").combine_chunks()
    truth = rows.column("toxic").to_numpy().astype(np.float32)
    texts = [slots[a:b] for _, first, _, slots in features(rows.column("text").combine_chunks(), _AFFIXES, _SLOTS) for a, b in zip(first[:-1], first[1:], strict=True)] if len(rows) else []
    seen = _seen(texts, truth)
    net, before = _start(seen, seed), _start(seen, seed)
    learned = len(truth) if 0 < truth.sum() < len(truth) else 0
    if learned:
        _train(net, texts, truth, seed)
    changes = [learned * (new - old).reshape(-1) for new, old in zip(_arrays(net), _arrays(before), strict=True)]
    blocks = np.array_split(np.concatenate([seen.reshape(-1), [learned], *changes]).astype(np.float32), _BLOCKS)
    fold = (docs if len(docs) else labels).column("_group")[0].as_py() % _FOLDS
    return pa.table({"fold": pa.array([fold] * _BLOCKS, pa.int32()), "block": pa.array(range(_BLOCKS), pa.int32()), "numbers": pa.array([b.tobytes() for b in blocks], pa.binary())})


def _add_up(blocks: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(b.as_py(), np.float32).astype(np.float64) for b in blocks.column("numbers"))
    return pa.table({"fold": blocks.column("fold")[:1], "block": blocks.column("block")[:1], "numbers": pa.array([total.tobytes()], pa.binary())})


def _network(total: np.ndarray, seed: int) -> Network:
    """The start by all counts, moved by the mean change."""
    size = 2 * (_PAD + 2)
    net, at = _start(total[:size].reshape(2, -1), seed), size + 1
    for array in _arrays(net):
        array += (total[at : at + array.size] / max(1, total[size])).reshape(array.shape).astype(np.float32)
        at += array.size
    return net


def _held_out(batches: Iterable[pa.RecordBatch], networks: list[Network]) -> Iterator[pa.RecordBatch]:
    """Guessed language and rounded score of each text, by the network that did not learn from its fold."""
    for batch in batches:
        for rows, first, hashes, slots in features(batch.column("text"), _AFFIXES, _SLOTS):
            fold, scores = batch.column("_group")[rows].to_numpy() % _FOLDS, np.zeros(len(first) - 1)
            for one, net in enumerate(networks):
                own = np.flatnonzero(fold == one)
                if len(own):
                    words = np.concatenate([slots[first[i] : first[i + 1]] for i in own])
                    scores[own] = logits(net, words, np.concatenate([[0], np.cumsum(np.diff(first)[own])]))
            guesses = [_guess(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            steps = np.rint(np.clip(scores, -50, 50) * _STEPS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("_id")[rows], pa.array(guesses, pa.int32()), pa.array(steps)], ["_id", "language", "step"])


def _cut(steps: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the best range of cuts by F1, from the numbers of clean and toxic documents at each score."""
    ranked, where = np.unique(-steps, return_inverse=True)
    hits, falls = (np.cumsum(np.bincount(where, counts)) for counts in (toxic, clean))
    value = 2 * hits / (hits + falls + toxic.sum())
    best = np.flatnonzero(value >= value.max() - 1e-9)[-1]
    return float(-(ranked[best] + ranked[min(best + 1, len(ranked) - 1)]) / 2 / _STEPS)


def train(docs: DataFrame, labels: DataFrame, seed: int = 1) -> Model:
    """Fit on all texts of ``docs`` with ``labels`` (doc_id, toxic 0 or 1).

    Without labels of both classes every score is the share of toxic ones.
    """
    sizes = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    constant = Model(None, np.zeros(len(_LANGUAGES) + 1), toxic / max(1, clean + toxic))
    if not clean or not toxic:
        return constant
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = _FOLDS * (1 + size // (_FOLDS * GROUP_BYTES))
    key = F.col("doc_id").cast("string")
    group = F.pmod(F.xxhash64(key), F.lit(groups)).cast("int").alias("_group")
    texts = docs.where("doc_id is not null and text is not null").select(key.alias("_id"), group, F.col("text").cast("string").alias("text"))
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select(key.alias("_id"), group, F.col("toxic").cast("int").alias("toxic"))
    learned = texts.groupBy("_group").cogroup(labels.groupBy("_group")).applyInArrow(lambda a, b: _learn(a, b, seed), "fold int, block int, numbers binary")
    blocks = learned.groupBy("fold", "block").applyInArrow(_add_up, "fold int, block int, numbers binary").collect()
    folds = [np.concatenate([np.frombuffer(r["numbers"]) for r in sorted(blocks, key=lambda r: r["block"]) if r["fold"] == one] or [np.zeros(1)]) for one in range(_FOLDS)]
    total = sum(folds)
    seen = total[: 2 * (_PAD + 2)].reshape(2, -1)[:, -1] if len(total) > 1 else np.zeros(2)
    if not seen.all():
        return constant
    networks = [_network(total - own, seed) for own in folds]
    scores = texts.mapInArrow(lambda batches: _held_out(batches, networks), "_id string, language int, step int")
    counts = scores.join(labels, "_id").groupBy("language", "step").agg(F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    language, *found = (counts[c].to_numpy() for c in ("language", "step", "clean", "toxic"))
    cuts = np.full(len(_LANGUAGES) + 1, _cut(*found))
    for one in range(len(_LANGUAGES)):
        own = [column[language == one] for column in found]
        if min(own[1].sum(), own[2].sum()) >= 10:
            cuts[one] = _cut(*own)
    return Model(_network(total, seed), cuts, 0.0)


def _scored(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if model.network is None:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.full(len(batch), model.constant))], ["doc_id", "score"])
            continue
        for rows, first, hashes, slots in features(batch.column(1), _AFFIXES, _SLOTS):
            cuts = model.cuts[[_guess(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]]
            scores = 1 / (1 + np.exp(np.clip(cuts - logits(model.network, slots, first), -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0)[rows], pa.array(scores.astype(np.float64))], ["doc_id", "score"])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1; from 0.5 on toxic) for each row, by its whole text; null counts as empty."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(lambda batches: _scored(batches, model), "doc_id long, score double")


def _clean(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text")], ["doc_id", "text"])
        scores = np.concatenate([np.zeros(0), *(found.column("score").to_numpy() for found in _scored([texts], model))])
        yield batch.filter(pa.array(scores < 0.5))


def clean_documents(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` (string column text) that score below 0.5, with all their columns."""
    return docs.mapInArrow(lambda batches: _clean(batches, model), docs.schema)
