"""Token ids of whole texts by a public tokenizer file, each distinct word encoded once.

Splitting rules of byte-pair tokenizers never join a visible character with
white space after it, so a text may be cut before such white space and the
ids of the parts joined.  Each worker keeps the ids of the words it has met in
sorted arrays (bounded, see ``CACHE_WORDS``) and calls the tokenizers library
only for new ones, which is several times faster than encoding every text.
"""

from __future__ import annotations

from functools import cached_property, lru_cache

import numpy as np
from tokenizers import AddedToken, Tokenizer

from shopflow.llm.text_arrays import byte_mask, byte_values, span_hashes

CACHE_WORDS = 1_500_000
#: Stands between words that go to the library in one text; a batch with a word that holds it goes word by word.
SEPARATOR = "\x1e\x1d\x1c"
TOGETHER = 200
_SPACE = byte_mask((0x20, 0x20), (0x09, 0x0D))
_EXACT = byte_values(lower=False)


def cut_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where parts start: at each row, and at ASCII white space after a visible character.

    Some longer UTF-8 characters are white space too, so there is no cut after
    a character whose lead byte could begin one.
    """
    space = _SPACE[data]
    cut = np.zeros(len(data), bool)
    before = data[:-1]
    visible = (before < 0x80) & ~space[:-1]
    lead2 = np.zeros(len(before), bool)
    lead2[1:] = (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    visible |= (before >= 0x80) & lead2
    cut[1:] = space[1:] & visible
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes rows of text with one tokenizer file; strings of special tokens are ordinary text."""

    def __init__(self, path: str):
        self.path = path
        self.joined = self._load()
        # The library cuts a text at added tokens before all else, so the words between them do not touch.
        self.joined.add_tokens([AddedToken(SEPARATOR, normalized=False)])
        self.separator = self.joined.token_to_id(SEPARATOR)
        self._forget()

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def alone(self) -> Tokenizer:
        return self._load()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.first, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.zeros(1, np.uint32)  # the first is the end id

    def _library_ids(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, and how many each has."""
        groups = [parts[i : i + TOGETHER] for i in range(0, len(parts), TOGETHER)]
        found = []
        # Some groups at a time, as the library's results take much more memory than the ids.
        for i in range(0, len(groups), 50):
            texts = [SEPARATOR.join([*group, ""]) for group in groups[i : i + 50]]
            found += [np.array(x.ids, np.uint32) for x in self.joined.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate(found)
        ends = np.flatnonzero(ids == self.separator)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _learn(self, keys: np.ndarray, parts: list[str]) -> None:
        if any(SEPARATOR in part for part in parts):
            found = [self.alone.encode(part, add_special_tokens=False).ids for part in parts]
            ids, counts = np.array([i for part in found for i in part], np.uint32), np.array([len(part) for part in found])
        else:
            ids, counts = self._library_ids(parts)
        first = np.cumsum(counts) - counts + len(self.ids)
        self.ids = np.concatenate([self.ids, ids])
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.first, self.counts = np.insert(self.first, at, first), np.insert(self.counts, at, counts)

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the rows, ``end_id`` closing each row, and the index of each row's first id."""
        starts = cut_points(data, offsets)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        keys, sample, which = np.unique(span_hashes(data, starts, ends, _EXACT), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        if not known.all():
            if len(self.keys) + (~known).sum() > CACHE_WORDS:
                self._forget()
                known[:] = False
            new = np.flatnonzero(~known)
            text = data.tobytes()
            self._learn(keys[new], [text[a:b].decode("utf-8", "replace") for a, b in zip(starts[sample[new]], ends[sample[new]], strict=True)])
            at = np.searchsorted(self.keys, keys)
        # The end id counts as one more part after those of each row.
        ends = np.searchsorted(starts, offsets[1:])
        first, counts = np.insert(self.first[at][which], ends, 0), np.insert(self.counts[at][which], ends, 1)
        totals = np.cumsum(counts)
        self.ids[0] = end_id
        source = np.repeat(first - totals + counts, counts)
        source += np.arange(len(source))
        return self.ids[source], np.concatenate([[0], totals[ends + np.arange(len(ends))]])


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between batches and tasks."""
    return TextEncoder(path)
