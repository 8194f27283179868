"""Hashed features of words (the word itself, its beginnings and its ends), for the text models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shopflow.llm.text_arrays import LOWERED, byte_mask, find_words, mix, pieces, span_hashes

#: Letters, digits and every character beyond ASCII.
WORD_BYTES = ~byte_mask((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)) | byte_mask((0x41, 0x5A))
#: The same without digits.
LETTER_BYTES = WORD_BYTES & ~byte_mask((0x30, 0x39))


def affix_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Hash of the first ``size`` bytes of each word, or of the last -``size``; shorter words are hashed whole."""
    out = np.full(len(starts), abs(size), np.uint64)
    for step in range(abs(size)):
        at = starts + step if size > 0 else ends - 1 - step
        inside = (at < ends) & (at >= starts)
        out = out * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, LOWERED[data[np.where(inside, at, 0)]], np.uint64(0))
    return mix(out + np.uint64(size % 64))


def features(column: pa.Array, affixes: tuple[int, ...], slots: int, inside: np.ndarray = WORD_BYTES):
    """For pieces of a text column: row slice, first word of each row, word hashes, and feature slots (words x features).

    Each kind of feature has ``slots`` slots of its own.
    """
    for rows, data, offsets in pieces(column):
        words = find_words(data, offsets, inside)
        whole = span_hashes(data, words.starts, words.ends)
        kinds = [whole, *(affix_hashes(data, words.starts, words.ends, size) for size in affixes)]
        yield rows, words.first, whole, np.stack([(h % np.uint64(slots)).astype(np.int32) + i * slots for i, h in enumerate(kinds)], axis=1)
