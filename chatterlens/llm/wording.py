"""Texts as numbers of words from a small word list, for exact phrase search."""

from __future__ import annotations

from itertools import repeat

import numpy as np

# Words are runs of digits, letters and bytes beyond ASCII; A-Z in lower case.
_WORD_BYTES = {**{b: b for b in (*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100))},
               **{b: b + 32 for b in range(0x41, 0x5B)}}
TO_WORDS = bytes(_WORD_BYTES.get(b, 0x20) for b in range(256))


def words_of(value: bytes) -> list[bytes]:
    return value.translate(TO_WORDS).split()


def numbered(values: list[bytes], known: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers, a zero after each text, and the texts' word counts.

    Words that are not in ``known`` (numbers from 1) are zero as well.
    """
    parts, counts = [], []
    for value in values:
        words = words_of(value)
        parts.append(np.fromiter(map(known.get, words, repeat(0)), np.int32, len(words)))
        parts.append(np.zeros(1, np.int32))
        counts.append(len(words))
    return np.concatenate(parts) if parts else np.zeros(0, np.int32), np.array(counts, np.int64)


def phrase_starts(words: np.ndarray, length: int) -> np.ndarray:
    """Positions from which ``length`` words are all known."""
    unknown = np.flatnonzero(np.append(words, 0) == 0)
    until = np.repeat(unknown, np.diff(unknown, prepend=-1))[: len(words)]
    return np.flatnonzero(until - np.arange(len(words)) >= length)


def phrase_keys(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` words from each start as one sortable value."""
    if not len(starts):
        return np.empty(0, f"S{4 * length}")
    big = np.lib.stride_tricks.sliding_window_view(words.astype(">i4"), length)[starts]
    return np.ascontiguousarray(big).view(f"S{4 * length}").ravel()
