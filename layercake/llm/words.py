"""Words and their hashes, shared by the text operators.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return), which is what
``bytes.split()`` cuts at.
"""

from __future__ import annotations

import numpy as np
import xxhash

MEMO_LIMIT = 400_000  # words remembered per worker; the memo starts anew beyond it
_MULTIPLIER = 0x9E3779B97F4A7C15


class WordHashes(dict):
    """Hashes of words already seen by this worker, so that common words are hashed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_LIMIT:
            self.clear()
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= 64:
            self[word] = value
        return value


_memo = WordHashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(_memo.__getitem__, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int, offsets: tuple[int, ...] | None = None) -> np.ndarray:
    """A 64-bit hash of every window of ``width`` words; with ``offsets``, of those positions in it only."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    multiplier = np.uint64(_MULTIPLIER)
    total = np.zeros(n, np.uint64)
    for k in range(width) if offsets is None else offsets:
        total *= multiplier
        total += hashes[k : k + n]
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    total ^= total >> np.uint64(32)
    return total


def longest_stretch(equal: np.ndarray, similarity: float) -> tuple[int, int]:
    """Start and end of the longest stretch whose share of equal words is ``similarity`` at least, without changed ends."""
    places = np.flatnonzero(equal)
    if not len(places):
        return 0, 0
    loss = similarity / (1 - similarity) - 1e-9 if similarity < 1 else float(len(equal) + 1)
    balance = np.concatenate([[0.0], np.cumsum(np.where(equal, 1.0, -loss))])
    # For each end, the first start from which the balance has not fallen.
    least = np.minimum.accumulate(balance[places])
    starts = places[np.searchsorted(-least, -balance[places + 1], side="left")]
    best = int(np.argmax(places - starts))
    return int(starts[best]), int(places[best]) + 1
