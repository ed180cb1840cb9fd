"""Hashes of words and of word sequences, shared by the operators on words."""

from __future__ import annotations

import numpy as np
import xxhash

# Words that one Python worker remembers with their hash; others are hashed again.
REMEMBERED = 500_000


class WordHashes(dict):
    """Maps a word (bytes) to its 64-bit hash."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < REMEMBERED:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(29)))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every window of ``length`` words. Window hashes double in
    length until two of them, overlapping if need be, cover the window."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    hashes, size = words, 1
    while size < length:
        step = min(size, length - size)
        hashes = mixed(hashes[: len(hashes) - step], hashes[step:])
        size += step
    return hashes
