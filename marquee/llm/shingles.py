"""Hashed word shingles of texts, in numpy."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers over each other."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(29))


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """The sorted different shingles of ``size`` words, as 64-bit hashes.

    Words are runs of non-blank bytes, with A-Z in lower case.  A text with
    fewer words is one shingle, and one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1
    shingles = hashes[:count].copy()
    for i in range(1, size):
        shingles *= BASE
        shingles += hashes[i:i + count]
    shingles = mixed(shingles + np.uint64(size))
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]
