"""Hashes of words and of runs of words."""

from __future__ import annotations

import numpy as np

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x94D049BB133111EB],
                np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * _MIX[0]
    return (h ^ (h >> np.uint64(29))) * _MIX[4]


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of a text, A-Z in lower case; words end at ASCII white space."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, in order; with fewer words, one for all of them."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    h = np.full(n, size, np.uint64)
    for k in range(size):
        h = mixed(h ^ words[k:k + n])
    return h


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words of a text as sorted hashes."""
    return np.unique(runs(word_hashes(text), size))
