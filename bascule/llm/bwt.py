"""Merging Burrows-Wheeler transforms by refining their interleave.

Strings from several shards are suffix-sorted together without comparing
suffixes.  The merged order starts as the plain concatenation of the shards.
One round reads the letter before each suffix in the present order, which is
the Burrows-Wheeler column, and a stable counting sort on those letters gives
the order by one letter more.  Suffixes that still share a block after n
rounds share a prefix of n letters, so repeated intervals and their common
prefixes come with the order.
"""

from __future__ import annotations

import numpy as np

#: Bytes in one letter.  A letter starts at every byte, so no alignment is lost.
LETTER = 2


def common_prefix_blocks(strings: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the suffixes of equally long strings by their first ``length`` bytes.

    ``strings`` is a matrix of bytes, one string a row, with the shards one
    after the other.  Returns suffixes of at least ``length`` bytes in order,
    as ``column * rows + row``, and for each the number of its block of equal
    prefixes.  All that share a prefix of ``length`` bytes are there; those
    that are alone with a shorter one leave the order early.
    """
    rows = len(strings)
    flat = np.ascontiguousarray(strings.T).ravel().astype(np.uint16)
    step = np.int32(LETTER * rows)
    letters = (flat[:-rows] << 8) | flat[rows:]
    before = np.arange(len(letters), dtype=np.int32)
    behind = np.zeros(len(letters), np.int32)
    for known in range(length // LETTER):
        if known:
            same = np.concatenate([[False], block[1:] == block[:-1], [False]])
            inner = np.flatnonzero((order >= step) & (same[1:] | same[:-1]))
            before, behind = order[inner] - step, block[inner]
        column = letters[before]
        interleave = np.argsort(column, kind="stable")
        order, behind, column = before[interleave], behind[interleave], column[interleave]
        block = np.zeros(len(order), np.int32)
        np.cumsum((column[1:] != column[:-1]) | (behind[1:] != behind[:-1]), out=block[1:], dtype=np.int32)
    return order, block
