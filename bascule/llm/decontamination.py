"""Benchmark items inside documents, found by SimHash of item-sized windows.

Every window that could hold an item gets a SimHash of its word shingles, in
24 blocks of 16 bits.  A multi-index over the blocks of the items' fingerprints
returns all items within a Hamming radius and hardly any others, and the exact
similarity of the weighted shingles decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bascule.llm.shingles import mixed, runs, word_hashes
from bascule.llm.tables import corpus_table

#: Blocks of 16 bits in a fingerprint.
BLOCKS = 24
BITS = 16 * BLOCKS
#: Texts at 0.8 similarity differ in about 58 of 384 bits, and beyond this radius once in 70,000 times.
RADIUS = 87
#: Bits by which a block may differ to count as a match.
NEAR = 3
#: Windows that are looked up together.
WINDOWS_TOGETHER = 1_000
#: Items that are searched for together; a larger benchmark is searched in several passes.
ITEMS_TOGETHER = 50_000

_FOUND = "array<struct<item_id: long, start_word: int, n_words: int, similarity: double>>"


class HammingIndex:
    """Finds all fingerprints of a kind within a radius.

    Blocks that do not match differ in at least ``NEAR + 1`` bits each, so two
    fingerprints within the radius match in at least ``matches`` blocks.  Each
    block is listed with up to one bit flipped and looked up with up to
    ``NEAR - 1`` flipped, and only what comes back from that many blocks is
    compared in full.
    """

    def __init__(self, fingerprints: np.ndarray, kinds: np.ndarray, radius: int = RADIUS):
        self.fingerprints, self.kinds, self.radius = fingerprints, kinds, radius
        self.matches = BLOCKS - radius // (NEAR + 1)
        if self.matches < 1:
            raise ValueError(f"a radius of {radius} bits needs more than {BLOCKS} blocks")
        blocks = fingerprints.view(np.uint16).reshape(-1, BLOCKS)
        values = np.arange(65536, dtype=np.uint16)
        listed, self.flips = (values[np.bitwise_count(values) <= n] for n in (1, NEAR - 1))
        self.items, self.first = [], []
        for block in blocks.T:
            value = (block[:, None] ^ listed).ravel()
            order = np.argsort(value, kind="stable")
            self.items.append((order // len(listed)).astype(np.int32))
            self.first.append(np.searchsorted(value[order], np.arange(65537)).astype(np.int32))
        self.taken = [np.diff(f) > 0 for f in self.first]

    def candidates(self, queries: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Index pairs (query, fingerprint) that match in enough blocks."""
        pairs = []
        blocks = queries.view(np.uint16).reshape(-1, BLOCKS).T
        for block, items, first, taken in zip(blocks, self.items, self.first, self.taken):
            value = (block[:, None] ^ self.flips).ravel()
            used = np.flatnonzero(taken[value])
            low = first[value[used]]
            n = first[1:][value[used]] - low
            inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            item = items[np.repeat(low, n) + inside]
            right = self.kinds[item] == kind
            pairs.append(np.unique(np.repeat(used // len(self.flips), n)[right] * len(self.kinds) + item[right]))
        pair, found = np.unique(np.concatenate(pairs), return_counts=True)
        return np.divmod(pair[found >= self.matches], max(1, len(self.fingerprints)))

    def search(self, queries: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Index pairs (query, fingerprint) of all of a kind that lie within the radius."""
        query, item = self.candidates(queries, kind)
        near = np.bitwise_count(queries[query] ^ self.fingerprints[item]).sum(axis=1, dtype=int) <= self.radius
        return query[near], item[near]


_SALT = mixed(np.arange(1, BITS // 64 + 1, dtype=np.uint64))


def window_fingerprints(shingles: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of each run of ``size`` shingles, a row of 64-bit numbers."""
    bits = np.unpackbits(mixed(shingles[:, None] ^ _SALT).view(np.uint8), axis=1)
    total = np.concatenate([np.zeros((1, BITS), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(2 * (total[size:] - total[:-size]) > size, axis=1).view(np.uint64)


def similarity(a: Counter, b: Counter) -> float:
    """Shared weight over united weight of two shingle counts."""
    common = (a & b).total()
    return common / max(1, a.total() + b.total() - common)


@dataclass
class Benchmark:
    """Items prepared for the search."""

    words: int
    min_similarity: float
    ids: list[int]
    counts: list[Counter]
    index: HammingIndex  # the kind of an item is its number of words
    owners: dict[int, dict[int, set[int]]]  # by shingle size: in items of which lengths a shingle occurs
    hints: dict[int, np.ndarray]

    @classmethod
    def of(cls, items: list[tuple[int, str]], words: int, min_similarity: float) -> Benchmark:
        known = [(item_id, w) for item_id, text in items if len(w := word_hashes(text))]
        shingles = [runs(w, words) for _, w in known]
        lengths = [len(w) for _, w in known]
        owners: dict[int, dict[int, set[int]]] = {}
        for length, own in zip(lengths, shingles):
            holders = owners.setdefault(min(words, length), {})
            for shingle in own.tolist():
                holders.setdefault(shingle, set()).add(length)
        prints = np.concatenate([np.empty((0, BITS // 64), np.uint64), *(window_fingerprints(s, len(s)) for s in shingles)])
        hints = {k: np.zeros(1 << 22, bool) for k in owners}
        for k, holders in owners.items():
            hints[k][[shingle & ((1 << 22) - 1) for shingle in holders]] = True
        return cls(words, min_similarity, [i for i, _ in known], [Counter(s.tolist()) for s in shingles],
                   HammingIndex(prints, np.array(lengths, int)), owners, hints)

    def search(self, text: str | None) -> list[tuple[int, int, int, float]]:
        """(item_id, start_word, n_words, similarity) of each item in a text, at its best place.

        A window without a single shingle of an item has no similarity with it,
        so only windows around such shingles are looked at.
        """
        w = word_hashes(text)
        best: dict[int, tuple[int, int, int, float]] = {}
        for k, owners in self.owners.items() if len(w) else ():
            s = runs(w, k)
            hits: dict[int, list[int]] = {}
            for at in np.flatnonzero(self.hints[k][(s & np.uint64((1 << 22) - 1)).astype(np.int64)]).tolist():
                for length in owners.get(int(s[at]), ()):
                    hits.setdefault(length, []).append(at)
            for length, places in hits.items():
                size = min(length - k + 1, len(s))
                for low, high in _stretches(np.array(places), size, len(s)):
                    starts, found = self.index.search(window_fingerprints(s[low:high], size), length)
                    for at, item in zip(starts.tolist(), found.tolist()):
                        same = similarity(Counter(s[low + at:low + at + size].tolist()), self.counts[item])
                        if same >= self.min_similarity and same > best.get(self.ids[item], (0, 0, 0, 0.0))[3]:
                            best[self.ids[item]] = (self.ids[item], low + at, min(length, len(w)), same)
        return sorted(best.values())


def _stretches(hits: np.ndarray, size: int, end: int) -> Iterator[tuple[int, int]]:
    """Ranges of shingles that hold every window of ``size`` with a hit once, a bounded number in each."""
    low = np.maximum(hits - size + 1, 0)
    high = np.minimum(hits + size, end)
    cuts = np.flatnonzero(low[1:] > high[:-1]) + 1
    for group in zip(np.split(low, cuts), np.split(high, cuts)):
        last = int(group[1][-1]) - size + 1
        for start in range(int(group[0][0]), last, WINDOWS_TOGETHER):
            yield start, min(start + WINDOWS_TOGETHER, last) + size - 1


def find_items(docs: DataFrame, items: DataFrame, words: int = 5, min_similarity: float = 0.8) -> DataFrame:
    """Add ``found``, the benchmark items inside each text with place and similarity.

    ``items`` has item_id and text; the search takes at most ``ITEMS_TOGETHER``
    of them at a time, so what each task holds is bounded.  Blank items are
    found nowhere and blank or null texts hold none.
    """
    parts = max(1, -(-items.count() // ITEMS_TOGETHER))
    found = []
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text")
        shared = docs.sparkSession.sparkContext.broadcast(
            [(r["item_id"], r["text"]) for r in chosen.toLocalIterator()])
        found.append(_searcher(shared, words, min_similarity)("text"))
    return docs.withColumn("found", F.concat(*found))


def _searcher(shared, words: int, min_similarity: float):
    @F.pandas_udf(_FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        benchmark = Benchmark.of(shared.value, words, min_similarity)
        names = ("item_id", "start_word", "n_words", "similarity")
        for texts in batches:
            yield pd.Series([[dict(zip(names, f)) for f in benchmark.search(t)] for t in texts], dtype=object)

    return search


def without_items(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item."""
    return find_items(docs, items, **options).where(F.size("found") == 0).drop("found")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with a benchmark item in it: one row for each item found."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    found = find_items(docs, corpus_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*")
