"""Finding licence notices in texts with a positional index of rare words.

The index lists, for the rarest words of every notice, where they stand in it.
A text looks its words up there; hits that agree on where the notice would begin
point to a place, and the notice counts once its mandatory phrases stand there.
How rare a word is follows from all texts that are scanned.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bascule.llm.license_notices import NAMES, NOTICES, Notice
from bascule.llm.tables import corpus_table

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_IN_WORD = np.zeros(256, bool)
_IN_WORD[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
_IN_WORD[128:] = True
_SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
           "score double")


def words_of(text: bytes) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, A-Z in lower case."""
    return _WORD.findall(text.lower())


def count_words(text: bytes) -> int:
    """``len(words_of(text))`` without making the words."""
    inside = _IN_WORD[np.frombuffer(text, np.uint8)]
    return int(np.count_nonzero(inside[1:] & ~inside[:-1]) + inside[:1].sum())


def places(words: Sequence[bytes], phrase: Sequence[bytes]) -> list[int]:
    """Where the words of a phrase stand one after the other."""
    found, at = [], -1
    try:
        while True:
            at = words.index(phrase[-1], at + 1)
            start = at - len(phrase) + 1
            if start >= 0 and words[start:at + 1] == phrase:
                found.append(start)
    except ValueError:
        return found


class Entry(NamedTuple):
    """A notice as the index holds it."""
    label: str
    words: list[bytes]
    phrases: list[list[bytes]]
    n_rare: int


class NoticeIndex:
    """Postings of the ``n_rare`` rarest words of each notice: word to (notice, place in it)."""

    def __init__(self, frequency: dict[bytes, int], texts: int, notices: Sequence[Notice] = NOTICES, n_rare: int = 4):
        self.entries: list[Entry] = []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, notice in enumerate(notices):
            words = words_of(notice.text.encode())
            idf = {w: math.log((texts + 1) / (frequency.get(w, 0) + 1)) for w in words}
            rare = sorted(idf, key=lambda w: (-idf[w], w))[:n_rare]
            self.entries.append(Entry(notice.label, words, [words_of(p.encode()) for p in notice.phrases], len(rare)))
            for at, word in enumerate(words):
                if word in rare:
                    self.postings[word].append((number, at))

    def matches(self, words: list[bytes], slack: int = 12) -> dict[str, float]:
        """The best share of a notice's words in place, for each label found.

        Words may be added or missing inside a notice: hits agree when the
        starts they point to lie within ``slack`` words, and half of the rare
        words must agree.
        """
        starts = defaultdict(list)
        postings = self.postings
        for at, word in enumerate(words):
            if word in postings:
                for number, place in postings[word]:
                    starts[number].append((at - place, word))
        found: dict[str, float] = {}
        for number, hits in starts.items():
            entry = self.entries[number]
            hits.sort()
            low, inside, checked = 0, defaultdict(int), None
            for start, word in hits:
                inside[word] += 1
                while hits[low][0] < start - slack:
                    inside[hits[low][1]] -= 1
                    if not inside[hits[low][1]]:
                        del inside[hits[low][1]]
                    low += 1
                if 2 * len(inside) >= entry.n_rare and hits[low][0] != checked:
                    checked = hits[low][0]
                    here = words[max(0, checked - slack):max(0, checked + len(entry.words) + 2 * slack)]
                    if all(places(here, p) for p in entry.phrases):
                        share = len(set(entry.words) & set(here)) / len(set(entry.words))
                        found[entry.label] = max(found.get(entry.label, 0.0), share)
        return found


def fit_index(docs: DataFrame, text: str = "text", notices: Sequence[Notice] = NOTICES) -> NoticeIndex:
    """The index for a corpus, with word rarity counted over all its texts.

    What reaches the driver is one count for each distinct word of the notices.
    """
    vocabulary = frozenset(w for n in notices for w in words_of(n.text.encode()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = defaultdict(int)
        for batch in batches:
            for body in batch.column(0):
                seen[b""] += 1
                for word in vocabulary.intersection(words_of(body.as_py() or b"")):
                    seen[word] += 1
        yield pa.record_batch([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "texts"])

    rows = (docs.select(F.col(text).cast("binary")).mapInArrow(count, "word binary, texts long")
            .groupBy("word").agg(F.sum("texts").alias("texts")).collect())
    frequency = {bytes(r["word"]): r["texts"] for r in rows}
    return NoticeIndex(frequency, frequency.pop(b"", 0), notices)


def scan(text: bytes, index: NoticeIndex, names: dict[str, str] = NAMES) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    lower = text.lower()
    if not any(word in lower for word in index.postings) and not any(n.split()[-1].encode() in lower for n in names):
        return count_words(text), 0, None, None, "", "", 0.0
    words = words_of(text)
    named = {label: places(words, name.encode().split()) for name, label in names.items()}
    every = [at for found in named.values() for at in found]
    base = {label for label, found in named.items() if found}
    matched = index.matches(words)
    return (len(words), len(every), min(every, default=None), max(every, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | set(matched))), max(matched.values(), default=0.0))


def scan_licenses(docs: DataFrame, index: NoticeIndex, text: str = "text", names: dict[str, str] = NAMES) -> DataFrame:
    """One row for each document: which licences its text names or grants.

    ``n_base`` counts the places of the plain ``names``, ``first_word`` and
    ``last_word`` are the first and last of them in words from 0, ``base_labels``
    their labels.  ``labels`` adds those of notices found with the index, and
    ``score`` is the best share of a notice's words found in place, 0 without a
    notice.  Null and empty texts have no words and no labels; repeated rows
    give a row each; other columns are not read.
    """
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = [scan(body.as_py() or b"", index, names) for body in batch.column(1)]
                kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
                yield pa.record_batch([batch.column(0), *[pa.array(c, k) for c, k in zip(zip(*rows), kinds)]],
                                      names=[f.split()[0] for f in _SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col(text).cast("binary")).mapInArrow(scanned, _SCHEMA)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all documents of a folder."""
    docs = corpus_table(spark, folder, "documents")
    return scan_licenses(docs, fit_index(docs))
