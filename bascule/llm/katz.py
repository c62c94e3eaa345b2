"""A Katz backoff language model over a whole corpus, and the probability it gives each text.

The probability of a word after another is its Good-Turing discounted share
of what followed that word in training, or, where the pair was never seen, the
word's own discounted share times a backoff weight.  The weight is what the
discounts left over, divided by what the seen words leave over, so that the
probabilities after any word sum to one.

Texts are kept as blocks of word codes.  Each block sends its distinct words,
and then its distinct word pairs, to the tables that hold their hash range,
and gets the counts back in the same order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bascule.llm.shingles import mixed, word_hashes
from bascule.llm.tables import corpus_table, stored

START, END = np.uint64(1), np.uint64(2)
#: Counts up to this are discounted.
DISCOUNTED = 5
BLOCK_TOKENS, GROUP_TOKENS = 2_000_000, 2_000_000
#: The successors of a word with more than this share of all tokens are spread over the tables.
COMMON = 0.002

_BLOCK = {"block": pa.int64(), "doc_ids": pa.binary(), "lengths": pa.binary(), "train": pa.binary(),
          "words": pa.binary(), "codes": pa.binary()}
_BLOCK_DDL = "block long, doc_ids binary, lengths binary, train binary, words binary, codes binary"


def _pack(values: np.ndarray) -> bytes:
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def _unpack(data: bytes, kind) -> np.ndarray:
    import zstandard

    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def _batches(kinds: dict[str, pa.DataType], rows: list[tuple]) -> list[pa.RecordBatch]:
    return pa.table({n: pa.array([r[k] for r in rows], t) for k, (n, t) in enumerate(kinds.items())}).to_batches()


def token_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of about BLOCK_TOKENS tokens of (doc_id, text, train): every word and then one end per text."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def flush() -> list[pa.RecordBatch]:
            words, codes, counts = np.unique(
                np.concatenate([t for _, _, t in held]), return_inverse=True, return_counts=True)
            # common words get small codes, whose high bytes are then mostly zero
            order = np.argsort(-counts, kind="stable")
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order))
            return _batches(_BLOCK, [(
                number, np.array([d for d, _, _ in held], np.int64).tobytes(),
                _pack(np.array([len(t) for _, _, t in held], np.uint32)),
                _pack(np.array([t for _, t, _ in held], bool)), words[order].tobytes(),
                _pack(rank[codes].view(np.uint8).reshape(-1, 4).T))])

        for batch in batches:
            for doc_id, text, train in zip(*(batch.column(c) for c in ("doc", "text", "train"))):
                held.append((doc_id.as_py(), train.as_py(), np.append(word_hashes(text.as_py()), END)))
                size += len(held[-1][2])
                if size >= BLOCK_TOKENS:
                    yield from flush()
                    number, held, size = number + 1, [], 0
        if held:
            yield from flush()

    return docs.mapInArrow(blocks, _BLOCK_DDL)


@dataclass(frozen=True)
class Counts:
    """How many words or pairs were seen once, twice and so on in training, and their discounts."""

    seen: tuple[int, ...]  # with count 1 to DISCOUNTED + 1
    total: int
    distinct: int

    def discounts(self) -> np.ndarray:
        """The factor for each count from 0 to DISCOUNTED + 1; the last holds for all larger ones.

        Where a small corpus lacks the counts that Good-Turing needs, half an
        occurrence is taken off instead.
        """
        n = np.array((0, *self.seen), float)
        r = np.arange(1, DISCOUNTED + 1)
        with np.errstate(all="ignore"):
            large = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
            factor = ((r + 1) * n[r + 1] / (r * n[r]) - large) / (1 - large)
        sound = np.isfinite(factor) & (factor > 0) & (factor < 1)
        return np.concatenate([[0.0], np.where(sound, factor, (r - 0.5) / r), [1.0]])


@dataclass(frozen=True)
class Unigrams(Counts):
    """The lowest order: discounted shares, with one class for all unseen words."""

    def probability(self, counts: np.ndarray) -> np.ndarray:
        d, n = self.discounts(), max(1, self.total)
        unseen = sum((1 - d[r]) * r * k for r, k in enumerate(self.seen[:DISCOUNTED], 1)) / n
        return np.where(counts > 0, d[np.minimum(counts, DISCOUNTED + 1)] * counts / n, max(unseen, 0.5 / n))


def _scatter(block: int, group: np.ndarray, columns: list[np.ndarray]) -> list[tuple]:
    """A row for each group with its part of the columns."""
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order])) + 1
    return [(int(group[part[0]]), block, *(_pack(c[part]) for c in columns)) for part in np.split(order, cuts)]


def _gathered(group: np.ndarray, parts: list[dict], name: str, kind) -> np.ndarray:
    """What the groups sent back, in the order in which :func:`_scatter` found the rows."""
    back = np.concatenate([_unpack(p[name], kind) for p in sorted(parts, key=lambda p: p["group"])])
    out = np.empty_like(back)
    out[np.argsort(group, kind="stable")] = back
    return out


def _histogram(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2].tolist()


def _range_of(words: np.ndarray, groups: int) -> np.ndarray:
    return ((words >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)


class _Block:
    """One block, unpacked: its tokens as codes into ``words``, with START before each text."""

    def __init__(self, row: dict):
        self.number = row["block"]
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        self.lengths = _unpack(row["lengths"], np.uint32).astype(np.int64)
        self.train = _unpack(row["train"], bool)
        self.words = np.frombuffer(row["words"], np.uint64)
        planes = _unpack(row["codes"], np.uint8).reshape(4, -1)
        self.codes = np.ascontiguousarray(planes.T).view(np.uint32).ravel().astype(np.int64)
        self.in_training = np.repeat(self.train, self.lengths)

    def word_counts(self) -> np.ndarray:
        return np.bincount(self.codes[self.in_training], minlength=len(self.words))

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs as codes (START is one past the words), the pair of each token, training counts."""
        history = np.concatenate([[0], self.codes[:-1]])
        history[np.cumsum(self.lengths) - self.lengths] = len(self.words)
        distinct, pair = np.unique(history * len(self.words) + self.codes, return_inverse=True)
        counts = np.bincount(pair[self.in_training], minlength=len(distinct))
        return *np.divmod(distinct, len(self.words)), pair, counts

    def by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.lengths) - self.lengths)


def _each_block(function: Callable[[_Block, dict], list[pa.RecordBatch]]):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                yield from function(_Block(row), row)

    return blocks


_STATS = {"block": pa.int64(), "group": pa.int64(), "counts": pa.binary(), "successors": pa.binary(),
          "seen": pa.list_(pa.int64()), "common": pa.binary()}
_WORD_COUNT = np.dtype([("word", "<u8"), ("count", "<i8")])
_STATS_DDL = "block long, group long, counts binary, successors binary, seen array<long>, common binary"


def count_words(blocks: DataFrame, groups: int) -> tuple[DataFrame, Unigrams, np.ndarray]:
    """The training count of each word of each block, the totals, and the common words with START."""
    sent = {"group": pa.int64(), "block": pa.int64(), "words": pa.binary(), "n": pa.binary()}

    def send(block: _Block, _: dict) -> list[pa.RecordBatch]:
        return _batches(sent, _scatter(block.number, _range_of(block.words, groups),
                                       [block.words, block.word_counts().astype(np.uint32)]))

    def total(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        words = [_unpack(r["words"], np.uint64) for r in rows]
        distinct, at = np.unique(np.concatenate(words), return_inverse=True)
        counts = np.bincount(at, np.concatenate([_unpack(r["n"], np.uint32) for r in rows])).astype(np.int64)
        back = np.split(counts[at].astype(np.uint32), np.cumsum([len(w) for w in words])[:-1])
        found = [(r["block"], r["group"], _pack(c), None, None, None) for r, c in zip(rows, back)]
        common = counts > COMMON * counts.sum()
        found.append((None, None, None, None, [*_histogram(counts), int(counts.sum()), int((counts > 0).sum())],
                      np.rec.fromarrays([distinct[common], counts[common]], dtype=_WORD_COUNT).tobytes()))
        return pa.Table.from_batches(_batches(_STATS, found))

    counted = stored(blocks.mapInArrow(_each_block(send), "group long, block long, words binary, n binary")
                     .groupBy("group").applyInArrow(total, _STATS_DDL), "words")
    seen = _sum_seen(counted, DISCOUNTED + 3)
    unigrams = Unigrams(tuple(seen[:-2]), *seen[-2:])
    # what is common in the whole corpus is so in its table, and a table has at most 1 / COMMON such words
    found = [np.frombuffer(r["common"], _WORD_COUNT) for r in counted.where("common is not null").select("common").toLocalIterator()]
    found = np.concatenate([np.empty(0, _WORD_COUNT), *found])
    common = np.append(found["word"][found["count"] > COMMON * unigrams.total], START)
    return counted.where("block is not null"), unigrams, common


def _sum_seen(counted: DataFrame, size: int) -> list[int]:
    sums = counted.where("seen is not null").agg(*[F.sum(F.col("seen")[k]).alias(f"s{k}") for k in range(size)]).first()
    return [s or 0 for s in sums]


def _returned(blocks: DataFrame, counted: DataFrame, name: str) -> DataFrame:
    parts = counted.groupBy("block").agg(F.collect_list(F.struct("group", "counts", "successors")).alias(name))
    return blocks.join(parts, "block")


def _pair_groups(block: _Block, history: np.ndarray, word: np.ndarray, counts: np.ndarray, total: int,
                 groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each pair's first word, and its table; pairs after a common word go by both words."""
    first = np.append(block.words, START)[history]
    common = np.append(counts, 0)[history] > COMMON * total
    common |= first == START
    return first, _range_of(np.where(common, mixed(first ^ mixed(block.words[word])), first), groups)


_SUCCESSORS = np.dtype([("seen", "<u4", (DISCOUNTED,)), ("share", "<f8")])
_COMMON = np.dtype([("word", "<u8"), ("successors", _SUCCESSORS)])


def count_pairs(blocks: DataFrame, unigrams: Unigrams, frequent: np.ndarray, groups: int) -> DataFrame:
    """For each block, the training counts of its pairs and what is known of each first word's successors."""
    sent = {"group": pa.int64(), "block": pa.int64(), **{c: pa.binary() for c in ("first", "word", "known", "n")}}

    def send(block: _Block, row: dict) -> list[pa.RecordBatch]:
        counts = _gathered(_range_of(block.words, groups), row["word_parts"], "counts", np.uint32)
        history, word, _, n = block.pairs()
        first, group = _pair_groups(block, history, word, counts, unigrams.total, groups)
        return _batches(sent, _scatter(block.number, group, [
            first, block.words[word].astype(np.uint32), counts[word], n.astype(np.uint32)]))

    def total(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        first, word, known, n = (np.concatenate([_unpack(r[c], k) for r in rows]) for c, k in (
            ("first", np.uint64), ("word", np.uint32), ("known", np.uint32), ("n", np.uint32)))
        key = mixed(first ^ mixed(word.astype(np.uint64) << np.uint64(32) | known))
        _, where, at = np.unique(key, return_index=True, return_inverse=True)
        counts = np.bincount(at, n).astype(np.int64)
        firsts, own = np.unique(first, return_inverse=True)
        after = np.zeros(len(firsts), _SUCCESSORS)
        owner, seen = own[where], counts > 0
        after["share"] = np.bincount(owner, np.where(seen, unigrams.probability(known[where]), 0.0), len(firsts))
        for r in range(1, DISCOUNTED + 1):
            after["seen"][:, r - 1] = np.bincount(owner[counts == r], minlength=len(firsts))
        found, low = [], 0
        for r in rows:
            high = low + len(_unpack(r["n"], np.uint32))
            found.append((r["block"], r["group"], _pack(counts[at[low:high]].astype(np.uint32)),
                          _pack(after[np.unique(own[low:high])]), None, None))
            low = high
        common = np.empty(len(firsts), _COMMON)
        common["word"], common["successors"] = firsts, after
        size = np.bincount(owner, counts, len(firsts))
        found.append((None, None, None, None, _histogram(counts),
                      common[(size > 0) & np.isin(firsts, frequent)].tobytes()))
        return pa.Table.from_batches(_batches(_STATS, found))

    ddl = "group long, block long, first binary, word binary, known binary, n binary"
    return stored(blocks.mapInArrow(_each_block(send), ddl).groupBy("group").applyInArrow(total, _STATS_DDL), "pairs")


def score_texts(docs: DataFrame) -> DataFrame:
    """Fit the model on the rows with ``train`` and score every row.

    ``docs`` has doc_id, text and train.  Returns doc_id, n_tokens, n_known,
    train_tokens, base_score and score.  ``score`` is the log10 probability of
    the text under the backoff model; ``base_score`` is that of single words
    with a tenth added to each count.  Null and empty texts are one end token;
    without training rows every word is unseen.
    """
    spark = docs.sparkSession
    blocks = stored(token_blocks(docs.select(F.col("doc_id").cast("long").alias("doc"), "text",
                                             F.coalesce("train", F.lit(False)).alias("train"))
                                 .withColumn("doc", F.coalesce("doc", F.lit(-2**63)))), "blocks")
    tokens = blocks.select(F.sum(F.octet_length("codes"))).first()[0] or 0
    groups = 1 + tokens // GROUP_TOKENS
    word_counts, unigrams, frequent = count_words(blocks, groups)
    known = _returned(blocks, word_counts, "word_parts")
    paired = count_pairs(known, unigrams, frequent, groups)
    bigrams = Counts(tuple(_sum_seen(paired, DISCOUNTED + 1)), 0, 0)
    common = _common_successors(paired)
    texts_in_training = docs.where("train").count()

    def score(block: _Block, row: dict) -> list[pa.RecordBatch]:
        counts = _gathered(_range_of(block.words, groups), row["word_parts"], "counts", np.uint32).astype(np.int64)
        history, word, pair, _ = block.pairs()
        first, group = _pair_groups(block, history, word, counts, unigrams.total, groups)
        seen = _gathered(group, row["pair_parts"], "counts", np.uint32).astype(np.int64)
        after = np.empty(len(history), _SUCCESSORS)
        for part in row["pair_parts"]:
            rows = np.flatnonzero(group == part["group"])
            after[rows] = _unpack(part["successors"], _SUCCESSORS)[np.unique(first[rows], return_inverse=True)[1]]
        if len(common):
            at = np.minimum(np.searchsorted(common["word"], first), len(common) - 1)
            spread = common["word"][at] == first
            after[spread] = common["successors"][at[spread]]
        size = np.append(counts, texts_in_training)[history].astype(float)
        pair_log = np.log10(backoff_probability(seen, size, after, unigrams.probability(counts[word]), bigrams.discounts()))
        n, v = unigrams.total, unigrams.distinct
        base = np.log10((counts + 0.1) / (n + 0.1 * (v + 1)))
        found = zip(block.doc_ids.tolist(), block.lengths.tolist(),
                    block.by_text((counts > 0)[block.codes].astype(np.int64)).tolist(),
                    block.by_text(base[block.codes]).tolist(), block.by_text(pair_log[pair]).tolist())
        return _batches({"doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(),
                         "base_score": pa.float64(), "score": pa.float64()}, list(found))

    ready = _returned(known, paired.where("block is not null"), "pair_parts")
    return (ready.mapInArrow(_each_block(score),
                             "doc_id long, n_tokens long, n_known long, base_score double, score double")
            .withColumns({"doc_id": F.when(F.col("doc_id") != -2**63, F.col("doc_id")),
                          "train_tokens": F.lit(unigrams.total).cast("long")}))


def _common_successors(paired: DataFrame) -> np.ndarray:
    """The successors of the common words, added up over the tables that hold parts of them."""
    parts = [np.frombuffer(r["common"], _COMMON) for r in paired.where("common is not null").select("common").toLocalIterator()]
    rows = np.concatenate(parts) if parts else np.empty(0, _COMMON)
    words, at = np.unique(rows["word"], return_inverse=True)
    out = np.zeros(len(words), _COMMON)
    out["word"] = words
    np.add.at(out["successors"]["seen"], at, rows["successors"]["seen"])
    np.add.at(out["successors"]["share"], at, rows["successors"]["share"])
    return out


def backoff_probability(seen: np.ndarray, size: np.ndarray, after: np.ndarray, alone: np.ndarray,
                        discounts: np.ndarray) -> np.ndarray:
    """The probability of a word after another.

    ``seen`` is the pair's training count, ``size`` how often the first word was
    followed by anything, ``after`` its successors by count with their summed
    single-word probability, and ``alone`` the second word's own probability.
    A first word whose successors need no discount gives up one occurrence, so
    that something is left for the others.
    """
    r = np.arange(1, DISCOUNTED + 1)
    left = after["seen"] @ (r * (1 - discounts[r]))
    whole = np.maximum(size + (left <= 0), 1)
    left = np.where(left > 0, left, 1.0)
    weight = np.where(size > 0, left / whole / np.maximum(1 - after["share"], 1e-9), 1.0)
    return np.where(seen > 0, discounts[np.minimum(seen, DISCOUNTED + 1)] * seen / whole, weight * alone)


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; a tenth of them is held out from counting."""
    from bascule.llm.toxicity import remainder

    held_out = remainder("doc_id", 10) == 0
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("train"))
    return score_texts(docs).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                    "base_score", "score")
