"""Passages that an earlier document already has, found on a merged Burrows-Wheeler transform.

A passage is any string of ``LENGTH`` bytes.  Its smallest hash of ``GRAM``
bytes is the same wherever the passage stands, so equal passages meet under
that hash, and a hash that only one text has cannot belong to a repeated
passage.  Around the hashes that several texts share, short windows of text
are cut out; the windows of all shards under one hash are merged into one
suffix order, whose blocks of common prefixes are the repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bascule.llm.bwt import common_prefix_blocks
from bascule.llm.shingles import mixed
from bascule.llm.tables import corpus_table, discard, shuffles_freed, stored

LENGTH, GRAM = 50, 28
#: A passage holds this many grams, and a window reaches that far before its gram.
REACH = LENGTH - GRAM + 1
WIDTH = REACH - 1 + LENGTH
#: Text that one group of hashes stands for, and windows merged at a time.
GROUP_BYTES, MERGED_TOGETHER = 8 << 20, 15_000

_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))
_FACTOR = mixed(np.arange(300, 308, dtype=np.uint64)) | np.uint64(1)
_WINDOW = np.dtype([("doc", "<i8"), ("at", "<u4"), ("left", "u1"), ("right", "u1"), ("text", "u1", (WIDTH,))])

_RUN = np.dtype([("low", "<i8"), ("high", "<i8")])


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on."""
    h = _BYTE[text]
    powers = [h]
    for k in range(4):
        powers.append(powers[-1][:-(1 << k)] * _FACTOR[k] + powers[-1][1 << k:])
    n = len(text) - GRAM + 1
    return mixed(powers[4][:n] * _FACTOR[5] + powers[3][16:16 + n] * _FACTOR[6] + powers[2][24:24 + n])


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values, done = pick(values[:-done], values[done:]), 2 * done
    rest = width - done
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are the smallest of some passage."""
    if len(text) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = gram_hashes(text)
    edge = np.zeros(REACH - 1, np.uint64)
    chosen = _slide(np.maximum, np.concatenate([edge, _slide(np.minimum, hashes, REACH), edge]), REACH)
    at = np.flatnonzero(chosen == hashes)
    return at, hashes[at]


def _packed(values: np.ndarray) -> bytes:
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def _unpacked(data: bytes, kind) -> np.ndarray:
    import zstandard

    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def _group(hashes: np.ndarray, groups: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)


def _by_group(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order])) + 1
    for part in np.split(order, cuts) if len(order) else ():
        yield int(group[part[0]]), part


def _rows(names: list[str], kinds: list[pa.DataType], rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names=names)


def _by_owner(owners: np.ndarray, values: np.ndarray, groups: int) -> pa.Table:
    """Values with their owners, packed into a row for each group of owners."""
    rows = [(group, _packed(owners[part]), _packed(values[part]))
            for group, part in _by_group(_group(mixed(owners.view(np.uint64)), groups))]
    return _rows(["part", "owners", "data"], [pa.int64(), pa.binary(), pa.binary()], rows)


def _collected(packed: DataFrame, owner: str, data: str, kind) -> DataFrame:
    """(owner, data): everything that :func:`_by_owner` packed for an owner, in one row."""
    def collect(table: pa.Table) -> pa.Table:
        owners = np.concatenate([_unpacked(o, np.int64) for o in table.column("owners").to_pylist()])
        values = np.concatenate([_unpacked(d, kind) for d in table.column("data").to_pylist()])
        return _rows([owner, data], [pa.int64(), pa.binary()],
                     [(name, values[part].tobytes()) for name, part in _by_group(owners)])

    return packed.groupBy("part").applyInArrow(collect, f"{owner} long, {data} binary")


def shared_grams(texts: DataFrame, groups: int) -> DataFrame:
    """(text_hash, grams): for each text the low halves of its anchor hashes that another text has too."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, seen = [], set()
            found, owner = [], []
            for name, text in zip(batch.column("text_hash").to_pylist(), batch.column("text")):
                if name not in seen:
                    seen.add(name)
                    hashes = np.unique(anchors(np.frombuffer(text.as_py().encode(), np.uint8))[1])
                    found.append(hashes)
                    owner.append(np.full(len(hashes), len(names), np.uint32))
                    names.append(name)
            if not names:
                continue
            hashes, owner, names = np.concatenate(found), np.concatenate(owner), np.array(names, np.int64)
            rows = []
            for group, part in _by_group(_group(hashes, groups)):
                own, index = np.unique(owner[part], return_inverse=True)
                rows.append((group, _packed(hashes[part].astype(np.uint32)), _packed(index.astype(np.uint32)),
                             names[own].tobytes()))
            yield from _rows(["group", "grams", "owner", "names"], [pa.int64()] + [pa.binary()] * 3, rows).to_batches()

    def gather(table: pa.Table) -> pa.Table:
        grams, owners = [], []
        for g, o, n in zip(*(table.column(c).to_pylist() for c in ("grams", "owner", "names"))):
            grams.append(_unpacked(g, np.uint32))
            owners.append(np.frombuffer(n, np.int64)[_unpacked(o, np.uint32)])
        grams, owners = np.concatenate(grams), np.concatenate(owners)
        order = np.lexsort((owners, grams))
        grams, owners = grams[order], owners[order]
        first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
        last = np.r_[first[1:], len(grams)] - 1
        shared = np.repeat(owners[first] != owners[last], last - first + 1)
        return _by_owner(owners[shared], grams[shared], groups)

    packed = (texts.select("text_hash", "text")
              .mapInArrow(scatter, "group long, grams binary, owner binary, names binary")
              .groupBy("group").applyInArrow(gather, "part long, owners binary, data binary"))
    return _collected(packed, "text_hash", "grams", np.uint32)


def _windows(texts: DataFrame, groups: int) -> DataFrame:
    """Windows around the shared grams of each text, packed by group."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, hashes, size = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            windows, keys = np.concatenate(held), np.concatenate(hashes)
            rows = [(group, _packed(windows[part])) for group, part in _by_group(_group(keys, groups))]
            yield from _rows(["group", "windows"], [pa.int64(), pa.binary()], rows).to_batches()

        for batch in batches:
            for doc, text, grams in zip(*(batch.column(c) for c in ("doc_id", "text", "grams"))):
                body = np.frombuffer(text.as_py().encode(), np.uint8)
                at, keys = anchors(body)
                wanted = np.isin(keys.astype(np.uint32), np.frombuffer(grams.as_py(), np.uint32))
                at, keys = at[wanted], keys[wanted]
                padded = np.concatenate([np.zeros(REACH - 1, np.uint8), body, np.zeros(LENGTH, np.uint8)])
                windows = np.empty(len(at), _WINDOW)
                windows["doc"], windows["at"] = doc.as_py(), at
                windows["left"], windows["right"] = np.minimum(at, REACH - 1), np.minimum(len(body) - at, LENGTH)
                windows["text"] = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[at]
                held.append(windows)
                hashes.append(keys)
                size += len(at)
                if size > 400_000:
                    yield from flush()
                    held, hashes, size = [], [], 0
        if size:
            yield from flush()

    return texts.mapInArrow(cut, "group long, windows binary")


def repeated_starts(windows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which passages of each window also stand in a window of a smaller document.

    A row for each window and a column for each place in it.  Equal windows
    are settled by the smallest document that has them; what is left of each
    hash is merged.
    """
    column = np.arange(WIDTH)
    valid = ((column >= REACH - 1 - windows["left"][:, None].astype(int))
             & (column + LENGTH <= REACH - 1 + windows["right"][:, None].astype(int)))
    words = np.ascontiguousarray(windows["text"]).view(np.uint64)
    print_ = windows["left"].astype(np.uint64) << np.uint64(8) | windows["right"]
    for word in words.T:
        print_ = mixed(print_ ^ word)
    repeated = np.zeros((len(windows), WIDTH), bool)
    order = np.lexsort((windows["doc"], print_))
    first = np.flatnonzero(np.r_[True, print_[order][1:] != print_[order][:-1]])
    least = np.repeat(windows["doc"][order][first], np.diff(np.r_[first, len(order)]))
    copies = order[windows["doc"][order] > least]
    repeated[copies] = valid[copies]
    # windows left over, those of one hash together, and only where two documents have it
    left = np.setdiff1d(np.arange(len(windows)), copies)
    left = left[np.argsort(keys[left], kind="stable")]
    first = np.flatnonzero(np.r_[True, keys[left][1:] != keys[left][:-1]]) if len(left) else np.empty(0, int)
    sizes = np.diff(np.r_[first, len(left)])
    low = np.minimum.reduceat(windows["doc"][left], first) if len(left) else first
    high = np.maximum.reduceat(windows["doc"][left], first) if len(left) else first
    left, sizes = left[np.repeat(low < high, sizes)], sizes[low < high]
    ends = np.cumsum(sizes)
    at = 0
    while at < len(left):
        end = int(ends[max(np.searchsorted(ends, at + MERGED_TOGETHER, "right") - 1, np.searchsorted(ends, at, "right"))])
        part = left[at:end]
        places, block = common_prefix_blocks(windows["text"][part], LENGTH)
        place, row = np.divmod(places, len(part))
        inside = valid[part][row, place]
        doc = np.where(inside, windows["doc"][part][row], np.iinfo(np.int64).max)
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        again = inside & (doc > np.minimum.reduceat(doc, starts)[block])
        repeated[part[row[again]], place[again]] = True
        at = end
    return repeated


def _merge(table: pa.Table, groups: int) -> pa.Table:
    """The repeated passages of one group of hashes: runs of bytes with their documents."""
    windows = np.concatenate([_unpacked(w, _WINDOW) for w in table.column("windows").to_pylist()])
    gram = np.ascontiguousarray(windows["text"][:, REACH - 1:REACH - 1 + GRAM])
    keys = np.zeros(len(gram), np.uint64)
    for word in gram.view(np.uint32).T:
        keys = mixed(keys ^ word)
    repeated = np.pad(repeated_starts(windows, keys), ((0, 0), (1, 1))).astype(np.int8)
    change = np.diff(repeated, axis=1)
    row, low = np.nonzero(change == 1)
    high = np.nonzero(change == -1)[1]
    base = windows["at"][row].astype(np.int64) - (REACH - 1)
    runs = np.empty(len(row), _RUN)
    runs["low"], runs["high"] = base + low, base + high - 1 + LENGTH
    return _by_owner(windows["doc"][row], runs, groups)


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the repeated runs out of each text."""
    for batch in batches:
        rows = []
        for name, text, runs in zip(*(batch.column(c) for c in ("text_hash", "text", "runs"))):
            body = np.frombuffer(text.as_py().encode(), np.uint8)
            spans = np.frombuffer(runs.as_py(), _RUN)
            depth = np.zeros(len(body) + 1, np.int64)
            np.add.at(depth, spans["low"], 1)
            np.add.at(depth, spans["high"], -1)
            gone = np.cumsum(depth)[:-1] > 0
            kept = body[~gone].tobytes()
            count = int(np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1))
            rows.append((name.as_py(), int(gone.sum()), count, hashlib.sha256(kept).hexdigest(), kept))
        yield from _rows(["text_hash", "n_removed", "n_spans", "kept_sha256", "kept"],
                         [pa.int64()] * 3 + [pa.string(), pa.binary()], rows).to_batches()


def _without_repeats(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """What is left of each distinct text that has repeated passages, by text_hash.

    Each large shuffle ends in a small stored table, so that no two of them
    take up disk at the same time.
    """
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + total // GROUP_BYTES
    grams = stored(shared_grams(texts, groups), "grams")
    involved = stored(texts.join(grams.join(firsts, "text_hash"), ["text_hash", "doc_id"])
                      .dropDuplicates(["text_hash", "doc_id"]), "involved")
    discard(grams)
    merged = _windows(involved, groups).groupBy("group").applyInArrow(
        lambda table: _merge(table, groups), "part long, owners binary, data binary")
    runs = stored(_collected(merged, "doc_id", "runs", _RUN), "runs")
    cleaned = stored(involved.drop("grams").join(runs, "doc_id").mapInArrow(
        _cleaned, "text_hash long, n_removed long, n_spans long, kept_sha256 string, kept binary"), "cleaned")
    discard(involved, runs)
    return cleaned


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with n_bytes, n_removed, n_spans, kept_sha256 and the bytes ``kept``.

    A byte goes when it lies in a passage of ``LENGTH`` bytes that starts in a
    document with a smaller doc_id too.  Texts are compared as UTF-8 bytes and
    as they were given; null texts are empty.  A text that a smaller document
    has as a whole goes altogether, if it is long enough for a passage.
    ``kept`` is null where nothing was removed.  Rows with the same doc_id are
    never earlier than each other, and a null doc_id is later than all others.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    late = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    texts = docs.select(late.alias("doc_id"), body.alias("text"), F.xxhash64(body).alias("text_hash"))
    firsts = texts.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"))
    with shuffles_freed(docs.sparkSession):
        cleaned = _without_repeats(texts, firsts)
    # everything that is computed from a text is, before the join; only columns of docs that are asked for travel
    own = docs.withColumns({"_doc": late, "_hash": F.xxhash64(body), "_size": F.octet_length(body).cast("long"),
                            "_sha": F.sha2(body.cast("binary"), 256)})
    known = (firsts.join(cleaned, "text_hash", "left")
             .select(F.col("text_hash").alias("_hash"), F.col("doc_id").alias("_first"),
                     *[F.col(c).alias("_" + c) for c in ("n_removed", "n_spans", "kept_sha256", "kept")]))
    copy = (F.col("_doc") > F.col("_first")) & (F.col("_size") >= LENGTH)
    choose = lambda whole, part, none: F.when(copy, whole).otherwise(F.coalesce(part, none))
    return (own.join(known, "_hash").withColumns({
        "n_bytes": F.col("_size"),
        "n_removed": choose(F.col("_size"), F.col("_n_removed"), F.lit(0)),
        "n_spans": choose(F.lit(1), F.col("_n_spans"), F.lit(0)).cast("long"),
        "kept_sha256": choose(F.sha2(F.lit(b""), 256), F.col("_kept_sha256"), F.col("_sha")),
        "kept": choose(F.lit(b""), F.col("_kept"), F.lit(None).cast("binary"))})
        .drop("_hash", "_doc", "_size", "_first", "_sha", "_n_removed", "_n_spans", "_kept_sha256", "_kept"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier documents."""
    return remove_repeats(corpus_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
