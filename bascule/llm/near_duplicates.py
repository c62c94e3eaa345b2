"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each tree orders all documents by its own part of the signature.  Documents
that agree on the first ``BASE_DEPTH`` values of a tree form a region.  In a
small region everybody is a candidate of everybody; in a dense one the depth
rises, so only the neighbours with the longest common prefix are, and the
region's smallest document is always one.  Candidates are confirmed on their
full shingle sets.  What the dense regions leave in different groups is then
compared in full, block by block, so no pair that shares a region is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bascule.llm.components import connected_components
from bascule.llm.shingles import mixed, shingle_set
from bascule.llm.tables import broadcast_if_few, corpus_table, discard, stored

TREES, DEPTH, BASE_DEPTH = 20, 6, 4
#: Rows in a region within which all pairs are candidates, and neighbours beyond it.
SMALL_REGION, NEIGHBOURS = 16, 4
#: Shingles on each side of a block of documents that are compared in full.
BLOCK_SHINGLES = 200_000
_VALUES = TREES * DEPTH


def _keys() -> tuple[np.ndarray, np.ndarray]:
    numbers = mixed(np.arange(1, 2 * _VALUES + 1, dtype=np.uint64))
    return (numbers[:_VALUES] >> np.uint64(32)).astype(np.uint32), (numbers[_VALUES:] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values of a shingle set, TREES rows of DEPTH."""
    salt, factor = _keys()
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(_VALUES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, ((short[at:at + 2048] ^ salt) * factor).min(axis=0), out=least)
    return least.reshape(TREES, DEPTH)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, two hashes that identify the shingle set, and its signature."""
    names = ["doc_id", "n_shingles", "key_a", "key_b", "signature"]
    schema = pa.schema(list(zip(names, [pa.int64()] * 4 + [pa.binary()])))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                s = shingle_set(text.as_py(), words)
                keys = (int(s.sum().view(np.int64)), int(mixed(s).sum().view(np.int64))) if len(s) else (0, 0)
                rows.append((doc_id, len(s), *keys, signature(s).astype(">u4").tobytes() if len(s) else None))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, key_a long, key_b long, signature binary")


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs among rows that arrive in the order of one tree after the other."""
    width = 1 + 4 * DEPTH
    codes, ids = np.empty((0, width), np.uint8), np.empty(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        fresh = np.frombuffer(b"".join(batch.column("place").to_pylist()), np.uint8).reshape(-1, width)
        seen = len(codes)
        codes, ids = np.concatenate([codes, fresh]), np.concatenate([ids, batch.column("node").to_numpy()])
        alike = lambda lag: codes[lag:] == codes[:-lag]
        base = 1 + 4 * BASE_DEPTH
        dense = np.zeros(len(ids), bool)
        if len(ids) > SMALL_REGION:
            crowded = alike(SMALL_REGION)[:, :base].all(axis=1)
            dense[SMALL_REGION:] |= crowded
            dense[:-SMALL_REGION] |= crowded
        found = []
        for lag in range(1, min(SMALL_REGION, len(ids))):
            same = alike(lag)
            near = same[:, :base].all(axis=1)
            if lag > NEIGHBOURS:
                near &= ~dense[lag:] | same.all(axis=1) & (lag <= 2 * NEIGHBOURS)
            at = np.flatnonzero(near)
            at = at[at + lag >= seen]
            depth = same[at, 1:].reshape(-1, DEPTH, 4).all(axis=2).cumprod(axis=1).sum(axis=1)
            found.append((ids[at], ids[at + lag], depth))
        a, b, depth = (np.concatenate([f[k] for f in found]) if found else np.empty(0, np.int64) for k in range(3))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(depth.astype(np.int64))], ["a", "b", "depth"])
        codes, ids = codes[-SMALL_REGION:], ids[-SMALL_REGION:]


def candidates(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b, depth) with a < b that meet in some tree; depth adds up their common prefixes.

    The second table has the documents of the dense regions, where not all
    pairs are candidates, as (least, node) with the region's smallest document.
    """
    places = nodes.select("node", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)),
        lambda t: F.concat(F.unhex(F.lpad(F.hex(t), 2, "0")), F.substring("signature", t * 4 * DEPTH + 1, F.lit(4 * DEPTH)))
    )).alias("place"))
    regions = places.groupBy(F.substring("place", 1, 1 + 4 * BASE_DEPTH).alias("region")).agg(
        F.min("node").alias("least"), F.count("*").alias("size")).where("size > 1")
    shared = stored(places.withColumn("region", F.substring("place", 1, 1 + 4 * BASE_DEPTH))
                    .join(regions, "region").select("node", "place", "least", "size"), "regions")
    # a small region stays in one partition, a dense one may be divided
    kept_whole = F.when(F.col("size") <= SMALL_REGION, F.substring("place", 1, 1 + 4 * BASE_DEPTH)).otherwise(F.col("place"))
    by_order = (shared.select("node", "place", kept_whole.alias("range")).repartitionByRange("range")
                .sortWithinPartitions("place", "node").select("node", "place")
                .mapInArrow(_neighbours, "a long, b long, depth long"))
    to_least = shared.where("node <> least").select(
        F.col("least").alias("a"), F.col("node").alias("b"), F.lit(BASE_DEPTH).cast("long").alias("depth"))
    pairs = stored(by_order.union(to_least).where("a <> b").groupBy("a", "b").agg(F.sum("depth").alias("depth")), "pairs")
    crowded = stored(shared.where(F.col("size") > SMALL_REGION).select("least", "node").distinct(), "crowded")
    discard(shared)
    return pairs, crowded


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have 100 * common >= percent * united."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, last, left = [], None, None
            for a, b, one, two in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "text_a", "text_b"))):
                if a != last:
                    last, left = a, shingle_set(one, words)
                right = shingle_set(two, words)
                common = len(np.intersect1d(left, right, assume_unique=True))
                if 100 * common >= percent * (len(left) + len(right) - common):
                    kept.append((a, b))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[i] for k in kept], pa.int64()) for i in (0, 1)], ["a", "b"])

    side = lambda end: texts.select(F.col("node").alias(end), F.col("text").alias(f"text_{end}"))
    return pairs.select("a", "b").join(side("b"), "b").join(side("a"), "a").mapInArrow(check, "a long, b long")


def _links_between(table: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) that join the components of one block, at most one less than it has components."""
    sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
    names, component = np.unique(table.column("component").to_numpy(), return_inverse=True)
    seeks = table.column("seeks").to_numpy()
    seekers, others = np.flatnonzero(seeks), np.flatnonzero(~seeks)
    links = []
    if len(seekers) and len(others):
        sizes, sought = np.array([len(sets[k]) for k in seekers]), component[seekers]
        shingles, owner = np.concatenate([sets[k] for k in seekers]), np.repeat(np.arange(len(seekers)), sizes)
        order = np.argsort(shingles, kind="stable")
        owner = owner[order]
        known, first = np.unique(shingles[order], return_index=True)
        count = np.diff(np.r_[first, len(owner)])
        joined = np.arange(len(names))
        for k in others:
            apart = joined[sought] != joined[component[k]]
            if not apart.any():
                continue
            at = np.minimum(np.searchsorted(known, sets[k]), len(known) - 1)
            at = at[known[at] == sets[k]]
            n = count[at]
            places = np.arange(n.sum()) + np.repeat(first[at] - (np.cumsum(n) - n), n)
            common = np.bincount(owner[places], minlength=len(seekers))
            for other in sought[apart & (100 * common >= percent * (sizes + len(sets[k]) - common))]:
                one, two = joined[component[k]], joined[other]
                if one != two:
                    links.append((names[component[k]], names[other]))
                    joined[joined == two] = one
    return pa.table([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], names=["a", "b"])


def links_in_crowds(crowded: DataFrame, whole: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame | None:
    """Links (a, b) between components of ``whole`` whose documents meet in a dense region; None if none do.

    Components that meet, directly or through others, form a crowd.  Documents
    outside the crowd's largest component are compared with all the crowd.
    Both sides are dealt out to blocks, so a crowd of any size is shared by
    many tasks.
    """
    part = lambda end: whole.select(F.col("node").alias(end), F.col("component").alias(f"part_{end}"))
    placed = stored(crowded.join(part("node"), "node", "left").join(part("least"), "least", "left").select(
        "node", F.coalesce("part_node", "node").alias("component"), F.coalesce("part_least", "least").alias("met")), "placed")
    meetings = stored(placed.where("component <> met").select(F.col("component").alias("a"), F.col("met").alias("b")).distinct(),
                      "meetings")
    if meetings.isEmpty():
        discard(placed, meetings)
        return None
    crowds = connected_components(meetings).select(F.col("node").alias("component"), F.col("component").alias("crowd"))
    members = stored(placed.select("node", "component").distinct().join(broadcast_if_few(crowds), "component"), "members")

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("node", "component", "crowd")), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "component", "crowd", "n", "shingles"])

    found = stored(texts.join(broadcast_if_few(members), "node").mapInArrow(
        shingled, "node long, component long, crowd long, n long, shingles binary"), "members")
    sizes = stored(found.groupBy("crowd", "component").agg(F.sum("n").alias("n")).groupBy("crowd")
             .agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                  F.floor(F.sum("n") / BLOCK_SHINGLES).alias("rows"),
                  F.floor((F.sum("n") - F.max("n")) / BLOCK_SHINGLES).alias("columns")), "crowds")
    dealt = found.join(broadcast_if_few(sizes), "crowd")
    place = lambda salt, blocks: F.pmod(F.xxhash64("node", F.lit(salt)), F.col(blocks) + 1)
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks)))
    columns = ["crowd", "component", "shingles"]
    sides = (dealt.select(*columns, F.lit(False).alias("seeks"), place(0, "rows").alias("row"), every("columns").alias("column"))
             .unionByName(dealt.where("component <> largest").select(
                 *columns, F.lit(True).alias("seeks"), every("rows").alias("row"), place(1, "columns").alias("column"))))
    links = stored(sides.groupBy("crowd", "row", "column").applyInArrow(
        lambda table: _links_between(table, percent), "a long, b long"), "links")
    discard(placed, meetings, members, found, sizes)
    return links


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Documents are linked when at least ``percent`` percent of their united
    shingles of ``words`` words are common.  A component is named after its
    smallest doc_id, and that document is kept.  Null and blank texts have no
    shingles and are linked with nothing.  Rows with the same doc_id are one
    document; a null doc_id has no component and is kept.
    """
    found = stored(sketches(docs, words), "sketches")
    # documents with equal shingle sets stand behind the smallest of them
    sets = stored(found.where("n_shingles > 0 and doc_id is not null").groupBy("key_a", "key_b", "n_shingles")
                  .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature")), "sets")
    pairs, crowded = candidates(sets)
    ends = stored(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), "ends")
    texts = stored(docs.select(F.col("doc_id").cast("long").alias("node"), "text")
                   .join(broadcast_if_few(ends), "node").dropDuplicates(["node"]), "texts")
    # first each document with its closest smaller candidate; what those links join needs no further check
    closest = pairs.groupBy("b").agg(F.max_by("a", F.struct("depth", -F.col("a"))).alias("a"))
    links = stored(confirmed(closest, texts, words, percent), "links")
    joined = connected_components(links)
    part = lambda end: joined.select(F.col("node").alias(end), F.col("component").alias(f"part_{end}"))
    open_pairs = (pairs.join(part("a"), "a", "left").join(part("b"), "b", "left")
                  .where(F.coalesce("part_a", "a") != F.coalesce("part_b", "b")).select("a", "b"))
    more = stored(confirmed(open_pairs, texts, words, percent), "links")
    whole = connected_components(links.union(more))
    last = links_in_crowds(crowded, whole, texts, words, percent)
    if last is not None:
        # these links name components, and so do those of the documents that had none
        further = connected_components(last).select(F.col("node").alias("component"), F.col("component").alias("further"))
        whole = (whole.join(further, "component", "full")
                 .select(F.coalesce("node", "component").alias("node"), F.coalesce("further", "component").alias("component")))
    named = (sets.select("key_a", "key_b", "n_shingles", "node").join(whole, "node", "left")
             .select("key_a", "key_b", "n_shingles", F.coalesce("component", "node").alias("component_id")))
    groups = stored(found.drop("signature").join(named, ["key_a", "key_b", "n_shingles"], "left")
                    .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
                    .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))), "groups")
    discard(found, sets, pairs, crowded, ends, texts, links, more)
    return groups


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 85 percent of their three-word shingles in common."""
    return near_duplicate_groups(corpus_table(spark, folder, "documents"), words=3, percent=85)
