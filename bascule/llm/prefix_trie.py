"""The prefix trie of conversations: which openings they share and what sharing saves.

A node is a distinct sequence of first turns.  It is known by a 128-bit hash
that grows turn by turn, so no text is shuffled.  Totals over subtrees come from
time-forward processing: each shard reads its nodes in reverse level order and
passes totals to parents through a priority queue that spills to disk.  Every
shard holds the whole path above its nodes, down from the root or from the top
of its depth block; shards are then summed where they share nodes.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from heapq import heappop, heappush
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bascule.llm.tables import discard, stored

#: Levels that one shard handles of one conversation; longer ones are split.
BLOCK = 256
NODE = ("depth", "node_a", "node_b")
_TOTALS = "depth long, node_a long, node_b long, n_children long, n_leaves long, saved_tokens long"


def running_totals(rows: DataFrame, key: str, block: str, order: list, values: dict[str, Column]) -> DataFrame:
    """Add to each row the sums of ``values`` over the rows of its key up to itself.

    Keys are summed block by block, and later blocks start from the sums of the
    earlier ones, so one long key is spread over tasks.
    """
    within = Window.partitionBy(key, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(key, block).agg(*[F.sum(v).alias(n) for n, v in values.items()])
              .select(key, block, *[F.sum(n).over(earlier).alias(f"_{n}") for n in values])
              .where(F.col(f"_{next(iter(values))}").isNotNull()))
    summed = rows.withColumns({n: F.sum(v).over(within) for n, v in values.items()})
    return (summed.join(starts, [key, block], "left")
            .withColumns({n: F.col(n) + F.coalesce(F.col(f"_{n}"), F.lit(0)) for n in values})
            .drop(*[f"_{n}" for n in values]))


def hashed_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, turn_a, turn_b, n_chars): each turn's place from 1, the hash of its role and text, its length.

    Turns stand in the order of ``turn``, null first; turns with one number in
    the order of their hashes.  Repeated rows are turns of their own.  Null roles
    and texts count as empty; rows without a conversation are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("turn_a"), F.xxhash64(F.lit(1), text, role).alias("turn_b"),
        F.length(text).cast("long").alias("n_chars"),
        F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-2**62)).alias("_block"))
    numbered = running_totals(turns, "conv_id", "_block", ["turn", "turn_a", "turn_b"], {"depth": F.lit(1)})
    return numbered.select("conv_id", "depth", "turn_a", "turn_b", "n_chars")


def _paths(turns: DataFrame, block: int) -> DataFrame:
    """One row for each conversation and turn, with the node that its first ``depth`` turns lead to."""
    turns = turns.withColumn("block", F.expr(f"depth div {block}"))
    # a sum of hashes that depend on the place identifies a sequence and can be added up in parts
    terms = {n: F.xxhash64(F.lit(seed), "depth", "turn_a", "turn_b").cast("decimal(20,0)")
             for n, seed in (("sum_a", 1), ("sum_b", 2))}
    summed = running_totals(turns, "conv_id", "block", ["depth"], terms)

    def node(depth: Column, a: Column, b: Column) -> list[Column]:
        a, b = a.cast("decimal(38,0)"), b.cast("decimal(38,0)")
        return [F.when(depth == 0, F.lit(0)).otherwise(h) for h in (F.xxhash64(depth, a, b), F.xxhash64(b, a, depth))]

    here = node(F.col("depth"), F.col("sum_a"), F.col("sum_b"))
    above = node(F.col("depth") - 1, F.col("sum_a") - terms["sum_a"], F.col("sum_b") - terms["sum_b"])
    return summed.select("conv_id", "block", "depth", here[0].alias("node_a"), here[1].alias("node_b"),
                         above[0].alias("up_a"), above[1].alias("up_b"), "n_chars")


class MessageQueue:
    """A priority queue that keeps at most ``memory`` messages in memory.

    The rest waits in sorted runs in unnamed files, which are the task's own
    and vanish with it.
    """

    def __init__(self, memory: int):
        self.memory = memory
        self.heap: list[tuple] = []
        self.runs: list[tuple] = []
        self.spills = 0

    def push(self, message: tuple) -> None:
        heappush(self.heap, message)
        if len(self.heap) > self.memory:
            file = TemporaryFile()
            self.heap.sort()
            for m in self.heap:
                pickle.dump(m, file)
            file.seek(0)
            self.heap = []
            self.spills += 1
            self._next(self._read(file, self.memory + 1), self.spills)

    @staticmethod
    def _read(file, count: int) -> Iterator[tuple]:
        with file:
            for _ in range(count):
                yield pickle.load(file)

    def _next(self, run: Iterator[tuple], number: int) -> None:
        if (message := next(run, None)) is not None:
            heappush(self.runs, (message, number, run))

    def head(self) -> tuple | None:
        """The smallest message, which stays."""
        return min(self.heap[:1] + [r[0] for r in self.runs[:1]], default=None)

    def pop(self) -> tuple:
        """The smallest message, which goes."""
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            message, number, run = heappop(self.runs)
            self._next(run, number)
            return message
        return heappop(self.heap)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns])


def _pass_totals(rows: Iterator[tuple], block: int, memory: int) -> Iterator[tuple]:
    """Totals of each node of a shard, whose rows come in reverse level order.

    A row is (depth, node, parent, new, n_children, n_leaves, saved_tokens), a
    node and a parent being two hashes; ``new`` is 1 where the shard is the one
    that counts the node as its parent's child.
    """
    queue = MessageQueue(memory)
    row = next(rows, None)
    while row is not None or queue.head() is not None:
        node = min([(-r[0], r[1], r[2]) for r in [row] if r] + [m[:3] for m in [queue.head()] if m])
        up = None
        new = children = leaves = saved = 0
        while row is not None and (-row[0], row[1], row[2]) == node:
            up = up or (row[3] is not None and (row[3], row[4])) or None
            new, children, leaves, saved = new + row[5], children + row[6], leaves + row[7], saved + row[8]
            row = next(rows, None)
        while (message := queue.head()) is not None and message[:3] == node:
            _, _, _, n, more_leaves, more_saved = queue.pop()
            children, leaves, saved = children + n, leaves + more_leaves, saved + more_saved
        depth = -node[0]
        yield depth, node[1], node[2], children, leaves, saved
        if up and depth % block:  # the level above belongs to this shard
            queue.push((1 - depth, *up, new, leaves, saved))


def _subtree_totals(paths: DataFrame, nodes: DataFrame, block: int, memory: int) -> DataFrame:
    """n_children, n_leaves and saved_tokens of every node, the root included."""
    own = nodes.select("conv_id", F.expr(f"depth div {block}").alias("block"), *NODE, "up_a", "up_b", F.lit(1).alias("new"),
                       F.lit(0).alias("n_children"), F.when(F.col("n_convs") == F.col("n_ends"), 1).otherwise(0).alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_tokens"))
    zeros = [F.lit(0).alias(n) for n in ("new", "n_children", "n_leaves", "saved_tokens")]
    # what a long conversation adds further down reaches the shard above as one row
    deeper = own.where("block > 0").groupBy("conv_id", "block").agg(
        F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"),
        F.max((F.col("depth") % block == 0).cast("int")).alias("first"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, 0)
    handed = (paths.where(f"depth > 0 and depth % {block} = 0").join(deeper, ["conv_id", "block"], "left")
              .select("conv_id", F.col("block") - 1, F.col("depth") - 1, "up_a", "up_b",
                      F.lit(None).cast("long"), F.lit(None).cast("long"), F.lit(0), F.coalesce("first", F.lit(0)),
                      F.coalesce(F.sum("leaves").over(below), F.lit(0)), F.coalesce(F.sum("saved").over(below), F.lit(0))))
    shards = (own.union(paths.select("conv_id", "block", *NODE, "up_a", "up_b", *zeros)).union(handed)
              .repartition(F.expr("conv_id div 100"), "block")
              .sortWithinPartitions(F.desc("depth"), "node_a", "node_b")
              .select(*NODE, "up_a", "up_b", *[F.col(n).cast("long") for n in ("new", "n_children", "n_leaves", "saved_tokens")]))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(_pass_totals(_rows(batches), block, memory), _TOTALS)

    return shards.mapInArrow(totals, _TOTALS).groupBy(*NODE).agg(
        *[F.sum(n).alias(n) for n in ("n_children", "n_leaves", "saved_tokens")])


def _batches(rows: Iterator[tuple], schema: str, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Rows as record batches with the columns of a schema text."""
    fields = [f.split() for f in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string()}
    arrow = pa.schema([(name, types[kind]) for name, kind in fields])
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part), arrow)], schema=arrow)
            part = []
    if part:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part), arrow)], schema=arrow)


def _end_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end in each node.

    Ids are joined in runs of 10,000, so that many copies of a conversation
    are few rows, and hashed run by run.
    """
    runs = (ends.groupBy(*NODE, F.floor(F.col("conv_id") / 10_000).alias("run"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))
    schema = "depth long, node_a long, node_b long, ends_sha256 string"

    def hashes(rows: Iterator[tuple]) -> Iterator[tuple]:
        node, digest = None, None
        for *key, ids in rows:
            if key == node:
                digest.update(b"," + ids.encode())
            else:
                if node:
                    yield *node, digest.hexdigest()
                node, digest = key, hashlib.sha256(ids.encode())
        if node:
            yield *node, digest.hexdigest()

    return (runs.repartition(*NODE).sortWithinPartitions(*NODE, "run").select(*NODE, "ids")
            .mapInArrow(lambda batches: _batches(hashes(_rows(batches)), schema), schema))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK,
                memory: int = 500_000) -> DataFrame:
    """The trie over turns as :func:`hashed_turns` returns them, one row for each node.

    A node is named by ``conv_id``, the smallest conversation that starts with
    it, and ``depth``, its number of turns; the root has depth 0.  Returns with
    them parent_conv_id (null for the root), n_convs, n_children, n_leaves (nodes
    without children in its subtree, itself included), saved_tokens (characters
    of last turns that need not be processed again, summed over its subtree) and
    ends_sha256 (of the conversations that end there).

    ``conversations`` may name further conversations by ``conv_id`` that have no
    turns and end in the root.  Without any conversation there are no rows.
    ``memory`` is the number of messages that a task keeps in memory.
    """
    turns = stored(turns, "trie-turns")
    paths = stored(_paths(turns, block), "trie-paths")
    discard(turns)
    everyone = paths.where("depth = 1").select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()
    n_convs, first = everyone.agg(F.count("*"), F.min("conv_id")).first()
    last = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    marked = (paths.select("conv_id", *NODE, "up_a", "up_b", "n_chars", F.lit(1).alias("member"), F.lit(0).alias("end"))
              .union(last.select("conv_id", *NODE, *[F.lit(None).cast("long")] * 3, F.lit(0), F.lit(1))))
    nodes = stored(marked.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"),
        F.max("n_chars").alias("n_chars"), F.sum("member").alias("n_convs"), F.sum("end").alias("n_ends")), "trie-nodes")

    totals = _subtree_totals(paths, nodes, block, memory)
    turnless = everyone.join(last, "conv_id", "left_anti").select(
        "conv_id", *[F.lit(0).cast("long").alias(n) for n in NODE])
    ends = _end_hashes(last.select("conv_id", *NODE).union(turnless))
    root = turns.sparkSession.createDataFrame(
        [(0, 0, 0, first, None, None, n_convs)] if n_convs else [],
        "depth long, node_a long, node_b long, conv_id long, up_a long, up_b long, n_convs long")
    every = nodes.select(*NODE, "conv_id", "up_a", "up_b", "n_convs").union(root)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node_a").alias("up_a"), F.col("node_b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    named = every.where("depth > 1").join(parents, ["depth", "up_a", "up_b"]).select(*NODE, "conv_id", "parent_conv_id", "n_convs")
    top = every.where("depth <= 1").select(
        *NODE, "conv_id", F.when(F.col("depth") == 1, F.lit(first)).cast("long").alias("parent_conv_id"), "n_convs")
    return (named.union(top).join(totals, [*NODE], "left").join(ends, [*NODE], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
