"""Packing documents into training sequences of a fixed number of tokens.

Lengths are whole numbers up to the sequence length, so the packing problem
depends only on how many pieces there are of each length.  That histogram has
at most ``capacity`` rows at any data size; it is solved once, and the
solution tells the n-th piece of each length its sequence and place.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bascule.llm.encoding import ID_TYPE, encoder, tokenizer_path
from bascule.llm.tables import corpus_table, stored

CAPACITY = 2048
#: Pieces of one length that one task numbers together.
NUMBERED_TOGETHER = 10_000

Bins = list[tuple[int, tuple[int, ...]]]


def _largest_pair(sizes: list[int], counts: dict[int, int], room: int) -> int:
    """The largest sum of two available pieces that fits into ``room``; 0 if none does."""
    best, low, high = 0, 0, len(sizes) - 1
    while low <= high:
        total = sizes[low] + sizes[high]
        if total > room or (low == high and counts[sizes[low]] < 2):
            high -= 1
        else:
            best, low = max(best, total), low + 1
    return best


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> Bins:
    """Fix the small sets of pieces that no other choice can beat; takes them out of ``counts``.

    For a piece and the largest partner that fits beside it, the pair
    dominates every other set with that piece if it fills the sequence, if no
    two other pieces would fit instead, or if any two that fit are together no
    larger than the partner while three never fit.  A piece that fits with
    nothing is alone.  Returns (how many, lengths) for each fixed set.
    """
    fixed: Bins = []
    for size in sorted(counts, reverse=True):
        while counts.get(size, 0):
            counts[size] -= 1
            sizes = sorted(s for s, n in counts.items() if n)
            counts[size] += 1
            room = capacity - size
            fitting = [s for s in sizes if s <= room]
            if not fitting:
                chosen: tuple[int, ...] = (size,)
            else:
                partner = fitting[-1]
                smallest = [s for s in fitting[:3] for _ in range(min(3, counts[s] - (s == size)))][:3]
                only_one = len(smallest) < 2 or sum(smallest[:2]) > room
                never_three = len(smallest) < 3 or sum(smallest) > room
                if not (partner == room or only_one or never_three and partner >= _largest_pair(fitting, counts, room)):
                    break
                chosen = (size, partner)
            times = min(counts[s] // chosen.count(s) for s in chosen)
            for s in chosen:
                counts[s] -= times
            fixed.append((times, chosen))
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> Bins:
    """Best-fit decreasing over a length histogram, with equal sequences kept as one group.

    The fullest sequence that still has room takes the next piece, so it goes
    on taking pieces of the same length until it is full.
    """
    by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for size in sorted((s for s, n in counts.items() if n), reverse=True):
        left = counts[size]
        for room in sorted(r for r in by_room if r >= size and by_room[r]):
            groups, by_room[room] = by_room[room], []
            for times, lengths in groups:
                each = room // size
                full = min(times, left // each)
                left -= full * each
                rest = left if times > full and left < each else 0
                left -= rest
                for n, k in ((full, each), (1 if rest else 0, rest), (times - full - (rest > 0), 0)):
                    if n:
                        by_room[room - k * size].append((n, lengths + (size,) * k))
        each = capacity // size
        for n, k in ((left // each, each), (1 if left % each else 0, left % each)):
            if n:
                by_room[capacity - k * size].append((n, (size,) * k))
    return [group for groups in by_room.values() for group in groups]


def layout(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the pieces of each length go.

    Row (length, first, sequence_id, offset): the piece with number
    ``first + i`` of that length goes to ``sequence_id + i``, up to the next
    row of the length.
    """
    counts = dict(counts)
    bins = reduce_by_dominance(counts, capacity) + best_fit(counts, capacity)
    rows, numbered, sequence = [], defaultdict(int), 0
    for times, lengths in bins:
        offset = 0
        for length in lengths:
            rows.append((length, numbered[length], sequence, offset))
            numbered[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence_id", "offset"]).sort_values(["length", "first"])


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0,
               with_ids: bool = False) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length, ids_crc32 and, on request, ids.

    A text is encoded whole and ``end_id`` added.  Only a document longer than
    ``capacity`` is cut; its first piece takes what full pieces leave over.
    A null or empty text is a single end id.
    """
    end = np.array([end_id], ID_TYPE).tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    schema = pa.schema(list(zip(names, kinds)))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.frombuffer(encode(text.as_py() or "") + end, ID_TYPE)
                first = len(ids) % capacity or capacity
                for k, at in enumerate([0, *range(first, len(ids), capacity)]):
                    part = ids[at:at + capacity if k else first].tobytes()
                    rows.append((doc_id, k, at, len(part) // ID_TYPE.itemsize, zlib.crc32(part), part)[:len(names)])
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    ddl = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, ddl)


def _numbered(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add ``number``, which counts the pieces of each length from 0 without gaps.

    A common length is dealt out over groups of bounded size; a group's first
    number is the size of the groups before it.
    """
    spark = pieces.sparkSession
    groups = spark.createDataFrame(
        [(s, 1 + n // NUMBERED_TOGETHER) for s, n in counts.items()] or [(1, 1)], "length long, groups long")
    dealt = (pieces.join(F.broadcast(groups), "length")
             .withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.col("groups"))).drop("groups"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
              .withColumn("group_start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return (dealt.withColumn("number", F.row_number().over(within) - 1)
            .join(starts, ["length", "part"])
            .withColumn("number", F.col("number") + F.col("group_start")).drop("part", "group_start"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` there; other columns stay.

    ``pieces`` needs doc_id, piece, ids_crc32 and a length from 1 to
    ``capacity``.  It is read twice, so pass a stored table.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = layout(counts, capacity)
    lengths, firsts = table["length"].to_numpy(np.int64), table["first"].to_numpy(np.int64)
    sequences, offsets = table["sequence_id"].to_numpy(np.int64), table["offset"].to_numpy(np.int64)
    keys = (lengths << 48) + firsts

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(keys, (length.to_numpy(np.int64) << 48) + number.to_numpy(np.int64), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[row] + number.to_numpy(np.int64) - firsts[row],
                             "offset": offsets[row]})

    return (_numbered(pieces, counts).withColumn("_place", place("length", "number"))
            .withColumns({"sequence_id": F.col("_place.sequence_id"), "offset": F.col("_place.offset")})
            .drop("_place", "number"))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, doc_ids and the ids of each as binary.

    ``packed`` has the ids of its pieces; a group is one sequence of bounded length.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.col("parts.doc_id").alias("doc_ids"),
                    F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids")))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document, cut where it is too long, in sequences of 2048 tokens."""
    pieces = stored(cut_pieces(corpus_table(spark, folder, "documents"), tokenizer_path()), "pieces")
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
